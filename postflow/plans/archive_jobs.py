"""Jobs over the raw archive: one JSON object per stored message, each object's
text starting with a byte-order mark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.messages import json_string, parse_object, strip_bom
from postflow.functions.time import utc_month_label, utc_month_start
from postflow.operators.records import clean_batch, clean_legacy, read_bodies
from postflow.plans.common import archive, legacy_count_sql, scaled_count_sql, serving
from postflow.schema import BATCH_CLEAN_COLUMNS, POST_FIELDS, SERVING_COLUMNS, SERVING_ROW
from postflow.session import path_exists, run_dir
from postflow.sinks import preview, table_sink


def archive_size_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Objects and bytes stored per UTC month."""
    return (
        archive(spark, base)
        .groupBy(utc_month_start("last_modified").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("max_bytes"),
        )
        .withColumn("avg_bytes", F.col("total_bytes") / F.col("objects"))
    )


def _field_type(merged: F.Column) -> F.Column:
    """A merged variant schema such as ``OBJECT<a: BIGINT>`` as a column type (``struct<a:bigint>``).

    Names are followed by a colon, types never are."""
    for old, new in (
        (r"DECIMAL\(\d+,\d+\)(?!:)", "double"), (r"\b(DOUBLE|FLOAT)\b(?!:)", "double"), (r"\bBIGINT\b(?!:)", "bigint"),
        (r"\bBOOLEAN\b(?!:)", "boolean"), (r"\b(STRING|VARIANT|VOID)\b(?!:)", "string"),
        (r"\bARRAY<", "array<"), (r"\bOBJECT<", "struct<"), (": ", ":"), (", ", ","), ("`", ""),
    ):
        merged = F.regexp_replace(merged, old, new)
    return merged


def infer_record_schema(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Top-level keys of the JSON objects in ``body`` and the type that fits all values.

    ``bigint`` when every non-null value is an integer, ``double`` when all are numbers and
    some are fractions, ``boolean`` when all are booleans, ``array<T>`` and ``struct<name:T,...>``
    when all are arrays or objects, with their parts typed alike, and ``string`` for strings,
    mixed kinds or only nulls. Each task merges the types it sees, so only types are shuffled.
    """
    parsed = F.explode(F.array(parse_object(strip_bom(F.col(body))))).alias("v")  # parsed once
    objects = bodies.select(parsed).filter(F.col("v").isNotNull())
    entries = objects.select(
        F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field_name", "value")
    )
    merged = entries.groupBy("field_name").agg(F.schema_of_variant_agg("value").alias("merged"))
    return merged.select("field_name", _field_type(F.col("merged")).alias("field_type"))


def archive_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """Discover the archive's record schema from all of its objects."""
    return infer_record_schema(archive(spark, base))


COMPACTED = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def compact_archive(objects: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Rewrite one-object-per-message archive rows into large files per UTC month.

    Bodies lose only their byte-order mark. Each task sorts its rows by month and
    writes one file per month it holds, so no month is funnelled into one task.
    """
    rows = objects.select(
        "object_key",
        "last_modified",
        strip_bom(F.col("body")).alias("body"),
        utc_month_label("last_modified").alias("month"),
    )
    (
        rows.sortWithinPartitions("month", "object_key")
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("month")
        .parquet(path)
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPACTED).option("basePath", path).parquet(path)


def archive_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Compact the archive into monthly files and read the compacted archive back."""
    out = run_dir(spark, "archive_compaction")
    compact_archive(archive(spark, base), out)
    return read_compacted(spark, out).select("month", "object_key", "last_modified", "body")


def clean_archive(objects: DataFrame) -> DataFrame:
    """Batch-clean archived objects: declared fields, unified rules, index and
    downloaded dropped, keyed by object_key."""
    records = read_bodies(objects, fields=POST_FIELDS, profile=False)
    return clean_batch(records).select("object_key", "last_modified", *BATCH_CLEAN_COLUMNS)


def batch_clean_archive(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Clean the archive, append it to the long-term table and preview it.

    Returns the long-term table read back.
    """
    target = table_path or run_dir(spark, "long_term_posts")
    table_sink(clean_archive(archive(spark, base)), path=target)
    stored = spark.read.parquet(target)
    preview(stored, 20, order_by="object_key")
    return stored


def batch_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned archive rows in object_key order, schema printed first."""
    return preview(clean_archive(archive(spark, base)), n, order_by="object_key")


def archive_serving_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Posts by unique_id that reached the archive, the serving table, or both."""
    archived = (
        archive(spark, base)
        .select(F.explode(F.array(parse_object(strip_bom(F.col("body"))))).alias("v"))  # parsed once
        .select(json_string("v", "unique_id").alias("unique_id"))
        .filter(F.col("unique_id").isNotNull())
        .groupBy("unique_id")
        .agg(F.count(F.lit(1)).alias("archive_objects"))
    )
    stored = (
        serving(spark, base)
        .filter(F.col("unique_id").isNotNull())
        .groupBy("unique_id")
        .agg(F.count(F.lit(1)).alias("serving_rows"))
    )
    both = archived.join(stored, "unique_id", "full_outer").na.fill(
        0, ["archive_objects", "serving_rows"]
    )
    return both.select(
        "unique_id",
        (F.col("archive_objects") > 0).alias("in_archive"),
        (F.col("serving_rows") > 0).alias("in_serving"),
        "archive_objects",
        "serving_rows",
    )


def archive_as_serving_rows(objects: DataFrame) -> DataFrame:
    """Archived objects cleaned as the stream fills the serving table, timed by upload."""
    records = read_bodies(objects, fields=POST_FIELDS, profile=False).filter("readable")
    return clean_legacy(records).select(
        *[c for c in SERVING_COLUMNS if c != "timestamp"],
        F.col("last_modified").alias("timestamp"),
    )


def missing_rows(candidates: DataFrame, stored: DataFrame, columns=SERVING_COLUMNS) -> DataFrame:
    """Candidates equal in all ``columns`` (nulls equal) to no stored row."""

    def digest(rows: DataFrame) -> F.Column:
        exact = [F.unix_micros(c).alias(c) if rows.schema[c].dataType == T.TimestampType() else F.col(c) for c in columns]
        return F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)

    known = stored.select(digest(stored).alias("_digest"))
    return candidates.withColumn("_digest", digest(candidates)).join(known, "_digest", "left_anti").drop("_digest")


def backfill_serving(
    spark: SparkSession, objects: DataFrame, stored_paths, append_path: str
) -> DataFrame:
    """Append archived posts the serving table lacks; returns the rows appended.

    The serving table is the union of ``stored_paths`` and ``append_path``; a second
    run with the same inputs finds every candidate stored and appends nothing.
    Appended files carry a run id, so each run's rows can be read back.
    """
    run = uuid.uuid4().hex
    schema = SERVING_ROW
    paths = list(stored_paths) + ([append_path] if path_exists(spark, append_path) else [])
    stored = spark.read.schema(schema).parquet(*paths)
    new_rows = missing_rows(archive_as_serving_rows(objects), stored)
    table_sink(new_rows.withColumn("_run", F.lit(run)), path=append_path)
    mine = spark.read.parquet(append_path).filter(F.col("_run") == run)
    return mine.select(*SERVING_COLUMNS)


def archive_backfill_serving(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Backfill the serving table from the archive; returns the rows appended.

    They go to the folder `target`, which counts as part of the serving table: a second run
    with the same one appends nothing. Without it each run has a folder of its own.
    """
    from postflow.sources.tables import SERVING, table_path

    appended = target or run_dir(spark, "serving_backfill")
    return backfill_serving(spark, archive(spark, base), [table_path(base, SERVING)], appended)


# DuckDB SQL stating what the queries over the stored archive return

_TEXT_FIELDS = ("category", "unique_id", "title", "description", "follower_count", "tag_list",
                "is_image_or_video", "image_src", "save_location")


def _archive_posts_sql() -> str:
    fields = ",\n    ".join(
        f"CASE WHEN readable THEN json_extract_string(txt, '$.{f}') END AS {f}" for f in _TEXT_FIELDS
    )
    ints = ",\n    ".join(
        f"CASE WHEN readable AND json_type(txt, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(txt, '$.{f}') AS INTEGER) END AS \"{f}\""
        for f in ("index", "downloaded")
    )
    return f"""
stripped AS (SELECT object_key, last_modified, size_bytes, body,
  CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS txt FROM pin_archive),
checked AS (SELECT *, coalesce(json_valid(txt) AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT', false)
  AS readable FROM stripped),
records AS (SELECT object_key, last_modified, readable, txt,
    {fields},
    {ints}
  FROM checked)"""


ARCHIVE_RECORDS_SQL = _archive_posts_sql()

ARCHIVE_SIZE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', last_modified)) AS DATE) AS month, COUNT(*) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(size_bytes) AS max_bytes,
       sum(size_bytes) / COUNT(*) AS avg_bytes
FROM pin_archive GROUP BY ALL"""

_NULL_IF = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "image_src": "Image src error.",
}

BATCH_CLEAN_ARCHIVE_SQL = f"""WITH {ARCHIVE_RECORDS_SQL}
SELECT object_key, last_modified, category, unique_id,
  CASE WHEN title = '{_NULL_IF['title']}' THEN NULL ELSE title END AS title,
  CASE WHEN description = '{_NULL_IF['description']}' THEN NULL ELSE description END AS description,
  {scaled_count_sql("CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END")} AS follower_count,
  string_split(tag_list, ',') AS tag_list,
  is_image_or_video,
  CASE WHEN image_src = '{_NULL_IF['image_src']}' THEN NULL ELSE image_src END AS image_src,
  replace(save_location, 'Local save in ', '') AS save_location
FROM records"""

BATCH_PREVIEW_SQL = f"""SELECT * FROM ({BATCH_CLEAN_ARCHIVE_SQL}) ORDER BY object_key LIMIT 20"""

ARCHIVE_COMPACTION_SQL = """
SELECT strftime(timezone('UTC', last_modified), '%Y-%m') AS month, object_key, last_modified,
  CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
FROM pin_archive"""

ARCHIVE_SCHEMA_INFERENCE_SQL = """
WITH b AS (SELECT CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS txt FROM pin_archive),
o AS (SELECT txt FROM b WHERE coalesce(json_valid(txt) AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT', false)),
k AS (SELECT txt, unnest(json_keys(txt)) AS field_name FROM o),
t AS (SELECT field_name, json_type(txt, '$."' || field_name || '"') AS kind FROM k)
SELECT field_name, CASE
  WHEN count(*) FILTER (WHERE kind <> 'NULL') = 0 THEN 'string'
  WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')) THEN 'bigint'
  WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL')) THEN 'double'
  WHEN bool_and(kind IN ('BOOLEAN', 'NULL')) THEN 'boolean'
  ELSE 'string' END AS field_type
FROM t GROUP BY field_name"""

ARCHIVE_SERVING_RECONCILE_SQL = f"""WITH {ARCHIVE_RECORDS_SQL},
a AS (SELECT json_extract_string(txt, '$.unique_id') AS unique_id, COUNT(*) AS archive_objects FROM records
      WHERE readable AND json_type(txt, '$.unique_id') = 'VARCHAR' GROUP BY ALL),
s AS (SELECT unique_id, COUNT(*) AS serving_rows FROM pin_data WHERE unique_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.unique_id, s.unique_id) AS unique_id, coalesce(archive_objects, 0) > 0 AS in_archive,
  coalesce(serving_rows, 0) > 0 AS in_serving, coalesce(archive_objects, 0) AS archive_objects,
  coalesce(serving_rows, 0) AS serving_rows
FROM a FULL OUTER JOIN s ON a.unique_id = s.unique_id"""

_SERVING_COLS = ("category", "index", "unique_id", "title", "description", "follower_count", "tag_list",
                 "is_image_or_video", "image_src", "downloaded", "save_location", "timestamp")

ARCHIVE_BACKFILL_SERVING_SQL = f"""WITH {ARCHIVE_RECORDS_SQL},
c AS (SELECT category, "index", unique_id, title, description, {legacy_count_sql('follower_count')} AS follower_count,
        string_split(tag_list, ',') AS tag_list, is_image_or_video, image_src, downloaded,
        replace(save_location, 'Local save in ', '') AS save_location, last_modified AS "timestamp"
      FROM records WHERE readable)
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM pin_data d WHERE
  {' AND '.join(f'd."{x}" IS NOT DISTINCT FROM c."{x}"' for x in _SERVING_COLS)})"""
