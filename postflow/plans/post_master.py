"""One cleaned record per post, merged from the archive, the topic and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import null_placeholders
from postflow.operators.records import clean_batch, read_bodies, read_posts
from postflow.plans.archive_jobs import _NULL_IF, ARCHIVE_RECORDS_SQL
from postflow.plans.common import TOPIC_POSTS_SQL, archive, scaled_count_sql, serving, topic
from postflow.schema import BATCH_CLEAN_COLUMNS, PROFILE_FIELD, TEXT_FIELDS
from postflow.session import home_dir, unique_name

#: The columns that a post's versions fill, each on its own.
MERGED = (*[c for c in BATCH_CLEAN_COLUMNS if c != "unique_id"], PROFILE_FIELD)


def post_versions(objects: DataFrame, messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of a post that any store holds, cleaned, as ``unique_id, time`` and the
    ``MERGED`` columns.

    Follower counts of the serving table are left out: the rule it is filled by spoils them.
    """
    wanted = {"fields": TEXT_FIELDS, "profile": True, "strict": ("unique_id",)}
    columns = ("unique_id", "time", *MERGED)
    archived = clean_batch(read_bodies(objects, **wanted)).withColumn("time", F.col("last_modified"))
    sent = clean_batch(read_posts(messages, **wanted)).withColumn("time", F.col("timestamp"))
    served = null_placeholders(stored.drop("follower_count")).withColumns(
        {"follower_count": F.lit(None).cast("bigint"), PROFILE_FIELD: F.lit(None).cast("bigint"), "time": F.col("timestamp")}
    )
    versions = archived.select(*columns).unionByName(sent.select(*columns)).unionByName(served.select(*columns))
    return versions.filter("unique_id IS NOT NULL")


def merge_versions(versions: DataFrame) -> DataFrame:
    """One record per post: each column has its latest value that isn't null.

    Of values at the same time the greatest is taken, so the result doesn't depend on the order
    of the rows. All of it is one aggregation, combined before the shuffle, however often a
    post was sent.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("time", c))).alias(c) for c in MERGED]
    merged = versions.groupBy("unique_id").agg(
        *latest, F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), F.count("*").alias("versions")
    )
    return merged.select("unique_id", *[F.col(f"{c}.{c}").alias(c) for c in MERGED], "first_seen", "last_seen", "versions")


def replace_table(rows: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and let the catalog table ``table`` show them.

    Queries on the name see the old rows until all new ones are written, and then only these.
    """
    spark = rows.sparkSession
    rows.write.parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def post_master_table(spark: SparkSession, base: str, table: str | None = None, work: str | None = None) -> DataFrame:
    """Merge all stores into a named table with one record per post, and read it.

    The table is named ``table`` or after the place of the stores; each run replaces its rows.
    """
    home = work or home_dir(spark, "post_master", base.rstrip("/"))
    table = table or f"post_master_{home.rsplit('/', 1)[-1]}"
    versions = post_versions(archive(spark, base), topic(spark, base), serving(spark, base))
    return replace_table(merge_versions(versions), table, f"{home}/{unique_name('rows')}")


def _cleaned_sql(column: str) -> str:
    if column in _NULL_IF:
        return f"nullif({column}, '{_NULL_IF[column]}') AS {column}"
    special = {
        "follower_count": scaled_count_sql("follower_count"), "tag_list": "string_split(tag_list, ',')",
        "save_location": "replace(save_location, 'Local save in ', '')",
    }
    return f"{special.get(column, column)} AS {column}"


_TEXTS = [c for c in MERGED if c != PROFILE_FIELD]
_JSON_COLUMNS = ", ".join(map(_cleaned_sql, _TEXTS))
_SERVED_COLUMNS = ", ".join(
    "NULL AS follower_count" if c == "follower_count" else _cleaned_sql(c) if c in _NULL_IF else c for c in _TEXTS
)
# Null items of a tag list sort lowest.
_TAG_ORDER = "list_transform(tag_list, lambda x: {'known': x IS NOT NULL, 'x': coalesce(x, '')})"
_LATEST = ", ".join(
    f"(max({{'t': t, 'k': {_TAG_ORDER if c == 'tag_list' else c}, 'v': {c}}}) FILTER (WHERE {c} IS NOT NULL)).v AS {c}" for c in MERGED
)

POST_MASTER_TABLE_SQL = f"""WITH {TOPIC_POSTS_SQL}, {ARCHIVE_RECORDS_SQL.replace("checked", "checked_objects")},
v AS (
  SELECT unique_id, "timestamp" AS t, {_JSON_COLUMNS}, profile_id FROM posts
    WHERE readable AND json_type(CASE WHEN readable THEN decode(value) END, '$.unique_id') = 'VARCHAR'
  UNION ALL SELECT unique_id, last_modified, {_JSON_COLUMNS}, CASE WHEN json_type(txt, '$.profile_id') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract(txt, '$.profile_id') AS BIGINT) END
    FROM records WHERE readable AND json_type(CASE WHEN readable THEN txt END, '$.unique_id') = 'VARCHAR'
  UNION ALL SELECT unique_id, "timestamp", {_SERVED_COLUMNS}, NULL FROM pin_data WHERE unique_id IS NOT NULL)
SELECT unique_id, {_LATEST}, min(t) AS first_seen, max(t) AS last_seen, count(*) AS versions FROM v GROUP BY unique_id"""
