"""Streaming sinks that survive restarts and replays.

* ``archive_raw``: a checkpointed JSON file sink partitioned by date. The file
  sink's commit log makes each message appear once after any restart, and it
  never overwrites a file.
* ``batch_partition_writer``: a ``foreachBatch`` writer that stores each
  micro-batch in its own partition, overwritten as a whole; a replayed batch
  therefore replaces its earlier copy instead of duplicating it. The partition
  name joins a sink id, derived from the checkpoint, and the batch id, because a
  new checkpoint restarts batch ids at 0.
* ``changelog_writer``: the same for aggregations in update mode; readers take
  each key's row from the latest batch (``read_changelog``), optionally starting
  from a snapshot written by ``compact_changelog``.

``postflow.streaming.jdbc`` appends to JDBC tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch"
BATCH_ID_COL = "_batch_id"

# JSON timestamps with microseconds (the default keeps milliseconds).
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def sink_id(checkpoint: str) -> str:
    """A stable id for one checkpoint location."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def archive_raw(messages: DataFrame, path: str, checkpoint: str, date_col: str = "archive_date"):
    """Start archiving messages as JSON files partitioned by their UTC date."""
    from postflow.functions.time import utc_date

    rows = messages.withColumn(date_col, utc_date("timestamp"))
    return (
        rows.writeStream.format("json")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", MICROS_FORMAT)
        .option("ignoreNullFields", "false")
        .partitionBy(date_col)
        .outputMode("append")
    )


def _generation(spark: SparkSession, path: str, sid: str) -> int:
    """A number that is higher for each new checkpoint that writes to ``path``.

    Read from the names of the stored batches, so the newest one must outlive any cleaning."""
    from postflow.session import path_exists

    if not path_exists(spark, path):
        return 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName().removeprefix(f"{BATCH_COL}=").split("-") for f in files if f.getPath().getName().startswith(f"{BATCH_COL}=")]
    own = [int(number) for number, sink, _ in names if sink == sid]
    return own[0] if own else max((int(number) + 1 for number, _, _ in names), default=0)


def batch_partition_writer(path: str, checkpoint: str, format: str = "parquet", **options):
    """``foreachBatch`` function writing each micro-batch to its own partition."""
    sid = sink_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        generation = _generation(batch.sparkSession, path, sid)
        (
            batch.withColumn(BATCH_COL, F.lit(f"{generation:06d}-{sid}-{batch_id:012d}"))
            .withColumn(BATCH_ID_COL, F.lit(batch_id).cast("long"))
            .write.format(format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**options)
            .partitionBy(BATCH_COL)
            .save(path)
        )

    return write


changelog_writer = batch_partition_writer


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows stored by ``batch_partition_writer``, with their batch columns.

    Empty when no batch has been stored yet (the stream had no data).
    """
    from postflow.session import path_exists

    full = T.StructType(
        list(schema.fields)
        + [T.StructField(BATCH_ID_COL, T.LongType()), T.StructField(BATCH_COL, T.StringType())]
    )
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that a stream appended to the table at ``path``; none if it never had any."""
    from postflow.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


SNAPSHOT_COL = "_upto"


def read_changelog(
    spark: SparkSession, path: str, schema: T.StructType, keys, snapshot: str | None = None
) -> DataFrame:
    """Current state of an update-mode aggregation: each key's row of its latest batch.

    Batches of one checkpoint are ordered by batch id, and those of a later checkpoint
    come after them. The latest row is picked with a ``max`` over
    ``(batch, row)``, which combines map-side, so a key updated in every batch is
    never gathered in one task. With ``snapshot`` (written by
    ``compact_changelog``) only batches newer than the snapshot are read; the
    filter on the batch partition column prunes the older folders.
    """
    keys = list(keys)
    names = [f.name for f in schema.fields]
    values = [n for n in names if n not in keys]
    rows = read_batches(spark, path, schema).select(*names, BATCH_COL)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        upto = base.select(F.max(SNAPSHOT_COL)).first()[0]
        rows = base.select(*names, F.col(SNAPSHOT_COL).alias(BATCH_COL)).unionByName(
            rows.filter(F.col(BATCH_COL) > F.lit(upto)) if upto is not None else rows
        )
    latest = F.max(F.struct(F.col(BATCH_COL), *[F.col(v) for v in values])).alias("_latest")
    picked = rows.groupBy(*keys).agg(latest)
    return picked.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]).select(*names)


def compact_changelog(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys,
    snapshot: str,
    previous: str | None = None,
) -> str:
    """Fold the changelog (and an earlier snapshot) into a new snapshot at ``snapshot``.

    The snapshot holds one row per key and the newest batch it covers; readers
    given it skip every batch up to that one. Nothing is deleted: old batch
    folders stay until the caller's retention removes them.
    """
    rows = read_batches(spark, path, schema)
    upto = rows.select(F.max(BATCH_COL)).first()[0]
    state = read_changelog(spark, path, schema, keys, snapshot=previous)
    state.withColumn(SNAPSHOT_COL, F.lit(upto)).write.parquet(snapshot)
    return snapshot


def console_sink(df: DataFrame, format: str = "console", query_name: str | None = None):
    """Print (or keep in memory, with ``format='memory'``) each micro-batch in append mode."""
    writer = df.writeStream.outputMode("append").format(format)
    if query_name:
        writer = writer.queryName(query_name)
    return writer
