"""Readers for the stored tables: the topic, the archive, the serving table and the
posting API's request log, each a Parquet table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.schema import TOPIC_MESSAGE

TOPIC = "pin_topic"
ARCHIVE = "pin_archive"
SERVING = "pin_data"
REQUESTS = "post_requests"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def topic_stream(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    table: str | None = TOPIC,
    max_files_per_trigger: int | None = 1000,
    **options,
) -> DataFrame:
    """Subscribe to the post topic as a stream.

    With ``format='kafka'`` the options go to the Kafka source as they are (for
    example ``kafka.bootstrap.servers``, ``subscribe`` and ``startingOffsets``).
    Otherwise ``path`` is a folder of message files with the Kafka source's columns;
    ``table`` picks the table ``<table>.parquet`` within it, which may be one file
    or a folder of files (None takes every file of ``path``). Each micro-batch takes
    at most ``max_files_per_trigger`` files, so catching up on a large backlog runs
    as bounded, separately committed batches (for Kafka pass
    ``maxOffsetsPerTrigger`` instead).
    """
    from postflow.session import is_directory

    reader = spark.readStream.format(format).options(**options)
    if format == "kafka":
        return reader.load()
    reader = reader.schema(TOPIC_MESSAGE)
    if table is not None:
        table_dir = table_path(path, table).replace(".parquet", f".{format}")
        if is_directory(spark, table_dir):
            path = table_dir
        else:
            reader = reader.option("pathGlobFilter", f"{table}.{format}")
    if "maxFileAge" not in options:
        # By default, files over a week older than the newest one would be passed over.
        reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_source(spark: SparkSession, format: str = "kafka", path: str | None = None, **options) -> DataFrame:
    """The topic as a stream: Kafka with its options, or files with Kafka's columns."""
    return topic_stream(spark, path, format=format, table=options.pop("table", TOPIC), **options)


def table_query(spark: SparkSession, sql: str, tables: dict) -> DataFrame:
    """Run ad-hoc SQL over tables registered by name.

    ``tables`` maps each name used in ``sql`` to a DataFrame (a catalog table,
    files or a JDBC read); they are passed to ``spark.sql`` as named arguments,
    so ``{name}`` in the SQL text refers to them without global views.
    """
    return spark.sql(sql, **tables)
