"""The raw JSON archive: one JSON object per file, each starting with a byte-order mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postflow.schema import POST_RECORD


def json_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = POST_RECORD, **options
) -> DataFrame:
    """Read JSON files under ``path`` (any Hadoop URI) with a declared schema.

    Pass ``schema=None`` to infer one, at the cost of an extra pass over the files.
    The reader skips the byte-order mark each archived object starts with.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
