"""Order-dependent operators over long ordered sequences: sessions and running maxima.

A plain window over a whole key would sort every row of a hot key in one task. Both
operators here cut each key's sequence into chunks (of time or of offsets) and carry
what crosses chunk boundaries in one summary row per chunk, so no task ever sorts more
than one chunk of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def session_parts(pieces: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The time buckets of each key's sessions: ``key, bucket, session, last, posts``.

    A session is a maximal run whose consecutive times are at most the gap apart; ``session``
    is its first time. Times are in microseconds. ``pieces`` (``key, first, last, posts``)
    are single rows, or rows of one bucket put together.

    Times are cut into buckets as wide as the gap, so the rows of one bucket always share a
    session and are only aggregated, in each task first. The buckets of a key are then joined
    up in time order; their number depends on the time span, not on the number of rows, so
    even a key holding a third of all rows is cheap.
    """
    gap = gap_seconds * _US
    local = pieces.groupBy("key", time_bucket("first", gap_seconds).alias("bucket")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts")
    )
    by_time = Window.partitionBy("key").orderBy("first")
    prev_last = F.lag("last").over(by_time)
    starts = F.when(prev_last.isNull() | (F.col("first") - prev_last > gap), F.col("first"))
    return local.withColumn("session", starts).select(
        "key", "bucket",
        F.max("session").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("session"),
        "last", "posts",
    )


def time_bucket(micros: str, seconds: int) -> Column:
    """Start of the bucket of ``seconds`` that a time in microseconds lies in."""
    return F.col(micros) - F.pmod(F.col(micros), F.lit(seconds * _US))


def sessionize(
    df: DataFrame,
    key: str,
    time: str,
    gap_seconds: int = 1800,
) -> DataFrame:
    """Sessions of each key: maximal runs whose consecutive times are at most the gap apart.

    Returns ``key, session_start, session_last, posts`` where ``session_start`` and
    ``session_last`` are the first and last time of the session and ``posts`` its rows
    (equal times all count). See ``session_parts`` for how hot keys stay cheap.
    """
    at = F.unix_micros(F.col(time))
    rows = df.select(F.col(key).alias("key"), at.alias("first"), at.alias("last"), F.lit(1).alias("posts"))
    return session_parts(rows, gap_seconds).groupBy("key", "session").agg(
        F.sum("posts").alias("posts"), F.max("last").alias("last")
    ).select(
        F.col("key").alias(key),
        F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("last").alias("session_last"),
        F.col("posts").cast("bigint").alias("posts"),
    )


def neighbour(df: DataFrame, key: str, order: str, value: str, chunk, out: str, following: bool = False) -> DataFrame:
    """Add the ``value`` of the row before (or after) each row of its key, null at the end.

    ``order`` tells the rows of a key apart, ``value`` is never null, and ``chunk`` is a column
    that rises with ``order``. Only the rows of one chunk of one key are sorted together; each
    chunk hands its last value on to the next.
    """
    direction = (lambda c: F.col(c).desc()) if following else F.col
    last = (F.min_by if following else F.max_by)(value, order).alias("_edge")
    rows = df.withColumn("_chunk", chunk)
    edges = rows.groupBy(key, "_chunk").agg(last)
    edges = edges.select(key, "_chunk", F.lag("_edge").over(Window.partitionBy(key).orderBy(direction("_chunk"))).alias("_edge"))
    inside = F.lag(value).over(Window.partitionBy(key, "_chunk").orderBy(direction(order)))
    joined = rows.withColumn(out, inside).join(edges.filter(F.col("_edge").isNotNull()), [key, "_chunk"], "left")
    return joined.withColumn(out, F.coalesce(out, "_edge")).drop("_chunk", "_edge")


def running_max_before(
    df: DataFrame,
    keys,
    order: str,
    value: str,
    out: str = "max_before",
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Add the greatest ``value`` among rows of the same keys with a smaller ``order``.

    ``order`` is an integer position (such as an offset); rows are processed in
    chunks of ``chunk_rows`` consecutive positions. Null for the first row.
    """
    keys = list(keys)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    in_chunk = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = chunked.withColumn("_in_chunk", F.max(value).over(in_chunk))
    summary = chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("_earlier", F.max("_chunk_max").over(earlier)).drop(
        "_chunk_max"
    )
    return (
        chunked.join(summary, [*keys, "_chunk"])
        .withColumn(out, F.greatest("_in_chunk", "_earlier"))
        .drop("_chunk", "_in_chunk", "_earlier")
    )
