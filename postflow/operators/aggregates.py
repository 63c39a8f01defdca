"""Popularity aggregates: top categories per period and category shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.time import utc_month_start, utc_year
from postflow.operators.topk import top_k_with_ties


def period_of(df: DataFrame, time: str, period: str):
    """The calendar period of ``time``: its year (int) or the first day of its month.

    Instants are read in UTC; wall-clock ``timestamp_ntz`` values as they are.
    """
    wall_clock = isinstance(df.schema[time].dataType, T.TimestampNTZType)
    col = F.col(time)
    if period == "year":
        return F.year(col) if wall_clock else utc_year(col)
    if period == "month":
        return F.trunc(col.cast("date"), "month") if wall_clock else utc_month_start(col)
    raise ValueError(f"unknown period {period!r}")


def top_categories(
    df: DataFrame, category: str, time: str, period: str = "year", k: int = 1
) -> DataFrame:
    """The most popular categories of each period by row count, ties sharing a rank.

    Rows with a null category or time are left out. Returns ``period, category,
    post_count`` and, for ``k > 1``, ``rank``.
    """
    rows = df.filter(F.col(category).isNotNull() & F.col(time).isNotNull())
    counts = rows.groupBy(
        period_of(df, time, period).alias(period), F.col(category).alias("category")
    ).agg(F.count(F.lit(1)).alias("post_count"))
    ranked = top_k_with_ties(counts, "post_count", k, group_cols=[period], item_cols=["category"])
    if k == 1:
        return ranked.drop("rank")
    return ranked


def category_share(df: DataFrame, group_cols, category: str) -> DataFrame:
    """Rows per group and category and the category's share of its group."""
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, category).agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", F.col("posts") / total)


def profile_popularity(
    df: DataFrame,
    profile: str = "profile_id",
    time: str = "timestamp",
    count: str = "follower_count",
    tie: str = "unique_id",
    window: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Popularity per profile: posts and the latest non-null follower count.

    Without ``window``: ``profile, post_count, latest_follower_count, last_seen``,
    the latest count taken from the newest message that has one (ties broken by
    greatest ``tie``). With ``window`` (such as ``'1 hour'``): posts per profile
    and tumbling window. Works on streams; ``watermark`` bounds windowed state.
    """
    rows = df.filter(F.col(profile).isNotNull())
    if watermark:
        rows = rows.withWatermark(time, watermark)
    if window:
        return (
            rows.groupBy(F.window(time, window), profile)
            .agg(F.count(F.lit(1)).alias("posts"))
            .select(
                profile,
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "posts",
            )
        )
    latest = F.when(F.col(count).isNotNull(), F.struct(time, tie, count))
    return rows.groupBy(profile).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.max(latest)[count].alias("latest_follower_count"),
        F.max(time).alias("last_seen"),
    )
