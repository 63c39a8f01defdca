"""Top-k with ties, per group or overall, without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    order_col: str,
    k: int,
    group_cols=(),
    item_cols=None,
    rank_col: str = "rank",
    buckets: int = 256,
) -> DataFrame:
    """Keep rows whose rank within their group is at most ``k``.

    The rank of a row is 1 plus the number of rows of its group with a larger
    ``order_col``; tied rows share a rank and every row tied at the boundary is
    kept. Rows are first ranked within hash buckets of ``item_cols`` and cut to
    rank ``k`` there: a row of global rank ``k`` or better has at most ``k - 1``
    larger rows in its group, hence in its bucket, so the cut loses nothing, and
    the final ranking only sees about ``k * buckets`` rows per group.
    """
    group_cols = list(group_cols)
    item_cols = list(item_cols) if item_cols else [c for c in df.columns if c not in group_cols]
    bucket = F.pmod(F.xxhash64(*item_cols), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_topk_bucket").orderBy(F.col(order_col).desc())
    pruned = (
        df.withColumn("_topk_bucket", bucket)
        .withColumn("_topk_local", F.rank().over(local))
        .filter(F.col("_topk_local") <= k)
        .drop("_topk_bucket", "_topk_local")
    )
    final = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    return pruned.withColumn(rank_col, F.rank().over(final)).filter(F.col(rank_col) <= k)


def top_per_group(df: DataFrame, order_col: str, group_cols, k: int = 1) -> DataFrame:
    """Rows holding the largest ``order_col`` of their group (rank at most ``k``), ties kept."""
    return top_k_with_ties(df, order_col, k, group_cols=group_cols)
