"""Bounded-memory summaries: frequent items and distinct counts.

``frequent_items`` keeps a Misra-Gries summary per task: when there are many counters,
the same amount is subtracted from all and those at zero go. What a task subtracts in
total stays within half the allowed error for the rows it has read, so adding the
summaries keeps that bound for the whole input. A row brings several items, so the
number of counters is bounded by 2 / error times the items per row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(error: float, column: str):
    import pandas as pd

    capacity = math.ceil(2.0 / error)

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        rows = removed = 0
        for pdf in batches:
            rows += len(pdf)
            items = pdf[column].explode().dropna()
            if items.empty:
                continue
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            cut = int(error / 2 * rows) - removed
            if len(counters) > capacity and cut > 0:
                cut = min(cut, int(counters.nlargest(capacity + 1).iloc[-1]))
                removed += cut
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values})
        totals = pd.DataFrame({"item": [None], "count": [rows]})
        yield pd.concat([out, totals], ignore_index=True).astype({"count": "int64"})

    return summarise


def frequent_items(
    df: DataFrame, items_col: str, support: float, error: float
) -> DataFrame:
    """Items held by at least ``support`` of the rows, from one bounded-memory pass.

    ``items_col`` holds an array of distinct items per row. Every item held by at
    least ``support * n`` rows is returned and none held by fewer than
    ``(support - error) * n``; ``estimate`` lies within ``error * n`` of the true
    count. Returns ``item, estimate``.
    """
    schema = T.StructType(
        [T.StructField("item", T.StringType()), T.StructField("count", T.LongType())]
    )
    from postflow.session import run_dir

    # The summaries are small; storing them once
    # lets the total and the items read them without summarising twice.
    path = run_dir(df.sparkSession, "frequent_items")
    df.select(items_col).mapInPandas(_misra_gries(error, items_col), schema).write.parquet(path)
    summaries = df.sparkSession.read.parquet(path)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("estimate"))
    total = merged.filter(F.col("item").isNull()).select(F.sum("estimate")).scalar()
    threshold = total * F.lit(support - error / 2.0)
    return merged.filter(F.col("item").isNotNull() & (F.col("estimate") >= threshold))


def distinct_estimate(
    df: DataFrame,
    group_cols,
    value_col: str,
    rsd: float = 0.01,
    exact: bool = True,
) -> DataFrame:
    """Distinct ``value_col`` per group, in one pass over ``df``.

    With ``exact`` (the default) the count is exact: pairs are first deduplicated
    map-side, so the shuffle carries each task's distinct (group, value) pairs, a
    small share of the rows, and a hot group is pre-aggregated in every task.
    Without it, each group keeps a HyperLogLog++ sketch (relative standard deviation
    ``rsd``): a fixed-size, mergeable state suited to live dashboards and streams,
    but not exact for small groups. Returns the group columns and ``estimate``.
    """
    group_cols = list(group_cols)
    rows = df.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    if not exact:
        return rows.groupBy(*group_cols).agg(
            F.approx_count_distinct(value_col, rsd).alias("estimate")
        )
    return (
        rows.distinct()
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("estimate"))
    )
