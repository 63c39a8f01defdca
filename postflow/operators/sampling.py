"""Repeatable random sampling, independent of how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def keep_with_probability(key_cols, fraction, seed: int) -> Column:
    """True for a pseudo-random ``fraction`` of rows, decided by a hash of the key.

    The same key and seed always give the same decision, whatever the partitioning
    or the order of rows, so reruns reproduce the sample exactly.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(_SCALE))
    return draw < (F.lit(fraction) if not isinstance(fraction, Column) else fraction) * _SCALE


def stratified_sample(
    df: DataFrame,
    strata_col: str,
    key_cols,
    fraction: float = 0.01,
    fractions: dict | None = None,
    seed: int = 42,
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` maps stratum values to probabilities; other strata use
    ``fraction``. Rows are identified by ``key_cols`` for a repeatable draw.
    """
    p = F.lit(fraction)
    for value, frac in (fractions or {}).items():
        p = F.when(F.col(strata_col) == F.lit(value), F.lit(frac)).otherwise(p)
    return df.filter(keep_with_probability(key_cols, p, seed))
