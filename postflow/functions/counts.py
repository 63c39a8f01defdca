"""Follower-count text to numbers.

Clients send follower counts as text such as ``523``, ``12k``, ``1.5k`` or ``4.1M``.
Two rules exist:

* ``scaled_count`` is the exact rule: an optional fraction and a ``k``/``M``/``B``
  suffix in any case, scaled with decimal arithmetic (``4.1M`` is 4,100,000, which
  double arithmetic would get wrong) and truncated to a whole number.
* ``legacy_count`` is the rule the serving table has always been filled with:
  each ``k``, ``M`` and ``B`` is replaced by zeros, then the text is cast leniently
  to a 32-bit integer, so ``1.5k`` gives 1 and ``10K`` or ``3B`` give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.columns import as_column

# Digits with an optional fraction and an optional magnitude suffix.
SCALED_PATTERN = r"^([0-9]{1,12}(?:[.][0-9]{1,9})?)([kKmMbB]?)\z"

# A leniently castable integer: optional sign, digits, optional dropped fraction.
LENIENT_INT_PATTERN = r"^ *([+-]?)([0-9]*)([.][0-9]*)? *\z"

# Legacy suffix replacements, applied in this order and case-sensitively.
LEGACY_SUFFIXES = (("k", "000"), ("M", "000000"), ("B", "000000000"))


def scaled_count(col) -> Column:
    """Exact follower count as bigint, or null for any text the rule does not accept."""
    text = F.trim(as_column(col))
    number = F.regexp_extract(text, SCALED_PATTERN, 1).try_cast("decimal(21,9)")
    suffix = F.upper(F.regexp_extract(text, SCALED_PATTERN, 2))
    scale = (
        F.when(suffix == "K", F.lit(1000))
        .when(suffix == "M", F.lit(1000000))
        .when(suffix == "B", F.lit(1000000000))
        .otherwise(F.lit(1))
        .cast("decimal(10,0)")
    )
    return F.when(text.rlike(SCALED_PATTERN), F.floor(number * scale).try_cast("bigint"))


def lenient_int(col) -> Column:
    """Cast text to int the way a non-ANSI cast does: spaces trimmed, fraction dropped.

    Text that is not a number, and numbers beyond 32 bits, give null.
    """
    text = as_column(col)
    sign = F.regexp_extract(text, LENIENT_INT_PATTERN, 1)
    digits = F.regexp_extract(text, LENIENT_INT_PATTERN, 2)
    fraction = F.regexp_extract(text, LENIENT_INT_PATTERN, 3)
    has_digit_or_dot = (F.length(digits) > 0) | (F.length(fraction) > 0)
    return F.when(
        text.rlike(LENIENT_INT_PATTERN) & has_digit_or_dot,
        F.concat(sign, F.lit("0"), digits).try_cast("int"),
    )


def legacy_count(col) -> Column:
    """Follower count under the serving table's legacy rule, as int."""
    text = as_column(col)
    for suffix, zeros in LEGACY_SUFFIXES:
        text = F.replace(text, F.lit(suffix), F.lit(zeros))
    return lenient_int(text)


def parse_count(col, mode: str = "scaled") -> Column:
    """Follower count by the named rule: ``scaled`` (default) or ``compat`` (legacy)."""
    if mode == "scaled":
        return scaled_count(col)
    if mode in ("compat", "legacy"):
        return legacy_count(col)
    raise ValueError(f"unknown count mode {mode!r}")
