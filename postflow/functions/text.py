"""Text rules for post fields: placeholders, tags, save folders, hosts and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.columns import as_column
from postflow.schema import PLACEHOLDERS, SAVE_MARKER

# Outer white space, Unicode-aware.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def null_placeholder(col, text: str) -> Column:
    """Null when the value equals the placeholder exactly (case-sensitive)."""
    c = as_column(col)
    return F.when(c == F.lit(text), F.lit(None)).otherwise(c)


def null_placeholders(df, placeholders: dict | None = None):
    """Null each column's placeholder text; columns absent from ``df`` are skipped."""
    placeholders = PLACEHOLDERS if placeholders is None else placeholders
    present = {c: t for c, t in placeholders.items() if c in df.columns}
    return df.withColumns({c: null_placeholder(c, t) for c, t in present.items()})


def split_tags(col, sep: str = ",") -> Column:
    """Split a tag list on every separator; nothing trimmed, empty items kept."""
    return F.split(as_column(col), sep)


def strip_marker(col, text: str = SAVE_MARKER) -> Column:
    """Remove every occurrence of the marker text (case-sensitive)."""
    return F.replace(as_column(col), F.lit(text), F.lit(""))


def trim_space(col) -> Column:
    """Trim outer white space of any kind (spaces, tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(as_column(col), _OUTER_SPACE, "")


def tag_set(col, sep: str = ",") -> Column:
    """Normalised tags of one post: split, trimmed, lower-cased, empty items dropped,
    each tag once."""
    items = F.transform(F.split(as_column(col), sep), lambda t: F.lower(trim_space(t)))
    return F.array_distinct(F.filter(items, lambda t: F.length(t) > 0))


def normalize_text(col) -> Column:
    """Lower-case, collapse runs of white space into one space and trim."""
    collapsed = F.regexp_replace(F.lower(as_column(col)), _SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def url_host(col, placeholder: str = PLACEHOLDERS["image_src"]) -> Column:
    """Lower-cased host of a URL: the text between the first ``://`` and the next ``/``.

    Null for null values, for the placeholder and for text without ``://``.
    """
    c = as_column(col)
    at = F.locate("://", c)
    rest = F.substr(c, at + F.lit(3))
    host = F.lower(F.substring_index(rest, "/", 1))
    return F.when((at > 0) & (c != F.lit(placeholder)), host)


def save_folder(col, root: str = "/data/") -> Column:
    """The folder after a leading root (default ``/data/``) up to the next ``/``."""
    c = as_column(col)
    rest = F.substr(c, F.lit(len(root) + 1))
    return F.when(c.startswith(root), F.substring_index(rest, "/", 1))


def contains_word(col, word: str) -> Column:
    """True when the lower-cased text holds ``word`` with no letter or digit beside it."""
    import re

    pattern = r"(?U)(?<![\p{L}\p{N}])" + re.escape(word.lower()) + r"(?![\p{L}\p{N}])"
    return F.coalesce(F.lower(as_column(col)).rlike(pattern), F.lit(False))
