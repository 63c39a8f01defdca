"""Cleaning by rules, lines first: bad lines go, then documents that lost too much.

Each line is judged alone. It goes if it doesn't end like a sentence, looks like a menu, or
holds a standing phrase of web pages or more symbols or capitals than prose does. A page
with a menu above good prose so loses the menu only. A document is rejected if the lines
that stay hold too small a part of its words, or if the whole text is too short or repeats
itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
#: What a sentence ends with; quotation marks and brackets may follow.
SENTENCE_END = re.compile(r"[.!?:;…。！？।؟]['\"”’»)\]]*\s*$")
#: Signs that stand between the entries of a menu or a breadcrumb trail.
SEPARATORS = frozenset("| / > » › • · — - – * →".split())
#: Standing phrases of web pages, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "accept all cookies", "use of cookies", "uses cookies", "cookie policy",
    "privacy policy", "terms of use", "terms of service", "enable javascript", "lorem ipsum", "click here", "read more",
    "sign up for", "log in to", "subscribe to our", "follow us on", "skip to content", "skip to main content", "back to top",
)


class Limits(NamedTuple):
    """The thresholds; shares are parts of 1."""

    least_words: int = 50  #: shorter documents are rejected
    repeated: float = 0.5  #: share of words in repeated three-word windows that is still good
    separators: float = 0.2  #: from this share of separators on, a line is a menu
    symbols: float = 0.3  #: lines with symbols in more of their words go
    capitals: float = 0.6  #: lines of three words or more with more of them in capitals go
    lost: float = 0.5  #: documents whose removed lines hold more of their words are rejected


def line_fault(line: str, words: list[str], limits: Limits = Limits()) -> str | None:
    """The first rule that a line with these words breaks, or None."""
    if not SEPARATORS.isdisjoint(words) and sum(w in SEPARATORS for w in words) >= limits.separators * len(words):
        return "navigation"
    lower = line.lower()
    if any(phrase in lower for phrase in BOILERPLATE):
        return "boilerplate"
    if SYMBOLS.search(line) and sum(SYMBOLS.search(w) is not None for w in words) > limits.symbols * len(words):
        return "symbols"
    if len(words) >= 3 and sum(map(str.isupper, words)) > limits.capitals * len(words):
        return "capitals"
    return None if SENTENCE_END.search(line) else "punctuation"


def _numbered(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def repeated_words(words: list[str], width: int = 3) -> int:
    """How many words lie in a window of `width` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    ids: dict[str, int] = {}
    codes = np.fromiter([ids.setdefault(w, len(ids)) for w in words], np.int64, len(words))
    windows = codes[: len(codes) - width + 1]
    for n in range(1, width):
        # Numbered anew where the next product could leave 64 bits, so windows stay exact.
        if len(ids) ** (n + 1) >= 1 << 62:
            windows = _numbered(windows)
        windows = windows * len(ids) + codes[n : n + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for n in range(width):
        covered[starts + n] = True
    return int(covered.sum())


_RESULT = pa.schema([
    ("text", pa.string()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("n_kept_words", pa.int64()),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("faults", pa.map_(pa.string(), pa.int64())),
])


def judge(text: str, limits: Limits = Limits()) -> dict:
    """One text's cleaned form, its counts and the verdict, as `clean_by_rules` returns them."""
    words, good, seen, faults, repeated_lines, kept_words = [], [], set(), {}, 0, 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        fault = line_fault(line, own, limits) if own else None
        if own:
            repeated_lines += line in seen
            seen.add(line)
        if fault:
            faults[fault] = faults.get(fault, 0) + 1
        else:
            good.append(line)
            kept_words += len(own)
        words += own
    again = repeated_words(words)
    failed = len(words) < limits.least_words or again > limits.repeated * len(words)
    return {
        "text": "\n".join(good), "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": len(SYMBOLS.findall(text)), "n_dup_lines": repeated_lines, "n_repeat_words": again,
        "n_kept_words": kept_words, "base_failed": failed,
        "kept": not failed and len(words) - kept_words <= limits.lost * len(words), "faults": list(faults.items()),
    }


def clean_by_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Judge every document, line by line and then as a whole.

    Returns a row for each input row: `id_col`; `text` without its bad lines; `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines` (lines equal to an earlier one) and
    `n_repeat_words` of the whole text; `n_kept_words` in the lines that stay; `base_failed`,
    true if the text is too short or repeats itself; `kept`, the verdict; and `faults`, the
    lines removed by each rule.

    A null text counts as empty, and an empty one is rejected as too short. Ids may be null
    or repeated; repeated rows get the same verdict. Other columns are ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py() or "", limits) for text in batch.column("text")]
            columns = pa.RecordBatch.from_pylist(found, schema=_RESULT).columns
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *_RESULT.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_kept_words long"
    judged = rows.mapInArrow(
        apply, f"id {rows.schema['id'].dataType.simpleString()}, text string, {counts}, base_failed boolean, kept boolean, faults map<string,long>"
    )
    return judged.withColumnRenamed("id", id_col)
