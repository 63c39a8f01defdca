"""Documents that contain benchmark questions, verbatim or with other numbers and names.

Texts turn into templates: numbers, names and units become typed placeholders, all other
words are lower-cased. A capital marks a name, at the start of a sentence only if the texts do not
usually write the word small. Windows of a benchmark item's template are joined with the same
windows of the documents by their hash. Where windows meet, the values behind the
placeholders must match one to one throughout a stretch: a question about Ann with 3
apples may return as Bob with 5, but not as Bob and Tom by turns.

Most document windows occur in no benchmark item. A bitmap of the item windows' hashes,
of fixed size whatever the benchmark holds, lets a task drop nearly all of them before
anything is shuffled; it never drops a window that an item has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from postflow.llm.text_runs import LOWER, RollingHash, Texts, byte_set, code_of, find_words, mix, text_slices
from postflow.session import RunTables

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l cl s sec min h hr hz khz mhz ghz kb mb gb tb "
    "w kw mw v kv a pa bar psi j kj cal kcal c f k percent pct usd eur gbp "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms ton tons tonne tonnes ounce ounces pound pounds liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros degree degrees"
).split()
_TOKEN = byte_set(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
_DIGIT, _CAPITAL, _STOP = byte_set(b"0123456789"), byte_set(bytes(range(65, 91))), byte_set(b".!?\n")
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)
#: Items with fewer words cannot be told from ordinary text.
MIN_WORDS = 5
#: Bits of a bitmap, as a power of two, and the longs in one of its blocks.
_BITS, _BLOCK = 26, 4096


class _Tokens(NamedTuple):
    """The words of a slice of texts: a code for each, and which are what."""

    bounds: np.ndarray
    value: np.ndarray
    number: np.ndarray
    capital: np.ndarray
    opening: np.ndarray


def _tokens(texts: Texts) -> _Tokens:
    data = texts.data.copy()
    # A comma or point between two digits belongs to the number.
    inner = np.zeros(len(data), bool)
    inner[1:-1] = ((data[1:-1] == 44) | (data[1:-1] == 46)) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    edges = texts.offsets[1:-1]
    inner[edges[edges > 0] - 1] = False
    inner[edges[edges < len(data)]] = False
    data[inner] = 128
    texts = texts._replace(data=data)
    words = find_words(texts, _TOKEN)
    value = mix(RollingHash(LOWER[data].astype(np.uint64) + np.uint64(1)).of(words.starts, words.ends))
    head = data[words.starts]
    sentence = np.cumsum(_STOP[data], dtype=np.int64)[words.starts]
    opening = np.ones(len(head), bool)
    opening[1:] = sentence[1:] != sentence[:-1]
    opening[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    second = data[np.minimum(words.starts + 1, len(data) - 1)]
    capital = _CAPITAL[head] | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    return _Tokens(words.bounds, value, _DIGIT[head], capital, opening)


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, and how much more often it is written small than with a capital within sentences."""
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = _tokens(texts)
            told = ~words.number & ~(words.capital & words.opening)
            word, place = np.unique(words.value[told], return_inverse=True)
            small = np.bincount(place, np.where(words.capital[told], -1, 1), len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(small)], names=["word", "small"])


def _packed(table: pa.Table) -> pa.Table:
    """One block of a bitmap as bytes, from the rows that have bits."""
    bits = np.zeros(_BLOCK, np.int64)
    bits[table["place"].to_numpy() % _BLOCK] = table["bits"].to_numpy()
    return pa.table({"block": table["place"].to_numpy()[:1] // _BLOCK, "bits": [bits.tobytes()]})


def _bitmap(frame: DataFrame, column: str) -> np.ndarray:
    """A bit for the low end of each hash in `column`; the driver gets at most 256 blocks of bytes."""
    bit = F.col(column).bitwiseAND((1 << _BITS) - 1)
    places = frame.groupBy(F.shiftright(bit, 6).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")
    )
    blocks = places.groupBy(F.expr(f"place div {_BLOCK}")).applyInArrow(_packed, "block long, bits binary")
    bitmap = np.zeros(1 << (_BITS - 6), np.int64)
    for block, bits in blocks.toLocalIterator():
        bitmap[block * _BLOCK : (block + 1) * _BLOCK] = np.frombuffer(bits, np.int64)
    return bitmap.view(np.uint64)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << _BITS) - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _templates(batches: Iterator[pa.RecordBatch], widths: list[int], small: np.ndarray, bitmap: np.ndarray | None, items: bool) -> Iterator[pa.RecordBatch]:
    """Template windows: key, word number, hash, the values behind placeholders (0 for
    plain words), and the number of words in the text. `small` marks words usually written
    small, `bitmap` the windows to keep."""
    units = np.sort(np.array([code_of(u) for u in UNITS], np.uint64))
    for batch in batches:
        keys = batch.column("key")
        for texts in text_slices(batch.column("text")):
            words = _tokens(texts)
            value, number, counts = words.value, words.number, np.diff(words.bounds)
            n = len(value)
            if not n:
                continue
            unit = np.zeros(n, bool)
            after = np.flatnonzero(number[:-1]) + 1
            unit[after] = np.isin(value[after], units) & ~number[after]
            name = words.capital & ~(words.opening & _marked(small, value)) & ~number & ~unit
            slot = number | unit | name
            code = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, value)))
            held = np.where(slot, value, np.uint64(0)).view(np.int64)
            plain = np.concatenate([[0], np.cumsum(~slot)])
            hashes, exact, row = RollingHash(code), RollingHash(value), np.repeat(np.arange(len(counts)), counts)
            left = counts[row] - (np.arange(n) - words.bounds[:-1][row])
            for width in widths:
                # An item shorter than the usual window is one window of its own length.
                fits = (left >= width) & ((counts[row] == width) | (width == widths[0]) | (not items))
                at = np.flatnonzero(fits)
                # Few plain words would make a template of many texts: there the values must agree.
                telling = 2 * (plain[at + width] - plain[at]) >= width
                window = mix(np.where(telling, hashes.of(at, at + width), ~exact.of(at, at + width)) + np.uint64(width))
                if bitmap is not None:
                    hit = _marked(bitmap, window)
                    at, window = at[hit], window[hit]
                if not len(at):
                    continue
                values = held[(at[:, None] + np.arange(width)).ravel()]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(texts.first + row[at])), pa.array((at - words.bounds[:-1][row[at]]).astype(np.int32)),
                        pa.array(window.view(np.int64)), pa.array(counts[row[at]].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width, dtype=np.int32)), pa.array(values)),
                    ],
                    names=["key", "at", "window", "words", "held"],
                )


def _one_to_one(pairs: set[tuple[int, int]]) -> bool:
    return len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})


def _covered(hits: list[dict]) -> int:
    """Item words covered by stretches whose values match one to one."""
    stretches = defaultdict(list)
    for h in hits:
        stretches[h["at"] - h["item_at"]].append(h)
    covered: set[int] = set()
    for stretch in stretches.values():
        pairs: set[tuple[int, int]] = set()
        own: set[int] = set()
        longest: set[int] = set()
        for h in sorted(stretch, key=lambda h: h["item_at"]):
            more = {(a, b) for a, b in zip(h["item_held"], h["held"]) if a or b}
            if not _one_to_one(pairs | more):
                # The values break with those before: only the longest part counts.
                pairs, own = set(), set()
                if not _one_to_one(more):
                    continue
            pairs |= more
            own |= set(range(h["item_at"], h["item_at"] + len(h["held"])))
            longest = max(longest, own, key=len).copy()
        covered |= longest
    return len(covered)


@F.arrow_udf(IntegerType())
def _covered_words(hits: pa.Array) -> pa.Array:
    return pa.array([_covered(h) for h in hits.to_pylist()], pa.int32())


def _matches(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str, width: int, min_coverage: float) -> DataFrame:
    """key (of a document's id and text), id, item_id and coverage of each match."""
    tables = RunTables(docs.sparkSession, "decontamination")
    widths = [width, *range(MIN_WORDS, width)]
    kind = "at int, window long, words int, held array<long>"
    items = benchmark.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text"))
    item_type = items.schema["key"].dataType.simpleString()
    texts = docs.select(F.col(text_col).alias("text")).union(items.select("text"))
    spelled = texts.mapInArrow(_spellings, "word long, small long").groupBy("word").agg(F.sum("small").alias("small"))
    small = docs.sparkSession.sparkContext.broadcast(_bitmap(spelled.filter("small > 0"), "word"))
    items, _ = tables.cut(items.mapInArrow(lambda b: _templates(b, widths, small.value, None, True), f"key {item_type}, {kind}"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(items, "window"))
    short = [r[0] for r in items.filter(F.col("words") < width).select("words").distinct().collect()]
    rows = docs.select(F.struct(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id")).alias("key"), F.col(text_col).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(lambda b: _templates(b, [width, *sorted(short)], small.value, bitmap.value, False), f"key {key_type}, {kind}")
    theirs = items.select(F.col("key").alias("item_id"), "window", F.col("at").alias("item_at"), F.col("held").alias("item_held"), F.col("words").alias("item_words"))
    met = found.drop("words").join(theirs, "window").groupBy("key", "item_id", "item_words").agg(
        F.collect_set(F.struct("at", "item_at", "held", "item_held")).alias("hits")
    )
    covered = met.select("key", "item_id", (_covered_words("hits") / F.col("item_words")).alias("coverage"))
    return covered.filter(F.col("coverage") >= min_coverage).select("key.row", "key.id", "item_id", "coverage")


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", width: int = 8, min_coverage: float = 0.5,
) -> DataFrame:
    """Documents that hold at least `min_coverage` of a benchmark item's words, in template
    windows of `width` words whose placeholder values match one to one.

    Returns `id_col` and `items`, an array of (item_id, coverage) in order of item_id, for
    contaminated documents only. Words are runs of letters and digits; a number keeps its
    commas and points. Windows with plain words in fewer than half of their places must agree in
    every word. Items of fewer than `MIN_WORDS` words, null or empty
    texts match nothing. Rows with the same id and text give one row; rows that share only
    the id are judged apart.
    """
    found = _matches(docs, benchmark, id_col, text_col, item_col, item_text_col, width, min_coverage)
    grouped = found.groupBy("row", "id").agg(F.sort_array(F.collect_set(F.struct("item_id", "coverage"))).alias("items"))
    return grouped.select(F.col("id").alias(id_col), "items")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """The documents, all columns and repeated rows kept, without the contaminated ones."""
    options = {"item_col": "item_id", "item_text_col": "text", "width": 8, "min_coverage": 0.5} | options
    found = _matches(docs, benchmark, id_col, text_col, **options).select(F.col("row").alias("_row_key")).distinct()
    return docs.withColumn("_row_key", F.xxhash64(id_col, text_col)).join(found, "_row_key", "left_anti").drop("_row_key")
