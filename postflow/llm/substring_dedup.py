"""Removal of passages that occur more than once in a corpus.

Every window of `width` consecutive words gets a Rabin-Karp hash. Spark deals the hashes
out to buckets, each bucket finds those that occur more than once, and the documents get
back where their repeated windows start. Overlapping repeated windows merge into maximal
intervals, which are cut out.

What travels is packed. A task works through its documents in blocks of about
`BLOCK_WINDOWS` windows and numbers a block's windows in text order. A bucket receives
eight bytes of hash for a window and about one byte for its number, and answers with the
numbers of the repeated ones. A window that already repeats within its block is sent once
for all its copies, so a passage in a third of all documents costs a bucket one entry a
block.

A second, independent hash picks the bucket. The number of buckets grows with the corpus,
so both hashes together tell windows apart equally well at any size: the chance that a
window is mistaken for a repeated one stays near 1e-13.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.text_runs import RollingHash, find_words, mix, text_slices, word_codes

BLOCK_WINDOWS = 2_000_000
BUCKET_WINDOWS = 2_000_000
_SECOND_BASE = 0xD6E8FEB86659FD93

_PACKED = "block long, bucket int, hashes binary, numbers binary, keys binary, sizes binary, last boolean"
_FOUND = "block long, numbers binary, keys binary, sizes binary"


def _pack(rising: np.ndarray) -> bytes:
    """Rising numbers as steps, lowest bytes first: the zero bytes then lie together,
    where the shuffle's compression removes them."""
    return np.diff(rising, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype=np.int64)


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of those come first among equals."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    several, first = np.zeros(len(values), bool), np.zeros(len(values), bool)
    several[order[1:]] = same
    first[order[1:]] = ~same
    several[order[:-1]] |= same
    if len(order):
        first[order[0]] = True
    return several, several & first


def _windows(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("hashes", pa.binary()), ("numbers", pa.binary()), ("keys", pa.binary()), ("sizes", pa.binary()), ("last", pa.bool_())])
    hashes, homes, keys, sizes = [], [], [], []

    def block() -> pa.RecordBatch:
        value, home = np.concatenate(hashes), np.concatenate(homes)
        key, size = np.concatenate(keys), np.concatenate(sizes)
        name = int(mix(np.array([np.bitwise_xor.reduce(mix(key + np.arange(len(key), dtype=np.uint64)))])).view(np.int64)[0])
        several, first = _repeated(value)
        # What repeats here is known already: its numbers go along with the block's documents.
        rows = [(name, name % buckets, b"", _pack(np.flatnonzero(several)), key.tobytes(), size.astype("<u4").tobytes(), True)]
        for known, chosen in ((False, ~several), (True, first)):
            at = np.flatnonzero(chosen)
            at = at[np.argsort(home[at], kind="stable")]
            ends = np.searchsorted(home[at], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)):
                own = at[ends[b] : ends[b + 1]]
                rows.append((name, int(b), value[own].tobytes(), b"" if known else _pack(own), None, None, False))
        for parts in (hashes, homes, keys, sizes):
            parts.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    held = 0
    for batch in batches:
        key = batch.column("key").to_numpy().view(np.uint64)
        for texts in text_slices(batch.column("text")):
            words = find_words(texts)
            counts = np.diff(words.bounds)
            size = np.maximum(counts - width + 1, 0)
            if not size.any():
                continue
            codes = word_codes(texts, words)
            left = np.arange(len(codes)) - np.repeat(words.bounds[:-1], counts)
            starts = np.flatnonzero(left < np.repeat(size, counts))
            second = RollingHash(mix(codes), _SECOND_BASE).of(starts, starts + width)
            hashes.append(RollingHash(codes).of(starts, starts + width))
            homes.append(((mix(second) >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint32))
            keys.append(key[texts.first : texts.first + len(size)][size > 0])
            sizes.append(size[size > 0])
            held += len(starts)
            if held >= BLOCK_WINDOWS:
                yield block()
                held = 0
    if held:
        yield block()


def _meet(table: pa.Table) -> pa.Table:
    """Of one bucket's windows, the numbers of those that occur more than once."""
    rows = table.select(["block", "hashes", "numbers", "keys", "sizes", "last"]).to_pylist()
    out = [(r["block"], r["numbers"], r["keys"], r["sizes"]) for r in rows if r["last"]]
    sent = [r for r in rows if not r["last"]]
    if sent:
        values = [np.frombuffer(r["hashes"], np.uint64) for r in sent]
        several, _ = _repeated(np.concatenate(values))
        for r, mine in zip(sent, np.split(several, np.cumsum([len(v) for v in values])[:-1])):
            if r["numbers"] and mine.any():
                out.append((r["block"], _pack(_unpack(r["numbers"])[mine]), None, None))
    names = [("block", pa.int64()), ("numbers", pa.binary()), ("keys", pa.binary()), ("sizes", pa.binary())]
    return pa.table({n: pa.array([r[i] for r in out], t) for i, (n, t) in enumerate(names)})


def _give_back(table: pa.Table) -> pa.Table:
    """The repeated windows of one block, by document: word numbers at which they start."""
    rows = table.to_pylist()
    home = next(r for r in rows if r["keys"] is not None)
    keys, sizes = np.frombuffer(home["keys"], np.int64), np.frombuffer(home["sizes"], "<u4")
    numbers = np.unique(np.concatenate([_unpack(r["numbers"]) for r in rows if r["numbers"]] or [np.zeros(0, np.int64)]))
    ends = np.cumsum(sizes, dtype=np.int64)
    cuts = np.searchsorted(numbers, np.concatenate([[0], ends]))
    hit = np.flatnonzero(np.diff(cuts))
    starts = [_pack(numbers[cuts[d] : cuts[d + 1]] - (ends[d] - sizes[d])) for d in hit]
    return pa.table({"key": pa.array(keys[hit], pa.int64()), "starts": pa.array(starts, pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed, spans = [], [], [], []
        for text, starts in zip(batch.column("text").cast(pa.large_binary()), batch.column("starts")):
            words = (text.as_py() or b"").split()
            merged: list[tuple[int, int]] = []
            if starts.is_valid:
                at = _unpack(starts.as_py())
                gaps = np.flatnonzero(np.diff(at) > width)
                merged = list(zip(at[np.r_[0, gaps + 1]].tolist(), (at[np.r_[gaps, len(at) - 1]] + width).tolist()))
            counts.append(len(words))
            removed.append(sum(end - start for start, end in merged))
            for start, end in reversed(merged):
                del words[start:end]
            texts.append(b" ".join(words))
            spans.append([{"start": s, "end": e} for s, e in merged])
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kinds)],
            names=["id", "text", "n_words", "n_removed", "removed"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Cut every word covered by a window of `width` words that starts anywhere else too.

    Words are runs of anything but ASCII white space and are compared unchanged. Returns
    one row for each input row: `id_col`, `text` (the kept words, joined by one space),
    `n_words` and `n_removed` (before the cut, and cut) and `removed`, the cut intervals
    as word numbers, end exclusive. Windows are judged on the input: all copies of a
    passage go, the first one included.

    A null text counts as empty and gives an empty text. Rows that are repeated whole
    repeat each other's windows and so lose them. Ids may be null or repeated. Input
    columns besides the two named ones are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", "text", F.xxhash64("id", "text").alias("key"))
    # A word and its space take about six bytes.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / 6 / BUCKET_WINDOWS))
    starts = (
        rows.select("key", "text")
        .mapInArrow(lambda batches: _windows(batches, width, buckets), _PACKED)
        .groupBy("bucket").applyInArrow(_meet, _FOUND)
        .groupBy("block").applyInArrow(_give_back, "key long, starts binary")
        # Equal rows have equal keys and equal windows, whichever of them is asked.
        .groupBy("key").agg(F.first("starts").alias("starts"))
    )
    id_type = rows.schema["id"].dataType.simpleString()
    cut = rows.join(starts, "key", "left").select("id", "text", "starts").mapInArrow(
        lambda batches: _cut(batches, width),
        f"id {id_type}, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>",
    )
    return cut.withColumnRenamed("id", id_col)
