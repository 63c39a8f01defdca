"""Near-duplicate documents by SimHash, with exact Hamming search in vantage-point trees.

A document's fingerprint has a bit set where more than half of its shingle hashes have
it. Documents with equal fingerprints form a class at once; only distinct fingerprints
are searched. A vantage-point tree splits them at a vantage fingerprint v and a radius m
into an inner side (distance to v at most m) and an outer side. By the triangle
inequality two fingerprints within `max_bits` of each other on different sides both lie
near the boundary, so copying the inner side's rim to the outer side lets every such pair
meet. The upper levels, built from a small sample, deal the fingerprints out to shards;
each shard goes on splitting in memory until blocks are small enough to compare outright.
The search is exact whatever the vantage points are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.graph import connected_components
from postflow.session import RunTables

#: Fingerprints that one shard is meant for, before rims are copied.
SHARD_SIZE = 100_000
#: At most so many shards; beyond it shards grow instead, as the tree is broadcast.
MAX_SHARDS = 16_384
#: Fingerprints sampled for each shard to place the vantage points.
SAMPLE_PER_SHARD = 64
_BLOCK = 256
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text's `words`-word shingles, repeats included.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text with
    fewer words is one shingle, an empty text has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    starts, ends = starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = [joined[a:b] for a, b in zip(starts[k : k + _SHINGLES_AT_ONCE], ends[k : k + _SHINGLES_AT_ONCE])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(42)), np.uint64, len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.fromiter((simhash(t.as_py() or b"", words) for t in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(found.view(np.int64))], names=["id", "key", "fingerprint"])


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and boundary that make both sides clearly smaller than the whole;
    None if some vantage points were tried in vain."""
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        counts = np.bincount(_distance(points, vantage), minlength=65)
        inner = np.cumsum(counts)
        # Side sizes for a boundary m: distance <= m, and distance > m - radius.
        outer = len(points) - np.concatenate([np.zeros(radius, np.int64), inner])[:65]
        m = int(np.argmin(np.maximum(inner, outer)))
        if max(inner[m], outer[m]) <= 0.9 * len(points):
            return vantage, m
    return None


def _tree(sample: np.ndarray, shards: int, radius: int) -> list[tuple]:
    """The upper levels as nodes (vantage, m, inner child, outer child); a negative child
    is shard -child - 1. Children come after their parents."""
    nodes: list = []
    found = 0

    def grow(points: np.ndarray, leaves: int) -> int:
        nonlocal found
        cut = _split(points, radius) if leaves > 1 and len(points) > 8 else None
        if cut is None:
            found += 1
            return -found
        at, (vantage, m) = len(nodes), cut
        nodes.append(None)
        d = _distance(points, vantage)
        inner = grow(points[d <= m], leaves // 2)
        nodes[at] = (vantage, m, inner, grow(points[d > m], leaves - leaves // 2))
        return at

    grow(sample, shards)
    return nodes


def _deal(batches: Iterator[pa.RecordBatch], tree: list[tuple], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        todo = [(0 if tree else -1, batch.column("fingerprint").to_numpy().view(np.uint64))]
        while todo:
            node, points = todo.pop()
            if not len(points):
                continue
            if node < 0:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), -node - 1, np.int32)), pa.array(points.view(np.int64))], names=["shard", "fingerprint"])
                continue
            vantage, m, inner, outer = tree[node]
            d = _distance(points, vantage).astype(np.int16)
            todo += [(inner, points[d <= m]), (outer, points[d > m - radius])]


def _forest(near: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same points as the matrix `near` does, one a point at most."""
    label = np.arange(len(points))
    while True:
        least = np.where(near, label[None, :], len(points)).min(1)
        least = np.minimum(label, least)
        if (least == label).all():
            rest = label != np.arange(len(points))
            return points[rest], points[label[rest]]
        label = least


def linked(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of distinct fingerprints at most `radius` bits apart that connect all
    fingerprints which such pairs connect."""
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    todo = [np.unique(points)]
    while todo:
        points = todo.pop()
        cut = _split(points, radius) if len(points) > _BLOCK else None
        if cut:
            d = _distance(points, cut[0]).astype(np.int16)
            todo += [points[d <= cut[1]], points[d > cut[1] - radius]]
            continue
        # Small, or so dense that no boundary helps: compare block by block.
        for i in range(0, len(points), _BLOCK):
            block = points[i : i + _BLOCK]
            near = np.bitwise_count(block[:, None] ^ block[None, :]) <= radius
            if near.sum() > len(block):
                a, b = _forest(near, block)
                left.append(a), right.append(b)
            for j in range(i + _BLOCK, len(points), _BLOCK):
                a, b = np.nonzero(np.bitwise_count(block[:, None] ^ points[None, j : j + _BLOCK]) <= radius)
                left.append(block[a]), right.append(points[j + b])
    return np.concatenate(left), np.concatenate(right)


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, max_bits: int) -> DataFrame:
    """id, key (of the row's id and text), fingerprint, component (its smallest
    fingerprint) and component_id (its smallest id) of every row."""
    tables = RunTables(docs.sparkSession, "simhash_dedup")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", "text", _row_key("id", "text").alias("key"))
    id_type = rows.schema["id"].dataType.simpleString()
    marked, _ = tables.cut(
        rows.mapInArrow(lambda batches: _fingerprints(batches, words), f"id {id_type}, key long, fingerprint long")
    )
    classes, _ = tables.cut(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    points = classes.select("fingerprint")
    count = points.count()
    shards = min(MAX_SHARDS, math.ceil(count / SHARD_SIZE))
    tree: list[tuple] = []
    if shards > 1:
        one_in = max(1, count // (shards * SAMPLE_PER_SHARD))
        sample = points.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0).collect()
        tree = _tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), shards, max_bits)

    def search(table: pa.Table) -> pa.Table:
        a, b = linked(table.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = (
        points.mapInArrow(lambda batches: _deal(batches, tree, max_bits), "shard int, fingerprint long")
        .groupBy("shard").applyInArrow(search, "a long, b long")
    )
    linked_to = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = classes.join(linked_to, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint")


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of `max_bits`.

    Returns `id_col`, `fingerprint` (long, the 64 bits of the SimHash) and `component_id`,
    the smallest id that the document reaches, itself included: one row for each input row.

    Texts that are null, empty or white space have fingerprint 0 and link like any other.
    A null id takes part in its group but never names it, unless no member has an id; then
    `component_id` is null. Other input columns are ignored.
    """
    groups = _grouped(docs, id_col, text_col, words, max_bits)
    return groups.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one document of each near-duplicate group, as `near_duplicate_groups` finds them.

    The one with the smallest id stays, with all its columns; rows without an id stay only
    if their group has no other. Of rows with the same id and text, one stays.
    """
    groups = _grouped(docs, id_col, text_col, words, max_bits)
    keep = groups.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    keyed = docs.withColumn("_row_key", _row_key(id_col, text_col))
    kept = keyed.join(keep.select(F.col("first.key").alias("_row_key")), "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).drop("_row_key")
