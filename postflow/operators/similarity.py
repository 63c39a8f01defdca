"""Exact top-k cosine similarity between sparse count vectors.

Rows are assigned to blocks by a hash of their id, and each block is packed into one
compact record. Every pair of blocks is multiplied once. A task gets some blocks for
each side, keeps for each of their rows the k best partners it has met, and returns them
at its end; a final ranking over those few candidates per row gives the exact top-k.

The work is quadratic in the number of rows, as exact all-pairs similarity is, but what
is stored and shuffled is not: each vector is written once and the tasks read the packed
blocks from there. No task holds more than a few dozen packed blocks, and no list of all
similar pairs is ever built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.session import RunTables

_BLOCK_SCHEMA = "block int, ids binary, terms array<string>, row binary, term binary, w binary"
_PAIR_SCHEMA = "id long, other long, similarity double"

# Similarities are ranked after rounding to this many decimals, so that equal
# cosines computed in different orders tie as they should.
_RANK_DECIMALS = 12
#: A task meets at most about this many blocks on each side.
_TASK_BLOCKS = 64


def _pack(pdf):
    """One record for the block's rows: unit vectors as positions of row and term and a weight."""
    import numpy as np
    import pandas as pd

    ids, row = np.unique(pdf["id"].to_numpy(), return_inverse=True)
    terms, term = np.unique(pdf["term"].to_numpy(), return_inverse=True)
    value = pdf["value"].to_numpy()
    norm = np.sqrt(np.bincount(row, value * value))[row]
    some = norm > 0
    # Entries that repeat an id and a term add up.
    cell, of = np.unique(row[some] * len(terms) + term[some], return_inverse=True)
    w = np.bincount(of, value[some] / norm[some], len(cell)).astype("f8")
    packed = ids.astype("i8"), (cell // len(terms)).astype("i4"), (cell % len(terms)).astype("i4"), w
    ids, row, term, w = (x.tobytes() for x in packed)
    return pd.DataFrame({"block": pdf["block"].iloc[:1], "ids": [ids], "terms": [terms], "row": [row], "term": [term], "w": [w]})


class _Block:
    """A block's rows and the best partners they have met so far."""

    def __init__(self, ids, terms, row, term, w, k: int):
        import numpy as np

        self.ids, self.terms, self.k = np.frombuffer(ids, "i8"), np.asarray(terms, dtype=object), k
        self.row, self.term, self.w = np.frombuffer(row, "i4"), np.frombuffer(term, "i4"), np.frombuffer(w, "f8")
        self.of, self.other, self.similarity = np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)
        self.least = np.full(len(self.ids), np.finfo("f8").tiny)  # what a partner must reach

    def columns(self, places, start: int, stop: int):
        """The weights of the terms whose `places` are from `start` to before `stop`."""
        import numpy as np

        place = places[self.term]
        here = (place >= start) & (place < stop)
        dense = np.zeros((len(self.ids), stop - start))
        dense[self.row[here], place[here] - start] = self.w[here]
        return dense

    def meet(self, others, similarities) -> None:
        """Keep the k best of the partners so far and `others`, whose ids ascend."""
        import numpy as np

        near = similarities >= self.least[:, None]
        if np.count_nonzero(near) > 4 * self.k * len(self.ids):
            # Of the k-th best similarity in the block, only the k smallest ids can count.
            near, similarities = np.ascontiguousarray(near), np.ascontiguousarray(similarities)
            keys = np.round(similarities, _RANK_DECIMALS)
            last = max(keys.shape[1] - self.k, 0)
            kth = np.partition(keys, last, axis=1)[:, last, None]
            equal = keys == kth
            near &= (keys > kth) | (equal & (np.cumsum(equal, axis=1, dtype="i4") <= self.k))
        # A transposed matrix is searched as it lies in memory.
        row, column = np.nonzero(near) if near.flags.c_contiguous else np.nonzero(near.T)[::-1]
        if not len(row):
            return
        of, other = np.concatenate([self.of, row]), np.concatenate([self.other, others[column]])
        similarity = np.concatenate([self.similarity, similarities[row, column]])
        order = np.lexsort((other, -np.round(similarity, _RANK_DECIMALS), of))
        of = of[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        order, of, rank = order[rank < self.k], of[rank < self.k], rank[rank < self.k]
        self.of, self.other, self.similarity = of, other[order], similarity[order]
        full = rank == self.k - 1
        # A little less, as similarities that tie may differ in their last digits.
        self.least[of[full]] = np.maximum(self.similarity[full] - 2 * 10.0**-_RANK_DECIMALS, np.finfo("f8").tiny)


def _products(left: _Block, right: _Block, column_chunk: int):
    """Cosines of all rows of two blocks, from the terms that both have."""
    import numpy as np

    _, at_left, at_right = np.intersect1d(left.terms, right.terms, assume_unique=True, return_indices=True)
    places = []
    for block, at in ((left, at_left), (right, at_right)):
        place = np.full(len(block.terms), -1)
        place[at] = np.arange(len(at))
        places.append(place)
    cosines = np.zeros((len(left.ids), len(right.ids)))
    for start in range(0, len(at_left), column_chunk):
        stop = min(start + column_chunk, len(at_left))
        cosines += left.columns(places[0], start, stop) @ right.columns(places[1], start, stop).T
    return cosines


def _best_partners(k: int, column_chunk: int):
    def run(batches):
        import numpy as np
        import pandas as pd

        blocks: dict[tuple[str, int], _Block] = {}

        def block(side: str, record) -> _Block:
            key = side, record[f"{side}_block"]
            if key not in blocks:
                blocks[key] = _Block(*(record[f"{side}_{c}"] for c in ("ids", "terms", "row", "term", "w")), k)
            return blocks[key]

        for batch in batches:
            for record in batch.to_dict("records"):
                left, right = block("a", record), block("b", record)
                cosines = _products(left, right, column_chunk)
                if record["a_block"] == record["b_block"]:
                    np.fill_diagonal(cosines, 0)
                else:
                    right.meet(left.ids, cosines.T)
                left.meet(right.ids, cosines)
        for x in blocks.values():
            yield pd.DataFrame({"id": x.ids[x.of], "other": x.other, "similarity": x.similarity})

    return run


def cosine_top_k(
    vectors: DataFrame,
    k: int = 5,
    block_rows: int = 2000,
    column_chunk: int = 4096,
) -> DataFrame:
    """For each id, its ``k`` most similar other ids by cosine, similarity above 0.

    ``vectors`` holds sparse entries ``id, term, value`` (at most one per id and
    term). Ties are broken by the smaller other id. Returns ``id, rank, other,
    similarity``.
    """
    spark = vectors.sparkSession
    tables = RunTables(spark, "cosine_top_k")
    entries, entries_path = tables.cut(vectors.filter("id IS NOT NULL").select("id", F.col("term").cast("string").alias("term"), F.col("value").cast("double").alias("value")))
    blocks = max(1, math.ceil(entries.select("id").distinct().count() / block_rows))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    packed, _ = tables.cut(entries.withColumn("block", block).groupBy("block").applyInPandas(_pack, _BLOCK_SCHEMA))
    tables.drop(entries_path)

    # Each of the parts squared is a task; a few for each core even out their lengths.
    parts = max(math.ceil(math.sqrt(4 * spark.sparkContext.defaultParallelism)), math.ceil(blocks / _TASK_BLOCKS))
    dealt = packed.repartition(min(parts, blocks))
    left = dealt.select(*[F.col(c).alias(f"a_{c}") for c in packed.columns])
    right = dealt.select(*[F.col(c).alias(f"b_{c}") for c in packed.columns])
    # Half of the pairs have the smaller block on the left, so that every task has some.
    swapped = (F.col("a_block") + F.col("b_block")) % 2 == 1
    once = F.when(swapped, F.col("a_block") > F.col("b_block")).otherwise(F.col("a_block") <= F.col("b_block"))
    pairs = left.join(right.hint("shuffle_replicate_nl"), once)
    candidates = pairs.mapInPandas(_best_partners(k, column_chunk), _PAIR_SCHEMA)
    order = Window.partitionBy("id").orderBy(
        F.round("similarity", _RANK_DECIMALS).desc(), F.col("other").asc()
    )
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("id", F.col("rank").cast("int"), "other", "similarity")
    )
