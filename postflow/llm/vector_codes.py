"""Vectors as short codes: each part of a vector is named by its nearest codebook entry.

Components become integers, so that sums, means and distances are exact and results don't
depend on how Spark deals out the rows. Codebooks are fitted by k-means rounds: every task
assigns its vectors and adds up what each entry got, Spark adds up the tasks' sums, and the
driver, which sees no more than those, moves the entries.

The nearest entry is found by Orchard's search. Every entry has a list of all entries, nearest
first. Going along the list of the best entry so far, a closer one is jumped to, and its list
is followed from the start; entries seen before are marked and not measured again. By the
triangle inequality, an entry more than twice as far from the best one as the vector is can't
be closer, so there the search ends. It runs for many vectors in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vector components are stored in steps of 1 / SCALE.
SCALE = 1024
#: Greatest size of a scaled component: squared distances then fit 64 bits.
_LARGEST = 2**26
#: List entries looked at in one step, and vectors searched in step.
_STRIDE, _BLOCK = 32, 4096


class Codebook:
    """Entries (one a row, integers) with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the nearest entry, of equally near ones the first, and its squared distance."""
        found = [self._search(points[n : n + _BLOCK]) for n in range(0, len(points), _BLOCK)]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.entries)
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), count), bool)
        seen[:, 0] = True
        at = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while len(active):
            places = at[active, None] + np.arange(_STRIDE)
            inside = places < count
            places = np.minimum(places, count - 1)
            entry = self.order[best[active, None], places]
            # Squared, twice the distance is four times; equally near entries still count.
            near = inside & (self.apart[best[active, None], places] <= 4 * distance[active, None])
            row, column = np.nonzero(near & ~seen[active[:, None], entry])
            who, what = active[row], entry[row, column]
            seen[who, what] = True
            measured = np.full(entry.shape, np.iinfo(np.int64).max)
            gap = points.take(who, axis=0) - self.entries.take(what, axis=0)
            measured[row, column] = np.einsum("ij,ij->i", gap, gap)
            least = measured.min(axis=1)
            first = np.where(measured == least[:, None], entry, count).min(axis=1)
            closer = (least < distance[active]) | ((least == distance[active]) & (first < best[active]))
            jump = active[closer]
            best[jump], distance[jump], at[jump] = first[closer], least[closer], 0
            at[active[~closer]] += _STRIDE
            # The list is at its end, or all that follows is too far.
            active = active[closer | near[:, -1]]
        return best, distance


def _integers(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of scaled integers, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(values * SCALE)
    if len(scaled) and np.abs(scaled).max() > _LARGEST:
        raise OverflowError(f"vector components must be smaller than {_LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size(vector_col) > 0) & finite)


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4,
) -> list[np.ndarray]:
    """One codebook for each of `parts` equal stretches of the vectors, as rows of integers.

    Codebooks start as the vectors with the `entries` smallest ids (null ids last, ties by
    vector) and take `rounds` rounds of k-means over all usable vectors. An entry moves to the
    mean of what it got, rounded down; one that got nothing stays. With fewer vectors than
    entries the codebooks are shorter, with none they are empty. Vectors must have one length,
    divisible by `parts`.
    """
    rows = usable_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return [np.zeros((0, 0), np.int64)] * parts
    books = np.split(_integers(first), parts, axis=1)
    width = books[0].shape[1]
    names = ["part", "entry", "n", *(f"s{n}" for n in range(width))]
    for _ in range(rounds):
        searched = [Codebook(book) for book in books]

        def add_up(batches: Iterator[pa.RecordBatch], searched: list[Codebook] = searched) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, len(first), 1 + width), np.int64)
            for batch in batches:
                for part, (book, points) in enumerate(zip(searched, np.split(_integers(batch.column("vector")), parts, axis=1))):
                    # Equal entries lie together, so that each is summed in one go.
                    entry, _ = book.nearest(points)
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    if len(used):
                        sums[part, used, 1:] += np.add.reduceat(points[order], starts, axis=0)
                        sums[part, used, 0] += np.diff(np.append(starts, len(entry)))
            part, entry = np.nonzero(sums[:, :, 0])
            columns = [part, entry, *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        totals = rows.select("vector").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
        for row in totals.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]]).collect():
            books[row.part][row.entry] = [row[f"s{n}"] // row.n for n in range(width)]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], vector_col: str = "embedding") -> DataFrame:
    """The usable rows of `vectors` with `codes`, the number of the nearest entry for each
    part, and `code_error`, the squared distances to them added up; the other columns stay.

    Rows with a null, empty or non-finite vector are left out.
    """
    searched = [Codebook(book) for book in books if len(book)]

    def assign(column: pa.Array) -> pa.Array:
        points = np.split(_integers(column), len(searched), axis=1)
        codes, errors = zip(*(book.nearest(part) for book, part in zip(searched, points)))
        offsets = np.arange(0, len(column) * len(searched) + 1, len(searched), dtype=np.int32)
        numbers = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.stack(codes, axis=1).ravel().astype(np.int32)))
        return pa.StructArray.from_arrays([numbers, pa.array(sum(errors))], names=["codes", "error"])

    found = F.arrow_udf(assign, "codes array<int>, error long")(vector_col)
    kept = usable_vectors(vectors, vector_col).select("*", found.alias("_found"))
    return kept.withColumns({"codes": F.col("_found.codes"), "code_error": F.col("_found.error")}).drop("_found")
