"""Order MinHash fingerprints: document signatures that follow edit distance.

A text's k-mers (`words` consecutive words) are numbered by occurrence, so that the second
`a b c` differs from the first, and hashed. The hash range is cut into bins. In each bin
the two smallest k-mers are taken in the order in which they stand in the text, and the
pair is hashed. Two texts agree in a bin if they share these k-mers and their order, so
moved passages lower the likeness, as they raise the edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.llm.arrays import let, words_of

#: A packed k-mer: 40 bits of hash above 24 bits of position.
_POSITION = (1 << 24) - 1


def _pack(value: Column, position: Column) -> Column:
    return value.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position.cast("long").bitwiseAND(F.lit(_POSITION)))


def _numbered(kmers: Column) -> Column:
    """Packed (hash of k-mer and occurrence number, position) of each k-mer hash. The first
    occurrence keeps the k-mer's own hash."""

    def kmer(s: Column, i: Column) -> Column:
        return F.shiftright(F.get(s, i), 24)

    def count_runs(s: Column) -> Column:
        # Equal k-mers lie together in text order; each run counts from 0.
        first = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: ~kmer(s, i).eqNullSafe(kmer(s, i - 1)))
        return let(first, lambda f: F.flatten(F.transform(f, lambda start, j: F.transform(
            F.slice(s, start + 1, F.coalesce(F.get(f, j + 1), F.size(s)) - start),
            lambda x, n: F.when(n == 0, x).otherwise(_pack(F.xxhash64(F.shiftright(x, 24), n), x)),
        ))))

    def number(s: Column) -> Column:
        def alone(x: Column, i: Column) -> Column:
            own = F.shiftright(x, 24)
            return ~(own.eqNullSafe(kmer(s, i - 1)) | own.eqNullSafe(kmer(s, i + 1)))

        several = F.filter(s, lambda x, i: ~alone(x, i))
        return F.concat(F.filter(s, alone), let(several, lambda r: F.when(F.size(r) == 0, r).otherwise(count_runs(r))))

    packed = F.transform(kmers, _pack)
    repeats = F.size(F.array_distinct(kmers)) < F.size(kmers)
    return F.when(repeats, let(F.sort_array(packed), number)).otherwise(packed)


def edit_signature(text: Column | str, words: int = 5, bins: int = 32) -> Column:
    """An array of `bins` numbers from 0 to 65535, null where a bin has no k-mer.

    Equal texts have equal signatures. A text of fewer than `words` words is one k-mer; a
    null or blank text has nulls only. `bins` is a power of two. White space between words
    does not count.
    """
    width = bins.bit_length() - 1
    text = F.col(text) if isinstance(text, str) else text

    def kmers(h: Column) -> Column:
        whole = F.array(F.xxhash64(h))
        several = F.transform(F.sequence(F.lit(0), F.size(h) - words), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]))
        return F.when(F.size(h) == 0, F.array().cast("array<long>")).when(F.size(h) < words, whole).otherwise(several)

    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - width)

    def pairs(v: Column) -> Column:
        # Sorted by hash, a bin's k-mers lie together; its first two have another bin two places before.
        least = F.filter(v, lambda x, i: (i < 2) | (bin_of(F.get(v, i - 2)) != bin_of(x)))
        def hashed(two: Column) -> Column:
            ordered = F.sort_array(F.transform(two, lambda x: F.struct(x.bitwiseAND(_POSITION).alias("at"), F.shiftright(x, 24).alias("kmer"))))
            return F.when(F.size(two) > 0, F.xxhash64(ordered["kmer"]).bitwiseAND(0xFFFF).cast("int"))
        return let(least, lambda l: F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: let(F.filter(l, lambda x: bin_of(x) == b), hashed)))

    hashes = F.transform(words_of(text), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: let(kmers(h), lambda k: let(F.sort_array(_numbered(k)), pairs)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of bins in which two signatures agree, of those that either fills: 0 to 1.
    Two signatures without any k-mer are alike."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    filled = F.size(F.filter(both, lambda x: x["a"].isNotNull() | x["b"].isNotNull()))
    same = F.size(F.filter(both, lambda x: x["a"] == x["b"]))
    return F.when(filled == 0, F.lit(1.0)).otherwise(same / filled)
