"""Words of many texts at once, as numpy arrays over an Arrow text column.

Arrow stores a column of texts as one byte buffer. Finding and hashing the words there
takes a few array passes instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The six characters that separate words: space, tab, line feed, vertical tab, form
#: feed and carriage return. `bytes.split()` uses the same ones.
SPACES = b" \t\n\x0b\x0c\r"
#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true at the given byte values."""
    flags = np.zeros(256, bool)
    flags[np.frombuffer(members, np.uint8)] = True
    return flags


NOT_SPACE = ~byte_set(SPACES)
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
#: Maps A-Z to a-z and keeps all other bytes.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Texts(NamedTuple):
    """Consecutive texts of a column: `offsets[i]:offsets[i + 1]` of `data` is text i,
    and `first` is the row of the column that text 0 comes from."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words; those of text i are `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about `size` bytes; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def find_words(texts: Texts, member: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of `member` bytes; none crosses from one text into the next."""
    inside = member[texts.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = texts.offsets[:-1] < texts.offsets[1:]
    at, last = texts.offsets[:-1][full], texts.offsets[1:][full] - 1
    opens[at], closes[last] = inside[at], inside[last]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = np.cumprod(have, dtype=np.uint64)
    return _powers[base][:n]


class RollingHash:
    """Rabin-Karp hashes of any ranges of a sequence, from prefix sums.

    The polynomial is taken modulo 2 ** 64; its base is odd, so shifting a range back to
    the start of the sequence is a multiplication by the inverse.
    """

    def __init__(self, values: np.ndarray, base: int = _BASE):
        self.inverse = pow(base, -1, 1 << 64)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * _power(base, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _power(self.inverse, len(self.sums))[starts]


def word_codes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit code for each word, equal for equal words."""
    data = LOWER[texts.data] if lower else texts.data
    hashes = RollingHash(data.astype(np.uint64) + np.uint64(1))
    return mix(hashes.of(words.starts, words.ends))


def code_of(word: str, lower: bool = False) -> int:
    """The code that `word_codes` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    texts = Texts(0, data, np.array([0, len(data)]))
    return int(word_codes(texts, Words(np.array([0]), np.array([len(data)]), np.array([0, 1])), lower)[0])
