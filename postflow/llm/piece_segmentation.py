"""SentencePiece encoding with the N best segmentations, and exact decoding.

Pieces never reach over the start of a word, so the lattice of a text is a chain of small
word lattices. All distinct words of a slice go through a forward Viterbi pass together,
which gives each word's best and second-best score. The N best segmentations of the whole
text differ only in the N - 1 words that lose least by their second-best one. Just these
are searched further: the forward scores say exactly how good a path can become, so an A*
search from the word's end finishes the segmentations in order of score.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.llm.text_runs import RollingHash, Texts, mix, text_slices

#: In words of more bytes than this, an A* search could meet too many equal paths.
LONG = 256
ENCODING = "struct<ids:array<int>,score:double,alternatives:array<struct<score:double,changes:array<struct<start:int,end:int,ids:array<int>>>>>,restored:boolean>"
_SPACE = "▁".encode()

#: Texts are handled in slices of about this many bytes. Each distinct word of a slice is searched once,
SLICE = 1 << 19
#: and so many bytes of words at a time, which bounds the memory of the piece lattice.
LATTICE = 1 << 15


@dataclass
class Pieces:
    """A vocabulary: the bytes of each piece, its score (a log probability), and the ids of
    the 256 single bytes that spell what no piece covers."""

    texts: list[bytes]
    scores: np.ndarray
    single: np.ndarray

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A BPE model stores merge ranks instead of probabilities; these follow from the ranks by
    Zipf's law. Control pieces are never produced.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    texts, single = [], np.full(256, -1, np.int32)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(re.fullmatch(r"<0x(..)>", piece)[1], 16)] = i
        usable = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        texts.append(piece.encode().replace(_SPACE, b" ") if usable else b"")
    if (single < 0).any():
        raise ValueError("the model has no byte pieces, so it cannot restore every text")
    scores = np.array([model.get_score(i) for i in range(size)])
    used = np.array([bool(t) for t in texts])
    if (scores[used] == np.round(scores[used])).all():
        chance = 1 / (2.7 - scores[used])
        scores[used] = np.log(chance / chance.sum())
    scores[~used] = scores[used].min() - 10
    return Pieces([b if b or i not in single else bytes([int(np.flatnonzero(single == i)[0])]) for i, b in enumerate(texts)], scores, single)


class Segmenter:
    """Look-up tables of a vocabulary; each Python worker builds them once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        single = set(pieces.single.tolist())
        # A piece with a space behind another character would join two words.
        self.known = {t: i for i, t in enumerate(pieces.texts) if t and i not in single and not re.search(rb"[^ ] ", t)}
        self.lengths = sorted({len(t) for t in self.known})
        data = np.frombuffer(b"".join(self.known), np.uint8)
        ends = np.cumsum([len(t) for t in self.known])
        codes = self._codes(RollingHash(data.astype(np.uint64) + np.uint64(1)), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(codes)
        self.codes, self.ids = codes[order], np.fromiter(self.known.values(), np.int32)[order]
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[(self.codes >> np.uint64(44)).astype(np.int64)] = True
        self.found: dict[bytes, list] = {}

    @staticmethod
    def _codes(hashes: RollingHash, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(hashes.of(starts, ends) + (ends - starts).astype(np.uint64))

    def n_best(self, word: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The word's `n` best segmentations, best first (fewer if it has fewer)."""
        if len(word) > LONG:
            return self._n_best_of_long(word, n)
        if word in self.found:
            return self.found[word]
        scores, single = self.pieces.scores, self.pieces.single
        into: list[list[tuple[int, int, float]]] = [[]]
        forward = [0.0]
        for end in range(1, len(word) + 1):
            byte = int(single[word[end - 1]])
            steps = [(end - 1, byte, float(scores[byte]))]
            for length in self.lengths:
                if length > end:
                    break
                piece = self.known.get(word[end - length : end])
                if piece is not None:
                    steps.append((end - length, piece, float(scores[piece])))
            into.append(steps)
            forward.append(max(forward[a] + s for a, _, s in steps))
        best, agenda = [], [(-forward[-1], 0.0, len(word), ())]
        while agenda and len(best) < n:
            _, behind, at, ids = heapq.heappop(agenda)
            if at == 0:
                best.append((behind, ids))
                continue
            for start, piece, score in into[at]:
                heapq.heappush(agenda, (-(forward[start] + score + behind), score + behind, start, (piece, *ids)))
        if len(self.found) < 200_000:
            self.found[word] = best
        return best

    def _n_best_of_long(self, word: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The same by keeping the `n` best ways to each byte, in time linear in the word."""
        scores, single = self.pieces.scores.tolist(), self.pieces.single.tolist()
        ways: list[list[tuple[float, int, int, int]]] = [[(0.0, 0, 0, -1)]]
        for end in range(1, len(word) + 1):
            steps = [(end - 1, single[word[end - 1]])]
            for length in self.lengths:
                if length > end:
                    break
                piece = self.known.get(word[end - length : end])
                if piece is not None:
                    steps.append((end - length, piece))
            reached = [(way[0] + scores[piece], start, rank, piece) for start, piece in steps for rank, way in enumerate(ways[start])]
            ways.append(sorted(reached, reverse=True)[:n])
        best = []
        for score, at, rank, piece in ways[-1]:
            ids = [piece]
            while at:
                _, at, rank, piece = ways[at][rank]
                ids.append(piece)
            best.append((score, tuple(ids[::-1])))
        return best

    def viterbi(self, data: np.ndarray, hashes: RollingHash, starts: np.ndarray, ends: np.ndarray):
        """Best score, loss of the second-best, and best ids (flat, with bounds) of words.

        `hashes` are those of `data`. The search takes a step for each length up to the
        longest word's, so words of similar length should go together.
        """
        sizes = ends - starts
        base = np.concatenate([[0], np.cumsum(sizes + 1)])
        total = int(base[-1])
        place = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        left = np.repeat(ends, sizes) - place
        node = np.repeat(base[:-1] - starts, sizes) + place
        scores, single = self.pieces.scores, self.pieces.single
        first, last, piece = [node], [node + 1], [single[data[place]]]
        for length in self.lengths:
            at = np.flatnonzero(left >= length)
            codes = self._codes(hashes, place[at], place[at] + length)
            maybe = self.coarse[(codes >> np.uint64(44)).astype(np.int64)]
            at, codes = at[maybe], codes[maybe]
            where = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            right = self.codes[where] == codes
            first.append(node[at[right]]), last.append(node[at[right]] + length), piece.append(self.ids[where[right]])
        first, last, piece = map(np.concatenate, (first, last, piece))
        # Edges by how far their end is into its word, then by length: no node twice in a step.
        depth = last - np.repeat(base[:-1], sizes + 1)[last]
        step = depth * (max(self.lengths) + 1) + (last - first)
        order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")  # 16 bits sort fastest
        first, last, piece, step = first[order], last[order], piece[order], step[order]
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        best, second = np.full(total, -np.inf), np.full(total, -np.inf)
        came, by = np.zeros(total, np.int64), np.zeros(total, np.int32)
        best[base[:-1]] = 0
        gain = scores[piece]
        for a, b in zip(cuts[:-1], cuts[1:]):
            f, l, g = first[a:b], last[a:b], gain[a:b]
            old, new = best[l], best[f] + g
            second[l] = np.maximum(np.maximum(second[l], second[f] + g), np.minimum(old, new))
            better = new > old
            won = l[better]
            best[won], came[won], by[won] = new[better], f[better], piece[a:b][better]
        # Walk all words back from their ends at once.
        at, word, steps = base[1:] - 1, np.arange(len(starts)), []
        while len(at):
            going = at > base[word]
            at, word = at[going], word[going]
            steps.append((word, by[at]))
            at = came[at]
        words, ids = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(words[::-1], kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=len(starts)))])
        score = best[base[1:] - 1]
        return score, score - second[base[1:] - 1], ids[::-1][order], bounds


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[0], starts[0] + 1, ... (sizes[0] of them), starts[1], ..."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _word_starts(texts: Texts) -> np.ndarray:
    """Where words begin: at a text's start and at spaces behind other characters."""
    space = texts.data == 32
    opens = np.zeros(len(space), bool)
    opens[1:] = space[1:] & ~space[:-1]
    opens[texts.offsets[:-1]] = True
    return np.flatnonzero(opens)


def _alternatives(segmenter: Segmenter, words: list[tuple[bytes, int, int]], score: float, n: int) -> list[dict]:
    """The second to `n`-th best segmentations of a text, by changes of the given words."""
    best: list[tuple[float, tuple]] = [(0.0, ())]
    for word, start, end in words:
        options = segmenter.n_best(word, n)
        top = options[0][0]
        best = heapq.nlargest(n, (
            (loss + own - top, changes + ((start, end, ids),) if k else changes)
            for loss, changes in best for k, (own, ids) in enumerate(options)
        ), key=lambda x: x[0])
    return [
        {"score": score + loss, "changes": [{"start": s, "end": e, "ids": list(ids)} for s, e, ids in sorted(changes)]}
        for loss, changes in best[1:]
    ]


_ALTERNATIVES = pa.list_(pa.struct([
    ("score", pa.float64()),
    ("changes", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
]))


def _spelled(ids: pa.ListArray, pieces: Pieces) -> list[bytes]:
    """The texts that lists of ids spell, without the space that starts every text."""
    texts = pieces.texts
    sizes = np.array([len(t) for t in texts])
    starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8)
    flat, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    flat, offsets = flat[offsets[0] : offsets[-1]], offsets - offsets[0]
    out = data[_spread(starts[flat], sizes[flat])].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes[flat])])[offsets]
    return [out[a:b][1:] for a, b in zip(ends[:-1], ends[1:])]


def _encoded(column: pa.Array, segmenter: Segmenter, n: int) -> pa.Array:
    """The column's texts as `encode` returns them."""
    empty, space = (pa.scalar(x, pa.large_binary()) for x in (b"", b" "))
    column = pc.binary_join_element_wise(empty, pc.fill_null(column.cast(pa.large_binary()), empty), space)
    # Each slice becomes an Arrow array at once; Python objects for all rows would take far more.
    slices = [_encoded_slice(texts, segmenter, n) for texts in text_slices(column, SLICE)]
    fields = [("ids", pa.list_(pa.int32())), ("score", pa.float64()), ("alternatives", _ALTERNATIVES), ("restored", pa.bool_())]
    return pa.concat_arrays(slices) if slices else pa.array([], pa.struct(fields))


def _encoded_slice(texts: Texts, segmenter: Segmenter, n: int) -> pa.Array:
    starts = _word_starts(texts)
    ends = np.append(starts[1:], len(texts.data))
    hashes = RollingHash(texts.data.astype(np.uint64) + np.uint64(1))
    _, example, word = np.unique(Segmenter._codes(hashes, starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(ends[example] - starts[example], kind="stable")
    word, example = np.argsort(order)[word], example[order]
    part = np.cumsum(ends[example] - starts[example]) // LATTICE
    found = [segmenter.viterbi(texts.data, hashes, starts[e], ends[e]) for e in np.split(example, np.flatnonzero(np.diff(part)) + 1)]
    score, loss, ids = (np.concatenate(x) for x in list(zip(*found))[:3])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f[3]) for f in found]))])
    length = np.diff(bounds)[word]
    first = np.searchsorted(starts, texts.offsets)
    before, sums = np.concatenate([[0], np.cumsum(length)]), np.concatenate([[0.0], np.cumsum(score[word])])
    total = sums[first[1:]] - sums[first[:-1]]
    raw, losses, others = texts.data.tobytes(), loss[word], []
    for d, (a, b) in enumerate(zip(first[:-1], first[1:])):
        near = a + (np.argpartition(losses[a:b], n - 2)[: n - 1] if b - a > n - 1 else np.arange(b - a))
        chosen = [(raw[starts[w] : ends[w]], int(before[w] - before[a]), int(before[w + 1] - before[a])) for w in near.tolist()]
        others.append(_alternatives(segmenter, chosen, float(total[d]), n) if n > 1 else [])
    lists = pa.ListArray.from_arrays(pa.array(before[first].astype(np.int32)), pa.array(ids[_spread(bounds[:-1][word], length)].astype(np.int32)))
    restored = [back == raw[a + 1 : b] for back, a, b in zip(_spelled(lists, segmenter.pieces), texts.offsets[:-1], texts.offsets[1:])]
    columns = {"ids": lists, "score": pa.array(total), "alternatives": pa.array(others, _ALTERNATIVES), "restored": pa.array(restored, pa.bool_())}
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def encode(text: Column | str, pieces, n: int = 4) -> Column:
    """The text as piece ids, with its `n` best segmentations.

    `pieces` is a broadcast of `Pieces`. The result has `ids` and `score` of the best
    segmentation and up to n - 1 `alternatives` in falling order of score, each given by
    its `changes`: the ids from `start` to `end` (exclusive) of the best one are replaced.
    `restored` says that decoding the ids gave the text again, which is tried for every text.
    A null text counts as empty; an empty text is the one space that starts every text.
    """

    return F.arrow_udf(lambda column: _encoded(column, pieces.value.segmenter, n), ENCODING)(text)


def decode(ids: Column | str, pieces) -> Column:
    """The text that these ids spell; `decode(encode(text).ids)` is the text itself."""

    return F.arrow_udf(lambda column: pa.array(_spelled(column, pieces.value), pa.binary()).cast(pa.string()), "string")(ids)
