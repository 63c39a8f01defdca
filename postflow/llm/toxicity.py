"""Toxic spans tagged by a linear-chain conditional random field, summed up per document.

Labels exist for whole documents only. Words and word beginnings that occur in toxic
documents far more often than in others (a likelihood-ratio test) label the tokens of a
sample of labelled documents; on these a two-state chain is trained by maximum
likelihood. Forward-backward gives each word its probability of being toxic in context.
A document's score is a logistic function of the sum, density and maximum of these
probabilities, fitted on the part of the sample that chose no features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.text_runs import (
    LETTERS, LOWER, RollingHash, Texts, byte_set, find_words, mix, text_slices,
)

#: Lengths in bytes of the word beginnings that serve as features beside whole words.
PREFIXES = (4, 5, 6, 7, 8)
#: A feature needs so many toxic documents and this likelihood ratio (2 ln) to count.
MIN_DOCS = 5
MIN_RATIO = 24.0
#: Features are judged in so many parts, since those of the whole sample take much memory at once.
PARTS = 8
_STOPS = byte_set(b".!?\n")
#: Longer sentences are cut into chains of so many words.
_LONGEST_CHAIN = 512
SPAN_TYPE = "array<struct<start:int,end:int>>"


@dataclass
class ToxicityModel:
    """Sorted feature codes and their weights, the word bias, the transition scores between
    clean (0) and toxic (1) words, and the logistic weights of the document score."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray


@dataclass
class _Tokens:
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    chains: np.ndarray  # first word of each chain, and the number of words at the end


def _tokens(texts: Texts) -> _Tokens:
    words = find_words(texts, LETTERS)
    n = len(words.starts)
    sentence = np.cumsum(_STOPS[texts.data], dtype=np.int64)[words.starts] if n else np.zeros(0, np.int64)
    new = np.ones(n, bool)
    new[1:] = sentence[1:] != sentence[:-1]
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, n))
    if (lengths > _LONGEST_CHAIN).any():
        within = np.arange(n) - np.repeat(first, lengths)
        first = np.flatnonzero(within % _LONGEST_CHAIN == 0)
    return _Tokens(words.starts, words.ends, words.bounds, np.append(first, n))


def _features(texts: Texts, tokens: _Tokens):
    """(word numbers, feature codes) for whole words and for each length of beginnings."""
    hashes = RollingHash(LOWER[texts.data].astype(np.uint64) + np.uint64(1))
    yield np.arange(len(tokens.starts)), mix(hashes.of(tokens.starts, tokens.ends))
    for size in PREFIXES:
        long = np.flatnonzero(tokens.ends - tokens.starts >= size)
        starts = tokens.starts[long]
        yield long, mix(hashes.of(starts, starts + size) + np.uint64(size))


def _look_up(codes: np.ndarray, known: np.ndarray, coarse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes are known, and at which place each of those is in `known`."""
    at = np.flatnonzero(coarse[(codes & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, codes[at]), len(known) - 1)
    right = known[place] == codes[at]
    return at[right], place[right]


def _coarse(known: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << 16, bool)
    flags[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    return flags


def _marginals(
    chains: np.ndarray, emission: np.ndarray, moves: np.ndarray, with_moves: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 for each word, by forward-backward over all chains side by
    side, and if asked for each chain's expected number of moves between states."""
    starts, lengths = chains[:-1], np.diff(chains)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # chains longer than t
    odds, step = np.exp(np.clip(emission, -30, 30)), np.exp(moves)
    forward = np.empty(len(emission))
    f1 = np.zeros(len(starts))
    for t in range(longest):
        k = active[t]
        at = starts[:k] + t
        one = odds[at]
        if t:
            p = f1[:k]
            zero = (1 - p) * step[0, 0] + p * step[1, 0]
            one = one * ((1 - p) * step[0, 1] + p * step[1, 1])
        else:
            zero = 1.0
        f1 = one / (zero + one)
        forward[at] = f1
    result, pairs = forward.copy(), np.zeros((len(starts), 2, 2))
    b1 = np.full(len(starts), 0.5)  # of the word behind: its share of the backward weight
    for t in range(longest - 2, -1, -1):
        k = active[t + 1]
        at = starts[:k] + t
        ahead = odds[at + 1] * b1[:k]
        behind = 1 - b1[:k]
        p = forward[at]
        to0, to1 = step[0, 0] * behind + step[0, 1] * ahead, step[1, 0] * behind + step[1, 1] * ahead
        toxic, both = p * to1, (1 - p) * to0 + p * to1
        result[at] = toxic / both
        if with_moves:
            pairs[:k, 0, 0] += (1 - p) * step[0, 0] * behind / both
            pairs[:k, 0, 1] += (1 - p) * step[0, 1] * ahead / both
            pairs[:k, 1, 0] += p * step[1, 0] * behind / both
            pairs[:k, 1, 1] += p * step[1, 1] * ahead / both
        b1[:k] = to1 / (to0 + to1)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return result, pairs[back]


def _document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: logarithm of the sum and of the density of its words' probabilities,
    the greatest one, and 1."""
    sums = np.concatenate([[0.0], np.cumsum(marginals)])
    total = np.maximum(sums[bounds[1:]] - sums[bounds[:-1]], 0)
    count = np.diff(bounds)
    most = np.zeros(len(count))
    full = np.flatnonzero(count)
    if len(full):
        most[full] = np.maximum.reduceat(marginals, bounds[:-1][full])
    return np.stack([np.log(total + 0.01), np.log(total / np.maximum(count, 1) + 1e-4), most, np.ones(len(count))], 1)


def _emission(texts: Texts, tokens: _Tokens, model: ToxicityModel, coarse: np.ndarray) -> np.ndarray:
    score = np.full(len(tokens.starts), model.bias)
    if len(model.codes):
        for at, codes in _features(texts, tokens):
            hit, place = _look_up(codes, model.codes, coarse)
            score[at[hit]] += model.weights[place]
    return score


def _telling(codes: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Codes that toxic documents hold significantly more often; inputs are distinct pairs."""
    known, place = np.unique(codes, return_inverse=True)
    bad = np.bincount(place, toxic[rows], len(known))
    good = np.bincount(place, ~toxic[rows], len(known))
    n_bad, n_good = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    share = (bad + good) / (n_bad + n_good)

    def likelihood(k, n, p):
        p = np.clip(p, 1e-9, 1 - 1e-9)
        return k * np.log(p) + (n - k) * np.log1p(-p)

    ratio = 2 * (
        likelihood(bad, n_bad, bad / n_bad) + likelihood(good, n_good, good / n_good)
        - likelihood(bad, n_bad, share) - likelihood(good, n_good, share)
    )
    # Toxic words are rare elsewhere; a frequent word that leans to one side tells little.
    return known[(bad >= MIN_DOCS) & (ratio >= MIN_RATIO) & (bad / n_bad > 10 * good / n_good)]


def _telling_of_part(texts: list[Texts], tokens: list[_Tokens], toxic: np.ndarray, part: int) -> np.ndarray:
    """The telling ones among the codes that leave this remainder by `PARTS`."""
    codes, rows, first = [], [], 0
    for t, k in zip(texts, tokens):
        row = first + np.repeat(np.arange(len(t.offsets) - 1), np.diff(k.bounds))
        for at, code in _features(t, k):
            mine = code % np.uint64(PARTS) == part
            code, of = code[mine], row[at[mine]]
            order = np.lexsort((code, of))
            code, of = code[order], of[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (of[1:] != of[:-1])
            rows.append(of[new].astype(np.int32)), codes.append(code[new])
        first += len(t.offsets) - 1
    return _telling(np.concatenate(codes), np.concatenate(rows), toxic)


def _train_chain(texts: list[Texts], labels: list[np.ndarray]) -> ToxicityModel:
    tokens = [_tokens(t) for t in texts]
    toxic = np.concatenate(labels) == 1
    known = np.sort(np.concatenate([_telling_of_part(texts, tokens, toxic, part) for part in range(PARTS)]))
    model = ToxicityModel(known, np.zeros(len(known)), -4.0, np.zeros((2, 2)), np.array([1.0, 0, 0, 0]))
    if not len(known):
        return model
    coarse = _coarse(known)
    # All sentences of the sample as one sequence of chains, with their known features.
    chains, words, places, target, n = [np.zeros(1, np.int64)], [], [], [], 0
    for t, k, y in zip(texts, tokens, labels):
        hits = [(at[h], place) for at, code in _features(t, k) for h, place in [_look_up(code, known, coarse)]]
        at = np.concatenate([h[0] for h in hits])
        marked = np.zeros(len(k.starts), bool)
        marked[at] = True
        target.append(marked & np.repeat(y == 1, np.diff(k.bounds)))
        words.append(at + n), places.append(np.concatenate([h[1] for h in hits]))
        chains.append(k.chains[1:] + n)
        n += len(k.starts)
    chains, words, places = map(np.concatenate, (chains, words, places))
    target = np.concatenate(target)
    keep = np.zeros(n, bool)
    keep[words] = True
    # Sentences without any known feature differ in length only: one in 20 stands for all.
    held = np.add.reduceat(keep, chains[:-1]) > 0
    chosen = held | (np.arange(len(held)) % 20 == 0)
    weight = np.where(held, 1.0, 20.0)[chosen]
    of_chain = np.repeat(chosen, np.diff(chains))
    moved = np.cumsum(of_chain) - 1
    inside = of_chain[words]
    words, places, target = moved[words[inside]], places[inside], target[of_chain].astype(float)
    chains = np.concatenate([[0], np.cumsum(np.diff(chains)[chosen])])
    each = np.repeat(weight, np.diff(chains))
    joined = np.ones(len(target), bool)
    joined[chains[:-1]] = False
    before, after = np.flatnonzero(joined) - 1, np.flatnonzero(joined)
    seen = np.bincount((2 * target[before] + target[after]).astype(int), each[after], 4).reshape(2, 2)

    size = len(known)
    x, mean, square = np.concatenate([np.ones(size), [-4.0], np.zeros(4)]), 0.0, 0.0
    for step in range(1, 121):
        emission = np.full(len(target), x[size])
        np.add.at(emission, words, x[places])
        p, pairs = _marginals(chains, emission, x[size + 1 :].reshape(2, 2), with_moves=True)
        gap = (target - p) * each
        slope = np.concatenate([np.bincount(places, gap[words], size), [gap.sum()], (seen - (pairs * weight[:, None, None]).sum(0)).ravel()]) - 0.5 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.bias, model.moves = x[:size], float(x[size]), x[size + 1 :].reshape(2, 2)
    return model


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly held back."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (labels - p) - 0.1 * w
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def _no_evidence() -> ToxicityModel:
    return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -4.0, np.zeros((2, 2)), np.array([1.0, 0, 0, 0]))


def _fit(sample: pa.Table) -> ToxicityModel:
    """The tagger fitted on texts with their label; `half` marks those that choose the features."""
    parts: list = []
    for half in (True, False):
        texts, marks = [], []
        chosen = sample.filter(pa.compute.equal(sample["half"], half)).combine_chunks()
        label = chosen["label"].to_numpy()
        for t in text_slices(pa.concat_arrays(chosen["text"].chunks) if len(chosen) else pa.array([], pa.string())):
            texts.append(t), marks.append(label[t.first : t.first + len(t.offsets) - 1])
        parts.append((texts, marks))
    (texts, marks), (others, other_marks) = parts
    if not texts or not others:
        return _no_evidence()
    model = _train_chain(texts, marks)
    coarse, found = _coarse(model.codes), []
    for t in others:
        k = _tokens(t)
        found.append(_document_features(_marginals(k.chains, _emission(t, k, model, coarse), model.moves)[0], k.bounds))
    model.document = _logistic(np.concatenate(found), np.concatenate(other_marks).astype(float))
    return model


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model as one row; none without texts."""
    if sample := list(batches):
        m = _fit(pa.Table.from_batches(sample))
        row = {"codes": m.codes.view(np.int64), "weights": m.weights, "bias": m.bias, "moves": m.moves.ravel(), "document": m.document}
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row.values()], names=list(row))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_docs: int = 8000,
) -> ToxicityModel:
    """Fit the tagger on at most `max_docs` labelled documents, chosen by a hash of the id.

    `labels` holds `id_col` and `label_col` (1: toxic, 0: not); rows with another label or
    without a document are left out. Without any labelled document all scores are low.
    One task fits the model, so that the session's own process never holds the texts.
    """
    wanted = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    wanted = wanted.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    wanted = wanted.orderBy(F.xxhash64("id"), "id").limit(max_docs)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(wanted), "id")
    half = (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0).alias("half")
    sample = rows.select("text", "label", half, F.monotonically_increasing_id().alias("at"))
    # In the order of the documents, on which the choice of sentences depends.
    ordered = sample.repartition(1).sortWithinPartitions("at")
    kind = "codes array<long>, weights array<double>, bias double, moves array<double>, document array<double>"
    for m in ordered.mapInArrow(_fitted, kind).collect():
        return ToxicityModel(
            np.array(m.codes, np.int64).view(np.uint64), np.array(m.weights, float), m.bias,
            np.array(m.moves).reshape(2, 2), np.array(m.document),
        )
    return _no_evidence()


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """A struct of `score` (0 to 1) and `spans`, the toxic words as [start, end) code points.

    Words with a marginal of at least one half are spans; neighbours stay separate. A null
    or empty text has the score of a text without evidence, and no spans.
    """
    coarse = _coarse(model.codes)

    @F.arrow_udf(f"struct<score:double,spans:{SPAN_TYPE}>")
    def tag(column: pa.Array) -> pa.Array:
        scores, starts, ends, counts = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(1, np.int32)]
        for texts in text_slices(column):
            tokens = _tokens(texts)
            p = _marginals(tokens.chains, _emission(texts, tokens, model, coarse), model.moves)[0]
            scores.append(1 / (1 + np.exp(-np.clip(_document_features(p, tokens.bounds) @ model.document, -30, 30))))
            hits = np.flatnonzero(p >= 0.5)
            row = np.searchsorted(tokens.bounds[1:], hits, "right")
            points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            origin = points[texts.offsets[row]]
            starts.append((points[tokens.starts[hits]] - origin).astype(np.int32))
            ends.append((points[tokens.ends[hits]] - origin).astype(np.int32))
            counts.append(np.bincount(row, minlength=len(texts.offsets) - 1).astype(np.int32))
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate(starts)), pa.array(np.concatenate(ends))], names=["start", "end"])
        offsets = pa.array(np.cumsum(np.concatenate(counts), dtype=np.int32))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(offsets, spans)], names=["score", "spans"])

    return tag(text)
