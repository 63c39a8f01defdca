"""Vector codes, prefix trees and quality rules against brute force, on rows made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from postflow.llm.prefix_trie import prefix_trie
from postflow.llm.quality_rules import clean_by_rules, judge
from postflow.llm.vector_codes import Codebook, encode_vectors, fit_codebooks


def test_orchard_search_finds_the_nearest_entry_and_the_first_of_ties():
    rng = np.random.default_rng(4)
    for spread, width, count in ((3, 3, 200), (900, 16, 256), (5, 2, 1)):
        points = rng.integers(-spread, spread + 1, (5000, width))
        book = Codebook(points[:count].copy())
        entry, distance = book.nearest(points)
        apart = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_vector_codes_match_plain_k_means(spark):
    rng = random.Random(2)
    vectors = [[rng.choice([-1, 1]) * rng.random() for _ in range(8)] for _ in range(300)]
    rows = [(n, v, "c", None) for n, v in enumerate(vectors)]
    odd = [(None, vectors[0], "c", 1), (7, None, "c", 1), (8, [], "c", 1), (9, [None] * 8, "c", 1), (10, [float("nan")] * 8, "c", 1), (11, [float("inf")] * 8, None, 1)]
    df = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<float>, codes string, extra int")
    books = fit_codebooks(df, parts=2, entries=16, rounds=3)

    kept = [*vectors, vectors[0], vectors[5]]
    whole = np.floor(np.array(kept, np.float32).astype(float) * 1024).astype(np.int64)
    first = np.r_[[0, 1, 2, 3, 4, 5, 5], np.arange(6, 15)]  # the repeated row counts twice
    codes, errors = [], 0
    for part, book in zip(np.split(whole, 2, axis=1), books):
        entries = part[first].copy()
        for step in range(4):
            apart = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
            near = apart.argmin(axis=1)
            for k in np.unique(near) if step < 3 else ():
                entries[k] = part[near == k].sum(axis=0) // (near == k).sum()
        assert (entries == book).all()
        codes.append(near)
        errors = errors + apart.min(axis=1)
    got = encode_vectors(df, books).select("vec_id", "codes", "code_error", "extra").collect()
    ids = [*range(300), None, 5]
    assert sorted((str(r.vec_id), r.codes, r.code_error) for r in got) == sorted(
        (str(i), [int(a), int(b)], int(e)) for i, a, b, e in zip(ids, *codes, errors)
    )


def test_vector_codes_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    books = fit_codebooks(df)
    assert [len(b) for b in books] == [0] * 4 and encode_vectors(df, books).count() == 0


def tree(conversations):
    """The expected rows for {id: turns}."""
    members, below = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(name)
            below[turns[:d]].update([turns[: d + 1]] if d < len(turns) else [])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below[node])
    for node, names in members.items():
        ends = ",".join(str(n) for n in sorted(names) if len(conversations[n]) == len(node))
        yield (
            min(names), len(node), min(members[node[:-1]]) if node else None, len(names), len(below[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        )


# Roles and texts of the turns are made up.
def test_prefix_tree_matches_brute_force(spark):
    rng = random.Random(3)
    turns = {c: tuple((rng.choice("ua"), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.randrange(1, 7))) for c in range(60)}
    turns[60] = tuple(("u", str(n % 7)) for n in range(9000))  # longer than a stretch
    turns[61] = turns[60][:8999]
    forks = [(c, rng.choice([*range(62), 999, None]), rng.choice([0, 1, 3, 8, None])) for c in range(40)] + [(70, 60, 5000), (71, 999, 3)]
    rows = [(c, n, role or None, text or None, 1) for c, said in turns.items() for n, (role, text) in enumerate(said)]
    table = spark.createDataFrame([*rows, (None, 0, "u", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    built = dict(turns)
    for c, base, head in forks:
        built[c] = turns.get(base, ())[: head or 0] + turns.get(c, ())[head or 0 :]
    got = prefix_trie(table, spark.createDataFrame(forks, "conv_id long, base_id long, head int"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, tree(built)))


def test_prefix_tree_without_forks_or_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    same = [(c, t, "user", "hi") for c in (1, 2) for t in (None, 5)]
    got = prefix_trie(spark.createDataFrame(same, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, tree({c: (("user", "hi"),) * 2 for c in (1, 2)})))
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_rules_count_as_stated():
    text = "a b c a b c.\na b c a b c.\n\n x$ <y> é\u00a0z.\n"  # a no-break space is part of a word
    found = judge(text)
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (15, 23, 3, 1)
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    assert found["n_repeat_words"] == len(covered)


# The page below is made up.
PROSE = "\n".join(" ".join(f"word{17 * n * k % 499}" for k in range(1, 14)) + "." for n in range(1, 13))


@pytest.mark.parametrize("text, kept, removed", [
    (PROSE, True, {}),
    (f"Home | About | Contact\n{PROSE}\nAll rights reserved.", True, {"navigation": 1, "boilerplate": 1}),
    (PROSE.replace(" ", " | "), False, {"navigation": 12}),
    (PROSE.upper(), False, {"capitals": 12}),
    (PROSE.replace(" ", "$$ "), False, {"symbols": 12}),
    (PROSE.replace(".", ""), False, {"punctuation": 12}),
    ("Too short.", False, {}),
    ("the " * 400 + ".", False, {}),
    (None, False, {}),
    ("", False, {}),
    ("\n \t\n", False, {}),
])
def test_bad_lines_go_before_documents(spark, text, kept, removed):
    df = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, kept string")
    row = clean_by_rules(df).first()
    assert (row.kept, row.faults) == (kept, removed)
    if kept:
        assert row.text == PROSE
