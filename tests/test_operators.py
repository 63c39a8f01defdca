"""Operators against brute-force versions on small rows built here."""

import datetime
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from postflow.operators import graph
from postflow.operators.graph import connected_components, pagerank
from postflow.operators.sampling import stratified_sample
from postflow.operators.sequences import running_max_before, sessionize
from postflow.operators.similarity import cosine_top_k
from postflow.operators.sketches import distinct_estimate, frequent_items
from postflow.operators.topk import top_k_with_ties
from postflow.session import RunTables


def test_top_k_with_ties_matches_rank(spark):
    rng = random.Random(3)
    data = [(g, f"item{i}", rng.randint(0, 6)) for g in ("a", "b", "c") for i in range(60)]
    data += [("d", "only", 5)]
    df = spark.createDataFrame(data, "g string, item string, n int")
    for k in (1, 3, 10):
        got = {(r.g, r.item): r["rank"] for r in top_k_with_ties(df, "n", k, group_cols=["g"], item_cols=["item"], buckets=4).collect()}
        expected = {}
        for g in {d[0] for d in data}:
            values = [d for d in data if d[0] == g]
            for _, item, n in values:
                rank = 1 + sum(1 for v in values if v[2] > n)
                if rank <= k:
                    expected[(g, item)] = rank
        assert got == expected
    overall = {r.item + r.g: r["rank"] for r in top_k_with_ties(df, "n", 5, item_cols=["g", "item"]).collect()}
    assert all(v <= 5 for v in overall.values()) and len(overall) >= 5


def _sessions_brute(events, gap):
    out = []
    by_key = defaultdict(list)
    for k, t in events:
        by_key[k].append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out)


def test_sessionize_matches_brute_force_for_any_gap(spark):
    rng = random.Random(7)
    base = datetime.datetime(2026, 12, 1, tzinfo=datetime.timezone.utc)
    events = []
    for key in range(6):
        t = base
        for _ in range(rng.randint(1, 80)):
            t += datetime.timedelta(minutes=rng.choice([0, 1, 10, 29, 30, 31, 45, 200]))
            events.append((key, t))
    events += [(99, base)] * 3  # a key with repeated equal times
    df = spark.createDataFrame(events, "k int, t timestamp")
    for minutes in (10, 30, 60):
        expected = _sessions_brute(events, datetime.timedelta(minutes=minutes))
        got = sessionize(df, "k", "t", gap_seconds=60 * minutes).collect()
        got = sorted((r.k, r.session_start.replace(tzinfo=datetime.timezone.utc),
                      r.session_last.replace(tzinfo=datetime.timezone.utc), r.posts) for r in got)
        assert got == [(k, s, l, n) for k, s, l, n in expected]


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(11)
    data = [(p, o, rng.randint(0, 1000)) for p in range(3) for o in range(rng.randint(1, 50))]
    df = spark.createDataFrame(data, "p int, o long, v int")
    got = {(r.p, r.o): r.m for r in running_max_before(df, ["p"], "o", "v", "m", chunk_rows=7).collect()}
    for p, o, _ in data:
        before = [v for q, oo, v in data if q == p and oo < o]
        assert got[(p, o)] == (max(before) if before else None)


def test_frequent_items_bounds(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(4000):
        tags = {f"t{min(int(rng.expovariate(0.05)), 400)}" for _ in range(rng.randint(0, 4))}
        rows.append((sorted(tags),))
    rows += [(["hot"],)] * 1500
    df = spark.createDataFrame(rows, "tags array<string>").repartition(6)
    found = {r.item: r.estimate for r in frequent_items(df, "tags", support=0.01, error=0.001).collect()}
    n = len(rows)
    truth = Counter(t for (tags,) in rows for t in tags)
    for tag, f in truth.items():
        if f >= 0.01 * n:
            assert tag in found
            assert abs(found[tag] - f) <= 0.001 * n
    for tag in found:
        assert truth[tag] >= 0.009 * n


def test_distinct_estimate_modes(spark):
    rows = [("small", i % 37) for i in range(500)] + [("big", i) for i in range(20000)] + [("small", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.estimate for r in distinct_estimate(df, ["g"], "v").collect()}
    assert got == {"small": 37, "big": 20000}
    sketch = {r.g: r.estimate for r in distinct_estimate(df, ["g"], "v", exact=False).collect()}
    assert abs(sketch["big"] - 20000) <= 0.05 * 20000 and abs(sketch["small"] - 37) <= 2


def test_stratified_sample_is_repeatable_and_bounded(spark):
    rows = [(c, i) for c, n in (("a", 30000), ("b", 5000), ("c", 50)) for i in range(n)]
    df = spark.createDataFrame(rows, "c string, id long")
    first = stratified_sample(df, "c", ["c", "id"], fraction=0.01, seed=1)
    again = stratified_sample(df.repartition(7), "c", ["c", "id"], fraction=0.01, seed=1)
    assert sorted(first.collect()) == sorted(again.collect())
    counts = Counter(r.c for r in first.collect())
    for c, n in (("a", 30000), ("b", 5000), ("c", 50)):
        assert abs(counts.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


import pytest


BIPARTITE = [("a", "x", 3.0), ("a", "y", 1.0), ("b", "x", 1.0), ("c", "y", 2.0), ("c", "z", 1.0), ("d", "z", 5.0),
             ("e", "w", 1.0)]
GENERAL = [("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "d", 4.0), ("d", "e", 1.0), ("e", "e", 1.0)]


@pytest.mark.parametrize("edges", [BIPARTITE, GENERAL], ids=["bipartite", "general"])
@pytest.mark.parametrize("extrapolate", [True, False])
def test_pagerank_matches_power_iteration(spark, edges, extrapolate):
    both = edges + [(d, s, w) for s, d, w in edges]
    df = spark.createDataFrame(both, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(df, tol=1e-12, check_every=10, extrapolate=extrapolate).collect()}
    nodes = sorted({s for s, _, _ in both})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in both:
        w[idx[s], idx[d]] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-9


def _below_join(plan):
    """The operators between each scan of a cached table and the join that it feeds."""
    lines = [line for line in plan.splitlines() if re.search(r"[+:]- ", line)]
    depth = [re.search(r"[+:]- ", line).start() for line in lines]
    for at, line in enumerate(lines):
        if "- InMemoryTableScan" in line:
            below = depth[at]
            for up in reversed(range(at)):
                if depth[up] < below:
                    if "Join" in lines[up]:
                        break
                    below = depth[up]
                    yield lines[up][below + 3 :].split()[0]


def test_pagerank_moves_ranks_not_edges(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUBS", 2)
    plans, cut = [], RunTables.cut
    monkeypatch.setattr(RunTables, "cut", lambda self, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(self, df))
    pairs = [(f"p{n}", f"t{n * k % 11}", 1.0 + k % 3) for n in range(30) for k in range(1, 6)]
    both = pairs + [(d, s, w) for s, d, w in pairs]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r.node: r.rank for r in pagerank(spark.createDataFrame(both, "src string, dst string, weight double"), tol=1e-8).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = [p for p in plans if "InMemoryTableScan" in p]
    assert steps and {x for p in steps for x in _below_join(p)} <= {"Filter", "Project"}  # neither exchanged nor sorted again
    nodes = sorted({s for s, _, _ in both})
    at = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in both:
        w[at[s], at[d]] += x
    p, r = w / w.sum(axis=1, keepdims=True), np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    assert set(got) == set(nodes) and all(abs(got[n] - r[at[n]]) < 1e-7 for n in nodes)


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(45)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_cosine_top_k_matches_brute_force(spark):
    rng = random.Random(9)
    entries = {}
    for pid in range(40):
        for _ in range(rng.randint(0, 5)):
            entries[(pid, f"t{rng.randint(0, 12)}")] = float(rng.randint(1, 4))
    entries[(100, "common")] = 1.0
    entries[(101, "common")] = 2.0  # same direction as 100: similarity 1
    rows = [(p, t, v) for (p, t), v in entries.items()]
    df = spark.createDataFrame(rows, "id long, term string, value double")
    got = sorted((r.id, r["rank"], r.other, round(r.similarity, 9)) for r in cosine_top_k(df, k=3, block_rows=7).collect())
    vec = defaultdict(dict)
    for (p, t), v in entries.items():
        vec[p][t] = v
    expected = []
    for p in vec:
        sims = []
        for q in vec:
            if q == p:
                continue
            dot = sum(v * vec[q].get(t, 0.0) for t, v in vec[p].items())
            s = dot / math.sqrt(sum(v * v for v in vec[p].values())) / math.sqrt(sum(v * v for v in vec[q].values()))
            if s > 0:
                sims.append((-round(s, 12), q, s))
        for rank, (_, q, s) in enumerate(sorted(sims)[:3], 1):
            expected.append((p, rank, q, round(s, 9)))
    assert got == sorted(expected)


def test_cosine_top_k_stores_each_vector_once(spark, capsys):
    # 60 rows of three directions: each has more equal partners in every block than are kept.
    rows = [(p, f"t{p % 3}", 1.0 + p % 4) for p in range(60)]
    best = cosine_top_k(spark.createDataFrame(rows, "id long, term string, value double"), k=2, block_rows=12)
    best.explain()
    assert "Generate" not in capsys.readouterr().out  # no copies of the vectors for other blocks
    expected = {(p, n + 1, q) for p in range(60) for n, q in enumerate([q for q in range(p % 3, 60, 3) if q != p][:2])}
    assert {(r.id, r["rank"], r.other) for r in best.collect()} == expected


def test_operators_accept_empty_input(spark):
    edges = spark.createDataFrame([], "src string, dst string, weight double")
    assert pagerank(edges).count() == 0
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
    assert cosine_top_k(spark.createDataFrame([], "id long, term string, value double")).count() == 0
    assert sessionize(spark.createDataFrame([], "k int, t timestamp"), "k", "t").count() == 0
    tags = spark.createDataFrame([], "tags array<string>")
    assert frequent_items(tags, "tags", 0.01, 0.001).count() == 0


def test_components_of_a_long_chain(spark):
    from postflow.operators.graph import connected_components

    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected_components(chain).collect()} == {0}
