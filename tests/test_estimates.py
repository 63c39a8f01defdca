"""Estimating queries against exact answers computed by DuckDB over the same tables,
and learned or random queries against their stated quality bars."""

import math

import duckdb
import pytest

from postflow.plans import category_model, tag_graph, topic_metrics, topic_streams
from postflow.plans.common import TOPIC_POSTS_SQL, scaled_count_sql, tag_set_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("pin_topic", "pin_data"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    con.execute(f"CREATE TABLE posts AS WITH {TOPIC_POSTS_SQL} SELECT * FROM posts")
    yield base, con
    con.close()


def test_distinct_profiles(spark, tables):
    base, con = tables
    exact = dict(con.execute(
        "SELECT category, COUNT(DISTINCT profile_id) FROM posts WHERE readable AND category IS NOT NULL "
        "AND profile_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.category: r.profiles_estimate for r in topic_metrics.approx_distinct_profiles_per_category(spark, base).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert got[c] == n if n <= 100 else abs(got[c] - n) <= 0.05 * n


def test_follower_quantiles(spark, tables):
    base, con = tables
    values = {}
    for c, n in con.execute(f"SELECT category, {scaled_count_sql('follower_count')} AS n FROM posts "
                            "WHERE readable AND category IS NOT NULL").fetchall():
        if n is not None:
            values.setdefault(c, []).append(n)
    got = {r.category: r for r in topic_metrics.approx_follower_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitter_tags(spark, tables):
    base, con = tables
    n = con.execute("SELECT COUNT(*) FROM posts WHERE readable").fetchone()[0]
    freq = dict(con.execute(f"SELECT tag, COUNT(*) FROM (SELECT unnest({tag_set_sql('tag_list')}) AS tag "
                            "FROM posts WHERE readable) GROUP BY 1").fetchall())
    got = {r.tag: r.posts_estimate for r in topic_metrics.approx_heavy_hitter_tags(spark, base).collect()}
    for tag, f in freq.items():
        if f >= 0.01 * n:
            assert tag in got
    for tag, est in got.items():
        assert freq[tag] >= 0.009 * n
        assert abs(est - freq[tag]) <= 0.001 * n


def test_distinct_posts_daily(spark, tables):
    base, con = tables
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', \"timestamp\") AS DATE), COUNT(DISTINCT unique_id) FROM posts "
        "WHERE readable AND unique_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.posts_estimate for r in topic_streams.approx_distinct_posts_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_stratified_sample(spark, tables):
    base, con = tables
    sizes = dict(con.execute("SELECT category, COUNT(*) FROM posts WHERE readable AND category IS NOT NULL GROUP BY 1").fetchall())
    first = topic_metrics.stratified_sample_by_category(spark, base)
    rows = first.collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    assert sorted(rows) == sorted(topic_metrics.stratified_sample_by_category(spark, base).collect())
    counts = {}
    for r in rows:
        counts[r.category] = counts.get(r.category, 0) + 1
    for c, n in sizes.items():
        assert abs(counts.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_category_classifier_quality(spark, tables):
    base, con = tables
    truth = {(p, o): c.strip().lower() for p, o, c in con.execute(
        'SELECT "partition", "offset", category FROM posts WHERE readable AND category IS NOT NULL').fetchall()}
    got = {(r.partition, r.offset): r.predicted_category for r in category_model.category_classifier(spark, base).collect()}
    assert set(got) == set(truth)
    assert sum(got[k] == truth[k] for k in got) >= 0.85 * len(got)


def test_tag_clusters_and_ranks(spark, tables):
    base, con = tables
    pairs = con.execute(f"""WITH t AS (SELECT row_number() OVER () AS m, {tag_set_sql('tag_list')} AS tags FROM posts WHERE readable),
        u AS (SELECT m, unnest(tags) AS tag FROM t)
        SELECT a.tag, b.tag FROM u a JOIN u b ON a.m = b.m AND a.tag < b.tag GROUP BY 1, 2 HAVING COUNT(*) >= 5""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p}
    size = {}
    for x in nodes:
        size[find(x)] = size.get(find(x), 0) + 1
    got = {r.tag: (r.cluster, r.cluster_size) for r in tag_graph.tag_clusters(spark, base).collect()}
    assert got == {x: (find(x), size[find(x)]) for x in nodes}
    scores = tag_graph.profile_tag_rank(spark, base).collect()
    profiles = con.execute("SELECT COUNT(DISTINCT profile_id) FROM posts WHERE readable AND profile_id IS NOT NULL "
                           f"AND len({tag_set_sql('tag_list')}) > 0").fetchone()[0]
    assert len(scores) == profiles and all(r.score > 0 for r in scores)


def test_similar_profiles_and_rank_against_brute_force(spark, tables):
    import numpy as np

    base, con = tables
    con.execute(f"""CREATE OR REPLACE TABLE vec AS SELECT profile_id, tag, COUNT(*)::DOUBLE AS w
        FROM (SELECT profile_id, unnest({tag_set_sql('tag_list')}) AS tag FROM posts
              WHERE readable AND profile_id IS NOT NULL) GROUP BY 1, 2""")
    sims = con.execute("""WITH n AS (SELECT profile_id, sqrt(sum(w * w)) AS norm FROM vec GROUP BY 1),
        s AS (SELECT a.profile_id AS p, b.profile_id AS q, sum(a.w * b.w) / (na.norm * nb.norm) AS sim
              FROM vec a JOIN vec b ON a.tag = b.tag AND a.profile_id <> b.profile_id
              JOIN n na ON na.profile_id = a.profile_id JOIN n nb ON nb.profile_id = b.profile_id GROUP BY 1, 2, na.norm, nb.norm)
        SELECT p, q, sim FROM s WHERE sim > 0""").fetchall()
    by_p = {}
    for p, q, s in sims:
        by_p.setdefault(p, []).append((-round(s, 12), q, s))
    expected = {(p, k + 1): (q, s) for p, c in by_p.items() for k, (_, q, s) in enumerate(sorted(c)[:5])}
    got = {(r.profile_id, r["rank"]): (r.other_profile_id, r.similarity) for r in tag_graph.similar_profiles_topk(spark, base).collect()}
    assert set(got) == set(expected)
    for key, (q, s) in expected.items():
        assert got[key][0] == q and abs(got[key][1] - s) < 1e-9

    edges = con.execute("SELECT profile_id, tag, w FROM vec").fetchall()
    nodes = sorted({("p", p) for p, _, _ in edges} | {("t", t) for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for p, t, w in edges:
        m[idx[("p", p)], idx[("t", t)]] += w
        m[idx[("t", t)], idx[("p", p)]] += w
    step = (m / m.sum(axis=1, keepdims=True)).T
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        r = 0.15 / len(nodes) + 0.85 * step @ r
    scores = {row.profile_id: row.score for row in tag_graph.profile_tag_rank(spark, base).collect()}
    assert set(scores) == {p for (kind, p) in nodes if kind == "p"}
    for (kind, p), i in idx.items():
        if kind == "p":
            assert abs(scores[p] - r[i]) <= 1e-10


def test_frequent_items_keep_their_bounds_with_many_items(spark):
    from pyspark.sql import functions as F

    from postflow.operators.sketches import frequent_items

    # 60,000 rows of four items; `common` is on exactly 1% of them, `close` on 0.95%.
    row = F.col("id")
    items = [F.concat(F.lit(c), F.pmod(F.xxhash64(row, F.lit(c)), F.lit(3000)).cast("string")) for c in "abc"]
    marked = F.when(row % 100 == 0, "common").when((row % 100 == 1) & (row % 2000 > 99), "close").otherwise(F.concat(F.lit("d"), (row % 3001).cast("string")))
    rows = spark.range(0, 60000, 1, 1).select(F.array(*items, marked).alias("tags"))
    found = {r.item: r.estimate for r in frequent_items(rows, "tags", support=0.01, error=0.001).collect()}
    assert abs(found["common"] - 600) <= 60
    assert set(found) <= {"common", "close"}
