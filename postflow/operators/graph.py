"""Iterative graph operators on edge tables: weighted PageRank and connected components.

Both iterate joins and aggregations on the Spark side; the driver only decides
when to stop. Each round is written as a table in the session's shared checkpoint
folder and read back, so an iteration lost with an executor is recomputed from the
last round, not from the start, and plans stay one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import RunTables

#: PageRank broadcasts the ranks of at most so many nodes, which takes a few MB.
HUBS = 100_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    check_every: int = 10,
    extrapolate: bool = True,
) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, weight``.

    Every node needs at least one out-edge (give undirected graphs both
    directions). Ranks start at 1/V; each step a node gets
    ``(1 - damping) / V + damping * sum(rank(u) * w(u, node) / W(u))``. Iterates
    until two consecutive steps change the ranks by less than ``tol`` in total
    (checked every ``check_every`` steps), however many steps that takes; damping
    shrinks the change by that factor a step. The result is always a plain iterate,
    so it is the fixed point within ``tol``.

    With ``extrapolate``, after each check the iterate is combined with the one
    two steps earlier as ``(x[k+2] - d^2 x[k]) / (1 - d^2)``, which removes the
    error along eigenvalues ``+d`` and ``-d`` (power extrapolation, Kamvar et al.
    2003). Those are the slowest-decaying errors when the graph is bipartite or
    has several components, as a profile-tag graph does; other errors keep
    shrinking, so the iteration converges either way, only faster.

    The edges are laid out once and don't move again. Those of the hubs, the ``HUBS``
    nodes with the most out-edges, lie with the nodes they lead to, and the hubs' ranks
    are broadcast; all others lie with the node they leave, which its rank is sent to.
    So a step moves about one row a node, and no hub's edges gather in one task.
    """
    spark = edges.sparkSession
    rounds = RunTables(spark, "graph_rounds")
    edges, edges_path = rounds.cut(edges.select("src", "dst", "weight"))
    nodes = edges.filter("src IS NOT NULL").groupBy("src").agg(F.sum("weight").alias("_out"), F.count("*").alias("_edges"))
    nodes, nodes_path = rounds.cut(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("src").alias("node"), F.lit(None).cast("double").alias("rank"))
    hubs, hubs_path = rounds.cut(nodes.orderBy(F.desc("_edges"), "src").limit(HUBS).select("src", "_out"))
    is_hub = F.broadcast(hubs.select(F.col("src").alias("dst"), F.lit(True).alias("_hub")))
    move = ["src", "dst", (F.col("weight") / F.col("_out")).alias("p"), F.coalesce("_hub", F.lit(False)).alias("hub")]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def laid_out(moves: DataFrame, by: str) -> DataFrame:
        laid = moves.join(is_hub, "dst", "left").select(*move).repartition(partitions, by).sortWithinPartitions(by).persist()
        laid.count()  # Spark knows how the rows lie only once they are stored
        return laid

    from_hubs = laid_out(edges.join(F.broadcast(hubs), "src"), "dst")
    others = None
    if n > HUBS:
        rest = edges.join(F.broadcast(hubs.select("src")), "src", "left_anti")
        others = laid_out(rest.join(nodes.select("src", "_out"), "src"), "src")
    base = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        """The next ranks of `ranks` (node, hub, rank)."""
        known = ranks.select(F.col("node").alias("src"), "rank", F.col("hub").alias("_of_hub"))
        given = from_hubs.join(F.broadcast(known.filter("_of_hub")), "src")
        if others is not None:
            given = given.union(others.join(known.filter("NOT _of_hub"), "src"))
        return (
            given.groupBy(F.col("dst").alias("node"), "hub")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
            .select("node", "hub", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"))
        )

    first = nodes.join(F.broadcast(hubs.select("src", F.lit(True).alias("_hub"))), "src", "left")
    ranks, ranks_path = rounds.cut(
        first.select(F.col("src").alias("node"), F.coalesce("_hub", F.lit(False)).alias("hub"), F.lit(1.0 / n).alias("rank"))
    )
    d2 = damping * damping
    try:
        while True:
            for left in reversed(range(max(check_every - 2, 0))):
                ranks = step(ranks)
                # With others than hubs, a step reads the ranks twice; without, steps can be chained.
                if others is not None or left == 0:
                    ranks, path = rounds.cut(ranks)
                    rounds.drop(ranks_path)
                    ranks_path = path
            last, last_path = rounds.cut(step(ranks))
            # One job yields the newest iterate, its change and the extrapolated ranks.
            extrapolated = (F.col("rank") - F.lit(d2) * F.col("_old")) / F.lit(1.0 - d2)
            round_, round_path = rounds.cut(
                step(last).join(last.select("node", F.col("rank").alias("_prev")), "node")
                .join(ranks.select("node", F.col("rank").alias("_old")), "node")
                .select(
                    "node",
                    "hub",
                    "rank",
                    (extrapolated if extrapolate else F.col("rank")).alias("_next"),
                    F.abs(F.col("rank") - F.col("_prev")).alias("_change"),
                )
            )
            rounds.drop(ranks_path, last_path)
            change = round_.select(F.sum("_change")).first()[0]
            if change is None or change < tol:
                return round_.select("node", "rank")
            ranks, ranks_path = round_.select("node", "hub", F.col("_next").alias("rank")), round_path
    finally:
        for moves in (from_hubs, others):
            if moves is not None:
                moves.unpersist()
        rounds.drop(edges_path, nodes_path, hubs_path)


def _stars_only(e: DataFrame) -> bool:
    """True when edges ``hi > lo`` form stars: every ``hi`` has one edge and no node
    is both a ``hi`` and a ``lo``. Stars are exactly the graphs that neither step
    changes, so this is the stopping test, done in one aggregation."""
    roles = e.select(F.col("hi").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    bad = (
        roles.groupBy("node")
        .agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
        .filter((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    )
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges ``a, b``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which
    contract each component to a star around its smallest node in a logarithmic
    number of rounds, and ends when only stars are left. Returns ``node, component``
    for every node on an edge, ``component`` being the smallest node of its component.
    """
    rounds = RunTables(edges.sparkSession, "graph_rounds")
    e = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).distinct()
    e, e_path = rounds.cut(e)
    while not _stars_only(e):
        # Large star: link every larger neighbour of u to u's smallest neighbour.
        both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.filter(F.col("v") > F.col("u"))
            .join(smallest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .distinct()
        )
        # Small star: link u and its smaller neighbours to the smallest of them.
        mins = large.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = large.join(mins, "hi")
        small = (
            joined.filter(F.col("lo") != F.col("m"))
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(joined.select("hi", F.col("m").alias("lo")))
            .distinct()
        )
        e, new_path = rounds.cut(small)
        rounds.drop(e_path)
        e_path = new_path
    centres = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.union(centres)
