"""The tree of common beginnings of many conversations, some of them branches of others.

A branch takes the first turns of another conversation and goes on with its own. It is never
written out. A sequence of turns has a fingerprint, the sum of turn hash times base to the
power of the turn's place, modulo a prime. Fingerprints compose: those of a head and of a
suffix, moved to its new place by a factor, give that of both together. So a branch needs two
stored fingerprints and a factor, and its beginnings take one small row each, without text.

Beginnings with the same fingerprint are a node of the tree. Each row also refers to the
stored turn that it ends with, by a digest of role and text, and a node is accepted only if
all its rows refer to equal turns; as this holds for its parents too, equal fingerprints then
mean equal turns throughout.

What a node knows of the nodes below it comes without walking the tree. Every node belongs to
its smallest conversation, which also owns all nodes further down that conversation. So the
sum over a subtree is the sum over its conversations of what they own, less what the
smallest one owns above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.session import RunTables

#: Four moduli and bases; together a fingerprint has 124 bits.
_PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
_BASES = (1103515245, 1664525019, 1220703125, 1812433253)
_ALL = range(len(_PRIMES))
#: Conversations are handled in stretches of about this many turns.
_STRETCH = 4096
#: Ids are joined up in pieces of at most this many before they are hashed.
_PIECE = 65536
_NODE = ["depth", "a", "b"]


def _power(n: int, exponent: Column) -> Column:
    """Base n to an exponent, which may be negative, by tables for the exponent's four bytes."""
    base, prime = _BASES[n], _PRIMES[n]
    exponent = F.pmod(exponent, F.lit(prime - 1))

    def factor(byte: int) -> Column:
        values = ",".join(str(pow(base, x << (8 * byte), prime)) for x in range(256))
        digit = F.shiftright(exponent, 8 * byte).bitwiseAND(F.lit(255)).cast("int")
        return F.get(F.split(F.lit(values), ",").cast("array<bigint>"), digit)

    return reduce(lambda x, y: (x * y) % prime, map(factor, range(4)))


def _term(n: int, place: Column) -> Column:
    """What the turn that a row refers to adds to fingerprint n at this place."""
    return (F.pmod(F.xxhash64(F.lit(n), "turn_a", "turn_b"), F.lit(_PRIMES[n])) * _power(n, place)) % _PRIMES[n]


def running_sums(rows: DataFrame, key: str, stretch: str, order: list, **values: Column) -> DataFrame:
    """Add to each row the sums of `values` over it and the rows before it with the same key.

    Rows go by `stretch`, then by `order`. No task sorts more than one stretch of one key; the
    sums of whole stretches carry over.
    """
    window = Window.partitionBy(key, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, stretch).agg(*[F.sum(value).alias(name) for name, value in values.items()])
    before = totals.select(key, stretch, *[F.sum(name).over(earlier).alias(f"{name}_before") for name in values])
    # Most keys have one stretch, which needs nothing from others.
    before = before.filter(F.col(f"{next(iter(values))}_before").isNotNull())
    summed = rows.withColumns({name: F.sum(value).over(window) for name, value in values.items()})
    joined = summed.join(before, [key, stretch], "left")
    return joined.withColumns({n: F.col(n) + F.coalesce(f"{n}_before", F.lit(0)) for n in values}).drop(*[f"{n}_before" for n in values])


def stored_turns(turns: DataFrame, tables: RunTables) -> DataFrame:
    """Each turn of `turns` (id, turn, role, text) without its text: `id`, `place` in its
    conversation from 1, `turn_a` and `turn_b` that tell different turns apart, `bytes` of text
    and the fingerprints `f0`, `f1`, ... of the conversation up to here."""
    rows = turns.select(
        "id", F.coalesce(F.floor(F.col("turn") / _STRETCH), F.lit(-(2**62))).alias("stretch"), "turn", "role",
        F.substring("text", 1, 64).alias("start"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256).alias("digest"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    order = [F.col("turn").asc_nulls_first(), "role", "start", "digest"]
    placed, path = tables.cut(running_sums(rows, "id", "stretch", order, place=F.lit(1)).select(
        "id", "stretch", "place", "bytes", F.xxhash64("digest").alias("turn_a"), F.xxhash64(F.lit(1), "digest").alias("turn_b")
    ))
    summed = running_sums(placed, "id", "stretch", ["place"], **{f"f{n}": _term(n, F.col("place")) for n in _ALL})
    stored, _ = tables.cut(summed.withColumns({f"f{n}": F.col(f"f{n}") % _PRIMES[n] for n in _ALL}).drop("stretch"))
    tables.drop(path)
    return stored


def beginnings(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    `forks` (id, base, head) says which conversations are branches. Returns `id`, `depth` (the
    number of turns), `a` and `b` (the fingerprint), `up_a` and `up_b` (that of one turn less),
    `turn_a`, `turn_b` and `bytes` of the last turn, and `ends`, 1 for the whole conversation.
    """
    sizes = stored.groupBy("id").agg(F.count("*").alias("size"))
    convs = sizes.join(forks, "id", "full").select(
        "id", "base", F.coalesce("head", F.lit(0)).cast("long").alias("head"), F.coalesce("size", F.lit(0)).alias("size")
    )
    prints = [f"f{n}" for n in _ALL]

    # The last turn taken from the base, and the last own turn left out.
    bases = convs.join(sizes.select(F.col("id").alias("base"), F.col("size").alias("base_size")), "base", "left")
    taken = F.least("head", F.coalesce("base_size", F.lit(0)))
    bases = bases.select("id", "base", "head", "size", taken.alias("taken"), (taken + F.greatest(F.col("size") - F.col("head"), F.lit(0))).alias("length"))
    head_end = stored.select(F.col("id").alias("base"), F.col("place").alias("taken"), *[F.col(f).alias(f"head_{f}") for f in prints])
    own_end = stored.select("id", F.col("place").alias("head"), *[F.col(f).alias(f"own_{f}") for f in prints])
    joints = bases.join(head_end, ["base", "taken"], "left").join(own_end, ["id", "head"], "left")

    # Heads are looked up in stretches, so that a long base costs no more than what is taken.
    stretch = F.floor((F.col("place") - 1) / _STRETCH)
    wanted = bases.filter("taken > 0").select(
        "id", "base", "taken", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / _STRETCH))).alias("stretch")
    )
    heads = wanted.join(stored.withColumnRenamed("id", "base").withColumn("stretch", stretch), ["base", "stretch"]).filter("place <= taken")
    heads = heads.select("id", F.col("place").alias("depth"), "length", "turn_a", "turn_b", "bytes", *prints)

    def moved(n: int) -> Column:
        """The fingerprint of the head and of the own turns from there, moved behind it."""
        own = F.pmod(F.col(f"f{n}") - F.coalesce(f"own_f{n}", F.lit(0)), F.lit(_PRIMES[n]))
        return (F.coalesce(f"head_f{n}", F.lit(0)) + own * _power(n, F.col("taken") - F.col("head"))) % _PRIMES[n]

    tails = stored.join(joints.drop("base", "size"), "id").filter("place > head").select(
        "id", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"), "length", "turn_a", "turn_b", "bytes", *[moved(n).alias(f"f{n}") for n in _ALL]
    )

    def packed(of: list[Column], names: tuple[str, str]) -> list[Column]:
        return [F.shiftleft(of[n], 31).bitwiseOR(of[n + 1]).alias(name) for n, name in zip((0, 2), names)]

    before = [F.pmod(F.col(f) - _term(n, F.col("depth")), F.lit(_PRIMES[n])) for n, f in enumerate(prints)]
    ends = (F.col("depth") == F.col("length")).cast("long").alias("ends")
    nothing, unknown = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = bases.withColumn("depth", nothing).select(
        "id", "depth", nothing.alias("a"), nothing.alias("b"), unknown.alias("up_a"), unknown.alias("up_b"),
        nothing.alias("turn_a"), nothing.alias("turn_b"), nothing.alias("bytes"), ends,
    )
    turns = heads.unionByName(tails).select(
        "id", "depth", *packed([F.col(f) for f in prints], ("a", "b")), *packed(before, ("up_a", "up_b")), "turn_a", "turn_b", "bytes", ends
    )
    return roots.unionByName(turns)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order; a node may span batches."""
    node, state = None, None
    for batch in batches:
        done = []
        for *key, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(piece.encode())
            else:
                state.update(f",{piece}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*_NODE, "digest"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], names=[*_NODE, "digest"])


def prefix_trie(
    turns: DataFrame, forks: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The tree of the conversations' common beginnings, one row for each node.

    `forks` (`id_col`, `base_id`, `head`) names branches: the conversation takes the first
    `head` turns of `base_id`, or all if it has fewer, instead of as many of its own.

    A node is a sequence of turns (role, text) that some conversation begins with, from the
    empty one on. Returns `conv_id`, the smallest conversation that begins so; `depth`, the
    number of turns; `parent_conv_id`, that of one turn less, null for the root; `n_convs`
    that begin so; `n_children`; `n_leaves`, the childless nodes among this and those below;
    `saved_bytes`, the text that need not be read again by a reader that keeps each beginning
    it has seen, for this node and those below; and `ends_sha256`, a digest of the ids of the
    conversations that end here, ascending and joined by commas.

    Turns go by `turn_col`, nulls first; ties go by role, then the text's first 64 characters,
    then its digest. Repeated rows are turns of their own. Null roles and texts count as
    empty, turns without a conversation id are left out. A conversation may have a fork
    and no turns. Of several forks of one conversation the one with the longest head counts.
    Without conversations the tree is empty. Other columns are ignored.
    """
    tables = RunTables(turns.sparkSession, "prefix_trie")
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    if forks is None:
        forks = rows.select("id", F.lit(None).cast("long").alias("base"), F.lit(0).alias("head")).limit(0)
    else:
        best = F.max(F.struct(F.greatest("head", F.lit(0)).alias("head"), F.col("base_id").cast("long").alias("base"))).alias("best")
        forks = forks.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(best).select("id", "best.*")
    stored = stored_turns(rows, tables)
    members, _ = tables.cut(beginnings(stored, forks))

    equal = (F.min("turn_a") == F.max("turn_a")) & (F.min("turn_b") == F.max("turn_b"))
    nodes = members.groupBy(*_NODE).agg(
        F.min("id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
        ((F.count("*") - 1) * F.max("bytes")).alias("saved"), (F.sum("ends") == F.count("*")).cast("long").alias("leaf"), equal.alias("equal"),
    )
    mixed = F.raise_error(F.lit("different turns have one fingerprint")).cast("long")
    nodes, _ = tables.cut(nodes.withColumn("conv_id", F.when(F.col("equal"), F.col("conv_id")).otherwise(mixed)).drop("equal"))

    owned = nodes.groupBy(F.col("conv_id").alias("id")).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("below"))
    zero = F.lit(0).cast("long")
    sums = (
        members.join(owned, "id").select(*_NODE, "n_leaves", "below", zero.alias("n_children"))
        .unionByName(nodes.filter("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"), zero.alias("n_leaves"), zero.alias("below"), F.lit(1).cast("long").alias("n_children")))
        .groupBy(*_NODE).agg(*[F.sum(c).alias(c) for c in ("n_leaves", "below", "n_children")])
    )
    pieces = members.filter("ends = 1").groupBy(*_NODE, F.floor(F.col("id") / _PIECE).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")
    )
    ends = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "part").select(*_NODE, "ids").mapInArrow(_digests, "depth long, a long, b long, digest string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))

    above = running_sums(nodes.withColumn("stretch", F.floor(F.col("depth") / _STRETCH)), "conv_id", "stretch", ["depth"], above=F.col("saved"))
    return above.join(sums, _NODE).join(ends, _NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("above") + F.col("saved")).alias("saved_bytes"),
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
