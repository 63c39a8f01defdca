"""Repeated and nearly repeated lines, removed but for one occurrence.

Lines are lower-cased and cut into words at spaces; lines of equal words form a class. Two
classes are linked if the edit distance between them, counted in words, is small enough. The search
misses no link: an edit touches two pairs of neighbouring words at most, so of a line's
pairs a similar line lacks no more than twice the edits allowed. Each line is therefore listed
under that many of its pairs and one more, the rarest ones. If two lines are similar, the rarest pair
that both have is among those of either.

Lines listed under a common pair of words are compared. Where very many are, most are variants of one
line. Those are first compared with a few neighbours, which links nearly all of them; then
only lines that are still in different groups are compared, each with all others.

For the edit distance, each word becomes one character out of half a million.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.arrays import let
from postflow.operators.graph import connected_components
from postflow.session import RunTables

#: Under a pair of words with more lines than this, groups are formed before all are compared.
CROWD = 32
#: With so many neighbours on each side.
NEIGHBOURS = 4
#: Lines under such pairs have marks of so many longs, a power of two.
LONGS = 8
#: Each line knows so many of its keys before a key, to tell whom it has met.
EARLIER = 8
#: The numbers of lines to drop are broadcast up to this many.
BROADCAST_ROWS = 1_000_000
#: Words are counted in so many bins, by hash. The counts only decide which pairs are the rarest.
BINS = 1 << 16


def line_words(rows: DataFrame, min_words: int) -> DataFrame:
    """Each line of `rows` (key, id, text) with enough words: its `place` (no_id, id, key, at), the
    hashes of its words and a hash of these (`line`)."""
    words = lambda line: F.transform(F.array_remove(F.split(line, " "), ""), lambda w: F.hash(w))
    # Cut into words before the lines become rows: a filter on a column is computed apart from the column.
    lines = rows.select("key", "id", F.posexplode(F.transform(F.split(F.lower("text"), "\n"), words)).alias("at", "words"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "at").alias("place")
    return lines.filter(F.size("words") >= min_words).select(place, F.xxhash64("words").alias("line"), "words")


def _frequencies(classes: DataFrame) -> Column:
    """An array that has for each bin of words a level, which grows with the logarithm of their number."""
    words = classes.select(F.explode("words").alias("word")).groupBy(F.col("word").bitwiseAND(BINS - 1).alias("bin"))
    counts = words.count().toArrow()
    levels = np.ones(BINS, np.uint8)
    levels[counts["bin"].to_numpy()] = 1 + 2 * np.log2(counts["count"].to_numpy()).clip(0, 30)
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _rarest_pairs(classes: DataFrame, similarity: float) -> DataFrame:
    """line and key: of a line's pairs of neighbouring words so many that a similar line has one of them."""
    levels = _frequencies(classes)
    wanted = F.floor(2 * (1 - similarity) * F.size("words") + 1e-9).cast("int") + 1
    # The level goes to the upper half of a long, beside the word.
    level = lambda w: F.shiftleft(F.get(levels, w.bitwiseAND(BINS - 1)), 32) + w.bitwiseAND(0x7FFFFFFF)
    levelled = classes.select("line", wanted.alias("wanted"), F.transform("words", level).alias("words"))
    rank = lambda x, y: F.shiftleft(F.shiftright(x + y, 32), 56)
    # Arrays without nulls are sorted faster.
    pair = lambda x, y: F.coalesce(rank(x, y) + F.shiftrightunsigned(F.xxhash64(x, y), 8), F.lit(0))
    others = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, others), F.slice("words", 2, others), pair)
    rarest = levelled.select("line", F.slice(F.sort_array(F.array_distinct(pairs)), 1, F.col("wanted")).alias("keys"))
    return rarest.select("line", F.explode_outer("keys").alias("key")).filter("key IS NOT NULL")


def _near(x: str, y: str, similarity: float, longs: int = 2) -> Column:
    """Whether the lengths and the marks of the words, of so many longs, allow the similarity."""
    sizes = F.col(x + "size"), F.col(y + "size")
    longest = F.greatest(*sizes)
    unlike = [F.bit_count(F.col(x + odd).bitwiseXOR(F.col(y + odd))) for odd in (f"odd{n}" for n in range(longs))]
    # An edit puts in a word, takes one out, or both.
    edits = F.floor(longest * (1 - similarity) + 1e-9)
    return (longest - F.least(*sizes) <= edits) & (sum(unlike[1:], unlike[0]) <= 2 * edits)


def _listed(classes: DataFrame, tables: RunTables, similarity: float) -> DataFrame:
    """The lines under each pair of words (`key`) that has more than one, and their number `n`."""
    keys = _rarest_pairs(classes, similarity).withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    shared, shared_path = tables.cut(keys)
    odd = "aggregate(words, 0L, (bits, w) -> bits ^ if(w & 64 = {}, shiftleft(1L, w & 63), 0L)) AS odd{}"
    marks = classes.select("line", F.size("words").alias("size"), F.expr(odd.format(0, 0)), F.expr(odd.format(64, 1)))
    listed, _ = tables.cut(shared.join(marks, "line"))
    tables.drop(shared_path)
    return listed


def _first_pairs(listed: DataFrame, similarity: float) -> DataFrame:
    """Pairs a < b of lines to compare: all under keys with few lines, neighbours under the others."""
    few = listed.filter(F.col("n") <= CROWD).drop("n")
    both = few.alias("x").join(few.alias("y"), F.expr("x.key = y.key AND x.line < y.line") & _near("x.", "y.", similarity))
    found = both.select(F.col("x.line").alias("a"), F.col("y.line").alias("b"))
    # Dealt by range, so that a key that many lines share is spread over many tasks.
    dealt = listed.filter(F.col("n") > CROWD).repartitionByRange("key", "line").withColumn("task", F.spark_partition_id())
    order = Window.partitionBy("task").orderBy("key", "line")
    befores = [F.lag(F.struct("key", "line", "size", "odd0", "odd1"), n).over(order) for n in range(1, NEIGHBOURS + 1)]
    beside = dealt.withColumn("befores", F.array(*befores)).withColumn("before", F.explode("befores"))
    beside = beside.filter((F.col("key") == F.col("before.key")) & _near("", "before.", similarity))
    return found.union(beside.select(F.col("before.line").alias("a"), F.col("line").alias("b"))).distinct()


def _long_marks(classes: DataFrame) -> DataFrame:
    """For each line `LONGS` longs whose bits are flipped by its words, each by its first, second and
    further occurrences apart, so that also long lines of few different words can be told apart."""
    words = classes.select("line", F.explode("words").alias("word")).groupBy("line", "word").count()
    each = words.select("line", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("nth"), "word")
    bits = each.select("line", F.hash("word", "nth").alias("bit"))
    odd = "coalesce(bit_xor(if(shiftright(bit, 6) & {} = {}, shiftleft(1L, bit & 63), 0L)), 0L) AS odd{}"
    return bits.groupBy("line").agg(*(F.expr(odd.format(LONGS - 1, n, n)) for n in range(LONGS)))


def _meetings(grouped: DataFrame, similarity: float) -> DataFrame:
    """Pairs a < b of lines to compare, of different groups and under a common key. Lines that share a
    passage have many keys in common; if one of the `earlier` ones is the same for both, they met there."""
    sizes = grouped.groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups"))
    mixed = grouped.join(largest.filter("groups > 1").select("key", F.col("most.group").alias("most")), "key")
    # Every such pair has a line outside the largest group.
    outside = mixed.filter(F.col("group") != F.col("most"))
    apart = F.expr("x.key = y.key AND x.group <> y.group AND (y.group = y.most OR x.line < y.line)")
    met = F.arrays_overlap("x.earlier", "y.earlier")
    both = outside.alias("x").join(mixed.alias("y"), apart & _near("x.", "y.", similarity, LONGS) & ~met)
    return both.select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b"))


def _pairs_between_groups(
    listed: DataFrame, groups: DataFrame, classes: DataFrame, tables: RunTables, similarity: float
) -> DataFrame:
    """All pairs a < b to compare under keys with many lines, but for those within one of the
    `groups` (line, component)."""
    crowded = listed.filter(F.col("n") > CROWD).select("key", "line", "size")
    marks = _long_marks(classes.join(crowded.select("line").distinct(), "line", "left_semi"))
    earlier = Window.partitionBy("line").orderBy("key").rowsBetween(-EARLIER, -1)
    crowded = crowded.withColumn("earlier", F.collect_list("key").over(earlier))
    grouped, _ = tables.cut(
        crowded.join(groups, "line", "left").withColumn("group", F.coalesce("component", "line")).drop("component").join(marks, "line")
    )
    return _meetings(grouped, similarity).distinct()


def _links(pairs: DataFrame, classes: DataFrame, tables: RunTables, similarity: float) -> DataFrame:
    """Those of the pairs whose edit distance is small enough."""
    words = classes.select("line", "words")
    both = pairs.join(words.toDF("a", "left"), "a").join(words.toDF("b", "right"), "b")
    allowed = F.floor(F.greatest(F.size("left"), F.size("right")) * (1 - similarity) + 1e-9).cast("int")
    # Each word that only one line has takes an edit. This is quickly counted and rules out most pairs.
    lacking = lambda x, y: F.size(F.array_except(x, y)) <= allowed
    # Characters of four bytes each in UTF-8, from U+80000 on.
    letter = lambda w: F.hex(w.bitwiseAND(0x013F3F3F).cast("long") + 0xF2808080)
    letters = lambda line: F.unhex(F.array_join(F.transform(line, letter), "")).cast("string")
    near = F.call_function("levenshtein", letters("left"), letters("right"), allowed) >= 0  # -1 if farther apart
    links, _ = tables.cut(both.filter(lacking("left", "right") & lacking("right", "left") & near).select("a", "b"))
    return links


def _groups(classes: DataFrame, tables: RunTables, similarity: float) -> DataFrame:
    """line and component of all lines that have a similar one. Pairs are written before their words are
    joined, so that the shuffle files behind them are gone by then."""
    lists = RunTables(tables.spark, "line_lists")
    listed = _listed(classes, lists, similarity)
    pairs, pairs_path = tables.cut(_first_pairs(listed, similarity))
    crowded, _ = tables.cut(listed.filter(F.col("n") > CROWD).select("key", "line", "size", "n"))
    lists.drop(lists.root)
    groups = connected_components(_links(pairs, classes, tables, similarity)).withColumnRenamed("node", "line")
    tables.drop(pairs_path)
    if crowded.isEmpty():
        return groups
    between, _ = tables.cut(_pairs_between_groups(crowded, groups, classes, tables, similarity))
    more = _links(between, classes, tables, similarity)
    if more.isEmpty():
        return groups
    return connected_components(groups.toDF("a", "b").union(more)).withColumnRenamed("node", "line")


def _without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of these numbers."""

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda n: F.get(lines, n)), "\n")

    return let(F.split(text, "\n"), left)


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """The documents, all rows and columns kept, with repeated lines taken out of the text.

    Of each group of lines that are equal or linked by an edit similarity (the share of
    words that edits leave unchanged) of `min_similarity`, the occurrence with the smallest id and
    line number stays. Words are what spaces part, in lower case. Lines of
    fewer than `min_words` words, such as blank lines and headings, are not judged and always
    stay. Kept lines are unchanged and joined by line feeds. No link is missed if `min_similarity`
    is 0.7 or more; below that, lines need a pair of neighbouring words in common.

    A null text stays null. Rows without an id come last in the order. Rows with the same
    id and text are one document: they keep the same lines.
    """
    tables = RunTables(docs.sparkSession, "line_dedup")
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    worded, worded_path = tables.cut(line_words(rows, min_words))
    classes, classes_path = tables.cut(worded.dropDuplicates(["line"]).select("line", "words"))
    lines, lines_path = tables.cut(worded.select("line", "place"))
    tables.drop(worded_path)
    groups = _groups(classes, tables, min_similarity)
    tables.drop(classes_path)

    firsts = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("count"))
    grouped = firsts.join(groups, "line", "left").withColumn("group", F.coalesce("component", "line"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("count").alias("count")).filter("count > 1")
    repeated = grouped.select("line", "group").join(kept, "group").select("line", "kept")
    dropped = (
        lines.select("line", "place").join(repeated, "line").filter(~F.col("place").eqNullSafe(F.col("kept")))
        .groupBy("place.key").agg(F.collect_set("place.at").alias("dropped"))
    )
    dropped, _ = tables.cut(dropped)
    if dropped.agg(F.coalesce(F.sum(F.size("dropped")), F.lit(0))).first()[0] <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    tables.drop(lines_path)

    # The row travels as one column, so that its names can't clash with those used here.
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key")).join(dropped, "key", "left")
    text = F.col("row").getField(text_col)
    left = F.when(F.col("dropped").isNull(), text).otherwise(_without_lines(text, F.col("dropped")))
    return whole.select(*[(left if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
