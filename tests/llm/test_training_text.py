"""Each operator against a brute-force version, an exact round trip or known answers, on
small rows made up here, with null, empty, repeated and very long texts among them."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from postflow.llm import line_dedup
from postflow.llm.chat_format import format_chats, parse_chat
from postflow.llm.decontamination import contaminated_documents, drop_contaminated
from postflow.llm.edit_fingerprint import edit_signature, likeness
from postflow.llm.language_id import TextModel, identify_languages, train_text_model
from postflow.llm.licenses import align, find_licenses
from postflow.llm.line_dedup import dedup_lines
from postflow.llm.piece_segmentation import Segmenter, decode, encode, load_pieces
from postflow.llm.simhash_dedup import drop_near_duplicates, linked, near_duplicate_groups
from postflow.llm.substring_dedup import remove_repeated_passages
from postflow.llm.text_runs import text_slices
from postflow.llm.toxicity import _train_chain, toxicity, train_toxicity
from postflow.session import RunTables

SCHEMA = "doc_id long, text string, score string, key string"  # two clashing extra names


def sentence(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage = sentence(rng, 60)
    long = sentence(rng, 30000)
    return [
        passage, f"{sentence(rng, 20)} {passage}\n{sentence(rng, 9)}", sentence(rng, 80), sentence(rng, 34),
        None, "", " \t\n", long, "a " * 200, "Ünïcode ▁ Text x", passage, "one", sentence(rng, 35) + "\r\n" + sentence(rng, 40),
    ]


@pytest.fixture()
def docs(spark, texts):
    rows = [(i, t, "s", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[3], None, None)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs):
    rows = docs.collect()
    starts = Counter(tuple(w[i : i + 35]) for r in rows for w in [words(r.text)] for i in range(len(w) - 34))
    expected = []
    for r in rows:
        w = words(r.text)
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_simhash_groups_match_brute_force(docs):
    rows = docs.collect()

    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = [(r.doc_id, m, least[g]) for r, m, g in zip(rows, marks, group)]
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_vantage_search_finds_every_link():
    import numpy as np

    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**63, 1500).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 12, 3000).astype(np.uint64)  # a dense ball around one point
    ball = points[0] ^ flips[:1500] ^ flips[1500:]
    points = np.unique(np.concatenate([points, ball, points[1:300] ^ np.uint64(5)]))

    def groups(pairs):
        root = {int(p): int(p) for p in points}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            a, b = find(int(a)), find(int(b))
            root[max(a, b)] = min(a, b)
        return {p: find(p) for p in root}

    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    assert groups(zip(*linked(points, 2))) == groups((points[i], points[j]) for i, j in zip(*np.nonzero(near)))


def test_line_dedup_keeps_one_occurrence(spark):
    rng = random.Random(1)
    line, other, long = sentence(rng, 40), sentence(rng, 12), sentence(rng, 300)
    close = line.split()
    close[7] = "changed"
    rows = [
        (1, f"{line}\nTitle\n{other}"), (2, f"{line.upper()}\n{sentence(rng, 10)}"), (3, f"Title\n{line}"),
        (4, long), (5, f"{long}\nx y z q own"), (6, None), (7, ""), (8, f"{other}\n{other}"), (9, "Title\n\nshort"), (9, "Title\n\nshort"),
    ]
    docs = spark.createDataFrame([(*r, "s", "k") for r in rows], SCHEMA)
    result = dedup_lines(docs)
    got = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == docs.columns and result.count() == len(rows)
    assert got == {
        1: rows[0][1], 2: rows[1][1].split("\n")[1], 3: "Title", 4: long, 5: "x y z q own", 6: None, 7: "", 8: "", 9: "Title\n\nshort",
    }
    assert dedup_lines(docs.limit(0)).count() == 0


def test_line_dedup_keeps_short_lines_of_texts_without_others(spark):
    poem = "own words\n\nnobody else\nwrote these"
    rows = [(1, "a line that many texts share"), (2, f"{poem}\na line that many texts share")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: poem}


def test_line_dedup_links_changed_lines(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        size = rng.choice([10, 20, 40, 80])
        line = sentence(rng, size).split()
        rows.append((2 * i, " ".join(line)))
        line[rng.randrange(size)] = "changed"
        rows.append((2 * i + 1, " ".join(line)))
    emptied = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("text = ''").collect()
    assert all(r.doc_id % 2 for r in emptied) and len(emptied) == 60


def changed(rng, line, share):
    """The line with this share of its words replaced, left out or put in."""
    words = line.split()
    for place in rng.sample(range(len(words)), round(share * len(words))):
        words[place] = rng.choice([f"n{rng.random()}"] * 4 + ["", f"{words[place]} n{rng.random()}"])
    return " ".join(words)


def similarity(a, b):
    """Share of words that the fewest edits leave unchanged."""
    a, b = a.split(), b.split()
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return 1 - row[-1] / max(len(a), len(b))


def test_line_dedup_removes_similar_lines_only(spark):
    rng, pairs = random.Random(8), []
    for n in range(1200):
        line = sentence(rng, rng.choice([5, 10, 20, 40]), 3000)
        pairs.append((line, changed(rng, line, rng.choice([0.1, 0.2, 0.3]))))
    rows = [(2 * n + k, text) for n, pair in enumerate(pairs) for k, text in enumerate(pair)]
    gone = {r.doc_id // 2 for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("text = ''").collect()}
    alike = {n for n, (a, b) in enumerate(pairs) if similarity(a, b) >= 0.8 - 1e-9 and len(b.split()) >= 5}
    assert gone == alike and 400 < len(alike) < 1100


def test_line_dedup_of_texts_with_many_lines(spark):
    rng = random.Random(6)
    text = "\n".join(sentence(rng, 6, 10**6) for _ in range(50000))
    rows = dedup_lines(spark.createDataFrame([(1, text, "a"), (2, text, "b")], "doc_id long, text string, dropped string")).orderBy("doc_id").collect()
    assert [(r.text, r.dropped) for r in rows] == [(text, "a"), ("", "b")]


def test_line_dedup_finds_long_lines_with_words_put_in(spark):
    rng = random.Random(3)
    long = sentence(rng, 256).split()
    rows = [(1, " ".join(long)), (2, " ".join([*long[:3], "one", *long[3:]])), (3, " ".join([*long[:9], *sentence(rng, 20).split(), *long[9:]]))]
    assert [r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()] == [rows[0][1], "", ""]


def test_line_dedup_finds_pairs_among_lines_that_share_words(spark):
    # Common words bring many unrelated lines under the same keys.
    rng, rows = random.Random(9), []
    for i in range(1500):
        line = [f"c{n}" for n in rng.sample(range(40), 10)] + sentence(rng, 20).split()
        rows.append((i, " ".join(line)))
        for at in rng.sample(range(10, 30), 3):
            line[at] = f"new{rng.random()}"
        rows.append((i + 10000, " ".join(line)))
    emptied = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("text = ''").collect()
    assert all(r.doc_id >= 10000 for r in emptied) and len(emptied) == 1500


def test_line_dedup_compares_all_lines_with_common_words(spark):
    # Variants of one line: all share word pairs, but each is similar to its own partner only.
    rng, rows = random.Random(4), []
    frame = sentence(rng, 12, 10**6).split()
    for n in range(400):
        line = [*frame, *(f"v{n}x{k}" for k in range(8))]
        rows.append((n, " ".join(line)))
        rows.append((n + 1000, " ".join(["y0", "y1", *line[2:8], "y2", *line[9:11], "y3", *line[12:]])))
    gone = sorted(r.doc_id for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("text = ''").collect())
    assert gone == [n + 1000 for n in range(400)]


def test_line_dedup_pairs_few_long_lines_of_common_phrases(spark):
    # Half of the phrases of any two lines differ, so none of their edit distances needs to be computed.
    rng = random.Random(7)
    phrases = [sentence(rng, 10, 10**6) for _ in range(60)]
    rows = [(n, n, " ".join(rng.sample(phrases, 30))) for n in range(80)]
    lines = line_dedup.line_words(spark.createDataFrame(rows, "key long, id long, text string"), 5)
    tables = RunTables(spark, "test")
    classes, _ = tables.cut(lines.select("line", "words"))
    listed = line_dedup._listed(classes, tables, 0.8)
    assert listed.filter(F.col("n") > line_dedup.CROWD).select("line").distinct().count() == 80
    apart = spark.createDataFrame([], "line long, component long")
    assert line_dedup._pairs_between_groups(listed, apart, classes, tables, 0.8).count() < 80


def test_chats_survive_control_strings(spark):
    # Turns made up for this test; some try to end a turn or start another one.
    said = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 2, "assistant", "a <\\| b <\\\\| <|"),
        (2, None, None, None), (2, 3, "a\nb", "x"), (None, 1, "assistant", "y"), (3, 1, "user", "same"), (3, 1, "user", "same"),
    ]
    chats = format_chats(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    for row in chats.withColumn("turns", parse_chat(F.col("formatted"))).collect():
        assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for c, _, r, t in said if c == row.conv_id]
        assert "".join(s.text for s in row.segments) == row.formatted
        assert row.formatted.count("<|im_end|>") == len(row.turns)


def test_edit_signature_follows_order_and_edits(spark):
    rng = random.Random(4)
    parts = [sentence(rng, 40) for _ in range(10)]
    rows = [(" ".join(parts), " ".join(p)) for p in (parts, parts[::-1], [*parts[:9], sentence(rng, 40)], [sentence(rng, 400)])]
    rows += [(None, ""), ("a b", "a b"), ("a b c d e f g", "q w e r t y u"), ("z " * 3000, "z " * 3000)]
    frame = spark.createDataFrame(rows, "a string, b string")
    same, turned, edited, other, empty, short, apart, repeats = (
        r[0] for r in frame.select(likeness(edit_signature("a"), edit_signature("b"))).collect()
    )
    assert same == empty == short == repeats == 1 and other < 0.1 and apart == 0
    assert turned < 0.85 and 0.4 < edited < 1


def test_benchmark_items_are_found_with_other_values(spark):
    # A made-up question, and copies with other names and numbers.
    item = "Yesterday Anna bought 12 apples and 5 pears at the market, then Anna gave 5 pears to her friend Tom who was waiting outside."
    retold = item.replace("Anna", "Bertha").replace("12", "30").replace("5", "9").replace("Tom", "Jim")
    mixed = item.replace("Anna bought", "Bertha bought").replace("Tom", "Bertha")
    rng = random.Random(6)
    rows = [(1, f"{sentence(rng, 30)}. {item} {sentence(rng, 30)}"), (2, retold), (3, sentence(rng, 60)), (4, None), (5, ""), (None, item), (6, mixed), (1, "fine text that shares the id only")]
    docs = spark.createDataFrame([(*r, "s", "k") for r in rows], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r["items"] for r in contaminated_documents(docs, bench).collect()}
    assert {1, 2, None} <= set(found) and not {3, 4, 5} & set(found)
    assert found[2][0].item_id == 7 and found[2][0].coverage == 1
    assert 6 not in found or found[6][0].coverage < 1
    assert sorted(r.text for r in drop_contaminated(docs, bench).filter("doc_id = 1").collect()) == [rows[-1][1]]
    assert drop_contaminated(docs, bench.limit(0)).count() == len(rows)


def test_benchmark_items_of_numbers_and_names_are_found(spark):
    # Made-up questions, copied as they are or with other values.
    sums = "Compute 12 + 7 * 3 - 4 + 9 / 2 and 8"
    fruit = "Ann has 3 apples. Bob has 5 pears. Cal has 9 plums."
    price = "Yesterday the old shop sold 1,200 red lamps to people from the next town"
    rows = [(1, f"Some text before. {sums} and after"), (2, fruit.replace("Ann", "Dan").replace("Bob", "Eve").replace("Cal", "Flo").replace("3", "4")), (3, price.replace("1,200", "900")), (4, sums.replace("7", "6"))]
    bench = spark.createDataFrame([(1, sums), (2, fruit), (3, price)], "item_id long, text string")
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: [(i.item_id, i.coverage) for i in r["items"]] for r in found} == {n: [(n, 1.0)] for n in (1, 2, 3)}


def test_pieces_round_trip_and_n_best_are_exact(spark, docs):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = spark.sparkContext.broadcast(pieces)
    coded = docs.select("text", encode("text", shared).alias("e")).select("text", "e", decode("e.ids", shared).alias("back"))
    assert all(r.back == (r.text or "") for r in coded.collect())
    segmenter = Segmenter(pieces)

    def every(text, ids=()):
        if not text:
            yield sum(pieces.scores[i] for i in ids), ids
        for n in range(1, len(text) + 1):
            options = [segmenter.known.get(text[:n])] + ([int(pieces.single[text[0]])] if n == 1 else [])
            for piece in options:
                if piece is not None:
                    yield from every(text[n:], (*ids, piece))

    best = sorted((s for s, _ in every(b" at the end")), reverse=True)[:4]
    row = spark.createDataFrame([("at the end",)], "t string").select(encode("t", shared).alias("e")).first().e
    assert [row.score, *(a.score for a in row.alternatives)] == pytest.approx(best)


def test_long_runs_without_spaces_are_segmented_whole(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    segmenter, shared = Segmenter(pieces), spark.sparkContext.broadcast(pieces)
    rng = random.Random(7)
    for text in ("".join(rng.choice(["the", "and", "ing", "é", "日本", "tion", "/"]) for _ in range(400)), "=" * 3000):
        word = b" " + text.encode()
        best = [0.0]
        for end in range(1, len(word) + 1):
            steps = [best[end - 1] + pieces.scores[pieces.single[word[end - 1]]]]
            steps += [best[end - k] + pieces.scores[segmenter.known[word[end - k : end]]] for k in segmenter.lengths if k <= end and word[end - k : end] in segmenter.known]
            best.append(max(steps))
        row = spark.createDataFrame([(text,)], "t string").select(encode("t", shared).alias("e")).select("e", decode("e.ids", shared).alias("back")).first()
        assert row.back == text and row.e.score == pytest.approx(best[-1], abs=1e-6)
        assert len(row.e.alternatives) == 3
        for other in row.e.alternatives:
            ids = list(row.e.ids)
            for change in reversed(other.changes):
                ids[change.start : change.end] = change.ids
            assert b"".join(pieces.texts[i] for i in ids) == word and sum(pieces.scores[i] for i in ids) == pytest.approx(other.score)


def test_line_dedup_writes_pairs_before_it_moves_their_words(spark, monkeypatch):
    written, cut = [], RunTables.cut

    def watched(self, df):
        written.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString()))
        return cut(self, df)

    monkeypatch.setattr(RunTables, "cut", watched)
    rng = random.Random(15)
    lines = [sentence(rng, 12, 400) for _ in range(60)]
    docs = spark.createDataFrame([(i, f"{line} x{i}", "s", "k") for i, line in enumerate(lines * 2)], SCHEMA)
    assert dedup_lines(docs).filter("text <> ''").count() == 60
    compared = [plan for columns, plan in written if columns == ["a", "b"] and "levenshtein" in plan]
    # Shuffle files stay until a table is written: only those of the two joins with words may gather.
    assert compared and all(plan.count("Join ") == 2 and "Aggregate" not in plan for plan in compared)


def test_lines_that_share_a_passage_meet_once(spark, monkeypatch):
    met, meetings = [], line_dedup._meetings
    monkeypatch.setattr(line_dedup, "_meetings", lambda *given: met.append(meetings(*given)) or met[-1])
    rng = random.Random(16)
    passage = sentence(rng, 40, 10**6)
    rows = [(n, n, f"{passage} {sentence(rng, 2, 10**6)}") for n in range(60)]
    tables = RunTables(spark, "test")
    classes, _ = tables.cut(line_dedup.line_words(spark.createDataFrame(rows, "key long, id long, text string"), 5).select("line", "words"))
    none = spark.createDataFrame([], "line long, component long")
    pairs = line_dedup._pairs_between_groups(line_dedup._listed(classes, tables, 0.8), none, classes, tables, 0.8)
    assert pairs.count() == 60 * 59 // 2 and met[0].count() < 1.5 * 60 * 59 // 2


def test_learning_toxic_words_takes_little_memory():
    rng = random.Random(12)
    column = pa.array([" ".join(rng.choice("abcdefgh") * 3 + f"{chr(97 + rng.randrange(26))}" * 6 for _ in range(400)) for _ in range(1000)])
    texts = list(text_slices(column))
    labels = [np.arange(len(t.offsets) - 1) % 2 for t in texts]
    _train_chain(texts, labels)  # tables that are kept
    tracemalloc.start()
    try:
        _train_chain(texts, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 14 * sum(len(t.data) for t in texts)


def test_texts_to_learn_toxic_words_from_stay_out_of_the_session(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(400)), lambda n: F.translate(F.hex(F.xxhash64("doc_id", n)), "0123456789", "ghijklmnop")))
    docs = spark.range(1000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    tracemalloc.start()
    try:
        train_toxicity(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1000 * 400 * 16 / 2


def test_toxic_words_are_learned_from_document_labels(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text, bad = sentence(rng, 60, 400).split(), i % 5 == 0
        if bad:
            text[10] = rng.choice(["zorgish", "zorgy"])  # invented insults
        rows.append((i, " ".join(text), "s", "k")), labels.append((i, int(bad)))
    docs = spark.createDataFrame([*rows, (1000, None, "s", "k"), (1001, "", "s", "k")], SCHEMA)
    learned = spark.createDataFrame([x for x in labels if x[0] % 4], "doc_id long, toxic int")
    found = docs.select("doc_id", "text", toxicity("text", train_toxicity(docs, learned)).alias("t")).collect()
    assert all((r.t.score >= 0.3) == (r.doc_id < 600 and r.doc_id % 5 == 0) for r in found)
    assert all(r.text[s.start : s.end].startswith("zorg") for r in found for s in r.t.spans)
    blank = train_toxicity(docs, learned.limit(0))
    assert all(0 <= r[0].score <= 1 for r in docs.select(toxicity("text", blank)).collect())


def test_page_evidence_settles_short_texts(spark):
    docs = spark.createDataFrame([(1, "the house and the garden with the tree " * 9, "en"), (2, "das haus und der garten mit dem baum " * 9, "de")], "doc_id long, text string, lang string")
    pages = [(i, f"https://a.example.de/{i}", '<html lang="de"><p>das haus und der baum mit dem garten</p>') for i in range(9)]
    pages += [(20 + i, f"https://b.example.com/{i}", '<html lang="en"><p>the garden and the tree</p>') for i in range(9)]
    pages += [(50, "https://a.example.de/x", '<html lang="de"></html>'), (51, None, None), (None, "no address", "")]
    model = train_text_model(docs)
    got = {r.page_id: r.lang for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(got) == len(pages) and all(got[i] == "de" and got[20 + i] == "en" for i in range(9)) and got[50] == "de"
    assert isinstance(model, TextModel)


def test_license_alignment(spark):
    assert align([9, 1, 2, 7, 3, 4], [1, 2, 3, 4]) == [(1, 0), (2, 1), (4, 2), (5, 3)]
    rows = [("Text. Released under the MIT License. More.",), ("This work is LICENSED under CC BY-NC 4.0",), ("the license is old",), (None,), ("",), ("Released under the MIT License.\n" * 3,)]
    found = [r[0] for r in spark.createDataFrame(rows, "t string").select(find_licenses("t")).collect()]
    assert [[m.license for m in f] for f in found] == [["MIT"], ["CC-BY-NC-4.0"], [], [], [], ["MIT"]]
    assert rows[0][0][found[0][0].start : found[0][0].end] == "Released under the MIT License"


def test_related_licenses_are_told_apart(spark):
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    clauses = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    expected = {
        header.format("", 3): "GPL-3.0", header.format("", 2): "GPL-2.0", header.format("Lesser ", 2.1): "LGPL-2.1", header.format("Affero ", 3): "AGPL-3.0",
        f"{clauses}\nTHIS SOFTWARE IS PROVIDED BY Us": "BSD-2-Clause",
        f"{clauses}3. Neither the name of Us nor the names of our friends may be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "see https://creativecommons.org/licenses/by-nd/3.0/": "CC-BY-ND-3.0",
        "Our code is available under the MIT license": "MIT", "Published under the GPLv2": "GPL-2.0", "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was not distributed with this file, You can obtain one at x": "MPL-2.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "Dedicated to all under CC0": "CC0-1.0",
    }
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", find_licenses("t").alias("found")).collect()
    assert {r.t: [m.license for m in r.found] for r in rows} == {t: [name] for t, name in expected.items()}
