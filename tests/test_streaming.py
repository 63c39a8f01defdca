"""Streaming jobs: restarts, replays, arrival order and late data."""

import datetime
import json
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from postflow.plans import long_term, profile_history, topic_streams
from postflow.sources.tables import topic_stream
from postflow.streaming import KeyedTable, jdbc
from postflow.streaming.jobs import run_into_batches
from postflow.streaming.sinks import batch_partition_writer, read_batches

UTC = datetime.timezone.utc


def _message(uid, minute, partition, offset, profile=1, extra=None):
    # A made-up post record for the tests.
    record = {"category": "art", "index": offset, "unique_id": uid, "title": "t", "description": "d",
              "follower_count": f"{offset}k", "tag_list": "a,b", "is_image_or_video": "image",
              "image_src": "https://h/x", "downloaded": 1, "save_location": "Local save in /data/art",
              "profile_id": profile}
    record.update(extra or {})
    ts = datetime.datetime(2026, 12, 1, tzinfo=UTC) + datetime.timedelta(minutes=minute)
    return {"topic": "posts", "partition": partition, "offset": offset, "timestamp": ts, "key": None,
            "value": json.dumps(record).encode()}


def _write_files(folder, batches):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])
    for i, batch in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(batch, schema=schema), f"{folder}/part-{i:04d}.parquet")


def _stream(spark, folder):
    return topic_stream(spark, folder, table=None, max_files_per_trigger=1)


def test_archive_survives_restart_exactly_once(spark, tmp_path):
    src = str(tmp_path / "topic")
    first = [_message(f"u{i}", i, 0, i) for i in range(5)]
    # The last message carries a deliberately invalid byte, made up for the test.
    second = [_message(f"u{i}", i, 1, i) for i in range(5)] + [dict(_message("x", 1, 1, 9), value=b"\xff")]
    _write_files(src, [first])
    out, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    topic_streams.archive_topic(_stream(spark, src), out, ckpt)
    files_before = sorted(os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".json"))
    _write_files(src, [first, second])
    topic_streams.archive_topic(_stream(spark, src), out, ckpt)
    topic_streams.archive_topic(_stream(spark, src), out, ckpt)
    back = topic_streams.read_archive(spark, out)
    keys = sorted((r.partition, r.offset) for r in back.collect())
    assert keys == sorted({(m["partition"], m["offset"]) for m in first + second})
    files_after = sorted(os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".json"))
    assert set(files_before) <= set(files_after)
    bad = back.filter("offset = 9").first()
    assert bytes(bad.value) == b"\xff" and bad.archive_date == datetime.date(2026, 12, 1)
    assert back.filter("offset = 3 AND partition = 0").first().timestamp.minute == 3


def test_replayed_batch_is_stored_once(spark, tmp_path):
    path, ckpt = str(tmp_path / "serving"), str(tmp_path / "ckpt")
    write = batch_partition_writer(path, ckpt)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    write(batch, 0)
    write(batch, 1)
    write(batch, 1)  # the same micro-batch delivered again
    stored = read_batches(spark, path, batch.schema)
    assert stored.count() == 4
    assert stored.groupBy("_batch_id").count().orderBy("_batch_id").collect()[1]["count"] == 2


def test_serving_sink_resumes_without_loss_or_repeats(spark, tmp_path):
    src = str(tmp_path / "topic")
    batches = [[_message(f"u{i}", i, 0, i) for i in range(j * 3, j * 3 + 3)] for j in range(3)]
    batches[1].append(dict(_message("u1", 50, 0, 100)))  # a retried post: kept as a second row
    out, ckpt = str(tmp_path / "serving"), str(tmp_path / "ckpt")
    _write_files(src, batches[:1])
    topic_streams.clean_to_serving(_stream(spark, src), out, ckpt)
    _write_files(src, batches)
    topic_streams.clean_to_serving(_stream(spark, src), out, ckpt)
    rows = topic_streams.read_serving(spark, out).collect()
    assert len(rows) == 10
    assert sorted(r["index"] for r in rows) == sorted(m["offset"] for b in batches for m in b)
    assert len([r for r in rows if r.unique_id == "u1"]) == 2


def test_upsert_ignores_arrival_order(spark, tmp_path):
    newer = _message("p", 30, 0, 1, extra={"title": "new"})
    older = _message("p", 10, 1, 7, extra={"title": "old"})
    tie_low = _message("q", 5, 2, 3, extra={"title": "low"})
    tie_high = _message("q", 5, 3, 1, extra={"title": "high"})
    results = []
    for order in ([newer, tie_low], [older, tie_high]), ([older, tie_high], [newer, tie_low]):
        src = str(tmp_path / f"topic{len(results)}")
        _write_files(src, [list(order[0]), list(order[1])])
        work = str(tmp_path / f"work{len(results)}")
        table = topic_streams.keyed_posts(spark, f"{work}/out")
        topic_streams.upsert_latest(_stream(spark, src), table, f"{work}/checkpoint")
        topic_streams.upsert_latest(_stream(spark, src), table, f"{work}/checkpoint")  # a restart changes nothing
        table = table.read()
        results.append({r.unique_id: r.title for r in table.collect()})
    assert results[0] == results[1] == {"p": "new", "q": "high"}


def test_windowed_counts_keep_late_messages_without_watermark(spark, tmp_path):
    src = str(tmp_path / "topic")
    early = [_message(f"u{i}", 5, 0, i) for i in range(3)]
    late = [_message("late", 7, 0, 10)]  # arrives a whole batch later, for the first hour
    later = [_message(f"v{i}", 600 + i, 0, 20 + i) for i in range(2)]
    _write_files(src, [early, later, late])
    counts = topic_streams._stateful(
        topic_streams.Job(spark, "hourly", str(tmp_path / "w")),
        topic_streams.hourly_profile_counts(_stream(spark, src)),
        ["profile_id", "window_start"],
    )
    got = {r.window_start.hour: r.posts for r in counts.collect()}
    assert got == {0: 4, 10: 2}


def test_late_message_dropped_once_window_is_final(spark, tmp_path):
    # Spark filters late rows with the watermark that evicted state in the previous
    # batch, so the late message comes two batches after the watermark moved on.
    src = str(tmp_path / "topic")
    early = [_message(f"u{i}", 5, 0, i) for i in range(3)]
    later = [_message(f"v{i}", 600 + i, 0, 20 + i) for i in range(2)]
    filler = [_message("w", 630, 0, 30)]
    late = [_message("late", 7, 0, 10)]
    _write_files(src, [early, later, filler, late])
    job = topic_streams.Job(spark, "hourly_wm", str(tmp_path / "w"))
    counts = topic_streams.hourly_profile_counts(_stream(spark, src), watermark="1 hour")
    from postflow.streaming.jobs import run_into_batches
    from postflow.streaming.sinks import read_changelog

    run_into_batches(counts, job.out, job.checkpoint, output_mode="update")
    got = {r.window_start.hour: r.posts for r in read_changelog(spark, job.out, counts.schema, ["profile_id", "window_start"]).collect()}
    assert got == {0: 3, 10: 3}


def test_stream_cleaning_equals_batch_cleaning(spark, data_root):
    base = f"{data_root}/sf0.001"
    streamed = topic_streams.stream_clean_unified(spark, base)
    batch = topic_streams.unified_rows(spark.read.parquet(f"{base}/pin_topic.parquet"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_changelog_compaction_keeps_the_state(spark, tmp_path):
    from pyspark.sql import types as T

    from postflow.streaming.sinks import compact_changelog, read_changelog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    path, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    write = batch_partition_writer(path, ckpt)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    snap = compact_changelog(spark, path, schema, ["k"], str(tmp_path / "snap1"))
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    expected = {"a": 2, "b": 5, "c": 1}
    assert {r.k: r.n for r in read_changelog(spark, path, schema, ["k"]).collect()} == expected
    assert {r.k: r.n for r in read_changelog(spark, path, schema, ["k"], snapshot=snap).collect()} == expected
    snap2 = compact_changelog(spark, path, schema, ["k"], str(tmp_path / "snap2"), previous=snap)
    write(spark.createDataFrame([("a", 9)], schema), 3)
    assert {r.k: r.n for r in read_changelog(spark, path, schema, ["k"], snapshot=snap2).collect()} == {**expected, "a": 9}


def test_changelog_follows_a_new_checkpoint(spark, tmp_path):
    from pyspark.sql import types as T

    from postflow.streaming.sinks import read_changelog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    for order in (("one", "two"), ("two", "one")):
        path = str(tmp_path / "-".join(order))
        for n, checkpoint in enumerate(order):
            batch_partition_writer(path, checkpoint)(spark.createDataFrame([("a", n)], schema), 0)
        assert [r.n for r in read_changelog(spark, path, schema, ["k"]).collect()] == [1]


def test_topic_table_may_be_a_folder_or_empty(spark, data_root, tmp_path):
    base = str(tmp_path / "tables")
    spark.read.parquet(f"{data_root}/sf0.001/pin_topic.parquet").repartition(3).write.parquet(f"{base}/pin_topic.parquet")
    live = topic_streams.profile_popularity_live(spark, base)
    batch = topic_streams.profile_popularity_live(spark, f"{data_root}/sf0.001")
    assert sorted(live.collect()) == sorted(batch.collect())
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], spark.read.parquet(f"{data_root}/sf0.001/pin_topic.parquet").schema).write.parquet(
        f"{empty}/pin_topic.parquet")
    assert topic_streams.profile_popularity_live(spark, empty).count() == 0
    assert topic_streams.archive_topic_messages(spark, empty).count() == 0
    assert topic_streams.stream_trending_tags_sliding(spark, empty).count() == 0


def test_snapshot_reads_prune_older_batches(spark, tmp_path):
    from pyspark.sql import types as T

    from postflow.streaming.sinks import compact_changelog, read_changelog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    path, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    write = batch_partition_writer(path, ckpt)
    for b in range(3):
        write(spark.createDataFrame([("a", b)], schema), b)
    snap = compact_changelog(spark, path, schema, ["k"], str(tmp_path / "snap"))
    write(spark.createDataFrame([("a", 7)], schema), 3)
    df = read_changelog(spark, path, schema, ["k"], snapshot=snap)
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(_batch" in plan
    assert [tuple(r) for r in df.collect()] == [("a", 7)]


def test_long_term_table_takes_each_message_once(spark, data_root, tmp_path):
    base = str(tmp_path / "tables")
    first = [_message(f"u{i}", i, 0, i) for i in range(4)]
    second = [_message("u9", 9, 1, 1), dict(_message("x", 1, 1, 2), value=b"{")]  # made up: a cut-off value
    _write_files(f"{base}/pin_topic.parquet", [first])
    sql = "SELECT count(*) AS n, count(category) AS posts FROM {table}"

    def counts():
        return tuple(long_term.longterm_table_query(spark, base, "kept_posts", sql).first())

    assert counts() == counts() == (4, 4)
    _write_files(f"{base}/pin_topic.parquet", [first, second])
    assert counts() == counts() == (6, 5)
    assert spark.table("kept_posts").columns == list(long_term.LONG_TERM_COLUMNS)
    spark.sql("DROP TABLE kept_posts")
    assert counts() == (6, 5)  # found again by its files

    _write_files(str(tmp_path / "empty" / "pin_topic.parquet"), [[]])
    assert long_term.longterm_table_query(spark, str(tmp_path / "empty")).count() == 0


def test_serving_table_has_its_own_columns_only(spark, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "serving")
    _write_files(src, [[_message("u", 1, 0, 1)]])
    topic_streams.clean_to_serving(_stream(spark, src), out, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(out).columns == list(topic_streams.SERVING_COLUMNS)


def test_trailing_popularity_ignores_order_and_drops_old_state(spark, tmp_path):
    day = 24 * 60
    old = [_message("a", 0, 0, 1, profile=p) for p in range(40)]
    recent = [_message("b", 3 * day, 0, 2, extra={"follower_count": "?"}), _message("c", 3 * day + 61, 0, 3, profile=2)]
    late = [_message("d", 2 * day + 120, 0, 4), _message("e", 2 * day + 119, 0, 5)]  # one just inside, one just outside
    clock = [dict(_message("f", 3 * day + 65, 0, 6), value=None)]
    answers = []
    for n, order in enumerate(([old, recent, late, clock, late[:0]], [late, clock, recent, old, []])):
        _write_files(str(tmp_path / f"topic{n}"), order)
        hourly = topic_streams.recent_popularity(_stream(spark, str(tmp_path / f"topic{n}")))
        job = topic_streams.Job(spark, "recent", str(tmp_path / f"work{n}"))
        state = topic_streams._stateful(job, hourly, ["profile_id", "hour"])
        answers.append(sorted((r.profile_id, r.post_count, r.latest_follower_count) for r in topic_streams.trailing_popularity(state).collect()))
        if n == 0:
            query = run_into_batches(hourly, job.out, job.checkpoint, output_mode="update")
            _write_files(str(tmp_path / f"topic{n}"), [*order, [_message("g", 3 * day + 70, 0, 7, profile=3)]])
            query = run_into_batches(hourly, job.out, job.checkpoint, output_mode="update")
            assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] < 10  # the 40 old profiles are gone
    assert answers[0] == answers[1] == [(1, 2, 4000), (2, 1, 3000)]


def test_enriched_posts_survive_a_restart(spark, tmp_path):
    at = datetime.datetime(2026, 1, 1, tzinfo=UTC)
    body = lambda u, n, profile=1: "\ufeff" + json.dumps({"unique_id": u, "follower_count": n, "profile_id": profile})
    objects = [("k1", at, body("a", "10")), ("k2", at, body("a", "1.5k")), ("k3", at, body("b", "?")), ("k4", at, "\ufeff[1]"), ("k5", at, body(7, "5", 2))]
    archive = spark.createDataFrame(objects, "object_key string, last_modified timestamp, body string")
    src = str(tmp_path / "topic")
    first = [_message("x", 1, 0, 2), _message("y", 2, 0, 3, profile=3)]
    second = [_message("z", 3, 0, 4, profile=2), _message("n", 3, 0, 5, profile="no")]
    for files in ([first], [first, second], [first, second]):
        _write_files(src, files)
        rows = profile_history.enrich_stream(_stream(spark, src), archive, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.offset, r.archived_posts, r.archived_followers, r.follower_change) for r in rows.collect()) == [
        (2, 2, 1500, 500), (3, 0, None, None), (4, 0, 5, 3995),
    ]


def test_keyed_table_holds_one_row_for_each_key(spark, tmp_path):
    path = str(tmp_path / "keyed")
    table = KeyedTable(spark, path, spark.createDataFrame([], "k string, at long, v string").schema, ["k"], ["at"], buckets=4)
    batches = [[("a", 5, "new"), ("b", 1, "old"), ("a", 4, "older")], [("a", 2, "late"), ("b", 3, "new")], [("c", 1, "only")]]
    for n in (0, 1, 1, 2):  # the second batch is delivered twice
        table.merge(spark.createDataFrame(batches[n], "k string, at long, v string"), n, "first")
    assert sorted(map(tuple, table.read().collect())) == [("a", 5, "new"), ("b", 3, "new"), ("c", 1, "only")]
    again = KeyedTable(spark, path, table.schema, ["k"], ["at"], buckets=4)
    again.merge(spark.createDataFrame([("c", 9, "next")], "k string, at long, v string"), 0, "second")  # a new checkpoint
    assert sorted(map(tuple, again.read().collect())) == [("a", 5, "new"), ("b", 3, "new"), ("c", 9, "next")]


def test_jdbc_statements_move_each_row_once():
    # DuckDB stands in for the target's SQL; no database server is involved.
    con = duckdb.connect()
    con.execute('CREATE SCHEMA "my db"; CREATE TABLE "my db".posts (id INT, "odd ""name" TEXT, added INT DEFAULT 7)')
    target = '"my db".posts'
    staging, ledger = jdbc.beside(target, "_stage"), jdbc.beside(target, "_batches")
    assert (staging, jdbc.beside('"my db"."Posts"', "_x")) == ('"my db".posts_stage', '"my db"."Posts_x"')
    con.execute(f"""CREATE TABLE {staging} AS SELECT * FROM (VALUES (1, 'a', 0), (2, 'b', 1), (2, 'b', 1), (2, 'b', 2)) v(id, "odd ""name", _row)""")
    con.execute(f"CREATE TABLE {ledger} (sink TEXT, batch BIGINT)")
    for _ in range(2):
        if not con.execute(jdbc.known_sql(ledger), ["s", 3]).fetchone()[0]:
            con.execute(jdbc.move_sql(target, staging, ["id", 'odd "name']))
            con.execute(jdbc.note_sql(ledger), ["s", 3])
    assert con.execute(f"SELECT * FROM {target} ORDER BY id").fetchall() == [(1, "a", 7), (2, "b", 7), (2, "b", 7)]
