"""Sources, sinks and the step-by-step stream operators."""

import json

from pyspark.sql import functions as F

from postflow.operators.aggregates import profile_popularity
from postflow.operators.records import (
    cast_integers,
    clean_stream,
    decode_messages,
    flatten_struct,
    null_sentinels,
    parse_json,
    read_posts,
    validate_events,
)
from postflow.plans import topic_streams
from postflow.plans.topic_metrics import latest_follower_counts
from postflow.schema import POST_FIELDS, SERVING_COLUMNS
from postflow.sources import json_scan, topic_stream
from postflow.streaming.sinks import console_sink


def test_json_scan_reads_bom_archive(spark, tmp_path):
    # Made-up archived objects, each file a byte-order mark and one JSON object.
    records = [
        {"category": "art", "index": 1, "unique_id": "a", "title": "Café crème", "tag_list": "x,y"},
        {"category": "pets", "index": 2, "unique_id": "b", "title": "Dog 🐶", "downloaded": 1},
        {"category": "travel", "index": 3, "unique_id": "c", "title": "Ålesund — fjord"},
    ]
    folder = tmp_path / "data"
    folder.mkdir()
    for n, r in enumerate(records, 1):
        (folder / f"data_{n}.json").write_bytes(b"\xef\xbb\xbf" + json.dumps(r, ensure_ascii=False).encode())
    df = json_scan(spark, str(folder))
    got = sorted((r.unique_id, r.title, r["index"]) for r in df.collect())
    assert got == [("a", "Café crème", 1), ("b", "Dog 🐶", 2), ("c", "Ålesund — fjord", 3)]
    assert df.columns == list(POST_FIELDS)


def test_step_operators_match_reading(spark):
    # A made-up message value for the tests.
    value = json.dumps({"category": "art", "index": 1.5, "unique_id": "u", "title": "No Title Data Available",
                        "follower_count": "2k", "downloaded": 1}).encode()
    msgs = spark.createDataFrame([(value, None), (b"[1]", None)], "value binary, timestamp timestamp")
    flat = flatten_struct(parse_json(decode_messages(msgs)))
    rows = flat.collect()
    assert flat.columns == [*POST_FIELDS, "timestamp"]
    assert rows[0].category == "art" and rows[0]["index"] is None and rows[0].downloaded == 1
    assert all(rows[1][f] is None for f in POST_FIELDS)
    nulled = null_sentinels(flat).first()
    assert nulled.title is None
    cast = cast_integers(flat.select("follower_count", "index", "downloaded")).first()
    assert cast.follower_count is None and cast.downloaded == 1


def test_clean_stream_modes(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/pin_topic.parquet")
    legacy = clean_stream(msgs, count_mode="compat", sentinels=False)
    assert legacy.columns == list(SERVING_COLUMNS)
    assert legacy.exceptAll(topic_streams.legacy_serving_rows(msgs)).count() == 0
    unified = clean_stream(msgs)
    assert unified.exceptAll(topic_streams.unified_rows(msgs).select(*SERVING_COLUMNS)).count() == 0


def test_profile_popularity_operator(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/pin_topic.parquet")
    from postflow.functions import scaled_count

    posts = read_posts(msgs, fields=("unique_id", "follower_count")).filter(
        F.col("readable") & F.col("profile_id").isNotNull()).withColumn("n", scaled_count("follower_count"))
    generic = profile_popularity(posts, count="n")
    plan = latest_follower_counts(posts)
    assert generic.exceptAll(plan).count() == 0 and plan.exceptAll(generic).count() == 0
    hourly = profile_popularity(posts, count="n", window="1 hour")
    assert hourly.agg(F.sum("posts")).first()[0] == posts.count()


def test_validate_events_splits(spark, data_root):
    requests = spark.read.parquet(f"{data_root}/sf0.01/post_requests.parquet")
    accepted, rejected = validate_events(requests)
    assert accepted.count() + rejected.count() == requests.count()
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_memory_console_sink(spark, data_root):
    stream = topic_stream(spark, f"{data_root}/sf0.001")
    query = console_sink(decode_messages(stream), format="memory", query_name="decoded_messages").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("decoded_messages").count() == spark.read.parquet(f"{data_root}/sf0.001/pin_topic.parquet").count()


def test_backfill_twice_appends_nothing_the_second_time(spark, data_root, tmp_path):
    from postflow.plans.archive_jobs import backfill_serving
    from postflow.plans.common import archive

    base = f"{data_root}/sf0.001"
    target = str(tmp_path / "serving_appends")
    first = backfill_serving(spark, archive(spark, base), [f"{base}/pin_data.parquet"], target)
    assert first.count() > 0
    second = backfill_serving(spark, archive(spark, base), [f"{base}/pin_data.parquet"], target)
    assert second.count() == 0


def test_publish_and_quarantine_outputs(spark, data_root, tmp_path):
    from postflow.plans.api_requests import validate_and_publish, validated_requests

    base = f"{data_root}/sf0.01"
    work = str(tmp_path / "api")
    stored = validate_and_publish(validated_requests(spark, base), work)
    accepted = stored.filter("status = 'accepted'")
    topic = spark.read.parquet(f"{work}/topic")
    assert topic.count() == accepted.count() and topic.filter(F.col("key").isNotNull()).count() == 0
    back = read_posts(topic, profile=False).select(*POST_FIELDS)
    assert back.exceptAll(accepted.select(*POST_FIELDS)).count() == 0
    rejected = spark.read.parquet(f"{work}/rejected")
    assert rejected.count() == stored.filter("status = 'rejected'").count()
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_failed_publish_fails_the_job(spark, data_root, tmp_path):
    import pytest

    from postflow.plans.api_requests import validate_and_publish, validated_requests

    with pytest.raises(Exception):
        validate_and_publish(
            validated_requests(spark, f"{data_root}/sf0.001"), str(tmp_path / "api"), topic_format="no-such-sink"
        )


def test_stream_popularity_equals_batch(spark, data_root):
    from postflow.functions import scaled_count

    base = f"{data_root}/sf0.01"
    streamed = topic_streams.profile_popularity_live(spark, base)
    posts = read_posts(spark.read.parquet(f"{base}/pin_topic.parquet"), fields=("unique_id", "follower_count")).filter(
        F.col("readable") & F.col("profile_id").isNotNull()).withColumn("n", scaled_count("follower_count"))
    batch = latest_follower_counts(posts)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
