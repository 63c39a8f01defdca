"""The post master table, erasure, forecasts and milestones on small hand-written stores."""

import datetime
import json

import pytest

from postflow.plans.erasure import erase_profile, most_active_profile
from postflow.plans.post_master import merge_versions, post_master_table, post_versions, replace_table
from postflow.plans.profile_trends import category_flows, follower_forecast, profile_follower_forecast, stream_follower_milestones
from postflow.schema import ARCHIVE_OBJECT, POST_REQUEST, SERVING_ROW, TOPIC_MESSAGE


def at(day, hour=0):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=day, hours=hour)


# All posts below are made up for the tests.
def messages(spark, *posts):
    rows = [("posts", 0, n, time, None, bytearray(json.dumps(post).encode())) for n, (time, post) in enumerate(posts)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def objects(spark, *posts):
    rows = [(f"{n}.json", time, 1, "﻿" + json.dumps(post)) for n, (time, post) in enumerate(posts)]
    return spark.createDataFrame(rows, ARCHIVE_OBJECT)


def served(spark, *rows):
    empty = dict.fromkeys(SERVING_ROW.names)
    return spark.createDataFrame([tuple((empty | row).values()) for row in rows], SERVING_ROW)


def test_each_column_takes_its_latest_known_value(spark):
    versions = post_versions(
        objects(spark, (at(1), {"unique_id": "a", "title": "old", "category": "art", "follower_count": "2k"}), (at(1), {"unique_id": 7})),
        messages(spark, (at(2), {"unique_id": "a", "title": "No Title Data Available", "profile_id": 5}), (at(2), {"unique_id": "a", "category": "zoo"})),
        served(spark, {"unique_id": "a", "follower_count": 9, "category": "tea", "tag_list": ["x", None], "timestamp": at(2)}, {"timestamp": at(3)}),
    )
    [row] = merge_versions(versions).collect()
    assert (row.unique_id, row.title, row.category, row.follower_count, row.profile_id, row.tag_list) == ("a", "old", "zoo", 2000, 5, ["x", None])
    assert (row.first_seen, row.last_seen, row.versions) == (at(1), at(2), 4)


def test_a_second_run_leaves_one_record_per_post(spark, data_root, tmp_path):
    for _ in range(2):
        rows = post_master_table(spark, f"{data_root}/odd", "master_twice", str(tmp_path))
    assert rows.count() == spark.sql("SELECT DISTINCT unique_id FROM master_twice").count() > 0
    spark.sql("DROP TABLE master_twice")


def test_a_replaced_table_shows_only_the_new_rows(spark, tmp_path):
    replace_table(spark.range(3), "replaced", f"{tmp_path}/one")
    assert [r.id for r in replace_table(spark.range(7, 8), "replaced", f"{tmp_path}/two").collect()] == [7]
    spark.sql("DROP TABLE replaced")


def test_erasure_takes_a_profiles_posts_and_nothing_else(spark, tmp_path):
    topic = messages(spark, (at(1), {"profile_id": 1, "unique_id": "a"}), (at(2), {"profile_id": 1}), (at(3), {"profile_id": 2, "unique_id": "b"}))
    stored = objects(
        spark, (at(1), {"profile_id": 1, "unique_id": "c"}), (at(1), {"unique_id": "a"}), (at(1), {"profile_id": 2, "unique_id": "a"}),
        (at(1), {"profile_id": 1}), (at(1), {"unique_id": "b"}),
    )
    bodies = [json.dumps({"unique_id": "c"}), json.dumps({"profile_id": 2, "unique_id": "c"}), "no json", None]
    requests = spark.createDataFrame([(n, at(1), "ip", None, body) for n, body in enumerate(bodies)], POST_REQUEST)
    rows = served(spark, *[{"unique_id": u, "timestamp": at(1)} for u in ("a", "a", "b", None)])
    assert most_active_profile(topic) == 1 and most_active_profile(topic.limit(0)) is None

    report = erase_profile(1, topic, stored, requests, rows, f"{tmp_path}/first")
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(
        [("pin_archive", "a", 1), ("pin_archive", "c", 1), ("pin_archive", None, 1), ("post_requests", "c", 1), ("pin_data", "a", 2)], key=repr
    )
    left = [spark.read.parquet(f"{tmp_path}/first/{name}.parquet") for name in ("pin_archive", "post_requests", "pin_data")]
    assert [sorted(r[0] for r in left[n].collect()) for n in (0, 1)] == [["2.json", "4.json"], [1, 2, 3]]
    assert left[2].columns == rows.columns and {r.unique_id for r in left[2].collect()} == {"b", None}
    assert erase_profile(1, topic, *left, f"{tmp_path}/second").count() == 0


def test_flows_compare_with_the_last_month_that_had_posts(spark):
    months = [(1, 1, "b"), (1, 1, "a"), (1, 5, "b"), (1, 6, "b"), (1, 6, "b"), (1, 6, "a"), (2, 5, "a")]
    posts = spark.createDataFrame([(p, datetime.date(2024, m, 1), c) for p, m, c in months], "profile_id long, month date, category string")
    flows = {(r.month.month, r.from_category, r.to_category, r.profiles) for r in category_flows(posts).collect()}
    assert flows == {(5, "a", "b", 1), (6, "b", "b", 1)}


def test_forecast_follows_steady_growth_and_stays_in_range(spark):
    counts = [(1, at(d), int(1000 * 1.01**d)) for d in (0, 30, 60)]
    counts += [(2, at(3), 500), (3, at(0), 10), (3, at(0, 1), 90), (4, at(1), 0)]
    found = follower_forecast(spark.createDataFrame(counts, "profile_id long, time timestamp, follower_count long"), at(100))
    found = {r.profile_id: r.predicted_followers for r in found.collect()}
    assert found[1] == pytest.approx(1000 * 1.01**100, rel=0.01)
    assert (found[2], found[3], found[4]) == (500, 900, 0)


def test_most_forecasts_are_within_a_fifth(spark, data_root):
    rows = profile_follower_forecast(spark, f"{data_root}/sf0.01").collect()
    assert all(r.predicted_followers >= 0 for r in rows)
    known = [r for r in rows if r.actual_followers is not None]
    assert sum(abs(r.predicted_followers - r.actual_followers) <= 0.2 * r.actual_followers for r in known) >= 0.6 * len(known)


def test_a_restart_loses_and_repeats_no_milestone(spark, tmp_path):
    base, work = f"{tmp_path}/stores", f"{tmp_path}/work"
    old = [(at(0), {"profile_id": p, "follower_count": n}) for p, n in ((1, "900"), (2, "5k"))]
    objects(spark, *old).write.parquet(f"{base}/pin_archive.parquet")
    first = [(at(5), {"profile_id": 1, "follower_count": "12k"}), (at(4), {"profile_id": 2, "follower_count": "6k"}), (at(4), {"profile_id": 3, "follower_count": "1M"})]
    messages(spark, *first).write.parquet(f"{base}/pin_topic.parquet")
    found = lambda: {tuple(r) for r in stream_follower_milestones(spark, base, work).collect()}
    assert found() == {(1, 1000, at(5), 12000), (1, 10000, at(5), 12000)} == found()
    # An earlier message that arrives later moves the first milestone only.
    late = [(at(3), {"profile_id": 1, "follower_count": "2k"}), (at(6), {"profile_id": 1, "follower_count": "10"})]
    messages(spark, *late).write.mode("append").parquet(f"{base}/pin_topic.parquet")
    assert found() == {(1, 1000, at(3), 2000), (1, 10000, at(5), 12000)}
