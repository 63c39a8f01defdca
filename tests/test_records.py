"""Reading, validating and cleaning post records."""

import json

import pytest
from pyspark.sql import functions as F

from postflow.functions.messages import read_issue
from postflow.operators.records import clean_batch, clean_legacy, read_posts, validate_records
from postflow.schema import POST_FIELDS

# A made-up post record for the tests.
VALID = {
    "category": "art",
    "index": 7,
    "unique_id": "u-1",
    "title": "Cozy café ✨",
    "description": "d",
    "follower_count": "1.5k",
    "tag_list": "a,b",
    "is_image_or_video": "image",
    "image_src": "https://h/x.jpg",
    "downloaded": 1,
    "save_location": "Local save in /data/art",
}


def _with(**changes):
    record = dict(VALID)
    for k, v in changes.items():
        if v is _ABSENT:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record)


_ABSENT = object()

# Request bodies made up for the test, several deliberately broken.
PAYLOADS = [
    ("none", json.dumps(VALID), [], True),
    ("extra key", _with(extra=1), [], True),
    ("title absent", _with(title=_ABSENT), ["missing:title"], True),
    ("title null", _with(title=None), ["missing:title"], True),
    ("title number", _with(title=25), ["type:title"], True),
    ("index text", _with(index="7"), [], True),
    ("index negative text", _with(index="-7"), [], True),
    ("index fraction", _with(index=1.5), ["type:index"], True),
    ("index text fraction", _with(index="1.5"), ["type:index"], True),
    ("index too big", _with(index=3000000000), ["type:index"], True),
    ("downloaded boolean", _with(downloaded=True), ["type:downloaded"], True),
    ("two errors", _with(title=None, index=1.5), ["type:index", "missing:title"], True),
    ("truncated", json.dumps(VALID)[:40], ["malformed"], False),
    ("array", "[1]", ["malformed"], False),
    ("empty", "", ["malformed"], False),
    ("json null", "null", ["malformed"], False),
    ("null", None, ["malformed"], False),
    ("bom", "﻿" + json.dumps(VALID), ["malformed"], False),
    ("pretty", json.dumps(VALID, indent=2), [], True),
]


def test_validation_cases(spark):
    df = spark.createDataFrame([(i, p[1]) for i, p in enumerate(PAYLOADS)], "request_id long, body string")
    got = {r.request_id: r for r in validate_records(df).collect()}
    for i, (name, _, errors, _) in enumerate(PAYLOADS):
        expected = sorted(errors, key=lambda e: POST_FIELDS.index(e.split(":")[1])) if errors != ["malformed"] else errors
        assert got[i].errors == expected, name
        assert got[i].status == ("accepted" if not errors else "rejected"), name
        if not errors:
            assert got[i].category == "art" and got[i].title == "Cozy café ✨", name
            assert got[i]["index"] in (7, -7), name
        else:
            assert all(got[i][f] is None for f in POST_FIELDS), name


def test_accepted_plus_rejected_is_everything(spark):
    df = spark.createDataFrame([(i, p[1]) for i, p in enumerate(PAYLOADS)], "request_id long, body string")
    v = validate_records(df)
    assert v.count() == df.count()
    assert v.filter("status = 'accepted'").count() + v.filter("status = 'rejected'").count() == df.count()


def _messages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")


def test_permissive_read(spark):
    # Message values made up for the test; the last six are deliberately broken.
    values = [
        json.dumps(VALID).encode(),
        _with(extra=1).encode(),
        _with(title=None).encode(),
        _with(title=25).encode(),
        _with(index="7").encode(),
        _with(index=1.5).encode(),
        _with(index=3000000000).encode(),
        json.dumps(VALID)[:30].encode(),
        b"[1]",
        b"",
        None,
        b"\xef\xbb\xbf" + json.dumps(VALID).encode(),
        b'{"category": "\xff\xfe"}',
    ]
    out = read_posts(_messages(spark, values), issue=True).orderBy("offset").collect()
    assert out[0].readable and out[0].title == "Cozy café ✨" and out[0]["index"] == 7
    assert out[1].readable and out[1].category == "art"
    assert out[2].title is None and out[2].category == "art"
    assert out[3].title == "25"
    assert out[4]["index"] is None and out[4].title is not None
    assert out[5]["index"] is None and out[6]["index"] is None and out[6].downloaded == 1
    for r in out[7:]:
        assert not r.readable and all(r[f] is None for f in POST_FIELDS)
    assert [r.read_issue for r in out] == [None] * 7 + ["syntax", "not_object", "empty", "null", "bom", "encoding"]


def test_read_issue_on_text_values(spark):
    # Deliberately broken values, made up for the test.
    df = _messages(spark, [b"null", b"  {\"a\": 1}  ", b"  [1]", b"{", b"\xc3\x28"])
    got = [r.x for r in df.select("offset", read_issue("value").alias("x")).orderBy("offset").collect()]
    assert got == ["not_object", None, "not_object", "syntax", "encoding"]


def test_cleaning_keeps_rows_and_batch_agrees_with_stream(spark):
    records = [(json.dumps(VALID).encode(),), (_with(title="No Title Data Available", follower_count="10K").encode(),), (b"[1]",)]
    msgs = spark.createDataFrame(records, "value binary")
    parsed = read_posts(msgs, profile=False)
    batch = clean_batch(parsed)
    assert batch.count() == 3
    assert "index" not in batch.columns and "downloaded" not in batch.columns
    legacy = clean_legacy(parsed).orderBy(F.col("title").asc_nulls_last()).collect()
    first = [r for r in legacy if r.title == "Cozy café ✨"][0]
    assert first.follower_count == 1 and first.tag_list == ["a", "b"] and first.save_location == "/data/art"
    placeholder = [r for r in legacy if r.title == "No Title Data Available"][0]
    assert placeholder.follower_count is None
    shared = [c for c in batch.columns if c not in ("follower_count", "title")]
    assert sorted(map(tuple, batch.select(*shared).collect()), key=repr) == sorted(
        map(tuple, clean_legacy(parsed).select(*shared).collect()), key=repr
    )


@pytest.mark.parametrize("mode", ["scaled", "compat"])
def test_clean_batch_count_modes(spark, mode):
    msgs = spark.createDataFrame([(json.dumps(VALID).encode(),)], "value binary")
    out = clean_batch(read_posts(msgs, profile=False), count_mode=mode).first()
    assert out.follower_count == (1500 if mode == "scaled" else 1)
