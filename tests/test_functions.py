"""Column functions against the cleaning rules' edge cases."""

import pytest
from pyspark.sql import functions as F

from postflow.functions import messages
from postflow.functions import (
    contains_word,
    iso_weekday,
    legacy_count,
    normalize_text,
    null_placeholder,
    save_folder,
    scaled_count,
    split_tags,
    strip_marker,
    tag_set,
    url_host,
    utc_date,
    utc_hour,
)
from postflow.operators.sequences import neighbour
from postflow.plans import archive_jobs

# (text, legacy rule, scaled rule)
COUNT_CASES = [
    ("25", 25, 25),
    ("10k", 10000, 10000),
    ("5M", 5000000, 5000000),
    ("2B", 2000000000, 2000000000),
    ("3B", None, 3000000000),
    ("1.5k", 1, 1500),
    ("4.1M", 4, 4100000),
    ("1.9", 1, 1),
    (".5k", 0, None),
    ("10K", None, 10000),
    ("1kk", 1000000, None),
    ("k", 0, None),
    ("-5k", -5000, None),
    (" 12k ", 12000, 12000),
    ("1,200", None, None),
    ("1e3", None, None),
    ("999999999999B", None, None),
    ("User Info Error", None, None),
    ("", None, None),
    (None, None, None),
]


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def test_follower_count_rules(spark):
    df = _one_column(spark, [c[0] for c in COUNT_CASES])
    got = df.select("i", legacy_count("v").alias("l"), scaled_count("v").alias("s")).orderBy("i")
    out = [(r.l, r.s) for r in got.collect()]
    assert out == [(c[1], c[2]) for c in COUNT_CASES]
    types = dict(got.dtypes)
    assert types["l"] == "int" and types["s"] == "bigint"


def test_scaled_rule_agrees_with_exact_arithmetic(spark):
    from decimal import Decimal

    texts = [f"{whole}.{frac}{suffix}" for whole in (0, 1, 4, 99, 123456789012)
             for frac in ("1", "05", "999999999") for suffix in ("", "k", "M", "b")]
    scale = {"": 1, "k": 10**3, "M": 10**6, "b": 10**9}
    expected = [int(Decimal(t.rstrip("kMb")) * scale[t[-1] if t[-1] in "kMb" else ""]) for t in texts]
    expected = [e if e < 2**63 else None for e in expected]
    df = _one_column(spark, texts)
    got = [r.s for r in df.select("i", scaled_count("v").alias("s")).orderBy("i").collect()]
    assert got == expected


def test_split_tags_keeps_everything(spark):
    df = _one_column(spark, ["a,b", "a, b", "a,,b,", "", None])
    got = [r.t for r in df.select("i", split_tags("v").alias("t")).orderBy("i").collect()]
    assert got == [["a", "b"], ["a", " b"], ["a", "", "b", ""], [""], None]


def test_strip_marker_everywhere_case_sensitive(spark):
    df = _one_column(spark, ["Local save in /data/art", "x Local save in y Local save in z", "local save in /x", None])
    got = [r.t for r in df.select("i", strip_marker("v").alias("t")).orderBy("i").collect()]
    assert got == ["/data/art", "x y z", "local save in /x", None]


@pytest.mark.parametrize(
    "text,placeholder,expected",
    [
        ("Image src error.", "Image src error.", None),
        ("Image src error", "Image src error.", "Image src error"),
        ("", "No Title Data Available", ""),
        (None, "No Title Data Available", None),
    ],
)
def test_null_placeholder_exact(spark, text, placeholder, expected):
    df = _one_column(spark, [text])
    assert df.select(null_placeholder("v", placeholder).alias("t")).first().t == expected


def test_tag_set_normalises(spark):
    df = _one_column(spark, [" DIY, diy ,Home\t,,", "", None, "Ärger,ärger"])
    got = [r.t for r in df.select("i", tag_set("v").alias("t")).orderBy("i").collect()]
    assert got == [["diy", "home"], [], None, ["ärger"]]


def test_url_host_and_save_folder(spark):
    df = _one_column(spark, ["https://CDN1.Media.example/a/b.jpg", "Image src error.", "no-scheme/x", "ftp://h", None])
    got = [r.h for r in df.select("i", url_host("v").alias("h")).orderBy("i").collect()]
    assert got == ["cdn1.media.example", None, None, "h", None]
    df = _one_column(spark, ["/data/art", "/data/home-decor/nook", "/Data/x", "data/x", None, "/data/"])
    got = [r.f for r in df.select("i", save_folder("v").alias("f")).orderBy("i").collect()]
    assert got == ["art", "home-decor", None, None, None, ""]


def test_contains_word(spark):
    df = _one_column(spark, ["Cozy nook", "so COZY!", "cozyness", "uncozy", "cozy2", "tiny-cozy", None])
    got = [r.m for r in df.select("i", contains_word("v", "cozy").alias("m")).orderBy("i").collect()]
    assert got == [True, True, False, False, False, True, False]


def test_normalize_text(spark):
    df = _one_column(spark, ["  Hello\t\tWORLD \n", "a  b", None])
    got = [r.n for r in df.select("i", normalize_text("v").alias("n")).orderBy("i").collect()]
    assert got == ["hello world", "a b", None]


def test_utc_parts_ignore_session_time_zone(spark):
    import datetime

    ts = datetime.datetime(2026, 12, 31, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h"), iso_weekday("t").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.d, r.h, r.w) == (datetime.date(2026, 12, 31), 23, 4)


def test_functions_stay_in_the_jvm(spark):
    df = _one_column(spark, ["1.5k"]).select(scaled_count("v"), legacy_count("v"), tag_set("v"), url_host("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_exactly_one_json_object_and_whole_numbers(spark):
    # Made-up values: trailing text, joined objects and line feeds behind numbers.
    from postflow.functions.counts import legacy_count, scaled_count
    from postflow.functions.messages import json_int_or_digits, parse_object

    texts = ['{"index":"7"}', '{"index":"7\\n"}', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{}],[{}', ' {"index": 3} \n', "[1]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(parse_object("t").isNotNull(), json_int_or_digits(parse_object("t"), "index")).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False, True, False, False]
    assert [r[1] for r in got] == [7, None, None, None, None, None, 3, None, None]
    counts = spark.createDataFrame([("12k\n",), ("12k",)], "t string").select(scaled_count("t"), legacy_count("t")).collect()
    assert [tuple(r) for r in counts] == [(None, None), (12000, 12000)]


def test_objects_with_repeated_keys_are_read(spark):
    # Made-up values that repeat keys, which JSON allows.
    cases = {
        '{"a":1,"a":2}': (None, '{"a":2}'), '{"a":1,"b":{"c":1,"c":2}}': (None, '{"a":"1","b":"{\\"c\\":1,\\"c\\":2}"}'),
        '[{"a":1,"a":2}]': ("not_object", None), '{"a":1,"a":2} 3': ("syntax", None), '{"a":1,"a":2': ("syntax", None),
    }
    df = spark.createDataFrame([(k.encode(),) for k in cases], "v binary")
    got = df.select(F.col("v").cast("string"), messages.read_issue("v"), F.to_json(messages.parse_message("v"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def test_schema_inference_merges_nested_types(spark):
    bodies = ['{"a":[1,2],"b":{"z":1,"y":[true]},"c":5.5,"d":null,"e":1,"f":[null],"BIGINT":{"DOUBLE":1}}', '{"a":[1.5],"b":{"x":"s"},"c":7,"e":"x"}', "[1]"]
    df = spark.createDataFrame([("\ufeff" + b,) for b in bodies], "body string")
    assert {r.field_name: r.field_type for r in archive_jobs.infer_record_schema(df).collect()} == {
        "a": "array<double>", "b": "struct<x:string,y:array<boolean>,z:bigint>", "c": "double", "d": "string", "e": "string",
        "f": "array<string>", "BIGINT": "struct<DOUBLE:bigint>",
    }


def test_neighbours_cross_chunks(spark):
    rows = [(k, t, f"{k}{t}") for k, times in {"a": (1, 9, 10, 35), "b": (20,)}.items() for t in times]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    for following, expected in ((False, [None, "a1", "a9", "a10", None]), (True, ["a9", "a10", "a35", None, None])):
        got = neighbour(df, "k", "t", "v", F.floor(F.col("t") / 10), "near", following)
        assert [r.near for r in got.orderBy("k", "t").collect()] == expected
