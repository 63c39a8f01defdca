"""Loading helpers shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.functions.text import tag_set
from postflow.operators.records import read_posts
from postflow.sources.tables import ARCHIVE, REQUESTS, SERVING, TOPIC, read_table


def topic(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC)


def serving(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SERVING)


def archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ARCHIVE)


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, REQUESTS)


def readable_posts(messages: DataFrame, fields, profile: bool = False) -> DataFrame:
    """Readable messages with the named post fields (see ``read_posts``)."""
    return read_posts(messages, fields=fields, profile=profile).filter("readable")


def topic_posts(spark: SparkSession, base: str, fields, profile: bool = False) -> DataFrame:
    return readable_posts(topic(spark, base), fields, profile)


def with_tags(df: DataFrame, col: str = "tag_list") -> DataFrame:
    """Replace the tag list by the post's normalised, distinct tags."""
    return df.withColumn("tags", tag_set(col))




# DuckDB SQL stating what queries return ---------------------------------------------
# Building blocks for SQL that states what a query returns, over the stored tables
# registered as views under their own names.

SCALED_PATTERN_SQL = r"'^([0-9]{1,12}(?:[.][0-9]{1,9})?)([kKmMbB]?)$'"
LENIENT_PATTERN_SQL = r"'^ *([+-]?)([0-9]*)([.][0-9]*)? *$'"


def scaled_count_sql(col: str) -> str:
    """DuckDB expression of the exact scaled follower-count rule."""
    t = f"trim({col})"
    p = SCALED_PATTERN_SQL
    return (
        f"(CASE WHEN regexp_matches({t}, {p}) THEN TRY_CAST(floor("
        f"CAST(regexp_extract({t}, {p}, 1) AS DECIMAL(21,9)) * "
        f"CASE upper(regexp_extract({t}, {p}, 2)) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 "
        f"WHEN 'B' THEN 1000000000 ELSE 1 END) AS BIGINT) END)"
    )


def legacy_count_sql(col: str) -> str:
    """DuckDB expression of the legacy rule: suffixes to zeros, lenient int cast."""
    t = f"replace(replace(replace({col}, 'k', '000'), 'M', '000000'), 'B', '000000000')"
    p = LENIENT_PATTERN_SQL
    return (
        f"(CASE WHEN regexp_matches({t}, {p}) AND (length(regexp_extract({t}, {p}, 2)) > 0 "
        f"OR length(regexp_extract({t}, {p}, 3)) > 0) THEN TRY_CAST(regexp_extract({t}, {p}, 1) "
        f"|| '0' || regexp_extract({t}, {p}, 2) AS INTEGER) END)"
    )


def tag_set_sql(col: str) -> str:
    """DuckDB expression of a post's normalised, distinct tags."""
    return (
        f"list_distinct(list_filter(list_transform(string_split({col}, ','), "
        r"lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: length(x) > 0))"
    )


def utc_sql(col: str) -> str:
    return f"timezone('UTC', {col})"


def _json_int_sql(txt: str, name: str, type_: str) -> str:
    return (
        f"CASE WHEN json_type({txt}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({txt}, '$.{name}') AS {type_}) END"
    )


_TEXT_FIELDS_SQL = ",\n    ".join(
    f"CASE WHEN readable THEN json_extract_string(txt, '$.{f}') END AS {f}"
    for f in (
        "category",
        "unique_id",
        "title",
        "description",
        "follower_count",
        "tag_list",
        "is_image_or_video",
        "image_src",
        "save_location",
    )
)

# Topic messages with readability and the post fields, as view ``posts``.
TOPIC_POSTS_SQL = f"""
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt
  FROM pin_topic),
checked AS (
  SELECT *, coalesce(txt IS NOT NULL AND NOT starts_with(txt, chr(65279))
      AND json_valid(txt) AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT', false)
      AS readable
  FROM decoded),
posts AS (
  SELECT topic, "partition", "offset", "timestamp", value, readable,
    {_TEXT_FIELDS_SQL},
    CASE WHEN readable THEN {_json_int_sql('txt', 'index', 'INTEGER')} END AS "index",
    CASE WHEN readable THEN {_json_int_sql('txt', 'downloaded', 'INTEGER')} END AS downloaded,
    CASE WHEN readable THEN {_json_int_sql('txt', 'profile_id', 'BIGINT')} END AS profile_id,
    CASE WHEN readable THEN json_type(txt, '$.category') = 'VARCHAR' END AS category_is_text,
    CASE WHEN readable THEN json_type(txt, '$.follower_count') = 'VARCHAR' END AS follower_is_text
  FROM checked)
"""
