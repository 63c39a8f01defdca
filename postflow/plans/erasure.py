"""Erasing a profile's posts from every stored table, as a deletion request demands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.messages import json_int, json_string, parse_message, parse_object, strip_bom
from postflow.operators.records import _VARIANT, with_parsed
from postflow.plans.archive_jobs import ARCHIVE_RECORDS_SQL
from postflow.plans.common import TOPIC_POSTS_SQL, archive, requests, serving, topic
from postflow.session import RunTables, run_dir


def _owned(rows: DataFrame, record: Column) -> DataFrame:
    """``row`` (all columns), and the profile (``owner``) and unique_id (``post``) of its record."""
    packed = with_parsed(rows.select(F.struct("*").alias("row"), record.alias("record")), F.col("record"))
    return packed.select("row", json_int(_VARIANT, "profile_id", "bigint").alias("owner"), json_string(_VARIANT, "unique_id").alias("post"))


def owned_messages(messages: DataFrame) -> DataFrame:
    return _owned(messages, parse_message("value"))


def most_active_profile(messages: DataFrame) -> int | None:
    """The profile with most messages, of equal ones the smallest; none if no message has one."""
    counts = owned_messages(messages).filter("owner IS NOT NULL").groupBy("owner").count()
    top = counts.orderBy(F.desc("count"), "owner").first()
    return top and top.owner


def erase_profile(
    profile_id: int | None, messages: DataFrame, objects: DataFrame, bodies: DataFrame, stored: DataFrame, out: str
) -> DataFrame:
    """Write archive, request log and serving table anew without the profile's posts.

    A row goes if its record carries the profile, or carries no profile but the unique_id of a
    post that any record says is the profile's. Records of other profiles stay. The tables are
    written below ``out``, as ``pin_archive.parquet``, ``post_requests.parquet`` and
    ``pin_data.parquet``; given these, a second run erases nothing. The inputs stay as they
    are: removing them is up to the caller, once the new tables are in use.

    Returns ``store, unique_id, rows_erased``.
    """
    tables = RunTables(messages.sparkSession, "erasure")
    stores = {
        "pin_archive": _owned(objects, parse_object(strip_bom("body"))),
        "post_requests": _owned(bodies, parse_object("body")),
        "pin_data": stored.select(F.struct("*").alias("row"), F.lit(None).cast("bigint").alias("owner"), F.col("unique_id").alias("post")),
    }
    mine = F.col("owner") == F.lit(profile_id).cast("bigint")
    records = [owned_messages(messages), stores["pin_archive"], stores["post_requests"]]
    posts = reduce(DataFrame.union, [r.filter(mine).select("post") for r in records])
    posts, _ = tables.cut(posts.filter("post IS NOT NULL").distinct().withColumn("known", F.lit(True)))
    erased = []
    for name, rows in stores.items():
        # Another profile makes the first value false, a missing one null.
        judged = rows.join(posts, "post", "left").withColumn("gone", F.coalesce(mine, "known", F.lit(False)))
        judged.filter(~F.col("gone")).select("row.*").write.parquet(f"{out}/{name}.parquet")
        counts = judged.filter("gone").groupBy(F.col("post").alias("unique_id")).agg(F.count("*").alias("rows_erased"))
        erased.append(counts.select(F.lit(name).alias("store"), "unique_id", "rows_erased"))
    return tables.cut(reduce(DataFrame.union, erased))[0]


def profile_erasure(spark: SparkSession, base: str, profile_id: int | None = None, out: str | None = None) -> DataFrame:
    """Erase a profile, by default the topic's most active one, and report the erased rows."""
    messages = topic(spark, base)
    profile_id = most_active_profile(messages) if profile_id is None else profile_id
    stores = archive(spark, base), requests(spark, base), serving(spark, base)
    return erase_profile(profile_id, messages, *stores, out or run_dir(spark, "profile_erasure"))


def _record_sql(text: str) -> str:
    return f"""CASE WHEN json_type({text}, '$.profile_id') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract({text}, '$.profile_id') AS BIGINT) END AS owner,
    CASE WHEN json_type({text}, '$.unique_id') = 'VARCHAR' THEN json_extract_string({text}, '$.unique_id') END AS post"""


PROFILE_ERASURE_SQL = f"""WITH {TOPIC_POSTS_SQL}, {ARCHIVE_RECORDS_SQL.replace("checked", "checked_objects")},
bodies AS (SELECT CASE WHEN json_valid(body) THEN body END AS txt FROM post_requests),
r AS (
  SELECT 'pin_topic' AS store, {_record_sql('txt')} FROM (SELECT CASE WHEN readable THEN decode(value) END AS txt FROM posts)
  UNION ALL SELECT 'pin_archive', {_record_sql('txt')} FROM (SELECT CASE WHEN readable THEN txt END AS txt FROM records)
  UNION ALL SELECT 'post_requests', {_record_sql('txt')} FROM bodies),
who AS (SELECT owner FROM r WHERE store = 'pin_topic' AND owner IS NOT NULL GROUP BY owner ORDER BY count(*) DESC, owner LIMIT 1),
known AS (SELECT DISTINCT post FROM r WHERE owner = (SELECT owner FROM who) AND post IS NOT NULL),
gone AS (
  SELECT store, post FROM r WHERE store <> 'pin_topic'
    AND (coalesce(owner = (SELECT owner FROM who), false) OR (owner IS NULL AND post IN (SELECT post FROM known)))
  UNION ALL SELECT 'pin_data', unique_id FROM pin_data WHERE unique_id IN (SELECT post FROM known))
SELECT store, post AS unique_id, count(*) AS rows_erased FROM gone GROUP BY ALL"""
