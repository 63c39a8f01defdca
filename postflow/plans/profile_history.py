"""Metrics over the whole posting history: the archive's posts and the topic's together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.counts import scaled_count
from postflow.functions.time import utc_date, utc_month_start
from postflow.operators.records import read_bodies, read_posts
from postflow.operators.sequences import neighbour
from postflow.plans.archive_jobs import ARCHIVE_RECORDS_SQL
from postflow.plans.common import TOPIC_POSTS_SQL, archive, scaled_count_sql, topic_posts
from postflow.session import RunTables, run_dir
from postflow.sources.tables import topic_stream
from postflow.streaming.jobs import run_until_caught_up
from postflow.streaming.sinks import batch_partition_writer, read_batches


def profile_retention_monthly(spark: SparkSession, base: str) -> DataFrame:
    """How many of the profiles that began posting in a month still post in later ones."""
    stored = read_bodies(archive(spark, base), fields=(), profile=True).filter("readable")
    sent = topic_posts(spark, base, (), profile=True)
    posts = stored.select("profile_id", utc_month_start("last_modified").alias("month")).unionByName(
        sent.select("profile_id", utc_month_start("timestamp").alias("month"))
    )
    # A profile has at most one entry a month, however often it posts.
    months = posts.filter("profile_id IS NOT NULL").groupBy("profile_id").agg(F.collect_set("month").alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month").agg(F.count("*").alias("active_profiles"))
    )
    # All of a cohort's profiles post in its first month, the greatest count.
    size = F.max("active_profiles").over(Window.partitionBy("cohort"))
    return active.withColumn("share", F.col("active_profiles") / size)


def follower_periods(seen: DataFrame) -> DataFrame:
    """Each profile's follower count over time, as periods without gap or overlap.

    ``seen`` has ``profile_id, time, follower_count``, none null. Of counts at the same time
    the greatest is used. Returns ``profile_id, valid_from, valid_to, follower_count``, one row
    for each run of equal counts; the last period of a profile has no end. Days are sorted
    apart, so that a profile with a third of all posts is spread over many tasks.
    """
    tables = RunTables(seen.sparkSession, "follower_periods")
    counts, _ = tables.cut(seen.groupBy("profile_id", "time").agg(F.max("follower_count").alias("follower_count")))
    changes = neighbour(counts, "profile_id", "time", "follower_count", utc_date("time"), "before")
    changes, _ = tables.cut(changes.filter("before IS NULL OR before <> follower_count").drop("before"))
    periods = neighbour(changes, "profile_id", "time", "time", utc_date("time"), "valid_to", following=True)
    return periods.select("profile_id", F.col("time").alias("valid_from"), "valid_to", "follower_count")


def profile_follower_history(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's follower count over time, from archive and topic together."""
    stored = read_bodies(archive(spark, base), fields=("follower_count",), profile=True).filter("readable")
    sent = topic_posts(spark, base, ("follower_count",), profile=True)
    count = scaled_count("follower_count").alias("follower_count")
    seen = stored.select("profile_id", F.col("last_modified").alias("time"), count).unionByName(
        sent.select("profile_id", F.col("timestamp").alias("time"), count)
    )
    return follower_periods(seen.filter("profile_id IS NOT NULL AND follower_count IS NOT NULL"))


def archived_profiles(objects: DataFrame) -> DataFrame:
    """What the archive knows of each profile: its distinct posts and its last known count."""
    posts = read_bodies(objects, fields=("follower_count", "unique_id"), profile=True, strict=("unique_id",))
    posts = posts.filter("readable AND profile_id IS NOT NULL").withColumn("n", scaled_count("follower_count"))
    known = F.when(F.col("n").isNotNull(), F.struct("last_modified", "object_key", "n"))
    return posts.groupBy("profile_id").agg(
        F.count_distinct("unique_id").alias("archived_posts"), F.max(known).alias("latest")
    ).select("profile_id", "archived_posts", F.col("latest.n").alias("archived_followers"))


def enrich_posts(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Messages of known profiles with what the archive knows of them."""
    posts = read_posts(messages, fields=("follower_count",), profile=True).filter("readable AND profile_id IS NOT NULL")
    posts = posts.select("partition", "offset", "timestamp", "profile_id", scaled_count("follower_count").alias("follower_count"))
    return posts.join(profiles, "profile_id", "left").select(
        "partition", "offset", "timestamp", "profile_id", "follower_count",
        F.coalesce("archived_posts", F.lit(0)).alias("archived_posts"), "archived_followers",
        (F.col("follower_count") - F.col("archived_followers")).alias("follower_change"),
    )


def enrich_stream(messages: DataFrame, objects: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Enrich the topic until caught up and return all rows stored so far.

    The archive is aggregated once a run. Each micro-batch then joins it as a batch job, so
    that Spark picks the join by measured size and splits frequent profiles.
    """
    spark = messages.sparkSession
    profiles, _ = RunTables(spark, "archived_profiles").cut(archived_profiles(objects))
    write = batch_partition_writer(path, checkpoint)
    writer = messages.writeStream.foreachBatch(lambda batch, number: write(enrich_posts(batch, profiles), number))
    run_until_caught_up(writer, checkpoint)
    schema = enrich_posts(messages, profiles).schema
    return read_batches(spark, path, schema).select(*schema.names)


def stream_enrich_profile_history(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each live post with its profile's archived posts, last archived count and the change."""
    root = work or run_dir(spark, "enriched_posts")
    return enrich_stream(topic_stream(spark, base), archive(spark, base), f"{root}/out", f"{root}/checkpoint")


# Both parts name a step `checked`; the archive's gets another name here.
_ARCHIVED_SQL = ARCHIVE_RECORDS_SQL.replace("checked", "checked_objects")

PROFILE_RETENTION_MONTHLY_SQL = f"""WITH {TOPIC_POSTS_SQL}, {_ARCHIVED_SQL},
p AS (SELECT profile_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month FROM posts
  UNION SELECT CASE WHEN json_type(txt, '$.profile_id') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(txt, '$.profile_id') AS BIGINT) END,
    CAST(date_trunc('month', timezone('UTC', last_modified)) AS DATE) FROM records WHERE readable),
c AS (SELECT profile_id, min(month) AS cohort FROM p WHERE profile_id IS NOT NULL GROUP BY ALL),
n AS (SELECT cohort, count(*) AS profiles FROM c GROUP BY ALL)
SELECT cohort, month, count(*) AS active_profiles, count(*) / any_value(profiles) AS share
FROM p JOIN c USING (profile_id) JOIN n USING (cohort) GROUP BY cohort, month"""

_ARCHIVED_PROFILE_SQL = """CASE WHEN json_type(txt, '$.profile_id') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(txt, '$.profile_id') AS BIGINT) END"""
_COUNT_SQL = scaled_count_sql("follower_count")

PROFILE_FOLLOWER_HISTORY_SQL = f"""WITH {TOPIC_POSTS_SQL}, {_ARCHIVED_SQL},
s AS (SELECT profile_id, "timestamp" AS t, {_COUNT_SQL} AS n FROM posts WHERE readable
  UNION ALL SELECT {_ARCHIVED_PROFILE_SQL}, last_modified, {_COUNT_SQL} FROM records WHERE readable),
o AS (SELECT profile_id, t, max(n) AS n FROM s WHERE profile_id IS NOT NULL AND n IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(n) OVER (PARTITION BY profile_id ORDER BY t) AS before FROM o)
SELECT profile_id, t AS valid_from, lead(t) OVER (PARTITION BY profile_id ORDER BY t) AS valid_to, n AS follower_count
FROM c WHERE before IS DISTINCT FROM n"""

STREAM_ENRICH_PROFILE_HISTORY_SQL = f"""WITH {TOPIC_POSTS_SQL}, {_ARCHIVED_SQL},
a AS (SELECT {_ARCHIVED_PROFILE_SQL} AS profile_id, last_modified, object_key, {_COUNT_SQL} AS n,
        CASE WHEN json_type(txt, '$.unique_id') = 'VARCHAR' THEN unique_id END AS unique_id FROM records WHERE readable),
h AS (SELECT profile_id, count(DISTINCT unique_id) AS archived_posts,
        last(n ORDER BY last_modified, object_key) FILTER (WHERE n IS NOT NULL) AS archived_followers FROM a GROUP BY ALL)
SELECT "partition", "offset", "timestamp", p.profile_id, {_COUNT_SQL} AS follower_count, coalesce(archived_posts, 0) AS archived_posts,
  archived_followers, {_COUNT_SQL} - archived_followers AS follower_change
FROM posts p LEFT JOIN h USING (profile_id) WHERE readable AND p.profile_id IS NOT NULL"""
