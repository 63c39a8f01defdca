"""Where profiles are heading: their followers to come, the milestones they reach and the
categories they move to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.counts import scaled_count
from postflow.functions.text import trim_space
from postflow.functions.time import utc_month_start
from postflow.operators.records import read_bodies, read_posts
from postflow.plans.archive_jobs import ARCHIVE_RECORDS_SQL
from postflow.plans.common import TOPIC_POSTS_SQL, archive, scaled_count_sql, topic
from postflow.plans.topic_metrics import latest_follower_counts
from postflow.session import RunTables, run_dir
from postflow.sources.tables import topic_stream
from postflow.streaming.jobs import run_into_batches
from postflow.streaming.sinks import read_changelog

#: Follower counts worth announcing.
MILESTONES = tuple(10**n for n in range(3, 9))


def category_flows(posts: DataFrame) -> DataFrame:
    """Monthly flows of profiles between main categories, from ``profile_id, month, category``.

    A profile's main category in a month is the one it posts in most, of equal ones the
    smallest. It is compared with that of the last earlier month in which the profile posted.
    Posts are counted first, so the window over a profile sorts one row a month.
    """
    counts = posts.groupBy("profile_id", "month", "category").agg(F.count("*").alias("posts"))
    main = counts.groupBy("profile_id", "month").agg(F.min(F.struct((-F.col("posts")).alias("rank"), "category")).alias("main"))
    before = F.lag("main.category").over(Window.partitionBy("profile_id").orderBy("month"))
    moves = main.select("month", before.alias("from_category"), F.col("main.category").alias("to_category"))
    return moves.filter("from_category IS NOT NULL").groupBy("month", "from_category", "to_category").agg(F.count("*").alias("profiles"))


def category_migration_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Which categories win posters from which, month by month, over archive and topic."""
    wanted = {"fields": ("category",), "profile": True, "strict": ("category",)}
    stored = read_bodies(archive(spark, base), **wanted).withColumn("month", utc_month_start("last_modified"))
    sent = read_posts(topic(spark, base), **wanted).withColumn("month", utc_month_start("timestamp"))
    columns = ("profile_id", "month", F.lower(trim_space("category")).alias("category"))
    posts = stored.select(*columns).unionByName(sent.select(*columns))
    return category_flows(posts.filter("profile_id IS NOT NULL AND category IS NOT NULL"))


def follower_counts(records: DataFrame, time: str) -> DataFrame:
    """``profile_id, time, follower_count`` of the records that have both numbers."""
    counts = records.select("profile_id", F.col(time).alias("time"), scaled_count("follower_count").alias("follower_count"))
    return counts.filter("profile_id IS NOT NULL AND follower_count IS NOT NULL")


def follower_forecast(counts: DataFrame, at) -> DataFrame:
    """The follower count to expect of each profile at the time ``at``.

    ``counts`` has ``profile_id, time, follower_count``. Followers tend to grow by a steady share,
    so a straight line is fitted to the logarithm of a profile's counts. Counts of one moment show no
    trend; their average is the forecast. As counts taken close together make a steep line, no
    forecast goes beyond ten times the profile's greatest count or below a tenth of its least.
    """
    days = (F.unix_micros("time") - F.unix_micros(F.lit(at))) / 86_400e6
    size = F.log1p("follower_count")
    fitted = counts.groupBy("profile_id").agg(
        F.coalesce(F.regr_intercept(size, days), F.avg(size)).alias("size"),  # the line's height at day 0
        F.min("follower_count").alias("least"), F.max("follower_count").alias("most"),
    )
    expected = F.least(F.greatest(F.expm1(F.least("size", F.lit(40.0))), F.col("least") / 10), F.col("most") * 10.0)
    return fitted.select("profile_id", F.round(expected).cast("bigint").alias("predicted_followers"))


def profile_follower_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast followers from the archive for the topic's newest moment, beside the actual count."""
    messages, objects = topic(spark, base), archive(spark, base)
    newest = messages.agg(F.max("timestamp")).first()[0] or objects.agg(F.max("last_modified")).first()[0]
    predicted = follower_forecast(follower_counts(read_bodies(objects, fields=("follower_count",)), "last_modified"), newest)
    posts = read_posts(messages, fields=("unique_id", "follower_count")).filter("profile_id IS NOT NULL")
    live = latest_follower_counts(posts.withColumn("n", scaled_count("follower_count")))
    actual = live.select("profile_id", F.col("latest_follower_count").alias("actual_followers"))
    return predicted.join(actual, "profile_id", "left")


def archived_peaks(objects: DataFrame) -> DataFrame:
    """Each profile's greatest archived follower count."""
    counts = follower_counts(read_bodies(objects, fields=("follower_count",)), "last_modified")
    return counts.groupBy("profile_id").agg(F.max("follower_count").alias("peak"))


def reached_milestones(messages: DataFrame, peaks: DataFrame, milestones=MILESTONES) -> DataFrame:
    """When each profile first reached a milestone above its archived ``peak``.

    State is one row per profile and milestone, the earliest message and of equal times the
    greatest count, so neither arrival order nor retries matter.
    """
    counts = follower_counts(read_posts(messages, fields=("follower_count",)), "timestamp")
    levels = F.array(*[F.lit(m).cast("bigint") for m in milestones])
    passed = F.filter(levels, lambda m: (m > F.col("peak")) & (m <= F.col("follower_count")))
    reached = counts.join(peaks, "profile_id").select("profile_id", "time", "follower_count", F.explode(passed).alias("milestone"))
    first = F.min(F.struct("time", (-F.col("follower_count")).alias("fewer"))).alias("first")
    return reached.groupBy("profile_id", "milestone").agg(first).select(
        "profile_id", "milestone", F.col("first.time").alias("reached_at"), (-F.col("first.fewer")).alias("follower_count")
    )


def stream_follower_milestones(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Announce milestones on the live topic until caught up; returns all announced so far.

    The archive is aggregated once a run; each micro-batch joins the result.
    """
    root = work or run_dir(spark, "follower_milestones")
    peaks, _ = RunTables(spark, "archived_peaks").cut(archived_peaks(archive(spark, base)))
    reached = reached_milestones(topic_stream(spark, base), peaks)
    run_into_batches(reached, f"{root}/out", f"{root}/checkpoint", output_mode="update")
    return read_changelog(spark, f"{root}/out", reached.schema, ["profile_id", "milestone"])


# DuckDB SQL stating what the queries return

_STORES = f"""{TOPIC_POSTS_SQL}, {ARCHIVE_RECORDS_SQL.replace("checked", "checked_objects")}"""
_ARCHIVED_PROFILE = """CASE WHEN json_type(txt, '$.profile_id') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(txt, '$.profile_id') AS BIGINT) END"""
_COUNT = scaled_count_sql("follower_count")

CATEGORY_MIGRATION_MONTHLY_SQL = f"""WITH {_STORES},
p AS (SELECT profile_id, "timestamp" AS t, category FROM posts WHERE readable AND category_is_text
  UNION ALL SELECT {_ARCHIVED_PROFILE}, last_modified, category FROM records
    WHERE readable AND json_type(CASE WHEN readable THEN txt END, '$.category') = 'VARCHAR'),
c AS (SELECT profile_id, CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month,
    lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, count(*) AS n FROM p WHERE profile_id IS NOT NULL GROUP BY ALL),
m AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY profile_id, month ORDER BY n DESC, category) = 1),
f AS (SELECT month, lag(category) OVER (PARTITION BY profile_id ORDER BY month) AS from_category, category AS to_category FROM m)
SELECT month, from_category, to_category, count(*) AS profiles FROM f WHERE from_category IS NOT NULL GROUP BY ALL"""

STREAM_FOLLOWER_MILESTONES_SQL = f"""WITH {_STORES},
a AS (SELECT {_ARCHIVED_PROFILE} AS profile_id, max({_COUNT}) AS peak FROM records WHERE readable GROUP BY ALL HAVING peak IS NOT NULL),
m AS (SELECT CAST(unnest([{', '.join(map(str, MILESTONES))}]) AS BIGINT) AS milestone),
l AS (SELECT profile_id, "timestamp" AS t, {_COUNT} AS n FROM posts WHERE readable)
SELECT profile_id, milestone, t AS reached_at, n AS follower_count
FROM l JOIN a USING (profile_id) JOIN m ON peak < milestone AND n >= milestone
QUALIFY row_number() OVER (PARTITION BY profile_id, milestone ORDER BY t, n DESC) = 1"""
