"""Streaming jobs over the post topic.

Each job reads the topic as a stream, keeps its progress (and any state) in a
checkpoint, and stores its output replay-safely. The registered form runs the job
until it has caught up with the topic and returns the stored result; the same
functions run continuously when started with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.counts import scaled_count
from postflow.functions.time import utc_date
from postflow.operators.records import clean_legacy, clean_unified, read_posts
from postflow.operators.topk import top_k_with_ties
from postflow.plans.common import (
    TOPIC_POSTS_SQL,
    legacy_count_sql,
    scaled_count_sql,
    tag_set_sql,
    utc_sql,
    with_tags,
)
from postflow.plans.topic_metrics import _LATEST_COUNTS_SQL
from postflow.plans.topic_metrics import latest_follower_counts
from postflow.schema import POST_FIELDS, SERVING_COLUMNS, SERVING_ROW
from postflow.session import run_dir
from postflow.sources.tables import topic_stream
from postflow.streaming.jobs import latest_by, run_into_batches, run_into_table, run_until_caught_up
from postflow.streaming.keyed_table import KeyedTable
from postflow.streaming.sinks import archive_raw, read_appended, read_batches, read_changelog

ARCHIVED_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("archive_date", T.DateType()),
    ]
)


class Job:
    """Folders of one run: output, state and checkpoint below a run folder."""

    def __init__(self, spark: SparkSession, name: str, work: str | None = None):
        self.spark = spark
        self.root = work or run_dir(spark, name)
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"


def _posts(messages: DataFrame, fields, profile: bool = False) -> DataFrame:
    return read_posts(messages, fields=fields, profile=profile).filter("readable")


def _stateful(job: Job, stream: DataFrame, keys) -> DataFrame:
    run_into_batches(stream, job.out, job.checkpoint, output_mode="update")
    return read_changelog(job.spark, job.out, stream.schema, keys)


# Archive -------------------------------------------------------------------------


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Messages stored by ``archive_topic``, read through the sink's commit log;
    empty when nothing has been archived yet."""
    from postflow.session import path_exists
    from postflow.streaming.sinks import MICROS_FORMAT

    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVED_MESSAGE)
    return spark.read.schema(ARCHIVED_MESSAGE).option("timestampFormat", MICROS_FORMAT).json(path)


def archive_topic(messages: DataFrame, path: str, checkpoint: str):
    """Archive every message, uncleaned, into JSON files partitioned by UTC date."""
    return run_until_caught_up(archive_raw(messages, path, checkpoint), checkpoint)


def archive_topic_messages(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Archive the whole topic and read the archive back."""
    job = Job(spark, "topic_archive", work)
    archive_topic(topic_stream(spark, base), job.out, job.checkpoint)
    return read_archive(spark, job.out).select(
        "archive_date", "partition", "offset", "timestamp", "value"
    )


# Cleaning into the serving table -------------------------------------------------


def legacy_serving_rows(messages: DataFrame) -> DataFrame:
    """Messages cleaned as the serving table has always been filled: one row per message."""
    records = read_posts(messages, fields=POST_FIELDS, profile=False)
    return clean_legacy(records).select(*SERVING_COLUMNS)


def clean_to_serving(messages: DataFrame, path: str, checkpoint: str):
    """Append the legacy-cleaned stream to the serving table, which has exactly its columns."""
    return run_into_table(legacy_serving_rows(messages), path, checkpoint)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, path, SERVING_ROW)


def stream_clean_to_serving(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Clean the topic by the legacy rules into a serving table and read it back."""
    job = Job(spark, "stream_to_serving", work)
    clean_to_serving(topic_stream(spark, base), job.out, job.checkpoint)
    return read_serving(spark, job.out)


UNIFIED_COLUMNS = ("partition", "offset", *POST_FIELDS, "timestamp")


def unified_rows(messages: DataFrame) -> DataFrame:
    """Messages cleaned by the unified rules, keeping index, downloaded and time."""
    records = read_posts(messages, fields=POST_FIELDS, profile=False)
    return clean_unified(records).select(*UNIFIED_COLUMNS)


def stream_clean_unified(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Clean the topic stream by the unified rules into a table and read it back."""
    job = Job(spark, "stream_unified", work)
    rows = unified_rows(topic_stream(spark, base))
    run_into_batches(rows, job.out, job.checkpoint)
    return read_batches(spark, job.out, rows.schema).select(*UNIFIED_COLUMNS)


# Keyed state -----------------------------------------------------------------------

LATEST_POST = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("follower_count", T.StringType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def keyed_posts(spark: SparkSession, path: str) -> KeyedTable:
    """The table at ``path`` with each post's newest message."""
    return KeyedTable(spark, path, LATEST_POST, ["unique_id"], ["timestamp", "partition", "offset"])


def upsert_latest(messages: DataFrame, table: KeyedTable, checkpoint: str):
    """Merge every micro-batch of the topic into the table: an older message that arrives
    later never replaces a newer one."""
    posts = _posts(messages, ("unique_id", "category", "title", "follower_count"), profile=True)
    posts = posts.filter(F.col("unique_id").isNotNull()).select(*LATEST_POST.names)
    writer = posts.writeStream.foreachBatch(lambda batch, number: table.merge(batch, number, checkpoint))
    return run_until_caught_up(writer, checkpoint)


def serving_upsert_latest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Keep a table keyed by unique_id with each post's newest message."""
    job = Job(spark, "serving_upsert", work)
    table = keyed_posts(spark, job.out)
    upsert_latest(topic_stream(spark, base), table, job.checkpoint)
    return table.read()


def first_per_post(messages: DataFrame) -> DataFrame:
    """Per unique_id, the earliest message (time, then partition, then offset)."""
    posts = _posts(messages, ("unique_id",)).filter(F.col("unique_id").isNotNull())
    return latest_by(posts, ["unique_id"], ["timestamp", "partition", "offset"], (), direction="min")


def stream_dedup_unique_id(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Pass on one message per post, the earliest, whatever the arrival order."""
    job = Job(spark, "stream_dedup", work)
    firsts = _stateful(job, first_per_post(topic_stream(spark, base)), ["unique_id"])
    return firsts.select("unique_id", "partition", "offset", "timestamp")


def live_profile_popularity(messages: DataFrame) -> DataFrame:
    posts = _posts(messages, ("unique_id", "follower_count"), profile=True)
    posts = posts.filter(F.col("profile_id").isNotNull()).withColumn(
        "n", scaled_count("follower_count")
    )
    return latest_follower_counts(posts)


def profile_popularity_live(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per profile: posts sent, latest known follower count and last time seen."""
    job = Job(spark, "profile_popularity", work)
    return _stateful(job, live_profile_popularity(topic_stream(spark, base)), ["profile_id"])


def recent_popularity(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Per profile and UTC hour: posts, the latest known follower count and the last time seen.

    The watermark trails the newest message by ``hours``, so the state of an hour is dropped
    once no trailing window can reach it, and not before. Messages that don't count stay in,
    with no profile: they move the clock, too.
    """
    posts = read_posts(messages.withWatermark("timestamp", f"{hours} hours"), fields=("unique_id", "follower_count"))
    count = scaled_count("follower_count")
    known = F.when(count.isNotNull(), F.struct("timestamp", "unique_id", "partition", "offset", count.alias("n")))
    return posts.groupBy(F.window("timestamp", "1 hour"), "profile_id").agg(
        F.count(F.lit(1)).alias("posts"), F.max(known).alias("latest"), F.max("timestamp").alias("last_seen")
    ).select("profile_id", F.col("window.start").alias("hour"), "posts", "latest", "last_seen")


def trailing_popularity(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Popularity over the last ``hours`` clock hours, the newest message's included."""
    newest = hourly.agg(F.max("hour").alias("newest"))
    recent = hourly.join(F.broadcast(newest), F.col("hour") > F.col("newest") - F.make_dt_interval(hours=F.lit(hours)))
    return recent.filter(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.sum("posts").alias("post_count"), F.max("latest").alias("latest"), F.max("last_seen").alias("last_seen")
    ).select("profile_id", "post_count", F.col("latest.n").alias("latest_follower_count"), "last_seen")


def profile_popularity_windowed(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per profile: posts, latest follower count and last time seen in the trailing 24 hours."""
    job = Job(spark, "profile_popularity_windowed", work)
    return trailing_popularity(_stateful(job, recent_popularity(topic_stream(spark, base)), ["profile_id", "hour"]))


# Windows -------------------------------------------------------------------------


def _windowed(posts: DataFrame, key: str, duration: str, slide: str | None, watermark: str | None):
    if watermark:
        posts = posts.withWatermark("timestamp", watermark)
    w = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    return (
        posts.groupBy(w, key)
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            key,
            "posts",
        )
    )


def hourly_profile_counts(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    posts = _posts(messages, (), profile=True).filter(F.col("profile_id").isNotNull())
    return _windowed(posts, "profile_id", "1 hour", None, watermark)


def profile_popularity_hourly(
    spark: SparkSession, base: str, work: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Posts per profile and UTC hour; without a watermark late messages always count."""
    job = Job(spark, "profile_hourly", work)
    counts = _stateful(job, hourly_profile_counts(topic_stream(spark, base), watermark), ["profile_id", "window_start"])
    return counts.select("profile_id", "window_start", "window_end", "posts")


def hourly_category_counts(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    posts = _posts(messages, ("category",)).filter(F.col("category").isNotNull())
    return _windowed(posts, "category", "1 hour", None, watermark)


def stream_category_counts_hourly(
    spark: SparkSession, base: str, work: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Posts per category and UTC hour for a live trend board."""
    job = Job(spark, "category_hourly", work)
    counts = _stateful(job, hourly_category_counts(topic_stream(spark, base), watermark), ["window_start", "category"])
    return counts.select("window_start", "window_end", "category", "posts")


def stream_category_share_hourly(
    spark: SparkSession, base: str, work: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Each category's share of an hour's posts, from the stream's hourly counts.

    The share is taken over the hour's categories, one row each, so the window
    never spans messages.
    """
    from pyspark.sql import Window

    counts = stream_category_counts_hourly(spark, base, work, watermark)
    hour_total = F.sum("posts").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", F.col("posts") / hour_total)


def sliding_tag_counts(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    posts = with_tags(_posts(messages, ("tag_list",)))
    tags = posts.select("timestamp", F.explode("tags").alias("tag"))
    return _windowed(tags, "tag", "1 hour", "15 minutes", watermark)


def stream_trending_tags_sliding(
    spark: SparkSession, base: str, work: str | None = None, k: int = 5
) -> DataFrame:
    """The top tags of each hour-long window sliding by 15 minutes, ties kept."""
    job = Job(spark, "trending_tags", work)
    counts = _stateful(job, sliding_tag_counts(topic_stream(spark, base)), ["window_start", "tag"])
    ranked = top_k_with_ties(
        counts.select("window_start", "tag", "posts"), "posts", k, group_cols=["window_start"], item_cols=["tag"]
    )
    return ranked.select("window_start", "tag", "posts", F.col("rank").cast("int"))


def rising_tags(hourly: DataFrame, k: int = 5, back: int = 24) -> DataFrame:
    """The tags of each hour that gained most on the hour ``back`` hours earlier, ties kept.

    ``hourly`` has ``window_start, tag, posts``. Each count also stands, as the earlier one,
    in the hour it is compared with, so one aggregation brings both together.
    """
    later = F.col("window_start") + F.make_dt_interval(hours=F.lit(back))
    both = hourly.select(F.col("window_start").alias("hour_start"), "tag", "posts", F.lit(0).cast("long").alias("previous_posts"))
    both = both.unionByName(hourly.select(later.alias("hour_start"), "tag", F.lit(0).cast("long").alias("posts"), F.col("posts").alias("previous_posts")))
    change = both.groupBy("hour_start", "tag").agg(F.sum("posts").alias("posts"), F.sum("previous_posts").alias("previous_posts"))
    rising = change.withColumn("rise", F.col("posts") - F.col("previous_posts")).filter("rise > 0")
    ranked = top_k_with_ties(rising, "rise", k, group_cols=["hour_start"], item_cols=["tag"])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def trending_tags_velocity(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Tags whose hourly posts rose most against the same hour of the day before."""
    job = Job(spark, "tag_velocity", work)
    tags = with_tags(_posts(topic_stream(spark, base), ("tag_list",))).select("timestamp", F.explode("tags").alias("tag"))
    return rising_tags(_stateful(job, _windowed(tags, "tag", "1 hour", None, None), ["window_start", "tag"]))


def daily_distinct_posts(messages: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Per UTC day, HyperLogLog++ distinct unique_ids; rsd 0.007 keeps the error
    within 2% at three and a half standard errors."""
    posts = _posts(messages, ("unique_id",)).filter(F.col("unique_id").isNotNull())
    return posts.groupBy(utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("unique_id", rsd).alias("posts_estimate")
    )


def approx_distinct_posts_daily(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Estimated distinct posts per UTC day, each retried post counted once."""
    job = Job(spark, "distinct_posts_daily", work)
    return _stateful(job, daily_distinct_posts(topic_stream(spark, base)), ["day"])



# DuckDB SQL stating what the queries over the stored topic return

_P = TOPIC_POSTS_SQL

ARCHIVE_TOPIC_MESSAGES_SQL = f"""
SELECT CAST({utc_sql('"timestamp"')} AS DATE) AS archive_date, "partition", "offset", "timestamp", value
FROM pin_topic"""

STREAM_CLEAN_TO_SERVING_SQL = f"""WITH {_P}
SELECT category, "index", unique_id, title, description, {legacy_count_sql('follower_count')} AS follower_count,
  string_split(tag_list, ',') AS tag_list, is_image_or_video, image_src, downloaded,
  replace(save_location, 'Local save in ', '') AS save_location, "timestamp"
FROM posts"""

STREAM_CLEAN_UNIFIED_SQL = f"""WITH {_P}
SELECT "partition", "offset", category, "index", unique_id,
  CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
  CASE WHEN description = 'No description available Story format' THEN NULL ELSE description END AS description,
  {scaled_count_sql("CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END")} AS follower_count,
  string_split(tag_list, ',') AS tag_list, is_image_or_video,
  CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src, downloaded,
  replace(save_location, 'Local save in ', '') AS save_location, "timestamp"
FROM posts"""

SERVING_UPSERT_LATEST_SQL = f"""WITH {_P},
r AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
      FROM posts WHERE readable AND unique_id IS NOT NULL)
SELECT unique_id, category, title, follower_count, profile_id, "timestamp", "partition", "offset" FROM r WHERE n = 1"""

STREAM_DEDUP_UNIQUE_ID_SQL = f"""WITH {_P},
r AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS n
      FROM posts WHERE readable AND unique_id IS NOT NULL)
SELECT unique_id, "partition", "offset", "timestamp" FROM r WHERE n = 1"""

PROFILE_POPULARITY_LIVE_SQL = f"""WITH {_LATEST_COUNTS_SQL}
SELECT profile_id, post_count, latest_follower_count, last_seen FROM live"""

_HOUR = "to_timestamp(floor(epoch_us(\"timestamp\") / 3600000000) * 3600)"

PROFILE_POPULARITY_HOURLY_SQL = f"""WITH {_P}
SELECT profile_id, {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, COUNT(*) AS posts
FROM posts WHERE readable AND profile_id IS NOT NULL GROUP BY ALL"""

STREAM_CATEGORY_COUNTS_HOURLY_SQL = f"""WITH {_P}
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, category, COUNT(*) AS posts
FROM posts WHERE readable AND category IS NOT NULL GROUP BY ALL"""

STREAM_TRENDING_TAGS_SLIDING_SQL = f"""WITH {_P},
t AS (SELECT "timestamp", unnest({tag_set_sql('tag_list')}) AS tag FROM posts WHERE readable),
w AS (SELECT tag, to_timestamp((floor(epoch_us("timestamp") / 900000000) - k) * 900) AS window_start
      FROM t, (SELECT unnest([0, 1, 2, 3]) AS k)),
c AS (SELECT window_start, tag, COUNT(*) AS posts FROM w GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY window_start ORDER BY posts DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5"""

STREAM_CATEGORY_SHARE_HOURLY_SQL = f"""WITH c AS ({STREAM_CATEGORY_COUNTS_HOURLY_SQL})
SELECT window_start, window_end, category, posts, posts / sum(posts) OVER (PARTITION BY window_start) AS share
FROM c"""

PROFILE_POPULARITY_WINDOWED_SQL = f"""WITH {_P},
e AS (SELECT floor(epoch_us(max("timestamp")) / 3600000000) AS newest FROM pin_topic),
w AS (SELECT *, {scaled_count_sql('follower_count')} AS n FROM posts, e
      WHERE readable AND profile_id IS NOT NULL AND floor(epoch_us("timestamp") / 3600000000) > newest - 24),
r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY n IS NULL, "timestamp" DESC, unique_id DESC NULLS LAST,
        "partition" DESC, "offset" DESC) AS place FROM w)
SELECT profile_id, COUNT(*) AS post_count, max(n) FILTER (WHERE place = 1) AS latest_follower_count, max("timestamp") AS last_seen
FROM r GROUP BY profile_id"""

TRENDING_TAGS_VELOCITY_SQL = f"""WITH {_P},
t AS (SELECT {_HOUR} AS hour_start, unnest({tag_set_sql('tag_list')}) AS tag FROM posts WHERE readable),
c AS (SELECT hour_start, tag, COUNT(*) AS posts FROM t GROUP BY ALL),
v AS (SELECT c.hour_start, c.tag, c.posts, coalesce(p.posts, 0) AS previous_posts, c.posts - coalesce(p.posts, 0) AS rise
      FROM c LEFT JOIN c p ON p.tag = c.tag AND p.hour_start = c.hour_start - INTERVAL 24 HOUR),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY hour_start ORDER BY rise DESC) AS INTEGER) AS rank FROM v WHERE rise > 0)
SELECT * FROM r WHERE rank <= 5"""
