"""Batch metrics over the post topic: categories, profiles, tags and data quality.

Every query reads the topic's messages, keeps the readable ones (valid UTF-8 JSON
objects without a byte-order mark) and aggregates with map-side partial
aggregation, so a hot profile or category never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.counts import legacy_count, scaled_count
from postflow.functions.text import contains_word, trim_space, url_host
from postflow.functions.time import iso_weekday, utc_date, utc_hour
from postflow.operators.records import read_posts
from postflow.operators.sampling import stratified_sample
from postflow.operators.sequences import running_max_before, session_parts, sessionize, time_bucket
from postflow.operators.sketches import distinct_estimate, frequent_items
from postflow.operators.topk import top_k_with_ties
from postflow.plans.common import (
    TOPIC_POSTS_SQL,
    legacy_count_sql,
    scaled_count_sql,
    tag_set_sql,
    topic,
    topic_posts,
    utc_sql,
    with_tags,
)
from postflow.schema import PLACEHOLDERS
from postflow.session import RunTables


def category_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Posts per UTC day and category (exact text), retries included."""
    return (
        read_posts(topic(spark, base), fields=("category",), profile=False, strict=("category",))
        .filter(F.col("readable") & F.col("category").isNotNull())
        .groupBy(utc_date("timestamp").alias("day"), "category")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def media_mix_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Each category's split of posts by media kind, with shares summing to 1."""
    counts = (
        topic_posts(spark, base, ("category", "is_image_or_video"))
        .filter(F.col("category").isNotNull())
        .groupBy("category", F.col("is_image_or_video").alias("media"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    total = F.sum("posts").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("posts") / total)


def category_variants_report(spark: SparkSession, base: str) -> DataFrame:
    """Category spellings sharing a normalised form (trimmed, lower-cased) with another."""
    variants = (
        topic_posts(spark, base, ("category",))
        .filter(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("variant"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("normalized", F.lower(trim_space("variant")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        variants.withColumn("_spellings", spellings)
        .filter(F.col("_spellings") >= 2)
        .select("variant", "normalized", "messages")
    )


def follower_tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Posts per category and follower tier of the poster."""
    n = scaled_count("follower_count")
    tier = (
        F.when(n.isNull(), "unknown")
        .when(n < 1_000, "under_1k")
        .when(n < 10_000, "1k_10k")
        .when(n < 100_000, "10k_100k")
        .when(n < 1_000_000, "100k_1m")
        .otherwise("1m_plus")
    )
    return (
        topic_posts(spark, base, ("category", "follower_count"))
        .filter(F.col("category").isNotNull())
        .groupBy("category", tier.alias("tier"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def follower_count_rule_diff(spark: SparkSession, base: str) -> DataFrame:
    """Follower-count texts on which the legacy and the scaled rule disagree."""
    strict = ("follower_count",)
    texts = (
        read_posts(topic(spark, base), fields=strict, profile=False, strict=strict)
        .filter(F.col("readable") & F.col("follower_count").isNotNull())
        .groupBy("follower_count")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    ruled = texts.withColumns(
        {"legacy": legacy_count("follower_count"), "scaled": scaled_count("follower_count")}
    )
    same = F.col("legacy").cast("bigint").eqNullSafe(F.col("scaled"))
    return ruled.filter(~same).select("follower_count", "legacy", "scaled", "messages")


def approx_follower_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of scaled follower counts per category.

    ``percentile_approx`` keeps a bounded summary per group; the rank error is at
    most n / accuracy.
    """
    values = (
        topic_posts(spark, base, ("category", "follower_count"))
        .withColumn("n", scaled_count("follower_count"))
        .filter(F.col("category").isNotNull() & F.col("n").isNotNull())
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("category")
        .agg(q.alias("q"))
        .select(
            "category",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_profiles_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posting profiles per category, in one pass over the topic.

    Counted exactly by a two-level aggregation, which meets the estimate's bounds
    (exact up to 100 profiles, within 5% above): deduplicating pairs map-side costs
    a small shuffle, where a sketch plus an exact recount of small categories would
    parse every message twice. ``distinct_estimate(..., exact=False)`` gives the
    sketch for live use.
    """
    rows = topic_posts(spark, base, ("category",), profile=True).filter(
        F.col("category").isNotNull()
    )
    est = distinct_estimate(rows, ["category"], "profile_id")
    return est.select("category", F.col("estimate").alias("profiles_estimate"))


def approx_heavy_hitter_tags(
    spark: SparkSession, base: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Tags on at least 1% of readable messages, found in one bounded-memory pass."""
    tagged = with_tags(topic_posts(spark, base, ("tag_list",)))
    found = frequent_items(tagged, "tags", support=support, error=error)
    return found.select(F.col("item").alias("tag"), F.col("estimate").alias("posts_estimate"))


def stratified_sample_by_category(
    spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable 1% Bernoulli sample of posts within each category."""
    posts = topic_posts(spark, base, ("category", "unique_id")).filter(
        F.col("category").isNotNull()
    )
    sample = stratified_sample(
        posts, "category", ["topic", "partition", "offset"], fraction=fraction, seed=seed
    )
    return sample.select("partition", "offset", "category", "unique_id")


def hourly_activity_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Messages by ISO weekday and UTC hour, whatever their value."""
    return (
        topic(spark, base)
        .groupBy(iso_weekday("timestamp").alias("weekday"), utc_hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def image_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readable posts per image host; null host for missing or placeholder links."""
    return (
        topic_posts(spark, base, ("image_src",))
        .groupBy(url_host("image_src").alias("host"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def keyword_search_titles(spark: SparkSession, base: str, word: str = "cozy") -> DataFrame:
    """Readable posts whose title holds ``word`` as a whole word, any case."""
    return (
        topic_posts(spark, base, ("unique_id", "title"))
        .filter(contains_word("title", word))
        .select("partition", "offset", "unique_id", "title")
    )


def placeholder_rates_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: messages, unreadable ones, and posts carrying each placeholder."""
    fields = ("title", "description", "follower_count", "image_src")
    msgs = read_posts(topic(spark, base), fields=fields, profile=False)

    def placeholder(field: str):
        hit = F.col("readable") & (F.col(field) == F.lit(PLACEHOLDERS[field]))
        return F.count(F.when(hit, F.lit(1)))

    return msgs.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("readable"), F.lit(1))).alias("unparseable"),
        placeholder("title").alias("title_placeholders"),
        placeholder("description").alias("description_placeholders"),
        placeholder("follower_count").alias("follower_placeholders"),
        placeholder("image_src").alias("image_placeholders"),
    )


def topic_partition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: volume, offset and time range, unreadable values."""
    msgs = read_posts(topic(spark, base), fields=(), profile=False)
    return msgs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(~F.col("readable"), F.lit(1))).alias("unparseable"),
    )


def duplicate_post_report(spark: SparkSession, base: str) -> DataFrame:
    """Posts published more than once: how often, over what span, how many variants."""
    return (
        topic_posts(spark, base, ("unique_id",))
        .filter(F.col("unique_id").isNotNull())
        .groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
        )
        .filter(F.col("messages") >= 2)
    )


def latest_post_per_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's most recent readable post (ties: greatest partition, offset)."""
    posts = topic_posts(spark, base, ("unique_id", "category", "title"), profile=True)
    latest = F.max(
        F.struct("timestamp", "partition", "offset", "unique_id", "category", "title")
    )
    return (
        posts.filter(F.col("profile_id").isNotNull())
        .groupBy("profile_id")
        .agg(latest.alias("m"))
        .select("profile_id", "m.unique_id", "m.category", "m.title", "m.timestamp")
    )


def profile_post_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Readable posts per profile and UTC day."""
    return (
        topic_posts(spark, base, (), profile=True)
        .filter(F.col("profile_id").isNotNull())
        .groupBy("profile_id", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def new_profiles_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Profiles whose first readable post falls on each UTC day."""
    firsts = (
        topic_posts(spark, base, (), profile=True)
        .filter(F.col("profile_id").isNotNull())
        .groupBy("profile_id")
        .agg(F.min("timestamp").alias("first"))
    )
    return firsts.groupBy(utc_date("first").alias("day")).agg(
        F.count(F.lit(1)).alias("new_profiles")
    )


def profile_category_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's main category (ties to the smallest) and its share of posts."""
    pairs = (
        topic_posts(spark, base, ("category",), profile=True)
        .filter(F.col("profile_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("profile_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category").alias("c")))
    return (
        pairs.groupBy("profile_id")
        .agg(F.sum("n").alias("posts"), best.alias("b"))
        .select(
            "profile_id",
            "posts",
            F.col("b.c").alias("top_category"),
            (-F.col("b.neg") / F.col("posts")).alias("share"),
        )
    )


def _profile_counts(spark: SparkSession, base: str) -> DataFrame:
    return (
        topic_posts(spark, base, ("unique_id", "follower_count"), profile=True)
        .filter(F.col("profile_id").isNotNull())
        .withColumn("n", scaled_count("follower_count"))
    )


def profile_follower_growth(spark: SparkSession, base: str) -> DataFrame:
    """Change of each profile's scaled follower count from its first to last message."""
    counted = _profile_counts(spark, base).filter(F.col("n").isNotNull())
    order = F.struct("timestamp", "unique_id", "partition", "offset", "n")
    return (
        counted.groupBy("profile_id")
        .agg(
            F.count(F.lit(1)).alias("_m"),
            F.min(order).alias("f"),
            F.max(order).alias("l"),
        )
        .filter(F.col("_m") >= 2)
        .select(
            "profile_id",
            F.col("f.n").alias("first_count"),
            F.col("l.n").alias("last_count"),
            (F.col("l.n") - F.col("f.n")).alias("change"),
        )
    )


def latest_follower_counts(posts: DataFrame) -> DataFrame:
    """Per profile: posts, latest non-null scaled count and last time seen.

    The latest count is that of the message with the greatest time among those
    with a count, ties broken by greatest unique_id, then partition and offset.
    ``posts`` needs ``profile_id, timestamp, unique_id, partition, offset, n``.
    """
    with_count = F.when(
        F.col("n").isNotNull(), F.struct("timestamp", "unique_id", "partition", "offset", "n")
    )
    return posts.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.max(with_count).alias("_latest"),
        F.max("timestamp").alias("last_seen"),
    ).select(
        "profile_id",
        "post_count",
        F.col("_latest.n").alias("latest_follower_count"),
        "last_seen",
    )


def top_profiles_by_followers(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k profiles with the highest latest follower count, ties at the boundary kept."""
    latest = latest_follower_counts(_profile_counts(spark, base)).filter(
        F.col("latest_follower_count").isNotNull()
    )
    ranked = top_k_with_ties(
        latest.select("profile_id", "latest_follower_count"),
        "latest_follower_count",
        k,
        item_cols=["profile_id"],
    )
    return ranked.select("profile_id", "latest_follower_count", F.col("rank").cast("int"))


def profile_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Posting sessions per profile: runs with no gap longer than ``gap_minutes``."""
    posts = topic_posts(spark, base, (), profile=True).filter(F.col("profile_id").isNotNull())
    sessions = sessionize(posts, "profile_id", "timestamp", gap_seconds=gap_minutes * 60)
    return sessions.select(
        "profile_id",
        "session_start",
        (F.col("session_last") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias(
            "session_end"
        ),
        "posts",
    )


def session_length_distribution(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Lengths and sizes of the posting sessions in each category, as exact percentiles.

    Sessions are told apart on one row for each profile, category and half hour. A session then
    counts in each of its categories, and percentiles come from how often each length occurs.
    """
    gap = gap_minutes * 60
    posts = read_posts(topic(spark, base), fields=("category",), profile=True, strict=("category",))
    posts = posts.filter(F.col("readable") & F.col("profile_id").isNotNull())
    posts = posts.select(F.col("profile_id").alias("key"), "category", F.unix_micros("timestamp").alias("t"))
    parts = posts.groupBy("key", "category", time_bucket("t", gap).alias("bucket")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("posts")
    )
    parts, _ = RunTables(spark, "session_parts").cut(parts)
    joined = session_parts(parts, gap)
    whole = joined.groupBy("key", "session").agg(
        F.expr(f"(max(last) - session) div 1000000 + {gap}").alias("length"), F.sum("posts").alias("posts")
    )
    categories = parts.filter("category IS NOT NULL").join(joined.select("key", "bucket", "session"), ["key", "bucket"])
    categories = categories.select("key", "session", "category").distinct()
    values = categories.join(whole, ["key", "session"]).select(
        "category", F.explode(F.create_map(F.lit("length"), "length", F.lit("posts"), "posts")).alias("what", "value")
    )
    counts = values.groupBy("category", "what", "value").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("category", "what")
    counts = counts.withColumns({"upto": F.sum("n").over(within.orderBy("value")), "total": F.sum("n").over(within)})

    def described(what: str) -> list:
        own = F.col("what") == what
        shares = [F.min(F.when(own & (F.col("upto") * 100 >= F.col("total") * p), F.col("value"))).alias(f"{what}_p{p}") for p in (50, 90, 99)]
        return [*shares, F.max(F.when(own, F.col("value"))).alias(f"{what}_max")]

    return counts.groupBy("category").agg(F.max("total").alias("sessions"), *described("length"), *described("posts"))


def stream_late_event_report(
    spark: SparkSession, base: str, late_minutes: int = 10
) -> DataFrame:
    """Messages whose time lags more than ``late_minutes`` behind their partition so far."""
    msgs = topic(spark, base).select("topic", "partition", "offset", "timestamp")
    seen = running_max_before(msgs, ["topic", "partition"], "offset", "timestamp", "max_seen")
    lag_us = F.unix_micros("max_seen") - F.unix_micros("timestamp")
    return (
        seen.filter(lag_us > late_minutes * 60 * 1_000_000)
        .select(
            "partition",
            "offset",
            "timestamp",
            "max_seen",
            F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        )
    )


def _tag_counts(spark: SparkSession, base: str, by=()) -> DataFrame:
    posts = with_tags(topic_posts(spark, base, ("tag_list", *by)))
    if by:
        posts = posts.filter(F.col(by[0]).isNotNull())
    return (
        posts.select(*by, F.explode("tags").alias("tag"))
        .groupBy(*by, "tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def top_tags_overall(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The k most used normalised tags, ties at the boundary kept."""
    ranked = top_k_with_ties(_tag_counts(spark, base), "posts", k, item_cols=["tag"])
    return ranked.select("tag", "posts", F.col("rank").cast("int"))


def top_tags_per_category(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most used tags of each category, ties at the boundary kept."""
    counts = _tag_counts(spark, base, by=("category",))
    ranked = top_k_with_ties(counts, "posts", k, group_cols=["category"], item_cols=["tag"])
    return ranked.select("category", "tag", "posts", F.col("rank").cast("int"))


def tag_pairs(tags_col: str = "tags"):
    """All pairs of distinct tags of one post, smaller tag first."""
    tags = F.array_sort(F.col(tags_col))
    return F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readable posts carrying each pair of tags."""
    posts = with_tags(topic_posts(spark, base, ("tag_list",)))
    return (
        posts.select(F.explode(tag_pairs()).alias("p"))
        .groupBy("p.tag_a", "p.tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def tag_cooccurrence_pairs(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k tag pairs most often used together on a post, ties at the boundary kept."""
    ranked = top_k_with_ties(tag_pair_counts(spark, base), "posts", k, item_cols=["tag_a", "tag_b"])
    return ranked.select("tag_a", "tag_b", "posts", F.col("rank").cast("int"))


QUARANTINE_COLUMNS = ("partition", "offset", "timestamp", "reason", "value")


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a readable object, each with the first reason:
    null, empty, encoding, bom, syntax or not_object. Values are kept byte for byte."""
    from postflow.functions.messages import read_issue

    return (
        messages.withColumn("reason", read_issue(F.col("value")))
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def malformed_message_quarantine(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write unreadable topic messages to a quarantine folder and read them back."""
    from postflow.session import run_dir
    from postflow.sinks import table_sink

    target = path or run_dir(spark, "quarantine")
    table_sink(unreadable_messages(topic(spark, base)), path=target)
    return spark.read.parquet(target).select(*QUARANTINE_COLUMNS)


# DuckDB SQL stating what the queries over the stored topic return

_P = TOPIC_POSTS_SQL

CATEGORY_COUNTS_DAILY_SQL = f"""WITH {_P}
SELECT CAST({utc_sql('"timestamp"')} AS DATE) AS day, category, COUNT(*) AS posts
FROM posts WHERE readable AND category_is_text GROUP BY ALL"""

MEDIA_MIX_BY_CATEGORY_SQL = f"""WITH {_P},
c AS (SELECT category, is_image_or_video AS media, COUNT(*) AS posts
      FROM posts WHERE readable AND category IS NOT NULL GROUP BY ALL)
SELECT category, media, posts, posts / sum(posts) OVER (PARTITION BY category) AS share FROM c"""

CATEGORY_VARIANTS_REPORT_SQL = f"""WITH {_P},
v AS (SELECT category AS variant, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized,
             COUNT(*) AS messages
      FROM posts WHERE readable AND category IS NOT NULL GROUP BY ALL)
SELECT variant, normalized, messages FROM v
WHERE normalized IN (SELECT normalized FROM v GROUP BY normalized HAVING COUNT(*) >= 2)"""

FOLLOWER_TIER_DISTRIBUTION_SQL = f"""WITH {_P},
n AS (SELECT category, {scaled_count_sql('follower_count')} AS n FROM posts
      WHERE readable AND category IS NOT NULL)
SELECT category,
  CASE WHEN n IS NULL THEN 'unknown' WHEN n < 1000 THEN 'under_1k' WHEN n < 10000 THEN '1k_10k'
       WHEN n < 100000 THEN '10k_100k' WHEN n < 1000000 THEN '100k_1m' ELSE '1m_plus' END AS tier,
  COUNT(*) AS messages
FROM n GROUP BY ALL"""

FOLLOWER_COUNT_RULE_DIFF_SQL = f"""WITH {_P},
t AS (SELECT follower_count, COUNT(*) AS messages FROM posts
      WHERE readable AND follower_is_text GROUP BY ALL),
r AS (SELECT follower_count, {legacy_count_sql('follower_count')} AS legacy,
             {scaled_count_sql('follower_count')} AS scaled, messages FROM t)
SELECT * FROM r WHERE CAST(legacy AS BIGINT) IS DISTINCT FROM scaled"""

HOURLY_ACTIVITY_HEATMAP_SQL = f"""
SELECT CAST(isodow({utc_sql('"timestamp"')}) AS INTEGER) AS weekday,
       CAST(hour({utc_sql('"timestamp"')}) AS INTEGER) AS hour, COUNT(*) AS messages
FROM pin_topic GROUP BY ALL"""

IMAGE_HOST_COUNTS_SQL = f"""WITH {_P}
SELECT CASE WHEN image_src IS NOT NULL AND image_src <> 'Image src error.' AND strpos(image_src, '://') > 0
            THEN lower(split_part(substr(image_src, strpos(image_src, '://') + 3), '/', 1)) END AS host,
       COUNT(*) AS posts
FROM posts WHERE readable GROUP BY ALL"""

KEYWORD_SEARCH_TITLES_SQL = f"""WITH {_P}
SELECT "partition", "offset", unique_id, title FROM posts
WHERE readable AND regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])cozy([^\\p{{L}}\\p{{N}}]|$)')"""

PLACEHOLDER_RATES_DAILY_SQL = f"""WITH {_P}
SELECT CAST({utc_sql('"timestamp"')} AS DATE) AS day, COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE NOT readable) AS unparseable,
  COUNT(*) FILTER (WHERE readable AND title = 'No Title Data Available') AS title_placeholders,
  COUNT(*) FILTER (WHERE readable AND description = 'No description available Story format') AS description_placeholders,
  COUNT(*) FILTER (WHERE readable AND follower_count = 'User Info Error') AS follower_placeholders,
  COUNT(*) FILTER (WHERE readable AND image_src = 'Image src error.') AS image_placeholders
FROM posts GROUP BY ALL"""

TOPIC_PARTITION_SUMMARY_SQL = f"""WITH {_P}
SELECT "partition", COUNT(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts, COUNT(*) FILTER (WHERE NOT readable) AS unparseable
FROM posts GROUP BY ALL"""

DUPLICATE_POST_REPORT_SQL = f"""WITH {_P}
SELECT unique_id, COUNT(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  COUNT(DISTINCT value) AS distinct_values
FROM posts WHERE readable AND unique_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2"""

LATEST_POST_PER_PROFILE_SQL = f"""WITH {_P},
r AS (SELECT *, row_number() OVER (PARTITION BY profile_id
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
      FROM posts WHERE readable AND profile_id IS NOT NULL)
SELECT profile_id, unique_id, category, title, "timestamp" FROM r WHERE n = 1"""

PROFILE_POST_COUNTS_DAILY_SQL = f"""WITH {_P}
SELECT profile_id, CAST({utc_sql('"timestamp"')} AS DATE) AS day, COUNT(*) AS posts
FROM posts WHERE readable AND profile_id IS NOT NULL GROUP BY ALL"""

NEW_PROFILES_PER_DAY_SQL = f"""WITH {_P},
f AS (SELECT profile_id, min("timestamp") AS first FROM posts
      WHERE readable AND profile_id IS NOT NULL GROUP BY ALL)
SELECT CAST({utc_sql('first')} AS DATE) AS day, COUNT(*) AS new_profiles FROM f GROUP BY ALL"""

PROFILE_CATEGORY_AFFINITY_SQL = f"""WITH {_P},
c AS (SELECT profile_id, category, COUNT(*) AS n FROM posts
      WHERE readable AND profile_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY profile_id) AS BIGINT) AS posts,
        row_number() OVER (PARTITION BY profile_id ORDER BY n DESC, category) AS k FROM c)
SELECT profile_id, posts, category AS top_category, n / posts AS share FROM r WHERE k = 1"""

PROFILE_FOLLOWER_GROWTH_SQL = f"""WITH {_P},
c AS (SELECT profile_id, "timestamp", unique_id, "partition", "offset",
        {scaled_count_sql('follower_count')} AS n
      FROM posts WHERE readable AND profile_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w_asc AS a, row_number() OVER w_desc AS d, COUNT(*) OVER (PARTITION BY profile_id) AS m
      FROM c WHERE n IS NOT NULL
      WINDOW w_asc AS (PARTITION BY profile_id ORDER BY "timestamp", unique_id NULLS FIRST, "partition", "offset"),
             w_desc AS (PARTITION BY profile_id ORDER BY "timestamp" DESC, unique_id DESC NULLS LAST, "partition" DESC, "offset" DESC))
SELECT profile_id, max(n) FILTER (WHERE a = 1) AS first_count, max(n) FILTER (WHERE d = 1) AS last_count,
  max(n) FILTER (WHERE d = 1) - max(n) FILTER (WHERE a = 1) AS change
FROM o WHERE m >= 2 GROUP BY profile_id"""

_LATEST_COUNTS_SQL = f"""{_P},
c AS (SELECT profile_id, "timestamp", unique_id, "partition", "offset",
        {scaled_count_sql('follower_count')} AS n
      FROM posts WHERE readable AND profile_id IS NOT NULL),
l AS (SELECT profile_id, n, row_number() OVER (PARTITION BY profile_id
        ORDER BY "timestamp" DESC, unique_id DESC NULLS LAST, "partition" DESC, "offset" DESC) AS k
      FROM c WHERE n IS NOT NULL),
live AS (SELECT c.profile_id, COUNT(*) AS post_count, any_value(l.n) AS latest_follower_count,
           max(c."timestamp") AS last_seen
         FROM c LEFT JOIN l ON l.profile_id = c.profile_id AND l.k = 1 GROUP BY c.profile_id)"""

TOP_PROFILES_BY_FOLLOWERS_SQL = f"""WITH {_LATEST_COUNTS_SQL},
r AS (SELECT profile_id, latest_follower_count,
        CAST(rank() OVER (ORDER BY latest_follower_count DESC) AS INTEGER) AS rank
      FROM live WHERE latest_follower_count IS NOT NULL)
SELECT * FROM r WHERE rank <= 100"""

_TAGS_SQL = f"""{_P},
tagged AS (SELECT *, {tag_set_sql('tag_list')} AS tags FROM posts WHERE readable),
tag_rows AS (SELECT category, "timestamp", profile_id, unnest(tags) AS tag FROM tagged)"""

TOP_TAGS_OVERALL_SQL = f"""WITH {_TAGS_SQL},
c AS (SELECT tag, COUNT(*) AS posts FROM tag_rows GROUP BY ALL),
r AS (SELECT tag, posts, CAST(rank() OVER (ORDER BY posts DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 50"""

TOP_TAGS_PER_CATEGORY_SQL = f"""WITH {_TAGS_SQL},
c AS (SELECT category, tag, COUNT(*) AS posts FROM tag_rows WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT category, tag, posts,
        CAST(rank() OVER (PARTITION BY category ORDER BY posts DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

TAG_COOCCURRENCE_PAIRS_SQL = f"""WITH {_P},
tagged AS (SELECT row_number() OVER () AS m, {tag_set_sql('tag_list')} AS tags FROM posts WHERE readable),
t AS (SELECT m, unnest(tags) AS tag FROM tagged),
c AS (SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS posts FROM t a JOIN t b ON a.m = b.m AND a.tag < b.tag
      GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY posts DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 100"""

PROFILE_SESSIONS_SQL = f"""WITH {_P},
g AS (SELECT profile_id, "timestamp" AS ts,
        lag("timestamp") OVER (PARTITION BY profile_id ORDER BY "timestamp") AS prev
      FROM posts WHERE readable AND profile_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY profile_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT profile_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, COUNT(*) AS posts
FROM s GROUP BY profile_id, sid"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""WITH {_P},
g AS (SELECT profile_id, "timestamp" AS ts, CASE WHEN category_is_text THEN category END AS category,
        lag("timestamp") OVER (PARTITION BY profile_id ORDER BY "timestamp") AS prev
      FROM posts WHERE readable AND profile_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY profile_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g),
w AS (SELECT profile_id, sid, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 + 1800 AS length, COUNT(*) AS posts
      FROM s GROUP BY ALL),
c AS (SELECT DISTINCT profile_id, sid, category FROM s WHERE category IS NOT NULL)
SELECT category, COUNT(*) AS sessions,
  quantile_disc(length, 0.5) AS length_p50, quantile_disc(length, 0.9) AS length_p90,
  quantile_disc(length, 0.99) AS length_p99, max(length) AS length_max,
  quantile_disc(posts, 0.5) AS posts_p50, quantile_disc(posts, 0.9) AS posts_p90,
  quantile_disc(posts, 0.99) AS posts_p99, max(posts) AS posts_max
FROM c JOIN w USING (profile_id, sid) GROUP BY category"""

STREAM_LATE_EVENT_REPORT_SQL = """
WITH s AS (SELECT "partition", "offset", "timestamp",
  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM pin_topic)
SELECT "partition", "offset", "timestamp", max_seen,
  CAST(floor((epoch_us(max_seen) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM s WHERE epoch_us(max_seen) - epoch_us("timestamp") > 600000000"""

MALFORMED_MESSAGE_QUARANTINE_SQL = """
WITH d AS (SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM pin_topic),
r AS (SELECT *, CASE
    WHEN value IS NULL THEN 'null'
    WHEN octet_length(value) = 0 THEN 'empty'
    WHEN txt IS NULL THEN 'encoding'
    WHEN starts_with(txt, chr(65279)) THEN 'bom'
    WHEN NOT json_valid(txt) THEN 'syntax'
    WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' END AS reason FROM d)
SELECT "partition", "offset", "timestamp", reason, value FROM r WHERE reason IS NOT NULL"""


def category_rolling_week(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Per category and UTC day with posts: the day's posts and the trailing week's.

    ``posts_week`` sums the posts of the day and the ``days - 1`` days before it
    (days without posts count as zero) and ``avg_week`` is that sum over ``days``.
    The window runs over one row per category and day, never over messages.
    """
    daily = category_counts_daily(spark, base).withColumn("_d", F.unix_date("day"))
    week = Window.partitionBy("category").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "day",
        "category",
        "posts",
        F.sum("posts").over(week).alias("posts_week"),
        (F.sum("posts").over(week) / F.lit(days)).alias("avg_week"),
    )


def follower_growth_leaders(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k profiles whose follower count grew most over the topic's span, ties kept."""
    growth = profile_follower_growth(spark, base)
    ranked = top_k_with_ties(growth, "change", k, item_cols=["profile_id"])
    return ranked.select("profile_id", "first_count", "last_count", "change", F.col("rank").cast("int"))


CATEGORY_ROLLING_WEEK_SQL = f"""WITH {_P},
d AS (SELECT CAST({utc_sql('"timestamp"')} AS DATE) AS day, category, COUNT(*) AS posts
      FROM posts WHERE readable AND category_is_text GROUP BY ALL)
SELECT a.day, a.category, a.posts, CAST(sum(b.posts) AS BIGINT) AS posts_week, sum(b.posts) / 7 AS avg_week
FROM d a JOIN d b ON a.category = b.category AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.category, a.posts"""

FOLLOWER_GROWTH_LEADERS_SQL = f"""WITH g AS ({PROFILE_FOLLOWER_GROWTH_SQL}),
r AS (SELECT *, CAST(rank() OVER (ORDER BY change DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 20"""
