"""Queries over the serving table, the stream job's append-only store of cleaned posts.

The stored rows keep what the legacy cleaning gave (placeholders, the old count
rule) and every replayed copy; each query states how it treats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import normalize_text, save_folder
from postflow.functions.time import utc_date, utc_month_start, utc_year
from postflow.operators.aggregates import category_share, top_categories
from postflow.plans.common import serving
from postflow.schema import PLACEHOLDERS, SERVING_COLUMNS
from postflow.session import run_dir, unique_name
from postflow.sinks import table_sink

# The standard ad-hoc query: every stored row and column.
SERVING_SELECT_ALL = "SELECT * FROM {table}"


def adhoc_serving_query(
    spark: SparkSession, base: str, sql: str = SERVING_SELECT_ALL, view: str = "pin_data"
) -> DataFrame:
    """Register the serving table under ``view`` and run ad-hoc SQL over it."""
    serving(spark, base).createOrReplaceTempView(view)
    return spark.sql(sql.format(table=view))


def top_category_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The category or categories with the most stored rows in each UTC year."""
    return top_categories(serving(spark, base), "category", "timestamp", "year", k=1)


def top_categories_monthly(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k categories with the most stored rows in each UTC month, ties kept."""
    ranked = top_categories(serving(spark, base), "category", "timestamp", "month", k=k)
    return ranked.select(
        F.col("month"), "category", "post_count", F.col("rank").cast("int")
    )


def category_share_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of the stored rows of a UTC year."""
    rows = serving(spark, base).filter(F.col("category").isNotNull())
    return category_share(rows.withColumn("year", utc_year("timestamp")), ["year"], "category")


def category_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change of stored rows per category."""
    counts = (
        serving(spark, base)
        .filter(F.col("category").isNotNull())
        .groupBy("category", utc_year("timestamp").alias("year"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    previous = counts.select(
        "category",
        (F.col("year") + 1).alias("year"),
        F.col("posts").alias("previous_posts"),
    )
    return counts.join(previous, ["category", "year"]).withColumn(
        "growth", (F.col("posts") - F.col("previous_posts")) / F.col("previous_posts")
    )


def description_length_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Length in code points of real descriptions per category."""
    rows = serving(spark, base).filter(
        F.col("category").isNotNull()
        & F.col("description").isNotNull()
        & (F.col("description") != F.lit(PLACEHOLDERS["description"]))
    )
    n = F.char_length("description")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(n).alias("avg_chars"),
        F.max(n).cast("int").alias("max_chars"),
    )


def duplicate_content_groups(spark: SparkSession, base: str) -> DataFrame:
    """Normalised title and description pairs stored under two or more unique_ids."""
    rows = serving(spark, base).filter(
        F.col("unique_id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("description").isNotNull()
    )
    return (
        rows.groupBy(
            normalize_text("title").alias("title_norm"),
            normalize_text("description").alias("description_norm"),
        )
        .agg(F.count_distinct("unique_id").alias("posts"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("posts") >= 2)
    )


def save_folder_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows per save folder (the part after ``/data/``)."""
    return (
        serving(spark, base)
        .groupBy(save_folder("save_location").alias("folder"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def serving_dedup_replays(spark: SparkSession, base: str) -> DataFrame:
    """The serving table with copies from replayed micro-batches collapsed to one."""
    return serving(spark, base).select(*SERVING_COLUMNS).distinct()


def video_share_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share of videos among stored rows with a media kind."""
    rows = serving(spark, base).filter(F.col("is_image_or_video").isNotNull())
    return (
        rows.groupBy(utc_month_start("timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("is_image_or_video") == "video", F.lit(1))).alias("videos"),
        )
        .withColumn("video_share", F.col("videos") / F.col("rows"))
    )


def serving_by_day(df: DataFrame) -> DataFrame:
    """Serving rows with their UTC day, the partition column of the long-term copy."""
    return df.select(*SERVING_COLUMNS).withColumn("day", utc_date("timestamp"))


def copy_to_partitioned_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Append serving rows to a Parquet catalog table partitioned by UTC day.

    Rows are rebalanced by day first: adaptive execution sizes the write tasks, so
    each day gets few, well-filled files, and a day with an outsized share of the
    rows is split over several tasks instead of one. Earlier rows of the table
    stay; returns the table as stored.
    """
    rows = serving_by_day(df).hint("rebalance", "day")
    table_sink(rows, path=path, table=table, partition_by="day")
    return df.sparkSession.read.table(table)


def serving_to_partitioned_table(spark: SparkSession, base: str) -> DataFrame:
    """Copy the serving table into a new day-partitioned catalog table, read back."""
    name = unique_name("serving_by_day")
    return copy_to_partitioned_table(serving(spark, base), name, run_dir(spark, name))


__all__ = [
    "adhoc_serving_query",
    "top_category_per_year",
    "top_categories_monthly",
    "category_share_by_year",
    "category_yoy_growth",
    "description_length_by_category",
    "duplicate_content_groups",
    "save_folder_counts",
    "serving_dedup_replays",
    "video_share_monthly",
    "serving_by_day",
    "copy_to_partitioned_table",
    "serving_to_partitioned_table",
]


# DuckDB SQL stating what the queries over the stored serving table return

ADHOC_SERVING_QUERY_SQL = "SELECT * FROM pin_data"

TOP_CATEGORY_PER_YEAR_SQL = """
WITH c AS (SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year, category, COUNT(*) AS post_count
           FROM pin_data WHERE category IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE post_count = (SELECT max(post_count) FROM c d WHERE d.year = c.year)"""

TOP_CATEGORIES_MONTHLY_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, category,
                  COUNT(*) AS post_count
           FROM pin_data WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY post_count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""

CATEGORY_SHARE_BY_YEAR_SQL = """
WITH c AS (SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year, category, COUNT(*) AS posts
           FROM pin_data WHERE category IS NOT NULL GROUP BY ALL)
SELECT year, category, posts, posts / sum(posts) OVER (PARTITION BY year) AS share FROM c"""

CATEGORY_YOY_GROWTH_SQL = """
WITH c AS (SELECT category, CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year, COUNT(*) AS posts
           FROM pin_data WHERE category IS NOT NULL GROUP BY ALL)
SELECT a.category, a.year, a.posts, b.posts AS previous_posts, (a.posts - b.posts) / b.posts AS growth
FROM c a JOIN c b ON a.category = b.category AND a.year = b.year + 1"""

DESCRIPTION_LENGTH_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS rows, avg(length(description)) AS avg_chars,
       CAST(max(length(description)) AS INTEGER) AS max_chars
FROM pin_data WHERE category IS NOT NULL AND description IS NOT NULL
  AND description <> 'No description available Story format' GROUP BY ALL"""

DUPLICATE_CONTENT_GROUPS_SQL = """
WITH n AS (SELECT unique_id,
  regexp_replace(regexp_replace(lower(title), '\\s+', ' ', 'g'), '^ | $', '', 'g') AS title_norm,
  regexp_replace(regexp_replace(lower(description), '\\s+', ' ', 'g'), '^ | $', '', 'g') AS description_norm
  FROM pin_data WHERE unique_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL)
SELECT title_norm, description_norm, COUNT(DISTINCT unique_id) AS posts, COUNT(*) AS rows
FROM n GROUP BY ALL HAVING COUNT(DISTINCT unique_id) >= 2"""

SAVE_FOLDER_COUNTS_SQL = """
SELECT CASE WHEN starts_with(save_location, '/data/') THEN split_part(substr(save_location, 7), '/', 1) END AS folder,
       COUNT(*) AS rows
FROM pin_data GROUP BY ALL"""

SERVING_DEDUP_REPLAYS_SQL = "SELECT DISTINCT * FROM pin_data"

VIDEO_SHARE_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE is_image_or_video = 'video') AS videos,
       COUNT(*) FILTER (WHERE is_image_or_video = 'video') / COUNT(*) AS video_share
FROM pin_data WHERE is_image_or_video IS NOT NULL GROUP BY ALL"""

SERVING_TO_PARTITIONED_TABLE_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM pin_data"""
