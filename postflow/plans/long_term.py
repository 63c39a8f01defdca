"""The way from the topic to the long-term table: archive, clean what was archived, query.

Two streams run side by side, each with its own checkpoint. The first stores every message as
it came. The second reads the archive, never the topic, and appends the cleaned records to a
catalog table. Both take only what is new, so running them again over the same topic changes
nothing, and a stopped run goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.records import clean_batch, read_posts
from postflow.plans.archive_jobs import _NULL_IF
from postflow.plans.common import TOPIC_POSTS_SQL, scaled_count_sql
from postflow.plans.topic_streams import ARCHIVED_MESSAGE, archive_topic
from postflow.schema import BATCH_CLEAN_COLUMNS, POST_FIELDS
from postflow.session import home_dir, path_exists
from postflow.sources.tables import topic_stream
from postflow.streaming.jobs import run_into_table
from postflow.streaming.sinks import MICROS_FORMAT

LONG_TERM_COLUMNS = ("partition", "offset", "timestamp", *BATCH_CLEAN_COLUMNS)


def long_term_rows(archived: DataFrame) -> DataFrame:
    """Archived messages cleaned by the batch rules; an unreadable one keeps its place in the
    topic and has no record."""
    return clean_batch(read_posts(archived, fields=POST_FIELDS, profile=False)).select(*LONG_TERM_COLUMNS)


def append_archived(spark: SparkSession, archive: str, table: str, path: str, checkpoint: str) -> None:
    """Clean what the archive gained since the last run into the catalog table ``table`` at ``path``."""
    if path_exists(spark, archive):
        stored = (
            spark.readStream.schema(ARCHIVED_MESSAGE).option("timestampFormat", MICROS_FORMAT)
            .option("maxFileAge", "36500d").option("maxFilesPerTrigger", 1000).json(archive)
        )
        run_into_table(long_term_rows(stored), path, checkpoint)
    schema = long_term_rows(spark.createDataFrame([], ARCHIVED_MESSAGE)).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def longterm_table_query(
    spark: SparkSession, base: str, table: str | None = None, sql: str = "SELECT * FROM {table}", work: str | None = None,
) -> DataFrame:
    """Bring the long-term table up to date with the topic and run ad-hoc SQL over it.

    Every run over the same topic shares one folder and one table, named ``table`` or after the
    topic's place. ``{table}`` in ``sql`` stands for that name.
    """
    home = work or home_dir(spark, "long_term", base.rstrip("/"))
    table = table or f"long_term_posts_{home.rsplit('/', 1)[-1]}"
    archive = f"{home}/archive"
    archive_topic(topic_stream(spark, base), archive, f"{home}/archive_checkpoint")
    append_archived(spark, archive, table, f"{home}/table", f"{home}/table_checkpoint")
    return spark.sql(sql.replace("{table}", table))


LONGTERM_TABLE_QUERY_SQL = f"""WITH {TOPIC_POSTS_SQL}
SELECT "partition", "offset", "timestamp", category, unique_id,
  CASE WHEN title = '{_NULL_IF['title']}' THEN NULL ELSE title END AS title,
  CASE WHEN description = '{_NULL_IF['description']}' THEN NULL ELSE description END AS description,
  {scaled_count_sql("CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END")} AS follower_count,
  string_split(tag_list, ',') AS tag_list, is_image_or_video,
  CASE WHEN image_src = '{_NULL_IF['image_src']}' THEN NULL ELSE image_src END AS image_src,
  replace(save_location, 'Local save in ', '') AS save_location
FROM posts"""
