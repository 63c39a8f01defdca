"""Jobs over the posting API's request log: validation, publishing, traffic and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.time import utc_date
from postflow.operators.records import validate_records
from postflow.plans.common import TOPIC_POSTS_SQL, requests, topic_posts
from postflow.schema import POST_FIELDS
from postflow.session import run_dir
from postflow.sinks import publish_events, table_sink

VALIDATED_COLUMNS = ("request_id", "status", "errors", *POST_FIELDS)


def validated_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request with its validation status, error codes and accepted fields."""
    return validate_records(requests(spark, base)).select(*VALIDATED_COLUMNS, "received_at")


def validate_and_publish(
    validated: DataFrame,
    work: str,
    topic_format: str = "parquet",
    topic_path: str | None = None,
    quarantine_path: str | None = None,
    **topic_options,
) -> DataFrame:
    """Store the validation result once, publish accepted records as keyless JSON
    messages and write rejected requests with their errors to a quarantine folder.

    The result is written before either output so that validation runs once and a
    lost executor never re-validates a half-published batch. A failed publish
    raises and fails the job. Returns the stored validation result.
    """
    stored_path = f"{work}/validated"
    table_sink(validated, path=stored_path, mode="overwrite")
    stored = validated.sparkSession.read.parquet(stored_path)
    accepted = stored.filter(F.col("status") == "accepted")
    rejected = stored.filter(F.col("status") == "rejected")
    publish_events(
        accepted, format=topic_format, path=topic_path or f"{work}/topic", **topic_options
    )
    table_sink(
        rejected.select("request_id", "received_at", "errors"),
        path=quarantine_path or f"{work}/rejected",
    )
    return stored


def api_validate_and_publish(spark: SparkSession, base: str) -> DataFrame:
    """Validate each request, publish the accepted ones, quarantine the rest."""
    work = run_dir(spark, "api_publish")
    stored = validate_and_publish(validated_requests(spark, base), work)
    return stored.select(*VALIDATED_COLUMNS)


def rejected_request_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests per UTC day and validation error code."""
    return (
        validated_requests(spark, base)
        .select(utc_date("received_at").alias("day"), F.explode("errors").alias("error"))
        .groupBy("day", "error")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def request_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Accepted posts by unique_id, and whether the topic has them: the API replies
    without waiting for its message to be sent."""
    accepted = (
        validated_requests(spark, base).filter("status = 'accepted'").groupBy("unique_id")
        .agg(F.count("*").alias("requests"), F.min("received_at").alias("first_received"))
    )
    sent = (
        topic_posts(spark, base, ("unique_id",)).filter("unique_id IS NOT NULL").groupBy("unique_id")
        .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_sent"))
    )
    both = accepted.join(sent, "unique_id", "left").withColumn("messages", F.coalesce("messages", F.lit(0).cast("long")))
    return both.withColumn("delivered", F.col("messages") > 0)


def api_traffic_by_agent_daily(spark: SparkSession, base: str) -> DataFrame:
    """Requests, distinct callers and empty bodies per UTC day and client kind."""
    empty = F.col("body").isNull() | (F.col("body") == "")
    return (
        requests(spark, base)
        .groupBy(utc_date("received_at").alias("day"), "user_agent")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("client_ip").alias("callers"),
            F.count(F.when(empty, F.lit(1))).alias("empty_bodies"),
        )
    )


def duplicate_request_report(spark: SparkSession, base: str) -> DataFrame:
    """Request bodies sent more than once: first id, how often and when."""
    return (
        requests(spark, base)
        .filter(F.col("body").isNotNull() & (F.col("body") != ""))
        .groupBy(F.sha2("body", 256).alias("digest"))
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count(F.lit(1)).alias("requests"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .filter(F.col("requests") >= 2)
        .select("first_request_id", "requests", "first_at", "last_at")
    )


# DuckDB SQL stating what the queries over the stored request log return

_TEXT = ("category", "unique_id", "title", "description", "follower_count", "tag_list",
         "is_image_or_video", "image_src", "save_location")


def _field_check_sql(name: str) -> str:
    kind = f"json_type(body, '$.{name}')"
    missing = f"({kind} IS NULL OR {kind} = 'NULL')"
    if name in ("index", "downloaded"):
        good = (
            f"(({kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(body, '$.{name}') AS INTEGER) IS NOT NULL) "
            f"OR ({kind} = 'VARCHAR' AND regexp_matches(json_extract_string(body, '$.{name}'), '^-?[0-9]+$') "
            f"AND TRY_CAST(json_extract_string(body, '$.{name}') AS INTEGER) IS NOT NULL))"
        )
    else:
        good = f"({kind} = 'VARCHAR')"
    return f"CASE WHEN {missing} THEN 'missing:{name}' WHEN NOT {good} THEN 'type:{name}' END"


def _value_sql(name: str) -> str:
    if name in ("index", "downloaded"):
        return (
            f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' "
            f"THEN TRY_CAST(json_extract_string(body, '$.{name}') AS INTEGER) "
            f"ELSE TRY_CAST(json_extract(body, '$.{name}') AS INTEGER) END"
        )
    return f"json_extract_string(body, '$.{name}')"


_CHECKS = ", ".join(_field_check_sql(n) for n in POST_FIELDS)
_VALUES = ",\n  ".join(f"CASE WHEN len(errors) = 0 THEN {_value_sql(n)} END AS \"{n}\"" for n in POST_FIELDS)

VALIDATED_REQUESTS_SQL = f"""
WITH o AS (SELECT request_id, received_at, body,
  coalesce(json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) AS is_object
  FROM post_requests),
e AS (SELECT *, CASE WHEN NOT is_object THEN ['malformed']
  ELSE list_filter([{_CHECKS}], lambda x: x IS NOT NULL) END AS errors FROM o)
SELECT request_id, CASE WHEN len(errors) = 0 THEN 'accepted' ELSE 'rejected' END AS status, errors,
  {_VALUES}
FROM e"""

API_VALIDATE_AND_PUBLISH_SQL = VALIDATED_REQUESTS_SQL

REJECTED_REQUEST_REPORT_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL.replace('SELECT request_id, CASE', 'SELECT request_id, received_at, CASE', 1)})
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, error, COUNT(*) AS requests
FROM (SELECT received_at, unnest(errors) AS error FROM v) GROUP BY ALL"""

REQUEST_DELIVERY_AUDIT_SQL = f"""
WITH {TOPIC_POSTS_SQL},
v AS ({VALIDATED_REQUESTS_SQL.replace('SELECT request_id, CASE', 'SELECT request_id, received_at, CASE', 1)}),
a AS (SELECT unique_id, count(*) AS requests, min(received_at) AS first_received FROM v WHERE status = 'accepted' GROUP BY ALL),
m AS (SELECT unique_id, count(*) AS messages, min("timestamp") AS first_sent FROM posts WHERE readable GROUP BY ALL)
SELECT unique_id, requests, first_received, coalesce(messages, 0) AS messages, first_sent, messages IS NOT NULL AS delivered
FROM a LEFT JOIN m USING (unique_id)"""

API_TRAFFIC_BY_AGENT_DAILY_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, user_agent, COUNT(*) AS requests,
       COUNT(DISTINCT client_ip) AS callers, COUNT(*) FILTER (WHERE body IS NULL OR body = '') AS empty_bodies
FROM post_requests GROUP BY ALL"""

DUPLICATE_REQUEST_REPORT_SQL = """
SELECT min(request_id) AS first_request_id, COUNT(*) AS requests, min(received_at) AS first_at,
       max(received_at) AS last_at
FROM post_requests WHERE body IS NOT NULL AND body <> '' GROUP BY body HAVING COUNT(*) >= 2"""
