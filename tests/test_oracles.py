"""Each query against the DuckDB SQL that states what it returns, on two table sets."""

import datetime
import decimal

import duckdb
import pytest

from postflow.plans import (
    api_requests,
    archive_jobs,
    erasure,
    long_term,
    post_master,
    profile_history,
    profile_trends,
    serving_history,
    topic_metrics,
    topic_streams,
)

CHECKED = [
    (topic_metrics, "category_counts_daily"),
    (topic_metrics, "media_mix_by_category"),
    (topic_metrics, "category_variants_report"),
    (topic_metrics, "follower_tier_distribution"),
    (topic_metrics, "follower_count_rule_diff"),
    (topic_metrics, "hourly_activity_heatmap"),
    (topic_metrics, "image_host_counts"),
    (topic_metrics, "keyword_search_titles"),
    (topic_metrics, "placeholder_rates_daily"),
    (topic_metrics, "topic_partition_summary"),
    (topic_metrics, "duplicate_post_report"),
    (topic_metrics, "latest_post_per_profile"),
    (topic_metrics, "profile_post_counts_daily"),
    (topic_metrics, "new_profiles_per_day"),
    (topic_metrics, "profile_category_affinity"),
    (topic_metrics, "profile_follower_growth"),
    (topic_metrics, "top_profiles_by_followers"),
    (topic_metrics, "top_tags_overall"),
    (topic_metrics, "top_tags_per_category"),
    (topic_metrics, "tag_cooccurrence_pairs"),
    (topic_metrics, "profile_sessions"),
    (topic_metrics, "session_length_distribution"),
    (topic_metrics, "stream_late_event_report"),
    (topic_metrics, "malformed_message_quarantine"),
    (topic_metrics, "category_rolling_week"),
    (topic_metrics, "follower_growth_leaders"),
    (serving_history, "adhoc_serving_query"),
    (serving_history, "top_category_per_year"),
    (serving_history, "top_categories_monthly"),
    (serving_history, "category_share_by_year"),
    (serving_history, "category_yoy_growth"),
    (serving_history, "description_length_by_category"),
    (serving_history, "duplicate_content_groups"),
    (serving_history, "save_folder_counts"),
    (serving_history, "serving_dedup_replays"),
    (serving_history, "video_share_monthly"),
    (serving_history, "serving_to_partitioned_table"),
    (api_requests, "api_validate_and_publish"),
    (api_requests, "rejected_request_report"),
    (api_requests, "request_delivery_audit"),
    (profile_history, "profile_retention_monthly"),
    (profile_history, "profile_follower_history"),
    (profile_history, "stream_enrich_profile_history"),
    (long_term, "longterm_table_query"),
    (post_master, "post_master_table"),
    (erasure, "profile_erasure"),
    (profile_trends, "category_migration_monthly"),
    (profile_trends, "stream_follower_milestones"),
    (topic_streams, "profile_popularity_windowed"),
    (topic_streams, "trending_tags_velocity"),
    (api_requests, "api_traffic_by_agent_daily"),
    (api_requests, "duplicate_request_report"),
    (archive_jobs, "archive_size_by_month"),
    (archive_jobs, "batch_clean_archive"),
    (archive_jobs, "batch_preview"),
    (archive_jobs, "archive_compaction"),
    (archive_jobs, "archive_schema_inference"),
    (archive_jobs, "archive_serving_reconcile"),
    (archive_jobs, "archive_backfill_serving"),
    (topic_streams, "archive_topic_messages"),
    (topic_streams, "stream_clean_to_serving"),
    (topic_streams, "stream_clean_unified"),
    (topic_streams, "serving_upsert_latest"),
    (topic_streams, "stream_dedup_unique_id"),
    (topic_streams, "profile_popularity_live"),
    (topic_streams, "profile_popularity_hourly"),
    (topic_streams, "stream_category_counts_hourly"),
    (topic_streams, "stream_trending_tags_sliding"),
    (topic_streams, "stream_category_share_hourly"),
]

TABLES = ("pin_topic", "pin_data", "pin_archive", "post_requests")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    yield base, con
    con.close()


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_query_matches_its_sql(spark, tables, module, name):
    base, con = tables
    df = getattr(module, name)(spark, base)
    result = con.execute(getattr(module, name.upper() + "_SQL"))
    assert df.columns == [d[0] for d in result.description]
    assert _sorted(df.collect()) == _sorted(result.fetchall())
