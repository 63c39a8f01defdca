"""Physical plans: narrow cleaning, pruned scans, map-side partial aggregation."""

import re

from postflow.plans import archive_jobs, serving_history, topic_metrics
from postflow.plans.common import archive


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The plan as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_batch_cleaning_is_one_narrow_stage(spark, data_root):
    df = archive_jobs.clean_archive(archive(spark, f"{data_root}/sf0.001"))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_topic_scans_read_only_needed_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    heat = _formatted(topic_metrics.hourly_activity_heatmap(spark, base))
    assert "ReadSchema: struct<timestamp:timestamp>" in heat
    daily = _formatted(topic_metrics.category_counts_daily(spark, base))
    schema = re.search(r"ReadSchema: struct<([^\n]*)>", daily).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"timestamp", "value"}


def test_aggregations_combine_map_side(spark, data_root):
    base = f"{data_root}/sf0.001"
    for df in (
        topic_metrics.category_counts_daily(spark, base),
        topic_metrics.latest_post_per_profile(spark, base),
        serving_history.top_category_per_year(spark, base),
    ):
        plan = _formatted(df)
        assert "partial_" in plan, plan


def test_filters_reach_the_serving_scan(spark, data_root):
    df = serving_history.description_length_by_category(spark, f"{data_root}/sf0.001")
    plan = _formatted(df)
    assert "PushedFilters: [IsNotNull(category), IsNotNull(description)" in plan


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from postflow.plans import topic_streams

    base = f"{data_root}/sf0.01"
    jobs = (
        topic_metrics.category_counts_daily,
        topic_metrics.hourly_activity_heatmap,
        serving_history.top_categories_monthly,
        topic_streams.archive_topic_messages,
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(map(str, job(spark, base).drop("timestamp").collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
