"""Plan checks: no Python in query plans, pruned scans, and skew splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventmart import jobs
from eventmart.operators import ingest, model, reports
from tests.test_reports import RAW_DDL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

LAZY_JOBS = [
    "null_id_check",
    "batch_quality_report",
    "duplicate_event_ids",
    "late_events",
    "dim_users",
    "dim_user_platforms",
    "events_with_users",
    "users_by_segment",
    "events_by_type",
    "activity_by_region",
    "daily_events",
    "events_by_platform",
    "user_activity",
    "top_users",
    "kpi_summary",
    "daily_events_by_type",
    "events_by_event_region",
    "events_by_device",
    "top_users_by_events",
    "events_by_continent",
    "daily_active_users",
    "user_region_spread",
    "user_activity_span",
    "approx_daily_active_users",
    "approx_distinct_users_by_region",
    "approx_events_per_user_percentiles",
    "approx_active_users",
    "approx_monthly_active_users",
    "approx_weekly_users_by_region",
]


def _plan(df, capfd, mode: str = "formatted") -> str:
    capfd.readouterr()
    df.explain(mode)
    return capfd.readouterr().out


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf001, capfd, name):
    plan = _plan(getattr(jobs, name)(spark, sf001), capfd)
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001, capfd):
    plan = _plan(jobs.activity_by_region(spark, sf001), capfd)
    assert "ReadSchema: struct<event_id:string,user_id:string,timestamp:string,metadata:struct<region:string>>" in plan
    assert "PushedFilters: [IsNotNull(event_id)" in plan


def test_hot_user_partition_is_split_across_tasks(spark, capfd):
    """One user with most events: adaptive execution splits its join partition."""
    # Made-up events: one user with most of them, spread over seven regions.
    hot = [(f"e{i}", "hot", "like", "c", "2026-01-01T00:00:00", ("iOS", f"R{i % 7}"), "b") for i in range(20000)]
    cold = [(f"x{i}", f"u{i}", "like", "c", "2026-01-01T00:00:00", ("iOS", "US"), "b") for i in range(200)]
    raw = spark.createDataFrame(hot + cold, RAW_DDL).repartition(8)
    staged = ingest.stage(raw)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = reports.events_with_users(model.fact_events(staged), model.dim_users(staged))
        assert len(joined.collect()) == 20000 * 7 + 200
        plan = _plan(joined, capfd, "simple")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan
    counted = joined.groupBy("region").agg(F.count("event_id").alias("n"))
    assert counted.where(F.col("region") == "R0").first()["n"] == 20000
