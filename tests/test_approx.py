"""Approximate figures stay within their error budgets of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventmart import jobs
from eventmart.operators import approx


def _by(rows, key):
    return {r[key]: r["users"] for r in rows}


def test_daily_active_users_within_5_percent(spark, sf001):
    exact = _by(jobs.daily_active_users(spark, sf001).collect(), "date")
    estimate = _by(jobs.approx_daily_active_users(spark, sf001).collect(), "date")
    assert set(exact) == set(estimate)
    for day, users in exact.items():
        assert abs(estimate[day] - users) <= 0.05 * users


def test_distinct_users_by_region_within_5_percent(spark, sf001):
    exact = _by(jobs.events_by_event_region(spark, sf001).collect(), "region")
    estimate = _by(jobs.approx_distinct_users_by_region(spark, sf001).collect(), "region")
    assert set(exact) == set(estimate)
    for region, users in exact.items():
        assert abs(estimate[region] - users) <= 0.05 * users


def test_active_users_within_2_percent(spark, sf001):
    fact = jobs._fact(spark, sf001)
    exact = fact.agg(F.count_distinct("user_id")).first()[0]
    estimate = jobs.approx_active_users(spark, sf001).first()["users"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_percentiles_are_observed_counts_within_rank_error(spark, sf001):
    fact = jobs._fact(spark, sf001)
    counts = sorted(
        r["n"] for r in fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n")).collect()
    )
    row = jobs.approx_events_per_user_percentiles(spark, sf001).first()
    total = len(counts)
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert value in counts
        assert sum(1 for n in counts if n < value) <= (q + 0.01) * total
        assert sum(1 for n in counts if n <= value) >= (q - 0.01) * total


def test_empty_input_gives_zero_and_nulls(spark):
    empty = spark.createDataFrame([], "event_id string, user_id string, event_time timestamp_ntz")
    assert approx.approx_active_users(empty).first()["users"] == 0
    row = approx.approx_events_per_user_percentiles(empty).first()
    assert (row["p50"], row["p90"], row["p99"]) == (None, None, None)


def test_region_with_only_null_users_estimates_zero(spark):
    staged = spark.createDataFrame(
        [(None, ("iOS", "XX")), ("u1", ("iOS", "US"))],
        "user_id string, metadata struct<device:string,region:string>",
    )
    got = {r["region"]: r["users"] for r in approx.approx_distinct_users_by_region(staged).collect()}
    assert got == {"XX": 0, "US": 1}


def test_empty_string_is_a_user(spark):
    fact = spark.createDataFrame(
        [("e1", "", None), ("e2", "a", None), ("e3", None, None)],
        "event_id string, user_id string, event_time timestamp_ntz",
    )
    assert approx.approx_active_users(fact).first()["users"] == 2


def test_monthly_users_from_daily_sketches_within_5_percent(spark, sf001):
    fact = jobs._fact(spark, sf001)
    exact = {
        r["month"]: r["users"]
        for r in fact.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.trunc(F.col("event_time").cast("date"), "month").alias("month"))
        .agg(F.count_distinct("user_id").alias("users"))
        .collect()
    }
    estimate = {r["month"]: r["users"] for r in jobs.approx_monthly_active_users(spark, sf001).collect()}
    assert set(exact) == set(estimate)
    for month, users in exact.items():
        assert abs(estimate[month] - users) <= 0.05 * users


def test_weekly_users_by_region_within_5_percent(spark, sf001):
    staged = jobs._staged(spark, sf001).where(F.col("timestamp").isNotNull())
    week = F.date_trunc("week", F.col("timestamp")).cast("date")
    exact = {
        (r["week"], r["region"]): r["users"]
        for r in staged.groupBy(week.alias("week"), F.col("metadata.region").alias("region"))
        .agg(F.count_distinct("user_id").alias("users"))
        .collect()
    }
    estimate = {(r["week"], r["region"]): r["users"] for r in jobs.approx_weekly_users_by_region(spark, sf001).collect()}
    assert set(exact) == set(estimate)
    for key, users in exact.items():
        assert abs(estimate[key] - users) <= 0.05 * users, key
