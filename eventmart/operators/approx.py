"""Approximate distinct counts and quantiles for very large event volumes.

Distinct users are counted with HyperLogLog sketches (``hll_sketch_agg``):
per-group state is a few kilobytes whatever the group's size, partial
sketches are merged after the shuffle, and sketches can be stored and merged
again later (for example daily sketches into a monthly figure).  Quantiles
use Spark's ``percentile_approx`` summary, which returns observed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.time import calendar_date

# log2 of the number of sketch buckets; relative standard error is about
# 1.04 / sqrt(2 ** lg_k): 0.8% at 14, 0.4% at 16.  Each error budget below
# is several standard errors wide.
DAILY_USERS_LG_K = 14
REGION_USERS_LG_K = 14
ACTIVE_USERS_LG_K = 16
# Rank accuracy of the quantile summary: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int) -> Column:
    """Estimated number of distinct non-null values of ``column``; 0 for none.

    The sketch ignores empty strings, but an empty id is a value like any
    other, so every value is prefixed with one character before hashing (a
    one-to-one change that keeps distinct values distinct).
    """
    keyed = F.concat(F.lit("#"), F.col(column))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_k)), F.lit(0)).cast("bigint")


def approx_daily_active_users(fact: DataFrame, lg_k: int = DAILY_USERS_LG_K) -> DataFrame:
    """Estimated distinct users per calendar day."""
    return (
        fact.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(calendar_date(F.col("event_time")).alias("date"))
        .agg(distinct_estimate("user_id", lg_k).alias("users"))
        .orderBy("date")
    )


def approx_distinct_users_by_region(staged: DataFrame, lg_k: int = REGION_USERS_LG_K) -> DataFrame:
    """Estimated distinct users per region recorded on the event."""
    return staged.groupBy(F.col("metadata.region").alias("region")).agg(
        distinct_estimate("user_id", lg_k).alias("users")
    )


def approx_events_per_user_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user."""
    per_user = fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_active_users(fact: DataFrame, lg_k: int = ACTIVE_USERS_LG_K) -> DataFrame:
    """Estimated number of distinct users with any event."""
    return fact.agg(distinct_estimate("user_id", lg_k).alias("users"))


def daily_user_sketches(fact: DataFrame, lg_k: int = DAILY_USERS_LG_K) -> DataFrame:
    """One HyperLogLog sketch of users per calendar day, for storing and merging later."""
    keyed = F.concat(F.lit("#"), F.col("user_id"))
    return (
        fact.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(calendar_date(F.col("event_time")).alias("date"))
        .agg(F.hll_sketch_agg(keyed, lg_k).alias("users_sketch"))
    )


def approx_monthly_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimated distinct users per calendar month, merged from daily sketches.

    Merging sketches gives the distinct count of the union, so a month is
    never the (wrong) sum of its days, and no event is read again.
    """
    return (
        daily_sketches.groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("bigint").alias("users"))
        .orderBy("month")
    )


def daily_region_user_sketches(staged: DataFrame, lg_k: int = REGION_USERS_LG_K) -> DataFrame:
    """One sketch of users per (calendar day, event region), for storing and merging later."""
    keyed = F.concat(F.lit("#"), F.col("user_id"))
    return (
        staged.where(F.col("timestamp").isNotNull())
        .groupBy(calendar_date(F.col("timestamp")).alias("date"), F.col("metadata.region").alias("region"))
        .agg(F.hll_sketch_agg(keyed, lg_k).alias("users_sketch"))
    )


def approx_weekly_users_by_region(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users per (week starting Monday, event region), merged from daily sketches."""
    return (
        sketches.groupBy(F.date_trunc("week", F.col("date")).cast("date").alias("week"), "region")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")), F.lit(0)).cast("bigint").alias("users"))
        .orderBy("week", F.asc_nulls_last("region"))
    )
