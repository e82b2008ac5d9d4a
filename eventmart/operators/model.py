"""The star schema: event facts and user dimensions.

``dim_users`` holds one row per distinct (user, event region) pair, because a
user's region is recorded on each event, not on the account.  Reports that
join facts to it on ``user_id`` therefore count an event once for every region
its user was ever seen in; that fan-out is part of what the reports define.
``dim_user_platforms`` adds the client device as ``platform`` in a table of
its own, so that ``dim_users`` keeps its grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.labels import user_segment
from eventmart.functions.time import date_key
from eventmart.operators.ingest import STAGED_EVENTS_SQL


def fact_events(staged: DataFrame, *carry: str) -> DataFrame:
    """One fact row per staged event, copies kept.

    Columns named in ``carry`` (such as ``batch``) are kept after the fact
    columns, for loaders that need to know where a row came from.
    """
    return staged.select(
        "event_id",
        "user_id",
        "event_type",
        "content_id",
        F.col("timestamp").alias("event_time"),
        date_key(F.col("timestamp")).alias("date_key"),
        *carry,
    )


def dim_users(staged: DataFrame, home_region: str = "US") -> DataFrame:
    """Distinct (user, event region) pairs with a home/abroad segment."""
    return (
        staged.select("user_id", F.col("metadata.region").alias("region"))
        .distinct()
        .withColumn("user_segment", user_segment(F.col("region"), home_region))
    )


def dim_user_platforms(staged: DataFrame, platform_field: str = "device") -> DataFrame:
    """Distinct (user, event region, platform) triples; platform is the client device."""
    return staged.select(
        "user_id",
        F.col("metadata.region").alias("region"),
        F.col(f"metadata.{platform_field}").alias("platform"),
    ).distinct()


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

FACT_EVENTS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """
SELECT event_id, user_id, event_type, content_id, timestamp AS event_time,
       strftime(timestamp, '%Y%m%d') AS date_key
FROM staged"""
)

DIM_USERS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """
SELECT user_id, region, CASE WHEN region = 'US' THEN 'Domestic' ELSE 'International' END AS user_segment
FROM (SELECT DISTINCT user_id, metadata.region AS region FROM staged)"""
)

DIM_USER_PLATFORMS_SQL = (
    "WITH " + STAGED_EVENTS_SQL + "\nSELECT DISTINCT user_id, metadata.region AS region, metadata.device AS platform FROM staged"
)
