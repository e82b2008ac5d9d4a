"""Event-level breakdowns that count each event once, without the user join.

These complement the dashboard reports: they attribute an event to the region
and device recorded on the event itself, so their totals equal the number of
staged events, and they explain how much the user join inflates activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.time import calendar_date
from eventmart.operators.ingest import STAGED_EVENTS_SQL
from eventmart.operators import ingest
from eventmart.operators.joins import broadcast_if_small
from eventmart.operators.reports import TOP_K


def daily_events_by_type(fact: DataFrame) -> DataFrame:
    """Fact rows per (calendar day, event type)."""
    return (
        fact.groupBy(calendar_date(F.col("event_time")).alias("date"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.asc_nulls_last("date"), F.desc("events"), F.asc_nulls_last("event_type"))
    )


def events_by_event_region(staged: DataFrame) -> DataFrame:
    """Staged events and distinct users per region recorded on the event."""
    return (
        staged.groupBy(F.col("metadata.region").alias("region"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        .orderBy(F.desc("events"), F.asc_nulls_last("region"))
    )


def events_by_device(staged: DataFrame) -> DataFrame:
    """Staged events per client device recorded on the event."""
    return (
        staged.groupBy(F.col("metadata.device").alias("device"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("device"))
    )


def top_users_by_events(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` users with the most fact rows, each user once."""
    return (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc("user_id"))
        .limit(k)
    )


def events_by_continent(staged: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Staged events and distinct users per continent of the event's region.

    The region lookup is small and its size is checked before it is shipped
    to every task; unmatched and null regions form the null continent.
    """
    codes = broadcast_if_small(country_codes.select(F.col("code").alias("_code"), "continent"))
    return (
        staged.select("user_id", F.col("metadata.region").alias("_region"))
        .join(codes, F.col("_region") == F.col("_code"), "left")
        .groupBy("continent")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        .orderBy(F.desc("events"), F.asc_nulls_last("continent"))
    )


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct users per calendar day."""
    return (
        fact.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(calendar_date(F.col("event_time")).alias("date"))
        .agg(F.count_distinct("user_id").alias("users"))
        .orderBy("date")
    )


def user_region_spread(staged: DataFrame) -> DataFrame:
    """Per user: events, distinct event regions (null is one), and their product.

    The product is the user's contribution to total regional activity, so the
    column explains the fan-out of the user join.
    """
    region = F.col("metadata.region")
    regions = F.count_distinct(region) + F.max(F.when(region.isNull(), 1).otherwise(0))
    return (
        staged.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), regions.cast("bigint").alias("regions"))
        .withColumn("inflated_activity", F.col("events") * F.col("regions"))
    )


def users_by_segment(users: DataFrame) -> DataFrame:
    """Distinct non-null users per user segment of the user dimension."""
    return users.groupBy("user_segment").agg(F.count_distinct("user_id").alias("users"))


def user_activity_span(fact: DataFrame) -> DataFrame:
    """Per user: events, first and last event time, and distinct active days.

    Null times count as events but not towards the span or active days.
    """
    return (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count_distinct(calendar_date(F.col("event_time"))).alias("active_days"),
        )
    )


def late_events_by_batch(staged: DataFrame, batches: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Per listed batch: timed events, and how many are late or in the future.

    Late and future follow ``ingest.late_events``.  A batch whose producer
    clock drifts or that carries backfilled events stands out here.  One
    grouped pass over the timed events, with the listing broadcast after a
    size check; listed batches without timed events get zeros.
    """
    listing = ingest.batch_listing(batches).select("batch", "landed_at")
    event_time = F.col("timestamp")
    landed_at = F.col("landed_at")
    counted = (
        staged.where(event_time.isNotNull())
        .select("batch", "timestamp")
        .join(broadcast_if_small(listing), "batch")
        .groupBy("batch")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(event_time < landed_at - F.expr(f"INTERVAL {int(max_age_days)} DAYS")).alias("late"),
            F.count_if(event_time > landed_at).alias("future"),
        )
    )
    return listing.join(counted, "batch", "left").select(
        "batch",
        "landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "late", "future")],
    )


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

_WITH_FACT = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
fact AS (SELECT event_id, user_id, event_type, content_id, timestamp AS event_time FROM staged)
"""
)

DAILY_EVENTS_BY_TYPE_SQL = _WITH_FACT + (
    "SELECT CAST(event_time AS DATE) AS date, event_type, count(*) AS events FROM fact GROUP BY 1, 2"
    " ORDER BY 1 ASC NULLS LAST, 3 DESC, 2 ASC NULLS LAST"
)

EVENTS_BY_EVENT_REGION_SQL = _WITH_FACT + (
    "SELECT metadata.region AS region, count(*) AS events, count(DISTINCT user_id) AS users"
    " FROM staged GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"
)

EVENTS_BY_DEVICE_SQL = _WITH_FACT + (
    "SELECT metadata.device AS device, count(*) AS events FROM staged GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"
)

TOP_USERS_BY_EVENTS_SQL = _WITH_FACT + (
    "SELECT user_id, count(*) AS events FROM fact WHERE user_id IS NOT NULL GROUP BY 1"
    " ORDER BY 2 DESC, 1 ASC LIMIT 20"
)

EVENTS_BY_CONTINENT_SQL = _WITH_FACT + (
    "SELECT c.continent, count(*) AS events, count(DISTINCT s.user_id) AS users"
    " FROM staged s LEFT JOIN country_codes c ON s.metadata.region = c.code"
    " GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"
)

DAILY_ACTIVE_USERS_SQL = _WITH_FACT + (
    "SELECT CAST(event_time AS DATE) AS date, count(DISTINCT user_id) AS users FROM fact"
    " WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1 ORDER BY 1"
)

USER_REGION_SPREAD_SQL = _WITH_FACT + """
SELECT user_id, events, regions, events * regions AS inflated_activity FROM (
  SELECT user_id, count(*) AS events,
         count(DISTINCT metadata.region) + max(CASE WHEN metadata.region IS NULL THEN 1 ELSE 0 END) AS regions
  FROM staged WHERE user_id IS NOT NULL GROUP BY user_id)"""

USERS_BY_SEGMENT_SQL = _WITH_FACT + """
SELECT user_segment, count(DISTINCT user_id) AS users FROM (
  SELECT user_id, CASE WHEN region = 'US' THEN 'Domestic' ELSE 'International' END AS user_segment
  FROM (SELECT DISTINCT user_id, metadata.region AS region FROM staged))
GROUP BY 1"""

USER_ACTIVITY_SPAN_SQL = _WITH_FACT + """
SELECT user_id, count(*) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM fact WHERE user_id IS NOT NULL GROUP BY user_id"""

LATE_EVENTS_BY_BATCH_SQL = _WITH_FACT + """,
listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
timed AS (SELECT s.batch, s.timestamp AS t, l.landed_at FROM staged s JOIN listing l ON s.batch = l.batch
          WHERE s.timestamp IS NOT NULL)
SELECT l.batch, l.landed_at,
       coalesce((SELECT count(*) FROM timed WHERE timed.batch = l.batch), 0) AS events,
       coalesce((SELECT count(*) FROM timed WHERE timed.batch = l.batch AND t < timed.landed_at - INTERVAL 30 DAY), 0)
         AS late,
       coalesce((SELECT count(*) FROM timed WHERE timed.batch = l.batch AND t > timed.landed_at), 0) AS future
FROM listing l"""
