"""How people use the app: visits, returning users, and content that reaches many.

One account can hold a large share of all events, and one piece of content a
large share of a week.  Every report therefore reduces events with map-side
aggregation before anything is ordered; what a single task then sees of an
account grows with the calendar, not with the number of its events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.time import calendar_date
from eventmart.operators.ingest import STAGED_EVENTS_SQL

SESSION_GAP = dt.timedelta(minutes=30)
TOP_CONTENT = 20


def week_start(ts: Column) -> Column:
    """The Monday of a zone-less time's week."""
    return F.trunc(calendar_date(ts), "week")


def user_sessions(fact: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each user's visits: runs of events of which none comes more than ``gap`` after the one before.

    Events without a time or a user are left out; an event exactly ``gap``
    after another continues its session.  Returns ``user_id, session_start,
    session_end, events``.

    Time is cut into slots as long as the gap.  Events of one slot always
    belong together, so each slot becomes one row first, and only slots are
    put in order.
    """
    length = gap // dt.timedelta(microseconds=1)
    if length <= 0:
        raise ValueError("the gap must be longer than nothing")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', event_time)")
    slots = (
        fact.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", (micros - F.pmod(micros, F.lit(length))).alias("slot"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events"))
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.expr("timestampdiff(MICROSECOND, before, first)")
    numbered = slots.withColumn("before", F.lag("last").over(in_order)).withColumn(
        "session", F.count_if(F.col("before").isNull() | (pause > length)).over(in_order)
    )
    return (
        numbered.groupBy("user_id", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"))
        .drop("session")
    )


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Share of the users who were new in a week that are active in each later week.

    A user is new in the week of the first event.  Returns ``cohort_week,
    week_number, cohort_users, users, retention``, for weeks in which at
    least one user of the cohort was active.  Events without a time or a user
    are left out; repeated events change nothing.
    """
    weeks = (
        fact.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(week_start(F.col("event_time"))).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    number = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weeks.groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("users"))
    # All users of a cohort are active in its own week.
    cohort_users = F.max(F.when(F.col("week_number") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", cohort_users).select(
        "cohort_week", "week_number", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("retention")
    )


def weekly_top_content(fact: DataFrame, k: int = TOP_CONTENT) -> DataFrame:
    """The ``k`` pieces of content that reached the most users in each week.

    ``users`` counts distinct users, ``events`` all rows, those without a
    user included.  Ties go to more events, then to the lower id.  Returns
    ``week_start, rank, content_id, users, events``.
    """
    reach = (
        fact.where(F.col("event_time").isNotNull() & F.col("content_id").isNotNull())
        .groupBy(week_start(F.col("event_time")).alias("week_start"), "content_id")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )
    order = Window.partitionBy("week_start").orderBy(F.desc("users"), F.desc("events"), "content_id")
    ranked = reach.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("week_start", "rank", "content_id", "users", "events")


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

USER_SESSIONS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
gaps AS (SELECT user_id, timestamp, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS before
         FROM staged WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (SELECT user_id, timestamp,
                    count(*) FILTER (WHERE before IS NULL OR timestamp - before > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY timestamp) AS session FROM gaps)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session"""
)

RETENTION_COHORTS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week
           FROM staged WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_number,
       any_value(cohort_users) AS cohort_users, count(*) AS users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""
)

WEEKLY_TOP_CONTENT_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
reach AS (SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, content_id,
                 count(DISTINCT user_id) AS users, count(*) AS events
          FROM staged WHERE timestamp IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY users DESC, events DESC, content_id) AS rank FROM reach)
SELECT week_start, rank, content_id, users, events FROM ranked WHERE rank <= 20"""
)
