"""When events arrive: how complete a day's figures are after some days, and what recent days will come to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.time import calendar_date
from eventmart.operators.ingest import STAGED_EVENTS_SQL, batch_listing


# A day is settled, its figures final, after so many days.
SETTLED_DAYS = 30


def _arrivals(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """``(date, lag_days, arrived)``: events by date and days until their file landed.

    Events are counted per file and date before they meet the listing, so
    the join sees a few rows for each file.
    """
    per_file = (
        staged.where(F.col("timestamp").isNotNull())
        .groupBy("batch", calendar_date(F.col("timestamp")).alias("date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    lag_days = F.date_diff(calendar_date(F.col("landed_at")), "date")
    return (
        per_file.join(batch_listing(batches).select("batch", "landed_at"), "batch")
        .groupBy("date", lag_days.alias("lag_days"))
        .agg(F.sum("events").alias("arrived"))
    )


def daily_completeness(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """How many of each day's events had landed after a number of days.

    ``lag_days`` is the number of days from an event's date to the day its
    file landed, negative for events dated later.  ``arrived`` counts the
    events with that lag, ``arrived_so_far`` those with this or a smaller
    one, and ``share`` is their part of all events of the date.  Events
    without a time or of unlisted files are left out.
    """
    arrived = _arrivals(staged, batches)
    day = Window.partitionBy("date")
    so_far = F.sum("arrived").over(day.orderBy("lag_days"))
    return arrived.select(
        "date", "lag_days", "arrived", so_far.alias("arrived_so_far"), (so_far / F.sum("arrived").over(day)).alias("share")
    )


def estimate_recent_days(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Each day's events so far, and how many there will be once all have arrived.

    ``age`` is the number of days from the date to the last landing day.  From
    an age of SETTLED_DAYS on, a date is ``settled`` and its count final.  For
    younger dates, ``expected_share`` is the part of the events of settled
    dates that had landed at that age, over the dates since the first landing
    day, and ``estimate`` the count divided by it.  Both are null when no such
    date is known, and the estimate also when nothing lands so early.
    """
    first_day, last_day = batches.agg(*(calendar_date(f("landed_at").cast("timestamp_ntz")) for f in (F.min, F.max))).first()
    arrived = _arrivals(staged, batches).withColumn("age", F.date_diff(F.lit(last_day).cast("date"), "date"))
    settled = F.col("age") >= SETTLED_DAYS
    known = arrived.where(settled & (F.col("date") >= F.lit(first_day).cast("date"))).groupBy(F.col("lag_days").alias("age")).agg(F.sum("arrived").alias("known"))
    days = arrived.groupBy("date", "age").agg(F.sum("arrived").alias("arrived"))
    # One row per day and per lag, however many events there are: few enough to add up in one place.
    rows = days.unionByName(known, allowMissingColumns=True)
    by_age = F.sum("known").over(Window.partitionBy(F.lit(0)).orderBy("age"))
    total = F.sum("known").over(Window.partitionBy(F.lit(0)))
    share = F.when(settled, 1.0).when(total > 0, F.coalesce(by_age, F.lit(0)) / total)
    estimated = rows.withColumn("expected_share", share).where(F.col("date").isNotNull())
    return estimated.select(
        "date", "arrived", "age", settled.alias("settled"), "expected_share",
        F.when(F.col("expected_share") > 0, F.col("arrived") / F.col("expected_share")).alias("estimate"),
    )


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

DAILY_COMPLETENESS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
lags AS (SELECT CAST(timestamp AS DATE) AS date, CAST(landed_at AS DATE) - CAST(timestamp AS DATE) AS lag_days
         FROM staged JOIN listing USING (batch) WHERE timestamp IS NOT NULL),
n AS (SELECT date, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS arrived FROM lags GROUP BY 1, 2)
SELECT date, lag_days, arrived, CAST(sum(arrived) OVER (PARTITION BY date ORDER BY lag_days) AS BIGINT) AS arrived_so_far,
       sum(arrived) OVER (PARTITION BY date ORDER BY lag_days) / sum(arrived) OVER (PARTITION BY date) AS share
FROM n"""
)

ESTIMATE_RECENT_DAYS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
span AS (SELECT CAST(min(landed_at) AS DATE) AS first_day, CAST(max(landed_at) AS DATE) AS last_day FROM raw_batches),
e AS (SELECT CAST(timestamp AS DATE) AS date, CAST(landed_at AS DATE) - CAST(timestamp AS DATE) AS lag_days
      FROM staged JOIN listing USING (batch) WHERE timestamp IS NOT NULL),
d AS (SELECT date, count(*) AS arrived, CAST(last_day - date AS INTEGER) AS age FROM e, span GROUP BY date, last_day),
known AS (SELECT lag_days FROM e, span WHERE last_day - date >= 30 AND date >= first_day),
s AS (SELECT *, age >= 30 AS settled,
             CASE WHEN age >= 30 THEN 1.0::DOUBLE
                  ELSE (SELECT count(*) FILTER (WHERE lag_days <= age) / nullif(count(*), 0) FROM known) END AS expected_share
      FROM d)
SELECT date, arrived, age, settled, expected_share, arrived / nullif(expected_share, 0) AS estimate FROM s"""
)
