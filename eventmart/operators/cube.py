"""Activity for every combination of the dashboard's filters."""

from __future__ import annotations

from functools import reduce
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.time import calendar_date
from eventmart.operators.ingest import STAGED_EVENTS_SQL

FILTERS = ("date", "event_type", "region", "device")


def activity_cube(staged: DataFrame) -> DataFrame:
    """Events and distinct users for each choice of filters and each combination of their values.

    ``filters`` names the filters that are set, joined by commas; the columns
    of open ones are null, as are null values of set ones.  The row without
    filters is there even without events.  Users are distinct non-null ids.

    Events are first added up per user and values, so that the sixteen choices
    work on fewer rows.  Each choice is added up by itself: a task then holds
    the groups of one choice, not of all sixteen, and users are counted in two
    steps, which leaves no large group to one task.
    """
    values = {
        "date": calendar_date(F.col("timestamp")),
        "event_type": F.col("event_type"),
        "region": F.col("metadata.region"),
        "device": F.col("metadata.device"),
    }
    per_user = staged.groupBy(*(value.alias(name) for name, value in values.items()), "user_id").agg(F.count(F.lit(1)).alias("n"))

    def added_up(chosen: tuple[str, ...]) -> DataFrame:
        found = per_user.groupBy(*chosen).agg(F.sum("n").alias("events"), F.count_distinct("user_id").alias("users"))
        columns = [F.col(name) if name in chosen else F.lit(None).cast(per_user.schema[name].dataType).alias(name) for name in FILTERS]
        return found.select(F.lit(",".join(chosen)).alias("filters"), *columns, F.coalesce("events", F.lit(0)).alias("events"), "users")

    choices = chain.from_iterable(combinations(FILTERS, size) for size in range(len(FILTERS) + 1))
    return reduce(DataFrame.unionByName, map(added_up, choices))


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

ACTIVITY_CUBE_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
e AS (SELECT CAST(timestamp AS DATE) AS date, event_type, metadata.region AS region, metadata.device AS device, user_id FROM staged)
SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'date' END, CASE WHEN grouping(event_type) = 0 THEN 'event_type' END,
                 CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(device) = 0 THEN 'device' END) AS filters,
       date, event_type, region, device, count(*) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY CUBE (date, event_type, region, device)"""
)
