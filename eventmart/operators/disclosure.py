"""Activity figures that can be given to outsiders without pointing at single users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.conformed import ascii_lower
from eventmart.operators.ingest import STAGED_EVENTS_SQL
from eventmart.operators.joins import broadcast_if_small

LEAST_USERS = 10
LEVELS = ("country", "continent", "world")


def publish_activity(staged: DataFrame, country_codes: DataFrame, least_users: int = LEAST_USERS) -> DataFrame:
    """Weekly events and users by event type and area, none resting on fewer than ``least_users`` users.

    Events of a country with too few users count for its continent, together
    with those of other such countries, then for the world; what is too little
    even there is withheld.  So each event counts in one row at most.  Events
    with an unknown region count for the world.  Ids that differ only in
    surrounding spaces or the case of ASCII letters are one user; events
    without a time or a user are left out.

    Events are added up once per user; each level then reads these sums
    without the groups published before.
    """
    events = staged.where(F.col("timestamp").isNotNull()).select(
        F.trunc("timestamp", "week").alias("week_start"), "event_type", F.col("metadata.region").alias("region"), ascii_lower(F.trim("user_id")).alias("user")
    )
    per_user = events.where("user <> ''").groupBy("week_start", "event_type", "region", "user").agg(F.count(F.lit(1)).alias("n"))
    codes = broadcast_if_small(country_codes.select(F.col("code").alias("country"), "continent").distinct())
    left = per_user.join(codes, F.col("region") == F.col("country"), "left").withColumn("world", F.lit("World")).checkpoint()
    published = []
    for level in LEVELS:
        group = ["week_start", "event_type", F.col(level).alias("area")]
        by_user = left.where(F.col(level).isNotNull()).groupBy(*group, "user").agg(F.sum("n").alias("n"))
        found = by_user.groupBy("week_start", "event_type", "area").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("users"))
        found = found.where(F.col("users") >= least_users).checkpoint()
        published.append(found.select("week_start", "event_type", F.lit(level).alias("level"), "area", "events", "users"))
        done = broadcast_if_small(found.select(F.col("week_start").alias("week"), F.col("event_type").alias("type"), "area"))
        same = (F.col("week_start") == F.col("week")) & F.col("event_type").eqNullSafe(F.col("type")) & (F.col(level) == F.col("area"))
        left = left.join(done, same, "left_anti")
    return reduce(DataFrame.unionByName, published)


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

PUBLISH_ACTIVITY_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
e AS (SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, event_type, code, continent,
             translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS u
      FROM staged LEFT JOIN country_codes ON metadata.region = code WHERE timestamp IS NOT NULL AND trim(user_id, ' ') <> ''),
a AS (SELECT week_start, event_type, code AS area, count(*) AS events, count(DISTINCT u) AS users
      FROM e WHERE code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT u) >= 10),
e2 AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.week_start = e.week_start
       AND a.event_type IS NOT DISTINCT FROM e.event_type AND a.area = e.code)),
b AS (SELECT week_start, event_type, continent AS area, count(*) AS events, count(DISTINCT u) AS users
      FROM e2 WHERE continent IS NOT NULL GROUP BY ALL HAVING count(DISTINCT u) >= 10),
e3 AS (SELECT * FROM e2 WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.week_start = e2.week_start
       AND b.event_type IS NOT DISTINCT FROM e2.event_type AND b.area = e2.continent)),
c AS (SELECT week_start, event_type, 'World' AS area, count(*) AS events, count(DISTINCT u) AS users
      FROM e3 GROUP BY ALL HAVING count(DISTINCT u) >= 10)
SELECT week_start, event_type, 'country' AS level, area, events, users FROM a
UNION ALL SELECT week_start, event_type, 'continent', area, events, users FROM b
UNION ALL SELECT week_start, event_type, 'world', area, events, users FROM c"""
)
