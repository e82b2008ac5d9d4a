"""Staged events and users in their documented form, so that reports count one thing once."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.labels import user_segment
from eventmart.operators.ingest import STAGED_EVENTS_SQL
from eventmart.operators.joins import broadcast_if_small
from eventmart.schemas import DEVICES, EVENT_TYPES, HOME_REGION

ACCOUNT = r"^[0-9a-f]{8}\z"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other alphabets stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """``text`` with a-z in upper case; other alphabets stay."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _documented(text: Column, spellings: list[str]) -> Column:
    """The documented spelling of a value that differs from it at most in case and surrounding spaces, else null."""
    plain = ascii_lower(F.trim(text))
    return F.coalesce(*(F.when(plain == spelling.lower(), F.lit(spelling)) for spelling in spellings))


def conform_events(staged: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Staged events with accounts, event types, devices and regions in the documented spelling.

    Case of ASCII letters and surrounding spaces are mended.  Other event
    types, devices and regions become null; a user id that isn't an account
    id stays as it is.  One row per staged row; ``metadata`` is replaced by
    ``device`` and ``region``.  The output can be conformed again, which
    changes nothing.
    """
    nested = "metadata" in staged.columns
    device, region = (F.col(f"metadata.{name}" if nested else name) for name in ("device", "region"))
    account = ascii_lower(F.trim("user_id"))
    codes = broadcast_if_small(country_codes.select(F.col("code").alias("known_code")).distinct())
    return (
        staged.withColumn("wanted_code", ascii_upper(F.trim(region)))
        .join(codes, F.col("wanted_code") == F.col("known_code"), "left")
        .select(
            "event_id",
            F.when(account.rlike(ACCOUNT), account).otherwise(F.col("user_id")).alias("user_id"),
            _documented(F.col("event_type"), EVENT_TYPES).alias("event_type"),
            "content_id",
            "timestamp",
            _documented(device, DEVICES).alias("device"),
            F.col("known_code").alias("region"),
            "batch",
        )
    )


def dim_users_home(staged: DataFrame, home_region: str = HOME_REGION) -> DataFrame:
    """One row per user, with the region that most of the user's events come from.

    Ties go to the region that comes first; a user without any region has a
    null one.  ``events`` counts all of the user's events.  Joined to the
    facts on ``user_id``, every event with a user matches exactly one row, so
    regional activity adds up to the number of such events.
    """
    per_region = (
        staged.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("metadata.region").alias("region"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    most_first = F.when(F.col("region").isNotNull(), F.struct(-F.col("n"), "region"))
    users = per_region.groupBy("user_id").agg(F.min_by("region", most_first).alias("region"), F.sum("n").alias("events"))
    return users.select("user_id", "region", user_segment(F.col("region"), home_region).alias("user_segment"), "events")


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

CONFORM_EVENTS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + r""",
plain AS (SELECT *, trim(metadata.region, ' ') AS own_region, lower(trim(metadata.device, ' ')) AS own_device,
                 lower(trim(event_type, ' ')) AS own_type, lower(trim(user_id, ' ')) AS own_user FROM staged)
SELECT event_id, CASE WHEN regexp_full_match(own_user, '[0-9a-f]{8}') THEN own_user ELSE user_id END AS user_id,
       CASE WHEN own_type IN ('post', 'like', 'share', 'comment', 'follow') THEN own_type END AS event_type,
       content_id, timestamp,
       CASE own_device WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' WHEN 'web' THEN 'Web' END AS device,
       code AS region, batch
FROM plain LEFT JOIN country_codes ON upper(own_region) = code"""
)

DIM_USERS_HOME_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
n AS (SELECT user_id, metadata.region AS region, count(*) AS n FROM staged WHERE user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY user_id) AS events,
                  row_number() OVER (PARTITION BY user_id ORDER BY region IS NULL, n DESC, region) AS place FROM n)
SELECT user_id, region, CASE WHEN region = 'US' THEN 'Domestic' ELSE 'International' END AS user_segment,
       CAST(events AS BIGINT) AS events
FROM ranked WHERE place = 1"""
)
