"""A seeded, distributed source of synthetic raw events for load tests and demos.

Every field of row ``i`` is derived from an MD5 digest of the seed, the
field's name and ``i``, so the same parameters give the same rows however the
work is split across tasks, and every value is drawn independently and
(up to a negligible modulo bias) uniformly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions.time import time_literal
from eventmart.operators.joins import broadcast_if_small
from eventmart.schemas import DEVICES, EVENT_TYPES

DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 12, 0, 0)


def _digest(seed: int, field: str, row: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string")))


def _draw(seed: int, field: str, row: Column, n: int | Column) -> Column:
    """A number in [0, n) from the first 32 bits of the field's digest."""
    bits = F.conv(F.substring(_digest(seed, field, row), 1, 8), 16, 10).cast("bigint")
    return F.pmod(bits, n if isinstance(n, Column) else F.lit(n))


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _uuid_text(digest: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def _iso_text(ts: Column) -> Column:
    """ISO-8601 text without zone; the fraction only when it is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(
        F.concat(whole, F.lit("."), F.date_format(ts, "SSSSSS"))
    )


def synthetic_events(
    spark: SparkSession,
    country_codes: DataFrame,
    num_events: int = 1000,
    num_users: int = 50,
    max_age_days: int = 30,
    seed: int = 0,
    as_of: dt.datetime = DEFAULT_AS_OF,
    num_partitions: int | None = None,
) -> DataFrame:
    """``num_events`` raw event records with the raw schema, one per row id.

    Users come from a pool of ``num_users`` ids fixed by the seed; event
    times are ``as_of`` minus 0 to ``max_age_days`` whole days; regions are
    codes of ``country_codes``.  No value is null.
    """
    codes = country_codes.select("code").where(F.col("code").isNotNull()).distinct()
    num_codes = codes.count()
    if num_codes == 0:
        raise ValueError("country_codes holds no codes")
    indexed = broadcast_if_small(
        codes.select("code", (F.row_number().over(Window.orderBy("code")) - 1).alias("_region_index"))
    )
    row = F.col("id")
    age = _draw(seed, "age", row, max_age_days + 1)
    event_time = time_literal(as_of) - F.make_interval(days=age.cast("int"))
    events = spark.range(0, num_events, numPartitions=num_partitions).select(
        _uuid_text(_digest(seed, "event", row)).alias("event_id"),
        F.substring(
            F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("user-pool"), _draw(seed, "user", row, num_users).cast("string"))),
            1,
            8,
        ).alias("user_id"),
        _pick(EVENT_TYPES, _draw(seed, "type", row, len(EVENT_TYPES))).alias("event_type"),
        F.substring(_digest(seed, "content", row), 1, 8).alias("content_id"),
        _iso_text(event_time).alias("timestamp"),
        _pick(DEVICES, _draw(seed, "device", row, len(DEVICES))).alias("_device"),
        _draw(seed, "region", row, num_codes).alias("_region_index"),
    )
    return events.join(indexed, "_region_index").select(
        "event_id",
        "user_id",
        "event_type",
        "content_id",
        "timestamp",
        F.struct(F.col("_device").alias("device"), F.col("code").alias("region")).alias("metadata"),
    )


# ---- reference SQL (DuckDB), used to test the above ----
# The registered job's parameters: seed 42, 50 users, 0-30 days before
# 2026-06-01 12:00:00, as many events as raw_events has rows.

SYNTHETIC_EVENTS_SQL = """
WITH ids AS (SELECT row_number() OVER () - 1 AS id FROM raw_events),
codes AS (SELECT code, row_number() OVER (ORDER BY code) - 1 AS idx
          FROM (SELECT DISTINCT code FROM country_codes WHERE code IS NOT NULL)),
draws AS (
  SELECT id,
         md5('42:event:' || id) AS ev,
         ('0x' || substr(md5('42:user:' || id), 1, 8))::BIGINT % 50 AS user_index,
         ('0x' || substr(md5('42:type:' || id), 1, 8))::BIGINT % 5 AS type_index,
         ('0x' || substr(md5('42:age:' || id), 1, 8))::BIGINT % 31 AS age,
         ('0x' || substr(md5('42:device:' || id), 1, 8))::BIGINT % 3 AS device_index,
         ('0x' || substr(md5('42:region:' || id), 1, 8))::BIGINT % (SELECT count(*) FROM codes) AS region_index
  FROM ids)
SELECT concat_ws('-', substr(ev, 1, 8), substr(ev, 9, 4), substr(ev, 13, 4), substr(ev, 17, 4), substr(ev, 21, 12))
         AS event_id,
       substr(md5('42:user-pool:' || user_index), 1, 8) AS user_id,
       ['post', 'like', 'share', 'comment', 'follow'][type_index + 1] AS event_type,
       substr(md5('42:content:' || id), 1, 8) AS content_id,
       strftime(TIMESTAMP '2026-06-01 12:00:00' - to_days(CAST(age AS INTEGER)), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       struct_pack(device := ['iOS', 'Android', 'Web'][device_index + 1], region := c.code) AS metadata
FROM draws d JOIN codes c ON d.region_index = c.idx"""
