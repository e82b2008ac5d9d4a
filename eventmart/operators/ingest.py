"""Validation and staging of raw event records.

Staging keeps every raw record that has an event id (the empty string is an
id), parses its event time, and leaves everything else exactly as delivered:
nothing is deduplicated, trimmed or re-cased.  A kept record whose time text
cannot be parsed is an error that fails the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.time import is_unparsable_time, parse_event_time
from eventmart.operators.joins import broadcast_if_small
from eventmart.session import shared_dir
from eventmart.schemas import EVENT_TYPES, RAW_EVENT, RAW_EVENT_WITH_BATCH

STAGED_COLUMNS = ["event_id", "user_id", "event_type", "content_id", "timestamp", "metadata", "batch"]


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate raw batches, keeping copies and aligning fields by name.

    Fields a batch lacks become null; the result has the raw record schema
    (plus ``batch`` when any input carries it), so batches produced by
    different readers or producers can be staged together.
    """
    if not frames:
        raise ValueError("give at least one batch")
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame, allowMissingColumns=True)
    fields = list(RAW_EVENT.fields) + ([RAW_EVENT_WITH_BATCH["batch"]] if "batch" in combined.columns else [])
    return combined.select(
        *[
            (F.col(f.name) if f.name in combined.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        ]
    )


def null_id_check(raw: DataFrame) -> DataFrame:
    """One row: total records, records without an event id, and whether any exist."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_ids"),
    ).select("total_rows", "null_ids", (F.col("null_ids") > 0).alias("has_null_ids"))


def _unparsable_message(event_id: Column, text: Column) -> Column:
    return F.concat(
        F.lit("unparsable event time for event id '"),
        event_id,
        F.lit("': '"),
        F.substring(text, 1, 200),
        F.lit("'"),
    )


def stage(raw: DataFrame, guard: bool = True) -> DataFrame:
    """Staged events: records with an id, with event times parsed.

    With ``guard`` the time check is a filter, so it runs even when a later
    step never reads the time column; a bad time on a kept record raises an
    error from the task that meets it, failing the job.  Catalyst may move
    that filter below later joins and filters, so callers that stage a
    subset of records they have already validated pass ``guard=False``.
    """
    event_id = F.col("event_id")
    text = F.col("timestamp")
    kept = raw.where(event_id.isNotNull())
    if not guard:
        columns = [parse_event_time(text).alias("timestamp") if c == "timestamp" else F.col(c) for c in STAGED_COLUMNS]
        return kept.select(*columns)
    checked = kept.where(
        F.when(
            event_id.isNotNull() & is_unparsable_time(text),
            F.raise_error(_unparsable_message(event_id, text)),
        ).otherwise(F.lit(True))
    )
    columns = [parse_event_time(text).alias("timestamp") if c == "timestamp" else F.col(c) for c in STAGED_COLUMNS]
    return checked.select(*columns)


def quarantine_reason(event_id: Column, text: Column) -> Column:
    """Why a raw record cannot be staged, or null when it can."""
    return F.when(event_id.isNull(), F.lit("null_event_id")).when(
        is_unparsable_time(text), F.lit("bad_timestamp")
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows and quarantined rows (raw columns plus ``reason``).

    Together they hold every raw record exactly once; copies stay copies.
    """
    reason = quarantine_reason(F.col("event_id"), F.col("timestamp"))
    staged = raw.where(reason.isNull()).select(
        *[parse_event_time(F.col(c)).alias(c) if c == "timestamp" else F.col(c) for c in STAGED_COLUMNS]
    )
    quarantined = raw.select(*STAGED_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
    return staged, quarantined


def batch_listing(batches: DataFrame) -> DataFrame:
    """One row per landed file; the listing may show a file twice."""
    return batches.groupBy("batch").agg(
        F.min("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.min("layout").alias("layout"),
    )


def batch_quality_report(raw: DataFrame, batches: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Per landed file: record count and counts of missing or invalid values."""
    codes = broadcast_if_small(country_codes.select(F.col("code").alias("_known_code")).distinct())
    region = F.col("metadata.region")
    event_type = F.col("event_type")
    text = F.col("timestamp")
    profiled = (
        raw.select("batch", "event_id", "user_id", "event_type", text, region.alias("_region"))
        .join(codes, F.col("_region") == F.col("_known_code"), "left")
        .groupBy("batch")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("event_id").isNull()).alias("null_event_ids"),
            F.count_if(F.col("user_id").isNull()).alias("null_user_ids"),
            F.count_if(text.isNull()).alias("null_timestamps"),
            F.count_if(is_unparsable_time(text)).alias("bad_timestamps"),
            F.count_if(event_type.isNull() | ~event_type.isin(*EVENT_TYPES)).alias("unknown_event_types"),
            F.count_if(F.col("_region").isNull()).alias("null_regions"),
            F.count_if(F.col("_region").isNotNull() & F.col("_known_code").isNull()).alias("unknown_regions"),
        )
    )
    counts = [
        "records",
        "null_event_ids",
        "null_user_ids",
        "null_timestamps",
        "bad_timestamps",
        "unknown_event_types",
        "null_regions",
        "unknown_regions",
    ]
    return (
        batch_listing(batches)
        .select("batch", "landed_at")
        .join(profiled, "batch", "left")
        .select("batch", "landed_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies, versions and batches.

    A version is a distinct combination of the record's values other than the
    batch; nulls compare equal.  Repeated ids are found first from the id
    column alone (a narrow shuffle with map-side counting), kept in the
    shared checkpoint folder, and only their records are read again and
    compared, so the bulk of unique records is never shuffled with all its
    columns.  The distinct counts run as an expand-and-aggregate that spreads
    a heavily repeated id over many tasks.
    """
    with_id = raw.where(F.col("event_id").isNotNull())
    repeated = (
        with_id.groupBy("event_id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") >= 2).select("event_id")
    )
    shared_dir(raw.sparkSession)
    repeated = broadcast_if_small(repeated.checkpoint(eager=True))
    version = F.struct(
        "user_id",
        "event_type",
        "content_id",
        "timestamp",
        F.col("metadata.device").alias("device"),
        F.col("metadata.region").alias("region"),
    )
    return (
        with_id.join(repeated, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("batch").alias("batches"),
        )
    )


def late_events(staged: DataFrame, batches: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Staged events timed more than ``max_age_days`` before their file landed, or after it."""
    listing = broadcast_if_small(batch_listing(batches).select("batch", "landed_at"))
    event_time = F.col("event_time")
    landed_at = F.col("landed_at")
    lag_micros = F.expr("timestampdiff(MICROSECOND, event_time, landed_at)")
    kind = F.when(event_time < landed_at - F.expr(f"INTERVAL {int(max_age_days)} DAYS"), F.lit("late")).when(
        event_time > landed_at, F.lit("future")
    )
    return (
        staged.where(F.col("timestamp").isNotNull())
        .select("event_id", "batch", F.col("timestamp").alias("event_time"))
        .join(listing, "batch")
        .select(
            "event_id",
            "batch",
            "event_time",
            "landed_at",
            F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
            kind.alias("kind"),
        )
        .where(F.col("kind").isNotNull())
    )


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

_OFFSET_SQL = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
_EXTENDED_SQL = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?" + _OFFSET_SQL + ")?"
_BASIC_SQL = "[0-9]{8}([T ][0-9]{2}([0-9]{2}([0-9]{2}([.,][0-9]+)?)?)?" + _OFFSET_SQL + ")?"
_PARTS_SQL = "^([0-9]{4})-?([0-9]{2})-?([0-9]{2})[T ]?([0-9]{2})?:?([0-9]{2})?:?([0-9]{2})?[.,]?([0-9]+)?"


def _part_sql(group: int) -> str:
    return f"coalesce(nullif(regexp_extract(timestamp, '{_PARTS_SQL}', {group}), ''), '00')"


# The time of a raw record, null where staging rejects its text.
PARSED_TIME_SQL = (
    f"CASE WHEN regexp_full_match(timestamp, '{_EXTENDED_SQL}') OR regexp_full_match(timestamp, '{_BASIC_SQL}') THEN TRY_CAST("
    f"concat_ws('-', {_part_sql(1)}, {_part_sql(2)}, {_part_sql(3)}) || ' ' || "
    f"concat_ws(':', {_part_sql(4)}, {_part_sql(5)}, {_part_sql(6)}) || '.' || {_part_sql(7)} AS TIMESTAMP) END"
)

# Staged events: records with an id, times parsed by the same accepted shapes.
STAGED_EVENTS_SQL = f"""
staged AS (
  SELECT event_id, user_id, event_type, content_id, {PARSED_TIME_SQL} AS timestamp, metadata, batch
  FROM raw_events
  WHERE event_id IS NOT NULL
)"""

# Raw time text that staging rejects.
UNPARSABLE_TIME_SQL = f"(timestamp IS NOT NULL AND ({PARSED_TIME_SQL}) IS NULL)"

NULL_ID_CHECK_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE event_id IS NULL) > 0 AS has_null_ids
FROM raw_events"""

STAGE_EVENTS_SQL = "WITH " + STAGED_EVENTS_SQL + "\nSELECT * FROM staged"

STAGE_EVENTS_QUARANTINE_SQL = (
    "SELECT event_id, user_id, event_type, content_id, timestamp, metadata, batch,"
    " CASE WHEN event_id IS NULL THEN 'null_event_id' ELSE 'bad_timestamp' END AS reason"
    " FROM raw_events WHERE event_id IS NULL OR " + UNPARSABLE_TIME_SQL
)

BATCH_QUALITY_REPORT_SQL = (
    """
WITH listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
profile AS (
  SELECT batch,
         count(*) AS records,
         count(*) FILTER (WHERE event_id IS NULL) AS null_event_ids,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids,
         count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
         count(*) FILTER (WHERE """
    + UNPARSABLE_TIME_SQL
    + """) AS bad_timestamps,
         count(*) FILTER (WHERE event_type IS NULL
                          OR event_type NOT IN ('post', 'like', 'share', 'comment', 'follow')) AS unknown_event_types,
         count(*) FILTER (WHERE metadata.region IS NULL) AS null_regions,
         count(*) FILTER (WHERE metadata.region IS NOT NULL
                          AND metadata.region NOT IN (SELECT code FROM country_codes)) AS unknown_regions
  FROM raw_events GROUP BY batch)
SELECT l.batch, l.landed_at,
       coalesce(records, 0) AS records, coalesce(null_event_ids, 0) AS null_event_ids,
       coalesce(null_user_ids, 0) AS null_user_ids, coalesce(null_timestamps, 0) AS null_timestamps,
       coalesce(bad_timestamps, 0) AS bad_timestamps, coalesce(unknown_event_types, 0) AS unknown_event_types,
       coalesce(null_regions, 0) AS null_regions, coalesce(unknown_regions, 0) AS unknown_regions
FROM listing l LEFT JOIN profile p ON l.batch = p.batch"""
)

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (user_id, event_type, content_id, timestamp, metadata.device, metadata.region)) AS versions,
       count(DISTINCT batch) AS batches
FROM raw_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2"""

LATE_EVENTS_SQL = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
j AS (SELECT s.event_id, s.batch, s.timestamp AS event_time, l.landed_at
      FROM staged s JOIN listing l ON s.batch = l.batch WHERE s.timestamp IS NOT NULL)
SELECT event_id, batch, event_time, landed_at,
       CAST(floor(date_diff('microsecond', event_time, landed_at) / 1000000.0) AS BIGINT) AS lag_seconds,
       CASE WHEN event_time < landed_at - INTERVAL 30 DAY THEN 'late' ELSE 'future' END AS kind
FROM j WHERE event_time < landed_at - INTERVAL 30 DAY OR event_time > landed_at"""
)
