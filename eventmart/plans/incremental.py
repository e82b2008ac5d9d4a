"""Loading facts batch by batch, in landing order.

A batch's place in the landing order (``landed_at``, then name) decides which
copy of an event wins, so loading a batch again, or resuming after a stop,
can never change the outcome.

``merge_fact_batches`` merges batches into a fact table keyed by event id, so
a redelivered or corrected event replaces its earlier copy.  Each run merges
all pending batches in one pass and publishes a new snapshot of the table.
The commit log, appended only after a snapshot is complete, names the batches
each snapshot added; the latest logged snapshot is the table, so a stopped
run leaves at most an unlogged snapshot that the next run replaces, and
resumes from the first batch not yet merged.  ``withdraw_fact_batches`` takes
faulty batches back out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

from eventmart.operators import ingest
from eventmart.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, restrict_to_keys
from eventmart.schemas import FACT_EVENTS
from eventmart.session import shared_dir

FACT_COLUMNS = FACT_EVENTS.fieldNames()
COMMITS = "_commits"
# What a snapshot of the merged table knows about each version of an event.
VERSION_FIELDS = [StructField("landed_at", TimestampNTZType()), StructField("batch", StringType()), StructField("current", BooleanType())]


def landing_order(batches: DataFrame) -> DataFrame:
    """The deduplicated landing listing with each batch's position (0-based) in landing order."""
    return ingest.batch_listing(batches).select("batch", "landed_at")


def _commit_log(spark: SparkSession, target: str) -> DataFrame:
    schema = "snapshot bigint, batch string, landed_at timestamp_ntz, withdrawn boolean"
    try:
        return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{COMMITS}")
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def snapshot_path(target: str, snapshot: int) -> str:
    return f"{target.rstrip('/')}/snapshot={snapshot:08d}"


def current_snapshot(spark: SparkSession, target: str) -> int | None:
    """Number of the latest committed snapshot of the merged fact table, or None."""
    return _commit_log(spark, target).agg(F.max("snapshot")).first()[0]


def read_versions(spark: SparkSession, target: str, snapshot: int) -> DataFrame:
    """Every version of every event in a snapshot; the partition column ``current`` marks the one that counts."""
    schema = StructType([*FACT_EVENTS.fields, *VERSION_FIELDS])
    return spark.read.schema(schema).parquet(snapshot_path(target, snapshot)).select(*schema.fieldNames())


def read_merged_facts(spark: SparkSession, target: str) -> DataFrame:
    """The merged fact table as of its latest committed snapshot."""
    snapshot = current_snapshot(spark, target)
    if snapshot is None:
        return spark.createDataFrame([], FACT_EVENTS)
    return read_versions(spark, target, snapshot).where("current").select(*FACT_COLUMNS)


def event_history(spark: SparkSession, target: str) -> DataFrame:
    """Every version of each event in the merged table, with the time from and until which it was the current one.

    ``valid_from`` is the landing time that brought the version, ``valid_to``
    that of the next one, null for the current version.  A copy equal to the
    version before it starts no new row; of files that landed at the same
    time, the last by name counts.  The merged table keeps all versions, so
    each merge extends the history, and one without new files leaves it as it is.

    Only events with several versions, which are few, are put in order; the
    others pass by their ids without a shuffle.
    """
    facts = F.struct(*FACT_COLUMNS)
    snapshot = current_snapshot(spark, target)
    if snapshot is None:
        return spark.createDataFrame([], StructType([*FACT_EVENTS.fields, *(StructField(name, TimestampNTZType()) for name in ("valid_from", "valid_to"))]))
    versions = read_versions(spark, target, snapshot)
    contested = broadcast_if_small(versions.where("not current").select("event_id").distinct())
    single = versions.where("current").join(contested, "event_id", "left_anti").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    in_time = Window.partitionBy("event_id").orderBy("landed_at", "batch")
    last_of_time = (
        versions.join(contested, "event_id", "left_semi").withColumn("next", F.lead("landed_at").over(in_time)).where("next is null or next > landed_at")
    )
    changes = last_of_time.withColumn("before", F.lag(facts).over(in_time)).where(~F.col("before").eqNullSafe(facts))
    several = changes.withColumn("valid_to", F.lead("landed_at").over(in_time))
    columns = [*FACT_COLUMNS, F.col("landed_at").alias("valid_from"), "valid_to"]
    return single.select(*columns).unionByName(several.select(*columns))


def _commit(versions: DataFrame, target: str, snapshot: int, batches: DataFrame, withdrawn: bool) -> None:
    """Write a snapshot, then log it with the batches it took in or took out."""
    versions.write.mode("overwrite").partitionBy("current").parquet(snapshot_path(target, snapshot))
    (
        batches.select(F.lit(snapshot).cast("bigint").alias("snapshot"), "batch", "landed_at", F.lit(withdrawn).alias("withdrawn"))
        .write.mode("append")
        .parquet(f"{target.rstrip('/')}/{COMMITS}")
    )


def _one_per_batch(rows: DataFrame) -> DataFrame:
    """One row per event id and batch: the greatest copy; a much repeated id is reduced before the shuffle."""
    priority = F.struct("event_time", "user_id", "event_type", "content_id")
    return (
        rows.groupBy("event_id", "batch", "landed_at")
        .agg(F.max_by(F.struct(*[c for c in FACT_COLUMNS if c != "event_id"]), priority).alias("w"))
        .select("event_id", "w.*", "landed_at", "batch")
    )


def _mark_current(versions: DataFrame) -> DataFrame:
    """Marks, per event id, the version of the batch that landed last."""
    last_first = Window.partitionBy("event_id").orderBy(F.desc("landed_at"), F.desc("batch"))
    return versions.select(*FACT_COLUMNS, "landed_at", "batch", (F.row_number().over(last_first) == 1).alias("current"))


def without_doomed(versions: DataFrame) -> DataFrame:
    """The versions whose column ``doomed`` isn't true; events that lose their current version fall back to the latest one left.

    Current rows only pass a filter.  Just the events that lost theirs are
    ranked anew, among earlier versions, which are few.
    """
    stays = ~F.coalesce("doomed", F.lit(False))
    current, earlier = versions.where("current"), versions.where("not current").where(stays).drop("doomed")
    orphans = current.where("doomed").select("event_id")
    restored = _mark_current(earlier.join(orphans, "event_id", "left_semi"))
    rest = earlier.join(orphans, "event_id", "left_anti")
    return current.where(stays).drop("doomed").unionByName(restored).unionByName(rest)


def merge_fact_batches(
    fact_with_batch: DataFrame,
    batches: DataFrame,
    target: str,
    max_batches: int | None = None,
    max_broadcast_ids: int = DEFAULT_BROADCAST_ROWS,
) -> int:
    """Merge listed batches not merged yet into the fact table at ``target``.

    Per event id the surviving copy comes from the batch latest in landing
    order; within a batch, the greatest ``event_time``, then ``user_id``,
    ``event_type`` and ``content_id`` (nulls lowest).  Rows of unlisted and
    of withdrawn batches are ignored.  The copies of other batches stay in
    the snapshot as earlier versions, for ``withdraw_fact_batches``.  Returns
    the number of batches merged by this run.
    """
    spark = fact_with_batch.sparkSession
    log = _commit_log(spark, target)
    previous = log.agg(F.max("snapshot")).first()[0]
    pending = landing_order(batches).join(log.select("batch"), "batch", "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("landed_at", "batch").limit(max_batches)
    pending = broadcast_if_small(pending.checkpoint(eager=True))
    count = pending.count()
    if not count:
        return 0

    incoming = restrict_to_keys(fact_with_batch, pending.select("batch"), "batch").join(pending, "batch")
    fresh = _one_per_batch(incoming)
    if previous is None:
        versions = _mark_current(fresh)
    else:
        fresh = fresh.checkpoint(eager=True)
        kept = read_versions(spark, target, previous)
        if fresh.count() <= max_broadcast_ids:
            # Incremental case: only ids of the new batches can change.  The
            # rest of the table streams through an anti-join against the
            # broadcast ids, with no shuffle of the table.
            ids = F.broadcast(fresh.select("event_id").distinct())
            contested = kept.drop("current").join(ids, "event_id", "left_semi").unionByName(fresh)
            versions = kept.join(ids, "event_id", "left_anti").unionByName(_mark_current(contested))
        else:
            versions = _mark_current(kept.drop("current").unionByName(fresh))
    _commit(versions, target, 0 if previous is None else previous + 1, pending, withdrawn=False)
    return count


def withdraw_fact_batches(spark: SparkSession, target: str, batches: DataFrame) -> int:
    """Take batches (``batch``) back out of the merged fact table; returns how many were not withdrawn before.

    An event whose current version came from one of them falls back to the
    latest version that the remaining batches gave it, and disappears when
    there is none.  Withdrawn batches are logged, so later merges skip them,
    also those that had not been merged yet.  The result is the table that
    the remaining batches alone give, in whatever order batches are withdrawn
    and merged.
    """
    log = _commit_log(spark, target)
    previous = log.agg(F.max("snapshot")).first()[0]
    named = batches.select("batch").where(F.col("batch").isNotNull()).distinct()
    wanted = named.join(log.where("withdrawn").select("batch"), "batch", "left_anti")
    shared_dir(spark)
    wanted = broadcast_if_small(wanted.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")).checkpoint(eager=True))
    count = wanted.count()
    if not count:
        return 0
    if previous is None:
        _commit(spark.createDataFrame([], StructType([*FACT_EVENTS.fields, *VERSION_FIELDS])), target, 0, wanted, withdrawn=True)
        return count
    versions = read_versions(spark, target, previous)
    doomed = wanted.select("batch", F.lit(True).alias("doomed"))
    after = without_doomed(versions.join(doomed, "batch", "left"))
    _commit(after, target, previous + 1, wanted, withdrawn=True)
    return count


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

UPSERT_FACT_EVENTS_SQL = (
    "WITH "
    + ingest.STAGED_EVENTS_SQL
    + """,
listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
f AS (SELECT s.event_id, s.user_id, s.event_type, s.content_id, s.timestamp AS event_time,
             strftime(s.timestamp, '%Y%m%d') AS date_key, l.landed_at, s.batch
      FROM staged s JOIN listing l ON s.batch = l.batch),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id
             ORDER BY landed_at DESC, batch DESC, event_time DESC NULLS LAST, user_id DESC NULLS LAST,
                      event_type DESC NULLS LAST, content_id DESC NULLS LAST) AS rn FROM f)
SELECT event_id, user_id, event_type, content_id, event_time, date_key FROM ranked WHERE rn = 1"""
)

EVENT_HISTORY_SQL = (
    "WITH "
    + ingest.STAGED_EVENTS_SQL
    + """,
listing AS (SELECT batch, min(landed_at) AS landed_at FROM raw_batches GROUP BY batch),
f AS (SELECT s.event_id, s.user_id, s.event_type, s.content_id, s.timestamp AS event_time,
             strftime(s.timestamp, '%Y%m%d') AS date_key, l.landed_at, s.batch
      FROM staged s JOIN listing l ON s.batch = l.batch),
versions AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY event_id, landed_at
             ORDER BY batch DESC, event_time DESC NULLS LAST, user_id DESC NULLS LAST,
                      event_type DESC NULLS LAST, content_id DESC NULLS LAST) = 1),
changes AS (SELECT * FROM versions
            WINDOW t AS (PARTITION BY event_id ORDER BY landed_at)
            QUALIFY row_number() OVER t = 1
                 OR lag(user_id) OVER t IS DISTINCT FROM user_id OR lag(event_type) OVER t IS DISTINCT FROM event_type
                 OR lag(content_id) OVER t IS DISTINCT FROM content_id OR lag(event_time) OVER t IS DISTINCT FROM event_time)
SELECT event_id, user_id, event_type, content_id, event_time, date_key, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY event_id ORDER BY landed_at) AS valid_to
FROM changes"""
)
