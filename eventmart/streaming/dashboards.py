"""Live dashboard figures maintained by streaming aggregations.

State lives in Spark's checkpointed state store, so a restarted stream
continues from its last committed micro-batch without counting a batch twice.

Figures that go through the user dimensions (regional activity, platforms,
the headline figures) cannot be updated row by row: a user's first event in
a new region also adds all of that user's earlier events to the region.  The
stream therefore keeps one small state table of event counts per (user,
region, platform, event type), and after every micro-batch the figures are
recomputed from that table, which is far smaller than the events.

Some figures depend on the order in which files landed: which events came too
late for their day, and the headline figures after each file.  Streams for
these work out every file of a micro-batch by itself, in landing order, so
many waiting files can share a micro-batch without changing a figure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.time import calendar_date
from eventmart.operators import ingest, reports

WATERMARK_DELAY = "30 days"


def _staged(raw_stream: DataFrame) -> DataFrame:
    return ingest.stage(raw_stream)


def _timed(raw_stream: DataFrame) -> DataFrame:
    return _staged(raw_stream).where(F.col("timestamp").isNotNull())


def events_by_type_counts(raw_stream: DataFrame) -> DataFrame:
    """Running count of staged events per event type."""
    return _staged(raw_stream).groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def events_by_device_counts(raw_stream: DataFrame) -> DataFrame:
    """Running count of staged events per client device recorded on the event."""
    return _staged(raw_stream).groupBy(F.col("metadata.device").alias("device")).agg(F.count(F.lit(1)).alias("events"))


def daily_event_counts(raw_stream: DataFrame) -> DataFrame:
    """Running count of staged events per calendar day; late events update their own day."""
    return (
        _staged(raw_stream)
        .groupBy(calendar_date(F.col("timestamp")).alias("date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def windowed_daily_counts(raw_stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Daily counts per event type with a lateness limit on event time.

    Windows are calendar days.  The session runs in UTC, so the zone-less
    event time converts to Spark's timestamp type (which watermarks need)
    without shifting the wall-clock time.
    """
    timed = _timed(raw_stream).select(F.col("timestamp").cast("timestamp").alias("event_time"), "event_type")
    return (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "event_type",
            "events",
        )
    )


def activity_cube(raw_stream: DataFrame, keys: tuple[str, ...] = reports.CUBE_KEYS) -> DataFrame:
    """Running count of staged events per user and ``keys`` (by default region, platform, type).

    Regional activity alone needs only the region, which keeps its state
    table smaller; the headline figures need all three.
    """
    return reports.activity_cube(_staged(raw_stream), keys)


activity_by_region_from_cube = reports.activity_by_region_from_cube
kpi_summary_from_cube = reports.kpi_summary_from_cube


def _snapshot_writer(target: str, finish: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if finish is None:
            batch.write.mode("overwrite").parquet(target)
            return
        # The figures read the state snapshot in several branches; keep it
        # for the duration of the write instead of recomputing the batch.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            finish(batch).write.mode("overwrite").parquet(target)
        finally:
            batch.unpersist()

    return write


def start_snapshot_stream(
    aggregate: DataFrame,
    target: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, publishing each result as a Parquet snapshot.

    ``finish`` turns the aggregate's full current state into the published
    figure (for example regional activity from the count cube).  Re-running
    a micro-batch after a failure rewrites the same snapshot.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(target, finish))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _update_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(target)
        )

    return write


def start_windowed_stream(windowed: DataFrame, target: str, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Run the windowed counts in update mode; each micro-batch's changed windows are logged by epoch.

    Re-running a micro-batch replaces its own epoch's rows, so the log stays
    exact; ``read_windowed_counts`` folds it into the current counts.
    """
    writer = (
        windowed.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_update_writer(target))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_windowed_counts(spark, target: str) -> DataFrame:
    """Current count per (window, event type): the latest logged update of each."""
    log = spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, events bigint, epoch bigint"
    ).parquet(target)
    latest = F.max_by(F.struct("window_end", "events"), "epoch")
    return (
        log.groupBy("window_start", "event_type")
        .agg(latest.alias("v"))
        .select("window_start", "v.window_end", "event_type", "v.events")
    )


def _in_landing_order(files: DataFrame, listing: DataFrame) -> DataFrame:
    """``files`` (one row per file, named by ``batch``) with their ``place`` in landing order, from 1."""
    # One task sorts them: a row per file, not per event.
    place = F.row_number().over(Window.orderBy("landed_at", "batch"))
    return files.join(ingest.batch_listing(listing).select("batch", "landed_at"), "batch", "left").withColumn("place", place)


FILE_WINDOWS = (
    "window_start timestamp_ntz, event_type string, events bigint, late_events bigint, latest timestamp_ntz, epoch bigint"
)


def _file_windows_writer(target: str, listing: DataFrame, delay: str):
    log = _update_writer(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (
            batch.groupBy("batch", F.col("timestamp").cast("date").cast("timestamp_ntz").alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("latest"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            before = None
            if batch_id > 0:
                logged = spark.read.schema(FILE_WINDOWS).parquet(target).where(F.col("epoch") < batch_id)
                before = logged.agg(F.max("latest").cast("string")).first()[0]
            files = _in_landing_order(counts.groupBy("batch").agg(F.max("latest").alias("file_latest")), listing)
            earlier = F.max("file_latest").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
            # greatest() skips nulls: the very first file has no limit.
            seen = F.greatest(earlier, F.lit(before).cast("timestamp_ntz"))
            limits = files.select("batch", (seen - F.expr(f"INTERVAL {delay}")).alias("limit"))
            late = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 DAY") <= F.col("limit"), F.lit(False))
            log(
                counts.join(limits, "batch")
                .groupBy("window_start", "event_type")
                .agg(
                    F.sum(F.when(late, 0).otherwise(F.col("rows"))).alias("events"),
                    F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_events"),
                    F.max("latest").alias("latest"),
                ),
                batch_id,
            )
        finally:
            counts.unpersist()

    return write


def start_file_windows_stream(
    raw_stream: DataFrame, listing: DataFrame, target: str, checkpoint: str, delay: str = WATERMARK_DELAY
) -> StreamingQuery:
    """Daily counts per event type whose lateness limit moves on with every landed file.

    An event is late when its day had ended ``delay`` before the latest event
    time of all files that landed earlier.  ``windowed_daily_counts`` moves
    its limit once per micro-batch, so its result depends on how many files a
    micro-batch takes; here it doesn't.  ``listing`` says when each file
    landed.  Each micro-batch logs, by epoch, what it adds to the counts, the
    late events it left out and the latest time it saw, from which later ones
    go on; see ``read_file_windows`` and ``late_events_of_file_windows``.
    """
    return (
        _timed(raw_stream)
        .select("batch", "timestamp", "event_type")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_file_windows_writer(target, listing, delay))
        .start()
    )


def read_file_windows(spark, target: str) -> DataFrame:
    """Current count per (window, event type) logged by ``start_file_windows_stream``."""
    return (
        spark.read.schema(FILE_WINDOWS).parquet(target)
        .groupBy("window_start", "event_type")
        .agg(F.sum("events").alias("events"))
        .where(F.col("events") > 0)
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"), "event_type", "events")
    )


def late_events_of_file_windows(spark, target: str) -> int:
    """Number of events that ``start_file_windows_stream`` left out as late."""
    return spark.read.schema(FILE_WINDOWS).parquet(target).agg(F.coalesce(F.sum("late_events"), F.lit(0))).first()[0]


FILE_KPIS = (
    "batch string, place int, total_events bigint, top_event string, active_regions bigint, top_platform string, epoch bigint"
)


def _file_kpis_writer(target: str, listing: DataFrame, counted: str):
    log_counts, log_figures = _update_writer(counted), _update_writer(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = ["user_id", *reports.CUBE_KEYS]
        counts = batch.groupBy("batch", *keys).agg(F.count("event_id").alias("events")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log_counts(counts.groupBy(*keys).agg(F.sum("events").alias("events")), batch_id)
            files = _in_landing_order(counts.select("batch").distinct(), listing).select("batch", "place")
            cube = counts.join(files, "batch").select(*keys, "events", F.col("place").alias("step"))
            if batch_id > 0:
                logged = spark.read.schema(f"{', '.join(f'{k} string' for k in keys)}, events bigint, epoch bigint").parquet(counted)
                earlier = logged.where(F.col("epoch") < batch_id).groupBy(*keys).agg(F.sum("events").alias("events"))
                cube = cube.unionByName(earlier.withColumn("step", F.lit(0)))
            figures = reports.kpi_summary_by_step(cube).withColumnRenamed("step", "place")
            log_figures(files.join(figures, "place"), batch_id)
        finally:
            counts.unpersist()

    return write


def start_file_kpis_stream(raw_stream: DataFrame, listing: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Log the headline figures as they stand after each landed file, however many files a micro-batch takes.

    ``listing`` says when each file landed.  What the figures rest on, the
    event counts per user, region, platform and event type, is kept by epoch
    beside the stream's progress in ``checkpoint``; a micro-batch that is run
    again replaces its own.  See ``read_file_kpis``.
    """
    columns = ["batch", "event_id", "user_id", "metadata.region", F.col("metadata.device").alias("platform"), "event_type"]
    return (
        _staged(raw_stream)
        .select(*columns)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_file_kpis_writer(target, listing, f"{checkpoint.rstrip('/')}/counts"))
        .start()
    )


def read_file_kpis(spark, target: str) -> DataFrame:
    """One row: the headline figures after the last file logged by ``start_file_kpis_stream``."""
    last = F.max_by(F.struct("total_events", "top_event", "active_regions", "top_platform"), F.struct("epoch", "place"))
    return spark.read.schema(FILE_KPIS).parquet(target).agg(last.alias("v")).select(
        F.coalesce("v.total_events", F.lit(0)).alias("total_events"),
        F.coalesce("v.top_event", F.lit("N/A")).alias("top_event"),
        F.coalesce("v.active_regions", F.lit(0)).alias("active_regions"),
        F.coalesce("v.top_platform", F.lit("N/A")).alias("top_platform"),
    )


def start_timed_rows_stream(raw_stream: DataFrame, target: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Log the number of staged rows with a time, late ones included, of each micro-batch by epoch.

    The log survives restarts and re-runs of a micro-batch.  ``once`` counts
    what has landed so far and stops.
    """
    log = _update_writer(target)
    writer = (
        _timed(raw_stream).select("timestamp").writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: log(batch.agg(F.count(F.lit(1)).alias("rows")), batch_id))
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def dropped_late_rows(timed_rows: DataFrame, counts: DataFrame) -> int:
    """Number of rows that the watermark dropped as late.

    Every row with a time is either counted in a window or dropped, so this is
    the total of ``timed_rows`` (the log of ``start_timed_rows_stream``) minus
    the rows in ``counts`` (see ``read_windowed_counts``).  It is exact once
    both streams have read the same files.
    """
    seen = timed_rows.agg(F.sum("rows")).first()[0] or 0
    return int(seen) - int(counts.agg(F.sum("events")).first()[0] or 0)
