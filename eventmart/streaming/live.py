"""The live dashboard: every streaming figure over the same landing folders.

One call starts the staging stream and the live figures, each as its own
query with its own checkpoint under ``checkpoint_root`` and its own output
under ``output_root``; restarting with the same roots resumes every query
where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventmart.schemas import STAGED_EVENT
from eventmart.streaming import dashboards, sources
from eventmart.streaming import staging as stream_staging

@dataclass
class LiveDashboard:
    spark: SparkSession
    output_root: str
    queries: dict[str, StreamingQuery]

    def path(self, figure: str) -> str:
        return f"{self.output_root.rstrip('/')}/{figure}"

    def process_all_available(self) -> None:
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def read(self, figure: str) -> DataFrame:
        """The figure's current published result."""
        if figure == "staged_events":
            return self.spark.read.schema(STAGED_EVENT).parquet(self.path(figure))
        if figure == "windowed_daily_events":
            return dashboards.read_windowed_counts(self.spark, self.path(figure))
        return self.spark.read.parquet(self.path(figure))

    def late_rows(self) -> int:
        """Rows that the windowed daily counts dropped as late."""
        return dashboards.dropped_late_rows(self.read("timed_rows"), self.read("windowed_daily_events"))


def start_live_dashboard(
    spark: SparkSession,
    output_root: str,
    checkpoint_root: str,
    array_folder: str | None = None,
    lines_folder: str | None = None,
) -> LiveDashboard:
    """Start staging and every live figure over files landing in the given folders."""
    out = output_root.rstrip("/")
    cp = checkpoint_root.rstrip("/")

    def stream() -> DataFrame:
        return sources.raw_event_stream(spark, array_folder, lines_folder)

    queries = {
        "staged_events": stream_staging.start_staging_stream(stream(), f"{out}/staged_events", f"{cp}/staged_events"),
        "events_by_type": dashboards.start_snapshot_stream(
            dashboards.events_by_type_counts(stream()), f"{out}/events_by_type", f"{cp}/events_by_type"
        ),
        "events_by_device": dashboards.start_snapshot_stream(
            dashboards.events_by_device_counts(stream()), f"{out}/events_by_device", f"{cp}/events_by_device"
        ),
        "daily_events": dashboards.start_snapshot_stream(
            dashboards.daily_event_counts(stream()), f"{out}/daily_events", f"{cp}/daily_events"
        ),
        "windowed_daily_events": dashboards.start_windowed_stream(
            dashboards.windowed_daily_counts(stream()), f"{out}/windowed_daily_events", f"{cp}/windowed_daily_events"
        ),
        "timed_rows": dashboards.start_timed_rows_stream(stream(), f"{out}/timed_rows", f"{cp}/timed_rows"),
        "activity_by_region": dashboards.start_snapshot_stream(
            dashboards.activity_cube(stream(), ("region",)),
            f"{out}/activity_by_region",
            f"{cp}/activity_by_region",
            finish=dashboards.activity_by_region_from_cube,
        ),
        "kpi_summary": dashboards.start_snapshot_stream(
            dashboards.activity_cube(stream()),
            f"{out}/kpi_summary",
            f"{cp}/kpi_summary",
            finish=dashboards.kpi_summary_from_cube,
        ),
    }
    return LiveDashboard(spark, out, queries)
