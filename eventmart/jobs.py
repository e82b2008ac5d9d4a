"""Runnable warehouse jobs over a folder of input tables.

Each function takes a session and the folder holding ``raw_events``,
``raw_batches`` and ``country_codes`` (Parquet data sets), and returns the
job's result as a DataFrame.  Jobs that write (staging, star schema, catalog
tables) write under a fresh folder inside the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import session as sessions
from eventmart.operators import approx, arrivals, breakdowns, conformed, disclosure, engagement, ingest, model, reports
from eventmart.plans import day_versions, incremental, staging, warehouse
from eventmart.sources import raw_json, synthetic
from eventmart.sources.tables import SourceTables


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    sessions.configure(spark)
    return SourceTables(spark, folder)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stage(_tables(spark, folder).raw_events())


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return model.fact_events(_staged(spark, folder))


# ---- validation -----------------------------------------------------------


def null_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw record count, records without an event id, and whether cleaning is needed."""
    return ingest.null_id_check(_tables(spark, folder).raw_events())


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records and counts of missing, unparsable and unknown values."""
    t = _tables(spark, folder)
    return ingest.batch_quality_report(t.raw_events(), t.raw_batches(), t.country_codes())


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once, with copies, versions and batches."""
    return ingest.duplicate_event_ids(_tables(spark, folder).raw_events())


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events timed over 30 days before their file landed, or after it."""
    t = _tables(spark, folder)
    return ingest.late_events(ingest.stage(t.raw_events()), t.raw_batches())


# ---- star schema ----------------------------------------------------------


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, event region) pairs with their segment."""
    return model.dim_users(_staged(spark, folder))


def dim_user_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, event region, device) triples."""
    return model.dim_user_platforms(_staged(spark, folder))


def events_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Facts joined to the user dimension, one row per matching pair."""
    staged = _staged(spark, folder)
    return reports.events_with_users(model.fact_events(staged), model.dim_users(staged))


def users_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per user segment."""
    return breakdowns.users_by_segment(model.dim_users(_staged(spark, folder)))


# ---- dashboard reports ----------------------------------------------------


def events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per event type, largest first."""
    return reports.events_by_type(_fact(spark, folder))


def _cube(spark: SparkSession, folder: str, keys: tuple[str, ...] = reports.CUBE_KEYS) -> DataFrame:
    """Event counts per user and ``keys``: one pass serves the user-join reports."""
    return reports.activity_cube(_staged(spark, folder), keys)


def _shared_cube(spark: SparkSession, folder: str, keys: tuple[str, ...]) -> DataFrame:
    """The count table written once for one call, for jobs that read it several times.

    Without it each branch would be optimized on its own and rescan the
    events; the table is smaller than the events it summarizes.  It lies in
    the checkpoint folder, so no later call can meet old figures.
    """
    cube = _cube(spark, folder, keys)
    sessions.shared_dir(spark)
    return cube.checkpoint()


def activity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per region through the user join, largest first."""
    return reports.activity_by_region_from_cube(_cube(spark, folder, ("region",)))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of total regional activity."""
    return reports.region_share(activity_by_region(spark, folder))


def daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per calendar day, oldest first."""
    return reports.daily_events(_fact(spark, folder))


def events_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per platform through the user-platform join, largest first."""
    return reports.events_by_platform_from_cube(_cube(spark, folder, ("region", "platform")))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per (user, region, platform) through the user-platform join."""
    return reports.user_activity_from_cube(_cube(spark, folder, ("region", "platform")))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest user-activity rows."""
    return reports.top_users(user_activity(spark, folder))


def total_events(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figure: number of fact events."""
    return reports.total_events(events_by_type(spark, folder))


def top_event(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figure: most frequent event type."""
    return reports.top_event(events_by_type(spark, folder))


def active_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figure: rows of the regional activity report."""
    return reports.active_regions(activity_by_region(spark, folder))


def top_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figure: platform with the most activity."""
    return reports.top_platform(events_by_platform(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline figures in one row."""
    # Type counts need one narrow column; the user-join figures need region
    # and platform per user, so the shared table leaves the event type out.
    cube = _shared_cube(spark, folder, ("region", "platform"))
    return reports.kpi_summary(
        reports.events_by_type(_fact(spark, folder)),
        reports.activity_by_region_from_cube(cube),
        reports.events_by_platform_from_cube(cube),
    )


# ---- event-level breakdowns -------------------------------------------------


def daily_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per calendar day and event type."""
    return breakdowns.daily_events_by_type(_fact(spark, folder))


def events_by_event_region(spark: SparkSession, folder: str) -> DataFrame:
    """Events and users per region recorded on the event."""
    return breakdowns.events_by_event_region(_staged(spark, folder))


def events_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Events per device recorded on the event."""
    return breakdowns.events_by_device(_staged(spark, folder))


def top_users_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 users with the most events."""
    return breakdowns.top_users_by_events(_fact(spark, folder))


def events_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Events and users per continent of the event's region."""
    t = _tables(spark, folder)
    return breakdowns.events_by_continent(ingest.stage(t.raw_events()), t.country_codes())


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per calendar day."""
    return breakdowns.daily_active_users(_fact(spark, folder))


def user_region_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: events, distinct regions and contribution to regional activity."""
    return breakdowns.user_region_spread(_staged(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: events, first and last event time, active days."""
    return breakdowns.user_activity_span(_fact(spark, folder))


def late_events_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: timed events and how many are late or in the future."""
    t = _tables(spark, folder)
    return breakdowns.late_events_by_batch(ingest.stage(t.raw_events()), t.raw_batches())


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each day's events had landed a given number of days later."""
    return arrivals.daily_completeness(_staged(spark, folder), _tables(spark, folder).raw_batches())


def estimate_recent_days(spark: SparkSession, folder: str) -> DataFrame:
    """The final event count to expect of recent days, whose events are still arriving."""
    return arrivals.estimate_recent_days(_staged(spark, folder), _tables(spark, folder).raw_batches())


# ---- documented values --------------------------------------------------------


def conform_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events with accounts, event types, devices and regions in their documented spelling."""
    return conformed.conform_events(_staged(spark, folder), _tables(spark, folder).country_codes())


def dim_users_home(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user with a home region, so that regional reports count each event once."""
    return conformed.dim_users_home(_staged(spark, folder))


def publish_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly activity by event type and area, without figures that rest on fewer than 10 users."""
    return disclosure.publish_activity(_staged(spark, folder), _tables(spark, folder).country_codes())


# ---- engagement ---------------------------------------------------------------


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits, separated by more than 30 minutes without an event."""
    return engagement.user_sessions(_fact(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's new users who are active in later weeks."""
    return engagement.retention_cohorts(_fact(spark, folder))


def weekly_top_content(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 pieces of content that reached the most users in each week."""
    return engagement.weekly_top_content(_fact(spark, folder))


# ---- approximate figures ----------------------------------------------------


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_daily_active_users(_fact(spark, folder))


def approx_distinct_users_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per event region."""
    return approx.approx_distinct_users_by_region(_staged(spark, folder))


def approx_events_per_user_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of events per user."""
    return approx.approx_events_per_user_percentiles(_fact(spark, folder))


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users with any event."""
    return approx.approx_active_users(_fact(spark, folder))


def approx_weekly_users_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per week and event region, merged from daily sketches."""
    return approx.approx_weekly_users_by_region(approx.daily_region_user_sketches(_staged(spark, folder)))


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per month, merged from daily sketches."""
    return approx.approx_monthly_active_users(approx.daily_user_sketches(_fact(spark, folder)))


# ---- writing jobs -------------------------------------------------------------


def _stage_to(spark: SparkSession, folder: str) -> str:
    """Stage the folder's raw records into a fresh staging data set; returns its path."""
    path = sessions.scratch_path(spark, "staging")
    staging.stage_events(_tables(spark, folder).raw_events(), path)
    return path


def _star_from(spark: SparkSession, folder: str) -> str:
    star_dir = sessions.scratch_path(spark, "star")
    warehouse.build_star_schema(staging.read_staging(spark, _stage_to(spark, folder)), star_dir)
    return star_dir


def _published(spark: SparkSession, folder: str) -> str:
    database = "eventmart_" + uuid.uuid4().hex[:12]
    warehouse.load_warehouse(
        spark, _star_from(spark, folder), database, location=sessions.scratch_path(spark, "catalog")
    )
    return database


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and stage all raw records; returns the staging data set written."""
    return staging.read_staging(spark, _stage_to(spark, folder))


def stage_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage without failing; returns the records set aside, with the reason."""
    staged_path = sessions.scratch_path(spark, "staging")
    quarantine_path = sessions.scratch_path(spark, "quarantine")
    staging.stage_events_with_quarantine(_tables(spark, folder).raw_events(), staged_path, quarantine_path)
    return spark.read.parquet(quarantine_path)


def stage_events_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every listed batch not staged before, in landing order; returns the staging data set."""
    t = _tables(spark, folder)
    path = sessions.scratch_path(spark, "staging-incremental")
    staging.stage_new_batches(t.raw_events(), t.raw_batches(), path)
    return staging.read_staging(spark, path)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, then write the fact table and user dimensions; returns the fact table written."""
    return warehouse.read_star_table(spark, _star_from(spark, folder), "fact_events")


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, model and publish the star schema in a fresh database; returns its tables and sizes."""
    return warehouse.list_tables(spark, _published(spark, folder))


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse, then recompute the five reports and headline figures; returns their sizes."""
    found = warehouse.refresh_reports(spark, _published(spark, folder))
    return found.saved(sessions.scratch_path(spark, "reports")).sizes()


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish events and users for every combination of the dashboard's filters; returns the table."""
    database = "eventmart_" + uuid.uuid4().hex[:12]
    return warehouse.publish_activity_cube(_staged(spark, folder), database, sessions.scratch_path(spark, "catalog"))


def partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Reload days batch by batch in landing order, then all days with all facts; returns rows per day."""
    t = _tables(spark, folder)
    path = sessions.scratch_path(spark, "fact-by-day")
    day_versions.write_rows(model.fact_events(ingest.stage(t.raw_events()), "batch"), path)
    day_versions.reload_days_by_batch(spark, path, t.raw_batches())
    day_versions.reload_all_days(spark, path)
    return day_versions.read_days(spark, path).groupBy("date_key").agg(F.count(F.lit(1)).alias("rows"))


def _merged(spark: SparkSession, folder: str) -> str:
    t = _tables(spark, folder)
    fact = model.fact_events(ingest.stage(t.raw_events()), "batch")
    target = sessions.scratch_path(spark, "fact-merged")
    incremental.merge_fact_batches(fact, t.raw_batches(), target)
    return target


def upsert_fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged batches into a fact table keyed by event id; returns the merged table."""
    return incremental.read_merged_facts(spark, _merged(spark, folder))


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged batches, then list every version of each event with the time it was valid."""
    return incremental.event_history(spark, _merged(spark, folder))


def land_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Land every batch as a JSON file in its listed layout; returns records per file."""
    t = _tables(spark, folder)
    return raw_json.land_raw_batches(
        t.raw_events(),
        t.raw_batches(),
        sessions.scratch_path(spark, "landing"),
        sessions.scratch_path(spark, "landing-summary"),
    )


def synthetic_events(spark: SparkSession, folder: str) -> DataFrame:
    """As many seeded synthetic events as the landed feed holds, with regions from the code lookup."""
    t = _tables(spark, folder)
    return synthetic.synthetic_events(
        spark,
        t.country_codes(),
        num_events=t.raw_events().count(),
        num_users=50,
        max_age_days=30,
        seed=42,
        as_of=synthetic.DEFAULT_AS_OF,
    )
