"""Dashboard reports and headline figures over the star schema.

Reports that go through a user dimension keep the join's fan-out (see
``eventmart.operators.model``), but never materialise it: facts are first
reduced to one count per user, and only those counts meet the dimension.
The join then emits at most one row per dimension row instead of one per
event and region, and a very active user costs one row, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.labels import headline_label
from eventmart.functions.time import calendar_date
from eventmart.operators.ingest import STAGED_EVENTS_SQL
from eventmart.operators.joins import spread_if_narrow

TOP_K = 20


def _per_user_events(fact: DataFrame) -> DataFrame:
    """Fact rows per non-null user; partial aggregation absorbs heavy users."""
    return fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("event_id").alias("_n"))


def events_by_type(fact: DataFrame) -> DataFrame:
    """Fact rows per event type, largest first."""
    return (
        fact.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("event_type"))
    )


def events_with_users(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Facts joined to ``dim_users`` on exact user id, keeping the fan-out.

    This is the raw many-to-many join; reports aggregate below it instead of
    calling it.  Adaptive execution splits the partition of a very active
    user across tasks; an input stored in fewer splits than there are cores
    is spread first, because the join multiplies its rows.
    """
    return spread_if_narrow(fact).join(users.where(F.col("user_id").isNotNull()), "user_id").select(
        "event_id", "user_id", "event_type", "content_id", "event_time", "date_key", "region", "user_segment"
    )


def activity_by_region(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Activity per dimension region through the user join, largest first."""
    return activity_by_region_for(_per_user_events(fact), users)


def activity_by_region_for(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Regional activity from per-user event counts (``user_id``, ``_n``)."""
    return (
        users.where(F.col("user_id").isNotNull())
        .select("user_id", "region")
        .join(per_user, "user_id")
        .groupBy("region")
        .agg(F.sum("_n").cast("bigint").alias("activity"))
        .orderBy(F.desc("activity"), F.asc_nulls_last("region"))
    )


def region_share(activity: DataFrame) -> DataFrame:
    """Each region's fraction of total activity, in the report's order.

    The total is a scalar subquery of the same plan, so every evaluation
    reads the input afresh.  Without any activity there are no rows.
    """
    total = activity.agg(F.sum("activity").cast("double")).scalar()
    shares = activity.select("region", "activity", F.try_divide(F.col("activity").cast("double"), total).alias("share"))
    return shares.where("share is not null").orderBy(F.desc("activity"), F.asc_nulls_last("region"))


def daily_events(fact: DataFrame) -> DataFrame:
    """Fact rows per calendar day, oldest first; a null time is one null day."""
    return (
        fact.groupBy(calendar_date(F.col("event_time")).alias("date"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.asc_nulls_last("date"))
    )


def events_by_platform(fact: DataFrame, platforms: DataFrame) -> DataFrame:
    """Activity per platform through the user-platform join, largest first."""
    return events_by_platform_for(_per_user_events(fact), platforms)


def events_by_platform_for(per_user: DataFrame, platforms: DataFrame) -> DataFrame:
    """Platform activity from per-user event counts (``user_id``, ``_n``)."""
    return (
        platforms.where(F.col("user_id").isNotNull())
        .select("user_id", "platform")
        .join(per_user, "user_id")
        .groupBy("platform")
        .agg(F.sum("_n").cast("bigint").alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("platform"))
    )


def user_activity(fact: DataFrame, platforms: DataFrame) -> DataFrame:
    """Activity per (user, region, platform) through the user-platform join.

    The dimension is distinct, so each of a user's rows carries the user's
    whole fact count.
    """
    return user_activity_for(_per_user_events(fact), platforms)


def user_activity_for(per_user: DataFrame, platforms: DataFrame) -> DataFrame:
    """User activity rows from per-user event counts (``user_id``, ``_n``)."""
    return (
        platforms.where(F.col("user_id").isNotNull())
        .join(per_user, "user_id")
        .select("user_id", "region", "platform", F.col("_n").cast("bigint").alias("events"))
    )


def top_users(activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest user-activity rows (rows, not distinct users)."""
    return activity.orderBy(
        F.desc("events"),
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("region"),
        F.asc_nulls_last("platform"),
    ).limit(k)


def _first_label(report: DataFrame, label: str, measure: str) -> DataFrame:
    """The label of a report's first row (measure descending, label ascending, nulls last)."""
    order = F.struct(
        (-F.col(measure)).alias("m"), F.col(label).isNull().alias("n"), F.col(label).alias("l")
    )
    return report.agg(F.min_by(F.col(label), order).alias(label))


def total_events(by_type: DataFrame) -> DataFrame:
    """One row: the sum of the per-type counts, 0 when empty."""
    return by_type.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_events"))


def top_event(by_type: DataFrame) -> DataFrame:
    """One row: the most frequent event type, upper-cased, or ``N/A``."""
    return _first_label(by_type, "event_type", "count").select(
        headline_label(F.col("event_type")).alias("top_event")
    )


def active_regions(activity: DataFrame) -> DataFrame:
    """One row: the number of rows of the regional activity report."""
    return activity.agg(F.count(F.lit(1)).alias("active_regions"))


def top_platform(by_platform: DataFrame) -> DataFrame:
    """One row: the platform with the most activity, upper-cased, or ``N/A``."""
    return _first_label(by_platform, "platform", "events").select(
        headline_label(F.col("platform")).alias("top_platform")
    )


def kpi_summary(by_type: DataFrame, activity: DataFrame, by_platform: DataFrame) -> DataFrame:
    """The four headline figures in one row.

    Each figure is a one-row global aggregate; they are stacked and folded
    into one row by a final aggregate instead of being cross-joined.
    """
    parts = (
        total_events(by_type)
        .select(F.lit("total_events").alias("k"), F.col("total_events").alias("n"), F.lit(None).cast("string").alias("s"))
        .unionByName(top_event(by_type).select(F.lit("top_event").alias("k"), F.lit(None).cast("bigint").alias("n"), F.col("top_event").alias("s")))
        .unionByName(active_regions(activity).select(F.lit("active_regions").alias("k"), F.col("active_regions").alias("n"), F.lit(None).cast("string").alias("s")))
        .unionByName(top_platform(by_platform).select(F.lit("top_platform").alias("k"), F.lit(None).cast("bigint").alias("n"), F.col("top_platform").alias("s")))
    )
    return parts.agg(
        F.max(F.when(F.col("k") == "total_events", F.col("n"))).cast("bigint").alias("total_events"),
        F.max(F.when(F.col("k") == "top_event", F.col("s"))).alias("top_event"),
        F.max(F.when(F.col("k") == "active_regions", F.col("n"))).cast("bigint").alias("active_regions"),
        F.max(F.when(F.col("k") == "top_platform", F.col("s"))).alias("top_platform"),
    )


# ---- the fact-side reports from one summary of the fact table ------------------
#
# Over warehouse tables the dimensions hold region and platform, and the fact
# table holds everything else.  One pass over the facts, grouped by user,
# event type and day, yields every fact-side number the reports need: type
# counts, daily counts and per-user counts.  Kept on the executors, that
# summary replaces six scans of the fact table with one.


def summarize_facts(fact: DataFrame) -> DataFrame:
    """Fact rows and non-null event ids per (user, event type, calendar day)."""
    return fact.groupBy("user_id", "event_type", calendar_date(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("event_id").alias("ids")
    )


def events_by_type_from_summary(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("event_type")
        .agg(F.sum("rows").cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("event_type"))
    )


def daily_events_from_summary(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("date")
        .agg(F.sum("rows").cast("bigint").alias("events"))
        .orderBy(F.asc_nulls_last("date"))
    )


def per_user_from_summary(summary: DataFrame) -> DataFrame:
    """Per-user event counts (``user_id``, ``_n``) for the user-join reports."""
    return summary.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("ids").alias("_n"))


# ---- the same reports from one aggregated count table --------------------------
#
# When facts and dimensions both come from the same staged events, one pass
# over the events can produce everything the user-join reports need: the
# number of events per (user, region, platform, event type).  The dimensions
# are its distinct projections and a user's event count is the sum of its
# rows, so the reports below equal their fact-and-dimension forms while the
# events are read and shuffled once.  The table is also the state of the live
# (streaming) versions of these reports.


CUBE_KEYS = ("region", "platform", "event_type")
_CUBE_COLUMNS = {"region": "metadata.region", "platform": "metadata.device", "event_type": "event_type"}


def activity_cube(staged: DataFrame, keys: tuple[str, ...] = CUBE_KEYS) -> DataFrame:
    """Events per user and ``keys`` (by default region, platform and event type).

    A report that needs fewer keys asks for fewer, so its first shuffle
    carries fewer groups.
    """
    return staged.groupBy("user_id", *[F.col(_CUBE_COLUMNS[k]).alias(k) for k in keys]).agg(
        F.count("event_id").alias("events")
    )


def _cube_users(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("user_id").isNotNull())


def _with_user_total(cube: DataFrame, *keys: str) -> DataFrame:
    """Distinct (user, *keys) rows of the cube, each with the user's total event count.

    The total is a window sum over the user's rows, so the whole report is
    one chain of aggregations with no join; a very active user's window holds
    one row per distinct key, not one per event.
    """
    rows = _cube_users(cube).groupBy("user_id", *keys).agg(F.sum("events").alias("_e"))
    return rows.withColumn("_n", F.sum("_e").over(Window.partitionBy("user_id")))


def events_by_type_from_cube(cube: DataFrame) -> DataFrame:
    return (
        cube.groupBy("event_type")
        .agg(F.sum("events").cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("event_type"))
    )


def activity_by_region_from_cube(cube: DataFrame) -> DataFrame:
    return (
        _with_user_total(cube, "region")
        .groupBy("region")
        .agg(F.sum("_n").cast("bigint").alias("activity"))
        .orderBy(F.desc("activity"), F.asc_nulls_last("region"))
    )


def events_by_platform_from_cube(cube: DataFrame) -> DataFrame:
    return (
        _with_user_total(cube, "region", "platform")
        .groupBy("platform")
        .agg(F.sum("_n").cast("bigint").alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("platform"))
    )


def user_activity_from_cube(cube: DataFrame) -> DataFrame:
    return _with_user_total(cube, "region", "platform").select(
        "user_id", "region", "platform", F.col("_n").cast("bigint").alias("events")
    )


def kpi_summary_from_cube(cube: DataFrame) -> DataFrame:
    return kpi_summary(
        events_by_type_from_cube(cube), activity_by_region_from_cube(cube), events_by_platform_from_cube(cube)
    )


def _leader_order(value, label: str):
    """Sorts as reports do: largest value first, then by label, nulls last."""
    return F.struct((-value).alias("m"), F.col(label).isNull().alias("n"), F.col(label).alias("l"))


def kpi_summary_by_step(cube: DataFrame) -> DataFrame:
    """The headline figures as they stood after each step of a cube whose events arrived in steps.

    ``cube`` is an activity cube with a further column ``step``, an integer:
    the events that this step added.  There is one row for each step that
    added any.  All counts only grow.  So the largest count at a step is the
    largest that any label had reached by then, and only labels that change
    at a step need a row for it.
    """
    so_far = Window.orderBy("step")
    types = (
        cube.groupBy("event_type", "step")
        .agg(F.sum("events").alias("added"))
        .withColumn("count", F.sum("added").over(Window.partitionBy("event_type").orderBy("step")))
        .groupBy("step")
        .agg(F.sum("added").alias("added"), F.min(_leader_order(F.col("count"), "event_type")).alias("type"))
    )
    users = _cube_users(cube)
    regions = users.groupBy("region").agg(F.min("step").alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias("regions"))
    # Each (region, platform) of a user carries all of the user's events: the
    # earlier ones from the step that first shows it, later ones as they come.
    shown = (
        users.groupBy("user_id", "region", "platform")
        .agg(F.min("step").alias("since"))
        .groupBy("user_id", "platform", "since")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    platforms = (
        users.groupBy("user_id", "step")
        .agg(F.sum("events").alias("events"))
        .join(shown, "user_id")
        .groupBy("platform", F.greatest("step", "since").alias("step"))
        .agg(F.sum(F.col("events") * F.col("rows")).alias("added"))
        .withColumn("activity", F.sum("added").over(Window.partitionBy("platform").orderBy("step")))
        .groupBy("step")
        .agg(F.min(_leader_order(F.col("activity"), "platform")).alias("platform"))
    )
    # From here on there is one row per step.
    return types.join(regions, "step", "left").join(platforms, "step", "left").select(
        "step",
        F.sum("added").over(so_far).cast("bigint").alias("total_events"),
        headline_label(F.min("type").over(so_far)["l"]).alias("top_event"),
        F.coalesce(F.sum("regions").over(so_far), F.lit(0)).cast("bigint").alias("active_regions"),
        headline_label(F.min("platform").over(so_far)["l"]).alias("top_platform"),
    )


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

_WITH_STAR = (
    "WITH "
    + STAGED_EVENTS_SQL
    + """,
fact AS (SELECT event_id, user_id, event_type, content_id, timestamp AS event_time,
                strftime(timestamp, '%Y%m%d') AS date_key FROM staged),
dim_users AS (SELECT user_id, region,
                     CASE WHEN region = 'US' THEN 'Domestic' ELSE 'International' END AS user_segment
              FROM (SELECT DISTINCT user_id, metadata.region AS region FROM staged)),
dim_user_platforms AS (SELECT DISTINCT user_id, metadata.region AS region, metadata.device AS platform FROM staged),
by_type AS (SELECT event_type, count(*) AS count FROM fact GROUP BY event_type),
by_region AS (SELECT u.region, count(f.event_id) AS activity
              FROM fact f JOIN dim_users u ON f.user_id = u.user_id GROUP BY u.region),
by_platform AS (SELECT u.platform, count(f.event_id) AS events
                FROM fact f JOIN dim_user_platforms u ON f.user_id = u.user_id GROUP BY u.platform),
user_activity AS (SELECT u.user_id, u.region, u.platform, count(f.event_id) AS events
                  FROM fact f JOIN dim_user_platforms u ON f.user_id = u.user_id GROUP BY 1, 2, 3)
"""
)

EVENTS_BY_TYPE_SQL = _WITH_STAR + "SELECT * FROM by_type ORDER BY count DESC, event_type ASC NULLS LAST"

ACTIVITY_BY_REGION_SQL = _WITH_STAR + "SELECT * FROM by_region ORDER BY activity DESC, region ASC NULLS LAST"

EVENTS_WITH_USERS_SQL = _WITH_STAR + (
    "SELECT f.event_id, f.user_id, f.event_type, f.content_id, f.event_time, f.date_key, u.region, u.user_segment"
    " FROM fact f JOIN dim_users u ON f.user_id = u.user_id"
)

REGION_SHARE_SQL = _WITH_STAR + (
    "SELECT region, activity, activity / sum(activity) OVER () AS share"
    " FROM by_region ORDER BY activity DESC, region ASC NULLS LAST"
)

DAILY_EVENTS_SQL = _WITH_STAR + (
    "SELECT CAST(event_time AS DATE) AS date, count(*) AS events FROM fact GROUP BY 1 ORDER BY 1 ASC NULLS LAST"
)

EVENTS_BY_PLATFORM_SQL = _WITH_STAR + "SELECT * FROM by_platform ORDER BY events DESC, platform ASC NULLS LAST"

USER_ACTIVITY_SQL = _WITH_STAR + "SELECT * FROM user_activity"

TOP_USERS_SQL = _WITH_STAR + (
    "SELECT * FROM user_activity"
    " ORDER BY events DESC, user_id ASC NULLS LAST, region ASC NULLS LAST, platform ASC NULLS LAST LIMIT 20"
)

TOTAL_EVENTS_SQL = _WITH_STAR + "SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total_events FROM by_type"

TOP_EVENT_SQL = _WITH_STAR + (
    "SELECT coalesce(upper((SELECT event_type FROM by_type"
    " ORDER BY count DESC, event_type ASC NULLS LAST LIMIT 1)), 'N/A') AS top_event"
)

ACTIVE_REGIONS_SQL = _WITH_STAR + "SELECT count(*) AS active_regions FROM by_region"

TOP_PLATFORM_SQL = _WITH_STAR + (
    "SELECT coalesce(upper((SELECT platform FROM by_platform"
    " ORDER BY events DESC, platform ASC NULLS LAST LIMIT 1)), 'N/A') AS top_platform"
)

KPI_SUMMARY_SQL = _WITH_STAR + """
SELECT (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM by_type) AS total_events,
       coalesce(upper((SELECT event_type FROM by_type ORDER BY count DESC, event_type ASC NULLS LAST LIMIT 1)),
                'N/A') AS top_event,
       (SELECT count(*) FROM by_region) AS active_regions,
       coalesce(upper((SELECT platform FROM by_platform ORDER BY events DESC, platform ASC NULLS LAST LIMIT 1)),
                'N/A') AS top_platform"""
