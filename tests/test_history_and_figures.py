"""Event history, the activity cube, estimates and published figures on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from eventmart.operators import arrivals, cube, disclosure, ingest, model
from eventmart.plans import incremental
from tests.compare import as_multiset
from tests.test_reports import RAW_DDL

LISTING = "batch string, landed_at timestamp_ntz, layout string"


def staged(spark, rows):
    return ingest.stage(spark.createDataFrame(rows, RAW_DDL))


def test_history_gives_the_merged_table_of_every_moment(spark, scratch):
    draw = random.Random(6)
    # Files c and d land at the same time.
    days = {"a": 1, "b": 2, "c": 3, "d": 3, "e": 4}
    rows = [(f"e{draw.randrange(12)}", draw.choice(["u", None]), draw.choice(["like", "post"]), "c", None, None, draw.choice("abcde")) for _ in range(60)]
    rows.append(("only", "u", "like", "c", "2026-01-01", None, "b"))
    listing = spark.createDataFrame([(name, dt.datetime(2026, 1, day), "array") for name, day in days.items()], LISTING)
    facts = model.fact_events(staged(spark, rows), "batch")
    target = os.path.join(scratch, "merged")
    assert incremental.event_history(spark, target).collect() == []
    for day in sorted(set(days.values())):
        moment = dt.datetime(2026, 1, day)
        incremental.merge_fact_batches(facts, listing.where(listing.landed_at <= moment), target)
        found = [tuple(row) for row in incremental.event_history(spark, target).collect()]
        current = as_multiset(incremental.read_merged_facts(spark, target).collect())
        assert as_multiset(row[:6] for row in found if row[7] is None) == current
        if day > 1:
            assert as_multiset(row[:6] for row in found if row[6] < moment and (row[7] is None or row[7] >= moment)) == before
        before = current
    assert incremental.merge_fact_batches(facts, listing, target) == 0
    assert as_multiset(incremental.event_history(spark, target).collect()) == as_multiset(found)
    by_time = sorted((row for row in found if row[0] == "e1"), key=lambda row: row[6])
    assert all(old[7] == new[6] and old[:6] != new[:6] for old, new in zip(by_time, by_time[1:]))


def test_history_passes_events_with_one_version_without_a_shuffle(spark, scratch):
    rows = [(f"e{number}", "u", "like", "c", None, None, batch) for batch in "ab" for number in range(3 if batch == "b" else 50)]
    listing = spark.createDataFrame([("a", dt.datetime(2026, 1, 1), "array"), ("b", dt.datetime(2026, 1, 2), "array")], LISTING)
    target = os.path.join(scratch, "merged")
    incremental.merge_fact_batches(model.fact_events(staged(spark, rows), "batch"), listing, target)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = incremental.event_history(spark, target)
        assert history.count() == 50
        assert "SortMergeJoin" not in history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_cube_adds_up_each_choice_of_filters_by_itself(spark):
    """No task holds the groups of all choices at once."""
    found = cube.activity_cube(staged(spark, [("1", "u", "like", "c", None, ("Web", None), "b")]))
    assert found.count() == 16
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_cube_tells_open_filters_from_null_values_and_has_a_total_without_events(spark):
    rows = [("1", "u", "like", "c", None, ("Web", None), "b"), ("2", "u", "like", "c", None, None, "b"), ("3", None, None, "c", "2026-03-01", None, "b")]
    found = {tuple(row)[:5]: tuple(row)[5:] for row in cube.activity_cube(staged(spark, rows)).collect()}
    assert found["", None, None, None, None] == (3, 1)
    assert found["region", None, None, None, None] == (3, 1)
    assert found["event_type", None, None, None, None] == (1, 0)
    assert found["device", None, None, None, "Web"] == (1, 1)
    assert found["date,event_type,region,device", None, "like", None, None] == (1, 1)
    assert [tuple(row) for row in cube.activity_cube(staged(spark, rows).limit(0)).collect()] == [("", None, None, None, None, 0, 0)]


def test_estimates_follow_settled_days_only(spark):
    listing = spark.createDataFrame([("a", dt.datetime(2026, 3, 1), "array"), ("b", dt.datetime(2026, 3, 4), "array"), ("c", dt.datetime(2026, 4, 5, 9), "array")], LISTING)
    timed = [("2026-03-01", "a"), ("2026-03-01", "b"), ("2026-03-01", "b"), ("2026-03-01", "c"), ("2026-02-01", "a"), ("2026-04-04", "c"), ("2026-04-02T23:00", "c"), ("2026-04-07", "c"), (None, "c")]
    events = staged(spark, [("e", "u", "like", "c", at, None, batch) for at, batch in timed])
    found = {str(row[0]): tuple(row)[1:] for row in arrivals.estimate_recent_days(events, listing).collect()}
    assert found == {
        "2026-03-01": (4, 35, True, 1.0, 4.0),
        "2026-02-01": (1, 63, True, 1.0, 1.0),
        "2026-04-04": (1, 1, False, 0.25, 4.0),
        "2026-04-02": (1, 3, False, 0.75, 1 / 0.75),
        "2026-04-07": (1, -2, False, 0.0, None),
    }
    recent = arrivals.estimate_recent_days(events.where("batch = 'c' and timestamp > '2026-04-01'"), listing).collect()
    assert len(recent) == 3 and all(row.expected_share is None and row.estimate is None for row in recent)
    assert arrivals.estimate_recent_days(events, listing.limit(0)).collect() == []


def test_small_groups_move_up_and_the_rest_is_withheld(spark):
    codes = spark.createDataFrame([("FR", "France", "Europe"), ("DE", "Germany", "Europe"), ("US", "United States", "America")], "code string, name string, continent string")
    # Three users for a figure here: two French and one German one make a European figure.
    users = [("US", "a"), ("US", "b"), ("US", "c"), ("US", " C "), ("FR", "a"), ("FR", "b"), ("DE", "d"), ("XX", "a"), (None, "b"), ("US", " "), ("US", None)]
    rows = [("e", user, None, "c", "2026-03-05", ("Web", region), "b") for region, user in users]
    found = disclosure.publish_activity(staged(spark, rows), codes, 3).collect()
    monday = dt.date(2026, 3, 2)
    assert as_multiset(found) == as_multiset([(monday, None, "country", "US", 4, 3), (monday, None, "continent", "Europe", 3, 3)])
