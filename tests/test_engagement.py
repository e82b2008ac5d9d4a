"""Sessions, cohorts, top content, completeness and conformed values on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventmart.operators import arrivals, conformed, engagement, ingest, model
from tests.compare import as_multiset
from tests.test_reports import RAW_DDL

AT = dt.datetime(2026, 3, 1, 23, 45)
TICK = dt.timedelta(microseconds=1)


def facts(spark, rows):
    """Facts from (user, time or None, content)."""
    raw = [("e", user, "like", content, None if at is None else at.isoformat(), None, "b") for user, at, content in rows]
    return model.fact_events(ingest.stage(spark.createDataFrame(raw, RAW_DDL)))


def test_a_session_goes_on_at_exactly_the_gap_and_over_midnight(spark):
    gap = engagement.SESSION_GAP
    times = [AT, AT + gap, AT + gap, AT + 2 * gap, AT + 3 * gap + TICK, dt.datetime(1969, 12, 31, 23, 50), dt.datetime(1970, 1, 1, 0, 20)]
    rows = [("u", at, "c") for at in times] + [("U", AT, "c"), (None, AT, "c"), ("u", None, "c")]
    found = sorted(map(tuple, engagement.user_sessions(facts(spark, rows)).collect()))
    assert found == [("U", AT, AT, 1), ("u", times[5], times[6], 2), ("u", AT, AT + 2 * gap, 4), ("u", times[4], times[4], 1)]


def test_sessions_match_a_plain_version_for_any_gap(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["hot", "hot", "a", "b"]), AT + dt.timedelta(seconds=draw.randrange(40_000)), "c") for _ in range(600)]
    for gap in (dt.timedelta(seconds=7), dt.timedelta(minutes=3), dt.timedelta(hours=2)):
        expected = []
        for user in ("hot", "a", "b"):
            last = None
            for at in sorted(at for own, at, _ in rows if own == user):
                if last is None or at - last > gap:
                    expected.append([user, at, at, 0])
                expected[-1][2:] = [at, expected[-1][3] + 1]
                last = at
        assert as_multiset(engagement.user_sessions(facts(spark, rows), gap).collect()) == as_multiset(expected)


def test_cohorts_count_users_once_and_skip_idle_weeks(spark):
    monday = dt.datetime(2026, 3, 2)
    week = dt.timedelta(days=7)
    rows = [("u", monday, "c"), ("u", monday - TICK + week, "c"), ("u", monday + 2 * week, "c"), ("v", monday, "c"), ("w", monday - TICK, "c")]
    found = engagement.retention_cohorts(facts(spark, rows + rows))
    day = monday.date()
    assert sorted(map(tuple, found.collect())) == [(day - week, 0, 1, 1, 1.0), (day, 0, 2, 2, 1.0), (day, 2, 2, 1, 0.5)]


def test_top_content_breaks_ties_by_events_then_id(spark):
    rows = [("u", AT, "b"), (None, AT, "b"), ("u", AT, "a"), ("v", AT, "d"), ("v", AT, "é"), ("u", AT, "z"), ("v", AT, "z"), ("v", AT, None), ("v", None, "n")]
    found = engagement.weekly_top_content(facts(spark, rows), k=4).orderBy("rank").collect()
    assert [tuple(row)[1:] for row in found] == [(1, "z", 2, 2), (2, "b", 1, 2), (3, "a", 1, 1), (4, "d", 1, 1)]
    assert found[0]["week_start"] == dt.date(2026, 2, 23)


def test_completeness_has_negative_lags_and_ends_at_one(spark):
    raw = [(str(i), "u", "like", "c", text, None, batch) for i, (text, batch) in enumerate([("2026-03-05", "a"), ("2026-03-05T23:00", "b"), ("2026-03-05", "b"), (None, "a"), ("2026-03-05", "unlisted")])]
    listing = spark.createDataFrame([("a", dt.datetime(2026, 3, 3, 1), "array")] * 2 + [("b", dt.datetime(2026, 3, 6), "array")], "batch string, landed_at timestamp_ntz, layout string")
    found = arrivals.daily_completeness(ingest.stage(spark.createDataFrame(raw, RAW_DDL)), listing).orderBy("lag_days").collect()
    assert [tuple(row)[1:] for row in found] == [(-2, 1, 1, 1 / 3), (1, 2, 3, 1.0)]


def test_conforming_twice_changes_nothing(spark):
    values = [(" Like", " 5ABCdef0", " IOS", "us "), ("view", "5ABCdef", "Smart TV", "U S"), (None, None, None, None), ("li\u212ae", "５abcdef0", "web\t", "ＵＳ"), ("post", " x ", "Web", "XX")]
    raw = [("e", user, kind, "c", "2026-03-05", (device, region), "b") for kind, user, device, region in values] + [("e", "u", "post", "c", None, None, "b")]
    codes = spark.createDataFrame([("US", "United States", "North America")], "code string, name string, continent string")
    once = conformed.conform_events(ingest.stage(spark.createDataFrame(raw, RAW_DDL)), codes)
    found = once.select("event_type", "user_id", "device", "region").collect()
    assert as_multiset(found) == as_multiset(
        [("like", "5abcdef0", "iOS", "US"), (None, "5ABCdef", None, None), (None,) * 4, (None, "５abcdef0", None, None), ("post", " x ", "Web", None), ("post", "u", None, None)]
    )
    assert as_multiset(conformed.conform_events(once, codes).collect()) == as_multiset(once.collect())


def test_home_region_joins_every_event_once(spark):
    regions = [("u", "US"), ("u", "FR"), ("u", None), ("u", None), ("u", None), ("v", None), ("w", ""), ("w", "DE"), ("w", "DE"), (None, "US")]
    raw = [(str(i), user, "like", "c", None, ("Web", region), "b") for i, (user, region) in enumerate(regions)]
    staged = ingest.stage(spark.createDataFrame(raw, RAW_DDL))
    users = conformed.dim_users_home(staged)
    assert sorted(map(tuple, users.collect())) == [("u", "FR", "International", 5), ("v", None, "International", 1), ("w", "DE", "International", 3)]
    assert model.fact_events(staged).join(users, "user_id").count() == staged.where(F.col("user_id").isNotNull()).count()
