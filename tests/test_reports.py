"""Reports over star tables equal their single-pass count-table forms, on real and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import ingest, model, reports
from eventmart.sources.tables import SourceTables
from tests.compare import as_multiset

RAW_DDL = (
    "event_id string, user_id string, event_type string, content_id string, timestamp string, "
    "metadata struct<device:string,region:string>, batch string"
)

# Made-up records for the test: copies, null ids, a null user, a null
# metadata object, a null time, an empty-string id and a midnight boundary.
GOLDEN = [
    ("e1", "u1", "post", "c1", "2024-03-01T09:00:00", ("iOS", "US"), "a.json"),
    ("e2", "u1", "like", "c2", "2024-03-01T23:59:59.999999", ("iOS", "US"), "a.json"),
    ("e3", "u1", "like", "c3", "2024-03-02T00:00:00", ("Web", "DE"), "a.json"),
    ("e4", "u2", "share", "c4", "2024-03-02T12:00:00", ("Android", "US"), "a.json"),
    (None, "u2", "like", "c5", "2024-03-02T13:00:00", ("Web", "FR"), "a.json"),
    ("e4", "u2", "share", "c4", "2024-03-02T12:00:00", ("Android", "US"), "b.json"),
    ("e5", "u3", "comment", "c6", "2024-03-04T08:00:00", None, "b.json"),
    ("e6", None, "follow", "c7", "2024-03-04T09:00:00", ("Web", "JP"), "b.json"),
    ("e7", "u1", "like", "c8", None, ("Web", "US"), "b.json"),
    (None, "u4", "post", "c9", "2024-03-05T10:00:00", ("iOS", "BR"), "b.json"),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, RAW_DDL)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_staging_and_star(golden):
    staged = ingest.stage(golden)
    assert staged.count() == 8
    fact = model.fact_events(staged)
    keys = dict(_rows(fact.select("event_id", "date_key").distinct()))
    assert keys == {
        "e1": "20240301",
        "e2": "20240301",
        "e3": "20240302",
        "e4": "20240302",
        "e5": "20240304",
        "e6": "20240304",
        "e7": None,
    }
    assert as_multiset(_rows(model.dim_users(staged))) == as_multiset(
        [
            ("u1", "US", "Domestic"),
            ("u1", "DE", "International"),
            ("u2", "US", "Domestic"),
            ("u3", None, "International"),
            (None, "JP", "International"),
        ]
    )
    assert as_multiset(_rows(model.dim_user_platforms(staged))) == as_multiset(
        [
            ("u1", "US", "iOS"),
            ("u1", "US", "Web"),
            ("u1", "DE", "Web"),
            ("u2", "US", "Android"),
            ("u3", None, None),
            (None, "JP", "Web"),
        ]
    )


def test_golden_reports(golden):
    staged = ingest.stage(golden)
    fact = model.fact_events(staged)
    users = model.dim_users(staged)
    platforms = model.dim_user_platforms(staged)
    assert _rows(reports.events_by_type(fact)) == [("like", 3), ("share", 2), ("comment", 1), ("follow", 1), ("post", 1)]
    assert _rows(reports.activity_by_region(fact, users)) == [("US", 6), ("DE", 4), (None, 1)]
    assert _rows(reports.daily_events(fact)) == [
        (dt.date(2024, 3, 1), 2),
        (dt.date(2024, 3, 2), 3),
        (dt.date(2024, 3, 4), 2),
        (None, 1),
    ]
    assert _rows(reports.events_by_platform(fact, platforms)) == [("Web", 8), ("iOS", 4), ("Android", 2), (None, 1)]
    assert _rows(reports.top_users(reports.user_activity(fact, platforms))) == [
        ("u1", "DE", "Web", 4),
        ("u1", "US", "Web", 4),
        ("u1", "US", "iOS", 4),
        ("u2", "US", "Android", 2),
        ("u3", None, None, 1),
    ]
    by_type = reports.events_by_type(fact)
    kpi = reports.kpi_summary(by_type, reports.activity_by_region(fact, users), reports.events_by_platform(fact, platforms))
    assert _rows(kpi) == [(8, "LIKE", 3, "WEB")]
    shares = _rows(reports.region_share(reports.activity_by_region(fact, users)))
    assert [(r, a) for r, a, _ in shares] == [("US", 6), ("DE", 4), (None, 1)]
    assert abs(sum(s for _, _, s in shares) - 1.0) < 1e-12


def test_empty_input_gives_empty_reports_and_placeholder_figures(spark):
    staged = ingest.stage(spark.createDataFrame([], RAW_DDL))
    fact = model.fact_events(staged)
    users = model.dim_users(staged)
    platforms = model.dim_user_platforms(staged)
    kpi = reports.kpi_summary(
        reports.events_by_type(fact), reports.activity_by_region(fact, users), reports.events_by_platform(fact, platforms)
    )
    assert _rows(kpi) == [(0, "N/A", 0, "N/A")]
    assert reports.region_share(reports.activity_by_region(fact, users)).count() == 0
    assert _rows(reports.top_event(reports.events_by_type(fact))) == [("N/A",)]


def test_null_leading_label_is_not_available(spark):
    by_type = spark.createDataFrame([(None, 5), ("like", 3)], "event_type string, count bigint")
    assert _rows(reports.top_event(by_type)) == [("N/A",)]


def test_ties_break_by_label_with_nulls_last(spark):
    by_type = spark.createDataFrame([("share", 3), (None, 3), ("like", 3)], "event_type string, count bigint")
    assert _rows(reports.top_event(by_type)) == [("LIKE",)]


@pytest.mark.parametrize("golden_rows", [True, False])
def test_star_forms_equal_count_table_forms(spark, sf001, golden_rows):
    raw = spark.createDataFrame(GOLDEN, RAW_DDL) if golden_rows else SourceTables(spark, sf001).raw_events()
    staged = ingest.stage(raw)
    fact = model.fact_events(staged)
    users = model.dim_users(staged)
    platforms = model.dim_user_platforms(staged)
    cube = reports.activity_cube(staged)
    pairs = [
        (reports.events_by_type(fact), reports.events_by_type_from_cube(cube)),
        (reports.activity_by_region(fact, users), reports.activity_by_region_from_cube(cube)),
        (reports.activity_by_region(fact, users), reports.activity_by_region_from_cube(reports.activity_cube(staged, ("region",)))),
        (reports.events_by_platform(fact, platforms), reports.events_by_platform_from_cube(cube)),
        (reports.user_activity(fact, platforms), reports.user_activity_from_cube(cube)),
    ]
    for star, counted in pairs:
        assert _rows(star) == _rows(counted) or as_multiset(_rows(star)) == as_multiset(_rows(counted))
    direct = reports.events_with_users(fact, users).groupBy("region").agg(F.count("event_id").alias("activity"))
    assert as_multiset(_rows(direct)) == as_multiset(_rows(reports.activity_by_region(fact, users)))


@pytest.mark.parametrize("golden_rows", [True, False])
def test_star_forms_equal_fact_summary_forms(spark, sf001, golden_rows):
    raw = spark.createDataFrame(GOLDEN, RAW_DDL) if golden_rows else SourceTables(spark, sf001).raw_events()
    staged = ingest.stage(raw)
    fact = model.fact_events(staged)
    users = model.dim_users(staged)
    platforms = model.dim_user_platforms(staged)
    summary = reports.summarize_facts(fact)
    per_user = reports.per_user_from_summary(summary)
    pairs = [
        (reports.events_by_type(fact), reports.events_by_type_from_summary(summary)),
        (reports.daily_events(fact), reports.daily_events_from_summary(summary)),
        (reports.activity_by_region(fact, users), reports.activity_by_region_for(per_user, users)),
        (reports.events_by_platform(fact, platforms), reports.events_by_platform_for(per_user, platforms)),
        (reports.user_activity(fact, platforms), reports.user_activity_for(per_user, platforms)),
    ]
    for star, summarized in pairs:
        assert as_multiset(_rows(star)) == as_multiset(_rows(summarized))
        assert star.columns == summarized.columns


def test_top_users_ties_break_by_keys_with_nulls_last(spark):
    activity = spark.createDataFrame(
        [("u2", None, "Web", 5), ("u1", "US", None, 5), ("u1", "US", "iOS", 5), ("u1", "DE", "Web", 5), ("u3", "US", "Web", 9)],
        "user_id string, region string, platform string, events bigint",
    )
    assert _rows(reports.top_users(activity, k=4)) == [
        ("u3", "US", "Web", 9),
        ("u1", "DE", "Web", 5),
        ("u1", "US", "iOS", 5),
        ("u1", "US", None, 5),
    ]


def test_segment_with_only_null_users_counts_zero(spark):
    from eventmart.operators import breakdowns

    # Made-up dimension rows: the home segment has only a null user.
    users = spark.createDataFrame(
        [(None, "US", "Domestic"), ("u1", "us", "International"), ("u2", "DE", "International")],
        "user_id string, region string, user_segment string",
    )
    assert sorted(_rows(breakdowns.users_by_segment(users))) == [("Domestic", 0), ("International", 2)]


def test_continent_lookup_is_exact(spark, sf001):
    from eventmart.operators import breakdowns

    # Made-up events: a lower-case code, an unknown code and a null region.
    staged = spark.createDataFrame(
        [("u1", ("iOS", "US")), ("u2", ("iOS", "us")), ("u3", ("iOS", "XX")), (None, None), ("u1", ("Web", "DE"))],
        "user_id string, metadata struct<device:string,region:string>",
    )
    got = _rows(breakdowns.events_by_continent(staged, SourceTables(spark, sf001).country_codes()))
    assert got == [(None, 3, 2), ("Europe", 1, 1), ("North America", 1, 1)]
