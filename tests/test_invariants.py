"""Invariants that tie the reports together, and a property test of time parsing."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart import jobs
from eventmart.functions.time import parse_event_time


def test_type_day_and_total_counts_all_equal_the_fact_count(spark, sf001):
    facts = jobs.build_star_schema(spark, sf001).count()
    by_type = jobs.events_by_type(spark, sf001).agg(F.sum("count")).first()[0]
    by_day = jobs.daily_events(spark, sf001).agg(F.sum("events")).first()[0]
    by_day_type = jobs.daily_events_by_type(spark, sf001).agg(F.sum("events")).first()[0]
    total = jobs.total_events(spark, sf001).first()[0]
    by_region = jobs.events_by_event_region(spark, sf001).agg(F.sum("events")).first()[0]
    by_device = jobs.events_by_device(spark, sf001).agg(F.sum("events")).first()[0]
    assert facts == by_type == by_day == by_day_type == total == by_region == by_device


def test_shares_sum_to_one_and_spread_explains_the_fan_out(spark, sf001):
    shares = jobs.region_share(spark, sf001).agg(F.sum("share"), F.sum("activity")).first()
    assert abs(shares[0] - 1.0) < 1e-9
    inflated = jobs.user_region_spread(spark, sf001).agg(F.sum("inflated_activity")).first()[0]
    assert inflated == shares[1]


# An independent model of the accepted event-time text, for the property test.
_SHAPE = re.compile(
    r"([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?:(:?)([0-9]{2})(?:\6([0-9]{2})(?:[.,]([0-9]+))?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
)


def _expected(text: str):
    m = _SHAPE.fullmatch(text)
    if not m:
        return None
    year, dash, month, day, hour, colon, minute, second, fraction = m.groups()
    if minute and bool(dash) != bool(colon):
        return None
    try:
        return dt.datetime(
            int(year),
            int(month),
            int(day),
            int(hour or 0),
            int(minute or 0),
            int(second or 0),
            int((fraction or "0")[:6].ljust(6, "0")),
        )
    except ValueError:
        return None


_times = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, off, dash, colon: f"{y}-{mo}-{d}".replace("-", dash) + f"{sep}{h}{mi}{s}{frac}".replace(":", colon) + off,
    st.sampled_from(["2024", "2026", "1999"]),
    st.sampled_from(["01", "02", "06", "12", "13", "00"]),
    st.sampled_from(["01", "15", "28", "29", "30", "31", "32"]),
    st.sampled_from(["T", " ", "t", "_"]),
    st.sampled_from(["00", "09", "23", "24"]),
    st.sampled_from([":00", ":30", ":59", ":60", ""]),
    st.sampled_from(["", ":00", ":59", ":61"]),
    st.sampled_from(["", ".1", ".123456", ".1234567", ",25", "."]),
    st.sampled_from(["", "Z", "+02:00", "-05:00", "+0530", "+05", " UTC"]),
    st.sampled_from(["-", "-", ""]),
    st.sampled_from([":", ":", ""]),
)
_dates = st.builds(
    lambda y, mo, d: f"{y}-{mo}-{d}",
    st.sampled_from(["2024", "2026", "99"]),
    st.sampled_from(["02", "2", "11"]),
    st.sampled_from(["29", "30", "9", "10"]),
)
_texts = st.lists(st.one_of(_times, _dates, st.text(max_size=12)), min_size=50, max_size=50)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=_texts)
def test_time_parsing_matches_an_independent_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_event_time(F.col("t")).alias("p")).collect()}
    for text in texts:
        assert got[text] == _expected(text), text
