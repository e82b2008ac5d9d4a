"""Landing and reading JSON batch files: round trips, layouts and bad input."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventmart.sources import raw_json
from eventmart.sources.tables import SourceTables
from tests.compare import as_multiset
from tests.test_reports import RAW_DDL

LISTING_DDL = "batch string, landed_at timestamp_ntz, layout string"


def _land(spark, raw, listing, folder, scratch):
    return raw_json.land_raw_batches(raw, listing, folder, os.path.join(scratch, f"summary-{len(os.listdir(scratch))}"))


def test_odd_rows_round_trip_exactly(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    folder = os.path.join(scratch, "landing")
    summary = _land(spark, t.raw_events(), t.raw_batches(), folder, scratch)
    expected_counts = dict(t.raw_events().groupBy("batch").count().collect())
    listed = {r["batch"] for r in t.raw_batches().select("batch").distinct().collect()}
    got = dict(summary.collect())
    assert set(got) == listed | set(expected_counts)
    assert all(got[b] == expected_counts.get(b, 0) for b in got)
    back = raw_json.read_raw_batches(spark, f"{folder}/*", layouts=t.raw_batches())
    assert as_multiset(back.collect()) == as_multiset(t.raw_events().collect())


def test_layouts_and_empty_batches(spark, scratch):
    # Made-up records for the test, with Unicode, spaces and a null metadata object.
    raw = spark.createDataFrame(
        [
            ("e1", "u1", "like", "c1", "2026-03-01T10:00:00", ("iOS", "US"), "a.json"),
            ("e2", "u2 ", "Like", None, None, None, "b.json"),
            ("e3", "üser", "post", "c3", "2026-03-01", (None, "de"), "b.json"),
            ("e3", "üser", "post", "c3", "2026-03-01", (None, "de"), "b.json"),
        ],
        RAW_DDL,
    )
    listing = spark.createDataFrame(
        [
            ("a.json", dt.datetime(2026, 3, 1), "array"),
            ("b.json", dt.datetime(2026, 3, 2), "lines"),
            ("c.json", dt.datetime(2026, 3, 3), "array"),
            ("d.json", dt.datetime(2026, 3, 4), "lines"),
        ],
        LISTING_DDL,
    )
    folder = os.path.join(scratch, "landing")
    summary = dict(_land(spark, raw, listing, folder, scratch).collect())
    assert summary == {"a.json": 1, "b.json": 3, "c.json": 0, "d.json": 0}
    assert json.load(open(os.path.join(folder, "a.json")))[0]["event_id"] == "e1"
    assert json.loads(open(os.path.join(folder, "c.json")).read()) == []
    assert open(os.path.join(folder, "d.json")).read() == ""
    assert len(open(os.path.join(folder, "b.json")).read().strip().splitlines()) == 3
    back = raw_json.read_raw_batches(spark, f"{folder}/*", layouts=listing)
    assert as_multiset(back.collect()) == as_multiset(raw.collect())


def test_relanding_replaces_and_keeps_other_files(spark, scratch):
    listing = spark.createDataFrame([("a.json", dt.datetime(2026, 3, 1), "array")], LISTING_DDL)
    folder = os.path.join(scratch, "landing")
    first = spark.createDataFrame([("e1", "u", "post", "c", None, None, "a.json"), ("x", "u", "post", "c", None, None, "z.json")], RAW_DDL)
    _land(spark, first, listing, folder, scratch)
    second = spark.createDataFrame([("e9", "u", "post", "c", None, None, "a.json")], RAW_DDL)
    _land(spark, second, listing, folder, scratch)
    assert sorted(os.listdir(folder)) == ["a.json", "z.json"]
    back = raw_json.read_raw_batches(spark, f"{folder}/*", layouts=listing)
    assert sorted(r["event_id"] for r in back.collect()) == ["e9", "x"]


def test_unknown_fields_ignored_and_missing_fields_null(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.json"), "w") as f:
        json.dump([{"event_id": "e1", "extra": 1, "metadata": {"region": "US", "os": "x"}}, {"Event_ID": "e2"}], f, indent=2)
    rows = raw_json.read_raw_batches(spark, f"{folder}/*").collect()
    assert [(r["event_id"], r["metadata"], r["batch"]) for r in rows] == [
        ("e1", (None, "US"), "x.json"),
        (None, None, "x.json"),
    ]


def test_lines_file_read_completely(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "l.json"), "w") as f:
        f.write('{"event_id": "e1"}\n{"event_id": "e2"}\n{"event_id": "e3"}\n')
    df = raw_json.read_raw_batches(spark, f"{folder}/*", layouts={"l.json": "lines"})
    assert sorted(r["event_id"] for r in df.collect()) == ["e1", "e2", "e3"]


def test_unmatched_pattern_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        raw_json.read_raw_batches(spark, os.path.join(scratch, "nothing", "*.json")).collect()


def test_malformed_file_fails(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "ok.json"), "w") as f:
        json.dump([{"event_id": "e1"}], f)
    # A deliberately truncated file, made up for the test.
    with open(os.path.join(folder, "bad.json"), "w") as f:
        f.write('[{"event_id": "e2"}, {"event_id": ')
    with pytest.raises(Exception):
        raw_json.read_raw_batches(spark, f"{folder}/*").collect()


def test_landing_writes_json_not_python_text(spark, scratch):
    raw = spark.createDataFrame([("e1", None, "like", None, "t", (None, None), "a.json")], RAW_DDL)
    listing = spark.createDataFrame([], LISTING_DDL)
    folder = os.path.join(scratch, "landing")
    _land(spark, raw, listing, folder, scratch)
    record = json.load(open(os.path.join(folder, "a.json")))[0]
    assert record == {"event_id": "e1", "event_type": "like", "timestamp": "t", "metadata": {}}
    back = raw_json.read_raw_batches(spark, f"{folder}/*").select("metadata", F.col("metadata").isNull().alias("n"))
    assert back.first()["n"] is False


def test_empty_files_give_no_rows_in_either_layout(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name in ("empty.json", "empty-lines.json"):
        open(os.path.join(folder, name), "w").close()
    with open(os.path.join(folder, "blank.json"), "w") as f:
        f.write("  \n")
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"event_id": "x"}], f)
    df = raw_json.read_raw_batches(spark, f"{folder}/*", layouts={"empty-lines.json": "lines"})
    assert [(r["event_id"], r["batch"]) for r in df.collect()] == [("x", "a.json")]
