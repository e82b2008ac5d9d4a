"""Faulty files are refused, results follow the current input, and the driver's time zone plays no part."""

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from eventmart import jobs
from eventmart.functions.time import time_literal
from eventmart.sources import raw_json

RECORD = '{"event_id": "e1", "timestamp": "2026-03-01T10:00:00", "metadata": {"region": "US"}}'


@pytest.mark.parametrize("content", [f"{RECORD}\n{RECORD}", f"[{RECORD}] junk", f"[{RECORD}][{RECORD}]", f"[{RECORD}"])
def test_content_beyond_one_array_fails(spark, scratch, content):
    # Deliberately corrupted files, made up for the test.
    with open(os.path.join(scratch, "bad.json"), "w") as file:
        file.write(content)
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        raw_json.read_raw_batches(spark, f"{scratch}/*").collect()


def test_names_with_spaces_and_blank_files(spark, scratch):
    for name, content in (("a b.json", f"[{RECORD},\n {RECORD}]"), ("blank.json", " \n"), ("none.json", "[]")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(content)
    rows = raw_json.read_raw_batches(spark, f"{scratch}/*").collect()
    assert [(row.event_id, row.metadata.region, row.batch) for row in rows] == [("e1", "US", "a b.json")] * 2


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo", "UTC"])
def test_time_literals_ignore_the_driver_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        text = spark.range(1).select(time_literal(dt.datetime(2026, 3, 1, 12, 0, 0, 5)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2026-03-01 12:00:00.000005"


def test_reports_follow_a_replaced_input(spark, sf0001, scratch):
    for name in ("raw_events", "raw_batches", "country_codes"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    figures = lambda: (jobs.kpi_summary(spark, scratch).first(), jobs.region_share(spark, scratch).collect())
    before = figures()
    assert abs(sum(row.share for row in before[1]) - 1) < 1e-9
    path = os.path.join(scratch, "raw_events.parquet")
    spark.read.parquet(path).where(F.col("metadata.region") == "US").coalesce(1).write.parquet(f"{scratch}/new")
    part = next(name for name in os.listdir(f"{scratch}/new") if name.endswith(".parquet"))
    os.replace(f"{scratch}/new/{part}", path)
    after = figures()
    assert after[0].active_regions == 1 < before[0].active_regions
    assert [(row.region, row.share) for row in after[1]] == [("US", 1.0)]
