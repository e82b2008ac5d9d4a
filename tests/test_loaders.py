"""Catalog loads, report refresh, day-partitioned reloads and the merge loader."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventmart.operators import ingest, model
from eventmart.plans import incremental
from eventmart.sources.tables import SourceTables
from tests.compare import as_multiset, assert_same
from tests.test_reports import RAW_DDL

LISTING_DDL = "batch string, landed_at timestamp_ntz, layout string"


def _fact_with_batch(spark, rows):
    return model.fact_events(ingest.stage(spark.createDataFrame(rows, RAW_DDL)), "batch")


def test_merge_in_runs_equals_one_run_and_remerge_is_noop(spark, sf001, scratch):
    t = SourceTables(spark, sf001)
    fact = model.fact_events(ingest.stage(t.raw_events()), "batch")
    one, runs, shuffled = (os.path.join(scratch, n) for n in ("one", "runs", "shuffled"))
    incremental.merge_fact_batches(fact, t.raw_batches(), one)
    while incremental.merge_fact_batches(fact, t.raw_batches(), runs, max_batches=5):
        pass
    while incremental.merge_fact_batches(fact, t.raw_batches(), shuffled, max_batches=4, max_broadcast_ids=0):
        pass
    assert as_multiset(incremental.read_merged_facts(spark, shuffled).collect()) == as_multiset(
        incremental.read_merged_facts(spark, one).collect()
    )
    assert incremental.merge_fact_batches(fact, t.raw_batches(), one) == 0
    a = incremental.read_merged_facts(spark, one)
    b = incremental.read_merged_facts(spark, runs)
    assert as_multiset(a.collect()) == as_multiset(b.collect())
    assert_same(b, sf001, incremental.UPSERT_FACT_EVENTS_SQL)


def test_merge_prefers_later_batch_and_greatest_copy(spark, scratch):
    # Made-up copies of events across batches, including one unlisted batch.
    rows = [
        ("e1", "u1", "like", "c1", "2026-01-01T00:00:00", None, "a.json"),
        ("e1", "u9", "post", "c1", "2026-01-05T00:00:00", None, "b.json"),
        ("e1", "u2", "post", "c1", "2026-01-05T00:00:00", None, "b.json"),
        ("e2", None, "like", "c2", None, None, "a.json"),
        ("e2", "u3", "like", "c2", None, None, "a.json"),
        ("e3", "u4", "like", "c3", "2026-01-01T00:00:00", None, "unlisted.json"),
    ]
    listing = spark.createDataFrame(
        [("a.json", dt.datetime(2026, 1, 2), "array"), ("b.json", dt.datetime(2026, 1, 6), "array")], LISTING_DDL
    )
    target = os.path.join(scratch, "merged")
    fact = _fact_with_batch(spark, rows)
    assert incremental.merge_fact_batches(fact, listing, target, max_batches=1) == 1
    assert incremental.merge_fact_batches(fact, listing, target) == 1
    got = {r["event_id"]: (r["user_id"], r["event_type"]) for r in incremental.read_merged_facts(spark, target).collect()}
    assert got == {"e1": ("u9", "post"), "e2": ("u3", "like")}


def test_merge_ignores_an_unlogged_snapshot(spark, scratch):
    rows = [("e1", "u1", "like", "c1", "2026-01-01", None, "a.json"), ("e1", "u2", "like", "c1", "2026-01-01", None, "b.json")]
    listing = spark.createDataFrame(
        [("a.json", dt.datetime(2026, 1, 2), "array"), ("b.json", dt.datetime(2026, 1, 3), "array")], LISTING_DDL
    )
    target = os.path.join(scratch, "merged")
    fact = _fact_with_batch(spark, rows)
    incremental.merge_fact_batches(fact, listing, target, max_batches=1)
    # A stopped run leaves snapshot data without a commit-log entry.
    spark.createDataFrame([("junk",)], "x string").write.parquet(os.path.join(target, "snapshot=00000001"))
    assert incremental.read_merged_facts(spark, target).first()["user_id"] == "u1"
    assert incremental.merge_fact_batches(fact, listing, target) == 1
    assert [r["user_id"] for r in incremental.read_merged_facts(spark, target).collect()] == ["u2"]


def test_key_restriction_pushes_short_lists_to_the_scan(spark, sf001, capfd):
    from eventmart.operators.joins import restrict_to_keys

    raw = SourceTables(spark, sf001).raw_events()
    keys = raw.agg(F.min("batch").alias("a"), F.max("batch").alias("b")).select(F.explode(F.array("a", "b")).alias("k"))
    short = restrict_to_keys(raw, keys, "batch")
    capfd.readouterr()
    short.explain("formatted")
    plan = capfd.readouterr().out
    assert "PushedFilters: [In(batch" in plan
    long = restrict_to_keys(raw, keys, "batch", max_keys=1)
    assert as_multiset(short.collect()) == as_multiset(long.collect())
