"""Withdrawing batches from the merged fact table and erasing accounts everywhere."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventmart.operators import ingest, model
from eventmart.plans import incremental
from tests.compare import as_multiset
from tests.test_reports import RAW_DDL

BATCHES = ["a.json", "b.json", "c.json", "d.json"]
ACCOUNT = "5abc0001"
# Made-up records: events redelivered by later batches, with other values or another account.
ROWS = [
    ("e1", "u1", "post", "c1", "2026-01-01T00:00:00", ("iOS", "US"), "a.json"),
    ("e1", "u1", "like", "c1", "2026-01-01T00:00:00", ("iOS", "US"), "b.json"),
    ("e1", "u2", "like", "c1", "2026-01-03T00:00:00", None, "c.json"),
    ("e2", ACCOUNT, "post", "c2", "2026-01-02", ("Web", "FR"), "b.json"),
    ("e2", "u3", "post", "c2", "2026-01-02", ("Web", "FR"), "a.json"),
    ("e3", " 5ABC0001 ", "like", "c3", None, ("Web", None), "c.json"),
    ("e4", None, "like", None, "2026-01-04", None, "d.json"),
    ("", ACCOUNT, "like", "c4", "2026-01-04", None, "d.json"),
    ("", "u4", "like", "c4", "2026-01-04", None, "d.json"),
    (None, ACCOUNT, "like", "c4", "junk", None, "b.json"),
    ("e5", f"{ACCOUNT}0", "share", "c5", "2026-01-05", None, "a.json"),
]


@pytest.fixture()
def listing(spark):
    rows = [(name, dt.datetime(2026, 1, day), "lines" if name == "b.json" else "array") for day, name in enumerate(BATCHES, 5)]
    return spark.createDataFrame([*rows, rows[1]], "batch string, landed_at timestamp_ntz, layout string")


def facts_of(spark, rows):
    return model.fact_events(ingest.stage(spark.createDataFrame(rows, RAW_DDL)), "batch")


def merged(spark, target):
    return as_multiset(incremental.read_merged_facts(spark, target).collect())


@pytest.mark.parametrize("withdrawn", [["c.json"], ["c.json", "b.json"], ["b.json", "a.json", "d.json"], BATCHES])
def test_withdrawal_equals_a_merge_of_the_other_batches(spark, scratch, listing, withdrawn):
    facts = facts_of(spark, ROWS)
    expected, together, singly, first = (os.path.join(scratch, name) for name in ("expected", "together", "singly", "first"))
    incremental.merge_fact_batches(facts, listing.where(~F.col("batch").isin(withdrawn)), expected)
    named = lambda names: spark.createDataFrame([(name,) for name in names], "batch string")
    incremental.merge_fact_batches(facts, listing, together)
    assert incremental.withdraw_fact_batches(spark, together, named(withdrawn)) == len(withdrawn)
    while incremental.merge_fact_batches(facts, listing, singly, max_batches=1):
        pass
    for name in withdrawn:
        incremental.withdraw_fact_batches(spark, singly, named([name]))
    # Withdrawn before they were ever merged.
    incremental.withdraw_fact_batches(spark, first, named(withdrawn))
    incremental.merge_fact_batches(facts, listing, first)
    for target in (together, singly, first):
        assert merged(spark, target) == merged(spark, expected)
        assert incremental.withdraw_fact_batches(spark, target, named(withdrawn)) == 0
        assert incremental.merge_fact_batches(facts, listing, target) == 0
