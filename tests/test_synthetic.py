"""The synthetic source: shape, domains, determinism across partitionings."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from eventmart.schemas import DEVICES, EVENT_TYPES
from eventmart.sources import synthetic
from eventmart.sources.tables import SourceTables

AS_OF = dt.datetime(2026, 5, 1, 8, 30, 15, 250000)


def _make(spark, folder, partitions, seed=7, n=3000):
    codes = SourceTables(spark, folder).country_codes()
    return synthetic.synthetic_events(
        spark, codes, num_events=n, num_users=50, max_age_days=30, seed=seed, as_of=AS_OF, num_partitions=partitions
    )


def test_same_rows_for_any_partition_count(spark, sf001):
    a = sorted(_make(spark, sf001, 1).collect())
    b = sorted(_make(spark, sf001, 13).collect())
    assert a == b
    assert sorted(_make(spark, sf001, 4, seed=8).collect()) != a


def test_shape_and_domains(spark, sf001):
    df = _make(spark, sf001, 6)
    rows = df.collect()
    codes = {r["code"] for r in SourceTables(spark, sf001).country_codes().collect()}
    assert len(rows) == 3000
    assert df.select("event_id").distinct().count() == 3000
    assert df.select("user_id").distinct().count() <= 50
    uuid_shape = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    hex8 = re.compile(r"^[0-9a-f]{8}$")
    offsets = set()
    for r in rows:
        assert uuid_shape.match(r["event_id"])
        assert hex8.match(r["user_id"]) and hex8.match(r["content_id"])
        assert r["event_type"] in EVENT_TYPES
        assert r["metadata"]["device"] in DEVICES and r["metadata"]["region"] in codes
        ts = dt.datetime.fromisoformat(r["timestamp"])
        delta = AS_OF - ts
        assert delta.seconds == 0 and delta.microseconds == 0 and 0 <= delta.days <= 30
        offsets.add(delta.days)
    assert offsets == set(range(31))
    assert df.where(F.col("metadata").isNull()).count() == 0


def test_values_are_spread_evenly(spark, sf001):
    df = _make(spark, sf001, 4, n=20000)
    counts = [r["count"] for r in df.groupBy("event_type").count().collect()]
    assert len(counts) == 5 and min(counts) > 0.8 * 4000 and max(counts) < 1.2 * 4000


def test_landed_synthetic_batches_read_back_exactly(spark, sf001, scratch):
    import os

    from eventmart.plans import generate
    from eventmart.sources import raw_json

    codes = SourceTables(spark, sf001).country_codes()
    folder = os.path.join(scratch, "landing")
    first = dt.datetime(2026, 5, 1, 10, 0, 0)
    second = dt.datetime(2026, 5, 2, 11, 30, 0)
    generate.land_synthetic_batch(spark, codes, folder, os.path.join(scratch, "s1"), 500, seed=1, landed_at=first)
    generate.land_synthetic_batch(
        spark, codes, folder, os.path.join(scratch, "s2"), 300, seed=2, landed_at=second, layout="lines"
    )
    assert sorted(os.listdir(folder)) == ["events_20260501100000.json", "events_20260502113000.json"]
    back = raw_json.read_raw_batches(spark, f"{folder}/*", layouts={"events_20260502113000.json": "lines"})
    expected = synthetic.synthetic_events(spark, codes, 500, seed=1, as_of=first).withColumn(
        "batch", F.lit("events_20260501100000.json")
    ).unionByName(
        synthetic.synthetic_events(spark, codes, 300, seed=2, as_of=second).withColumn(
            "batch", F.lit("events_20260502113000.json")
        )
    )
    assert sorted(back.collect()) == sorted(expected.collect())
