"""Generating and landing synthetic batches, for load tests and demos.

Each call draws a seeded set of synthetic events and lands them as one JSON
file named ``events_<yyyyMMddHHmmss>.json`` (the landing time of the batch)
beside earlier files, in the array or lines layout.  Reading the folder back
with ``sources.raw_json.read_raw_batches`` stages them like producer files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources import raw_json, synthetic


def batch_name(landed_at: dt.datetime) -> str:
    return f"events_{landed_at:%Y%m%d%H%M%S}.json"


def land_synthetic_batch(
    spark: SparkSession,
    country_codes: DataFrame,
    folder: str,
    summary_path: str,
    num_events: int = 1000,
    num_users: int = 50,
    max_age_days: int = 30,
    seed: int = 0,
    landed_at: dt.datetime = synthetic.DEFAULT_AS_OF,
    layout: str = raw_json.ARRAY,
) -> DataFrame:
    """Draw ``num_events`` synthetic events timed before ``landed_at`` and land them as one file.

    Returns the landing summary ``(batch, records)``.
    """
    name = batch_name(landed_at)
    events = synthetic.synthetic_events(
        spark, country_codes, num_events, num_users, max_age_days, seed, as_of=landed_at
    ).withColumn("batch", F.lit(name))
    listing = spark.createDataFrame([(name, landed_at, layout)], "batch string, landed_at timestamp_ntz, layout string")
    return raw_json.land_raw_batches(events, listing, folder, summary_path)
