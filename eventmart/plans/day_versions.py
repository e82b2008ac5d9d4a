"""A fact table by day in which reloading a day only moves a pointer.

All rows are written once, partitioned by ``date_key`` and marked with their
batch.  A reload by a batch replaces the days that the batch has rows for:
one entry for each of them in a small table names the batch whose rows the
day shows from then on.  Any number of reloads is thus one small job, other
days stay as they are, and the table can be read as it stood after each
reload.  Rows are written before the entries that name them, so a run that
stops is simply started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventmart.functions.time import time_literal
from eventmart.operators import ingest
from eventmart.operators.joins import broadcast_if_small
from eventmart.schemas import FACT_EVENTS

ROWS, DAYS = "rows", "days"
DAY_ENTRY = "date_key string, landed_at timestamp_ntz, batch string, whole boolean"


def _part(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def _rows(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*FACT_EVENTS.fields, StructField("batch", StringType())])
    return spark.read.schema(schema).parquet(_part(path, ROWS))


def write_rows(fact_with_batch: DataFrame, path: str) -> None:
    """Write fact rows (with ``batch``) in partitions by day; no day shows any of them yet.

    The rebalance hint groups each day's rows into few files and lets adaptive
    execution split a day that holds a large share of them.
    """
    spark = fact_with_batch.sparkSession
    spark.createDataFrame([], DAY_ENTRY).write.mode("overwrite").parquet(_part(path, DAYS))
    fact_with_batch.hint("rebalance", "date_key").write.mode("overwrite").partitionBy("date_key").parquet(_part(path, ROWS))


def reload_days_by_batch(spark: SparkSession, path: str, batches: DataFrame) -> None:
    """Reload days by every listed batch, in landing order: each replaces the days that it has rows for."""
    touched = _rows(spark, path).groupBy("date_key", "batch").agg(F.count(F.lit(1)))
    entries = touched.join(ingest.batch_listing(batches), "batch").select("date_key", "landed_at", "batch", F.lit(False).alias("whole"))
    entries.write.mode("append").parquet(_part(path, DAYS))


def reload_all_days(spark: SparkSession, path: str) -> None:
    """Let every day show all of its rows, whatever their batch."""
    days = _rows(spark, path).select("date_key").distinct()
    nothing = F.lit(None)
    entries = days.select("date_key", nothing.cast("timestamp_ntz").alias("landed_at"), nothing.cast("string").alias("batch"), F.lit(True).alias("whole"))
    entries.write.mode("append").parquet(_part(path, DAYS))


def read_days(spark: SparkSession, path: str, after: tuple | None = None) -> DataFrame:
    """The fact table's rows, or those it had after the reload by the batch ``after`` (landed_at, name)."""
    entries = spark.read.schema(DAY_ENTRY).parquet(_part(path, DAYS))
    order = F.struct("landed_at", "batch")
    if after is not None:
        last = F.struct(time_literal(after[0]).alias("landed_at"), F.lit(after[1]).alias("batch"))
        entries = entries.where(~F.col("whole") & (order <= last))
    shown = F.max(F.struct("whole", "landed_at", "batch")).alias("shown")
    days = broadcast_if_small(entries.groupBy(F.col("date_key").alias("day")).agg(shown))
    return _rows(spark, path).join(days, _shows(F.col("shown")), "left_semi").select(*FACT_EVENTS.fieldNames())


def _shows(shown: Column) -> Column:
    return F.col("date_key").eqNullSafe(F.col("day")) & (shown["whole"] | (F.col("batch") == shown["batch"]))
