"""Reading the warehouse's input tables from a folder of Parquet data sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet data set ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """The warehouse's inputs in one folder.

    ``raw_events`` holds decoded raw records with the file (``batch``) each
    arrived in, ``raw_batches`` the landing listing of those files, and
    ``country_codes`` the region lookup.
    """

    spark: SparkSession
    folder: str

    def raw_events(self) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, "raw_events")

    def raw_batches(self) -> DataFrame:
        df = read_parquet_table(self.spark, self.folder, "raw_batches")
        return df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))

    def country_codes(self) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, "country_codes")
