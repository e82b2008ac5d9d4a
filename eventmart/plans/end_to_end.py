"""The whole warehouse run: landed JSON batches to headline figures.

read landed files -> stage (null-id report, fail on bad times) -> write the
star schema -> publish it in the catalog -> refresh the reports.  Each stage
replaces its earlier output, so running the job twice gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans import staging, warehouse
from eventmart.sources import raw_json


@dataclass(frozen=True)
class WarehouseRun:
    staging_report: staging.StagingReport
    tables: DataFrame
    reports: warehouse.Reports


def raw_to_reports(
    spark: SparkSession,
    pattern: str,
    work_dir: str,
    database: str,
    layouts: DataFrame | dict | None = None,
) -> WarehouseRun:
    """Run every stage over the files matching ``pattern``; outputs live under ``work_dir``."""
    work = work_dir.rstrip("/")
    raw = raw_json.read_raw_batches(spark, pattern, layouts)
    report = staging.stage_events(raw, f"{work}/staging")
    warehouse.build_star_schema(staging.read_staging(spark, f"{work}/staging"), f"{work}/star")
    tables = warehouse.load_warehouse(spark, f"{work}/star", database, location=f"{work}/catalog")
    return WarehouseRun(report, tables, warehouse.refresh_reports(spark, database).saved(f"{work}/reports"))
