"""Streams of raw records from folders where batch files land.

A file stream reads every file in one mode, so array-layout and lines-layout
files land in separate folders and each folder gets its own stream; the two
are unioned into one stream of raw records with the file name as ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import ingest
from eventmart.schemas import RAW_EVENT
from eventmart.sources import raw_json


def raw_event_stream(
    spark: SparkSession,
    array_folder: str | None = None,
    lines_folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw records of files arriving in the given folders, with ``batch`` = file name."""
    parts = []
    for folder, multi_line in ((array_folder, True), (lines_folder, False)):
        if folder is None:
            continue
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if multi_line:
            parts.append(raw_json.parse_array_files(reader.text(folder, wholetext=True)))
        else:
            records = reader.schema(RAW_EVENT).option("mode", "FAILFAST").json(folder)
            parts.append(records.select(*RAW_EVENT.fieldNames(), raw_json.file_name().alias("batch")))
    if not parts:
        raise ValueError("give at least one landing folder")
    return ingest.union_batches(*parts)
