"""Landed raw batches: JSON files, one per batch, in one of two layouts.

``array`` files hold one JSON array of event objects; ``lines`` files hold
one object per line.  The layout is a property of each file, taken from the
landing listing, because reading a file in the wrong mode silently loses or
rejects records: the multi-line reader returns only the first object of a
JSON-lines file, and the line reader rejects an array spread over lines.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import ingest
from eventmart.schemas import RAW_EVENT

# The file writer runs in Python workers; ship this module's code with the
# task so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRAY = "array"
LINES = "lines"
LAYOUTS = (ARRAY, LINES)

_RECORD_FIELDS = ["event_id", "user_id", "event_type", "content_id", "timestamp", "metadata"]


def _filesystem(folder: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)


def _strip_scheme(folder: str) -> str:
    return folder[len("file:") :] if folder.startswith("file:") and not folder.startswith("file://") else folder


class _BatchFileWriter:
    """Writes the sorted rows of one task as files, one per batch, and counts them."""

    def __init__(self, folder: str):
        self.fs, self.base = _filesystem(_strip_scheme(folder))
        self.batch = None
        self.layout = ARRAY
        self.stream = None
        self.tmp = None
        self.records = 0

    def _open(self, batch: str, layout: str | None) -> None:
        self.batch = batch
        self.layout = layout if layout in LAYOUTS else ARRAY
        self.tmp = posixpath.join(self.base, f".{batch}.{uuid.uuid4().hex}.tmp")
        self.stream = self.fs.open_output_stream(self.tmp)
        self.records = 0
        if self.layout == ARRAY:
            self.stream.write(b"[")

    def _write(self, records: list[str]) -> None:
        if not records:
            return
        if self.layout == ARRAY:
            lead = b"\n" if self.records == 0 else b",\n"
            self.stream.write(lead + ",\n".join(records).encode("utf-8"))
        else:
            self.stream.write(("\n".join(records) + "\n").encode("utf-8"))
        self.records += len(records)

    def _close(self):
        if self.stream is None:
            return None
        if self.layout == ARRAY:
            self.stream.write(b"\n]\n" if self.records else b"]\n")
        self.stream.close()
        self.fs.move(self.tmp, posixpath.join(self.base, self.batch))
        done = (self.batch, self.records)
        self.stream = None
        return done

    def run(self, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finished = []
        for chunk in chunks:
            if chunk.empty:
                continue
            batch = chunk["batch"].to_numpy()
            cuts = (np.flatnonzero(batch[1:] != batch[:-1]) + 1).tolist()
            starts = [0] + cuts + [len(batch)]
            for lo, hi in zip(starts[:-1], starts[1:]):
                part = chunk.iloc[lo:hi]
                name = part["batch"].iat[0]
                if name != self.batch or self.stream is None:
                    done = self._close()
                    if done:
                        finished.append(done)
                    self._open(name, part["layout"].iat[0])
                self._write([j for j in part["json"].tolist() if j is not None])
            if finished:
                yield pd.DataFrame(finished, columns=["batch", "records"])
                finished = []
        done = self._close()
        if done:
            yield pd.DataFrame([done], columns=["batch", "records"])


def land_raw_batches(raw: DataFrame, batches: DataFrame, folder: str, summary_path: str) -> DataFrame:
    """Write raw records (with their ``batch``) as JSON files; see ``land_records``.

    Records are rendered to JSON inside the JVM; the Python side only streams
    sorted, already-rendered text into files, one task per batch.
    """
    return land_records(raw.select("batch", F.to_json(F.struct(*_RECORD_FIELDS)).alias("json")), batches, folder, summary_path)


def land_records(records: DataFrame, batches: DataFrame, folder: str, summary_path: str) -> DataFrame:
    """Write one file per batch into ``folder``, in each batch's listed layout, from records (``batch``, ``json``).

    Every batch named in ``batches`` or ``records`` becomes one file of that
    name holding its records; listed batches without records get an empty
    file; unlisted batches use the array layout.  Files of other batches in
    the folder are kept, and landing a batch again replaces its file (written
    under a hidden name, then moved into place).  Returns ``(batch,
    records)`` per file, stored at ``summary_path``.
    """
    spark = records.sparkSession
    fs, base = _filesystem(_strip_scheme(folder))
    fs.create_dir(base, recursive=True)
    listing = ingest.batch_listing(batches).select("batch", "layout")
    marks = listing.select("batch", "layout", F.lit(None).cast("string").alias("json"), F.lit(0).alias("_order"))
    records = records.select("batch", F.lit(None).cast("string").alias("layout"), "json", F.lit(1).alias("_order"))
    ordered = (
        marks.unionByName(records)
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch")
        .sortWithinPartitions("batch", "_order")
    )
    target = folder

    def write(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _BatchFileWriter(target).run(chunks)

    ordered.mapInPandas(write, "batch string, records bigint").write.mode("overwrite").parquet(summary_path)
    return spark.read.parquet(summary_path)


def list_layouts(files: list[str], layouts: DataFrame | dict | None, default: str = ARRAY) -> dict[str, list[str]]:
    """Group file paths by their layout, looked up by file name."""
    if layouts is None:
        mapping = {}
    elif isinstance(layouts, dict):
        mapping = dict(layouts)
    else:
        mapping = {
            r["batch"]: r["layout"]
            for r in layouts.where(F.col("layout") != F.lit(default)).select("batch", "layout").distinct().collect()
        }
    grouped = {layout: [] for layout in LAYOUTS}
    for path in files:
        layout = mapping.get(posixpath.basename(path), default)
        if layout not in grouped:
            raise ValueError(f"unknown layout {layout!r} for {path}")
        grouped[layout].append(path)
    return grouped


def file_name() -> Column:
    """Name of the file a row comes from; Spark encodes it as part of an address."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _array_records(texts: DataFrame, record_type: str) -> DataFrame:
    """``records`` (an array) and ``batch`` of files read as whole texts, each one JSON array; blank files hold none.

    The array is parsed as the only member of an object, so anything else in
    the file, such as a second array or further lines, fails the job.
    """
    array = F.when(F.col("value").rlike(r"\S"), F.col("value")).otherwise("[]")
    wrapped = F.from_json(F.concat(F.lit('{"records":'), array, F.lit("}")), f"struct<records:array<{record_type}>>", {"mode": "FAILFAST"})
    return texts.select(wrapped["records"].alias("records"), file_name().alias("batch"))


def parse_array_files(texts: DataFrame) -> DataFrame:
    """Raw records of files read as whole texts, each one JSON array; blank files hold none."""
    return _array_records(texts, RAW_EVENT.simpleString()).select(F.inline("records"), "batch")


def _files_by_layout(spark: SparkSession, pattern: str, layouts: DataFrame | dict | None, default_layout: str) -> dict[str, list[str]]:
    # Listed paths are encoded as addresses; readers take them as they are named.
    files = [unquote(path) for path in spark.read.format("text").load(pattern).inputFiles()]
    return list_layouts(files, layouts, default_layout)


def read_record_texts(
    spark: SparkSession, pattern: str, layouts: DataFrame | dict | None = None, default_layout: str = ARRAY
) -> DataFrame:
    """(``batch``, ``json``): the text of every landed record, with the fields that the raw schema doesn't know."""
    grouped = _files_by_layout(spark, pattern, layouts, default_layout)
    found = spark.createDataFrame([], "batch string, json string")
    if grouped[ARRAY]:
        arrays = _array_records(spark.read.text(grouped[ARRAY], wholetext=True), "string")
        found = found.union(arrays.select("batch", F.explode("records")))
    if grouped[LINES]:
        lines = spark.read.text(grouped[LINES]).where(F.col("value").rlike(r"\S"))
        found = found.union(lines.select(file_name(), "value"))
    return found


def read_raw_batches(
    spark: SparkSession,
    pattern: str,
    layouts: DataFrame | dict | None = None,
    default_layout: str = ARRAY,
) -> DataFrame:
    """Raw records of every JSON file matching ``pattern``, with the file name as ``batch``.

    The fixed raw schema is applied: fields match by exact name, unknown
    fields are ignored, missing ones are null.  A pattern matching no file,
    or a file that is not valid JSON in its layout, fails the job.
    """
    grouped = _files_by_layout(spark, pattern, layouts, default_layout)
    parts = []
    for layout, paths in grouped.items():
        if not paths:
            continue
        if layout == ARRAY:
            parts.append(parse_array_files(spark.read.text(paths, wholetext=True)))
        else:
            reader = spark.read.schema(RAW_EVENT).option("mode", "FAILFAST")
            parts.append(reader.json(paths).select(*RAW_EVENT.fieldNames(), file_name().alias("batch")))
    return ingest.union_batches(*parts)


# ---- reference SQL (DuckDB) over the raw tables, used to test the above ----

LAND_RAW_BATCHES_SQL = """
WITH names AS (SELECT batch FROM raw_batches UNION SELECT batch FROM raw_events),
counts AS (SELECT batch, count(*) AS records FROM raw_events GROUP BY batch)
SELECT n.batch, coalesce(c.records, 0) AS records FROM names n LEFT JOIN counts c ON n.batch = c.batch"""
