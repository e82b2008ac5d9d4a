"""Continuous staging: raw files in, staged Parquet out, exactly once.

The Parquet file sink and the checkpoint together make each micro-batch's
output appear once: a restarted stream resumes after the last committed
micro-batch.  A kept record with an unparsable time fails its micro-batch,
which is then not committed, and stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators import ingest


def start_staging_stream(raw_stream: DataFrame, target: str, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Stage a raw-record stream into the append-only Parquet table at ``target``."""
    writer = (
        ingest.stage(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
