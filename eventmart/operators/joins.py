"""Join helpers that keep shuffles and broadcasts under control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.  Above it the
# join falls back to a shuffle join, which adaptive execution may still turn
# into a broadcast once it has seen the real size.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check is one counting job over ``df``; it is meant for lookups and
    listings, never for the large side of a join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# Largest key list turned into a literal IN filter (pushed to the file scan).
DEFAULT_PUSHDOWN_KEYS = 10_000


def restrict_to_keys(df: DataFrame, keys: DataFrame, column: str, max_keys: int = DEFAULT_PUSHDOWN_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``column`` value appears in the one-column ``keys``.

    A short key list becomes an ``IN`` filter that reaches the Parquet scan,
    where row-group statistics skip data of other keys; a long one becomes a
    semi-join, broadcast when its size allows.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
    if wanted.count() <= max_keys:
        values = [r[column] for r in wanted.collect() if r[column] is not None]
        return df.where(F.col(column).isin(values)) if values else df.limit(0)
    return df.join(broadcast_if_small(wanted), column, "left_semi").select(*df.columns)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Redistribute ``df`` round-robin when it has fewer partitions than the cluster has cores.

    Meant for the input of an operator whose output is much larger than its
    input (a fan-out join): with a few input splits, all of that output would
    otherwise be produced by a few tasks.  An input with enough splits (any
    large data set) is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
