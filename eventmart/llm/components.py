"""What several corpus operators use: stored intermediate results, shared objects, connected components."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import session


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, which cuts its lineage."""
    path = session.scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """From now on, hand rows to this session's Python workers in batches of about ``size`` bytes, as whole texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast an object of this package; the returned function gives it inside tasks.

    The object travels with the code of its class, so workers need no copy of
    this package.  Each worker rebuilds it once and keeps it, with whatever it
    has cached, from task to task.
    """
    shared = spark.sparkContext.broadcast({"data": cloudpickle.dumps(value)})

    def get() -> Any:
        kept = shared.value
        if "object" not in kept:
            kept["object"] = cloudpickle.loads(kept["data"])
        return kept["object"]

    return get


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node it is connected to (node, component).

    Alternating star contraction: each round links the neighbours of a node to
    the smallest of them, first the larger ones, then the others, until only
    stars around the smallest nodes are left.  Rounds grow with the logarithm
    of the graph's size, and no step holds a component in one place.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while (found := fingerprint(edges)) != state:
        state = found
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = store(small.union(smallest).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
