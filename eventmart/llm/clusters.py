"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors become integers (``SCALE`` steps to a unit).  The distances from every
vector to a few fixed pivots are stored once with it.  In each round the
centroids' own distances to the pivots give a lower bound for every pair of
vector and centroid, as a side of a triangle is at least the difference of the
other two; only centroids whose bound doesn't exceed the best distance so far
are compared exactly.  Spark deals out the vectors and adds up the clusters;
the driver holds the centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import store

SCALE = 1024
# Integer components stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
PIVOTS = 6
# Pivots are the vectors farthest from each other among so many.
PIVOT_CANDIDATES = 256
# More than what rounding can add to a bound.
SLACK = 1e-4


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int) -> DataFrame:
    """(id, point) of the vectors that can be clustered, with integer components."""
    whole = F.col(vector_column).cast("array<double>")
    broken = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    large = F.raise_error(F.lit(f"components of {LARGEST // SCALE} and more can't be clustered"))
    steps = F.transform(whole, lambda x: F.when(F.abs(x) < LARGEST // SCALE, F.floor(x * SCALE)).otherwise(large.cast("bigint")))
    return vectors.where((F.size(whole) == dimensions) & ~broken).select(F.col(id_column).alias("id"), steps.alias("point"))


def farthest(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest from those before it."""
    chosen = [0]
    gap = squared(points, points[0])
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(points, points[chosen[-1]]))
    return points[chosen]


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    return ((points - centre) ** 2).sum(axis=-1)


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(points, pivot) for pivot in pivots], axis=1).astype(np.float64))


def nearest(points: np.ndarray, gaps: np.ndarray, centroids: np.ndarray, centroid_gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each point; ties go to the smaller number."""
    bounds = np.stack([np.abs(gaps - own).max(axis=1) for own in centroid_gaps], axis=1)
    first = bounds.argmin(axis=1)
    cluster, best = first.copy(), squared(points, centroids[first])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= np.sqrt(best) + SLACK) & (first != number))
        found = squared(points[rows], centroid)
        better = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = number, found[better]
    return cluster, best


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3
) -> DataFrame:
    """Cluster of every vector: id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    The first centroids are the vectors whose ids, behind the seed, have the
    smallest SHA-256.  Each round assigns all vectors, then moves every
    centroid to the rounded-down mean of its vectors; one without vectors
    stays.  Vectors of another length, null, or with a null or non-finite
    component take no part.  Repeated rows all count; a row without an id is
    clustered too, but starts a centroid only if ids run out.  With fewer
    vectors than clusters, each is a centroid; an empty table gives no rows.
    """
    whole = whole_vectors(vectors, id_column, vector_column, dimensions)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    leading = whole.orderBy(drawn.asc_nulls_last(), "point").limit(max(PIVOT_CANDIDATES, clusters)).collect()
    candidates = np.array([row["point"] for row in leading], dtype=np.int64).reshape(-1, dimensions)
    centroids = candidates[:clusters]
    pivots = farthest(candidates, PIVOTS) if len(candidates) else candidates

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"].to_numpy()).astype(np.int64)
                gaps = to_pivots(points, pivots)
                yield pd.DataFrame({"id": batch["id"], "point": [x.astype(np.int32).tobytes() for x in points], "gaps": [x.tobytes() for x in gaps]})

    id_type = whole.schema["id"].dataType.simpleString()
    table = store(whole.mapInPandas(measure, f"id {id_type}, point binary, gaps binary"), "vectors")

    def assign(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer(b"".join(batch["point"]), dtype=np.int32).reshape(len(batch), dimensions).astype(np.int64)
        gaps = np.frombuffer(b"".join(batch["gaps"]), dtype=np.float64).reshape(len(batch), len(pivots))
        return points, *nearest(points, gaps, centroids, to_pivots(centroids, pivots))

    def means(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round; every task hands on one row for each cluster."""

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                if len(batch):
                    points, cluster, _ = assign(batch, centroids)
                    np.add.at(sums, cluster, points)
                    counts += np.bincount(cluster, minlength=len(centroids))
            yield pd.DataFrame({"cluster": range(len(centroids)), "n": counts, "sums": list(sums)})

        parts = table.mapInPandas(add_up, "cluster int, n bigint, sums array<bigint>").select("cluster", "n", F.posexplode("sums").alias("at", "part"))
        moved = centroids.copy()
        total = F.sum(F.col("part").cast("decimal(20,0)"))
        for row in parts.groupBy("cluster", "at").agg(total.alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
        return moved

    for _ in range(rounds if len(centroids) else 0):
        moved = means(centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assign(batch, centroids)
                yield pd.DataFrame({"id": batch["id"], "cluster": cluster, "distance": distance})

    assigned = store(table.mapInPandas(label, f"id {id_type}, cluster int, distance bigint"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    summary = [(number, inertia[number], sum(inertia.values()), digests[number]) for number in sorted(inertia)]
    facts = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
