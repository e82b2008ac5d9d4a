"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Each hash table cuts space into cells by a few random normal projections.  A
query visits its own cell and those around it, the likeliest to hold a
neighbour first, judged by how near the query lies to the cell walls.  The
candidates of all tables are compared with the query by the exact measure.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.components import store

TABLES, PROJECTIONS, CELL_WIDTH, PROBES = 4, 6, 2.0, 56
# Index rows that one task compares with queries at once.
UNIT_ROWS, QUERY_ROWS = 20_000, 256
FOUND = "query_key bigint, key bigint, score double"

# Steps to neighbouring cells, at most three walls away.
STEPS = np.array([step for step in itertools.product((-1, 0, 1), repeat=PROJECTIONS) if np.count_nonzero(step) <= 3])


def cell_positions(vectors: np.ndarray, table: int) -> np.ndarray:
    """Place of each vector on a table's projections, in cell widths."""
    draw = np.random.default_rng([table, vectors.shape[1]])
    return (vectors @ draw.normal(size=(vectors.shape[1], PROJECTIONS)) + draw.uniform(0, CELL_WIDTH, PROJECTIONS)) / CELL_WIDTH


def cell_names(cells: np.ndarray, table: int) -> np.ndarray:
    return ((cells.astype(np.int64) & 0x3FF) << (10 * np.arange(PROJECTIONS))).sum(axis=-1) * TABLES + table


def to_sphere(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Lift vectors to the unit sphere, where the nearest point has the largest inner product with a query."""
    scaled = vectors / largest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])


def hash_vectors(largest: float, probes: int):
    """(key, vector, cell) for every cell that a vector belongs to (one probe) or visits, in all tables."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(part["vector"]).astype(np.float64)
                if probes == 1:
                    placed = to_sphere(vectors, largest)
                else:
                    placed = np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))])
                cells = []
                for table in range(TABLES):
                    position = cell_positions(placed, table)
                    own = np.floor(position)
                    below = position - own
                    # Squared distances to the walls that a step crosses: the smaller their sum, the likelier a neighbour.
                    cost = np.where(STEPS == -1, below[:, None] ** 2, np.where(STEPS == 1, (1 - below[:, None]) ** 2, 0)).sum(axis=2)
                    best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
                    cells.append(cell_names(own[:, None] + STEPS[best], table))
                yield pd.DataFrame({"key": part["key"].to_numpy(), "cells": list(np.concatenate(cells, axis=1))})

    return hashed


def compare(limit: int):
    """The ``limit`` best index rows of one unit for each of its queries, among the cells that the query visits."""

    def best(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(index):
            names, cell = np.unique(index["cell"], return_inverse=True)
            vectors, keys = np.stack(index["vector"]).astype(np.float64), index["key"].to_numpy()
            for first in range(0, len(queries), QUERY_ROWS):
                part = queries.iloc[first : first + QUERY_ROWS]
                visits = np.array([np.isin(names, cells) for cells in part["cells"]])
                scores = np.where(visits[:, cell], np.stack(part["vector"]).astype(np.float64) @ vectors.T, -np.inf)
                for query, row in zip(part["query_key"], scores, strict=True):
                    # The same vector may lie in several visited cells, one for each table.
                    top = np.flatnonzero(row >= np.partition(row, -limit * TABLES)[-limit * TABLES]) if len(row) > limit * TABLES else np.arange(len(row))
                    top = top[np.lexsort((keys[top], -row[top]))]
                    top = top[np.isfinite(row[top])]
                    top = top[np.sort(np.unique(keys[top], return_index=True)[1])][:limit]
                    found.append(pd.DataFrame({"query_key": query, "key": keys[top], "score": row[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_key": [], "key": [], "score": []})

    return best


def search(queries: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """Compare queries (query_key, vector, cells) with an index (key, vector, cell); large cells are dealt to several units."""
    units = max(1, index.count() // UNIT_ROWS)
    slices = index.groupBy("cell").agg(F.ceil(F.count("*") / UNIT_ROWS).alias("slices"))
    dealt = index.join(slices, "cell").withColumn("unit", F.expr(f"pmod(xxhash64(cell, pmod(xxhash64(key), slices)), {units})"))
    visits = queries.select("query_key", F.explode("cells").alias("cell")).join(slices, "cell")
    visits = visits.withColumn("unit", F.explode(F.expr(f"array_distinct(transform(sequence(0L, slices - 1), s -> pmod(xxhash64(cell, s), {units})))")))
    asked = visits.groupBy("query_key", "unit").agg(F.collect_set("cell").alias("cells")).join(queries.select("query_key", "vector"), "query_key")
    return asked.groupBy("unit").cogroup(dealt.groupBy("unit")).applyInPandas(compare(limit), FOUND)


def top(rows: DataFrame, by: str, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of each group, with their rank; most are dropped before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= limit)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for every query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries, and
    every other row is a candidate.  Ties go to the smaller vec_id.  Vectors
    that are null, zero, or hold null or non-finite components take no part,
    nor do rows without an id; rows that repeat id and vector count once.
    Only vectors of equal length are compared.  A query for which hashing
    finds fewer than ``k`` is compared with all vectors.
    """
    sound = F.expr(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and"
        " forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")).where(sound).distinct()
    rows = rows.select("vec_id", "is_query", F.transform("embedding", lambda x: x + F.lit(0.0)).alias("vector"))
    # Equal vectors are searched once; with ties to the smaller id, the first k + 1 of them are all that any query can need.
    rows = store(rows.withColumn("same", F.xxhash64("vector")), "vectors")
    ids = top(rows.select("same", "vec_id"), "same", [F.col("vec_id")], k + 1).groupBy("same").agg(F.min("vec_id").alias("first"), F.collect_list("vec_id").alias("ids"))
    distinct = store(
        ids.join(rows.select("same", "vec_id", "vector"), [ids["same"] == rows["same"], ids["first"] == rows["vec_id"]])
        .select(ids["same"].alias("key"), "ids", "vector").dropDuplicates(["key"]),
        "distinct",
    )
    asked = distinct.join(rows.where("is_query").select(F.col("same").alias("key")).distinct(), "key", "left_semi")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x, F.sqrt)
    largest = distinct.agg(F.max(norm)).first()[0] or 1.0

    schema = "key bigint, cells array<bigint>"
    index = distinct.select("key", "vector").mapInPandas(hash_vectors(largest, 1), schema).join(distinct.select("key", "vector"), "key")
    index = store(index.select("key", "vector", F.explode("cells").alias("cell")).withColumn("cell", F.expr("xxhash64(cell, size(vector))")), "index")
    sizes = F.expr("transform(cells, cell -> xxhash64(cell, size(vector)))")
    queries = asked.select("key", "vector").mapInPandas(hash_vectors(largest, PROBES), schema).join(asked.select("key", "vector"), "key")
    queries = store(queries.select(F.col("key").alias("query_key"), "vector", sizes.alias("cells")), "queries")
    found = store(search(queries, index, k + 1).distinct(), "found")

    # Few or lonely vectors: the exact way, with one cell for all vectors of a length.
    enough = found.join(distinct.select("key", F.size("ids").alias("n")), "key").groupBy("query_key").agg(F.sum("n").alias("n")).where(f"n > {k}")
    rest = queries.join(enough, "query_key", "left_anti").withColumn("cells", F.array(F.size("vector").cast("bigint")))
    everything = distinct.select("key", "vector", F.size("vector").cast("bigint").alias("cell"))
    if not rest.isEmpty():
        found = found.union(search(rest, everything, k + 1)).dropDuplicates(["query_key", "key"])

    best = top(found, "query_key", [F.desc("score"), F.col("key")], 2 * k + 2)
    members = best.join(distinct.select("key", "ids"), "key").select("query_key", "score", F.explode("ids").alias("vec_id"))
    nearest = top(members, "query_key", [F.desc("score"), F.col("vec_id")], k + 1).groupBy("query_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("nearest")
    )
    others = F.slice(F.filter("nearest", lambda x: x.vec_id != F.col("query_id")), 1, k)
    answers = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("same").alias("query_key")).join(store(nearest, "nearest"), "query_key")
    return answers.select("query_id", F.posexplode(others).alias("at", "x")).select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")
