"""Groups of near-duplicate documents, found with SetSketch registers.

A document is the set of its word shingles.  Its sketch holds, for each of
several hash functions, the smallest exponentially distributed hash value,
stored as a truncated logarithm.  Bands of register values send similar sets
to common buckets.  Inside the groups that buckets connect, the registers of
two sets and their sizes give the likelihood of every similarity; pairs for
which the wanted similarity is not ruled out are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import connected_components, store

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# 36 bands of 6 registers: sets of similarity 0.85 share no band in 4 of 10^8 cases, of 0.8 in 2 of 10^5.
BANDS, BAND_REGISTERS = 36, 6
BASE = 1.001
# A pair is given up when its likeliest similarity beats the wanted one by this log-likelihood (5 standard deviations).
RULED_OUT = 12.5
# Documents and shingles that one task compares with each other at once.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000
# Size of the table that pre-selects documents before the text join; it bounds what is broadcast.
SLOTS = 1 << 20

MULTIPLIERS = np.random.default_rng(20).integers(1, 2**31, BANDS * BAND_REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words; one for a shorter text, none without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, len(words) if len(words) < size else size, dtype=np.uint64)
    for offset in range(size):
        mixed = (mixed ^ hashes[offset : offset + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a set: the logarithm, to a base near 1, of each hash function's minimum."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(MULTIPLIERS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for first in range(0, len(short), 4096):
        np.minimum(smallest, (short[first : first + 4096, None] * MULTIPLIERS).min(axis=0), out=smallest)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch_documents(shingle_words: int):
    """Per document: the size and id of its shingle set, and a bucket key for every band."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None)
                    keys.append(None)
                    continue
                ids.append(signed(xxhash.xxh3_64_intdigest(shingles.tobytes())))
                bands = registers(shingles).reshape(BANDS, BAND_REGISTERS)
                keys.append([signed(xxhash.xxh3_64_intdigest(band.tobytes(), seed=i)) for i, band in enumerate(bands)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": pd.Series(ids, dtype="Int64"), "bands": keys})

    return sketch


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def could_be_similar(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each other sketch leaves ``similarity`` possible, judged by the joint likelihood of its registers."""
    above, below = (own > others).sum(axis=1), (own < others).sum(axis=1)
    share = size / (size + sizes)
    scale = (BASE - 1) / BASE

    def log_likelihood(value: np.ndarray) -> np.ndarray:
        more = np.clip(-np.log1p(-scale * np.clip(share - (1 - share) * value, 0, 1)) / np.log(BASE), 1e-9, 1)
        less = np.clip(-np.log1p(-scale * np.clip(1 - share - share * value, 0, 1)) / np.log(BASE), 1e-9, 1)
        equal = np.clip(1 - more - less, 1e-9, 1)
        return above * np.log(more) + below * np.log(less) + (len(own) - above - below) * np.log(equal)

    most = np.minimum(share / (1 - share), (1 - share) / share)
    wanted = log_likelihood(np.minimum(similarity, most))
    best = np.max([log_likelihood(np.minimum(value, most)) for value in np.arange(0, similarity, 0.05)], axis=0)
    return (most >= similarity - 1e-9) & (best - wanted <= RULED_OUT)


def link_block(shingle_words: int, percent: int):
    """Confirmed links between the documents of one unit, as few as keep connected what similar pairs connect."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, shingle_words) for text in rows["text"]]
        rows = rows.assign(row=range(len(rows)))
        ids = [len(x) and signed(xxhash.xxh3_64_intdigest(x.tobytes())) for x in sets]
        # An id may belong to several texts; the set says which one is meant.
        rows = rows[rows["set_id"] == np.array(ids, dtype=np.int64)].drop_duplicates("set_id").sort_values("block")
        sets = [sets[row] for row in rows["row"]]
        names, blocks = rows["set_id"].to_numpy(), rows["block"].to_numpy()
        if len(sets) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = np.array([len(x) for x in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        members = np.unique(np.concatenate(sets), return_inverse=True)[1]
        sketches = np.array([registers(x) for x in sets])
        present = np.zeros(members.max() + 1, dtype=bool)
        root = np.arange(len(sets))
        links = []
        for own in range(len(sets)):
            # Pairs inside a block are compared where the block meets itself.
            others = np.arange(own + 1, len(sets))
            if blocks[0] != blocks[-1]:
                others = others[blocks[others] != blocks[own]]
            others = others[root[others] != root[own]]
            if not len(others):
                continue
            others = others[could_be_similar(sketches[own], sketches[others], sizes[own], sizes[others], percent / 100)]
            if not len(others):
                continue
            own_members = members[starts[own] : starts[own] + sizes[own]]
            present[own_members] = True
            first = others[0]
            common = np.add.reduceat(present[members[starts[first] :]], starts[first:] - starts[first], dtype=np.int64)[others - first]
            present[own_members] = False
            for other in others[100 * common >= percent * (sizes[own] + sizes[others] - common)]:
                if root[other] != root[own]:
                    links.append((names[own], names[other]))
                    root[root == root[other]] = root[own]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def find_links(docs: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between shingle sets that connect all sets of at least the wanted similarity."""
    keys = sketches.where("set_id is not null").select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    candidates = connected_components(keys.join(shared.select("key", "first"), "key").select(F.col("set_id").alias("a"), F.col("first").alias("b")))

    # One document stands for all that have the same set.
    members = candidates.withColumnRenamed("node", "set_id").join(
        sketches.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "set_id"
    )
    members = store(members, "members")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = members.join(sizes, "component").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)").cast("int"))
    # Every pair of blocks is one unit of work, and so is every block with itself.
    units = placed.select(
        "component",
        "set_id",
        "doc_id",
        "block",
        F.explode(F.expr("transform(sequence(0, blocks - 1), other -> struct(least(block, other) as low, greatest(block, other) as high))")).alias("unit"),
    )
    # The text join would move the whole corpus: a table of bounded size first drops documents that are in no group.
    slot = F.expr(f"pmod(xxhash64(doc_id), {SLOTS})")
    slots = members.select(slot.alias("slot")).distinct()
    texts = docs.select("doc_id", "text").withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").drop("slot")
    return (
        units.join(texts, "doc_id")
        .groupBy("component", "unit.low", "unit.high")
        .applyInPandas(link_block(shingle_words, percent), "a bigint, b bigint")
    )


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Texts are compared as sets of ``shingle_words`` consecutive words, A-Z
    lower-cased; a text with fewer words is one shingle.  Documents are linked
    when 100 * common shingles >= percent * all shingles of the two, and
    ``component_id`` is the smallest doc_id that links reach.  ``kept`` marks
    the document of that id.  Texts that are null or hold no words have an
    empty set and stay alone.  Rows that repeat an id keep a row each; a null
    id counts as larger than all others, and a text that only rows without an
    id hold is linked with nothing else.  Sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = store(docs.mapInPandas(sketch_documents(shingle_words), "doc_id bigint, n_shingles bigint, set_id bigint, bands array<bigint>"), "sketches")
    linked = connected_components(find_links(docs, sketches, shingle_words, percent))
    first = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    placed = store(first.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "sets")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = store(placed.join(smallest, "component").select("set_id", "component_id"), "components")
    found = sketches.drop("bands").join(components, "set_id", "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
