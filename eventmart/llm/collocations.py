"""Phrases whose words occur together far more often than apart, with exact counts.

Phrases are mined in partitions.  The texts are dealt to a fixed number of
shards.  A phrase that is frequent in all texts must be so in at least one
shard, measured by that shard's part of all words; each shard is therefore
mined completely at its lowered threshold, and then the phrases found in any
of them are counted exactly over all.  This is done for one length after the
other, so that a longer phrase is looked for only where both phrases one word
shorter are frequent everywhere.

A shard has no place of its own: many tasks count its phrases by 64-bit hash,
and Spark adds them up.  Sets of phrases travel as a bit filter of fixed size.
What hashes or the filter let through by mistake is counted by its text and
then found too rare, so results don't depend on them; they only save work.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.components import limit_batches, store

SHARDS = 10
# Characters that end a piece of text; phrases don't reach across.
PIECE_ENDS = r"[.,;:!?\n-\r]+"
END = "\n"
# Words in a block, a row of the stored words.
BLOCK_WORDS = 200_000
BLOCK = "shard int, lang string, n bigint, words array<string>, hashes binary, codes binary"
FILTER_BITS = 27
# Bytes of phrases that a task holds and adds up before it hands them on; adding up takes several times as much memory.
HELD_BYTES = 32 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of words of one language from texts (lang, text), cut where pieces end."""
    shard = TaskContext.get().partitionId() % SHARDS
    for batch in batches:
        order = pc.sort_indices(batch.column("lang"))
        langs, texts = batch.column("lang").take(order), pc.ascii_lower(batch.column("text").take(order))
        texts = pc.replace_substring_regex(pc.binary_join_element_wise(texts, END, ""), PIECE_ENDS, f" {END} ")
        lists = pc.split_pattern(pc.replace_substring(texts, "\t", " "), " ")
        words = lists.flatten()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        filled = pc.not_equal(words, "")
        words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
        if not len(words):
            continue
        lang_codes = langs.dictionary_encode().indices.to_numpy()[owner]
        ends = np.flatnonzero(pc.equal(words, END).to_numpy(zero_copy_only=False))
        last = np.append((ends[1:] // BLOCK_WORDS != ends[:-1] // BLOCK_WORDS) | (lang_codes[ends[1:]] != lang_codes[ends[:-1]]), True)
        first = 0
        for after in (ends[last] + 1).tolist():
            coded = words[first:after].dictionary_encode()
            codes, own = coded.indices.to_numpy().astype(np.int32), coded.dictionary
            codes = np.where(codes == own.index(END).as_py(), np.int32(-1), codes)
            hashes = pd.util.hash_array(np.asarray(own.to_pylist(), dtype=object), categorize=False)
            row = [shard, langs[int(owner[first])].as_py(), int((codes >= 0).sum()), own.to_pylist(), hashes.tobytes(), codes.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.binary(), pa.binary()), strict=True)],
                ["shard", "lang", "n", "words", "hashes", "codes"],
            )
            first = after


class Block:
    """The words of one block as numbers, and the phrases that start at each of them."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        value = lambda name: batch.column(name)[row]
        self.shard, self.lang = value("shard").as_py(), value("lang").as_py()
        self.words = value("words").values if "words" in batch.schema.names else None
        self.hashes = np.frombuffer(value("hashes").as_buffer(), dtype=np.uint64)
        self.codes = np.frombuffer(value("codes").as_buffer(), dtype=np.int32).astype(np.int64)
        places = np.arange(len(self.codes))
        ends = np.where(self.codes < 0, places, len(places))
        # Words from each place to the end of its piece.
        self.room = np.minimum.accumulate(ends[::-1])[::-1] - places
        self.lang_hash = pd.util.hash_array(np.array([self.lang], dtype=object), categorize=False)[0]

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """64-bit hash of the phrases that start at the given places."""
        found = np.full(len(at), self.lang_hash)
        for step in range(length):
            found = found * ODD + self.hashes[self.codes[at + step]]
        return (found ^ (found >> np.uint64(32))) * ODD

    def places(self, length: int, shorter: np.ndarray | None) -> np.ndarray:
        """Where a phrase starts whose two parts of one word less are in the filter ``shorter``."""
        at = np.flatnonzero(self.room >= length)
        if shorter is not None:
            for offset in (0, 1):
                at = at[passes(shorter, slots(self.keys(at + offset, length - 1)))]
        return at

    def count(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """One place and the number of occurrences of every different phrase among the given places."""
        key = np.zeros(len(at), dtype=np.int64)
        for step in range(length):
            if step > 1:
                # Numbers without gaps keep the key within 64 bits.
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.hashes) + self.codes[at + step]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        return at[first], n

    def texts(self, at: np.ndarray, length: int) -> pa.Array:
        return pc.binary_join_element_wise(*(self.words.take(pa.array(self.codes[at + step])) for step in range(length)), " ")


def slots(keys: np.ndarray) -> np.ndarray:
    """Filter slot, from 1, of each hash."""
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64) + 1


def passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which slots are set in a filter."""
    return (bits[(slots - 1) >> 3] >> ((slots - 1) & 7).astype(np.uint8) & 1).astype(bool)


def filter_of(slots: DataFrame) -> np.ndarray:
    """The bit filter that holds all values of the column ``slot``; the driver gets it in parts of fixed number and size."""
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in parts.toLocalIterator():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[(row["part"] - 1) * len(part) :][: len(part)] = part
    return bits


def summed_up(tables: list[pa.Table]) -> pa.Table:
    """One row per phrase of all tables."""
    names = ["lang", "phrase", "slot"]
    return pa.concat_tables(tables).group_by(names).aggregate([("n", "sum")]).select([*names, "n_sum"]).rename_columns([*names, "n"])


def add_up(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """The phrases of all tables with their numbers added up as far as HELD_BYTES allow."""
    held, size = [], 0
    for table in tables:
        held.append(table)
        size += table.nbytes
        if size > HELD_BYTES:
            held = [summed_up(held)]
            size = held[0].nbytes
        if size > HELD_BYTES / 2 and len(held) == 1:
            yield held[0]
            held, size = [], 0
    if held:
        yield summed_up(held)


def count_phrases(blocks: DataFrame, support: dict[int, float], length: int, minimum: int, shorter: np.ndarray | None) -> DataFrame:
    """(lang, phrase, slot, a, length) of all phrases of one length that occur ``minimum`` times or more.

    ``support`` has the lowered threshold of each shard.
    """
    share = lambda bits: blocks.sparkSession.sparkContext.broadcast(None if bits is None else zlib.compress(bits, 1))
    unpack = lambda shared: None if shared.value is None else np.frombuffer(zlib.decompress(shared.value), dtype=np.uint8)
    shared_known = share(shorter)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpack(shared_known)
        for batch in batches:
            found: dict[int, list[np.ndarray]] = {}
            for row in range(batch.num_rows):
                block = Block(batch, row)
                found.setdefault(block.shard, []).append(block.keys(block.places(length, known), length))
            for shard, parts in found.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), shard, dtype=np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], ["shard", "key", "n"])

    mined = blocks.select("shard", "lang", "hashes", "codes").mapInArrow(mine, "shard int, key bigint, n bigint")
    least = F.element_at(F.create_map(*(F.lit(x) for item in support.items() for x in item)), F.col("shard")) if support else F.lit(0.0)
    frequent = mined.groupBy("shard", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    shared_candidates = share(filter_of(frequent.select((F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1).alias("slot"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, candidates = unpack(shared_known), unpack(shared_candidates)

        def tables() -> Iterator[pa.Table]:
            for batch in batches:
                for row in range(batch.num_rows):
                    block = Block(batch, row)
                    at = block.places(length, known)
                    at, n = block.count(at[passes(candidates, slots(block.keys(at, length)))], length)
                    langs = pa.array([block.lang]).take(pa.array(np.zeros(len(at), dtype=np.int64)))
                    yield pa.table([langs, block.texts(at, length), pa.array(slots(block.keys(at, length))), pa.array(n)], ["lang", "phrase", "slot", "n"])

        for table in add_up(tables()):
            yield from table.to_batches()

    counted = blocks.mapInArrow(count, "lang string, phrase string, slot bigint, n bigint")
    summed = counted.groupBy("lang", "phrase", "slot").agg(F.sum("n").alias("a"))
    return store(summed.where(F.col("a") >= minimum).withColumn("length", F.lit(length)), "phrases")


def whole_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact for products of up to 38 digits."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", (wide(a * 1000) * wide(n)), (wide(left) * wide(right)))


def rank_phrases(phrases: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language by the score of their weakest cut."""
    several = phrases.where("length > 1").select("lang", "phrase", "a", "length", F.split("phrase", " ").alias("words"))
    join = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    cuts = several.select("lang", "phrase", "a", "length", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"), join(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest")
    )
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    weakest = F.min(F.struct(whole_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r", "n")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a").agg(weakest)
    # A phrase that occurs only inside a longer one does so in one that is a word longer.
    one_less = F.explode(F.array(join(F.lit(1), F.col("length") - 1), join(F.lit(2), F.col("length") - 1)))
    inner = several.where("length > 2").select("lang", one_less.alias("phrase"), "a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.join(inner, ["lang", "phrase", "a"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def find_collocations(docs: DataFrame, longest: int = 5, minimum: int = 100, top: int = 2000) -> DataFrame:
    """Each language's strongest phrases of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    ``a`` is the number of a phrase's occurrences, ``minimum`` or more; ``n``
    counts the language's words.  Cut into two parts that occur ``l`` and
    ``r`` times, a phrase scores floor(1000 * a * n / (l * r)); its lowest cut
    counts, the first one in a tie.  Phrases that occur only as a part of a
    longer one are left out.  Null texts have no words, texts without a
    language belong to ``und``; repeated rows all count, and other columns
    play no part.  An empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = store(texts.mapInArrow(cut_words, BLOCK), "words")
    sizes = store(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")
    own = {row["shard"]: row["n"] for row in blocks.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    support = {shard: minimum * n / max(sum(own.values()), 1) * (1 - 1e-9) for shard, n in own.items()}
    phrases, shorter = [], None
    for length in range(1, longest + 1):
        phrases.append(count_phrases(blocks, support, length, minimum, shorter))
        shorter = filter_of(phrases[-1])
    every = phrases[0]
    for more in phrases[1:]:
        every = every.union(more)
    return rank_phrases(every.drop("slot"), sizes, top)
