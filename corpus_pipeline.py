"""Cleans a document collection for training: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import byte_bpe, decontamination, near_duplicates, repeated_lines, toxicity
from eventmart.llm.components import store
from eventmart.llm.jobs import RANK_FILE, TOXIC_SCORE
from eventmart.sources.tables import read_parquet_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of the toxic label stays below the threshold."""
    model = toxicity.train(docs, read_parquet_table(spark, folder, "labels"))
    return docs.where(toxicity.judge_toxicity(spark, F.col("text"), model)["score"] < TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one shows; one that held nothing else goes.  ``n_chars`` follows the text."""
    removed = "lines removed"
    cut = repeated_lines.remove_repeated_lines(docs, removed).where((F.col(removed) == 0) | (F.trim("text") != ""))
    return cut.drop(removed).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat id and text, one.  Documents without an id stay."""
    groups = near_duplicates.group_near_duplicates(docs)
    dropped = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    found = decontamination.find_benchmark(F.col("text"), read_parquet_table(spark, folder, "benchmark"))
    return docs.where(found["n_hit"] == 0)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    ids = byte_bpe.encode(spark, F.col("text"), byte_bpe.rank_file(RANK_FILE))
    return docs.select("doc_id", "lang", "source", ids.alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to the shared folder and read again."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
