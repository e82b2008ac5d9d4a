"""Runnable corpus jobs: each reads a folder of Parquet tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import byte_bpe, chat_format, clusters, collocations, decontamination, language_model, main_text, near_duplicates, neighbours, personal_data, repeated_lines, token_counts, toxicity
from eventmart.llm.components import store
from eventmart.sources.tables import read_parquet_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_SCORE = 0.3
TOKEN_LIMIT = 4096


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests.

    The ids are written before they are decoded, so that no core runs an
    encoder and a decoder at once.
    """
    path = byte_bpe.rank_file(RANK_FILE)
    texts = read_parquet_table(spark, folder, "documents")
    ids = store(texts.select("doc_id", byte_bpe.encode(spark, F.col("text"), path).alias("ids")), "token-ids")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(spark, F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words shared with benchmark items, and those items."""
    found = decontamination.find_benchmark(F.col("text"), read_parquet_table(spark, folder, "benchmark"))
    return read_parquet_table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near copies (three-word shingles, similarity 0.85) and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(read_parquet_table(spark, folder, "documents"), 3, 85)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability of the toxic label, learned without a held-out quarter of the documents."""
    documents = read_parquet_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(documents, read_parquet_table(spark, folder, "labels").where(~held_out))
    judged = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.judge_toxicity(spark, F.col("text"), model).alias("found"))
    return judged.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "found.passages"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_parquet_table(spark, folder, "embeddings"), F.expr("vec_id % 20 = 0"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from its formatted training windows."""
    return chat_format.summarize(chat_format.format_windows(conversations))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages seen before, and the number of lines removed."""
    return repeated_lines.remove_repeated_lines(read_parquet_table(spark, folder, "documents").select("doc_id", "text"), "n_removed")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page and its length."""
    return main_text.extract_main_text(read_parquet_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: certain personal data by kind, and all spans to redact."""
    found = personal_data.find_personal_data(read_parquet_table(spark, folder, "documents"))
    kinds = list(personal_data.PATTERNS)
    base = personal_data.written_out(personal_data.all_spans(kinds))
    return found.withColumn("further", F.array_sort("further")).select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        personal_data.written_out(personal_data.all_spans([*kinds, "further"])).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learned without a held-out tenth of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_documents(read_parquet_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    n_tokens = token_counts.count_tokens(spark, F.col("text"), token_counts.model_file(PIECE_MODEL))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = read_parquet_table(spark, folder, "documents").select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in each language, with their exact counts."""
    return collocations.find_collocations(read_parquet_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its distance to the centroid, and how tight the clusters are."""
    return clusters.cluster_vectors(read_parquet_table(spark, folder, "embeddings"))
