"""Encoding must equal the public tokenizer library's, and decoding must give the text back."""

import random

import tiktoken
from pyspark.sql import functions as F

from eventmart.llm import byte_bpe

PATH = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")


def test_same_ids_as_public_library_and_exact_round_trip(spark):
    ranks = byte_bpe.Vocabulary(PATH).ids
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    # Texts made up for the test: mixed scripts, long runs, repeated rows, no text at all.
    texts = ["".join(draw.choice(" \n\taeiounrst'd日é😀09.,!　") for _ in range(draw.randrange(80))) for _ in range(400)]
    texts += ["", None, None, "a" * 4097, "ab" * 3000, " " * 999, "don't  stop", "don't  stop", "<|endoftext|>", "\x00\x01"]
    rows = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "id int, text string, ids string")
    ids = rows.select("id", byte_bpe.encode(spark, F.col("text"), PATH).alias("tokens"))
    found = ids.select("id", "tokens", byte_bpe.decode(spark, F.col("tokens"), PATH).alias("bytes")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.id] or ""
        assert row.tokens == public.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(byte_bpe.encode(spark, F.col("text"), PATH)).collect() == []
