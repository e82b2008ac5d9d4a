"""Counts must equal those of the public tokenizer library for the whole text."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from eventmart.llm import token_counts

PATH = token_counts.model_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def public():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def counter():
    with open(PATH, "rb") as model:
        return token_counts.TokenCounter(model.read(), window=40, overlap=3)


def made_up_texts(draw):
    """Words, white space runs, scripts without spaces, rare characters and control strings, made up for the test."""
    words = ["the", "tokenisation", "Straße", "日本語の文章", "😀", "𓀀𓀁", "<s>", "</s>", "<0x0A>", "▁", "  ", "\n\n", "\t", "1234567", "é", "\x00", "aaaa"]
    return ["".join(draw.choice(words) + draw.choice(["", " "]) for _ in range(draw.randrange(1, 120))) for _ in range(300)]


def test_windows_of_any_size_give_the_count_of_the_whole_text(public, counter):
    texts = made_up_texts(random.Random(5))
    texts += [" " * 500, "a" * 500, "ab" * 300, "the" * 200, "日" * 300, "▁" * 300 + "x" + " " * 300]
    for text in texts:
        assert counter.count(text) == len(public.encode(text))


def test_an_overlap_without_a_joint_is_widened(public, counter):
    # A run of one letter can hold a token across any place, so only its end joins the windows.
    for run in (30, 45, 100, 399):
        text = "some words " * 4 + "a" * run + " and more words" * 9
        assert counter.count(text) == len(public.encode(text))


def test_null_empty_and_repeated_rows(spark, public):
    long_text = "A sentence of several words, 12.5 % of them rare: Übergrößenträger.\n" * 3000
    texts = [None, "", " ", "twice", "twice", long_text]
    rows = spark.createDataFrame([(1, text, "clash") for text in texts], "id int, text string, counts string")
    found = rows.select("text", token_counts.count_tokens(spark, F.col("text"), PATH).alias("n")).collect()
    assert sorted(row.n for row in found) == sorted(len(public.encode(text or "")) for text in texts)
    assert rows.limit(0).select(token_counts.count_tokens(spark, F.col("text"), PATH)).collect() == []
