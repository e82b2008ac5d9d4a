"""Shared windows are compared with a scan that tries every window at every word."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eventmart.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items):
    words, hit, owners = re.findall(WORD, lower(text)), set(), set()
    for item_id, item in items:
        parts = re.findall(WORD, lower(item))
        size = min(10, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for at in range(len(words) - size + 1 if parts else 0):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                if item_id is not None:
                    owners.add(str(item_id))
    return len(words), len(hit), sorted(owners)


@pytest.mark.parametrize("chars_per_automaton", [500_000, 40])
def test_matches_brute_force(spark, monkeypatch, chars_per_automaton):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars_per_automaton)
    draw = random.Random(5)
    words = ["a", "B", "cé", "9", "İx", "d"]
    say = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "--", "\x00"]) for _ in range(n))
    items = [(i, say(draw.randrange(9, 14))) for i in range(30)] + [(30, "zz Top"), (31, None), (32, "..."), (30, "zz Top"), (None, "odd one"), (33, "")]
    texts = [say(draw.randrange(60)) for _ in range(60)] + [x for _, x in items] + ["zz top" * 2, "ZZ  TOP! zz", "the odd one", say(20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for row in docs.select("*", decontamination.find_benchmark(F.col("text"), benchmark).alias("f")).collect():
        assert (row.f.n_words, row.f.n_hit, row.f["items"]) == brute_force(row.text, items)
        inside = "|".join(row.text[start:end] for start, end in row.f.spans) if row.text else ""
        assert len(re.findall(WORD, lower(inside))) == row.f.n_hit


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = spark.createDataFrame([("some words",)], "text string")
    assert docs.select(decontamination.find_benchmark(F.col("text"), none).alias("f")).first().f.n_hit == 0
    assert docs.limit(0).select(decontamination.find_benchmark(F.col("text"), none)).collect() == []
