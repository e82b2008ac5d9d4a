"""Phrases must equal those of a plain version that counts every phrase of every text."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventmart.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_version(rows, longest, minimum, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    kept = {key: a for key, a in counts.items() if a >= minimum and len(key[1]) > 1}
    inner = {
        (lang, words[i:j]) for (lang, words), a in kept.items() for i in range(len(words)) for j in range(i + 1, len(words) + 1)
        if j - i < len(words) and counts[lang, words[i:j]] == a
    }
    out = []
    for lang in sizes:
        scored = []
        for (own, words), a in kept.items():
            if own == lang and (own, words) not in inner:
                cuts = [(1000 * a * sizes[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def made_up_texts(draw, n):
    words = ["New", "York", "city", "of", "the", "é", "É", "x", " ", "a b", "日本", "tab\tbed"]
    phrase = ["new york city hall", "one two three four five six", "of the"]
    word = lambda: draw.choice(phrase) if draw.random() < 0.2 else draw.choice(words)
    return [(draw.choice(["en", "de", None, ""]), "".join(word() + draw.choice([" ", " ", " ", "  ", ". ", "\n", "\x0b", ",,"]) for _ in range(draw.randrange(40)))) for _ in range(n)]


def test_held_phrases_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_BYTES", 1 << 20)
    tables, passed = [], []
    for turn in range(40):
        # Long words: few phrases take much memory.  Half of them come again in every table.
        phrases = [f"{i if i % 2 else -turn * 50 - i} {'x' * 2000}" for i in range(50)]
        tables.append(pa.table({"lang": ["en"] * 50, "phrase": phrases, "slot": [1] * 50, "n": [2] * 50}))

    def watched(held, summed_up=collocations.summed_up):
        passed.append(sum(table.nbytes for table in held))
        return summed_up(held)

    monkeypatch.setattr(collocations, "summed_up", watched)
    counts = Counter()
    for table in collocations.add_up(iter(tables)):
        for row in table.to_pylist():
            counts[row["phrase"]] += row["n"]
    direct = Counter()
    for table in tables:
        for row in table.to_pylist():
            direct[row["phrase"]] += row["n"]
    assert counts == direct
    assert len(passed) > 1 and max(passed) < 1.2 * (1 << 20)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_matches_plain_version(spark, batch_rows):
    rows = made_up_texts(random.Random(batch_rows), 400) + [("en", None), ("en", ""), ("xx", " \t"), ("en", "again and again " * 9)]
    rows += [rows[0]] * 5
    docs = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in rows], "lang string, text string, n int, words string").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = collocations.find_collocations(docs, minimum=8, top=50)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect())) == plain_version(rows, 5, 8, 50)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_long_texts_are_cut_only_where_pieces_end(spark, monkeypatch):
    rows = [("en", "left right " * 3000 + ". " + "up down, " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 100)
    assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == plain_version(rows, 5, 100, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 900_000_000_000_007, 9_000_000_000_000_000_011, 900_000_000_000_019, 8_999_999_999_999_999
    row = spark.range(1).select(collocations.whole_score(*(F.lit(x) for x in (a, n, left, right))).alias("score")).first()
    assert row.score == 1000 * a * n // (left * right)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
