"""Segments are compared with all possible ones, scores with labels the model has not seen."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from eventmart.llm import toxicity


def test_segments_are_maximal():
    draw = np.random.default_rng(4)
    for _ in range(300):
        scores = draw.normal(-0.2, 1, draw.integers(0, 25)).round(1)
        found = toxicity.maximal_segments(scores)
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max((sums[j] - sums[i] for i in range(len(sums)) for j in range(i, len(sums))), default=0)
        assert abs(max((total for *_, total in found), default=0) - best) < 1e-9
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))
        assert sum(after - first for first, after, _ in found) >= (scores > 0).sum()


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(6)
    # Made-up words stand in for insults, in two word families.
    word = lambda: "".join(draw.choice("aeioumnrst") for _ in range(draw.randrange(2, 8)))
    insult = lambda: draw.choice(["zorgle", "blafft", "quix" + word()])
    rows = []
    for i in range(1200):
        toxic = int(draw.random() < 0.2)
        words = [word() for _ in range(draw.randrange(5, 200))]
        if toxic:
            at = draw.randrange(len(words))
            words[at:at] = [insult(), insult().upper()]
        rows.append((i, " ".join(words), toxic, "x"))
    docs = spark.createDataFrame([(i, text, x) for i, text, _, x in rows], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic, _ in rows if i % 4] + [(None, 1), (1, None), (2, rows[2][2])], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.j for r in docs.select("doc_id", toxicity.judge_toxicity(spark, F.col("text"), model).alias("j")).collect()}
    held_out = [(found[i].score >= 0.3, bool(toxic)) for i, _, toxic, _ in rows if i % 4 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.97
    shown = next(i for i, _, toxic, _ in rows if toxic and found[i].passages)
    passage = found[shown].passages[0]
    assert any(x in rows[shown][1][passage.start : passage.end].lower() for x in ("zorgle", "blafft", "quix"))
    odd = spark.createDataFrame([(None,), ("",), ("...",), ("aeio " * 30_000 + "zorgle blafft quixa quixe quixi",)], "text string")
    scores = [r.j.score for r in odd.select(toxicity.judge_toxicity(spark, F.col("text"), model).alias("j")).collect()]
    assert max(scores[:3]) < 0.3 <= scores[3] <= 1


def test_later_passages_with_the_same_words_are_found():
    # Made-up words stand in for insults.
    weights = np.zeros(toxicity.SLOTS)
    insults = ["zorgle", "blafft", "quix"]
    weights[[toxicity.slots_of(word)[-1] for word in insults]] = 5.0
    model, filler = toxicity.ToxicityModel(weights), " ".join(f"w{i}" for i in range(80))
    passage = " ".join(insults)
    twice = f"{passage} {filler} {passage}"
    assert [twice[x["start"] : x["end"]] for x in model.judge(twice)[1]] == [passage, passage]
    singly = " ".join(f"{word} {filler}" for word in insults)
    assert model.judge(f"{singly} {passage}")[0] > 0.9 > 0.5 > model.judge(singly)[0]
    assert model.judge(f"{filler} zorgle zorgle zorgle")[0] < 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert docs.select(toxicity.judge_toxicity(spark, F.col("text"), model).alias("j")).first().j.score < 0.3


def test_segments_of_a_million_words_take_seconds():
    draw = np.random.default_rng(0)
    scores = np.where(draw.random(1_000_000) < 0.2, 1.0, -0.3) * draw.random(1_000_000)
    start = time.process_time()
    assert toxicity.maximal_segments(scores)
    assert time.process_time() - start < 20
