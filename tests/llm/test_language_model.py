"""Word counts are compared with a direct count, gradients with differences, and the network with the frequencies."""

import math
import random
from collections import Counter

import numpy as np

from eventmart.llm import language_model as lm


def test_gradients_match_differences(monkeypatch):
    draw = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in lm.new_weights(np.ones(lm.FREQUENT), 5.0).items()}
    states, targets = draw.normal(size=(7, lm.HIDDEN)), np.array([0, 5, 40, lm.FREQUENT, 99, 5, 700])
    slopes = {k: np.zeros_like(v) for k, v in weights.items()}
    back = lm.output_loss(weights, states, targets, slopes)[1]
    loss = lambda: -lm.output_loss(weights, states, targets)[0].sum()
    for array, slope, at in ((weights["class"], slopes["class"], (3, 1)), (weights["word"], slopes["word"], (0, 2, 5)), (states, back, (2, 4))):
        array[at] += 1e-5
        high = loss()
        array[at] -= 2e-5
        assert abs((high - loss()) / 2e-5 - slope[at]) < 1e-5
        array[at] += 1e-5


def test_scores(spark):
    draw = random.Random(3)
    # Made-up sentences in which every word decides the next one.
    after = {f"w{i}": [f"w{(i * 7 + j) % 50}" for j in range(2)] for i in range(50)}
    rows = []
    for i in range(400):
        words = ["w0"]
        for _ in range(draw.randrange(5, 120)):
            words.append(draw.choice(after[words[-1]]))
        rows.append((i, " ".join([*words, f"Odd{i}é"]), i % 10 == 0, "x"))
    rows += [(500, None, True, "x"), (501, "", None, "x"), (502, "W1\tw1 \x0b" * 3000, True, "x"), (7, rows[7][1], False, "x")]
    found = lm.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, block string")).collect()
    split = lambda text: (text or "").encode().lower().split() + [None]
    counts = Counter(x for _, text, out, _ in rows if not out for x in split(text))
    total, texts = sum(counts.values()), {i: text for i, text, *_ in rows}
    assert len(found) == len(rows)
    for row in found:
        tokens = split(texts[row.doc_id])
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[x] > 0 for x in tokens), total)
        assert abs(row.base_score - base) < 1e-6 * max(1, abs(base))
        assert row.score < 0
    held_out = [row for row in found if row.held_out and row.doc_id < 400]
    assert sum(row.score for row in held_out) > 0.8 * sum(row.base_score for row in held_out)


def test_every_document_trains_the_network(spark):
    # Each word stands in one document only, so its weights move only if that document is used.
    texts = [f"own{i}" if i < 700 else "" for i in range(4000)]
    words = np.array([lm.tokens_of(text)[0] for text in texts[:700]])
    docs = spark.createDataFrame([(lm.tokens_of(text).tobytes(),) for text in texts], "tokens binary")
    trained = lm.train(docs, words, np.ones(700), 1.0)
    start = lm.new_weights(np.pad(np.ones(700), (0, lm.FREQUENT - 700)), 1.0)
    assert (np.abs(trained["input"] - start["input"]).max(axis=1)[:700] > 1e-4).all()


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], "doc_id bigint, text string, held_out boolean")).collect() == []
