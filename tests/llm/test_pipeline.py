"""The cleaning pipeline as a whole, on documents made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, lines string, slot int"


def write_tables(spark, folder, documents, labels, benchmark):
    tables = {"documents": (documents, DOCUMENTS), "labels": (labels, "doc_id bigint, quality int, toxic int"), "benchmark": (benchmark, "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def made_up(spark, scratch):
    """Documents by kind, with ids; a made-up word stands in for insults."""
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randrange(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    texts = {i: text(90) + "." for i in range(300)}
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] = f"{text(40)} zorgle blafft zorgle {text(3)} blafft zorgle {text(40)}."
    question, passage = text(30), text(80)
    kinds = {
        "copies": {400: texts[1], 401: texts[1], 402: texts[1].replace(texts[1].split()[-1], "another.")},
        "benchmark": {410: f"{text(50)} {question} {text(50)}."},
        "passages": {420: f"{text(30)} {passage} {text(30)}.", 421: f"{text(33)} {passage} {text(30)}."},
        "odd": {430: None, 431: "", 432: " \n\n ", 433: "x" * 300_000},
    }
    for more in kinds.values():
        texts.update(more)
    rows = [(i, value, "en" if i % 2 else None, "web", len(value or ""), "clash", i) for i, value in texts.items()]
    rows += [rows[2], rows[2], (None, text(60), None, None, None, None, None)]
    labels = [(i, 1, int(i in toxic)) for i in range(0, 300)] + [(3, None, None)]
    write_tables(spark, scratch, rows, labels, [("q1", question), ("q2", None), (None, "")])
    return scratch, toxic, set(range(300)) - toxic


def test_planted_documents_go_and_clean_ones_stay(spark, made_up):
    folder, toxic, clean = made_up
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "tokens", "n_tokens"]
    rows = found.collect()
    kept = [row.doc_id for row in rows]
    assert len(kept) == len(set(kept))
    assert clean <= set(kept)
    assert len(toxic & set(kept)) <= len(toxic) // 20
    assert not {400, 401, 410} & set(kept)
    assert None in kept
    tokens = {row.doc_id: row.n_tokens for row in rows}
    assert tokens[420] > 1.3 * tokens[421]
    # Repeated lines go before near copies are compared, so only the changed end of a copy can be left.
    assert tokens.get(402, 0) < 0.3 * tokens[1]
    assert all(row.n_tokens == len(row.tokens) for row in rows)


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
