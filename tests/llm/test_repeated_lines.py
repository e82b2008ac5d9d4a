"""Texts are compared with a one-pass model that remembers every window it has seen."""

import random
import re

from pyspark.sql import functions as F

from eventmart.llm import repeated_lines


def one_pass(rows):
    seen, out = set(), {}
    for key in sorted({(doc_id is None, doc_id or 0, text_id, tuple(lines), text) for doc_id, text_id, lines, text in rows}, key=lambda k: k[:3]):
        lines = key[3]
        covered = set()
        for at in range(len(lines) - 2):
            window = tuple(line.strip(" \t\r\n") for line in lines[at : at + 3])
            covered |= {at, at + 1, at + 2} if window in seen else set()
            seen.add(window)
        out[key[:3]] = key[4] if not covered else "".join(line for i, line in enumerate(lines) if i not in covered)
    return out


def made_up_texts(draw):
    sentence = lambda: " ".join(draw.choice(["ab", "cd", "é", "x,"]) for _ in range(draw.randrange(1, 30))) + draw.choice([". ", ".\n", "\n", "\n\n", "\t\n"])
    shared = ["".join(sentence() for _ in range(5)) for _ in range(4)] + [" ".join(f"w{i}" for i in range(55)) + ".\n"]
    parts = lambda: "".join(draw.choice(shared) if draw.random() < 0.3 else sentence() for _ in range(draw.randrange(12)))
    return [parts() for _ in range(80)] + ["", None, "\n\n\n\n", " ", "one line", shared[0] * 3, shared[4] + "end", "start\n" + shared[4]]


def test_matches_one_pass_model(spark):
    texts = made_up_texts(random.Random(1))
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (3, texts[4]), (None, texts[5]), (None, None)]
    docs = spark.createDataFrame([(a, b, "kept", 1) for a, b in rows], "doc_id bigint, text string, lines string, at int")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("h"), repeated_lines.wrap_lines(F.coalesce("text", F.lit(""))).alias("l"), "text").collect()
    assert all("".join(row.l) == (row.text or "") for row in keyed)
    expected = one_pass([tuple(row) for row in keyed])
    found = repeated_lines.remove_repeated_lines(docs, "n_removed")
    assert found.columns == [*docs.columns, "n_removed"]
    result = sorted(((r.doc_id is None, r.doc_id or 0, r.text is None, r.text or "") for r in found.collect()))
    assert result == sorted((r.doc_id is None, r.doc_id or 0, r.text is None, expected[(r.doc_id is None, r.doc_id or 0, r.h)] or "") for r in keyed)
    assert len(re.findall("w54", "".join(x[3] for x in result))) == 1
    assert {(r.lines, r["at"]) for r in found.collect()} == {("kept", 1)}


def test_passage_is_found_wherever_in_a_line_it_stands(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    character = lambda: chr(draw.randrange(0x4E00, 0x9000))
    for space, size, make in ((" ", 60, word), ("", 200, character)):
        passages = [[make() for _ in range(size)] for _ in range(12)]
        texts = [space.join([*(make() for _ in range(before)), *words, *(make() for _ in range(9))]) for before in (3, 5, 14) for words in passages]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        found = {row.doc_id: row.text for row in repeated_lines.remove_repeated_lines(docs).collect()}
        for i, text in enumerate(texts):
            assert found[i] == text if i < 12 else len(found[i]) < 0.7 * len(text)
            assert found[i].startswith(text[:3]) and found[i].endswith(text[-3:])


def test_blank_lines_do_not_count(spark):
    texts = [f"Text {i} begins.\n\nReferences\n\u00a0\n\nIt ends with {i}.\n\n" for i in range(3)]
    shared = "\n\nOne line.\n\nAnother line.\n \nA third line."
    texts += [f"Before {i}.{shared}\n\nAfter {i}." for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [row.text for row in repeated_lines.remove_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == [*texts[:4], "Before 1.\n\nAfter 1."]


def test_long_text_and_empty_table(spark):
    text = "word " * 200_000 + "\n" * 5000
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert len(repeated_lines.remove_repeated_lines(docs).first().text) < len(text) / 1000
    assert repeated_lines.remove_repeated_lines(docs.limit(0)).collect() == []


def test_windows_of_all_texts_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([(1, 7, list("ababa")), (None, 8, list("bab"))], "doc_id bigint, text_id bigint, lines array<string>")
    found = repeated_lines.repeated_windows(rows)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(tuple(row)[1:] for row in found.collect()) == [(7, 2), (8, 0)]
