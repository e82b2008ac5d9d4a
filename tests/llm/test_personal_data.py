"""Certain spans are compared with a direct reading of their definition in Python."""

import random
import re

from pyspark.sql import functions as F

from eventmart.llm import personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(x) for x in text if "0" <= x <= "9"]
    doubled = [x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(x) <= 255 for x in text.split(".")),
        "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_certain_spans_and_selection(spark):
    draw = random.Random(9)
    # All numbers, addresses and codes are made up for the test.
    parts = ["4111 1111-1111 1111", "4111111111111112", "a.b@c.d-e.fr", "x@y", "@@", "_q@w.v%z@u.t", "1.2.3.4", "256.1.1.1", "0001.2.3.255.9", "+1 (555) 010-9999", "+12", "+1 2 3",
             "49927398716", "é", "😀", " ", "  ", "\n", "-", ".", "7", "12", "79927398713 00", "token = ", "9b2f6c1e0d7a4458a1b2c3d4e5f60718", "wordy", "plain words here "]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(25))) for _ in range(700)]
    texts += [None, "", "1 " * 30_000, "1" * 50_000, "a" * 50_000, "a@b." + "c." * 3000 + "d", "ordinary sentence without anything " * 20]
    docs = spark.createDataFrame([(i, x, "x") for i, x in enumerate(texts)], "doc_id int, text string, email string")
    found = personal_data.find_personal_data(docs)
    further = set()
    for row in found.withColumn("all", personal_data.all_spans([*BASE, "further"])).collect():
        text = texts[row.doc_id] or ""
        for kind, pattern in BASE.items():
            if len(text) < 40_000:
                assert [(x.start, x.end) for x in row[kind]] == [m.span() for m in re.finditer(pattern, text) if valid(kind, m[0])], (kind, text)
        further |= {text[x.start : x.end] for x in row.further}
        assert not (text.startswith("ordinary") and row.further)
    assert "4111111111111112" in " ".join(further)


def test_learns_from_every_document(spark):
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    plain = spark.range(5000).select("id", F.concat(F.lit("plain words in text "), letters).alias("text"))
    # One text of many holds an address, and one that is slightly wrong; both are made up for the test.
    address = F.concat(F.lit("some.one@mail.example or someone@.mail.example "), letters)
    rare = spark.range(5000, 5200).select("id", address.alias("text")).orderBy(F.desc(F.xxhash64("text"))).limit(1)
    found = personal_data.find_personal_data(plain.union(rare).withColumnRenamed("id", "doc_id")).where("size(further) > 0").collect()
    assert [[(x.start, x.end) for x in row.further] for row in found] == [[(25, 46)]]


def test_redaction_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Ask é a.b@c.de or +1 555 010 9999!")], "doc_id int, text string")
    spans = personal_data.find_personal_data(docs)
    assert spans.select(personal_data.written_out(personal_data.all_spans(["email", "phone"]))).first()[0] == "email:6:14,phone:18:33"
    line = docs.join(spans, "doc_id").select(personal_data.redact(F.col("text"), personal_data.all_spans(["phone", "email"]))).first()[0]
    assert line == "Ask é [email] or [phone]!"
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
