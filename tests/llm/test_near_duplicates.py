"""Groups must equal the components of a comparison of all pairs of full shingle sets."""

import random
import re

import pytest

from eventmart.llm import near_duplicates


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and root[a] != root[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                old, new = root[a], root[b]
                root = [new if x == old else x for x in root]
    smallest = {}
    for (doc_id, _), r in zip(rows, root, strict=True):
        smallest[r] = min(x for x in (smallest.get(r), doc_id) if x is not None)
    return sorted((doc_id, len(s), smallest[r], smallest[r] == doc_id) for (doc_id, _), s, r in zip(rows, sets, root, strict=True))


def edited_copies(draw):
    """Texts made up for the test: chains of edited copies, exact copies, short texts and texts without words."""
    word = lambda: "".join(draw.choice("abcdeXYé") for _ in range(3))
    texts = []
    for _ in range(12):
        text = [word() for _ in range(draw.choice([4, 30, 80, 300]))]
        for _ in range(draw.choice([1, 2, 40])):
            texts.append(" ".join(text))
            base = text if draw.random() < 0.5 else texts[draw.randrange(len(texts))].split(" ")
            text = [word() if draw.random() < draw.choice([0.005, 0.02, 0.04]) else x for x in base]
    texts += ["", None, " \n\t", "one", "ONE", "one two", "one two", "one  two\n", "a b c", "A b\x0bc", "b c a", *texts[:5]]
    draw.shuffle(texts)
    return [(i * 3, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [1000, 7])
@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_matches_brute_force(spark, monkeypatch, block, size, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    rows = edited_copies(random.Random(size + block))
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id bigint, text string, set_id string")
    found = near_duplicates.group_near_duplicates(docs, size, percent).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, size, percent)


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (7, "other words here now"), (None, "a b c d"), (9, "a b c d")], "doc_id bigint, text string")
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (False, 7, 7, True), (False, 7, 7, True), (False, 7, 7, True), (False, 9, 7, False), (True, 0, 7, False),
    ]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).collect() == []
