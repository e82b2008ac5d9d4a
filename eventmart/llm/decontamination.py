"""Finding benchmark questions and answers inside training texts.

Test items are normalised to lower-case words and cut into windows of
consecutive words.  One Aho-Corasick automaton holds all windows, so a text is
scanned once however many there are, and every occurrence is mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Largest benchmark that is broadcast; a larger one is passed in parts.
MAX_BENCHMARK_CHARS = 50_000_000
# Characters of items in one automaton: bounds its memory to a few hundred MB.
AUTOMATON_CHARS = 500_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lower-cases A-Z and blanks every other ASCII character that no word holds.
TO_WORDS = bytes(
    value if value >= 0x80 or chr(value).isalnum() else 0x20 for value in (ord(chr(x).lower()) if x < 0x80 else x for x in range(256))
)
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Every window, framed by spaces so that only whole words match, with its length in words and its items."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for first in range(max(1, len(words) - window + 1) if words else 0):
            part = words[first : first + window]
            found.setdefault(b" ".join(part), (len(part), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for part, value in found.items():
        automaton.add_word(f" {part.decode()} ", value)
    if found:
        automaton.make_automaton()
    return automaton


def covered_words(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
    """Which words lie inside an occurrence of a window, and the items whose windows occur."""
    normal = f" {b' '.join(words).decode()} "
    edges, items, starts = np.zeros(len(words) + 1, dtype=np.int64), set(), None
    for end, (length, owners) in automaton.iter(normal):
        if starts is None:
            starts = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), dtype=np.uint32) == 0x20)
        last = np.searchsorted(starts, end)
        edges[last - length] += 1
        edges[last] -= 1
        items |= owners
    return np.cumsum(edges[:-1]) > 0, items


def scan(texts: pd.Series, automata: Iterator[ahocorasick.Automaton]) -> pd.DataFrame:
    split = [words_of(text) for text in texts]
    hits = [np.zeros(len(words), dtype=bool) for words in split]
    owners: list[set[str]] = [set() for _ in split]
    for automaton in automata:
        for row, words in enumerate(split):
            if words and len(automaton):
                covered, items = covered_words(automaton, words)
                hits[row] |= covered
                owners[row] |= items - {None}
    return pd.DataFrame(
        {
            "n_words": [len(words) for words in split],
            "n_hit": [int(hit.sum()) for hit in hits],
            "items": [sorted(items) for items in owners],
            "spans": [original_spans(text, hit) if hit.any() else [] for text, hit in zip(texts, hits, strict=True)],
        }
    )


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that hold the runs of hit words."""
    places = [match.span() for match in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": places[first][0], "end": places[after - 1][1]} for first, after in edges.reshape(-1, 2).tolist()]


def find_benchmark(text: Column, benchmark: DataFrame, window: int = WINDOW_WORDS) -> Column:
    """What each whole text shares with the benchmark (item_id, text).

    The struct holds the text's number of words, how many of them lie inside
    an occurrence of ``window`` consecutive words of an item (an item of fewer
    words counts as a whole), the items concerned, sorted as strings, and the
    character ranges concerned.  Texts and items that are null or have no
    words share nothing; items without an id are left out of ``items`` only.
    Repeated items count once.

    The benchmark is broadcast after a check of its size; one larger than
    MAX_BENCHMARK_CHARS raises an error and is to be passed in parts.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; pass it in parts of at most {MAX_BENCHMARK_CHARS}")
    blocks, filled = [[]], 0
    for item_id, item in items.toLocalIterator():
        if filled > AUTOMATON_CHARS:
            blocks, filled = [*blocks, []], 0
        blocks[-1].append((item_id, item))
        filled += len(item)
    shared = benchmark.sparkSession.sparkContext.broadcast(blocks)

    @F.pandas_udf(FOUND)
    def shared_with_benchmark(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = [build_automaton(shared.value[0], window)]
        for texts in batches:
            # Only one automaton is in memory at a time.
            rest = (build_automaton(block, window) for block in shared.value[1:])
            yield scan(texts, (automaton for part in (kept, rest) for automaton in part))

    return shared_with_benchmark(text)
