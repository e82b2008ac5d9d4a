"""Byte-level BPE: texts to token ids and back, for a published rank file.

A text is cut into pieces by the tokenizer's split pattern and every piece is
merged on its own: again and again the leftmost pair of neighbouring tokens
with the lowest rank becomes one token.  A segment tree over the byte
positions of a piece keeps that pair at its root, so a merge costs three
point updates of logarithmic depth instead of a scan of the piece.  The trees
of many pieces are the rows of one array and advance together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.components import limit_batches, share

# Split pattern that belongs to the published .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(2**62)
# Bytes of pieces and their ids that a worker keeps, and the longest piece it does so for.
CACHED_BYTES, CACHED_PIECE = 16_000_000, 64
ARRAY_CELLS = 30_000
GROUP_CHARS = 2_000_000


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Tokens by id, the rank of every pair of tokens that merges into a third, and pieces encoded so far.

    A Python worker keeps its copy of a broadcast vocabulary from task to
    task, and with it the encoded pieces.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ids = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], dtype=np.int64)
        self.known: dict[str, bytes] = {}
        self.cached_bytes = 0
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], dtype=np.int64)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where the two tokens never merge or the right one is missing (-1)."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (right >= 0) & (left >= 0)
        return np.where(found, self.pair_ranks[at], NO_PAIR)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids, as int32 bytes, of each piece of two bytes or more; the pieces need about the same length.

    Row r of ``tree`` is the segment tree of piece r.  Leaf ``width + p`` holds
    ``rank * width + p`` for the pair that starts at byte p, so the minimum at
    the root names both the lowest rank and its leftmost position.
    """
    lengths = np.array([len(piece) for piece in pieces])
    width = 1 << int(lengths.max() - 1).bit_length()
    filled = np.arange(width) < lengths[:, None]
    tokens = np.full((len(pieces), width + 1), -1, dtype=np.int64)
    tokens[:, :width][filled] = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    # Live neighbours; position ``width`` stands for "none" on either side.
    after = np.where(np.arange(width + 1) < lengths[:, None] - 1, np.arange(1, width + 2), width)
    before = np.tile(np.concatenate([[width], np.arange(width - 1), [width]]), (len(pieces), 1))

    tree = np.full((len(pieces), 2 * width), NO_PAIR, dtype=np.int64)
    start_ranks = vocabulary.merge_ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), width)
    tree[:, width:] = np.where(start_ranks < NO_PAIR, start_ranks * width + np.arange(width), NO_PAIR)
    for node in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

    rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(rows):
        rank, at = np.divmod(tree[rows, 1], width)
        gone = after[rows, at]
        following, previous = after[rows, gone], before[rows, at]
        tokens[rows, at], tokens[rows, gone] = rank, -1
        after[rows, at], before[rows, following] = following, at
        changed = np.stack([gone, at, previous])
        ranks = np.stack([
            np.full(len(rows), NO_PAIR),
            vocabulary.merge_ranks(rank, tokens[rows, following]),
            vocabulary.merge_ranks(tokens[rows, previous], rank),
        ])
        # A missing previous token has no leaf: its update repeats that of the removed one.
        missing = previous == width
        changed[2, missing], ranks[2, missing] = gone[missing], NO_PAIR
        tree[rows, changed + width] = np.where(ranks < NO_PAIR, ranks * width + changed, NO_PAIR)
        nodes = (changed + width) >> 1
        while nodes[0, 0]:
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            nodes >>= 1
        rows = rows[tree[rows, 1] < NO_PAIR]
    alive = tokens >= 0
    ends = np.cumsum(alive.sum(axis=1)) * 4
    data = tokens[alive].astype(np.int32).tobytes()
    return [data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Encoder:
    """Encodes texts; pieces met before come from the vocabulary's cache, whose size is bounded."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.known = vocabulary.known

    def forget(self, pieces: set[str]) -> None:
        """Drop long pieces after use, and all of them once they fill the cache."""
        for piece in [piece for piece in pieces if len(piece) > CACHED_PIECE]:
            del self.known[piece]
        if self.vocabulary.cached_bytes > CACHED_BYTES:
            self.known.clear()
            self.vocabulary.cached_bytes = 0

    def learn(self, pieces: set[str]) -> None:
        self.vocabulary.cached_bytes += sum(5 * len(piece) for piece in pieces if len(piece) <= CACHED_PIECE)
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            whole = self.vocabulary.ids.get(data)
            if whole is not None:
                self.known[piece] = np.int32(whole).tobytes()
            else:
                by_width.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for bits, group in by_width.items():
            step = max(1, ARRAY_CELLS >> bits)
            for first in range(0, len(group), step):
                part = group[first : first + step]
                merged = merge_pieces([data for _, data in part], self.vocabulary)
                self.known.update(zip((piece for piece, _ in part), merged, strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text.  Texts are split a group at a time, so that many new pieces merge together."""
        group, size = [], 0
        for text in texts:
            group.append(self.split(text or ""))
            size += len(text or "")
            if size >= GROUP_CHARS:
                yield from self.encode_split(group)
                group, size = [], 0
        yield from self.encode_split(group)

    def encode_split(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        pieces = set().union(*group)
        self.learn(pieces.difference(self.known))
        known = self.known.__getitem__
        for split in group:
            yield np.frombuffer(b"".join(map(known, split)), dtype=np.int32)
        self.forget(pieces)


def encode(spark: SparkSession, text: Column, path: str) -> Column:
    """The token ids (array<int>) of each whole text; a null or empty text has none.

    ``path`` names a .tiktoken rank file readable where the session runs; its
    tables, whose size the vocabulary fixes, are broadcast.
    """
    limit_batches(spark)
    vocabulary = share(spark, Vocabulary(path))

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary())
        for texts in batches:
            yield pd.Series(list(encoder.encode(texts)), dtype=object)

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; null stays null."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(path).tokens)

    @F.pandas_udf("binary")
    def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared.value
        for lists in batches:
            yield pd.Series([None if x is None else b"".join(map(tokens.__getitem__, x.tolist())) for x in lists], dtype=object)

    return token_bytes(ids)
