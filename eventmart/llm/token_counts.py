"""Token counts of whole texts under a published sentencepiece model, in bounded memory.

A long text is encoded in overlapping windows.  Two neighbouring windows are
joined inside their overlap, at a place where both start a token and where the
vocabulary proves that no token of the whole text can reach across: none of
its pieces holds the two characters around the place side by side.  Merging
never crosses such a place, so the tokens on either side are those that the
whole text would have.  An overlap without such a place is doubled, if need
be up to the end of the text.

The proof holds for BPE models with byte fallback that leave the text as it is
(no normalisation, no white space removed).
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters of a window, and those that it shares with the next one; the latter grow where they hold no joint.
WINDOW = 20_000
OVERLAP = 200
# The vocabulary's sign for a space.
SPACE = "▁"


def model_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer model in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenCounter:
    """Counts tokens; ``window`` and ``overlap`` set how long texts are cut and never change a count."""

    def __init__(self, model: bytes, window: int = WINDOW, overlap: int = OVERLAP):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.window, self.overlap = window, overlap
        ids = range(self.encoder.get_piece_size())
        plain = [i for i in ids if not (self.encoder.is_control(i) or self.encoder.is_unknown(i) or self.encoder.is_byte(i))]
        pieces = [piece.replace(SPACE, " ") for piece in self.encoder.id_to_piece(plain)]
        self.joined = {piece[at : at + 2] for piece in pieces for at in range(len(piece) - 1)}

    def starts(self, text: str, first: int, end: int) -> list[int]:
        """Position in ``text`` of every token of its part from ``first`` to ``end``, encoded on its own."""
        found = self.encoder.encode(text[first:end], return_type="offset_mapping")
        return [first + begin for begin, _ in found["offsets"]]

    def count(self, text: str) -> int:
        """Tokens of one text."""
        if len(text) <= self.window:
            return len(self.encoder.encode(text, return_type="numpy"))
        total, joint, first, end = 0, 0, 0, self.window
        tokens = self.starts(text, first, end)
        while end < len(text):
            overlap = self.overlap
            next_first, next_end = end - overlap, end - overlap + self.window
            following = self.starts(text, next_first, next_end)
            while (place := self.common_start(text, tokens, following, next_first, end)) is None:
                if end >= len(text):
                    return total + len(tokens) - bisect_left(tokens, joint)
                end, next_end, overlap = end + overlap, next_end + overlap, 2 * overlap
                tokens, following = self.starts(text, first, end), self.starts(text, next_first, next_end)
            total += bisect_left(tokens, place) - bisect_left(tokens, joint)
            joint, first, end, tokens = place, next_first, next_end, following
        return total + len(tokens) - bisect_left(tokens, joint)

    def common_start(self, text: str, tokens: list[int], following: list[int], first: int, end: int) -> int | None:
        """First place between ``first`` and ``end`` where both windows start a token that nothing can join to the one before."""
        shared = set(tokens[bisect_left(tokens, first + 1) :])
        for place in following[: bisect_left(following, end)]:
            if place in shared and text[place - 1 : place + 1].replace(SPACE, " ") not in self.joined:
                return place
        return None


def count_tokens(spark: SparkSession, text: Column, path: str) -> Column:
    """Number of tokens (bigint) of each whole text, without begin or end tokens; null and empty texts have none.

    ``path`` names a sentencepiece model readable where the session runs; the
    file, whose size the vocabulary fixes, is broadcast.  Special strings
    inside a text are ordinary text.  Copies and other columns play no part.
    """
    with open(path, "rb") as model:
        shared = spark.sparkContext.broadcast(model.read())

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) if text else 0 for text in texts], dtype="int64")

    return counts(text)
