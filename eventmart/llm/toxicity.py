"""Toxic passages: maximum-scoring segments over the log-odds of words.

Labelled documents give every word, and every beginning of a word, a log-odds
ratio between toxic and clean text, smoothed by a Dirichlet prior that favours
neither.  A linear scan finds all maximal segments of positive total
score.  Extreme-value statistics, fitted on clean documents, turn the best
score of a text of any length into a significance, and a logistic curve turns
that into the probability of the toxic label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import share, store

# Most labelled documents that the model learns from, chosen by a hash of their id.
MAX_LABELLED = 60_000
# Feature slots: the size of the model, whatever the vocabulary.
SLOTS = 1 << 20
PREFIXES = (3, 4, 5, 6, 8)
PRIOR_COUNT = 2.0
# A word's log-odds is lowered by this many standard deviations, and by a fixed cost per word.
CAUTION, WORD_COST = 2.0, 0.5
# Keeps a weak word from standing out only because little else is said.
SHORT_TEXT = 50
# A word that was said at most so many words before is no new evidence.
REPEAT_WORDS = 50
CACHED_WORDS = 500_000
WORD = re.compile(r"[^\W_]+")
RESULT = "struct<score:double,passages:array<struct<start:int,end:int,significance:double>>>"


def slots_of(word: str) -> list[int]:
    """Feature slots of a word: its beginnings and the word itself."""
    parts = [word[:size] for size in PREFIXES if size < len(word)]
    return [xxhash.xxh3_64_intdigest(part) % SLOTS for part in (*parts, f"{word}$")]


def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(slot, toxic, clean): in how many texts of either label each feature occurs."""
    counts = Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(WORD.findall((text or "").lower()))
            counts.update((slot, toxic) for slot in {slot for word in words for slot in slots_of(word)})
        if len(counts) > SLOTS:
            yield counted(counts)
            counts = Counter()
    yield counted(counts)


def counted(counts: Counter) -> pd.DataFrame:
    rows = [(slot, n if toxic else 0, 0 if toxic else n) for (slot, toxic), n in counts.items()]
    return pd.DataFrame(rows, columns=["slot", "toxic", "clean"], dtype="int64")


def word_weights(counts: DataFrame) -> DataFrame:
    """(slot, weight) of the features whose log-odds ratio stands out from its standard deviation.

    The Dirichlet prior expects a feature equally often in both labels, so a
    feature that never occurred would weigh nothing.
    """
    toxic, clean = (n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    share = (toxic + 1) / (toxic + clean + 2)
    in_toxic, in_clean = F.col("toxic") + PRIOR_COUNT * share, F.col("clean") + PRIOR_COUNT * (1 - share)
    ratio = F.log(in_toxic / share) - F.log(in_clean / (1 - share))
    certain = F.abs(ratio) - CAUTION * F.sqrt(1 / in_toxic + 1 / in_clean)
    return counts.select("slot", (F.signum(ratio) * certain).alias("weight"), certain.alias("certain")).where("certain > 0").drop("certain")


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, after, total) of all maximal scoring segments, in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    # Besides its ends, each segment knows the nearest earlier one that starts lower (-1: none).
    found: list[tuple[int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, after, below = at, at + 1, len(found) - 1
        while True:
            # Segments between one and its link start no lower than it does, so the search skips them.
            while below >= 0 and sums[found[below][0]] >= sums[first]:
                below = found[below][2]
            if below < 0 or sums[found[below][1]] >= sums[after]:
                break
            # A segment joins an earlier one that starts lower and ends lower than it does.
            first, _, link = found[below]
            del found[below:]
            below = link
        found.append((first, after, below))
    return [(first, after, sums[after] - sums[first]) for first, after, _ in found]


@dataclass
class ToxicityModel:
    """Word weights by feature slot, and the calibration of the best segment's score."""

    weights: np.ndarray
    decay: float = 1.0
    offset: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def word_score(self, word: str) -> float:
        """Of the word's features, the strongest evidence for either side; every word costs a little."""
        weights = self.weights[slots_of(word)]
        return float(weights[np.abs(weights).argmax()]) - WORD_COST

    def word_scores(self, words: list[str]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.word_score(word)
        scores = np.fromiter(map(self.known.__getitem__, words), dtype=np.float64, count=len(words))
        last, again = {}, np.zeros(len(words), dtype=bool)
        for at, word in enumerate(words):
            if at - last.get(word, at - REPEAT_WORDS - 1) <= REPEAT_WORDS:
                again[at] = True
            last[word] = at
        return np.where(again, np.minimum(scores, -WORD_COST), scores)

    def significance(self, total: np.ndarray | float, n_words: np.ndarray | int) -> np.ndarray | float:
        """Negative log of the number of clean segments as good that a text of this length is expected to hold."""
        return self.decay * total - np.log(n_words + SHORT_TEXT) - self.offset

    def probability(self, significance: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-np.clip(self.slope * significance + self.intercept, -30, 30)))

    def best_segment(self, text: str | None) -> tuple[int, float]:
        words = WORD.findall((text or "").lower())
        return len(words), max((total for *_, total in maximal_segments(self.word_scores(words))), default=0.0)

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability of the toxic label, and the character ranges of the passages more likely toxic than not."""
        places = [match.span() for match in WORD.finditer(text or "")]
        scores = self.word_scores([text[start:end].lower() for start, end in places])
        best, passages = self.significance(0.0, len(places)), []
        for first, after, total in maximal_segments(scores):
            value = float(self.significance(total, len(places)))
            best = max(best, value)
            if self.probability(value) >= 0.5:
                passages.append({"start": places[first][0], "end": places[after - 1][1], "significance": value})
        return float(self.probability(best)), passages


def calibrate(model: ToxicityModel, best: pd.DataFrame) -> None:
    """Fit the extreme-value and logistic parts to counts of (toxic, n_words, total, n)."""
    if best.empty:
        model.slope, model.intercept = 0.0, -3.0
        return
    clean = best[(best["toxic"] == 0) & (best["total"] > 0)]
    if clean["n"].sum() >= 20:
        # Moments of the Gumbel distribution, once the growth with the text's length is taken off.
        decay = 1.0
        for _ in range(20):
            centred = clean["total"] - np.log(clean["n_words"] + SHORT_TEXT) / decay
            mean = np.average(centred, weights=clean["n"])
            spread = np.sqrt(np.average((centred - mean) ** 2, weights=clean["n"]))
            decay = float(np.clip(np.pi / np.sqrt(6) / max(spread, 0.1), 0.2, 5))
        model.decay, model.offset = decay, float(decay * mean - 0.5772)
    value = np.clip(model.significance(best["total"].to_numpy(), best["n_words"].to_numpy()), -20, 40)
    inputs = np.column_stack([value, np.ones(len(value))])
    label, weight, fit = best["toxic"].to_numpy(), best["n"].to_numpy(), np.array([0.1, -1.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (weight * (label - guess)) - 0.1 * fit
        bend = (inputs * (weight * guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(bend, slope), -1, 1)
    model.slope, model.intercept = float(max(fit[0], 0.0)), float(fit[1])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    At most MAX_LABELLED documents are used; rows without an id or label are
    left out, a document labelled both ways counts as toxic, and texts that
    several documents share count once.  A quarter of the sample is kept from
    the word counts and calibrates the scores.  The sample is small enough to be
    broadcast, so the texts are not shuffled.  Without labels every text gets
    the same low score.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string"))
    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    )
    texts = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", F.xxhash64("text").alias("text_id"))
    distinct = texts.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    chosen = store(distinct.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labelled")
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic", (F.expr("pmod(xxhash64(doc_id, 1), 4)") == 0).alias("fresh"))

    counts = labelled.where("not fresh").mapInPandas(count_features, "slot bigint, toxic bigint, clean bigint")
    counts = store(counts.groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "features")
    # Few features stand out; only these reach the driver.
    telling = word_weights(counts).toPandas()
    weights = np.zeros(SLOTS)
    weights[telling["slot"].to_numpy(dtype=np.int64)] = telling["weight"]
    model = ToxicityModel(weights)
    shared = share(spark, model)

    def best_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                n_words, total = shared().best_segment(text)
                counts[toxic, int(2 ** (round(2 * np.log2(max(n_words, 1))) / 2)), round(4 * total) / 4] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["toxic", "n_words", "total", "n"])

    # Words of the texts counted above look more telling there than anywhere else.
    best = labelled.where("fresh").mapInPandas(best_scores, "toxic bigint, n_words bigint, total double, n bigint")
    calibrate(model, best.groupBy("toxic", "n_words", "total").agg(F.sum("n").alias("n")).toPandas())
    return model


def judge_toxicity(spark, text: Column, model: ToxicityModel) -> Column:
    """Per whole text: ``score``, the probability of the toxic label, and its toxic ``passages`` as character ranges.

    A text that is null or has no words gets the score of an unsuspicious text.
    """
    shared = share(spark, model)

    @F.pandas_udf(RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared().judge(text) for text in texts], columns=["score", "passages"])

    return judged(text)
