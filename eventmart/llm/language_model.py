"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts cover all training documents.  The network predicts the class of
the next word, and within its class the word; all rarer words form one more
class, where counts decide.  It is trained in numpy by truncated
backpropagation on all training documents, in shards whose weights are averaged.
Documents are scored side by side in lanes, and the state is carried from one
window of a document to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import limit_batches, store

HIDDEN, CLASSES, CLASS_WORDS = 20, 24, 32
FREQUENT = CLASSES * CLASS_WORDS
SCORE_LANES, WINDOW = 512, 16
# Training uses as many lanes as leave so many steps for the tokens of a shard, within these limits.
STEPS, FEWEST_LANES, MOST_LANES = 400, 4, 256
# Longer documents train in pieces, so that lanes end together.
PIECE_TOKENS = 1000
# Rate of learning, and the tokens from which a shard is full.
RATE, SHARD_TOKENS = 0.02, 1_000_000
# Tokens that one task scores at once.
BLOCK_TOKENS = 2_000_000
END = 0
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def tokens_of(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, and the end token."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.append(hashes, np.uint64(END)).view(np.int64)


def cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn texts into tokens, and number the documents of each task in blocks of bounded size."""
    block, filled = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        tokens = [tokens_of(text) for text in batch["text"]]
        ends = np.cumsum([len(x) for x in tokens], dtype=np.int64) + filled
        yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [x.tobytes() for x in tokens], "held_out": batch["held_out"], "block": block + ends // BLOCK_TOKENS})
        filled = int(ends[-1]) if len(ends) else filled


def read_tokens(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of stored documents, and the number of each one's."""
    return np.frombuffer(b"".join(column), dtype=np.int64), np.array([len(x) // 8 for x in column], dtype=np.int64)


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(block, word, n): the distinct words of each block, and how often its training documents hold them."""
    for batch in batches:
        for block, rows in batch.groupby("block"):
            tokens, lengths = read_tokens(rows["tokens"])
            training = np.repeat(~rows["held_out"].to_numpy(dtype=bool), lengths)
            words, at = np.unique(tokens, return_inverse=True)
            yield pd.DataFrame({"block": block, "word": words, "n": np.bincount(at, weights=training).astype(np.int64)})


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def new_weights(counts: np.ndarray, rare: float) -> dict[str, np.ndarray]:
    """Small random weights; the output starts at the frequencies of the words."""
    draw = np.random.default_rng(1)
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    table = np.log(counts.reshape(CLASSES, CLASS_WORDS) + 0.1)
    classes = np.log(np.append(counts.reshape(CLASSES, CLASS_WORDS).sum(axis=1), rare) + 0.1)
    return {
        "input": small(FREQUENT + 2, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, CLASSES + 1), "class_bias": classes.astype(np.float32),
        "word": small(CLASSES, HIDDEN, CLASS_WORDS), "word_bias": table.astype(np.float32),
    }


def step(weights: dict, state: np.ndarray, inputs: np.ndarray) -> tuple:
    """One step of the gated unit; returns what its derivative needs."""
    given, carried = weights["input"][inputs], state @ weights["state"]
    gates = sigmoid(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
    return new + keep * (state - new), keep, reset, new, carried[:, 2 * HIDDEN :]


def output_loss(weights: dict, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target (a frequent word, or FREQUENT for a rare one); adds gradients to ``slopes`` if given."""
    kinds = targets // CLASS_WORDS
    scores = log_softmax(states @ weights["class"] + weights["class_bias"])
    found = scores[np.arange(len(targets)), kinds]
    back = None
    if slopes is not None:
        error = np.exp(scores)
        error[np.arange(len(targets)), kinds] -= 1
        slopes["class"] += states.T @ error
        slopes["class_bias"] += error.sum(axis=0)
        back = error @ weights["class"].T
    order = np.argsort(kinds, kind="stable")
    edges = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
    for kind in range(CLASSES):
        rows = order[edges[kind] : edges[kind + 1]]
        if len(rows):
            words = log_softmax(states[rows] @ weights["word"][kind] + weights["word_bias"][kind])
            own = targets[rows] % CLASS_WORDS
            found[rows] += words[np.arange(len(rows)), own]
            if slopes is not None:
                error = np.exp(words)
                error[np.arange(len(rows)), own] -= 1
                slopes["word"][kind] += states[rows].T @ error
                slopes["word_bias"][kind] += error.sum(axis=0)
                back[rows] += error @ weights["word"][kind].T
    return found, back


def lay_out(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal documents to lanes, longest first; returns for each lane and step the token's place (-1: none) and whether a document starts."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    lanes = min(lanes, len(lengths))
    filled, chosen = np.zeros(lanes, dtype=np.int64), [[] for _ in range(lanes)]
    for document in np.argsort(-lengths, kind="stable").tolist():
        lane = int(filled.argmin())
        chosen[lane].append(document)
        filled[lane] += lengths[document]
    places = np.full((filled.max(), lanes), -1, dtype=np.int64)
    fresh = np.zeros(places.shape, dtype=bool)
    for lane, documents in enumerate(chosen):
        at = 0
        for document in documents:
            places[at : at + lengths[document], lane] = np.arange(starts[document], starts[document] + lengths[document])
            fresh[at, lane] = True
            at += lengths[document]
    return places, fresh


def windows(targets: np.ndarray, lengths: np.ndarray, lanes: int, size: int) -> Iterator[tuple]:
    """Pieces of ``size`` steps: lanes still in use, and their places, document starts, inputs and targets."""
    places, fresh = lay_out(lengths, lanes)
    said = np.append(targets, FREQUENT)[places]
    # The input is the word before; FREQUENT + 1 stands for the start of a document.
    inputs = np.where(fresh, FREQUENT + 1, np.concatenate([said[:1], said[:-1]]))
    for first in range(0, len(places), size):
        busy = np.flatnonzero(places[first] >= 0)
        part = np.ix_(np.arange(first, min(first + size, len(places))), busy)
        yield busy, places[part], fresh[part], inputs[part], said[part]


def pieces(lengths: np.ndarray) -> np.ndarray:
    """Lengths of documents once long ones are cut into pieces."""
    return np.array([min(PIECE_TOKENS, length - at) for length in lengths.tolist() for at in range(0, length, PIECE_TOKENS)])


def train_shard(weights: dict, targets: np.ndarray, lengths: np.ndarray) -> dict:
    """One pass of truncated backpropagation over the documents, with Adam steps."""
    weights = {name: value.copy() for name, value in weights.items()}
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in weights.items()}
    lanes = int(np.clip(len(targets) // (WINDOW * STEPS), FEWEST_LANES, MOST_LANES))
    states_now, turn = np.zeros((lanes, HIDDEN), dtype=np.float32), 0
    for busy, places, fresh, inputs, said in windows(targets, pieces(lengths), lanes, WINDOW):
        state = states_now[busy]
        steps, slopes = [], {name: np.zeros_like(value) for name, value in weights.items()}
        for new, given in zip(fresh, inputs, strict=True):
            before = np.where(new[:, None], np.float32(0), state)
            state, *rest = step(weights, before, given)
            steps.append((before, state, *rest))
        states_now[busy] = state
        used = places >= 0
        states = np.stack([x[1] for x in steps])
        back = np.zeros_like(states)
        back[used] = output_loss(weights, states[used], said[used], slopes)[1]
        carry, to_gates, inner = np.zeros_like(state), np.empty((*places.shape, 3 * HIDDEN), dtype=np.float32), np.empty((*places.shape, 3 * HIDDEN), dtype=np.float32)
        for at in range(len(steps) - 1, -1, -1):
            before, _, keep, reset, new, carried = steps[at]
            slope = back[at] + carry
            to_new = slope * (1 - keep) * (1 - new**2)
            to_gates[at, :, :HIDDEN] = slope * (before - new) * keep * (1 - keep)
            to_gates[at, :, HIDDEN : 2 * HIDDEN] = to_new * carried * reset * (1 - reset)
            to_gates[at, :, 2 * HIDDEN :] = to_new
            inner[at] = to_gates[at]
            inner[at, :, 2 * HIDDEN :] *= reset
            carry = np.where(fresh[at][:, None], np.float32(0), slope * keep + inner[at] @ weights["state"].T)
        slopes["state"] += np.concatenate([x[0] for x in steps]).T @ inner.reshape(-1, 3 * HIDDEN)
        # Slopes of one input word are added up next to each other.
        order = np.argsort(inputs, axis=None, kind="stable")
        names, first = np.unique(inputs.ravel()[order], return_index=True)
        slopes["input"][names] = np.add.reduceat(to_gates.reshape(-1, 3 * HIDDEN)[order], first)
        turn += 1
        share, rate = 1 / max(int(used.sum()), 1), RATE * (1 - 0.99**turn) ** 0.5 / (1 - 0.9**turn)
        for name, slope in slopes.items():
            slope *= share
            np.clip(slope, -1, 1, out=slope)
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            slope *= slope
            square += 0.01 * (slope - square)
            weights[name] -= rate * mean / (np.sqrt(square) + 1e-7)
    return weights


def token_scores(weights: dict, targets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log-probability of every token of whole documents; rare words count as one."""
    found, carried = np.zeros(len(targets)), np.zeros((SCORE_LANES, HIDDEN), dtype=np.float32)
    for busy, places, fresh, inputs, said in windows(targets, lengths, SCORE_LANES, 4 * WINDOW):
        state = carried[busy]
        states = np.empty((*places.shape, HIDDEN), dtype=np.float32)
        for at, (new, given) in enumerate(zip(fresh, inputs, strict=True)):
            state[new] = 0
            state = states[at] = step(weights, state, given)[0]
        carried[busy] = state
        used = places >= 0
        found[places[used]] = output_loss(weights, states[used], said[used])[0]
    return found


def frequent_ids(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Rank of each token among the frequent words, FREQUENT for all others."""
    if not len(words):
        return np.full(len(tokens), FREQUENT)
    order = np.argsort(words)
    at = np.minimum(np.searchsorted(words, tokens, sorter=order), len(words) - 1)
    return np.where(words[order[at]] == tokens, order[at], FREQUENT)


def improve_shards(shared: Broadcast, words: np.ndarray):
    """Trains the broadcast weights on each shard of a task's documents; yields them as one array, with the number of tokens."""

    def improved(targets: list[np.ndarray]) -> pd.DataFrame:
        better = train_shard(shared.value, np.concatenate(targets), np.array([len(x) for x in targets]))
        return pd.DataFrame({"size": [float(sum(map(len, targets)))], "weights": [np.concatenate([x.ravel() for x in better.values()])]})

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        targets, filled = [], 0
        for batch in batches:
            tokens, lengths = read_tokens(batch["tokens"])
            for document in np.split(frequent_ids(words, tokens).astype(np.int16), np.cumsum(lengths)[:-1]) if len(lengths) else ():
                targets.append(document)
                filled += len(document)
                if filled >= SHARD_TOKENS:
                    yield improved(targets)
                    targets, filled = [], 0
        if targets:
            yield improved(targets)

    return improve


def train(docs: DataFrame, words: np.ndarray, counts: np.ndarray, rare: float) -> dict:
    """Train on all ``tokens`` of ``docs``; the number of shards grows with them, what is collected does not."""
    spark, weights = docs.sparkSession, new_weights(np.pad(counts, (0, FREQUENT - len(counts))), rare)
    improve = improve_shards(spark.sparkContext.broadcast(weights), words)
    found = docs.select("tokens").mapInPandas(improve, "size double, weights array<float>").select("size", F.posexplode("weights").alias("at", "weight"))
    mean = found.groupBy("at").agg((F.sum(F.col("size") * F.col("weight")) / F.sum("size")).alias("mean")).toPandas().sort_values("at")["mean"]
    mean, at = mean.to_numpy(dtype=np.float32), 0
    for name, value in weights.items() if len(mean) else ():
        weights[name] = mean[at : at + value.size].reshape(value.shape)
        at += value.size
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all whole texts of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Per row: doc_id, held_out, n_tokens (words and the end), n_known (those
    that training documents hold), train_tokens, base_score (log10 probability
    under smoothed word frequencies) and score (under the network).  Null and
    empty texts consist of the end alone; rows that repeat are scored and
    counted each; a missing ``held_out`` counts as false.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    rows = store(rows.mapInPandas(cut_blocks, "doc_id bigint, tokens binary, held_out boolean, block bigint"), "blocks")
    used = store(rows.select("block", "tokens", "held_out").mapInPandas(count_words, "block bigint, word bigint, n bigint"), "words")
    counts = store(used.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words, frequent = top["word"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=np.float64)
    rare = total - frequent.sum()
    shared = spark.sparkContext.broadcast(train(rows.where("not held_out"), words, frequent, rare))

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        tokens, lengths = read_tokens(block["tokens"])
        if not len(lengths):
            return pd.DataFrame({"doc_id": [], "held_out": [], "n_tokens": [], "n_known": [], "base_score": [], "score": []})
        known = known.drop_duplicates("word").sort_values("word")
        names, numbers = np.append(known["word"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max), np.append(known["n"].to_numpy(dtype=np.float64), 0)
        at = np.searchsorted(names, tokens)
        count = np.where(names[at] == tokens, numbers[at], 0)
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
        targets = frequent_ids(words, tokens)
        own = np.log10((count + 0.1) / (rare + 0.1 * (distinct - len(words) + 1)))
        model = token_scores(shared.value, targets, lengths) / np.log(10) + np.where(targets == FREQUENT, own, 0)
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "doc_id": block["doc_id"].to_numpy(), "held_out": block["held_out"].to_numpy(), "n_tokens": lengths,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(model, starts),
        })

    known = used.select("block", "word").join(counts, "word")
    found = rows.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(score, SCORES)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("bigint").alias("train_tokens"), "base_score", "score")
