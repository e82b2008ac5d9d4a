"""Conversations as training windows of a bounded length, with a mask for the loss.

Turns are laid out in a template whose control strings cannot occur inside a
text.  Running sums of turn lengths cut a conversation into windows at turn
boundaries.  Every window starts with the system turn and a little history;
what it repeats is left out of the loss, so each assistant text is learned
from exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Tokens of new turns in a window, of repeated history, and the most turns of history.
NEW_TOKENS, HISTORY_TOKENS, HISTORY_TURNS = 1024, 256, 2


def escape(text: Column) -> Column:
    """Free a text of ``<|``: a backslash goes between the two, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """About the number of tokens a turn takes: one for four bytes, and four for the template."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, new_tokens: int = NEW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text): conv_id, window, text, n_repeated and loss.

    ``text`` is the formatted window and ``n_repeated`` the number of turns at
    its start that an earlier window holds already.  ``loss`` lists the
    character ranges (start, length) of the new assistant texts.  New turns
    take at most ``new_tokens`` (estimated), except that a longer turn has a
    window of its own; nothing is cut.  Turns come in order of turn, role and
    text, rows that repeat are turns of their own, and missing values are
    empty texts or roles, the first turn, or one conversation without id.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    block = F.struct(
        F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        F.col("tokens"),
        F.col("role"),
    )
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", token_estimate(F.col("text")))
        .select(
            "conv_id",
            block.alias("block"),
            F.row_number().over(in_order).alias("at"),
            F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("until"),
            F.first(block).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("opening"),
            F.collect_list(block).over(in_order.rowsBetween(-HISTORY_TURNS, -1)).alias("history"),
        )
    )
    # Turns between two multiples of the budget share a window; one that crosses a multiple has its own.
    first, last = F.floor((F.col("until") - F.col("block.tokens")) / new_tokens), F.floor((F.col("until") - 1) / new_tokens)
    placed = rows.withColumn("window", first + last)
    window = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("at", "block"))).alias("new"), F.min_by(F.struct("at", "opening", "history"), "at").alias("start")
    )
    has_system = F.expr("start.at > 1 and start.opening.role = 'system'")
    # The newest turns that fit, and not the system turn again.
    history = F.expr(
        f"filter(start.history, (x, i) -> aggregate(slice(start.history, i + 1, {HISTORY_TURNS}), 0L, (sum, y) -> sum + y.tokens) <= {history_tokens}"
        f" and not (start.opening.role = 'system' and start.at - size(start.history) + i = 1))"
    )
    repeated = F.concat(F.when(has_system, F.array("start.opening")).otherwise(F.expr("slice(start.history, 1, 0)")), history)
    laid_out = window.select("conv_id", "window", repeated.alias("repeated"), F.expr("transform(new, x -> x.block)").alias("new"))
    write = f"x -> concat(x.head, x.body, '{END}\n')"
    before = F.expr(f"length(array_join(transform(repeated, {write}), ''))")
    frame = len(END) + 1
    # Offsets run over the turns of one window only, so the arrays stay short.
    ranges = f"""aggregate(new, named_struct('at', before, 'found', cast(array() as array<struct<start:bigint,length:bigint>>)),
        (acc, x) -> named_struct(
            'at', acc.at + length(x.head) + length(x.body) + {frame},
            'found', if(x.role = 'assistant', array_append(acc.found,
                named_struct('start', acc.at + length(x.head), 'length', cast(length(x.body) as bigint))), acc.found)),
        acc -> acc.found)"""
    return laid_out.withColumn("before", before.cast("bigint")).select(
        "conv_id",
        "window",
        F.expr(f"array_join(transform(concat(repeated, new), {write}), '')").alias("text"),
        F.size("repeated").alias("n_repeated"),
        F.expr(ranges).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: per window its new turns (role, text) and the texts under the loss mask."""
    blocks = F.expr(f"slice(split(text, '{START.replace('|', '[|]')}', -1), n_repeated + 2, length(text) + 1)")

    def turn(block: Column) -> Column:
        at = F.instr(block, "\n")
        text = F.substring(block, at + F.lit(1), F.length(block) - at - F.lit(len(END) + 1))
        return F.struct(F.url_decode(F.substring_index(block, "\n", 1)).alias("role"), unescape(text).alias("text"))

    return windows.select(
        "conv_id",
        "window",
        F.transform(blocks, turn).alias("turns"),
        F.transform("loss", lambda x: unescape(F.substring(F.col("text"), (x.start + 1).cast("int"), x.length.cast("int")))).alias("learned"),
        F.length("text").cast("bigint").alias("n_chars"),
    )


def summarize(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its formatted windows say, to compare with the source."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    parts = read_windows(windows).select("conv_id", "window", F.size("turns").alias("n"), said.alias("said"), F.array_join("learned", "").alias("learned"), "n_chars")
    in_order = F.array_sort(F.collect_list(F.struct("window", "said", "learned")))
    joined = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"), in_order.alias("parts"))
    said, learned = F.array_join("parts.said", ""), F.array_join("parts.learned", "")
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
