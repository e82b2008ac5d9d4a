"""Removing passages that other documents, or the same one, have shown before.

Texts are cut into lines; long lines are wrapped where a hash of the words is
lowest among its neighbours, so that a long passage counts as several lines
and wraps alike wherever in a line it stands.  Blank lines do not count.
Every three consecutive lines form a window.  A window seen more than once
keeps its first occurrence, in order of document id and position; the lines
that later occurrences cover are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.components import store

WINDOW_LINES = 3
# Blank lines belong to the line after them, and at the end of a text to the last one.
BLANK = r"\s\p{Z}"
LINE = rf"[{BLANK}]*+[^{BLANK}][^\n]*+(?:[{BLANK}]++\z)?+|[{BLANK}]++"
# Lines of more words are wrapped, into pieces of at most as many.
LINE_WORDS = 16
# Scripts without spaces count by character, as do other characters that 200 more follow without a space.
DENSE = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
WORD = rf"\s*+(?:[{DENSE}]|\S(?=\S{{200}})|[^\s{DENSE}]++)(?:\s++\z)?+|\s++"
# A wrapped line ends where no hash is lower within so many words, or characters of dense text.
REACH, DENSE_REACH = 3, 9
# Size of the table that tells documents to change from the others; it bounds what is broadcast.
SLOTS = 1 << 20


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def wrap(line: Column) -> Column:
    """A long line in pieces, whose ends depend on the words around them only."""

    def pieces(words: Column, hashes: Column, reach: Column, most: Column) -> Column:
        near = lambda at: F.slice(hashes, at - reach + 1, 2 * reach + 1)
        lowest = lambda at: (hashes[at] < hashes[at - 1]) & (hashes[at] <= hashes[at + 1]) & (F.array_position(near(at), F.array_min(near(at))) == reach + 1)
        ends = F.when(F.size(words) > 2 * reach, F.filter(F.sequence(reach, F.size(words) - 1 - reach), lowest)).otherwise(F.expr("cast(array() as array<int>)"))
        starts = F.concat(F.array(F.lit(0)), F.transform(ends, lambda at: at + 1))
        spans = F.arrays_zip(starts.alias("start"), F.concat(ends, F.array(F.size(words) - 1)).alias("last"))
        cut = lambda span: F.transform(
            F.sequence(span["start"], span["last"], most), lambda at: F.array_join(F.slice(words, at + 1, F.least(most, span["last"] - at + 1)), "")
        )
        return F.flatten(F.transform(spans, cut))

    def wrapped(words: Column) -> Column:
        own = F.transform(words, lambda word: F.xxhash64(F.trim(word)))
        pairs = lambda own: F.transform(own, lambda x, at: F.xxhash64(x, own[F.greatest(at - 1, F.lit(0))]))
        dense = F.size(words) * 2 > F.length(line)
        reach, most = F.when(dense, DENSE_REACH).otherwise(REACH), F.when(dense, 3 * LINE_WORDS).otherwise(LINE_WORDS)
        return F.when(F.size(words) <= most, F.array(line)).otherwise(
            bind(bind(own, pairs), lambda hashes: bind(F.struct(reach.alias("reach"), most.alias("most")), lambda x: pieces(words, hashes, x["reach"], x["most"])))
        )

    return bind(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), wrapped)


def wrap_lines(text: Column) -> Column:
    """The lines of a text, with their white space: joined, they give the text back."""
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(LINE), F.lit(0)), wrap))


def repeated_windows(lines: DataFrame) -> DataFrame:
    """(doc_id, text_id, at) of every window of ``lines`` (doc_id, text_id, lines) that occurred before."""
    hashes = F.expr(
        f"transform(sequence(0, size(lines) - {WINDOW_LINES}), "
        f"at -> xxhash64(transform(slice(lines, at + 1, {WINDOW_LINES}), line -> trim(BOTH ' \\t\\r\\n' FROM line))))"
    )
    windows = lines.where(F.size("lines") >= WINDOW_LINES).select("doc_id", "text_id", F.posexplode(hashes).alias("at", "window"))
    # Equal ranks are rows that repeat id and text: one document, not copies of each other.
    order = F.rank().over(Window.partitionBy("window").orderBy(F.asc_nulls_last("doc_id"), "text_id", "at"))
    return windows.withColumn("order", order).where("order > 1").select("doc_id", "text_id", "at")


def covered_runs(windows: DataFrame) -> DataFrame:
    """Per document, the merged runs of lines that its windows cover."""
    runs = windows.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set("at")).alias("at"))
    starts = F.expr(f"filter(at, (x, i) -> i = 0 or x - at[greatest(i - 1, 0)] > {WINDOW_LINES})")
    ends = F.expr(f"filter(at, (x, i) -> i = size(at) - 1 or at[least(i + 1, size(at) - 1)] - x > {WINDOW_LINES})")
    return runs.select("doc_id", "text_id", F.arrays_zip(starts.alias("first"), ends.alias("last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated passages cut out of ``text``.

    ``removed`` names an additional column for the number of lines cut.  A
    text of fewer than three lines holds no window and stays, as do null and
    empty texts; a text may end up empty.  Rows that repeat both id and text
    are one document and get the same text; a null id comes after all others.
    """
    # Wrapping costs most, so it is done once; the lines stand for the text.
    rows = store(docs.select(F.struct("*").dropFields("text").alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_id"), wrap_lines(F.col("text")).alias("lines")), "lines")
    runs = covered_runs(repeated_windows(rows.select("doc_id", "text_id", "lines")))
    # Only documents that may change meet the runs in a join; a table of bounded size tells them apart.
    slot = F.expr(f"pmod(text_id, {SLOTS})")
    slots = runs.select(slot.alias("slot"), F.lit(True).alias("hit")).distinct()
    marked = rows.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left")
    rest = F.expr("filter(lines, (line, i) -> not exists(runs, run -> i between run.first and run.last + 2))")
    same = ["doc_id", "text_id"]
    changed = (
        marked.where("hit").alias("m").join(runs.alias("r"), [F.col(f"m.{name}").eqNullSafe(F.col(f"r.{name}")) for name in same], "left")
        .select("row", "lines", "runs").withColumn("rest", F.when(F.col("runs").isNotNull(), rest))
    )
    cut = F.array_join(F.coalesce("rest", "lines"), "")
    n_cut = F.coalesce(F.size("lines") - F.size(F.coalesce("rest", "lines")), F.lit(0)).cast("bigint")
    both = changed.select("row", cut.alias("cut"), n_cut.alias("n_cut")).union(
        marked.where("hit is null").select("row", F.array_join("lines", ""), F.lit(0).cast("bigint"))
    )
    columns = [F.col("cut").alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns]
    return both.select(*columns, *([F.col("n_cut").alias(removed)] if removed else []))
