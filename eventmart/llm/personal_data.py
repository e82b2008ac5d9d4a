"""Personal data in texts: certain formats by rule, the rest by boosted trees.

E-mail addresses, IP addresses, card and phone numbers are found by strict
patterns and checks.  Broader generators propose further spans.  Boosted trees
learn format and context from the certain spans and ordinary words of all
documents, and a threshold, set where ordinary words rarely reach, decides
which proposals are redacted as well.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import store

# Patterns anchor at the start of a run, so that a long run is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Generators of further spans: digit groups, long codes of letters and digits, anything around an @.
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9]){6,24}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}+[0-9])(?=[0-9_-]{0,40}+[A-Za-z])[A-Za-z0-9_-]{16,}+",
    "address": r"(?<!\S)[^\s@]{1,64}+@[^\s@]{2,255}+",
}
ORDINARY = r"(?<!\S)\S{3,40}+(?!\S)"
MATCHES = "array<struct<start:bigint,end:bigint,value:string,before:string>>"
FEATURES = {
    "n_chars": lambda x: F.length(x.value),
    "n_digits": lambda x: F.length(F.regexp_replace(x.value, "[^0-9]", "")),
    "digit_share": lambda x: F.length(F.regexp_replace(x.value, "[^0-9]", "")) / F.length(x.value),
    "n_marks": lambda x: F.length(F.regexp_replace(x.value, r"[\p{L}\p{N}]", "")),
    "n_at": lambda x: F.length(F.regexp_replace(x.value, "[^@]", "")),
    "n_dots": lambda x: F.length(F.regexp_replace(x.value, "[^.]", "")),
    "n_changes": lambda x: F.length(F.regexp_replace(F.regexp_replace(x.value, "[0-9]+", "0"), "[^0]", "")),
    "after_sign": lambda x: F.when(x.before.rlike(r"[=:#+]\s?[\"']?$"), 1).otherwise(0),
}
# Trees, their depth, and the share of ordinary words that may pass.
TREES, DEPTH, FALSE_SHARE = 12, 3, 0.001


def find(text: Column, pattern: str) -> Column:
    """All matches with their character positions and the text just before: running sums over the text between matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as {MATCHES})").alias("found"))

    def add(total: Column, part: Column) -> Column:
        at = total.at + F.length(part.gap)
        end = at + F.coalesce(F.length(part.value), F.lit(0))
        match = F.struct(at.alias("start"), end.alias("end"), part.value.alias("value"), F.right(part.gap, F.lit(12)).alias("before"))
        return F.struct(end.alias("at"), F.when(part.value.isNull(), total.found).otherwise(F.array_append(total.found, match)).alias("found"))

    found = F.aggregate(parts, start, add, lambda total: total.found)
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as {MATCHES})"))


def luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits has a valid check digit."""
    total = F.lit(0)
    for place in range(1, 20):
        digit = F.coalesce(F.when(F.length(digits) >= place, F.substring(digits, -place, 1)).cast("int"), F.lit(0))
        total = total + (digit if place % 2 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def certain(text: Column, kind: str) -> Column:
    """Spans of a kind that pass its checks; failing matches are dropped whole."""
    digits = lambda x: F.regexp_replace(x.value, "[^0-9]", "")
    checks = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.forall(F.split(x.value, "[.]"), lambda part: F.lpad(F.regexp_replace(part, "^0+", ""), 4, "0") <= "0255")
        & F.forall(F.split(x.value, "[.]"), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3),
        "card": lambda x: luhn(digits(x)),
        "phone": lambda x: F.length(digits(x)).between(9, 15),
    }
    return F.filter(find(text, PATTERNS[kind]), checks[kind])


def with_features(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda x: F.struct(F.lit(kind).alias("kind"), x.start.alias("start"), x.end.alias("end"), *(f(x).cast("double").alias(name) for name, f in FEATURES.items())),
    )


def tree_expression(lines: list[str]) -> str:
    """A tree's printed form as nested SQL conditions on the fields of x."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"({line.split(':')[1].strip()}D)"
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_expression(lines)
    lines.pop(0)
    return f"if(x.{list(FEATURES)[int(feature)]} <= {limit}D, {low}, {tree_expression(lines)})"


def ordinary_words(docs: DataFrame) -> DataFrame:
    """(value, before, n): the words without digits or @ of all texts, how often each stands after the same characters.

    No feature tells letters apart, so they are all written as ``a``; that
    leaves few different words, however many texts there are.
    """
    texts = docs.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"\p{L}", "a").alias("text"))
    parts = F.arrays_zip(F.split("text", ORDINARY, -1).alias("gap"), F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)).alias("value"))
    words = texts.select(F.explode(parts).alias("x")).select("x.value", F.right("x.gap", F.lit(12)).alias("before"))
    return words.where(~F.col("value").rlike("[0-9@]")).groupBy("value", "before").agg(F.count("*").alias("n"))


def learn_selection(found: DataFrame, docs: DataFrame) -> str:
    """An SQL condition on a proposed span x: do its format and context resemble certain personal data?

    The certain spans in ``found`` are the positive examples and the ordinary
    words of ``docs`` the negative ones, over all documents.  Examples with
    the same features are one row with their number, and both kinds weigh the
    same.  Without both kinds nothing is selected.
    """
    spans = found.select(F.explode(all_spans(list(PATTERNS))).alias("x")).select(F.lit(1.0).alias("label"), *(F.col(f"x.{name}") for name in FEATURES), F.lit(1).cast("bigint").alias("n"))
    word = F.struct("value", "before")
    words = ordinary_words(docs).select(F.lit(0.0).alias("label"), *(f(word).cast("double").alias(name) for name, f in FEATURES.items()), "n")
    examples = store(spans.union(words).groupBy("label", *FEATURES).agg(F.sum("n").alias("n")), "examples")
    totals = {row["label"]: row["n"] for row in examples.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(totals) < 2:
        return "false"
    weight = F.col("n") * sum(totals.values()) / (2 * F.when(F.col("label") == 1, totals[1.0]).otherwise(totals[0.0]))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples).select("label", "features", weight.alias("weight"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, maxBins=32, weightCol="weight").fit(data)
    trees = [tree_expression(tree.toDebugString.strip().split("\n")[1:]) for tree in model.trees]
    margin = " + ".join(f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees, strict=True))
    # The margin that only FALSE_SHARE of ordinary words exceed, and half of the certain spans do at least.
    scored = examples.select("label", "n", F.struct("*").alias("x")).select("label", "n", F.expr(margin).alias("margin"))
    limits = scored.agg(
        F.expr(f"percentile(if(label = 0, margin, null), {1 - FALSE_SHARE}, n)").alias("ordinary"), F.expr("percentile(if(label = 1, margin, null), 0.5, n)").alias("certain")
    ).first()
    return f"({margin}) > {(limits.ordinary + limits.certain) / 2}D"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the certain spans by kind, and ``further`` ones the trees select.

    Spans are (kind, start, end) in characters, end exclusive.  A further span
    never overlaps a certain one.  Null and empty texts have none; repeated
    rows stay.
    """
    spans = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        *(with_features(certain(F.col("text"), kind), kind).alias(kind) for kind in PATTERNS),
        F.flatten(F.array(*(with_features(find(F.col("text"), pattern), kind) for kind, pattern in GENERATORS.items()))).alias("proposed"),
    )
    # Finding them costs most, so it is done once, for learning and for the result.
    found = store(spans, "spans")
    selected = learn_selection(found, docs)
    place = lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"))
    overlap = " or ".join(f"exists({kind}, y -> y.start < x.end and x.start < y.end)" for kind in PATTERNS)
    further = F.expr(f"filter(proposed, x -> {selected} and not ({overlap}))")
    return found.select("doc_id", *(F.transform(kind, place).alias(kind) for kind in PATTERNS), F.transform(further, place).alias("further"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the earlier one counts."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def add(total: Column, span: Column) -> Column:
        kept = F.substring(text, (total.at + 1).cast("int"), (span.start - total.at).cast("int"))
        added = F.struct(span.end.alias("at"), F.concat(total.out, kept, F.lit("["), span.kind, F.lit("]")).alias("out"))
        return F.when(span.start < total.at, total).otherwise(added)

    ordered = F.array_sort(spans, lambda a, b: F.when(a.start < b.start, -1).when(a.start > b.start, 1).otherwise(0))
    return F.aggregate(ordered, start, add, lambda total: F.concat(total.out, F.substring(text, (total.at + 1).cast("int"), F.length(text))))


def written_out(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def all_spans(kinds: list[str]) -> Column:
    return reduce(F.concat, (F.col(kind) for kind in kinds))
