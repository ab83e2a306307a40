"""Rule-based quality filter: a cascade of cheap text rules.

Every document gets six measures (words, characters in words, symbols,
repeated lines, repeated three-word windows) and a verdict. The verdict comes
from a list of rules; one failed rule rejects the document, so the order in
which rules run decides what the filter costs, not what it returns. On a
sample, each rule's running time and share of rejected documents are measured,
and the rules then run in order of rejections per second: most documents that
go are rejected by the first, cheap rules, and a ``CASE`` expression stops
there.

Everything here is built from Spark's own functions, without Python on the
executors. Documents are judged one by one where they are read, without a shuffle.

Defined results: a NULL or empty text has no words, all measures are 0, and it
fails the base rule. Rows are judged one by one, so repeated rows and keys get
equal results. Columns of the input other than key and text are never read.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
TIMINGS = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """``rejects``: SQL condition over the measures and ``body``, the text."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * size(split(body, '\\n'))"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("shouting", r"2 * char_length(regexp_replace(body, '[^\\p{Lu}]+', '')) > word_chars"),
    Rule("exclamation", r"char_length(regexp_replace(body, '[^!]+', '')) > 0.5 * n_words"),
    Rule("no_letters", r"2 * char_length(regexp_replace(body, '\\P{L}+', '')) < word_chars"),
)

BASE_RULE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``body`` (the text, empty if NULL) and the measures of each row."""
    has_word = r"[^\x20\x09-\x0D]"
    split = docs.select(
        F.col(key).alias(key),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
    ).select(
        key,
        "body",
        F.array_remove(F.split("body", SPACES), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(has_word)).alias("lines"),
    )
    windows = split.select(
        key,
        "body",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),"
            " i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
        ).alias("hashes"),
    )
    # Sorting short keys (33 bits of the hash, then the position) finds the few
    # positions that may repeat; only those are compared by their full hash.
    high = "shiftrightunsigned({0}, 31)"
    kept = [key, "body", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    near = windows.select(
        *kept,
        "hashes",
        F.expr("sort_array(transform(hashes, (h, i) -> shiftleft(shiftrightunsigned(h, 31), 31) | i))").alias("near"),
    ).select(
        *kept,
        "hashes",
        F.expr(
            f"filter(near, (x, i) -> {high.format('x')} = {high.format('get(near, i - 1)')}"
            f" or {high.format('x')} = {high.format('get(near, i + 1)')})"
        ).alias("near"),
    )
    same = near.select(
        *kept,
        F.expr(
            "if(size(near) = 0, null, sort_array(transform(near,"
            " x -> struct(hashes[int(x & 2147483647L)] as h, int(x & 2147483647L) as i))))"
        ).alias("same"),
    ).select(
        *kept,
        F.expr(
            "sort_array(transform(filter(same, (x, i) -> x.h = get(same, i - 1).h or x.h = get(same, i + 1).h), x -> x.i))"
        ).alias("starts"),
    )
    # A window covers three words; it adds as many as lie before the next one.
    covered = (
        "aggregate(transform(starts, (x, i) -> least(3, coalesce(get(starts, i + 1) - x, 3))), 0L, (n, x) -> n + x)"
    )
    measures = F.struct(*kept[2:], F.expr(f"coalesce({covered}, 0L)").alias("n_repeat_words"))
    # Exploding one struct keeps later filters on the measures above this
    # plan; pushed into it, they would compute the arrays anew for every element.
    return same.select(key, "body", F.explode_outer(F.array(measures)).alias("measures")).select(key, "body", "measures.*")


def fastest(rows: DataFrame, count: F.Column) -> tuple[int, float]:
    """The count, and the shortest of several running times in seconds."""
    times = []
    for _ in range(TIMINGS):
        began = time.perf_counter()
        found = rows.agg(count).head()[0]
        times.append(time.perf_counter() - began)
    return found, min(times)


def cascade_order(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """``rules`` by falling rejections per second, as measured on ``measured``.

    What a job takes that applies no rule is no rule's cost. A rule that rejects
    nothing comes last, the cheaper one first."""
    measured = measured.persist()
    try:
        measured.agg(F.count("body")).collect()
        _, fixed = fastest(measured, F.count("body"))
        worth = []
        for rule in rules:
            rejected, seconds = fastest(measured, F.count_if(F.expr(rule.rejects)))
            seconds = max(seconds - fixed, 1e-4)
            worth.append((-rejected / seconds, seconds, rule.name, rule))
    finally:
        measured.unpersist()
    return [rule for *_, rule in sorted(worth, key=lambda w: w[:3])]


def judge(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Measures, ``base_failed``, ``kept`` and ``failed_rule`` (the first rule
    that rejected the document, NULL if none did) of every row.

    About ``sample_rows`` rows, drawn from all over the table, serve to order the
    rules by measured running times. That doesn't influence ``kept``, but of a document that fails several rules,
    ``failed_rule`` can name another one in the next run."""
    drawn = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    ordered = cascade_order(measure(drawn, key, text), rules)
    first_failure = "case " + " ".join(f"when {r.rejects} then '{r.name}'" for r in ordered) + " end"
    judged = measure(docs, key, text).withColumn("base_failed", F.expr(BASE_RULE))
    judged = judged.withColumn("failed_rule", F.expr(f"if(base_failed, 'base', {first_failure})"))
    return judged.select(key, *MEASURES, "base_failed", F.col("failed_rule").isNull().alias("kept"), "failed_rule")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, root, "documents"))
