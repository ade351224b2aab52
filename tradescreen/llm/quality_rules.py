"""Rule-based quality filter that tries the rules in the order that rejects most per unit of cost.

Counts that the rules share are taken once per text. Each rule is then timed on
a sample, where its rate of rejection is measured too, and the rules are chained
so that a text that one rule rejects is not looked at by the next. The order
changes the cost alone, never the verdict. Everything is a column expression.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import join_ids, stored

SAMPLE_ROWS = 2000
"""Rows, about, on which the cost and selectivity of rules are estimated."""
WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

RULES: dict[str, str] = {
    # more than one marker symbol for every ten words
    "symbols": "10 * n_symbols > n_words",
    # words are on average shorter than two or longer than 15 characters
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    # more than three in ten lines repeat an earlier line, and there are several of them
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    # fewer than six in ten words have a letter
    "letters": r"10 * regexp_count(text, r'[^ \t-\r]*\p{L}[^ \t-\r]*') < 6 * n_words",
    # more than half of the characters in words are capital letters
    "capitals": r"2 * length(regexp_replace(text, r'\P{Lu}+', '')) > word_chars",
    # more than one exclamation or question mark for every four words
    "exclamations": "4 * regexp_count(text, '[!?]') > n_words",
}
"""Each rule says when a text is rejected, in terms of the columns of :func:`text_counts`."""


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts that rules share; nulls count as empty texts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (of these, lines equal to an
    earlier one) and ``n_repeat_words`` (words inside runs of ``WINDOW`` words
    that the text has more than once).
    """
    blank = F.lit(SPACES)
    inner = F.trim("text", blank)
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))
    run = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                      lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    # each step stands alone, so that no array is computed twice
    steps = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = steps.select("*", words.alias("words"),
                         F.filter(F.split("text", "\n"), lambda line: F.trim(line, blank) != "").alias("lines"))
    steps = steps.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, run).alias("runs"))
    return _with_repeated_words(steps).drop("runs")


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words covered by runs whose hash occurs more than once.

    Only texts with a repeat are looked at closely: sorting (hash, position)
    pairs brings equal runs together, and the sorted positions of repeated runs
    say how many words each adds up to the start of the next.
    """
    pairs = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    texts = texts.withColumn("pairs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), pairs))

    def repeated(pair, i):
        before, after = (F.get("pairs", i + step)["run"] for step in (-1, 1))
        return F.coalesce(pair["run"] == before, F.lit(False)) | F.coalesce(pair["run"] == after, F.lit(False))

    texts = texts.withColumn("at", F.array_sort(F.transform(F.filter("pairs", repeated), lambda pair: pair["at"])))
    added = F.transform("at", lambda at, i: F.coalesce(F.least(F.lit(WINDOW), F.get("at", i + 1) - at), F.lit(WINDOW)))
    covered = F.aggregate(added, F.lit(0), lambda total, words: total + words)
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("pairs", "at")


def order_rules(docs: DataFrame, rules: dict[str, str], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on a random sample of about ``rows`` rows, best first."""
    share = min(1.0, rows / max(1, docs.count()))
    sample = stored(text_counts(docs.sample(share, seed=1)), "rule_sample")
    worth = {}
    for name, rule in rules.items():
        rate = sample.agg(F.avg(F.expr(rule).cast("double")))
        start = time.perf_counter()
        rejected = rate.first()[0] or 0.0
        worth[name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda name: -worth[name])


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Adds to the counts
    of :func:`text_counts` ``base_failed`` (fewer than ten words, or more than a
    fifth of the words repeated) and ``kept``: true if neither that nor any rule
    rejects the text. Null, empty and blank texts have no words and fail.
    """
    verdict: Column = F.when(F.col("base_failed"), False)
    for name in order_rules(docs, rules, sample_rows):
        verdict = verdict.when(F.expr(rules[name]), False)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (text_counts(docs).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def with_good_quality(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents, with all their columns, that :func:`judge_quality` keeps."""
    # verdicts are stored first: a filter on them would pull the counts apart and take them again and again
    verdicts = stored(judge_quality(docs, rules, sample_rows).select("doc_id", "kept"), "verdicts")
    return join_ids(docs, verdicts.where("not kept"), "left_anti")
