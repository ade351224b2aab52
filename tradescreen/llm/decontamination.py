"""Find benchmark passages in documents, also with words replaced, by spaced-seed hashing.

A seed looks at a run of words through a mask that ignores some positions, so
the run still matches when just those words differ. Seeds of the benchmark are
joined with seeds of all documents. Around each hit both texts are laid side by
side, and equal words are counted. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import join_ids, stored

MASKS = ("11101", "11000101", "1000100101", "1100001001")
"""Positions of a run that a seed looks at (1) or ignores (0). Together they hit every passage of ten words or more with
up to a fifth of its words replaced, wherever these are, and every one with each fourth word replaced."""
SPAN = max(map(len, MASKS))
"""Items with fewer words are looked for as they are, all words in a row."""
MARGIN = 16
"""Words compared on either side of a hit."""
PART_WORDS = 256
"""Runs that a part of a text holds."""
LEAST_WORDS = 12
"""Equal words, in place, that make an overlap; of shorter items, four fifths of their words."""
BROADCAST_SEEDS = 2_000_000
"""Most benchmark seeds (64 MB) that are sent to all executors; more are joined by a shuffle."""
PHRASE = 5
"""Items with fewer words are everyday phrases: they are found, but don't make a document unfit for training."""
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF])"
"""Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han. Each counts as a word."""


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; empty for null and wordless texts."""
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when((F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _parts(texts: DataFrame, key: str, shortest: int) -> DataFrame:
    """Texts in parts of bounded length, so that no row carries a long text.

    Columns: ``key``, ``size`` (words in the text), ``first`` (place of the part's
    first word in the text), ``lead`` (words before the first run), ``part``.
    """
    words = F.col("words")
    parts = F.transform(F.sequence(F.lit(0), F.size(words) - shortest, F.lit(PART_WORDS)), lambda start: F.struct(
        F.greatest(start - MARGIN, F.lit(0)).alias("first"), F.least(start, F.lit(MARGIN)).alias("lead"),
        F.slice(words, F.greatest(start - MARGIN, F.lit(0)) + 1,
                F.least(start, F.lit(MARGIN)) + PART_WORDS + SPAN - 1 + MARGIN).alias("part")))
    return (texts.select(key, _words(F.col("text")).alias("words")).where(F.size(words) >= shortest)
            .select(key, F.size(words).alias("size"), F.explode(parts).alias("cut")).select(key, "size", "cut.*"))


def _seeds(parts: DataFrame, masks: list[str]) -> DataFrame:
    """The parts with a row per run of words and mask: its place ``at`` in the part, the ``mask``'s number and the ``seed``."""
    last = F.least(F.col("lead") + PART_WORDS - 1, F.size("part") - min(map(len, masks)))
    runs = parts.select("*", F.explode(F.sequence("lead", last)).alias("at"))
    # a mask that reaches beyond the text gives null, which the join drops
    hashes = [F.when(F.col("at") + len(mask) <= F.size("part"), F.xxhash64(
        F.lit(mask), *[F.get("part", F.col("at") + k) for k in range(len(mask)) if mask[k] == "1"])) for mask in masks]
    return runs.select("*", F.posexplode(F.array(*hashes)).alias("mask", "seed"))


def _hits(docs: DataFrame, items: DataFrame, masks: list[str]) -> DataFrame:
    """Runs of documents and items with equal seeds, with the words around both."""
    whole = F.array(*[F.lit(len(mask) if "0" not in mask else 0) for mask in masks])  # items that a mask is for, by their words
    fits = F.when(F.col("item_size") < SPAN, F.get(whole, "mask") == F.col("item_size")).otherwise(F.get(whole, "mask") == 0)
    parts = _parts(items, "item_id", 1).select("item_id", F.col("size").alias("item_size"), F.col("first").alias("item_first"), "lead", "part")
    seeds = _seeds(parts, masks).where(fits).select("item_id", "item_size", "item_first", F.col("at").alias("item_at"), "seed",
                                                    F.col("part").alias("item_part"))
    texts = _parts(docs, "doc_id", min(map(len, masks)))
    if seeds.count() <= BROADCAST_SEEDS:
        return _seeds(texts, masks).join(F.broadcast(seeds), "seed")
    # the words stay behind when seeds are shuffled, and are fetched for the hits alone
    found = _seeds(texts, masks).select("doc_id", "first", "at", "seed").join(seeds.drop("item_part"), "seed")
    words = parts.select("item_id", "item_first", F.col("part").alias("item_part"))
    return stored(found, "seed_hits").join(texts, ["doc_id", "first"]).join(words, ["item_id", "item_first"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id``, ``item_id``, ``matched_words``, ``first_word``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Case and punctuation don't matter.
    There is one row per document and item, with the largest number of equal
    words around a hit and the position in the document (from 0) where the
    item's text begins there. Repeated rows count once. Items of fewer than
    ``SPAN`` words are found where all their words are; null and wordless ones
    nowhere. Empty tables give no rows.
    """
    size = F.size(_words(F.col("text")))
    short = sorted(row.size for row in benchmark.select(size.alias("size")).where((F.col("size") > 0) & (F.col("size") < SPAN)).distinct().collect())
    hits = _hits(docs, benchmark, [*MASKS, *("1" * n for n in short)])

    before = F.least(F.lit(MARGIN), "at", "item_at")
    equal = F.zip_with(F.slice("part", F.col("at") - before + 1, before + SPAN + MARGIN),
                       F.slice("item_part", F.col("item_at") - before + 1, before + SPAN + MARGIN),
                       lambda a, b: F.when(a == b, 1).otherwise(0))
    matched = F.aggregate(equal, F.lit(0), lambda total, same: total + same)
    begins = F.col("first") + F.col("at") - F.col("item_first") - F.col("item_at")
    # the comparison filters after the grouping: as a filter before it, it would become part of the
    # join, which then could not drop rows without a match as they are made
    return (hits.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(matched.alias("matched_words"), begins.alias("first_word"))).alias("best"),
                 F.max("item_size").alias("size"))
            .where(F.col("best.matched_words") >= F.least(F.lit(LEAST_WORDS), F.ceil(0.8 * F.col("size"))))
            .select("doc_id", "item_id", "best.*"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no passage of a benchmark item of ``PHRASE`` words or more."""
    items = benchmark.where(F.size(_words(F.col("text"))) >= PHRASE)
    return join_ids(docs, benchmark_overlaps(docs, items), "left_anti")
