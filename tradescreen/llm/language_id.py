"""Identify languages by compression: the language whose sample text compresses a document best wins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescreen.llm.text import join_ids, tidy

SAMPLE_TEXTS = 256
"""Texts per language that its dictionary is built from."""
DICTIONARY_BYTES = 65_536
CHUNK_BYTES = 4096
"""Long texts are compressed in chunks, so that the dictionary matters throughout."""
LEVEL = 6
SHORT_BYTES, SHORT_LEVEL = 512, 12
"""Texts up to this length are compressed harder: at the lower level, 15% of texts of 30 letters get the wrong language
instead of 3%. On long texts the levels do equally well, and the higher one takes twice the time."""
TELLING_BYTES = 64
"""Shorter texts say too little for a narrow margin to count against them: "ok then" fits all languages equally."""
LEAST_MARGIN = 0.025
"""How much larger the runner-up's result must be, as a share of the best one. Random letters stay below it, as their
compressed size hardly depends on the language. The margin grows with what a text says, so repeated words don't count."""
UNKNOWN = "und"


def language_dictionaries(docs: DataFrame, texts: int = SAMPLE_TEXTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionary content per language, from at most ``texts`` labelled documents of each.

    Rows with a null ``lang`` or ``text`` are left out. The sample is picked by
    a hash of the id; every text gives a slice, so that long ones don't crowd
    out the others.
    """
    known = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts)
    share = max(1, size // texts)
    rows = (known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
            .select("lang", F.lower(F.substring("text", 1, 8 * share)).alias("text"), "doc_id").orderBy("doc_id").collect())
    samples: dict[str, list[bytes]] = {}
    for row in rows:
        if has_letter(row.text):
            samples.setdefault(row.lang, []).append(row.text.encode("utf-8"))
    return {lang: b"\n".join(text[:2 * size // len(own)] for text in sorted(own, key=len))[-size:]
            for lang, own in sorted(samples.items())}


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class LanguageJudge:
    """Language, score and rejection of single texts."""

    def __init__(self, dictionaries: dict[str, bytes], least_margin: float) -> None:
        self.names, self.least_margin = list(dictionaries), least_margin
        self.usual, self.fine = ([_coder(content, level) for content in dictionaries.values()]
                                 for level in (LEVEL, SHORT_LEVEL))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        if not self.names or not text or not has_letter(text):
            return UNKNOWN, 0.0, True
        data = text.lower().encode("utf-8")
        chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        coders = self.usual if len(data) > SHORT_BYTES else self.fine
        sizes = np.array([sum(len(coder.compress(chunk)) for chunk in chunks) for coder in coders])
        behind = sizes - sizes.min()
        narrow = len(data) >= TELLING_BYTES and bool((behind < max(1, self.least_margin * sizes.min())).sum() > 1)
        return self.names[int(np.argmin(sizes))], float(1 / np.exp(-behind / 2.0).sum()), narrow


def _coder(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Predict the language of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``lang_pred``, ``score`` (0 to 1, from how far the other
    languages are behind) and ``rejected``: true if the runner-up's compressed
    size is less than ``least_margin`` (a share) above the best one or equal to
    it, unless the text is shorter than ``TELLING_BYTES``. Ties go to the first
    name in the alphabet; repeated rows are judged each by itself. Texts that are null or have no letter get ``und``,
    score 0, and are rejected, as are all texts when there are no dictionaries.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LanguageJudge(sent.value, least_margin)
        for batch in batches:
            found = zip(*map(judge, batch.column(1).to_pylist())) if batch.num_rows else ([], [], [])
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(found, kinds))],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(identify), "doc_id long, lang_pred string, score double, rejected boolean")


def with_known_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The documents, with all their columns, that :func:`identify_languages` doesn't reject."""
    return join_ids(docs, identify_languages(docs, dictionaries, least_margin).where("rejected"), "left_anti")
