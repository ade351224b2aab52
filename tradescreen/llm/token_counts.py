"""Count the tokens of whole texts with a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import string_buffers

PIECE_CHARS = 32_000
"""Length from which a text is cut at the next safe boundary."""
CALL_CHARS = 256_000
"""Text handed to the encoder in one call."""
SAFE_BOUNDARY = re.compile("(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")


def splits_safely(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts may be cut at a single space between ASCII letters or digits.

    True if no token spans such a space and the encoder puts the word-start
    mark before every text, as it would after the space.
    """
    spans = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.vocab_size()))
    return not spans and model.encode("a b") == model.encode("a") + model.encode("b")


def cut_text(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text at the first safe boundary after every ``size`` characters; the boundary's space goes."""
    pieces, start = [], 0
    while len(text) - start > size and (space := SAFE_BOUNDARY.search(text, start + size)):
        pieces.append(text[start:space.start()])
        start = space.end()
    return [*pieces, text[start:]]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    Needs ``doc_id`` and ``text``; other columns are ignored. Counts are those
    of the whole text, without begin or end tokens. A null or empty text has 0
    bytes and 0 tokens. Repeated rows are counted each.
    """
    with open(model_path, "rb") as file:
        model_bytes = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes.value)
        size = PIECE_CHARS if splits_safely(model) else float("inf")
        for batch in batches:
            tokens = np.zeros(batch.num_rows, np.int64)
            pieces, owners, held = [], [], 0
            for row, text in enumerate(batch.column(1).to_pylist()):
                for piece in cut_text(text or "", size):
                    pieces.append(piece)
                    owners.append(row)
                    held += len(piece)
                    if held >= CALL_CHARS:
                        np.add.at(tokens, owners, [len(ids) for ids in model.encode(pieces, num_threads=1)])
                        pieces, owners, held = [], [], 0
            if pieces:
                np.add.at(tokens, owners, [len(ids) for ids in model.encode(pieces, num_threads=1)])
            sizes = np.diff(string_buffers(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
