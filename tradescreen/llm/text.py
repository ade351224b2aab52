"""Shared text helpers: reading tables, and hashing the words of Arrow string columns with NumPy.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Words are compared by 64-bit hashes of their
bytes after lower-casing A to Z, so whole batches are handled without Python
strings.
"""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen.storage import stored

ARROW_ROWS = 1000
ARROW_BYTES = 4 << 20
"""Most rows and bytes per Arrow batch sent to Python; a batch of long texts holds few of them."""

BROADCAST_IDS = 2_000_000
"""Most document ids (16 MB) that are sent to all executors; more are joined by a shuffle."""

SPACES = b" \t\n\x0b\x0c\r"
SEGMENT_BYTES = 4 << 20
M1, M2, M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
S30, S27, S31 = np.uint64(30), np.uint64(27), np.uint64(31)


def set_batch_rows(spark: SparkSession) -> None:
    """Have Spark send little at a time to Python functions."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Give memory back to the system when ``function`` has gone through a partition.

    Spark keeps its Python workers for later stages, and they would keep what
    Arrow and the C library hold in reserve.
    """
    @functools.wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, set up for functions that take Arrow batches."""
    set_batch_rows(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows whose ``doc_id`` is in ``ids``.

    Texts stay where they are as long as the ids fit on every executor.
    """
    ids = stored(ids.select("doc_id").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how).select(docs.columns)


def id_remainder(doc_id, modulus: int):
    """crc32 of the id as text, modulo ``modulus``: the fold of a document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> S30)) * M2
    x = (x ^ (x >> S27)) * M3
    return x ^ (x >> S31)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts joined, and the offsets of each text (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    return lower, space


def _segments(data: np.ndarray, is_space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of a few MB that end at white space, so that no word is cut."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        while end < len(data):
            stop = min(end + 4096, len(data))
            gaps = np.flatnonzero(is_space[data[end:stop]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = stop
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the bounds of each text's words.

    A null, empty or blank text has no words.
    """
    lower, is_space = _lookup_tables()
    data, offsets = string_buffers(texts)
    hashes, counts = [], np.zeros(len(texts) + 1, np.int64)
    for start, end in _segments(data, is_space):
        part = np.zeros(end - start + 8, np.uint8)
        np.take(lower, data[start:end], out=part[:end - start])
        solid = ~is_space[part]
        solid[end - start:] = False
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        cuts = offsets[np.searchsorted(offsets, start, "left"):np.searchsorted(offsets, end, "left")] - start
        first[cuts] |= solid[cuts]
        begins = np.flatnonzero(first)
        if not len(begins):
            continue
        after = ~solid
        after[cuts] = True  # a word also ends where the next text begins
        stops = np.flatnonzero(after)
        lengths = stops[np.searchsorted(stops, begins, "right")] - begins
        hashes.append(_hash_slices(part, begins, lengths))
        counts[1:] += np.bincount(np.searchsorted(offsets, begins + start, "right") - 1, minlength=len(texts))[:len(texts)]
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.cumsum(counts)


def _hash_slices(part: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices eight bytes at a time; ``part`` ends in eight spare bytes."""
    eights = np.ndarray((len(part) - 7,), "<u8", part.tobytes(), strides=(1,))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    out = mix(lengths.astype(np.uint64) * M1)
    rows, done = np.arange(len(begins)), 0
    while len(rows):
        chunk = eights[begins[rows] + done] & keep[np.minimum(lengths[rows] - done, 8)]
        out[rows] = mix((out[rows] ^ chunk) * M1)
        done += 8
        rows = rows[lengths[rows] > done]
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct, sorted hashes of the runs of ``size`` words; of all words if there are fewer; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1].copy()
    for step in range(1, size):
        runs = mix(runs * M1 + words[step:len(words) - size + 1 + step])
    return np.unique(runs)
