"""Language-model scores of documents from an n-gram trie in Elias-Fano form.

The model knows single tokens and which tokens follow each other. Tasks count
both over their part of the corpus and send the counts, cut into shards by the
hash of the preceding token. Every shard becomes one compact file on shared
storage with these levels:

* tokens: sorted hashes (Elias-Fano), their counts and quantised back-off weights;
* pointers: where each token's successors begin (Elias-Fano, since they only grow);
* successors: 32-bit prints, sorted within their context, with quantised
  discounted probabilities.

Scoring tasks map the files into memory. A token is found in the first level,
its successors by the pointers, and the next token by a binary search between
them. The probability is interpolated with that of the single token.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.llm import elias_fano
from tradescreen.llm.files import map_file, write_file
from tradescreen.llm.text import stored, word_hashes

BEGIN, END = np.uint64(0x5BD1E995A1B2C3D4), np.uint64(0xC2B2AE3D27D4EB4F)
FLUSH_TOKENS = 4_000_000
"""Tokens counted together before their counts are sent on."""
DISCOUNT = 0.75
STEPS_PER_UNIT = 25
"""Quantised values are this many steps per power of ten below 1, in one byte."""
PIECE = "shard int, tokens binary, counts binary, contexts binary, spans binary, prints binary, pairs binary"


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with an end token after each, the token before each, and the bounds of texts."""
    words, bounds = word_hashes(texts)
    n = len(texts)
    tokens = np.full(len(words) + n, END, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(bounds))] = words
    bounds = bounds + np.arange(n + 1)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = BEGIN
    return tokens, before, bounds


def _prints(tokens: np.ndarray) -> np.ndarray:
    return tokens & np.uint64(0xFFFFFFFF)


def _count_pieces(tokens: np.ndarray, before: np.ndarray, shard_bits: int) -> Iterator[dict]:
    """Sorted counts of tokens and of token pairs, one piece per shard."""
    words, counts = np.unique(tokens, return_counts=True)
    contexts, place = np.unique(before, return_inverse=True)
    keys, pairs = np.unique(place.astype(np.uint64) << np.uint64(32) | _prints(tokens), return_counts=True)
    spans = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(contexts))
    begins = np.concatenate([[0], np.cumsum(spans)])
    edges = np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits)
    word_cuts = [0, *np.searchsorted(words, edges), len(words)]
    context_cuts = [0, *np.searchsorted(contexts, edges), len(contexts)]
    for shard in range(1 << shard_bits):
        w, c = slice(*word_cuts[shard:shard + 2]), slice(*context_cuts[shard:shard + 2])
        p = slice(begins[c.start], begins[c.stop])
        yield {"shard": shard, "tokens": words[w].tobytes(), "counts": counts[w].astype(np.uint32).tobytes(),
               "contexts": contexts[c].tobytes(), "spans": spans[c].astype(np.uint32).tobytes(),
               "prints": _prints(keys[p]).astype(np.uint32).tobytes(), "pairs": pairs[p].astype(np.uint32).tobytes()}


def _quantise(shares: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-STEPS_PER_UNIT * np.log10(np.maximum(shares, 1e-30))), 0, 255).astype(np.uint8)


def build_shard(pieces: pa.Table, shard_bits: int) -> tuple[dict[str, np.ndarray], int, int]:
    """Merge the counts of one shard into its trie levels; also its number of tokens and of distinct tokens."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(pieces.column(name).to_pylist()), kind)

    seen, contexts = column("tokens", np.uint64), column("contexts", np.uint64)
    words = np.unique(np.concatenate([seen, contexts]))
    counts = np.bincount(np.searchsorted(words, seen), column("counts", np.uint32), len(words)).astype(np.int64)
    place = np.repeat(np.searchsorted(words, contexts), column("spans", np.uint32))
    keys, where = np.unique(place.astype(np.uint64) << np.uint64(32) | column("prints", np.uint32), return_inverse=True)
    pairs = np.bincount(where, column("pairs", np.uint32), len(keys))
    place = (keys >> np.uint64(32)).astype(np.int64)
    followed = np.bincount(place, pairs, len(words))
    kinds = np.bincount(place, minlength=len(words))
    begins = np.concatenate([[0], np.cumsum(kinds)])
    levels = {"counts": counts, "prints": _prints(keys).astype(np.uint32),
              "shares": _quantise((pairs - DISCOUNT) / followed[place]),
              "weights": _quantise(np.where(followed > 0, DISCOUNT * kinds / np.maximum(followed, 1), 1.0))}
    own_bits = np.uint64((1 << (64 - shard_bits)) - 1)
    for name, code in (("token", elias_fano.encode(words & own_bits, 64 - shard_bits)),
                       ("pointer", elias_fano.encode(begins, int(begins[-1]).bit_length()))):
        levels |= {f"{name}.{part}": array for part, array in code.items()}
    return levels, int(counts.sum()), int((counts > 0).sum())


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """One block of bytes that :func:`unpack_arrays` maps back without copying."""
    parts, at = [], 0
    header = [f"{name} {array.dtype.str} {len(array)}" for name, array in arrays.items()]
    head = "\n".join(header).encode() + b"\n\n"
    parts.append(head + b" " * (-len(head) % 8))
    for array in arrays.values():
        data = np.ascontiguousarray(array).tobytes()
        parts.append(data + b"\0" * (-len(data) % 8))
    return b"".join(parts)


def unpack_arrays(buffer: pa.Buffer) -> dict[str, np.ndarray]:
    data = memoryview(buffer)
    size = min(len(data), 4096)
    head = bytes(data[:size]).split(b"\n\n")[0]
    at, arrays = len(head) + 2 + -(len(head) + 2) % 8, {}
    for line in head.decode().split("\n"):
        name, kind, count = line.split(" ")
        arrays[name] = np.frombuffer(data, kind, int(count), at)
        at += arrays[name].nbytes + -arrays[name].nbytes % 8
    return arrays


def train_model(docs: DataFrame) -> DataFrame:
    """Count all texts and write the trie; returns one row per shard: ``shard``, ``path``, ``tokens``, ``kinds``.

    Needs ``text``; null and empty texts count as one end token. The number of
    shards follows the number of input partitions.
    """
    spark = docs.sparkSession
    shard_bits = min(16, max(3, docs.rdd.getNumPartitions().bit_length()))
    folder = storage.fresh_dir(spark, "ngram_trie")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(token_stream(batch.column(0))[:2])
            size += len(held[-1][0])
            if size >= FLUSH_TOKENS:
                yield from send(held)
                held, size = [], 0
        if held:
            yield from send(held)

    def send(held: list) -> Iterator[pa.RecordBatch]:
        tokens, before = (np.concatenate(part) for part in zip(*held))
        for piece in _count_pieces(tokens, before, shard_bits):
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.int32() if name == "shard" else pa.binary())
                                              for name, value in piece.items()], list(piece))

    def build(pieces: pa.Table) -> pa.Table:
        levels, tokens, kinds = build_shard(pieces, shard_bits)
        path = f"{folder}/{uuid.uuid4().hex}.trie"
        write_file(path, pack_arrays(levels))
        return pa.table({"shard": pieces.column("shard").slice(0, 1), "path": [path], "tokens": [tokens], "kinds": [kinds]})

    pieces = docs.select("text").mapInArrow(count, PIECE)
    return stored(pieces.groupBy("shard").applyInArrow(build, "shard int, path string, tokens long, kinds long"), "trie_files")


class TrieModel:
    """The shards of a trie, mapped into memory, with look-ups for many tokens at once."""

    def __init__(self, files: list[tuple[int, str]], tokens: int, kinds: int) -> None:
        self.shards = {shard: _split_levels(unpack_arrays(map_file(path))) for shard, path in files}
        self.bits = max(1, (max(self.shards, default=0)).bit_length())
        self.tokens, self.kinds = tokens, kinds

    def score(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each token, and the model's log10 probability after the token before it."""
        words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        own, context = place[:len(tokens)], place[len(tokens):]
        counts, weights = np.zeros(len(words), np.int64), np.ones(len(words))
        shares = np.zeros(len(tokens))
        order = np.argsort(context, kind="stable")
        prints = _prints(tokens).astype(np.uint32)
        own_bits = np.uint64((1 << (64 - self.bits)) - 1)
        for shard, level in self.shards.items():
            low, high = (np.searchsorted(words, np.uint64(edge << (64 - self.bits))) if edge < 1 << self.bits else len(words)
                         for edge in (shard, shard + 1))
            at = elias_fano.find(level["token"], words[low:high] & own_bits)
            known = np.flatnonzero(at >= 0)
            at = at[known]
            counts[low + known] = level["counts"][at]
            weights[low + known] = 10.0 ** (-level["weights"][at].astype(float) / STEPS_PER_UNIT)
            begin, end = np.zeros((2, high - low), np.int64)
            begin[known] = elias_fano.access(level["pointer"], at)
            end[known] = elias_fano.access(level["pointer"], at + 1)
            rows = order[slice(*np.searchsorted(context[order], [low, high]))]
            shares[rows] = _successor_shares(level, begin[context[rows] - low], end[context[rows] - low], prints[rows])
        total = max(self.tokens, 1)
        # tokens never seen share what the discount takes from the others
        single = np.where(counts > 0, (counts - DISCOUNT) / total, max(DISCOUNT * self.kinds / total, 1 / (total + 1)))
        return counts[own], np.log10(shares + weights[context] * single[own])


def _split_levels(arrays: dict[str, np.ndarray]) -> dict:
    level = {name: array for name, array in arrays.items() if "." not in name}
    for code in ("token", "pointer"):
        level[code] = {part: arrays[f"{code}.{part}"] for part in ("low", "upper", "ones", "shape")}
    return level


def _successor_shares(level: dict, begin: np.ndarray, end: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Discounted probability of each successor, by binary search between its context's pointers."""
    low, high = begin.copy(), end.copy()
    held = level["prints"]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) >> 1
        right = held[middle] < prints[open_]
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    shares = np.zeros(len(prints))
    rows = np.flatnonzero(low < end)
    rows = rows[held[low[rows]] == prints[rows]]
    shares[rows] = 10.0 ** (-level["shares"][low[rows]].astype(float) / STEPS_PER_UNIT)
    return shares


def score_documents(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Score every whole text with a model from :func:`train_model`.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under single
    tokens with 0.1 added to each count) and ``score`` (the trie's). Null and
    empty texts have just the end token.
    """
    files = [tuple(row) for row in shards.select("shard", "path", "tokens", "kinds").collect()]
    total, kinds = sum(f[2] for f in files), sum(f[3] for f in files)
    paths = [f[:2] for f in files]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TrieModel(paths, total, kinds)
        for batch in batches:
            tokens, before, bounds = token_stream(batch.column(1))
            counts, logs = model.score(tokens, before)
            base = np.log10((counts + 0.1) / (total + 0.1 * (kinds + 1)))
            sums = [np.add.reduceat(values, bounds[:-1]) if batch.num_rows else values[:0]
                    for values in ((counts > 0).astype(np.int64), base, logs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(sums[0]),
                 pa.array(np.full(batch.num_rows, total, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
