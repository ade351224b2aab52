"""Byte-pair encoding and decoding with a pair occurrence index over the words of a partition.

Texts are split into words, and the distinct words of a partition are encoded
together. An index maps every adjacent pair of symbols that some merge rule
joins to all its positions in all words. Rules are applied in ascending rank,
each to all its positions at once; the pairs that a merge creates are added to
the lists of their own rules. Texts are then put together from their words.

The vocabulary is a ``tokenizers`` JSON file of a BPE model that works on bytes
and marks word ends.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import tidy

PIECES_HELD = 150_000
"""Distinct pieces of text kept with their tokens; the store starts anew beyond it."""
PIECES_AT_ONCE = 30_000
"""New pieces that go through the pair index together."""
BLOCK_CHARS = 8_000_000
"""Text whose new words are encoded together."""
LATIN_WORDS = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    "|[^ \t-\r\x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+")
"""The vocabulary's word pattern for lower-cased Latin-1 text."""


class WordStore(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PairCodec:
    """Encodes words with the merge rules of a vocabulary, and decodes ids as its library does."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.library = tokenizers.Tokenizer.from_str(vocabulary)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = [""] * (max([*vocab.values(), *self.specials.values()]) + 1)
        for token, number in [*vocab.items(), *self.specials.items()]:
            self.tokens[number] = token
        self.byte_chars = _byte_characters()
        self.byte_values = {c: i for i, c in enumerate(self.byte_chars)}
        self.inner = np.array([vocab[c] for c in self.byte_chars], np.int32)
        self.last = np.array([vocab[c + end] for c in self.byte_chars], np.int32)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
        self.merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.rank_order = np.argsort(keys)
        self.sorted_keys = keys[self.rank_order]

    def pieces_of(self, text: str) -> list[str] | list[bytes]:
        """Parts of a text that are encoded apart from each other: single words, special tokens, or,
        in texts with characters up to U+00FF, lower-cased Latin-1 runs between white space."""
        if "<|" not in text:
            try:
                return text.lower().encode("latin-1").split()
            except UnicodeEncodeError:
                return self._library_words(text)
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        return [word for part in parts for word in ([part] if part in self.specials else self._library_words(part))]

    def _library_words(self, text: str) -> list[str]:
        spread = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_values.__getitem__, word)).decode("utf-8") for word, _ in spread]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge rule for each pair of symbols, -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == keys, self.rank_order[at], -1)

    def encode_pieces(self, pieces: list[str | bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the bounds of each piece's ids."""
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        store = WordStore()
        words = [[piece] if isinstance(piece, str) else LATIN_WORDS.findall(piece.decode("latin-1")) for piece in pieces]
        numbers = np.fromiter((store[word] for own in words for word in own), np.int64)
        ids, bounds = self.encode_words(list(store))
        ends = np.cumsum([0, *map(len, words)])
        return gather(ids, bounds, numbers), np.concatenate([[0], np.cumsum(np.diff(bounds)[numbers])])[ends]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, word after word, and the bounds of each word's ids."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        encoded = [word.encode("utf-8") for word in words]
        ends = np.cumsum([len(word) for word in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        following = np.arange(1, len(data) + 1)
        following[ends - 1] = -1
        previous = np.arange(-1, len(data) - 1)
        previous[ends[:-1]] = -1
        previous[:1] = -1
        self._merge_all(symbols, following, previous)
        kept = symbols >= 0
        bounds = np.concatenate([[0], np.cumsum(kept)[ends - 1]])
        ids = symbols[kept]
        special = [i for i, word in enumerate(words) if word in self.specials]
        if special:
            parts = np.split(ids, bounds[1:-1])
            for i in special:
                parts[i] = np.array([self.specials[words[i]]], ids.dtype)
            ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, bounds

    def _merge_all(self, symbols: np.ndarray, following: np.ndarray, previous: np.ndarray) -> None:
        """Apply merge rules in place; merged-away positions get symbol -1."""
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self.ranks(symbols[positions], symbols[following[positions]])
            found = np.flatnonzero(ranks >= 0)
            if not len(found):
                return
            order = found[np.argsort(ranks[found], kind="stable")]
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                rank = int(ranks[start])
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(positions[start:end])

        add(np.flatnonzero(following >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            lists = index.pop(rank)
            at = np.sort(np.concatenate(lists))
            at = at[np.concatenate([[True], at[1:] != at[:-1]])]
            after = following[at]
            at = at[(symbols[at] == left) & (after >= 0) & (symbols[after] == right)]
            if left == right and len(at) > 1:
                at = _without_overlaps(at, following)
            if not len(at):
                continue
            gone = following[at]
            symbols[at], symbols[gone] = merged, -1
            after = following[gone]
            following[at] = after
            open_right = after >= 0
            previous[after[open_right]] = at[open_right]
            before = previous[at]
            add(np.concatenate([before[before >= 0], at[open_right]]))

    def decode(self, ids: list[int]) -> str:
        """The text of ids. The vocabulary has no decoder of its own, so its tokens are joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])


def gather(ids: np.ndarray, bounds: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Join the slices ``ids[bounds[p]:bounds[p + 1]]`` of all ``parts``."""
    starts, counts = bounds[parts], bounds[parts + 1] - bounds[parts]
    return ids[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


def _without_overlaps(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol with the one before, keep every second, from the left."""
    chained = np.concatenate([[False], following[at[:-1]] == at[1:]])
    number = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(chained, 0, number))
    return at[(number - run_start) % 2 == 0]


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def encode_documents(docs: DataFrame, vocabulary_path: str, with_ids: bool = True) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded text in
    UTF-8) and, if asked for, ``ids``. A null or empty text has no tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PairCodec(vocabulary.value)
        store, ids, bounds = WordStore(), np.zeros(0, np.int32), np.zeros(1, np.int64)
        for block in _blocks(batches):
            if len(store) > PIECES_HELD:
                store, ids, bounds = WordStore(), np.zeros(0, np.int32), np.zeros(1, np.int64)
            number = store.__getitem__
            texts = [[np.fromiter(map(number, codec.pieces_of(text or "")), np.int64) for text in batch.column(1).to_pylist()]
                     for batch in block]
            new = list(islice(store, len(bounds) - 1, None))
            for start in range(0, len(new), PIECES_AT_ONCE):
                more, ends = codec.encode_pieces(new[start:start + PIECES_AT_ONCE])
                ids, bounds = np.concatenate([ids, more]), np.concatenate([bounds, ends[1:] + len(ids)])
            for batch, numbers in zip(block, texts):
                yield _encoded(batch.column(0), numbers, ids, bounds, codec, with_ids)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(encode), schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(1).nbytes
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _encoded(doc_ids: pa.Array, texts: list[np.ndarray], ids: np.ndarray, bounds: np.ndarray, codec: PairCodec,
             with_ids: bool) -> pa.RecordBatch:
    lengths, ids_hash, text_hash, all_ids = [], [], [], []
    for words in texts:
        own = gather(ids, bounds, words).astype("<u4")
        lengths.append(len(own))
        ids_hash.append(hashlib.sha256(own.tobytes()).hexdigest())
        text_hash.append(hashlib.sha256(codec.decode(own.tolist()).encode("utf-8")).hexdigest())
        if with_ids:
            all_ids.append(own.astype(np.int32))
    columns = [doc_ids, pa.array(lengths, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    if with_ids:
        columns.append(pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32),
                                                pa.array(np.concatenate([np.zeros(0, np.int32), *all_ids]))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names)
