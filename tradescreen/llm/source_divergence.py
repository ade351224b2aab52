"""Compare the word use of the sources of each language, from term frequencies counted over all documents.

Terms are counted by single-pass in-memory indexing. A task counts the terms of
its documents in memory; when the block is full, it gives a run of rows sorted
by term and starts anew. Runs are dealt out by term, and Spark's sorter merges
them with a heap, on disk if need be, so that all counts of a term come one
after another and are added up in a stream.

The divergence of two sources adds a value for every kept term, also for those
that neither source uses. All of these have the same value, so it is taken once
for the whole vocabulary, and a second stream over the frequencies only corrects
it for the terms that one of the two sources does use.

All arithmetic is in whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescreen.llm.text import stored

BLOCK_TERMS = 300_000
BLOCK_POSTINGS = 2_000_000
"""Terms, and pairs of a term and a source, that a task holds before it gives a run (about 100 MB)."""
SLICE_BYTES = 1 << 20
"""Long texts are split into words in slices of about this size."""
RUN_ROWS = 20_000
BATCH_CELLS = 500_000
"""Cells of a table of terms by sources that are handled at once."""
HELD_CELLS = 4_000_000
"""Corrections that a task holds before it passes them on."""
UNIT = 1_000_000_000
"""Shares of a vocabulary are given in billionths."""
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
"""Lower-cases A to Z and turns every other ASCII character but a to z into a space."""
LOW = 0xFFFFFFFF
FREQUENCY = "lang string, term string, sources array<string>, counts array<long>"


def _slices(data: bytes) -> Iterator[bytes]:
    """Parts of a text that end between two terms."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


class Block:
    """Postings of some documents: how often each group uses each term.

    The groups are the sources of each language and, to count documents instead
    of occurrences, the language itself, whose source is null.
    """

    def __init__(self) -> None:
        self.terms: dict[bytes, int] = defaultdict(count().__next__)
        self.groups: dict[tuple[str, str | None], int] = defaultdict(count().__next__)
        self.postings, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.new: list[np.ndarray] = []
        self.new_size = 0

    def numbers(self, words: Iterable[bytes], n: int) -> np.ndarray:
        return np.fromiter(map(self.terms.__getitem__, words), np.int64, n)

    def take_in(self, used: np.ndarray, once: np.ndarray) -> None:
        self.new += [used, once]
        self.new_size += len(used) + len(once)

    def add(self, texts: list[bytes], groups: list[tuple[str, str]]) -> None:
        """Count the terms of some short texts at once."""
        words = [text.translate(TERM_BYTES).split() for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.numbers(chain.from_iterable(words), sizes.sum())
        own = np.array([self.groups[lang, source] for lang, source in groups], np.int64) << 32
        whole = np.array([self.groups[lang, None] for lang, _ in groups], np.int64) << 32
        once = np.sort(np.repeat(np.arange(len(texts)) << 32, sizes) | ids)
        once = once[np.diff(once, prepend=-1) != 0]
        self.take_in(ids | np.repeat(own, sizes), once & LOW | whole[once >> 32])

    def add_long(self, text: bytes, lang: str, source: str) -> None:
        """Count the terms of one text, slice by slice."""
        own, whole, once = self.groups[lang, source] << 32, self.groups[lang, None] << 32, np.zeros(0, np.int64)
        for part in _slices(text.translate(TERM_BYTES)):
            words = part.split()
            ids = self.numbers(words, len(words))
            once = np.union1d(once, ids)
            self.take_in(ids | own, once[:0])
            self.full()
        self.take_in(once[:0], once | whole)

    def full(self) -> bool:
        if self.new_size > BLOCK_POSTINGS:
            self.fold()
        return len(self.terms) > BLOCK_TERMS or len(self.postings) > BLOCK_POSTINGS

    def fold(self) -> None:
        """Add up what came in since the last time."""
        ones = np.ones(self.new_size, np.int64)
        self.postings, place = np.unique(np.concatenate([self.postings, *self.new]), return_inverse=True)
        self.n = np.bincount(place, np.concatenate([self.n, ones]), len(self.postings)).astype(np.int64)
        self.new, self.new_size = [], 0

    def run(self) -> Iterator[pa.RecordBatch]:
        """All postings, sorted by language and term."""
        self.fold()
        terms = pa.array(self.terms, pa.binary()).cast(pa.string())
        langs, sources = (pa.array(x, pa.string()) for x in (zip(*self.groups) if self.groups else ([], [])))
        rank = np.empty(len(terms), np.int64)
        rank[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
        group, term = self.postings >> 32, self.postings & LOW
        is_whole = sources.is_null().to_numpy(zero_copy_only=False)
        order = np.lexsort([~is_whole[group], rank[term], pc.rank(langs, "ascending", tiebreaker="dense").to_numpy()[group]])
        # the first posting of each term counts documents
        begins = np.flatnonzero(is_whole[group[order]])
        for start in range(0, len(begins), RUN_ROWS):
            first, end = begins[start:start + RUN_ROWS], [*begins[start + RUN_ROWS:start + RUN_ROWS + 1], len(order)][0]
            rows = order[first[0]:end]
            own = rows[~is_whole[group[rows]]]
            ends = (np.append(first, end) - first[0] - np.arange(len(first) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(group[order[first]])), terms.take(pa.array(term[order[first]])), pa.array(self.n[order[first]]),
                 pa.ListArray.from_arrays(ends, sources.take(pa.array(group[own]))), pa.ListArray.from_arrays(ends, pa.array(self.n[own]))],
                ["lang", "term", "documents", "sources", "counts"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = Block()
    for batch in batches:
        texts, groups, size = [], [], 0
        for text, *group in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = text.as_py()
            if len(text) > SLICE_BYTES:
                block.add_long(text, *group)
            else:
                texts.append(text)
                groups.append(tuple(group))
                size += len(text)
            if size > SLICE_BYTES:
                block.add(texts, groups)
                texts, groups, size = [], [], 0
            if block.full():
                yield from block.run()
                block = Block()
        if texts:
            block.add(texts, groups)
    yield from block.run()


def _merge(least_documents: int):
    """Add up the postings of each term in a sorted stream, and drop terms that too few documents hold."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = _added_up([*_postings(batch), *(held.to_batches() if held else [])])
            # the last term may go on in the next batch
            begins = _term_begins(table)
            yield from _frequencies(table.slice(0, begins[-1]), least_documents)
            held = table.slice(begins[-1])
        if held is not None:
            yield from _frequencies(held, least_documents)

    return merge


def _postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a run with one source each; those that count documents have none."""
    lang, term, documents, sources, counts = batch.columns
    names, row = ["lang", "term", "source", "n"], pc.list_parent_indices(sources)
    yield pa.RecordBatch.from_arrays([lang, term, pa.nulls(len(lang), pa.string()), documents], names)
    yield pa.RecordBatch.from_arrays([lang.take(row), term.take(row), sources.flatten(), counts.flatten()], names)


def _added_up(batches: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(batches).group_by(["lang", "term", "source"], use_threads=False).aggregate([("n", "sum")])
    table = table.select(["lang", "term", "source", "n_sum"]).rename_columns(["lang", "term", "source", "n"])
    return table.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()  # groups come in loose order


def _term_begins(table: pa.Table) -> np.ndarray:
    """Places where another term or language begins."""
    changes = np.zeros(max(0, table.num_rows - 1), bool)
    for name in ("lang", "term"):
        column = table.column(name)
        changes |= pc.not_equal(column.slice(1), column.slice(0, max(0, table.num_rows - 1))).to_numpy()
    return np.concatenate([[0], np.flatnonzero(changes) + 1]) if table.num_rows else np.zeros(0, np.int64)


def _frequencies(table: pa.Table, least_documents: int) -> Iterator[pa.RecordBatch]:
    """One row per term that is kept, with its sources and counts."""
    if not table.num_rows:
        return
    begins, counts = _term_begins(table), table.column("n").to_numpy()
    whole = table.column("source").is_null().to_numpy()
    kept = np.add.reduceat(np.where(whole, counts, 0), begins) >= least_documents
    sizes = np.diff([*begins, table.num_rows])
    rows = np.flatnonzero(np.repeat(kept, sizes) & ~whole)
    ends = np.cumsum([0, *np.add.reduceat((~whole).astype(int), begins)[kept]]).astype(np.int32)
    first = table.take(pa.array(begins[kept])).combine_chunks()
    own = table.take(pa.array(rows)).combine_chunks()
    lists = (pa.ListArray.from_arrays(ends, pa.concat_arrays(own.column(c).chunks) if len(rows) else pa.array([], kind))
             for c, kind in (("source", pa.string()), ("n", pa.int64())))
    if len(ends) > 1:
        yield pa.RecordBatch.from_arrays([*(pa.concat_arrays(first.column(c).chunks) for c in ("lang", "term")), *lists],
                                         ["lang", "term", "sources", "counts"])


def term_frequencies(docs: DataFrame, least_documents: int) -> DataFrame:
    """Occurrences of each term per language and source, for terms that enough documents of the language hold."""
    runs = docs.mapInArrow(_index, "lang string, term string, documents long, sources array<string>, counts array<long>")
    return stored(runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
                  .mapInArrow(_merge(least_documents), FREQUENCY), "term_frequencies")


def shares(times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (times + 2) / total)``, exact for totals up to 9e15: three digits at a time."""
    whole, rest = np.divmod(times + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Corrections:
    """What the terms that a source uses change in its divergence from all others of one language."""

    def __init__(self, sources: list[str], totals: np.ndarray, whole: int, top_terms: int) -> None:
        self.sources, self.totals, self.whole, self.top_terms = sources, totals, whole, top_terms
        self.place = {source: i for i, source in enumerate(sources)}
        self.unused = shares(np.zeros(len(sources), np.int64), totals)
        self.own: dict[int, np.ndarray] = {}
        self.best: dict[int, list[tuple[int, str]]] = defaultdict(list)

    def add(self, terms: list[str], sources: list[list[str]], counts: list[list[int]]) -> None:
        """Take in some terms: a table of terms by sources, one column at a time."""
        table = np.zeros((len(terms), len(self.sources)), np.int64)
        rows = np.repeat(np.arange(len(terms)), [len(own) for own in sources])
        table[rows, [self.place[s] for own in sources for s in own]] = [n for own in counts for n in own]
        share, overall = shares(table, self.totals), shares(table.sum(axis=1), np.int64(self.whole))
        for i in np.flatnonzero(table.any(axis=0)).tolist():
            used = np.flatnonzero(table[:, i])
            change = distance(share[used, i, None], share[used]) - distance(self.unused[i], self.unused)
            held = self.own.setdefault(i, np.zeros((2, len(self.sources)), np.int64))
            held[0] += change.sum(axis=0)
            held[1] += np.where(table[used] == 0, change, 0).sum(axis=0)  # the other source doesn't count these itself
            more = used[share[used, i] > overall[used]]
            values = distance(share[more, i], overall[more])
            self.best[i] = sorted([*self.best[i], *((-v, terms[t]) for v, t in zip(values.tolist(), more.tolist()))])[:self.top_terms]

    def rows(self, lang: str) -> Iterator[tuple[str, str, str, str, int]]:
        for i, (change, others) in self.own.items():
            for j, other in enumerate(self.sources):
                if i != j:
                    yield lang, self.sources[i], "pair", other, int(change[j])
                    yield lang, other, "pair", self.sources[i], int(others[j])
        for i, best in self.best.items():
            yield from ((lang, self.sources[i], "term", term, -value) for value, term in best)


def _correct(groups: dict[str, tuple[list[str], list[int], int]], top_terms: int):
    """Stream term frequencies into partial sums for pairs of sources and the leading terms of each source."""
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[pa.RecordBatch]:
            rows = [row for lang, own in held.items() for row in own.rows(lang)]
            for start in range(0, len(rows), RUN_ROWS):
                columns = zip(*rows[start:start + RUN_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, [pa.string()] * 4 + [pa.int64()])],
                    ["lang", "source", "part", "item", "value"])

        held: dict[str, Corrections] = {}
        for batch in batches:
            by_lang: dict[str, list[tuple]] = defaultdict(list)
            for lang, *row in zip(*(column.to_pylist() for column in batch.columns)):
                by_lang[lang].append(row)
            for lang, rows in by_lang.items():
                if lang not in held:
                    sources, totals, whole = groups[lang]
                    held[lang] = Corrections(sources, np.array(totals, np.int64), whole, top_terms)
                step = max(1, BATCH_CELLS // len(held[lang].sources))
                for start in range(0, len(rows), step):
                    held[lang].add(*map(list, zip(*rows[start:start + step])))
                if sum(2 * len(own.own) * len(own.sources) for own in held.values()) > HELD_CELLS:
                    yield from passed_on()
                    held.clear()
        yield from passed_on()

    return correct


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are ignored
    and nulls count as empty. A term is a run of letters A to Z (case ignored)
    and characters beyond ASCII. A language keeps the terms that at least
    ``least_documents`` of its documents hold. The share of a term in a source
    is smoothed by two occurrences and counted in billionths.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part
    ``pair`` has a row for every other source of the language, with the summed
    distance of all shares (0 without kept terms). Part ``term`` has up to
    ``top_terms`` terms that the source uses more than its language does. Ranks
    go from the largest value down; ties are in the order of the items. Repeated
    rows count each time. No documents give no rows.

    The table of sources is sent to all executors: the result itself has a row
    for every two sources of a language, so the table is small beside it.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    frequencies = term_frequencies(read, least_documents)
    used = (frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("own"))
            .groupBy("lang", F.col("own.sources").alias("source")).agg(F.sum("own.counts").alias("total")))
    kept = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = (read.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
               .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))
    table = sources.orderBy("lang", "source").collect()
    groups = {}
    for lang, rows in groupby(table, key=lambda row: row.lang):
        own = list(rows)
        groups[lang] = ([row.source for row in own], [row.total + 2 * row.terms for row in own],
                        sum(row.total for row in own) + 2 * own[0].terms)
    found = stored(frequencies.mapInArrow(_correct(groups, top_terms),
                                          "lang string, source string, part string, item string, value long"), "corrections")
    # every pair starts from what the vocabulary would give if neither source used any of it
    own = docs.sparkSession.createDataFrame(
        [(row.lang, row.source, row.terms, 1 + 2 * UNIT // (row.total + 2 * row.terms) if row.terms else 0) for row in table],
        "lang string, source string, terms long, share long")
    other = own.select("lang", F.col("source").alias("item"), F.col("share").alias("other"))
    unused = F.when(F.col("terms") > 0, F.expr("terms * ((share - other) * (share - other) div (share + other))")).otherwise(0)
    pairs = (own.join(F.broadcast(other), "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                                        unused.alias("value"))
             .union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.union(found.where("part = 'term'")).withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
