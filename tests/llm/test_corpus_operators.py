"""Operators that compare texts with each other or with a corpus, against plain versions of the same definition."""

import gzip
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from tradescreen.llm import decontamination, elias_fano, lm_scoring, near_dedup, warc
from tradescreen.llm.components import connected_components


def sentence(pick, length):
    return [f"w{pick.randrange(5000)}" for _ in range(length)]


def groups_of(texts, size, percent=80):
    """Components of all pairs that are similar enough, compared one by one."""
    sets = [set() for _ in texts]
    for own, text in zip(sets, texts):
        words = (text or "").lower().split()
        runs = min(size, len(words))
        own.update(tuple(words[i:i + runs]) for i in range(len(words) - runs + 1) if words)
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label, [len(own) for own in sets]


@pytest.mark.parametrize("node_size", [1024, 8])
def test_near_duplicates_match_all_pairs(texts, monkeypatch, node_size):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", node_size)  # small nodes force branching and block pairs
    pick = random.Random(5)
    rows = [None, "", "  ", "one", "ONE", "one two", "Two one"]
    for _ in range(12):
        base = sentence(pick, 60)
        for edits in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(60)] = "edited"
            rows.append(" ".join(copy))
    large = sentence(pick, 60)  # a group that outgrows small nodes, with copies on both sides of the threshold
    for i in range(60):
        rows.append(" ".join([*large[:i], *["edited"] * (i % 9), *large[i + i % 9:]]))
    expected, sizes = groups_of(rows, 2)
    found = {row.doc_id: row for row in near_dedup.near_duplicate_groups(texts(rows), 2).collect()}
    assert [found[i].component_id for i in range(len(rows))] == expected
    assert [found[i].n_shingles for i in range(len(rows))] == sizes
    assert all(row.kept == (row.component_id == row.doc_id) for row in found.values())


def test_near_duplicates_of_an_empty_table(texts):
    assert near_dedup.near_duplicate_groups(texts(["x"]).where("doc_id < 0")).count() == 0


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100), (203, 201), (201, 203)]
    found = {row.id: row.component_id for row in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 201: 201, 203: 201}


def test_benchmark_passages_are_found_with_words_replaced(spark, texts):
    pick = random.Random(3)
    items = [sentence(pick, 30), sentence(pick, 11), sentence(pick, 5)]
    changed = list(items[0])
    changed[4], changed[13], changed[22] = "other", "words", "here"
    filler = sentence(pick, 2000)
    rows = [" ".join(filler), " ".join([*filler, *items[0], *filler]), " ".join([*filler[:30], *changed, *filler[:30]]).upper(),
            ", ".join([*filler[:9], *items[1]]), " ".join(items[2]), None, "", " ".join(items[0][:9])]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)] + [(7, None)],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in decontamination.benchmark_overlaps(texts(rows), benchmark).collect()}
    assert found == {(1, 0): 2000, (2, 0): 30, (3, 1): 9, (4, 2): 0}
    left = decontamination.without_benchmark_passages(texts(rows), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [0, 5, 6, 7] and left.columns == ["doc_id", "text", "words", "node"]


def test_benchmark_passages_are_found_wherever_words_are_replaced(spark, texts):
    pick = random.Random(8)
    places = [(size, range(first, size, 4)) for size in (16, 20, 30, 60) for first in range(4)]
    places += [(size, pick.sample(range(size), size // 5)) for size in range(10, 31) for _ in range(8)]
    places += [(10, (3, 6)), (15, (3, 7, 11)), (20, (3, 7, 11, 15))]
    items = [sentence(pick, size) for size, _ in places]
    rows = [" ".join("other" if k in replaced else word for k, word in enumerate(item))
            for item, (_, replaced) in zip(items, places)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(texts(rows), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, i) for i in range(len(items))]


@pytest.mark.parametrize("most_sent", [decontamination.BROADCAST_SEEDS, 0])
def test_short_and_unspaced_items_are_found_whole(spark, texts, monkeypatch, most_sent):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", most_sent)  # none sent: seeds are shuffled
    pick = random.Random(9)
    chinese = "中文文本没有空格也必须找到这一段完整内容"
    items = [*(" ".join(sentence(pick, size)) for size in (1, 2, 5, 9, 12)), chinese, "ภาษาไทย", "日本"]
    around = [" ".join(sentence(pick, 300)) for _ in range(2)]
    rows = [f"{around[0]} {item}, {around[1]}" for item in items] + [chinese[:9], " ".join(items[3].split()[:-1]), around[0]]
    rows[5] = f"前面的话{chinese}后面的话"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(texts(rows), benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}
    left = {r.doc_id for r in decontamination.without_benchmark_passages(texts(rows), benchmark).collect()}
    assert {0, 1, 7, 8, 9, 10} <= left and not left & {2, 3, 4, 5}  # phrases of a few words don't count against a document
    assert decontamination.benchmark_overlaps(texts(rows), benchmark.limit(0)).collect() == []
    assert decontamination.benchmark_overlaps(texts([]), benchmark).collect() == []


def test_elias_fano_holds_and_finds():
    numbers = np.random.default_rng(2)
    for count, bits in ((0, 8), (1, 3), (900, 12), (4000, 58)):
        values = np.sort(numbers.integers(0, 2**bits, count, dtype=np.uint64))
        code = elias_fano.encode(values, bits)
        assert (elias_fano.access(code, np.arange(count)) == values).all()
        asked = np.concatenate([values, numbers.integers(0, 2**bits, 300, dtype=np.uint64)])
        assert ((elias_fano.find(code, asked) >= 0) == np.isin(asked, values)).all()


def test_language_model_scores(texts):
    training = ["a b a b a c", "a b", None, "A b d"]
    asked = ["a b", "b a", "unseen", "", None, "a b a b"]
    model = lm_scoring.train_model(texts(training))
    found = {row.doc_id: row for row in lm_scoring.score_documents(texts(asked), model).collect()}
    counts = Counter(word for text in training for word in [*(text or "").lower().split(), "<end>"])
    total = sum(counts.values())
    for i, text in enumerate(asked):
        words = [*(text or "").split(), "<end>"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(words), total)
        assert found[i].n_known == sum(counts[w] > 0 for w in words)
        assert found[i].base_score == pytest.approx(base)
    # "b" is followed by "a" twice and by "d" and the end once; shares are kept in steps of a 25th power of ten
    pairs, kinds = (1 - 0.75) / 4, 0.75 * 3 / 4
    after_b = pairs + kinds * (4 - 0.75) / total
    begins = (3 - 0.75) / 4 + 0.75 * 2 / 4 * (5 - 0.75) / total
    a_to_b = (4 - 0.75) / 5 + 0.75 * 2 / 5 * (4 - 0.75) / total
    assert found[0].score == pytest.approx(math.log10(begins * a_to_b * after_b), abs=0.06)


def test_archives_return_every_page(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "https://a.example/x y\r\nBad: 1", page), (2, None, page), (3, "u", None), (4, "u", ""), (5, "u", "short"),
            (6, "u", "short"), (9, "u", page), (10, "u", "z" * 3_000_000)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {row.page_id: row for row in warc.read_archives(warc.normalise_archives(archives)).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: row.refers_to for i, row in found.items() if row.record_type == "revisit"} == {1: 9, 2: 9}


def test_a_damaged_payload_shows(spark, tmp_path):
    # made-up records: the kept payload was altered after its digest was taken
    digest, date = hashlib.sha1(b"payload").hexdigest(), "2024-01-01T00:00:00Z"
    records = [warc.build_record(5, "u", b"paXload", digest, None, date), warc.build_record(2, "u", b"payload", digest, 5, date),
               warc.build_record(None, None, b"payload", digest, None, date), warc.build_record(3, "u", b"payload", digest, 77, date)]
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(gzip.compress(b"".join(records)))
    archives = spark.createDataFrame([(str(path), 4)], "archive string, records long")
    found = {row.page_id: row for row in warc.read_archives(warc.normalise_archives(archives)).collect()}
    altered = hashlib.sha1(b"paXload").hexdigest()
    assert {i: (row.payload_bytes, row.payload_digest, row.damaged) for i, row in found.items()} == {
        5: (7, altered, True), 2: (7, altered, True), None: (7, digest, False), 3: (None, None, True)}


def test_a_cut_archive_is_an_error(tmp_path):
    record = warc.build_record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    path = tmp_path / "cut.warc.gz"
    path.write_bytes(gzip.compress(record[:-9]))
    with gzip.open(path) as stream, pytest.raises(ValueError):
        list(warc.read_records(stream))
