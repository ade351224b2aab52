"""Source divergence, tree totals and conversation tries against plain versions of the same definitions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tradescreen.llm import source_divergence as divergence
from tradescreen.llm.conversation_trie import prefix_trie
from tradescreen.llm.tree_totals import subtree_totals


def plain_divergence(docs, least, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    rows = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = [s for own, s in counts if own == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return rows


@pytest.mark.parametrize("block", [250_000, 5])
def test_divergence_matches_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)  # small blocks give many runs
    monkeypatch.setattr(divergence, "SLICE_BYTES", 16)
    monkeypatch.setattr(divergence, "HELD_CELLS", block)
    pick = random.Random(3)
    words = ["the", "The", "été", "Été", "x1y", "don't", "日本", "a_b", "Z", "¡ya!", "plain", " ", "two\tthree"]
    docs = [(" ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randrange(40))), pick.choice(["en", "fr", None]),
             pick.choice(["web", "news", "Ärzte", None, ""])) for _ in range(150)]
    docs += [(None, "en", "silent"), ("", "xx", "only"), ("rare words", "xx", "few"), ("the " * 500, "en", "web")]
    df = spark.createDataFrame([(*row, "x", 1) for row in docs], "text string, lang string, source string, term string, value int")
    got = [tuple(row) for row in divergence.source_divergence(df.repartition(3), 4, 3).collect()]
    assert sorted(got) == sorted(plain_divergence(docs, 4, 3))


def test_divergence_without_documents(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(empty).collect() == []


def test_shares_are_exact_for_very_large_counts():
    import numpy as np
    count, total = 7_654_321_987_654, 8_765_432_198_765_433
    assert divergence.shares(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * (count + 2) // total]


def test_subtree_totals_of_random_forests(spark):
    pick = random.Random(8)
    parent = {0: None, 1: None}
    for node in range(2, 400):  # long chains, bushy parts and one node with many children
        parent[node] = pick.choice([node - 1, node - 1, node - 1, pick.randrange(node), 1])
    own = {node: (pick.randrange(9), pick.choice([None, 1])) for node in parent}
    totals = {node: [a, b or 0] for node, (a, b) in own.items()}
    for node in sorted(parent, reverse=True):
        if parent[node] is not None:
            for k in range(2):
                totals[parent[node]][k] += totals[node][k]
    df = spark.createDataFrame([(n, p, *own[n], "x") for n, p in parent.items()], "node long, parent long, a long, b long, next string")
    got = {row.node: [row.a, row.b] for row in subtree_totals(df, ["a", "b"]).collect()}
    assert got == totals
    assert subtree_totals(df.limit(0), ["a"]).collect() == []


def plain_trie(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                     sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_matches_plain_prefixes(spark):
    pick = random.Random(4)
    said = ["hello there", "hi", "", "what  is\tthis ?", "1:user"]  # made up for the test
    conversations = {i: [(pick.choice(["user", ""]), pick.choice(said)) for _ in range(pick.randrange(6))] for i in range(0, 9000, 70)}
    conversations[77] = [("user", "hello there")] * 40
    rows = [(c, turn or None, role or None, text or None, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    halves = df.where("turn is null or turn < 2").union(df.where("turn >= 2"))
    dealt = halves.repartition("conv_id").union(halves.limit(0).repartition("conv_id"))  # already dealt out by the key
    for turns in (df, dealt):
        got = [tuple(row) for row in prefix_trie(turns, ids).collect()]
        assert sorted(got, key=str) == sorted(plain_trie(conversations), key=str)
    assert prefix_trie(df.limit(0)).collect() == []
