"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from tradescreen.llm import embedding_dedup


def plain_groups(rows, least):
    """Links and smallest reachable id per vector, from all pairs."""
    usable = {}
    for i, vector, label in rows:
        x = None if vector is None or None in vector else np.array(vector, float)
        if x is not None and label is not None and len(x) and np.isfinite(x).all() and x.any():
            x = x / np.abs(x).max()
            usable[i] = (x / np.linalg.norm(x), label)
    links = {i: {j for j, (y, other) in usable.items() if i != j and label == other and len(x) == len(y) and x @ y >= least}
             for i, (x, label) in usable.items()}
    out = []
    for i, _, _ in rows:
        reached, queue = {i}, [i]
        while queue:
            new = links.get(queue.pop(), set()) - reached
            reached |= new
            queue += new
        out.append((i, len(links.get(i, ())), min(reached), min(reached) == i))
    return out


@pytest.mark.parametrize("largest, cluster", [(4096, 1024), (40, 50)])
def test_groups_match_all_pairs(spark, monkeypatch, largest, cluster):
    monkeypatch.setattr(embedding_dedup, "LARGEST", largest)  # small limits force blocks and counted cores
    monkeypatch.setattr(embedding_dedup, "CLUSTER", cluster)
    pick = np.random.default_rng(2)
    rows = []

    def add(vector, label):
        rows.append((len(rows) * 3, None if vector is None else [None if x is None else float(x) for x in vector], label))

    for label in (0, 1):
        for spread, copies in ((0, 0), (0.02, 90), (0.02, 5), (0.06, 60), (0.0, 70), (0.09, 12)):
            centre = pick.normal(size=16)
            for _ in range(copies):
                add(centre * pick.uniform(0.1, 9) + pick.normal(size=16) * spread * np.linalg.norm(centre), label)
        for _ in range(100):
            add(pick.normal(size=16), label)
    for odd in (None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0], [1e-200] * 16, [1e200] * 16):
        add(odd, 1)
    add(rows[0][1], None)
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, unit string").repartition(3)
    got = sorted(tuple(row) for row in embedding_dedup.near_duplicate_vectors(df).collect())
    want = plain_groups(rows, 0.93)
    assert [row[0] for row in got] == [row[0] for row in want]
    assert sum(a[1] != b[1] for a, b in zip(got, want)) <= len(rows) // 100
    assert [row[2:] for row in got] == [row[2:] for row in want]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(empty).collect() == []


def test_centres_are_apart():
    pick = np.random.default_rng(1)
    vectors = pick.normal(size=(500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = embedding_dedup.pick_centres(vectors, 20)
    assert len(centres) == 20 and (centres @ centres.T - np.eye(20) < embedding_dedup.APART).all()
