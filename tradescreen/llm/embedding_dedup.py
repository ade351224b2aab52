"""Near-duplicate embeddings by search over a robust-pruned flat graph.

Vectors of one label are dealt out to clusters around sampled centres. A vector
between two centres belongs to both clusters, so that clusters overlap. In each
cluster, every vector is joined to a few near ones; robust pruning leaves out
those that are easier reached through another neighbour. The lists that a vector
gets in its clusters are united into one flat graph.

Every vector is then searched for in its clusters: from the cluster's medoid
greedily towards the vector, and then on from every hit, until the range around
the vector is exhausted. Cosines are computed in double precision, so no link is
false; a sample of vectors compared with all others tells how many are missing.

Dense groups make large clusters. There, vectors so close to the centre that any
two of them must be linked are counted, not compared. The others are dealt into
blocks, and every pair of blocks is searched as a cluster of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.components import connected_components
from tradescreen.llm.text import stored

CLUSTER = 1024
"""Vectors per centre."""
LARGEST = 4096
"""Largest cluster searched as a whole; larger ones are split into blocks of half this size."""
MOST_CENTRES = 16_384
SAMPLE = 2 * MOST_CENTRES
"""Most vectors that centres are picked from (as many as 8 MB for 64 dimensions)."""
APART = 0.7
"""Centres have a smaller cosine than this, so that a dense group has one centre."""
NEAREST, FAR, DEGREE, SLACK = 48, 16, 24, 1.2
"""Near and random candidates of a vector, neighbours it keeps, and how much shorter a detour must be to drop one."""
BEAM = 24
"""Nearest vectors that a greedy search keeps in view."""
BROADCAST_CLUSTERS = 200_000
"""Most large clusters (10 MB) that are sent to all executors; more are joined by a shuffle."""
PAIRS = 100_000
"""Pairs whose cosines are computed at once."""
AUDITED = 500
"""Vectors compared with all others to measure recall."""


def pick_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the given unit vectors, in their order, none close to another."""
    centres = vectors[:0]
    for start in range(0, len(vectors), 256):
        block = vectors[start:start + 256]
        block = block[(block @ centres.T).max(axis=1, initial=-1) < APART]
        near = np.tril(block @ block.T >= APART, -1)
        kept = np.ones(len(block), bool)
        for i in range(len(block)):
            kept[i] = not (near[i] & kept).any()
        centres = np.concatenate([centres, block[kept]])[:count]
        if len(centres) == count:
            break
    return centres


def robust_prune(vectors: np.ndarray, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Neighbours of each row (-1: none): the nearest candidate first, then those that it doesn't lead to, and so on."""
    near = vectors[candidates]
    reach = np.einsum("nkd,nd->nk", near, vectors[rows])
    order = np.argsort(-reach, axis=1, kind="stable")
    candidates, reach = np.take_along_axis(candidates, order, 1), np.take_along_axis(reach, order, 1)
    near = np.take_along_axis(near, order[:, :, None], 1)
    between = 1 - near @ near.transpose(0, 2, 1)  # squared distances, halved
    away = 1 - reach
    left = candidates != rows[:, None]
    out = np.full((len(rows), DEGREE), -1)
    every = np.arange(len(rows))
    for k in range(DEGREE):
        first = left.argmax(axis=1)
        some = left[every, first]
        if not some.any():
            break
        out[some, k] = candidates[every, first][some]
        left &= SLACK ** 2 * between[every, first] > away
        left[every, first] = False
    return out


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbour lists of all vectors of a cluster, as a table of row numbers filled up with -1."""
    n = len(vectors)
    pick = np.random.default_rng(n)
    lists = []
    for start in range(0, n, 256):
        rows = np.arange(start, min(start + 256, n))
        alike = vectors[rows] @ vectors.T
        near = np.argpartition(-alike, min(NEAREST, n - 1), axis=1)[:, :NEAREST + 1]
        lists.append(robust_prune(vectors, rows, np.concatenate([near, pick.integers(0, n, (len(rows), FAR))], axis=1)))
    return np.concatenate(lists)


def _both_ways(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Neighbour lists of ``n`` vectors from edges that may be used in both directions; at most twice ``DEGREE`` each."""
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    a, b = edges // n, edges % n
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < 2 * DEGREE
    out = np.full((n, int(place[fits].max(initial=0)) + 1), -1)
    out[a[fits], place[fits]] = b[fits]
    return out


def range_search(vectors: np.ndarray, graph: np.ndarray, least: float) -> np.ndarray:
    """For all vectors, which others have a cosine of at least ``least``: a table of booleans.

    Searches start from the medoid and from the vector's own place, which leads
    them out of groups that the medoid's paths pass by. Each step visits the neighbours of the best
    vector not yet left behind, while it is among the ``BEAM`` nearest ones seen.
    Then the neighbours of every hit are visited, until there are no new hits.
    """
    n = len(vectors)
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    hits = np.zeros((n, n), bool)
    joined = np.zeros((n, n), np.float32)
    some = graph >= 0
    joined[np.nonzero(some)[0], graph[some]] = 1
    for start in range(0, n, 512):
        own = vectors[start:start + 512]
        q = len(own)
        every = np.arange(q)
        seen = np.zeros((q, n), bool)

        def visit(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Cosines of the neighbours of ``node`` that ``query`` hasn't seen."""
            near = graph[node]
            query = np.repeat(query, near.shape[1])
            near = near.ravel()
            new = near >= 0
            new[new] = ~seen[query[new], near[new]]
            flat = np.unique(query[new] * n + near[new])
            query, near = flat // n, flat % n
            seen[query, near] = True
            return query, near, np.einsum("nd,nd->n", own[query], vectors[near])

        place = np.full((q, BEAM), medoid)
        alike = np.full((q, BEAM), -2.0)
        alike[:, 0] = own @ vectors[medoid]
        place[:, 1], alike[:, 1] = start + every, 1
        alike[start + every == medoid, 0] = -2
        seen[:, medoid] = seen[every, start + every] = True
        left = alike > -2
        found = [(every, place[:, k].copy(), alike[:, k].copy()) for k in range(2)]
        while len(active := np.flatnonzero(left.any(axis=1))):
            best = np.where(left[active], alike[active], -3).argmax(axis=1)
            left[active, best] = False
            query, near, value = visit(active, place[active, best])
            found.append((query, near, value))
            # merge what was seen into the beam: one row of new values per query
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            wide = int(rank.max(initial=-1)) + 1
            more, more_place = np.full((q, wide), -2.0), np.zeros((q, wide), int)
            more[query, rank], more_place[query, rank] = value, near
            touched = np.unique(query)
            values = np.concatenate([alike[touched], more[touched]], axis=1)
            places = np.concatenate([place[touched], more_place[touched]], axis=1)
            lefts = np.concatenate([left[touched], more[touched] > -2], axis=1)
            top = np.argpartition(-values, BEAM - 1, axis=1)[:, :BEAM]
            alike[touched], place[touched], left[touched] = (np.take_along_axis(x, top, 1) for x in (values, places, lefts))
        query, near, value = (np.concatenate(x) for x in zip(*found))
        while (good := value >= least).any():
            fresh = np.zeros((q, n), np.float32)
            fresh[query[good], near[good]] = 1
            hits[start:start + q] |= fresh > 0
            query, near = np.nonzero((fresh @ joined > 0) & ~seen)
            seen[query, near] = True
            value = np.concatenate([np.einsum("nd,nd->n", own[query[i:i + PAIRS]], vectors[near[i:i + PAIRS]])
                                    for i in range(0, len(query), PAIRS)] or [np.zeros(0)])
    hits |= hits.T
    np.fill_diagonal(hits, False)
    return hits


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Unit vectors ``vec_id``, ``space`` (label and length), ``unit``, without those that can't be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    largest = F.aggregate("embedding", F.lit(0.0), lambda top, x: F.greatest(top, F.abs(x).cast("double")))
    scaled = F.transform("embedding", lambda x: x.cast("double") / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return (vectors.where(F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.concat_ws(":", F.size("embedding"), "label").alias("space"), "embedding",
                    largest.alias("largest")).where("largest > 0")
            .select("vec_id", "space", scaled.alias("scaled")).withColumn("norm", norm)
            .select("vec_id", "space", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def deal_out(units: DataFrame, least: float, homes: int) -> DataFrame:
    """Assign vectors to their ``homes`` nearest centres: ``space``, ``centre``, ``others``, ``core``, ``vec_id``, ``unit``.

    ``others`` has the vector's other centres. A vector within half the range of
    its centre is at the core of that cluster and belongs to no other one.
    """
    count = units.count()
    share = min(1.0, SAMPLE / max(1, count))
    sample = (units.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("space", "unit").toPandas())
    centres = {space: pick_centres(np.stack(own.to_numpy()), math.ceil(len(own) / share / CLUSTER))
               for space, own in sample.groupby("space")["unit"]}
    sent = units.sparkSession.sparkContext.broadcast(centres)
    core = math.cos(math.acos(least) / 2) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces, n = np.array(batch.column(1).to_pylist(), object), batch.num_rows
            # vectors of a space without a centre form one cluster, -1
            home, inside = np.full((n, homes), -1), np.zeros(n, bool)
            for space in set(spaces) & set(sent.value):
                rows = np.flatnonzero(spaces == space)
                alike = _matrix(batch.column(2).take(pa.array(rows))) @ sent.value[space].T
                order = np.argsort(-alike, axis=1, kind="stable")[:, :homes]
                inside[rows] = alike.max(axis=1) >= core
                home[rows, :order.shape[1]] = order
            home[inside, 1:] = -1
            for k in range(homes):
                rows = np.flatnonzero((home[:, k] >= 0) | (k == 0))
                others = np.delete(home[rows], k, axis=1)
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(at), pa.array(home[rows, k]), pa.array(list(others), pa.list_(pa.int64())), pa.array(inside[rows]),
                     batch.column(0).take(at), batch.column(2).take(at)], ["space", "centre", "others", "core", "vec_id", "unit"])

    return stored(units.select("vec_id", "space", "unit").mapInArrow(
        assign, "space string, centre long, others array<long>, core boolean, vec_id long, unit array<double>"), "clusters")


def split_clusters(dealt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces that can be searched in one go, and the cores of large clusters.

    Pieces have ``piece``, ``side`` (null if all pairs count, else only pairs of
    different sides), ``centre``, ``others``, ``vec_id``, ``unit``. Every two
    vectors of a cluster meet in a piece, save for those of one core. Cores have
    ``space``, ``centre``, ``first`` (smallest id) and ``held`` (vectors).
    """
    half = LARGEST // 2
    inner = F.count_if("core")
    sizes = stored(dealt.groupBy("space", "centre").agg(F.count("*").alias("size"), inner.alias("held"), F.min(F.when(F.col("core"), F.col("vec_id"))).alias("first"))
                   .where(F.col("size") > LARGEST), "large_clusters")
    table = F.broadcast(sizes) if sizes.count() <= BROADCAST_CLUSTERS else sizes
    rest_blocks, core_blocks = (F.ceil(x / half).cast("int") for x in (F.col("size") - F.col("held"), F.col("held")))
    place = F.xxhash64("vec_id")
    own = F.when(F.col("core"), F.col("rest") + F.pmod(place, F.greatest("inner", F.lit(1)))).otherwise(F.pmod(place, F.greatest("rest", F.lit(1)))).cast("int")
    others = F.when(F.col("core"), F.col("rest")).otherwise(F.col("rest") + F.col("inner"))
    blocks = F.when(F.col("size").isNull(), F.array(F.lit(None).cast("int"))).when(others > 0, F.sequence(F.lit(0), others - 1)).otherwise(F.array().cast("array<int>"))
    pieces = (dealt.join(table, ["space", "centre"], "left").withColumn("rest", rest_blocks).withColumn("inner", core_blocks)
              .withColumn("own", own).withColumn("block", F.explode(blocks))
              .withColumn("low", F.when(F.col("block").isNotNull(), F.least("own", "block")))
              .select(F.xxhash64("space", "centre", "low", F.when(F.col("low").isNotNull(), F.greatest("own", "block"))).alias("piece"),
                      F.when(F.col("own") != F.col("block"), (F.col("own") > F.col("block")).cast("int")).alias("side"),
                      "centre", "others", "vec_id", "unit"))
    return stored(pieces, "pieces"), sizes.where("held > 0")


def _distinct(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the first of all equal vectors, and for each vector the number of its own."""
    _, first, own = np.unique(np.ascontiguousarray(units).view(f"V{units.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    return first, own


def _link_piece(piece: pd.DataFrame) -> pd.DataFrame:
    """Neighbour lists of the vectors of a piece. Equal vectors have one list between them."""
    units, ids = np.stack(piece["unit"]), piece["vec_id"].to_numpy()
    first, _ = _distinct(units)
    graph = build_graph(units[first])
    return pd.DataFrame({"vec_id": ids[first], "near": [ids[first[own[own >= 0]]] for own in graph]})


def _search_piece(least: float):
    def search(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("vec_id")
        units, ids = np.stack(piece["unit"]), piece["vec_id"].to_numpy()
        first, own = _distinct(units)
        lists = [near if near is not None else [] for near in piece["near"]]
        a, near = np.repeat(own, [len(x) for x in lists]), np.concatenate([*lists, []]).astype(np.int64)
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        here = ids[at] == near
        hits = range_search(units[first], _both_ways(a[here], own[at[here]], len(first)), least)
        np.fill_diagonal(hits, True)
        hits = hits[own][:, own]
        np.fill_diagonal(hits, False)
        root = np.arange(len(ids))
        while True:
            low = np.minimum(root, np.where(hits, root, len(ids)).min(axis=1))
            low = low[low]
            if (low == root).all():
                break
            root = low
        # a pair that meets in several clusters counts in the first of them
        others, centre = np.stack(piece["others"]), piece["centre"].iloc[0]
        for a in others.T:
            for b in others.T:
                hits &= ~((a[:, None] == b) & (a >= 0)[:, None] & (a < centre)[:, None])
        if piece["side"].notna().all():
            side = piece["side"].to_numpy()
            hits &= side[:, None] != side
        return pd.DataFrame({"vec_id": ids, "links": hits.sum(axis=1), "root": ids[root]})

    return search


def measured_recall(units: DataFrame, links: DataFrame, least: float) -> float:
    """Share of the links of some vectors that were found; all vectors are compared with these."""
    asked = units.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(AUDITED).toPandas()
    if asked.empty:
        return 1.0
    sent = units.sparkSession.sparkContext.broadcast(
        {space: (own["vec_id"].to_numpy(), np.stack(own["unit"])) for space, own in asked.groupby("space")})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column(0).to_pylist(), object)
            for space in set(spaces) & set(sent.value):
                ids, own = sent.value[space]
                alike = own @ _matrix(batch.column(1).take(pa.array(np.flatnonzero(spaces == space)))).T
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array((alike >= least).sum(axis=1))], ["vec_id", "true_links"])

    true = units.select("space", "unit").mapInArrow(count, "vec_id long, true_links long").groupBy("vec_id").agg(
        (F.sum("true_links") - 1).alias("true_links"))
    row = true.join(links, "vec_id", "left").agg(F.sum(F.least("true_links", F.coalesce("links", F.lit(0)))).alias("found"), F.sum("true_links").alias("all")).first()
    return row.found / row["all"] if row["all"] else 1.0


def linked_vectors(units: DataFrame, least: float, homes: int) -> tuple[DataFrame, DataFrame]:
    """Number of links per vector (``vec_id``, ``links``), and pairs ``a``, ``b`` that hold each group together."""
    dealt = deal_out(units, least, homes)
    pieces, cores = split_clusters(dealt)
    lists = pieces.groupBy("piece").applyInPandas(_link_piece, "vec_id long, near array<long>")
    graph = stored(lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
    found = stored(pieces.join(graph, "vec_id", "left").groupBy("piece").applyInPandas(
        _search_piece(least), "vec_id long, links long, root long"), "found")
    inner = dealt.where("core").join(F.broadcast(cores) if cores.count() <= BROADCAST_CLUSTERS else cores, ["space", "centre"]).select(
        "vec_id", (F.col("held") - 1).alias("links"), F.col("first").alias("root"))
    every = stored(found.union(inner), "links")
    return every.groupBy("vec_id").agg(F.sum("links").alias("links")), every.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.95) -> DataFrame:
    """Group vectors of the same label whose cosine is at least ``similarity``.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``; other
    columns are ignored. Returns one row per vector: ``vec_id``, ``n_links``
    (vectors it is linked with), ``component_id`` (smallest id that links lead
    to, its own included) and ``kept`` (true for that smallest id). Vectors that
    are null, empty or zero, that hold a null or a value that isn't finite, or
    that have no label, have no links; so have vectors of different lengths.
    Equal vectors are linked. An empty table gives no rows.

    While fewer than ``recall`` of the links of the audited vectors are found,
    the search is repeated with each vector in more clusters.
    """
    units = stored(clean_vectors(vectors), "unit_vectors")
    for homes in (2, 4, 8):
        links, pairs = linked_vectors(units, similarity, homes)
        links = stored(links, "link_counts")
        if measured_recall(units, links, similarity) >= recall:
            break
    groups = connected_components(pairs).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
