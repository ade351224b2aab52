"""Near-duplicate documents by a chosen-path similarity join.

Every document is the set of its distinct word shingles, described by minwise
tokens: for each of ``TOKENS`` hash functions, the smallest hash over the set.
Two sets agree on one such token with a probability equal to their Jaccard
similarity.

A tree starts with all distinct sets in one node. Each node selects a few token
positions, about 1/similarity of them, and sends a document to one child per
selected position, named by the document's token there. Similar documents keep
sharing children while others part quickly. Nodes stop branching when they are
small; then all their documents are compared. Independent trees repeat this
until the target recall is met.

Comparisons inside a node use one-byte copies of the tokens and keep any pair
that could be similar. What remains are small clusters of suspects, whose full
shingle sets are then compared exactly.

Large groups of near copies would stay together in every tree. They are joined
up first, around one document each, and the trees then look only for pairs that
are not yet in the same group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.components import connected_components
from tradescreen.llm.text import M1, join_ids, mix, shingle_hashes, stored, tidy, word_hashes

TOKENS = 64
NODE_SIZE = 1024
"""Largest node whose documents are compared with each other at once."""
MAX_DEPTH = 4
"""Levels after which a node that is still large is compared block by block."""
HUB_TOKENS = 3
"""Token positions by which large groups are recognised before the trees."""
BROADCAST_HUBS = 100_000
"""Most hubs (30 MB) that are sent to all executors; more are joined by a shuffle."""
SIGNATURE = "doc_id long, n_shingles long, class_hi long, class_lo long, tokens array<int>, bytes binary"


def trees_for(recall: float, similarity: float, depth: int = 3) -> int:
    """Trees needed so that a pair at the threshold meets in a leaf with probability ``recall``."""
    second = 1 / similarity - 1
    meet = 1.0
    for _ in range(depth):
        part = 1 - similarity * meet
        meet = 1 - (1 - second) * part - second * part * part
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, set identity and minwise tokens of every document (see ``SIGNATURE``)."""
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * M1) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            n = batch.num_rows
            size, ident, tokens = np.zeros(n, np.int64), np.zeros((2, n), np.uint64), np.zeros((n, TOKENS), np.uint32)
            for i in range(n):
                held = shingle_hashes(words[bounds[i]:bounds[i + 1]], shingle_words)
                if not len(held):
                    continue
                size[i] = len(held)
                ident[0, i], ident[1, i] = held.sum(), mix(held ^ M1).sum()
                low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
                for start in range(0, len(held), 4096):
                    np.minimum(low, (held[start:start + 4096] * factors[:, None]).min(axis=1), out=low)
                tokens[i] = mix(low) >> np.uint64(32)
            flat = pa.array(tokens.view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(size), *(pa.array(x.view(np.int64)) for x in ident),
                pa.ListArray.from_arrays(np.arange(0, n * TOKENS + 1, TOKENS, dtype=np.int32), flat),
                pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary()),
            ], ["doc_id", "n_shingles", "class_hi", "class_lo", "tokens", "bytes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(sign), SIGNATURE)


def _least_alike(similarity: float) -> int:
    """Equal tokens of two sets that may be similar: five standard deviations below the mean at the threshold."""
    return math.floor(TOKENS * similarity - 5 * math.sqrt(TOKENS * similarity * (1 - similarity)))


def hub_clusters(sets: DataFrame, similarity: float) -> DataFrame:
    """Clusters ``cluster``, ``doc_id``, ``label`` that cover large groups with a number of rows in proportion to their size.

    Documents that share a token with more than ``NODE_SIZE`` others are dealt
    into clusters of bounded size. The token's smallest document, the hub, is in
    each of them and ties them together. Documents unlike the hub are left out.
    Nothing is known of any group yet, so the labels are the documents' ids.
    """
    keys = F.explode(F.array(*[F.xxhash64(F.lit(k), F.get("tokens", F.lit(k))) for k in range(HUB_TOKENS)]))
    keyed = sets.select("doc_id", "tokens", keys.alias("key"))
    large = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where(F.col("size") > NODE_SIZE)
    hubs = stored(large.join(sets.select(F.col("doc_id").alias("hub"), F.col("tokens").alias("hub_tokens")), "hub")
                  .withColumn("blocks", F.ceil(F.col("size") / (NODE_SIZE // 2)).cast("int")), "hubs")
    equal = F.size(F.filter(F.zip_with("tokens", "hub_tokens", lambda a, b: a == b), lambda same: same))
    members = (keyed.join(F.broadcast(hubs) if hubs.count() <= BROADCAST_HUBS else hubs, "key")
               .where((equal >= _least_alike(similarity)) & (F.col("doc_id") != F.col("hub")))
               .select("key", F.pmod(F.xxhash64("key", "doc_id"), F.col("blocks")).cast("int").alias("block"), "doc_id"))
    centres = hubs.select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("hub").alias("doc_id"))
    return stored(members.union(centres).select(
        F.xxhash64("key", "block").alias("cluster"), "doc_id", F.col("doc_id").alias("label")), "hub_clusters")


def _children(nodes: DataFrame, similarity: float) -> DataFrame:
    """One row per document and chosen child: every node picks one token position, and at times a second."""
    def child(salt: int):
        position = F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(TOKENS)).cast("int")
        return F.xxhash64("node", position, F.get("tokens", position))

    more = F.pmod(F.xxhash64("node", F.lit(0)), F.lit(1000)) < int(1000 * (1 / similarity - 1))
    chosen = F.when(more, F.array_distinct(F.array(child(1), child(2)))).otherwise(F.array(child(1)))
    return nodes.select("doc_id", "n_shingles", "bytes", "label", "tokens", F.explode(chosen).alias("node"))


def suspect_clusters(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Clusters of documents that may be similar: rows ``cluster``, ``doc_id``, ``label``.

    ``sets`` has one row per distinct set, as :func:`signatures` returns them,
    and its ``label``. Documents with the same label are known to be in the same
    group and are not compared.
    """
    trees = F.explode(F.sequence(F.lit(1), F.lit(trees_for(recall, similarity))))
    nodes = sets.withColumn("tree", trees).withColumn("node", F.xxhash64("tree")).drop("tree")
    leaves = None
    for _ in range(MAX_DEPTH):
        nodes = _children(nodes, similarity)
        large = stored(nodes.groupBy("node").count().where(F.col("count") > NODE_SIZE), "large_nodes")
        small = nodes.join(large, "node", "left_anti").drop("tokens")
        leaves = small if leaves is None else leaves.unionByName(small)
        if large.isEmpty():
            break
        nodes = stored(nodes.join(large, "node"), "nodes")
    else:
        leaves = leaves.unionByName(_block_pairs(nodes))
    # by a hash of the node: Spark may leave out a repartition by a union's own key, and then mixes up its partitions
    found = (leaves.select("node", "doc_id", "n_shingles", "bytes", "label").repartition(F.xxhash64("node")).sortWithinPartitions("node")
             .mapInArrow(tidy(_compare_nodes(similarity)), "cluster long, doc_id long, label long"))
    return stored(found.distinct(), "suspects")


def _block_pairs(nodes: DataFrame) -> DataFrame:
    """Split nodes that stay large into blocks, and make nodes of two blocks each.

    Every two documents of the old node that differ in their label meet in some
    new node of bounded size. Documents of the node's most frequent label have
    blocks of their own, which are paired with the other blocks alone: a large
    group that is known already is not compared with itself.
    """
    labels = nodes.groupBy("node", "label").agg(F.count("*").alias("held"))
    main = (labels.groupBy("node").agg(F.max_by("label", "held").alias("main"), F.max("held").alias("held"),
                                       F.sum("held").alias("size"))
            .where(F.col("size") > F.col("held"))
            .select("node", "main", F.ceil(F.col("held") / (NODE_SIZE // 2)).cast("int").alias("main_blocks"),
                    F.ceil((F.col("size") - F.col("held")) / (NODE_SIZE // 2)).cast("int").alias("blocks")))
    is_main, place = F.col("label") == F.col("main"), F.xxhash64("doc_id")
    own = F.when(is_main, F.pmod(place, "main_blocks")).otherwise(F.col("main_blocks") + F.pmod(place, "blocks")).cast("int")
    first = F.when(is_main, F.col("main_blocks")).otherwise(0)
    other = F.explode(F.sequence(first, F.col("main_blocks") + F.col("blocks") - 1))
    return (nodes.join(main, "node").withColumn("own", own).withColumn("other", other)
            .select("doc_id", "n_shingles", "bytes", "label",
                    F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node")))


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of at least ``rows`` rows that cut no run of equal first columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if sum(b.num_rows for b in held) >= rows:
            last = held[-1].column(0)[-1].as_py()
            cut = int(np.searchsorted(keys != last, True)) if keys[0] == last else 0
            if cut < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _compare_nodes(similarity: float):
    """Compare all documents of each node by their token bytes; give the clusters of possible matches."""
    least = _least_alike(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 8 * NODE_SIZE):
            node, doc, size = (table.column(k).to_numpy() for k in range(3))
            tokens = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8).reshape(-1, TOKENS)
            known = table.column(4).to_numpy()
            label = np.arange(len(node))
            found = []
            near = np.arange(len(node))
            step = 1
            while len(near):
                near = near[near + step < len(node)]
                near = near[node[near] == node[near + step]]
                new = near[known[near] != known[near + step]]
                a, b = size[new], size[new + step]
                fits = new[np.minimum(a, b) >= similarity * np.maximum(a, b)]
                alike = fits[(tokens[fits] == tokens[fits + step]).sum(axis=1) >= least]
                found.append(np.stack([alike, alike + step]))
                step += 1
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
            while len(a):
                low = np.minimum(label[a], label[b])
                if (label[a] == low).all() and (label[b] == low).all():
                    break
                np.minimum.at(label, a, low)
                np.minimum.at(label, b, low)
                label = label[label]
            rows = np.unique(np.concatenate([a, b]))
            name = np.zeros(len(node), np.uint64)
            np.add.at(name, label[rows], mix(doc[rows].astype(np.uint64) * M1))
            yield pa.RecordBatch.from_arrays([pa.array(name[label[rows]].view(np.int64)), pa.array(doc[rows]),
                                              pa.array(known[rows])], ["cluster", "doc_id", "label"])

    return compare


def confirmed_links(docs: DataFrame, clusters: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join up the labels of documents whose full sets are similar enough.

    Of each group inside a cluster, every label is linked to the smallest one
    alone, and once. Documents known to be in the same group give no links.
    """
    texts = join_ids(docs.select(F.col("doc_id").cast("long"), "text"), clusters, "left_semi")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            held = [shingle_hashes(words[i:j], shingle_words).tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())], ["doc_id", "shingles"])

    percent = round(100 * similarity)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 1):
            cluster, label = table.column(0).to_numpy(), table.column(1).to_numpy()
            held = [np.frombuffer(x, np.uint64) for x in table.column(2).to_pylist()]
            edges = np.flatnonzero(np.diff(cluster)) + 1
            pairs = [group_links(label[i:j], held[i:j], percent) for i, j in zip([0, *edges], [*edges, len(label)])]
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (clusters.join(texts.mapInArrow(tidy(full_sets), "doc_id long, shingles binary"), "doc_id")
            .select("cluster", "label", "shingles").repartition("cluster").sortWithinPartitions("cluster")
            .mapInArrow(tidy(link), "a long, b long"))


def group_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Two rows: the ids of each group of similar sets, and the group's smallest id for each.

    Groups are found by a search over exact similarities. Each set reached is
    compared with all sets not yet reached, so groups that hang together need
    few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    group, left, queue = np.arange(len(sets)), np.ones(len(sets), bool), []
    open_where, open_owner = where, owner
    member = np.zeros(len(values), bool)
    while left.any():
        if not queue:
            queue.append(int(np.argmax(left)))
            left[queue[0]] = False
        at = queue.pop()
        own = where[starts[at]:starts[at] + sizes[at]]
        if len(open_owner) > 2 * sizes[left].sum():
            keep = left[open_owner]
            open_where, open_owner = open_where[keep], open_owner[keep]
        member[own] = True
        both = np.bincount(open_owner[member[open_where]], minlength=len(sets))
        member[own] = False
        reached = np.flatnonzero(left & (100 * both >= percent * (sizes + sizes[at] - both)))
        left[reached] = False
        group[reached] = group[at]
        queue += reached.tolist()
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    other = ids != smallest[group]
    return np.stack([ids[other], smallest[group][other]])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                          recall: float = 0.9999) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable through links) and ``kept`` (true
    for that smallest id). A text with fewer than ``shingle_words`` words is one
    shingle. Null, empty and blank texts have no shingles and no links. Equal
    sets form one class that takes part in the join once.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    identity = ["class_hi", "class_lo", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*identity).agg(
        F.min("doc_id").alias("first"), F.min_by(F.struct("tokens", "bytes"), "doc_id").alias("sign"))
    sets = stored(classes.select(F.col("first").alias("doc_id"), *identity, "sign.*"), "classes")
    large = connected_components(confirmed_links(docs, hub_clusters(sets, similarity), shingle_words, similarity))
    labelled = sets.join(large.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component_id", "doc_id")).drop("component_id")
    clusters = suspect_clusters(stored(labelled, "labelled"), similarity, recall)
    links = confirmed_links(docs, clusters, shingle_words, similarity).union(large.toDF("a", "b"))
    groups = connected_components(links)
    named = (sets.select(*identity, F.col("doc_id").alias("first"))
             .join(groups.withColumnRenamed("id", "first"), "first", "left")
             .select(*identity, F.coalesce("component_id", "first").alias("component_id")))
    return (signed.select("doc_id", *identity).join(named, identity, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents, with all their columns, less all but the smallest id of each group."""
    groups = near_duplicate_groups(docs, shingle_words, similarity)
    return join_ids(docs, groups.where("not kept"), "left_anti")
