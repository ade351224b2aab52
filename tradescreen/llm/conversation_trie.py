"""The prefix trie of conversations: which opening turns are shared, by how many, and what sharing them saves.

A node stands for one sequence of opening turns. Its key is a digest chained
over the turns, so equal openings meet in a plain aggregation, and texts are
never shuffled. Totals over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import stored
from tradescreen.llm.tree_totals import subtree_totals

ROOT = bytes(16)
ID_SPAN = 4096
"""Ids of conversations that end in the same node are joined in spans of this width, so that no row holds very many."""
WORD = r"[^\x20\x09-\x0D]+"
STEP = "conv_id long, depth long, node binary, parent binary, words long, last boolean"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each turn the key of the node it leads to. Turns come sorted, a conversation's turns one after another."""
    held, conv, depth, node = None, None, 0, ROOT  # the last step waits until it's known whether another one follows
    for batch in batches:
        rows = []
        for conv_id, digest, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "words"))):
            if conv_id != conv:
                if held:
                    rows.append((*held, True))
                conv, depth, node = conv_id, 0, ROOT
                held = (conv_id, 0, ROOT, None, 0)
            if digest is not None:
                rows.append((*held, False))
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + digest, digest_size=16).digest()
                held = (conv_id, depth, node, parent, words)
        yield _steps(rows)
    if held:
        yield _steps([(*held, True)])


def _steps(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                      ["conv_id", "depth", "node", "parent", "words", "last"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from pieces that come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _named(done)
    if digest:
        yield _named([(current, digest.hexdigest())])


def _named(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.binary(), pa.string()))],
                                      ["node", "ends_sha256"])


def conversation_steps(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, from the root down (see ``STEP``)."""
    # sha2 over the role's length, the role and the text: no two different turns are written alike
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    digest = F.when(F.col("is_turn"), F.unhex(F.substring(F.sha2(turn.cast("binary"), 256), 1, 32)))
    # dealt out by a hash of the id: Spark leaves out a repartition by the id itself when the rows come from a union whose
    # parts are already dealt out by it, although it may merge the partitions of each part differently
    return (turns.select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"),
                         F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
            .repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
            .mapInArrow(_chain, STEP))


def ending_ids(steps: DataFrame) -> DataFrame:
    """Per node, a digest of the ids of the conversations that end there, in ascending order and joined by commas."""
    span = F.floor(F.col("conv_id") / ID_SPAN)
    pieces = (steps.where("last").groupBy("node", span.alias("span"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))
    return (pieces.repartition("node").sortWithinPartitions("node", "span").select("node", "ids")
            .mapInArrow(_digest_ids, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` needs ``conv_id`` (not null), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns are taken in the order of ``turn``, null
    first; turns with the same number come in a fixed but arbitrary order, and a
    repeated row is a turn of its own. Null roles and texts count as empty.
    ``conversations`` may name the ``conv_id`` of all conversations, so that those
    without turns are counted at the root. No conversations give no rows.

    Returns per node ``conv_id`` (smallest member: a conversation that begins
    with the node's turns), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree), ``saved_tokens`` (words that need no second reading
    when every shared turn of the subtree is kept) and ``ends_sha256`` (digest of
    the ids of the members that end there).
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("is_turn"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    steps = stored(conversation_steps(rows), "conversation_steps")
    nodes = stored(steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
                                             F.count("*").alias("n_convs"), F.min("words").alias("words")), "trie_nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
                   .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "trie")
    totals = subtree_totals(known, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (known.drop("n_leaves", "saved_tokens").join(totals, "node").join(ending_ids(steps), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
