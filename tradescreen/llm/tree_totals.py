"""Subtree totals of large forests by parallel tree contraction.

Each round first compresses: every chain of nodes with a single child is cut
out, and its lower end takes its place. The ends of chains are found by pointer
doubling, so a chain of a thousand nodes takes ten joins. Then all leaves are
raked off and added to their parents. Only nodes that had several children
remain, at most half as many. When none are left, the rounds are gone through
backwards: the total of a cut-out node is what its chain held plus the total of
the chain's lower end, which a later round has settled.

No key of any join is frequent on the side that is looked up, and sums over
children are combined before they are shuffled, so a node may have any number
of children.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import stored


def _plus(names: list[str], *prefixes: str) -> list[Column]:
    """For each name, the sum of its columns with the given prefixes; missing ones count as 0."""
    return [reduce(Column.__add__, [F.coalesce(F.col(prefix + name), F.lit(0)) for prefix in prefixes]).alias(prefixes[0] + name)
            for name in names]


def _chain_ends(unary: DataFrame, names: list[str]) -> DataFrame:
    """``node``, ``next`` and sums: the first node below each chain, and what the chain holds from the node on.

    ``unary`` has ``node``, ``next`` (the only child) and the node's own sums.
    """
    open_, done = unary, None
    while True:
        step = unary.select(F.col("node").alias("next"), F.col("next").alias("after"), *[F.col(n).alias(f"after_{n}") for n in names])
        moved = stored(open_.join(step, "next", "left").select(
            "node", F.coalesce("after", "next").alias("next"), *_plus(names, "", "after_"), F.col("after").isNotNull().alias("open")), "chains")
        ended = moved.where("not open").drop("open")
        done = ended if done is None else done.unionByName(ended)
        open_ = moved.where("open").drop("open")
        if open_.isEmpty():
            return done
        unary = done.unionByName(open_)


def subtree_totals(nodes: DataFrame, names: list[str]) -> DataFrame:
    """Add up columns over the subtree of every node.

    ``nodes`` has ``node`` (unique), ``parent`` (null for roots; otherwise the
    ``node`` of another row) and the whole-number columns ``names``; nulls count
    as 0 and other columns are ignored. Returns ``node`` and the totals under the
    same names, the node's own values included. An empty forest gives no rows.
    """
    # "up_" sums belong to nodes that were cut out between a node and its present parent
    left = nodes.select("node", "parent", *_plus(names, ""), *[F.lit(0).cast("long").alias(f"up_{n}") for n in names])
    rounds = []
    while True:
        children = left.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min("node").alias("next"), *[F.sum(f"up_{n}").alias(f"next_{n}") for n in names])
        known = stored(left.join(children, "node", "left"), "nodes")
        if known.isEmpty():
            break
        unary = known.where("children = 1")
        if unary.isEmpty():
            chains, rest = None, known.where("children is null or children > 1")
        else:
            chains = stored(_chain_ends(unary.select("node", "next", *_plus(names, "", "next_")), names), "chain_ends")
            tops = unary.join(unary.select(F.col("next").alias("node")), "node", "left_anti").select(
                "node", F.col("parent").alias("top_parent"), *[F.col(f"up_{n}").alias(f"top_{n}") for n in names])
            lifted = tops.join(chains, "node").select(
                F.col("next").alias("node"), "top_parent", F.lit(True).alias("lifted"), *_plus(names, "top_", ""))
            rest = known.where("children is null or children > 1").join(lifted.select(
                "node", "top_parent", "lifted", *[f"top_{n}" for n in names]), "node", "left").select(
                "node", F.when(F.col("lifted"), F.col("top_parent")).otherwise(F.col("parent")).alias("parent"), "children", *names,
                # what the chain holds already includes what was between the node and its former parent
                *[F.when(F.col("lifted"), F.col(f"top_{n}")).otherwise(F.col(f"up_{n}")).alias(f"up_{n}") for n in names])
        rest = stored(rest.select("node", "parent", "children", *names, *[f"up_{n}" for n in names]), "contracted")
        leaves = rest.where("children is null")
        rounds.append((leaves.select("node", *names), chains))
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.col(n) + F.col(f"up_{n}")).alias(f"leaf_{n}") for n in names])
        left = rest.where("children > 1").join(raked, "node", "left").select(
            "node", "parent", *_plus(names, "", "leaf_"), *[f"up_{n}" for n in names])
    totals = nodes.select("node", *_plus(names, "")).limit(0)
    for leaves, chains in reversed(rounds):
        totals = totals.union(leaves)
        if chains is not None:
            below = totals.select(F.col("node").alias("next"), *[F.col(n).alias(f"below_{n}") for n in names])
            totals = stored(totals.union(chains.join(below, "next").select("node", *_plus(names, "", "below_"))), "totals")
    return totals
