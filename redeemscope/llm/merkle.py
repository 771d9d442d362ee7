"""Merkle manifest of a table: one root digest vouches for every row.

The rows of each group are leaves in key order, and every ``FANOUT`` neighbours
become the digest of their digests, level by level, up to the group's subroot.
The subroots, in group order, make up the top of the tree in the same way. A row's
proof holds the digests that it met on its way up, so anyone with the row, its
proof and the root can tell whether the row was changed.

Leaves are numbered by a range sort and cut into blocks of equal size, so a group
that holds much of the table is spread over many tasks. Each block hashes its own
subtree. Above the blocks a butterfly exchange takes over: in each round, aligned
runs of ``FANOUT`` neighbouring subtrees swap their roots and all of them hash the
common parent. After the last round every block knows its whole way to the root,
and nothing has to travel down the tree again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemscope.functions import row_digest as row_digest
from redeemscope.session import job_dir

FANOUT = 3
#: Levels of the tree inside one block, which then has up to 729 leaves.
BLOCK_LEVELS = 6
#: Low bits of ``monotonically_increasing_id`` that count a partition's rows.
ROW_BITS = 33
PROOF = "array<struct<left: string, right: string>>"


def join_digests(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def tree_levels(leaves: int, fanout: int = FANOUT) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // fanout), levels + 1
    return levels


def hash_levels(leaves: Sequence[str], levels: int) -> list[list[str]]:
    """The leaves and so many levels above them."""
    found = [list(leaves)]
    for _ in range(levels):
        below = found[-1]
        found.append([join_digests(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def number_rows(rows: DataFrame, groups: list[str], order: list[str], folder: str) -> DataFrame:
    """Add ``position``, from 0 in each group, and the group's number of rows, ``total``.

    Rows are sorted by ranges, so that a large group takes many partitions. Only
    the row counts of the partitions meet in one place.
    """
    spark = rows.sparkSession
    keys = [*groups, *order]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("row", ROW_BITS))
    runs = placed.groupBy("part", *groups).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs.select(
        F.col("part").alias("run_part"), *(F.col(name).alias(f"run_{name}") for name in groups),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(group).alias("total"),
    ).write.parquet(f"{folder}/runs")
    same = F.col("part") == F.col("run_part")
    for name in groups:
        same = same & F.col(name).eqNullSafe(F.col(f"run_{name}"))
    return placed.join(spark.read.parquet(f"{folder}/runs"), same).select(
        *rows.columns, (F.col("row") + F.col("shift")).alias("position"), "total"
    )


def exchange_roots(blocks: DataFrame, groups: list[str]) -> DataFrame:
    """Climb from the blocks' digests to the digest of each group.

    ``blocks`` has ``block`` (from 0 in each group), ``blocks`` (their number) and
    ``digest``. The result has the group's digest in ``digest`` and, in ``proof``,
    the digests to the left and right of the block's own on every level. The number
    of rounds is the logarithm of the largest group's number of blocks.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    current = blocks.select(*groups, "block", "blocks", "digest", F.array().cast(PROOF).alias("proof"))
    span = 1
    while span < most:
        current = _swap(current, groups, span)
        span *= FANOUT
    return current


def _swap(current: DataFrame, groups: list[str], span: int) -> DataFrame:
    """One round: subtrees of ``span`` blocks send their digest to their siblings.

    All blocks of a subtree know its digest. Each sends it to the blocks with the
    same place in the sibling subtrees; a last, shorter subtree deals the rest out
    among its blocks.
    """
    subtree = f"block div {span}"
    size = f"least({span}L, blocks - ({subtree}) * {span})"
    start, stop = f"s * {span} + block % {span}", f"least((s + 1) * {span}, blocks) - 1"
    receivers = F.expr(f"""
        flatten(transform(sequence(({subtree}) div {FANOUT} * {FANOUT}, ({subtree}) div {FANOUT} * {FANOUT} + {FANOUT - 1}), s ->
            if(s = {subtree}, array(block), if({start} <= {stop}, sequence({start}, greatest({start}, {stop}), {size}), array()))))
    """)
    sent = current.select(
        *groups, "blocks", "digest", "proof", F.col("block").alias("sender"),
        F.expr(f"({subtree}) % {FANOUT}").alias("place"), F.explode(receivers).alias("block"),
    )
    own = F.col("sender") == F.col("block")
    met = sent.groupBy(*groups, "block").agg(
        F.max("blocks").alias("blocks"),
        F.max(F.when(own, F.col("place"))).alias("own_place"),
        F.first(F.when(own, F.col("proof")), ignorenulls=True).alias("proof"),
        F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"),
    )
    left = F.array_join(F.filter("nodes", lambda node: node["place"] < F.col("own_place"))["digest"], "")
    right = F.array_join(F.filter("nodes", lambda node: node["place"] > F.col("own_place"))["digest"], "")
    climbs = F.col("blocks") > span
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return met.select(
        *groups, "block", "blocks",
        F.when(climbs, F.sha2(F.array_join("nodes.digest", ""), 256)).otherwise(F.col("nodes")[0]["digest"]).alias("digest"),
        F.when(climbs, F.concat("proof", step)).otherwise(F.col("proof")).alias("proof"),
    )


def _block_root(leaves: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """Digest of one block of leaves."""
    leaves = leaves.sort_values("position")
    total = int(leaves["total"].iloc[0])
    root = hash_levels(leaves["leaf"].tolist(), min(block_levels, tree_levels(total)))[-1][0]
    return leaves[["branch", "block"]].head(1).assign(blocks=-(-total // FANOUT**block_levels), digest=root)


def _prove_block(leaves: pd.DataFrame, above: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """Proof of each leaf of one block, and the root that its claimed digest leads to."""
    leaves = leaves.sort_values("position", ignore_index=True)
    levels = min(block_levels, tree_levels(int(leaves["total"].iloc[0])))
    steps = []
    for nodes in hash_levels(leaves["leaf"].tolist(), levels)[:-1]:
        runs = [(i - i % FANOUT, i) for i in range(len(nodes))]
        steps.append([("".join(nodes[first:i]), "".join(nodes[i + 1 : first + FANOUT])) for first, i in runs])
    upper = [(step["left"], step["right"]) for step in above["proof"].iloc[0]]
    upper_text = "".join(left + right for left, right in upper)
    proofs, folded = [], []
    for i, claimed in enumerate(leaves["claimed"]):
        lower = [nodes[i // FANOUT**level] for level, nodes in enumerate(steps)]
        proofs.append(join_digests(["".join(left + right for left, right in lower), upper_text]))
        for left, right in (*lower, *upper):
            claimed = join_digests((left, claimed, right))
        folded.append(claimed)
    return pd.DataFrame({
        "key": leaves["key"], "leaf": leaves["leaf"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0],
        "proof_sha256": proofs, "folded_root": folded,
    })


def prove_rows(
    df: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Return ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``
    and ``verified`` for every row.

    ``leaf`` is the digest of the row as it was, for which the tree is built;
    ``claimed`` that of the row as it is now. ``folded_root`` is the root that the
    claimed digest leads to by the row's proof, and ``verified`` tells whether it is
    the true one. ``proof_sha256`` is the digest of all digests of the proof.

    Rows without a group or key are a group or come first. Rows with the same key go
    by their digests, so repeated rows get one leaf each and the root does not depend
    on the order of the input. An empty table gives an empty result; other columns
    are left out.
    """
    spark = df.sparkSession
    folder = job_dir(spark, "merkle")
    df.select(
        F.col(group).alias("branch"), F.col(key).alias("key"), leaf.alias("leaf"),
        (leaf if claimed is None else claimed).alias("claimed"),
    ).write.parquet(f"{folder}/digests")
    numbered = number_rows(
        spark.read.parquet(f"{folder}/digests"), ["branch"], ["key", "leaf", "claimed"], f"{folder}/leaves"
    ).withColumn("block", F.expr(f"position div {FANOUT**block_levels}"))
    branch, kind = (df.schema[name].dataType.simpleString() for name in (group, key))

    numbered.groupBy("branch", "block").applyInPandas(
        lambda leaves: _block_root(leaves, block_levels), f"branch {branch}, block long, blocks long, digest string"
    ).write.parquet(f"{folder}/blocks")
    exchange_roots(spark.read.parquet(f"{folder}/blocks"), ["branch"]).write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")

    tops = number_rows(
        subroots.where("block = 0").select("branch", "digest"), [], ["branch"], f"{folder}/branches"
    ).select("branch", F.col("position").alias("block"), F.col("total").alias("blocks"), "digest")
    tops.write.parquet(f"{folder}/tops")
    tops = spark.read.parquet(f"{folder}/tops")
    roots = exchange_roots(tops.drop("branch"), []).select("block", F.col("digest").alias("root"), F.col("proof").alias("top_proof"))
    ways = tops.join(roots, "block").select(F.col("branch").alias("top_branch"), "root", "top_proof")
    above = subroots.join(ways, F.col("branch").eqNullSafe(F.col("top_branch"))).select(
        "branch", "block", F.col("digest").alias("subroot"), "root", F.concat("proof", "top_proof").alias("proof")
    )
    proved = numbered.groupBy("branch", "block").cogroup(above.groupBy("branch", "block")).applyInPandas(
        lambda leaves, way: _prove_block(leaves, way, block_levels),
        f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("key", key)
