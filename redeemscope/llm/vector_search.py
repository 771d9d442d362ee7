"""Exact top-k search by inner product with a ball tree in every shard.

Vectors are dealt over shards of bounded size and queries over blocks of bounded
size; each pair of shard and block is one task's work. Inside a shard a ball
tree is searched by branch and bound: nodes are visited in order of the highest
inner product any of their vectors could have, and the search stops when that
is below the current k-th best score. Every query first searches its own shard;
the k-th score found there goes along to all other shards, so that they start
pruning at once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemscope.session import ensure_checkpoint_dir
from redeemscope.sources.tables import read_table

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
LEAF_VECTORS = 128
TOP = 10
QUERY_STEP = 100
RESULT = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    """A node: its rows, their smallest id, and the ball around their vectors."""

    rows: np.ndarray
    first_id: int
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...] = ()


def build(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> Ball:
    """Split at the median along the line between two far points, down to leaves.
    Equal vectors can't be split and stay one leaf."""
    own = vectors[rows].astype(np.float64)
    centre = own.mean(axis=0)
    distances = np.sqrt(((own - centre) ** 2).sum(axis=1))
    ball = Ball(rows, int(ids[rows].min()), centre, float(distances.max()))
    if len(rows) > LEAF_VECTORS and ball.radius > 0:
        far = own[distances.argmax()]
        opposite = own[((own - far) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (opposite - far), kind="stable")
        half = len(rows) // 2
        ball.children = (build(vectors, ids, rows[order[:half]]), build(vectors, ids, rows[order[half:]]))
    return ball


def search(root: Ball, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, k: int, floor: int | None) -> list[tuple[int, int]]:
    """The k best (score, -id) of the tree, except ``own_id`` and scores under ``floor``.
    Ties go to the smaller id, also when a node is skipped."""
    wide = query.astype(np.float64)
    length = float(np.sqrt(wide @ wide))

    def bound(ball: Ball) -> float:
        highest = wide @ ball.centre + length * ball.radius
        return highest + 1e-9 * (abs(highest) + length * ball.radius) + 1e-6

    best: list[tuple[int, int]] = []
    waiting = [(-bound(root), root.first_id, 0, root)]
    pushed = 0
    while waiting:
        negative, first_id, _, ball = heapq.heappop(waiting)
        highest = int(np.floor(-negative))
        if floor is not None and highest < floor:
            break
        if len(best) == k and (highest, -first_id) < best[0]:
            if highest < best[0][0]:
                break
            continue
        if ball.children:
            for child in ball.children:
                pushed += 1
                heapq.heappush(waiting, (-bound(child), child.first_id, pushed, child))
            continue
        scores = vectors[ball.rows] @ query
        least = best[0][0] if len(best) == k else floor
        keep = ids[ball.rows] != own_id
        if least is not None:
            keep &= scores >= least
        kept_scores, kept_ids = scores[keep], ids[ball.rows][keep]
        top = np.lexsort((kept_ids, -kept_scores))[:k]
        best = heapq.nlargest(k, best + [(int(kept_scores[i]), -int(kept_ids[i])) for i in top])[::-1]
    return best


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(vectors) and len(queries):
        matrix, ids = np.stack(vectors["vector"].to_list()), vectors["vec_id"].to_numpy()
        root = build(matrix, ids, np.arange(len(ids)))
        for own_id, query, floor in zip(queries["vec_id"], queries["vector"], queries["floor"], strict=True):
            least = None if pd.isna(floor) else int(floor)
            rows += [(own_id, -other, score) for score, other in search(root, matrix, ids, np.asarray(query), own_id, k, least)]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component, null for a vector that is null,
    empty or has a null or non-finite component."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(scaled, lambda x: F.floor(x).cast("long")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the ``k`` highest inner products over all other vectors,
    ties to the smaller id: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers). Rows without one
    of them take no part; rows that share an id are one vector, the smallest.
    Vectors meet only those of their own length. An empty side gives an empty
    result.
    """

    def unique(df: DataFrame) -> DataFrame:
        usable = df.select("vec_id", "vector").dropna()
        single = usable.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
        return single.toDF(*single.columns)  # columns of its own, as both sides may be one table

    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    dealt = unique(vectors).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = (
        unique(queries)
        .withColumn("home", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
        .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)))
    )
    spread = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    place = ["length", "shard", "block"]

    def run(sent: DataFrame) -> DataFrame:
        return spread.groupBy(*place).cogroup(sent.groupBy(*place)).applyInPandas(
            lambda left, right: _search_shard(left, right, k), RESULT
        )

    ensure_checkpoint_dir(vectors.sparkSession)
    first = run(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long"))).checkpoint()
    floors = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"), lambda shard: shard != F.col("home"))
    second = run(
        asked.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("shard", F.explode(others))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(second).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
