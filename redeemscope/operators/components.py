"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.session import ensure_checkpoint_dir, job_dir


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge.

    Star contraction: each node ties its larger neighbours, then its smaller
    ones, to the smallest node it knows, until only stars are left. That takes
    a number of rounds that grows with the logarithm of the longest chain.

    A node may have very many neighbours. Adaptive execution splits such a key
    only where a join reads its shuffled input directly, not through an aggregate
    on the same key. So each round's minima are written before they are joined.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    folder, number = job_dir(spark, "components"), 0
    a, b = F.col(left), F.col(right)
    current = (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    )
    before = None
    while before != (now := _fingerprint(current)):
        before, number = now, number + 1
        both = current.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        larger = tie(both.where(F.col("v") > F.col("u")), stored(least_neighbours(both), f"{folder}/{number}-least"))
        downward = stored(
            larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), f"{folder}/{number}-larger"
        )
        roots = stored(least_neighbours(downward), f"{folder}/{number}-roots")
        current = tie(downward, roots).unionByName(roots.withColumnRenamed("least", "v")).where("u != v").distinct().checkpoint()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def least_neighbours(neighbours: DataFrame) -> DataFrame:
    """The smallest node that each ``u`` knows."""
    return neighbours.groupBy("u").agg(F.min("v").alias("least"))


def tie(moved: DataFrame, least: DataFrame) -> DataFrame:
    """Tie each ``v`` of ``moved`` to the smallest node that its ``u`` knows."""
    tied = moved.join(least, "u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
    return tied.where("u != v")


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
    return row[0], row[1]
