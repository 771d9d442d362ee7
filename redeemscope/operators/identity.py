"""Linking hotels beyond exact keys: nearby same-chain properties and
transitive identity clusters."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemscope.functions.numeric import EARTH_RADIUS_M, haversine_m
from redeemscope.operators.components import connected_components
from redeemscope.schemas import HOTEL_KEY


# ---------------------------------------------------------------------------
# Nearby properties
# ---------------------------------------------------------------------------
def unit_cell(lon: Column, lat: Column, cell_m: float) -> list[Column]:
    """Cell of a point on a 3-D grid of ``cell_m`` metres laid over the sphere.

    Two points within ``cell_m`` metres along the surface are within that
    chord distance too, so their cells differ by at most one on each axis.
    """
    phi, lmb = F.radians(lat), F.radians(lon)
    x = F.lit(EARTH_RADIUS_M) * F.cos(phi) * F.cos(lmb)
    y = F.lit(EARTH_RADIUS_M) * F.cos(phi) * F.sin(lmb)
    z = F.lit(EARTH_RADIUS_M) * F.sin(phi)
    return [F.floor(v / F.lit(cell_m)).alias(n) for v, n in zip((x, y, z), ("_cx", "_cy", "_cz"))]


def neighbour_cells(cells: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each of the 26 around it."""
    offsets = [F.struct(*(F.lit(d).alias(n) for d, n in zip(o, "xyz", strict=True))) for o in itertools.product((-1, 0, 1), repeat=3)]
    moved = {f"_c{n}": F.col(f"_c{n}") + F.col(f"_off.{n}") for n in "xyz"}
    return cells.withColumn("_off", F.explode(F.array(*offsets))).withColumns(moved).drop("_off")


def nearby_pairs(left: DataFrame, right: DataFrame, max_m: float, on: list[str]) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows, equal on ``on``, whose points
    (``lon``/``lat`` columns, prefixed ``l_``/``r_`` in the output) lie within
    ``max_m`` metres along a great circle.

    Both sides are bucketed on a 3-D grid; the right side is copied to its 27
    neighbouring cells, so the join compares only points in adjacent cells and
    never all pairs of a chain.
    """
    cell = float(max_m) * 1.001
    lcells = left.select("*", *unit_cell(F.col("l_lon"), F.col("l_lat"), cell))
    rcells = neighbour_cells(right.select("*", *unit_cell(F.col("r_lon"), F.col("r_lat"), cell)))
    keys = on + ["_cx", "_cy", "_cz"]
    joined = lcells.join(rcells, on=keys, how="inner")
    dist = haversine_m(F.col("l_lon"), F.col("l_lat"), F.col("r_lon"), F.col("r_lat"))
    return joined.withColumn("distance_m", dist).where(F.col("distance_m") <= F.lit(float(max_m))).drop(
        "_cx", "_cy", "_cz"
    )


def geo_link_candidates(normalized: DataFrame, properties: DataFrame, current: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Rate hotels whose key matches no property, paired with same-chain
    catalogue properties within ``max_m`` metres."""
    rate_hotels = (
        normalized.select("chain_code", "phone_key", "name", "lon", "lat")
        .dropna()
        .distinct()
        .join(properties.select(*HOTEL_KEY), on=HOTEL_KEY, how="left_anti")
        .select(
            "chain_code",
            F.col("phone_key").alias("rate_phone_key"),
            F.col("name").alias("rate_name"),
            F.col("lon").alias("l_lon"),
            F.col("lat").alias("l_lat"),
        )
    )
    props = (
        current.select("hotel_id", "name", "chain_code", "lon", "lat")
        .where(F.col("hotel_id").isNotNull() & F.col("chain_code").isNotNull()
               & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .distinct()
        .select("hotel_id", F.col("name").alias("property_name"), "chain_code",
                F.col("lon").alias("r_lon"), F.col("lat").alias("r_lat"))
    )
    pairs = nearby_pairs(rate_hotels, props, max_m, on=["chain_code"])
    return pairs.select(
        "chain_code", "rate_phone_key", "rate_name",
        F.col("l_lon").alias("rate_lon"), F.col("l_lat").alias("rate_lat"),
        "hotel_id", "property_name", "distance_m",
    )


# ---------------------------------------------------------------------------
# Identity clusters
# ---------------------------------------------------------------------------
def hotel_identity_clusters(normalized: DataFrame, properties: DataFrame) -> DataFrame:
    """Group rate hotel keys and catalogue properties into identities linked by
    shared keys or by same-chain names, transitively.

    Properties sharing a chain and a trimmed, lower-cased name are linked
    through one helper node per (chain, name), so a large group costs one edge
    per property rather than one per pair. Nodes and properties are checkpointed
    once, so that neither the rates nor the catalogue are read again. A cluster is
    named after its smallest hotel key or property.
    """
    rate_nodes = (
        normalized.where(F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull())
        .select(F.concat(F.lit("R|"), "chain_code", F.lit("|"), "phone_key").alias("node_id"))
        .distinct()
        .withColumn("kind", F.lit("rate"))
    )
    props = (
        properties.where(F.col("hotel_id").isNotNull())
        .select("hotel_id", "chain_code", "phone_key", "name").distinct().checkpoint()
    )
    prop_nodes = props.select(F.concat(F.lit("P|"), "hotel_id").alias("node_id")).distinct().withColumn(
        "kind", F.lit("property")
    )
    nodes = rate_nodes.unionByName(prop_nodes).checkpoint()
    key_edges = (
        props.where(F.col("chain_code").isNotNull() & F.col("phone_key").isNotNull())
        .select(
            F.concat(F.lit("P|"), "hotel_id").alias("src"),
            F.concat(F.lit("R|"), "chain_code", F.lit("|"), "phone_key").alias("dst"),
        )
        .join(nodes.select(F.col("node_id").alias("dst")), on="dst", how="left_semi")
    )
    clean_name = F.lower(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""))
    name_edges = props.where(F.col("chain_code").isNotNull() & F.col("name").isNotNull()).select(
        F.concat(F.lit("P|"), "hotel_id").alias("src"),
        F.concat(F.lit("N|"), "chain_code", F.lit("|"), clean_name).alias("dst"),
    )
    groups = connected_components(key_edges.select("src", "dst").unionByName(name_edges), "src", "dst")
    grouped = nodes.join(groups.withColumnRenamed("node", "node_id"), "node_id", "left").select(
        "node_id", "kind", F.coalesce("component", "node_id").alias("_group")
    )
    clusters = grouped.groupBy("_group").agg(
        F.min("node_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return grouped.join(clusters, "_group").select("node_id", "kind", "cluster_id", "cluster_size")
