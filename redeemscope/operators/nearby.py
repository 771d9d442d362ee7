"""The closest place where points buy more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.functions.numeric import EARTH_RADIUS_M, haversine_m
from redeemscope.operators.identity import neighbour_cells, unit_cell
from redeemscope.session import job_dir

PLACE = ["search_city", "hotel_id", "lon", "lat", "value"]
CELL = ["search_city", "_cx", "_cy", "_cz"]
FIRST_CELL_M = 4_000.0
#: Each round's cells are so many times as wide as the last one's.
WIDENING = 8.0
#: The first cells are narrowed until a place shares its cell with so many on average,
#: or until they are about as wide as a house.
CROWD = 8
LEAST_CELL_M = 8.0


def first_cell_width(places: DataFrame) -> float:
    """Width of the first cells: the more places there are, the closer the next one is."""
    width = FIRST_CELL_M
    while width > LEAST_CELL_M:
        cells = places.select("search_city", *unit_cell(F.col("lon"), F.col("lat"), width)).groupBy(*CELL).count()
        crowd = cells.agg(F.sum(F.col("count").cast("double") * F.col("count")) / F.sum("count")).first()[0]
        if crowd is None or crowd <= CROWD:
            break
        width /= WIDENING
    return width


def better_value_nearby(places: DataFrame) -> DataFrame:
    """For each place the closest one in its region with a greater value and another
    ``hotel_id``: ``better_hotel_id``, ``better_value`` and ``distance_m``, null if the
    region has none. At equal distance the greater value wins, then the smaller id.

    Places look for a better one in their own and the neighbouring cells of a grid,
    which starts the finer the denser places lie.
    What they find within a cell's width is the closest there is; the others go on
    with wider cells. Few places have to go far, as the more places a cell holds the
    likelier one of them is better. A cell only offers places that are better than the
    least of those that look into it.
    """
    spark, folder = places.sparkSession, job_dir(places.sparkSession, "nearby")
    places.select(*PLACE).distinct().write.parquet(f"{folder}/places")
    everyone = spark.read.parquet(f"{folder}/places")
    # The region's best place, and the best one of another hotel, tell who has to look.
    hotels = everyone.groupBy("search_city", "hotel_id").agg(F.max("value").alias("value"))
    top = hotels.groupBy("search_city").agg(F.max(F.struct("value", "hotel_id")).alias("top"))
    second = hotels.join(top, "search_city").where("hotel_id != top.hotel_id").groupBy("search_city").agg(F.max("value").alias("second"))
    best = top.join(second, "search_city", "left").select("search_city", "top", "second")
    highest = F.when(F.col("hotel_id") == F.col("top.hotel_id"), F.col("second")).otherwise(F.col("top.value"))
    everyone.join(best, "search_city").where(F.col("value") < highest).select(*PLACE).write.parquet(f"{folder}/looking")
    looking = spark.read.parquet(f"{folder}/looking")
    others = everyone.select(
        "search_city", F.col("hotel_id").alias("better_hotel_id"), F.col("value").alias("better_value"),
        F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"),
    )
    distance = haversine_m(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    found, width, number = [], first_cell_width(everyone), 0
    # Few bytes of places make many pairs, so the size of what is joined must not set the number of tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while not looking.isEmpty():
        asked = neighbour_cells(looking.select("*", *unit_cell(F.col("lon"), F.col("lat"), width))).repartition(parts, *CELL)
        least = asked.groupBy(*CELL).agg(F.min("value").alias("_least"))
        offered = (
            others.select("*", *unit_cell(F.col("to_lon"), F.col("to_lat"), width)).join(least, CELL)
            .where(F.col("better_value") > F.col("_least")).drop("_least").repartition(parts, *CELL)
        )
        pairs = asked.join(offered, CELL).where("better_value > value AND better_hotel_id != hotel_id")
        choice = F.min(F.struct(
            distance.alias("distance_m"), (-F.col("better_value")).alias("rank"), "better_hotel_id", "better_value"
        ))
        whole = width > 2 * EARTH_RADIUS_M
        near = pairs.groupBy(*PLACE).agg(choice.alias("near")).select(
            *PLACE, "near.better_hotel_id", "near.better_value", "near.distance_m"
        )
        path = f"{folder}/{number}"
        (near if whole else near.where(F.col("distance_m") <= width)).write.parquet(path)
        found.append(spark.read.parquet(path))
        if whole:
            break
        looking.join(found[-1], PLACE, "left_anti").write.parquet(f"{path}-open")
        looking = spark.read.parquet(f"{path}-open")
        width, number = width * WIDENING, number + 1
    nothing = everyone.limit(0).selectExpr(
        *PLACE, "'' AS better_hotel_id", "0D AS better_value", "0D AS distance_m"
    )
    return everyone.join(reduce(DataFrame.unionByName, found, nothing), PLACE, "left")
