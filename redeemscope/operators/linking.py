"""Linking priced hotels to catalogue properties by name and address.

Phone numbers are the usual link, but some are missing or wrong. Here only texts
decide: a hotel and a property of one chain are the same place if their names differ
by one letter at most, and their addresses too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemscope.schemas import HOTEL_KEY
from redeemscope.session import job_dir

RATE_HOTEL = ["chain_code", "name", "street"]
#: Letters that may be wrong, missing or too many in a name, and again in an address.
SLIPS = 1
#: A property without an address ranks behind one whose address fits.
NO_ADDRESS = 2 * SLIPS + 1


def plain_text(text: Column) -> Column:
    """``text`` in lower case without white space; empty for null."""
    return F.coalesce(F.lower(F.regexp_replace(text, r"(?U)\s+", "")), F.lit(""))


def _numbers(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, "[^0-9]+", " "))


def _halves(text: Column, lengths: tuple[int, ...]) -> Column:
    """Both halves of ``text`` as if it had so many letters more or less.

    One slip leaves one half of a text as it was. Where the other text may be a letter
    longer or shorter, its halves are too."""
    size = F.length(text)
    heads = [F.concat(F.lit("<"), F.left(text, F.floor((size + n) / 2))) for n in lengths]
    tails = [F.concat(F.lit(">"), F.right(text, F.ceil((size + n) / 2))) for n in lengths]
    return F.array_distinct(F.array(*heads, *tails))


def _with_one_letter_less(text: Column) -> Column:
    """``text`` itself and each text that is left when one letter goes: two texts that
    differ by one slip have one of these in common."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def similar_places(hotels: DataFrame, properties: DataFrame) -> DataFrame:
    """All pairs of a rate hotel and a property that may be the same place, with the
    number of ``slips`` between their texts.

    Numbers must agree, as another house number is another house. A property without
    an address is compared by name alone. Pairs meet on a half of the name together
    with a half of the address, so a name that a chain uses in many towns makes no
    large group.
    """
    left = hotels.select(*RATE_HOTEL, plain_text(F.col("name")).alias("_name"), plain_text(F.col("street")).alias("_place"))
    right = (
        properties.where("hotel_id IS NOT NULL AND name IS NOT NULL")
        .select("chain_code", "hotel_id", plain_text(F.col("name")).alias("_to_name"), plain_text(F.col("address")).alias("_to_place"))
        .distinct()
    )
    name, place, to_name, to_place = (F.col(c) for c in ("_name", "_place", "_to_name", "_to_place"))

    def keyed(df: DataFrame, name: Column, place: Column, lengths: tuple[int, ...]) -> DataFrame:
        numbered = df.withColumn("_numbers", F.concat_ws("/", _numbers(name), _numbers(place)))
        return numbered.withColumn("_half", F.explode(_halves(name, lengths))).withColumn("_part", F.explode(_halves(place, lengths)))

    near_name = F.levenshtein(name, to_name, SLIPS)
    near_place = F.levenshtein(place, to_place, SLIPS)
    slack = tuple(range(-SLIPS, SLIPS + 1))
    by_both = (
        keyed(left, name, place, slack)
        .join(keyed(right.where(to_place != ""), to_name, to_place, (0,)), ["chain_code", "_numbers", "_half", "_part"])
        .where((near_name >= 0) & (near_place >= 0))
        .select(*RATE_HOTEL, "hotel_id", (near_name + near_place).alias("slips"))
    )
    by_name = (
        left.withColumn("_rest", F.explode(_with_one_letter_less(name)))
        .join(
            right.where(to_place == "").withColumn("_rest", F.explode(_with_one_letter_less(to_name))), ["chain_code", "_rest"]
        )
        .where((near_name >= 0) & (_numbers(name) == _numbers(to_name)))
        .select(*RATE_HOTEL, "hotel_id", (near_name + NO_ADDRESS).alias("slips"))
    )
    return by_both.unionByName(by_name).groupBy(*RATE_HOTEL, "hotel_id").agg(F.min("slips").alias("slips"))


def one_to_one(pairs: DataFrame) -> DataFrame:
    """Links among ``pairs`` that use each rate hotel and each property once, those with
    the fewest slips first.

    In each round, a pair that is the best one of both its hotel and its property
    becomes a link, and the other pairs of the two go. Equal pairs are ordered by a
    hash, so that many alike are settled in a few rounds.
    """
    spark, folder = pairs.sparkSession, job_dir(pairs.sparkSession, "links")
    pairs.select(*RATE_HOTEL, "hotel_id", "slips").write.parquet(f"{folder}/open-0")
    still_open, found = spark.read.parquet(f"{folder}/open-0"), []
    none = still_open.limit(0).select(*RATE_HOTEL, "hotel_id")
    order = F.min(F.struct("slips", F.xxhash64(*RATE_HOTEL, "hotel_id").alias("draw"), *RATE_HOTEL, "hotel_id")).alias("best")
    while not still_open.isEmpty():
        for_hotel = still_open.groupBy(*RATE_HOTEL).agg(order).select("best.*")
        for_property = still_open.groupBy("hotel_id").agg(order).select("best.*")
        number = len(found) + 1
        for_hotel.join(for_property, [*RATE_HOTEL, "hotel_id"], "left_semi").select(*RATE_HOTEL, "hotel_id").write.parquet(
            f"{folder}/links-{number}"
        )
        found.append(spark.read.parquet(f"{folder}/links-{number}"))
        rest = still_open.join(found[-1], RATE_HOTEL, "left_anti").join(found[-1], "hotel_id", "left_anti")
        rest.write.parquet(f"{folder}/open-{number}")
        still_open = spark.read.parquet(f"{folder}/open-{number}")
    return reduce(DataFrame.unionByName, found, none)


def phone_links(rates: DataFrame, properties: DataFrame) -> DataFrame:
    """The property that each rate hotel's phone numbers lead to, where it is only one."""
    listed = properties.where("hotel_id IS NOT NULL").groupBy(*HOTEL_KEY).agg(
        F.min("hotel_id").alias("first"), F.max("hotel_id").alias("last")
    )
    phones = rates.select(*RATE_HOTEL, "phone_key").distinct()
    return (
        phones.join(listed, HOTEL_KEY).groupBy(*RATE_HOTEL).agg(F.min("first").alias("phone_hotel_id"), F.max("last").alias("last"))
        .where("phone_hotel_id = last").drop("last")
    )


def link_hotels_by_name(rates: DataFrame, current: DataFrame, with_phone: DataFrame) -> DataFrame:
    """Every rate hotel with the property of its name and address, ``hotel_id``, and for
    comparison the one of its phone, ``phone_hotel_id``.

    A rate hotel is a distinct chain, name and street of ``rates``; rows that lack one
    of them are left out. ``current`` holds the current properties, ``with_phone``
    those that have a phone key.
    """
    complete = rates.dropna(subset=RATE_HOTEL)
    hotels = complete.select(*RATE_HOTEL).distinct()
    links = one_to_one(similar_places(hotels, current))
    return hotels.join(links, RATE_HOTEL, "left").join(phone_links(complete, with_phone), RATE_HOTEL, "left")


def link_agreement(links: DataFrame) -> DataFrame:
    """One row: rate hotels, links by name, links by phone, and how many have both and
    agree or differ."""
    return links.agg(
        F.count("*").alias("hotels"), F.count("hotel_id").alias("linked_by_name"), F.count("phone_hotel_id").alias("linked_by_phone"),
        F.count_if(F.col("hotel_id") == F.col("phone_hotel_id")).alias("agree"),
        F.count_if(F.col("hotel_id") != F.col("phone_hotel_id")).alias("differ"),
    )
