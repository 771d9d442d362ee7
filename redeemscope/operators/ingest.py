"""Turning raw inputs into the two typed tables: rates and properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemscope.functions import parse_category, parse_coordinate, rate_label, street_number
from redeemscope.schemas import PLACEMARK_POSITIONS, PROPERTY_COLUMNS, RATE_COLUMNS
from redeemscope.sources.responses import STATUS_DATA, decode_responses
from redeemscope.sources.kml import scan_placemarks

# The one rate label that is valued, compared exactly (case and spaces matter).
ELIGIBLE_RATE_TYPE = "Flexible Rate"
# Country codes of offers that are valued, and catalogue countries kept.
ELIGIBLE_RATE_COUNTRIES = ("US", "CA")
ELIGIBLE_PROPERTY_COUNTRIES = ("USA", "Canada")


# ---------------------------------------------------------------------------
# Rates from landed responses
# ---------------------------------------------------------------------------
def flatten_offers(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per offer of every hotel of every 'data' response.

    Nothing is removed: redelivered responses repeat their offers and every
    rate type and country stays. Output: the 20 rate columns plus
    ``response_id`` and any ``carry`` columns of the response row.
    ``responses`` may be a batch or a streaming frame.
    """
    decoded = decode_responses(responses).where(F.col("status") == STATUS_DATA)
    hotels = decoded.select(
        "response_id", "search_code", *carry, F.explode(F.col("parsed.data")).alias("h")
    )
    offers = hotels.select(
        "response_id",
        "search_code",
        *carry,
        F.col("h.hotel").alias("hotel"),
        F.explode(F.col("h.offers")).alias("offer"),
    )
    return project_offer_fields(offers, carry)


def project_offer_fields(offers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Hotel, address, phone, date, room and price fields of each offer, typed.

    Fields are read by name and a missing field gives null. The check-in
    date is the offer's own date, not the requested one.
    """
    h, o = F.col("hotel"), F.col("offer")
    first_line = F.get(h["address"]["lines"], 0)
    room_type = o["room"]["typeEstimated"]
    return offers.select(
        F.col("search_code"),
        h["name"].alias("name"),
        h["chainCode"].alias("chain_code"),
        h["longitude"].try_cast("double").alias("lon"),
        h["latitude"].try_cast("double").alias("lat"),
        street_number(first_line).alias("street_num"),
        first_line.alias("street"),
        h["address"]["zip"].alias("zip_code"),
        h["address"]["city"].alias("city"),
        h["address"]["country"].alias("country"),
        h["address"]["state"].alias("state"),
        h["contact"]["phone"].alias("phone_number"),
        o["checkInDate"].try_cast("date").alias("check_in_date"),
        rate_label(o["room"]["description"]["text"]).alias("rate_type"),
        room_type["category"].alias("room"),
        room_type["beds"].try_cast("int").alias("beds"),
        room_type["bedType"].alias("bed_type"),
        o["price"]["currency"].alias("currency"),
        o["price"]["base"].try_cast("decimal(12,2)").alias("base"),
        o["price"]["total"].try_cast("decimal(12,2)").alias("total"),
        F.col("response_id"),
        *carry,
    )


def is_eligible_rate(rate_type=ELIGIBLE_RATE_TYPE, countries=ELIGIBLE_RATE_COUNTRIES):
    """Exact rate label and country test for offers that are valued."""
    return (F.col("rate_type") == F.lit(rate_type)) & F.col("country").isin(*countries)


def eligible_rates(rates: DataFrame, distinct: bool = True) -> DataFrame:
    """Flexible rates in the United States and Canada, repeated rows once.

    The filter runs before the duplicate removal so it reaches the scan.
    With ``distinct=False`` repeats are kept, which is cheaper and gives the
    same answer for duplicate-insensitive aggregates such as ``min``.
    """
    kept = rates.select(*RATE_COLUMNS).where(is_eligible_rate())
    return kept.distinct() if distinct else kept


def build_rates(responses: DataFrame) -> DataFrame:
    """The deduplicated table of eligible offers from landed responses."""
    return eligible_rates(flatten_offers(responses).drop("response_id"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that yield no offers: service errors, missing or unusable bodies.

    One row per distinct response id with ``reason`` (the status) and the
    status and title of the first reported error as text.
    """
    decoded = decode_responses(responses).where(F.col("status") != STATUS_DATA)
    first_error = F.get(F.col("parsed.errors"), 0)
    is_errors = F.col("status") == "errors"
    return decoded.select(
        "response_id",
        "search_code",
        "check_in",
        "http_status",
        F.col("status").alias("reason"),
        F.when(is_errors, first_error["status"]).alias("error_status"),
        F.when(is_errors, first_error["title"]).alias("error_title"),
    ).dropDuplicates(["response_id"])


# ---------------------------------------------------------------------------
# Properties from KML catalogues
# ---------------------------------------------------------------------------
def project_property_fields(placemarks: DataFrame) -> DataFrame:
    """Name and type the positional placemark values (every country kept).

    Positions past the end of the value list give null. Longitude and
    latitude become doubles, the category an integer (see
    :func:`redeemscope.functions.parse_category`); other text is unchanged.
    """
    values = F.col("data_values")
    cols = [F.col("name")]
    for column, pos in PLACEMARK_POSITIONS:
        v = F.get(values, pos)
        if column in ("lon", "lat"):
            v = parse_coordinate(v)
        elif column == "category":
            v = parse_category(v)
        cols.append(v.alias(column))
    extra = [c for c in ("doc_id", "exported_at") if c in placemarks.columns]
    return placemarks.select(*cols, *extra)


def attach_award_chart(properties: DataFrame, award_chart: DataFrame) -> DataFrame:
    """Off-peak, standard and peak points of each property's category."""
    return properties.join(award_chart, on="category", how="left")


def attach_chain_code(properties: DataFrame, brand_chains: DataFrame) -> DataFrame:
    """Chain code of each property's brand, matched exactly (case and spaces)."""
    return properties.join(brand_chains, on="brand", how="left")


def build_properties(kml_exports: DataFrame, award_chart: DataFrame, brand_chains: DataFrame) -> DataFrame:
    """Typed US and Canadian property rows with award points and chain code.

    Repeated placemarks all stay. Each row carries the ``exported_at`` time
    of its document.
    """
    fields = project_property_fields(scan_placemarks(kml_exports))
    kept = fields.where(F.col("country").isin(*ELIGIBLE_PROPERTY_COUNTRIES))
    with_points = attach_award_chart(kept, award_chart.select(
        "category", "off_peak_points", "standard_points", "peak_points"))
    with_chain = attach_chain_code(with_points, brand_chains.select("brand", "chain_code"))
    return with_chain.select(*PROPERTY_COLUMNS)


def merge_properties(properties: DataFrame) -> DataFrame:
    """Current property rows: each hotel code keeps only the rows of the latest
    export that lists it; rows without a hotel code all stay; exact repeats
    count once.

    The rule is order-free and idempotent, so merging exports one at a time,
    in any order or twice, gives the same table as one merge of all of them.
    """
    rows = properties.distinct()
    # Rows without a hotel code are windows of their own, so they don't meet in one task.
    own = F.when(F.col("hotel_id").isNull(), F.xxhash64(*properties.columns))
    latest = F.max("exported_at").over(Window.partitionBy("hotel_id", own))
    return (
        rows.withColumn("_latest", latest)
        .where(F.col("hotel_id").isNull() | (F.col("exported_at") == F.col("_latest")))
        .select(*properties.columns)
    )
