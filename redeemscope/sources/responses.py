"""Decoding landed hotel-search responses.

Each landed row carries the raw response text of one search request. The
body is decoded with ``from_json`` against a declared schema; bodies that are
not usable JSON are kept and classified rather than raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemscope.schemas import CORRUPT_FIELD, RESPONSE_BODY_SCHEMA

STATUS_DATA = "data"
STATUS_ERRORS = "errors"
STATUS_CORRUPT = "corrupt"
STATUS_NULL = "null"


def decode_body(body: Column) -> Column:
    """The response body parsed by name; malformed text fills the corrupt field."""
    return F.from_json(
        body,
        RESPONSE_BODY_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD},
    )


def response_status(body: Column, parsed: Column) -> Column:
    """'null', 'errors', 'data' or 'corrupt' for one landed body.

    'errors' needs one complete JSON object with an errors member, whatever its
    value; 'data' one with a data array and no errors member. HTML pages,
    truncated or empty text, text after the object and any other JSON are
    'corrupt'. A nested field of an unexpected type only loses its own value.
    """
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    members = F.when(single & body.rlike(r"^\s*\{"), F.json_object_keys(body))
    return (
        F.when(body.isNull(), F.lit(STATUS_NULL))
        .when(members.isNull(), F.lit(STATUS_CORRUPT))
        .when(F.array_contains(members, "errors"), F.lit(STATUS_ERRORS))
        .when(parsed["data"].isNotNull(), F.lit(STATUS_DATA))
        .otherwise(F.lit(STATUS_CORRUPT))
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Landed responses with ``parsed`` (the decoded body) and ``status``.

    The parsed struct is produced by a one-row generator, so filters on the
    status stay above it and each body is parsed exactly once (a plain
    projection would let the optimizer copy the parse into every filter). The
    body column is dropped, so later shuffles move only decoded fields.
    Responses that are decoded already, such as a stored table of them, are
    returned as they are.
    """
    if "parsed" in responses.columns:
        return responses
    keep = [c for c in responses.columns if c != "body"]
    return responses.select(
        *keep,
        F.inline(
            F.transform(
                F.array(F.struct(F.col("body"), decode_body(F.col("body")).alias("parsed"))),
                lambda row: F.struct(
                    row["parsed"].alias("parsed"), response_status(row["body"], row["parsed"]).alias("status")
                ),
            )
        ),
    )


def scan_offer_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response id with its status and hotel/offer counts.

    Copies of a redelivered response are identical, so one is kept. Counts
    are null unless the status is 'data'.
    """
    decoded = decode_responses(responses)
    is_data = F.col("status") == STATUS_DATA
    hotels = F.col("parsed.data")
    offer_total = F.aggregate(
        hotels, F.lit(0), lambda acc, h: acc + F.coalesce(F.size(h["offers"]), F.lit(0))
    )
    return (
        decoded.select(
            "response_id",
            "search_code",
            "check_in",
            "fetched_at",
            "landed_at",
            "status",
            F.when(is_data, F.size(hotels)).cast("int").alias("hotel_count"),
            F.when(is_data, offer_total).cast("int").alias("offer_count"),
        )
        .dropDuplicates(["response_id"])
    )
