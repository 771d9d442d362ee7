"""Normalising rates and properties into comparable, linkable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemscope.functions import city_key, phone_key
from redeemscope.operators.ingest import eligible_rates
from redeemscope.schemas import NIGHT_KEY


def usd_total(total: Column, usd_per_unit: Column) -> Column:
    """US-dollar amount: total times the currency's rate, or unchanged when the
    currency has no rate. Kept exact as DECIMAL(18,4)."""
    return (total * F.coalesce(usd_per_unit, F.lit(1).cast("decimal(10,6)"))).cast("decimal(18,4)")


def normalize_rates(rates: DataFrame, search_regions: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Add ``search_city``, ``adj_total``, ``city_key`` and ``phone_key`` to rate rows.

    ``search_regions`` and ``currency_rates`` are small lookups with unique
    keys, joined on their exact key so rows never multiply.
    """
    regions = search_regions.select("search_code", "search_city")
    fx = currency_rates.select("currency", F.col("usd_per_unit").alias("_usd_per_unit"))
    return (
        rates.join(regions, on="search_code", how="left")
        .join(fx, on="currency", how="left")
        .withColumn("adj_total", usd_total(F.col("total"), F.col("_usd_per_unit")))
        .withColumn("city_key", city_key("city"))
        .withColumn("phone_key", phone_key("phone_number"))
        .drop("_usd_per_unit")
    )


def normalized_rates(
    rate_quotes: DataFrame, search_regions: DataFrame, currency_rates: DataFrame, distinct: bool = True
) -> DataFrame:
    """Eligible rate rows with region, US-dollar total, city key and phone key."""
    from redeemscope.schemas import RATE_COLUMNS

    base = eligible_rates(rate_quotes, distinct=distinct)
    out = normalize_rates(base, search_regions, currency_rates)
    return out.select(*RATE_COLUMNS, "search_city", "adj_total", "city_key", "phone_key")


# Derived keys and the column each is computed from: a derived key is null
# exactly when its source is null.
DERIVED_KEY_SOURCES = {"city_key": "city", "phone_key": "phone_number"}


def drop_null_keys(df: DataFrame, keys=NIGHT_KEY) -> DataFrame:
    """Rows whose grouping keys are all present (rows with a null key never group).

    A derived key is tested through its source column when that column is
    present, so the optimizer does not copy the key's expression into the
    filter and evaluate it twice.
    """
    cond = None
    for k in keys:
        src = DERIVED_KEY_SOURCES.get(k)
        column = src if src is not None and src in df.columns else k
        c = F.col(column).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def normalized_properties(current_properties: DataFrame) -> DataFrame:
    """Current properties that have a phone number, with their phone key."""
    return current_properties.where(F.col("phone_number").isNotNull()).withColumn(
        "phone_key", phone_key("phone_number")
    )
