"""Shared building blocks of the jobs: each function reads what it needs from a
:class:`~redeemscope.sources.Tables` folder and returns a lazy DataFrame.

Nothing here collects data; the plans compose into one Spark plan per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from redeemscope.operators import ingest, normalize, outliers, valuation
from redeemscope.sources import Tables


def normalized_rates(t: Tables, distinct: bool = True) -> DataFrame:
    return normalize.normalized_rates(t.rate_quotes, t.search_regions, t.currency_rates, distinct=distinct)


def cheapest_nightly_rate(t: Tables) -> DataFrame:
    # min ignores repeated rows, so the 20-column distinct is skipped here.
    return outliers.cheapest_nightly_rate(normalized_rates(t, distinct=False))


def kept_nightly_rates(t: Tables) -> DataFrame:
    return outliers.kept_nightly_rates(cheapest_nightly_rate(t))


def hotel_rate_summary(t: Tables) -> DataFrame:
    return valuation.hotel_rate_summary(kept_nightly_rates(t))


def properties(t: Tables) -> DataFrame:
    return ingest.build_properties(t.kml_exports, t.award_chart, t.brand_chains)


def current_properties(t: Tables) -> DataFrame:
    return ingest.merge_properties(properties(t))


def normalized_properties(t: Tables) -> DataFrame:
    return normalize.normalized_properties(current_properties(t))


def linked_rates(t: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    return valuation.linked_rates(hotel_rate_summary(t), normalized_properties(t), extra)


def valued_hotels(t: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    return valuation.valued_hotels(linked_rates(t, extra))


def redemption_report(t: Tables) -> DataFrame:
    return valuation.redemption_report(valued_hotels(t), t.excluded_hotels)
