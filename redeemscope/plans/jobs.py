"""Jobs: each takes a Spark session and the folder holding the input tables
and returns the job's result as a DataFrame.

Jobs that must persist a table write it under the session's shared folder
(``spark.checkpoint.dir``) and return the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.functions import phone_key
from redeemscope.operators import (
    analysis,
    balance,
    changes,
    comparisons,
    identity,
    ingest,
    intervals,
    linking,
    monitoring,
    nearby,
    normalize,
    outliers,
    planning,
    quality,
    seasonal,
    valuation,
)
from redeemscope.plans import pipeline as P
from redeemscope.schemas import NIGHT_KEY, RATE_COLUMNS
from redeemscope.session import ensure_checkpoint_dir, job_dir
from redeemscope.sources import Tables, decode_responses, read_csv, write_csv
from redeemscope.sources import scan_offer_responses as _scan_offer_responses
from redeemscope.sources.kml import scan_placemarks as _scan_placemarks


# ---------------------------------------------------------------------------
# Rates: cleaning, minima, outliers, coverage and averages
# ---------------------------------------------------------------------------
def eligible_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flexible-rate offers in the US and Canada from the flat export."""
    return ingest.eligible_rates(Tables(spark, tables_dir).rate_quotes)


def normalized_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible offers with search region, US-dollar total, city key and phone key."""
    return P.normalized_rates(Tables(spark, tables_dir))


def cheapest_nightly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest US-dollar flexible rate per region, city, hotel key and night."""
    return P.cheapest_nightly_rate(Tables(spark, tables_dir))


def rate_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std, quartiles and mean-centred fences per hotel key."""
    return outliers.rate_statistics(P.cheapest_nightly_rate(Tables(spark, tables_dir)))


def approx_rate_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel key statistics for very long histories: one exact method for every key."""
    return outliers.rate_statistics(P.cheapest_nightly_rate(Tables(spark, tables_dir)))


def flag_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nightly minimum with its hotel's statistics and the two outlier flags."""
    return outliers.flag_rate_outliers(P.cheapest_nightly_rate(Tables(spark, tables_dir)))


def kept_nightly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly minima left after one pass of two-test outlier removal."""
    return P.kept_nightly_rates(Tables(spark, tables_dir))


def iterative_outlier_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier removal repeated with fresh statistics until nothing drops."""
    ensure_checkpoint_dir(spark)
    return outliers.iterative_outlier_removal(P.cheapest_nightly_rate(Tables(spark, tables_dir)))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct kept nights per region, city key and hotel key."""
    return valuation.date_coverage(P.kept_nightly_rates(Tables(spark, tables_dir)))


def approx_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct kept nights per region, city and hotel.

    There are very many hotels with few nights each, so the sketch is one whose size
    follows the number of nights. Its standard error is below 1%.
    """
    kept = P.kept_nightly_rates(Tables(spark, tables_dir))
    return kept.groupBy(*NIGHT_KEY[:-1]).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("check_in_date"), 14)).alias("approx_num_dates")
    )


def average_nightly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact average of each hotel key's kept nightly minima, half-even to cents."""
    return valuation.average_nightly_rate(P.kept_nightly_rates(Tables(spark, tables_dir)))


def hotel_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights per region, city and hotel key with the key's average rate."""
    return P.hotel_rate_summary(Tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Properties
# ---------------------------------------------------------------------------
def scan_placemarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every placemark of the catalogue documents with its ordered values."""
    return _scan_placemarks(Tables(spark, tables_dir).kml_exports)


def project_property_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, named placemark fields for placemarks of every country."""
    return ingest.project_property_fields(_scan_placemarks(Tables(spark, tables_dir).kml_exports)).drop(
        "exported_at"
    )


def normalized_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current properties with a phone number and their phone key."""
    return P.normalized_properties(Tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Linking and valuation
# ---------------------------------------------------------------------------
def linked_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate summary rows with every matching catalogue property (or none)."""
    return P.linked_rates(Tables(spark, tables_dir))


def valued_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cents per standard point and confidence for each valued linked row."""
    return P.valued_hotels(Tables(spark, tables_dir))


def overall_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value over all valued rows, before exclusions."""
    return valuation.overall_value(P.valued_hotels(Tables(spark, tables_dir)))


def audit_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked rows whose hotel key appears more than once."""
    return valuation.audit_duplicate_links(P.linked_rates(Tables(spark, tables_dir)))


def redemption_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked report of cents per point by property, exclusions applied."""
    return P.redemption_report(Tables(spark, tables_dir))


def publish_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the ranked report, in rank order over its files, and read it back."""
    out = output_dir or job_dir(spark, "report")
    valuation.write_report(P.redemption_report(Tables(spark, tables_dir)), out)
    return spark.read.parquet(out)


def nightly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cents per standard point for each kept night of each linked property."""
    t = Tables(spark, tables_dir)
    return valuation.nightly_value(P.kept_nightly_rates(t), P.normalized_properties(t))


# ---------------------------------------------------------------------------
# Responses
# ---------------------------------------------------------------------------
def scan_offer_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and hotel/offer counts of every distinct landed response."""
    return _scan_offer_responses(Tables(spark, tables_dir).offer_responses)


def flatten_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per offer of every data response, nothing removed."""
    return ingest.flatten_offers(Tables(spark, tables_dir).offer_responses)


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that yield no offers, with reason and first service error."""
    return ingest.rejected_responses(Tables(spark, tables_dir).offer_responses)


def offers_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels, offers and eligible offers of each successful response."""
    return monitoring.offers_per_search(Tables(spark, tables_dir).offer_responses)


def redelivered_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response ids landed more than once."""
    return monitoring.redelivered_responses(Tables(spark, tables_dir).offer_responses)


def late_responses(spark: SparkSession, tables_dir: str, lag_seconds: int = 86400) -> DataFrame:
    """Responses that landed more than a day (by default) after they were fetched."""
    return monitoring.late_responses(Tables(spark, tables_dir).offer_responses, lag_seconds)


def response_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected responses counted by search code, reason and service status."""
    return monitoring.response_error_summary(ingest.rejected_responses(Tables(spark, tables_dir).offer_responses))


def missing_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search code and check-in pairs still lacking a successful response."""
    t = Tables(spark, tables_dir)
    responses = t.offer_responses
    return monitoring.missing_search_results(_scan_offer_responses(responses), responses, t.search_regions)


def refetch_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest eligible rate per hotel in the first and latest fetch of a search."""
    t = Tables(spark, tables_dir)
    responses = t.offer_responses
    return monitoring.refetch_price_changes(_scan_offer_responses(responses), responses, t.currency_rates)


def build_rates(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode landed responses into the rates table and a rejects table.

    Bodies are decoded once, into a table of their own that both others are
    built from. All are written as Parquet under ``output_dir`` (by default a
    fresh folder under the shared checkpoint folder); the rates table is
    returned as read back from storage.
    """
    out = output_dir or job_dir(spark, "build_rates")
    decode_responses(Tables(spark, tables_dir).offer_responses).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    ingest.rejected_responses(decoded).write.parquet(f"{out}/rejects")
    ingest.build_rates(decoded).write.parquet(f"{out}/rates")
    return spark.read.parquet(f"{out}/rates")


def build_properties(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the KML catalogue into the typed properties table and store it."""
    out = output_dir or job_dir(spark, "build_properties")
    P.properties(Tables(spark, tables_dir)).write.parquet(f"{out}/properties")
    return spark.read.parquet(f"{out}/properties")


def merge_properties(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert catalogue exports, oldest first, into the stored properties table."""
    from redeemscope.plans.stores import PropertyTable

    t = Tables(spark, tables_dir)
    table = PropertyTable(spark, table_dir or job_dir(spark, "properties_table"))
    return table.merge_exports(t.kml_exports, t.award_chart, t.brand_chains)


def plan_rate_searches(spark: SparkSession, tables_dir: str, seed: str = "0", output_dir: str | None = None) -> DataFrame:
    """Write one run's search requests for the outside collector and return them."""
    t = Tables(spark, tables_dir)
    out = output_dir or job_dir(spark, "rate_search_plan")
    planning.plan_rate_searches(t.search_regions, t.brand_chains, seed=seed).write.parquet(out)
    return spark.read.parquet(out)


def rates_csv_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the flat rate export as CSV with a header and read it back typed."""
    out = output_dir or job_dir(spark, "rates_csv")
    write_csv(Tables(spark, tables_dir).rate_quotes, out)
    return read_csv(spark, out)


def table_profile(spark: SparkSession, tables_dir: str, table: str = "rate_quotes") -> DataFrame:
    """Column positions, types and non-null counts of one table."""
    return quality.table_profile(Tables(spark, tables_dir).read(table))


def validate_rate_quotes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine rate rows that cannot be valued, with the first failed check."""
    t = Tables(spark, tables_dir)
    out = output_dir or job_dir(spark, "rate_quarantine")
    quality.validate_rate_quotes(t.rate_quotes, t.search_regions, t.currency_rates).write.parquet(out)
    return spark.read.parquet(out)


def validate_placemarks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine placemarks that cannot be linked or valued."""
    t = Tables(spark, tables_dir)
    out = output_dir or job_dir(spark, "placemark_quarantine")
    fields = ingest.project_property_fields(_scan_placemarks(t.kml_exports))
    quality.validate_placemarks(fields, t.award_chart, t.brand_chains).write.parquet(out)
    return spark.read.parquet(out)


def upsert_latest_searches(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge responses into the stored table of each search's latest eligible offers."""
    from redeemscope.plans.stores import LatestSearchTable

    table = LatestSearchTable(spark, table_dir or job_dir(spark, "latest_searches"))
    return table.merge(Tables(spark, tables_dir).offer_responses)


def refresh_rate_store(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the stored table of latest offers up to date, one landing month after the
    other, and return the log of offers added and removed."""
    from redeemscope.plans.stores import OfferStore

    responses = Tables(spark, tables_dir).offer_responses
    landed = F.trunc(F.to_date("landed_at"), "month")
    months = [row["text"] for row in responses.select(landed.cast("string").alias("text")).distinct().orderBy("text").collect()]
    store = OfferStore(spark, table_dir or job_dir(spark, "offer_store"))
    for month in months:
        store.refresh(responses.where(landed == F.lit(month).cast("date")), month)
        store.expire()
    return store.changes().select("landed_month", "change", "check_in", *RATE_COLUMNS)


# ---------------------------------------------------------------------------
# Analysis
# ---------------------------------------------------------------------------
def value_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption value per search region over all valued rows."""
    return analysis.value_by_region(P.valued_hotels(Tables(spark, tables_dir)))


def value_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption value per catalogue brand over all valued rows."""
    return analysis.value_by_brand(P.valued_hotels(Tables(spark, tables_dir)))


def value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption value and cash rate per award category."""
    return analysis.value_by_category(P.valued_hotels(Tables(spark, tables_dir)))


def value_by_award_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cents per point of each valued row at each award tier."""
    return analysis.value_by_award_tier(P.valued_hotels(Tables(spark, tables_dir)))


def confidence_mix_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per region and confidence label."""
    return analysis.confidence_mix_by_region(P.redemption_report(Tables(spark, tables_dir)))


def value_percentile_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent rank of each report row's value within its region."""
    return analysis.value_percentile_in_region(P.redemption_report(Tables(spark, tables_dir)))


def best_nights_per_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-value nights of each property in each region."""
    return analysis.best_nights_per_hotel(nightly_value(spark, tables_dir))


def best_hotel_per_region_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-value properties per region and night, ties kept."""
    return analysis.best_hotel_per_region_night(nightly_value(spark, tables_dir))


def monthly_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly level of each hotel key's kept nightly rates."""
    return analysis.monthly_rate_trend(P.kept_nightly_rates(Tables(spark, tables_dir)))


def coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels, hotel-nights and dates per region and month, before outlier removal."""
    return analysis.coverage_by_month(P.cheapest_nightly_rate(Tables(spark, tables_dir)))


def flexible_rate_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest flexible rate against the cheapest other rate per night."""
    t = Tables(spark, tables_dir)
    rows = t.rate_quotes.where(F.col("country").isin(*ingest.ELIGIBLE_RATE_COUNTRIES))
    return analysis.flexible_rate_premium(normalize.normalize_rates(rows, t.search_regions, t.currency_rates))


def rate_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each rate label among each search code's distinct offers."""
    return analysis.rate_type_mix(Tables(spark, tables_dir).rate_quotes)


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible offers by country and currency, with conversion coverage."""
    t = Tables(spark, tables_dir)
    return analysis.currency_mix(P.normalized_rates(t), t.currency_rates)


def approx_distinct_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hotels per search code in the flat export."""
    rows = Tables(spark, tables_dir).rate_quotes.select(
        "search_code", "chain_code", phone_key("phone_number").alias("phone_key")
    )
    return analysis.approx_distinct_hotels(rows)


def multi_region_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel keys whose kept rates come from more than one region."""
    return analysis.multi_region_hotels(P.kept_nightly_rates(Tables(spark, tables_dir)))


def unmatched_rate_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel keys with rates but no catalogue property."""
    t = Tables(spark, tables_dir)
    return analysis.unmatched_rate_hotels(
        P.hotel_rate_summary(t), P.normalized_properties(t), P.normalized_rates(t, distinct=False)
    )


def properties_without_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current US and Canadian properties with no nightly rate found."""
    t = Tables(spark, tables_dir)
    return analysis.properties_without_rates(P.normalized_properties(t), P.cheapest_nightly_rate(t))


def catalogue_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current properties sharing a chain code and phone key with another."""
    return analysis.catalogue_key_collisions(P.normalized_properties(Tables(spark, tables_dir)))


def property_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the catalogue across exports."""
    return changes.property_changes(P.properties(Tables(spark, tables_dir)))


def geo_link_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlinked rate hotels paired with same-chain properties within 500 m."""
    t = Tables(spark, tables_dir)
    return identity.geo_link_candidates(
        P.normalized_rates(t, distinct=False), P.normalized_properties(t), P.current_properties(t)
    )


def hotel_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate hotel keys and properties grouped into transitive identities."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return identity.hotel_identity_clusters(P.normalized_rates(t, distinct=False), P.normalized_properties(t))


# ---------------------------------------------------------------------------
# Estimates and comparisons of value
# ---------------------------------------------------------------------------
def predict_missing_rates(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimated rates for the nights no search covered, written as Parquet next to
    their errors on held-out nights (``errors``: median error of the estimates and of
    each hotel's plain mean)."""
    out = output_dir or job_dir(spark, "missing_rates")
    P.cheapest_nightly_rate(Tables(spark, tables_dir)).write.parquet(f"{out}/minima")
    minima = spark.read.parquet(f"{out}/minima")
    seasonal.predict_missing_rates(minima).write.parquet(f"{out}/rates")
    predicted = spark.read.parquet(f"{out}/rates")
    seasonal.prediction_errors(predicted, minima).write.parquet(f"{out}/errors")
    return predicted


def value_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption value of each property with its 95% bootstrap interval."""
    t = Tables(spark, tables_dir)
    return intervals.value_intervals(P.valued_hotels(t), P.kept_nightly_rates(t))


def better_value_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valued property the closest one in its region where points buy more."""
    t = Tables(spark, tables_dir)
    valued = valuation.exclude_hotels(P.valued_hotels(t, ("lon", "lat")), t.excluded_hotels)
    return nearby.better_value_nearby(valued.dropna(subset=["hotel_id", "lon", "lat"]))


def monthly_value_by_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cents per point of each property and check-in month, best month first in rank."""
    t = Tables(spark, tables_dir)
    return comparisons.monthly_value_by_property(P.kept_nightly_rates(t), P.normalized_properties(t))


def award_repricing_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value before and after each change of a property's standard award price."""
    t = Tables(spark, tables_dir)
    return comparisons.award_repricing_impact(P.properties(t), valuation.average_nightly_rate(P.kept_nightly_rates(t)))


def value_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel's value by the earlier rate export and by the newly landed responses."""
    t = Tables(spark, tables_dir)
    landed = normalize.normalize_rates(
        ingest.flatten_offers(t.offer_responses).where(ingest.is_eligible_rate()), t.search_regions, t.currency_rates
    )
    kept = outliers.kept_nightly_rates(outliers.cheapest_nightly_rate(landed))
    later = valuation.valued_hotels(valuation.linked_rates(valuation.hotel_rate_summary(kept), P.normalized_properties(t)))
    return comparisons.value_changes(P.valued_hotels(t), later)


def best_stay_per_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best consecutive nights of each property for stays of 2 to 7 nights."""
    t = Tables(spark, tables_dir)
    return comparisons.best_stay_per_property(P.kept_nightly_rates(t), P.normalized_properties(t))


def best_choice_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels of each region that no other beats on value, points price and rating."""
    t = Tables(spark, tables_dir)
    return comparisons.best_choice_hotels(P.valued_hotels(t, ("rating",)), t.excluded_hotels)


def value_when_fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collected price valued at the award price in force when it was fetched."""
    t = Tables(spark, tables_dir)
    offers = ingest.flatten_offers(t.offer_responses, carry=("fetched_at",)).where(ingest.is_eligible_rate())
    return comparisons.value_when_fetched(normalize.normalize_rates(offers, t.search_regions, t.currency_rates), P.properties(t))


def link_hotels_by_name(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each priced hotel linked to a property by name and address, written as Parquet next
    to a count of the links that agree with those by phone (``agreement``)."""
    t, out = Tables(spark, tables_dir), output_dir or job_dir(spark, "links_by_name")
    rates = P.normalized_rates(t, distinct=False).select(*linking.RATE_HOTEL, "phone_key").distinct()
    rates.write.parquet(f"{out}/hotels")
    P.current_properties(t).write.parquet(f"{out}/properties")
    hotels, current = spark.read.parquet(f"{out}/hotels"), spark.read.parquet(f"{out}/properties")
    linking.link_hotels_by_name(hotels, current, normalize.normalized_properties(current)).write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    linking.link_agreement(links).write.parquet(f"{out}/agreement")
    return links


def spend_points_balance(spark: SparkSession, tables_dir: str, points: int = balance.BALANCE) -> DataFrame:
    """The stays in each region on which a balance of points is best spent."""
    t = Tables(spark, tables_dir)
    nights = valuation.nightly_value(P.kept_nightly_rates(t), P.normalized_properties(t), ("standard_points",))
    return balance.spend_points_balance(nights, points)
