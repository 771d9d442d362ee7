"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from redeemscope.plans import jobs
from redeemscope.plans import reference_sql as R
from tests.conftest import data_root, duck_views
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("eligible_rates", R.ELIGIBLE_RATES_SQL),
    ("normalized_rates", R.NORMALIZED_RATES_SQL),
    ("cheapest_nightly_rate", R.CHEAPEST_NIGHTLY_RATE_SQL),
    ("rate_statistics", R.RATE_STATISTICS_SQL),
    ("flag_rate_outliers", R.FLAG_RATE_OUTLIERS_SQL),
    ("kept_nightly_rates", R.KEPT_NIGHTLY_RATES_SQL),
    ("date_coverage", R.DATE_COVERAGE_SQL),
    ("average_nightly_rate", R.AVERAGE_NIGHTLY_RATE_SQL),
    ("hotel_rate_summary", R.HOTEL_RATE_SUMMARY_SQL),
    ("scan_placemarks", R.SCAN_PLACEMARKS_SQL),
    ("project_property_fields", R.PROJECT_PROPERTY_FIELDS_SQL),
    ("build_properties", R.BUILD_PROPERTIES_SQL),
    ("merge_properties", R.MERGE_PROPERTIES_SQL),
    ("normalized_properties", R.NORMALIZED_PROPERTIES_SQL),
    ("linked_rates", R.LINKED_RATES_SQL),
    ("valued_hotels", R.VALUED_HOTELS_SQL),
    ("overall_value", R.OVERALL_VALUE_SQL),
    ("audit_duplicate_links", R.AUDIT_DUPLICATE_LINKS_SQL),
    ("redemption_report", R.REDEMPTION_REPORT_SQL),
    ("nightly_value", R.NIGHTLY_VALUE_SQL),
    ("value_by_region", R.VALUE_BY_REGION_SQL),
    ("value_by_brand", R.VALUE_BY_BRAND_SQL),
    ("value_by_category", R.VALUE_BY_CATEGORY_SQL),
    ("value_by_award_tier", R.VALUE_BY_AWARD_TIER_SQL),
    ("confidence_mix_by_region", R.CONFIDENCE_MIX_BY_REGION_SQL),
    ("value_percentile_in_region", R.VALUE_PERCENTILE_IN_REGION_SQL),
    ("best_nights_per_hotel", R.BEST_NIGHTS_PER_HOTEL_SQL),
    ("best_hotel_per_region_night", R.BEST_HOTEL_PER_REGION_NIGHT_SQL),
    ("monthly_rate_trend", R.MONTHLY_RATE_TREND_SQL),
    ("coverage_by_month", R.COVERAGE_BY_MONTH_SQL),
    ("flexible_rate_premium", R.FLEXIBLE_RATE_PREMIUM_SQL),
    ("rate_type_mix", R.RATE_TYPE_MIX_SQL),
    ("currency_mix", R.CURRENCY_MIX_SQL),
    ("multi_region_hotels", R.MULTI_REGION_HOTELS_SQL),
    ("unmatched_rate_hotels", R.UNMATCHED_RATE_HOTELS_SQL),
    ("properties_without_rates", R.PROPERTIES_WITHOUT_RATES_SQL),
    ("catalogue_key_collisions", R.CATALOGUE_KEY_COLLISIONS_SQL),
    ("table_profile", R.TABLE_PROFILE_SQL),
    ("validate_rate_quotes", R.VALIDATE_RATE_QUOTES_SQL),
    ("validate_placemarks", R.VALIDATE_PLACEMARKS_SQL),
    ("scan_offer_responses", R.SCAN_OFFER_RESPONSES_SQL),
    ("flatten_offers", R.FLATTEN_OFFERS_SQL),
    ("build_rates", R.BUILD_RATES_SQL),
    ("rejected_responses", R.REJECTED_RESPONSES_SQL),
    ("response_error_summary", R.RESPONSE_ERROR_SUMMARY_SQL),
    ("redelivered_responses", R.REDELIVERED_RESPONSES_SQL),
    ("late_responses", R.LATE_RESPONSES_SQL),
    ("offers_per_search", R.OFFERS_PER_SEARCH_SQL),
    ("missing_search_results", R.MISSING_SEARCH_RESULTS_SQL),
    ("refetch_price_changes", R.REFETCH_PRICE_CHANGES_SQL),
    ("upsert_latest_searches", R.UPSERT_LATEST_SEARCHES_SQL),
    ("plan_rate_searches", R.PLAN_RATE_SEARCHES_SQL),
    ("rates_csv_round_trip", R.RATES_CSV_ROUND_TRIP_SQL),
    ("property_changes", R.PROPERTY_CHANGES_SQL),
    ("geo_link_candidates", R.GEO_LINK_CANDIDATES_SQL),
    ("hotel_identity_clusters", R.HOTEL_IDENTITY_CLUSTERS_SQL),
    ("monthly_value_by_property", R.MONTHLY_VALUE_BY_PROPERTY_SQL),
    ("award_repricing_impact", R.AWARD_REPRICING_IMPACT_SQL),
    ("value_changes_between_runs", R.VALUE_CHANGES_BETWEEN_RUNS_SQL),
    ("best_stay_per_property", R.BEST_STAY_PER_PROPERTY_SQL),
    ("best_choice_hotels", R.BEST_CHOICE_HOTELS_SQL),
    ("better_value_nearby", R.BETTER_VALUE_NEARBY_SQL),
    ("value_when_fetched", R.VALUE_WHEN_FETCHED_SQL),
]


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    names = ["sf0.01", "odd"]
    return [n for n in names if root and os.path.isdir(os.path.join(root, n))] or ["sf0.01"]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    con = duck_views(path)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, sql, cols), label=f"{name}@{folder}")
