"""Structured Streaming jobs over landed search responses."""

from redeemscope.streaming.rates import (
    LANDED_RESPONSE_SCHEMA,
    read_alerts,
    read_landed_responses,
    read_table,
    start_build_rates,
    start_cheapest_nightly_rate,
    start_error_counts_hourly,
    start_late_drop_nightly_minimum,
    start_price_drop_alerts,
    start_rejects_by_reason,
)

__all__ = [
    "LANDED_RESPONSE_SCHEMA",
    "read_alerts",
    "read_landed_responses",
    "read_table",
    "start_build_rates",
    "start_cheapest_nightly_rate",
    "start_error_counts_hourly",
    "start_late_drop_nightly_minimum",
    "start_price_drop_alerts",
    "start_rejects_by_reason",
]
