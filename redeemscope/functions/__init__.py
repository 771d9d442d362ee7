"""Column-level helpers. Every function returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from redeemscope.functions.text import (
    city_key,
    phone_key,
    rate_label,
    street_number,
    parse_category,
    parse_coordinate,
    has_ascii_digit,
    row_digest,
)
from redeemscope.functions.numeric import (
    decimal_div_half_even,
    cents_per_point,
    haversine_m,
    confidence_band,
)
from redeemscope.functions.dates import sampled_date

__all__ = [
    "city_key",
    "phone_key",
    "rate_label",
    "street_number",
    "parse_category",
    "parse_coordinate",
    "has_ascii_digit",
    "row_digest",
    "decimal_div_half_even",
    "cents_per_point",
    "haversine_m",
    "confidence_band",
    "sampled_date",
]
