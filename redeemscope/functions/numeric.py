"""Exact money arithmetic, distance and labelling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8

# Confidence bands by number of distinct nights seen: (label, lowest, highest).
CONFIDENCE_BANDS = (("High", 20, 25), ("Medium", 8, 19))
DEFAULT_CONFIDENCE = "Low"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_div_half_even(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` on exact decimals, rounded half to even.

    The numerator must be a decimal of small scale (money) and the denominator
    an integer count or points value; the quotient keeps at least 13 decimals
    before rounding, so ties are decided exactly. Returns null when the
    denominator is null or not positive.
    """
    den = denominator.cast("decimal(18,0)")
    quotient = numerator / den
    return F.when(denominator > 0, F.bround(quotient, scale))


def cents_per_point(amount: Column | str, points: Column | str) -> Column:
    """Cash value per award point in cents, to two decimals (half to even).

    ``amount * 100 / points`` computed on decimals; null when the amount or
    the points are null or the points are 0.
    """
    scaled = _col(amount).cast("decimal(20,4)") * F.lit(100)
    return decimal_div_half_even(scaled, _col(points), 2).cast("double")


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two lon/lat points."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def confidence_band(nights: Column | str, bands=CONFIDENCE_BANDS, default=DEFAULT_CONFIDENCE) -> Column:
    """Confidence label from the number of distinct nights a price was seen."""
    n = _col(nights)
    expr = None
    for label, low, high in bands:
        cond = n.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
