"""Seeded, reproducible date sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def sampled_date(draw: Column, seed: str, start: dt.date, end: dt.date) -> Column:
    """Check-in date for draw number ``draw``.

    ``start + (h mod D)`` days, where ``D`` is the inclusive day count from
    ``start`` to ``end`` and ``h`` is the first eight hex digits of
    ``md5(seed + ':' + draw)`` read as an unsigned number. Draws are
    independent, so dates may repeat.
    """
    days = (end - start).days + 1
    digest = F.md5(F.concat(F.lit(seed), F.lit(":"), draw.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.date_add(F.lit(start), F.pmod(h, F.lit(days)).cast("int"))
