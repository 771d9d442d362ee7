"""redeemscope: value hotel loyalty points at scale with Spark DataFrames.

The library turns landed hotel-search responses and KML property catalogues into
typed tables, normalises prices, places and phone numbers, links rates to
properties, removes price outliers and ranks properties by the cash value a
loyalty point buys (cents per point).

Layout:

* ``functions``  - Column -> Column helpers (phone key, city key, rounding, ...)
* ``sources``    - readers and writers (landed JSON responses, KML, CSV, tables)
* ``operators``  - DataFrame -> DataFrame steps of the valuation pipeline
* ``plans``      - whole jobs that read a folder of tables and return a result
* ``streaming``  - Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
