"""Reading the input tables and joining small lookups safely."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from redeemscope import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``, under its declared schema
    when it is one of the input tables."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = schemas.INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """The collection of input tables found in one folder.

    All tables are lazy scans. The five lookups are small, but they are not
    hinted: the planner broadcasts a join side only when its estimated size
    (from the Parquet file sizes) is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffled
    join. How finely a table is split follows ``spark.sql.files.maxPartitionBytes``.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    # Large inputs -----------------------------------------------------------
    @cached_property
    def rate_quotes(self) -> DataFrame:
        return self.read("rate_quotes").select(*schemas.RATE_COLUMNS)

    @cached_property
    def offer_responses(self) -> DataFrame:
        return self.read("offer_responses")

    @cached_property
    def kml_exports(self) -> DataFrame:
        return self.read("kml_exports")

    # Lookups ----------------------------------------------------------------
    @cached_property
    def award_chart(self) -> DataFrame:
        return self.read("award_chart")

    @cached_property
    def brand_chains(self) -> DataFrame:
        return self.read("brand_chains")

    @cached_property
    def search_regions(self) -> DataFrame:
        return self.read("search_regions")

    @cached_property
    def currency_rates(self) -> DataFrame:
        return self.read("currency_rates")

    @cached_property
    def excluded_hotels(self) -> DataFrame:
        return self.read("excluded_hotels")
