"""CSV export and import of the flat rate table.

Options are chosen so that every value survives a round trip: fields are
quoted when needed with doubled quotes, embedded line breaks are allowed,
surrounding spaces are kept and only empty fields read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemscope.schemas import RATE_SCHEMA

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

#: A field may hold line breaks, so one task reads a whole file; files stay small.
ROWS_PER_FILE = 250_000

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header line."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema=RATE_SCHEMA) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` under a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
