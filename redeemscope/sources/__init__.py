"""Readers and writers: landed JSON responses, KML catalogues, CSV, Parquet tables."""

from redeemscope.sources.tables import Tables, read_table
from redeemscope.sources.responses import decode_responses, scan_offer_responses, response_status
from redeemscope.sources.kml import scan_placemarks
from redeemscope.sources.csv import read_csv, write_csv

__all__ = [
    "Tables",
    "read_table",
    "decode_responses",
    "scan_offer_responses",
    "response_status",
    "scan_placemarks",
    "read_csv",
    "write_csv",
]
