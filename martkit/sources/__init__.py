"""Readers: raw source tables, delimited and JSON-lines files, parquet in place and JDBC."""

from martkit.sources.files import csv_load, jsonl_load, packaged_seed, parquet_scan, seed_load
from martkit.sources.tables import RAW_SCHEMAS, read_raw

__all__ = ["RAW_SCHEMAS", "csv_load", "jsonl_load", "packaged_seed", "parquet_scan",
           "read_raw", "seed_load"]
