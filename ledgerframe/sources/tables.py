"""Stored tables of the collection, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listings", "listing_pages", "captures", "statement_rows",
    "attempts", "failure_lines", "proxy_probes",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(folder, name))
