"""Reading the input tables of a folder.

Each table is one Parquet data set named ``<folder>/<table>.parquet``.  Reads
are lazy; column pruning and filters applied later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def feed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_payloads")


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backfill_requests")


def stored_approaches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_approaches")
