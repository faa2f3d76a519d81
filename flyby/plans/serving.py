"""Answering BI clients from the published tables.

Clients either send SQL with named parameters, or call the named table functions
that :func:`register_reports` defines in their session::

    SELECT * FROM closest_approaches(DATE'2024-06-01', DATE'2024-06-30', 1000000)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyby.plans.medallion import LayerTables

# Name, parameters and query of each report; {silver} and {daily_trends} stand for the published tables.
REPORTS = {
    "closest_approaches": (
        "first_date DATE, last_date DATE, max_miss_km DOUBLE",
        """SELECT id, asteroid_name, try_to_date(close_approach_date, 'yyyy-MM-dd') AS approach_date, miss_distance_km, velocity_kms
           FROM {silver} WHERE close_approach_date BETWEEN date_format(first_date, 'yyyy-MM-dd') AND date_format(last_date, 'yyyy-MM-dd')
           AND miss_distance_km <= max_miss_km"""),
    "object_history": (
        "object_id STRING",
        """SELECT close_approach_date, miss_distance_km, velocity_kms, is_hazardous FROM {silver} WHERE id = object_id"""),
    "busiest_dates": (
        "min_objects BIGINT",
        """SELECT close_approach_date, object_count FROM {daily_trends} WHERE object_count >= min_objects"""),
}


def query_tables(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run client SQL; values are passed as named parameters, never as part of the text."""
    return spark.sql(sql, args=args or {})


def register_reports(spark: SparkSession, t: LayerTables) -> None:
    """Define the reports as table functions of this session, over one set of published tables.

    Their filters reach the scan of the table, as those of any query do.
    """
    for name, (parameters, query) in REPORTS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE "
                  f"RETURN {query.format(silver=t.silver, daily_trends=t.daily_trends)}")
