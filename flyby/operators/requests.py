"""Backfill requests: windows to fetch, request audits and the fetch plan.

A request names either a run date (fetch the eight dates before it) or a
date range, which is cut into consecutive windows of at most eight dates --
the size of one feed request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DATES = 8


def request_windows(requests: DataFrame, window_dates: int = WINDOW_DATES
                    ) -> tuple[DataFrame, DataFrame]:
    """Cut requests into fetch windows.

    Returns ``(windows, rejected)``: ``request_id, start_date, end_date`` with
    dates as yyyy-MM-dd text, and ``request_id, reason`` for requests that give
    no window.  A range wins over a run date given with it.
    """
    s, e, r = F.col("start_date"), F.col("end_date"), F.col("run_date")
    has_range = s.isNotNull() & e.isNotNull()
    kind = (F.when(has_range & (s <= e), F.lit("range"))
            .when(has_range, F.lit("end_before_start"))
            .when(r.isNotNull(), F.lit("run_date"))
            .otherwise(F.lit("no_dates")))
    tagged = requests.select("request_id", "run_date", "start_date", "end_date", kind.alias("kind"))
    step = F.expr(f"INTERVAL {window_dates} DAYS")
    ranges = (tagged.where(F.col("kind") == "range")
              .select("request_id", "end_date",
                      F.explode(F.sequence(s, e, step)).alias("w_start"))
              .select("request_id", "w_start",
                      F.least(F.date_add("w_start", window_dates - 1), e).alias("w_end")))
    runs = (tagged.where(F.col("kind") == "run_date")
            .select("request_id", F.date_sub(r, window_dates).alias("w_start"),
                    F.date_sub(r, 1).alias("w_end")))
    windows = ranges.unionByName(runs).select(
        "request_id",
        F.date_format("w_start", "yyyy-MM-dd").alias("start_date"),
        F.date_format("w_end", "yyyy-MM-dd").alias("end_date"))
    rejected = (tagged.where(F.col("kind").isin("no_dates", "end_before_start"))
                .select("request_id", F.col("kind").alias("reason")))
    return windows, rejected


def request_audit(requests: DataFrame) -> DataFrame:
    """``request_id, problem, duplicate_of`` for requests with a problem.

    Duplicates are found by grouping on the three date fields (NULL equals
    NULL); the earliest request of a group is the original of all the others.
    """
    s, e, r = F.col("start_date"), F.col("end_date"), F.col("run_date")
    no_dates = (r.isNull() & s.isNull() & e.isNull()) | (r.isNull() & (s.isNull() != e.isNull()))
    simple = requests.select(
        "request_id",
        F.explode(F.array(
            F.when(no_dates, F.lit("no_dates")),
            F.when(s.isNotNull() & e.isNotNull() & (e < s), F.lit("end_before_start")))
        ).alias("problem")).where(F.col("problem").isNotNull()).select(
        "request_id", "problem", F.lit(None).cast("bigint").alias("duplicate_of"))
    keys = ["run_date", "start_date", "end_date"]
    asked = requests.where(r.isNotNull() | s.isNotNull() | e.isNotNull())
    originals = (asked.groupBy(*keys)
                 .agg(F.min_by("request_id", F.struct("requested_at", "request_id"))
                      .alias("duplicate_of")))
    dups = (asked.join(originals, [asked[k].eqNullSafe(originals[k]) for k in keys])
            .where(F.col("request_id") != F.col("duplicate_of"))
            .select("request_id", F.lit("duplicate").alias("problem"), "duplicate_of"))
    return simple.unionByName(dups)


def backfill_plan(windows: DataFrame, covered: DataFrame) -> DataFrame:
    """Distinct requested windows that no good landed document covers yet.

    ``covered`` holds ``start_date, end_date`` of good landed documents.
    """
    missing = windows.join(covered.select("start_date", "end_date").distinct(),
                           ["start_date", "end_date"], "left_anti")
    return (missing.groupBy("start_date", "end_date")
            .agg(F.countDistinct("request_id").alias("n_requests"),
                 F.min("request_id").alias("first_request_id")))
