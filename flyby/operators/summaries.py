"""Aggregates over bronze, silver, processed rows and current approaches.

All are single hash aggregations (partial aggregation before the shuffle, so
a hot key such as one hazard flag or one busy date costs one partial row per
map task), except the per-month top-k reports, which rely on Spark's
window-group-limit rewrite to keep only ten rows per month and map task before
the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.config import shared_root
from flyby.functions import month_of, null_if_nan, strict_date


def risk_summary(silver: DataFrame) -> DataFrame:
    """Per hazard flag (NULL its own group): mean velocity, mean diameter, listings.

    Means skip NULL but not NaN; ``total_objects`` counts non-NULL ids, repeats
    included -- a count of listings, not of distinct objects.
    """
    return silver.groupBy("is_hazardous").agg(
        F.avg("velocity_kms").alias("avg_velocity"),
        F.avg("avg_diameter_km").alias("avg_diameter"),
        F.count("id").alias("total_objects"))


def daily_trends(silver: DataFrame) -> DataFrame:
    """Rows per close-approach date string (NULL its own group)."""
    return (silver.groupBy("close_approach_date")
            .agg(F.count(F.lit(1)).alias("object_count")))


def risk_report(processed: DataFrame) -> DataFrame:
    """The local risk report: known flags only, means skip NULL and NaN.

    Column names follow the processed frame, so the count is named ``id``.
    """
    return (processed.where(F.col("is_hazardous").isNotNull())
            .groupBy("is_hazardous")
            .agg(F.avg(null_if_nan("velocity_km_s")).alias("velocity_km_s"),
                 F.avg(null_if_nan("est_diameter_km_min_avg")).alias("est_diameter_km_min_avg"),
                 F.count("id").alias("id"))
            .orderBy("is_hazardous"))


def daily_report(processed: DataFrame) -> DataFrame:
    """The local daily report: rows per known approach date, ascending."""
    return (processed.where(F.col("close_approach_date").isNotNull())
            .groupBy("close_approach_date")
            .agg(F.count(F.lit(1)).alias("object_count"))
            .orderBy("close_approach_date"))


def distinct_objects_per_day(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL ids and listings per known approach date."""
    return (bronze.where(F.col("close_approach_date").isNotNull())
            .groupBy("close_approach_date")
            .agg(F.countDistinct("id").alias("n_objects"),
                 F.count(F.lit(1)).alias("n_listings")))


def approx_distinct_objects_per_day(bronze: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per known approach date.

    Sketches merge map-side, so repeated listings and overlapping windows
    never inflate the estimate and no distinct id set is ever shuffled.
    """
    return (bronze.where(F.col("close_approach_date").isNotNull())
            .groupBy("close_approach_date")
            .agg(F.approx_count_distinct("id", rsd).alias("n_objects_estimate")))


def daily_hazard_share(current: DataFrame) -> DataFrame:
    """Per approach date: approaches, hazardous, unknown flag, hazardous share."""
    flag = F.col("is_hazardous")
    out = current.groupBy("close_approach_date").agg(
        F.count(F.lit(1)).alias("n_approaches"),
        F.count(F.when(flag, 1)).alias("n_hazardous"),
        F.count(F.when(flag.isNull(), 1)).alias("n_unknown"))
    known = F.col("n_approaches") - F.col("n_unknown")
    return out.withColumn(
        "hazardous_share",
        F.when(known > 0, F.col("n_hazardous").cast("double") / known))


def rolling_7day_trends(current: DataFrame) -> DataFrame:
    """Daily approaches and their trailing seven-day total over a full calendar.

    Each day's count is sent to the seven days it contributes to and summed
    there, so no window needs the whole series in one task.  The calendar has
    one row per day of the covered span.
    """
    shared_root(current.sparkSession)
    # One row per day, checkpointed: the span, the calendar and the spread
    # below all read it, and must not recompute the current approaches.
    daily = (current.select(strict_date("close_approach_date").alias("approach_date"))
             .where(F.col("approach_date").isNotNull())
             .groupBy("approach_date").agg(F.count(F.lit(1)).alias("n_approaches"))
             .checkpoint())
    span = daily.agg(F.min("approach_date").alias("lo"), F.max("approach_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("approach_date"))
    spread = (daily.select(F.explode(F.sequence(F.col("approach_date"),
                                                F.date_add("approach_date", 6))).alias("approach_date"),
                           "n_approaches")
              .groupBy("approach_date").agg(F.sum("n_approaches").alias("trailing_7d")))
    return (calendar.join(daily, "approach_date", "left")
            .join(spread, "approach_date", "left")
            .select("approach_date",
                    F.coalesce("n_approaches", F.lit(0)).cast("bigint").alias("n_approaches"),
                    F.coalesce("trailing_7d", F.lit(0)).cast("bigint").alias("trailing_7d")))


def monthly_risk_summary(current: DataFrame) -> DataFrame:
    """Per month and hazard flag: approaches, means and nearest miss."""
    return (current.withColumn("month", month_of("close_approach_date"))
            .groupBy("month", "is_hazardous")
            .agg(F.count(F.lit(1)).alias("n_approaches"),
                 F.avg(null_if_nan("velocity_kms")).alias("avg_velocity"),
                 F.avg(null_if_nan("avg_diameter_km")).alias("avg_diameter"),
                 F.min(null_if_nan("miss_distance_km")).alias("min_miss_km")))


def orbiting_body_summary(current: DataFrame) -> DataFrame:
    """Per orbited body: approaches, distinct objects, mean speed, nearest miss."""
    return current.groupBy("orbiting_body").agg(
        F.count(F.lit(1)).alias("n_approaches"),
        F.countDistinct("id").alias("n_objects"),
        F.avg(null_if_nan("velocity_kms")).alias("avg_velocity"),
        F.min(null_if_nan("miss_distance_km")).alias("min_miss_km"))


# Diameter classes in kilometres: (name, lower bound inclusive), ascending.
SIZE_CLASSES = (
    ("lt_0_01", None),
    ("0_01_0_05", 0.01),
    ("0_05_0_14", 0.05),
    ("0_14_0_5", 0.14),
    ("0_5_1", 0.5),
    ("ge_1", 1.0),
)


def size_class(diameter_km: str = "avg_diameter_km"):
    """The fixed diameter class of a value; ``unknown`` for NULL or NaN."""
    d = F.col(diameter_km)
    expr = F.when(d.isNull() | F.isnan(d), F.lit("unknown"))
    for name, lower in reversed(SIZE_CLASSES[1:]):
        expr = expr.when(d >= lower, F.lit(name))
    return expr.otherwise(F.lit(SIZE_CLASSES[0][0]))


def size_class_distribution(current: DataFrame) -> DataFrame:
    """Approaches, distinct objects and hazardous approaches per diameter class."""
    return (current.withColumn("size_class", size_class())
            .groupBy("size_class")
            .agg(F.count(F.lit(1)).alias("n_approaches"),
                 F.countDistinct("id").alias("n_objects"),
                 F.count(F.when(F.col("is_hazardous"), 1)).alias("n_hazardous")))


def magnitude_histogram(current: DataFrame, width: float = 0.5) -> DataFrame:
    """Approaches and hazardous approaches per absolute-magnitude bin."""
    mag = F.col("absolute_magnitude")
    return (current.where(mag.isNotNull())
            .withColumn("bin_start", (F.floor(mag / F.lit(width)) * F.lit(width)).cast("double"))
            .groupBy("bin_start")
            .agg(F.count(F.lit(1)).alias("n_approaches"),
                 F.count(F.when(F.col("is_hazardous"), 1)).alias("n_hazardous")))


def _top_per_month(current: DataFrame, value: str, descending: bool, k: int,
                   columns: list[str]) -> DataFrame:
    v = F.col(value)
    order = [v.desc() if descending else v.asc(), F.col("id").asc(),
             F.col("close_approach_date").asc()]
    w = Window.partitionBy("month").orderBy(*order)
    return (current.where(v.isNotNull() & ~F.isnan(v))
            .withColumn("month", month_of("close_approach_date"))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("month", "rank", *columns))


def closest_approaches_topk(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest approaches of each month (ties by id, then date)."""
    return _top_per_month(current, "miss_distance_km", False, k,
                          ["id", "asteroid_name", "close_approach_date", "miss_distance_km",
                           "velocity_kms", "is_hazardous"])


def fastest_approaches_topk(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest approaches of each month (ties by id, then date)."""
    return _top_per_month(current, "velocity_kms", True, k,
                          ["id", "close_approach_date", "velocity_kms", "miss_distance_km"])


def object_approach_profile(current: DataFrame) -> DataFrame:
    """Per object: approaches, first and last date, nearest miss, top speed, hazard."""
    return current.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_approaches"),
        F.min("close_approach_date").alias("first_approach_date"),
        F.max("close_approach_date").alias("last_approach_date"),
        F.min(null_if_nan("miss_distance_km")).alias("min_miss_km"),
        F.max(null_if_nan("velocity_kms")).alias("max_velocity_kms"),
        F.max("is_hazardous").alias("ever_hazardous"))
