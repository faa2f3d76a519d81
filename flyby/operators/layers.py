"""Flat layers derived from listings: bronze, silver, processed, relational.

Every function here is a single projection over the exploded listings, so a
whole chain from the file scan to silver runs in one stage with no exchange.
Values always come from position 0 of the approach list -- the first listed
approach, not the earliest or nearest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.functions import (
    decimal_text_to_double,
    digits_to_bigint,
    mean_diameter,
    strict_date,
)

BRONZE_COLUMNS = (
    "id", "asteroid_name", "absolute_magnitude", "diameter_km_min", "diameter_km_max",
    "close_approach_date", "velocity_kms", "miss_distance_km", "is_hazardous",
)
SILVER_COLUMNS = (
    "id", "asteroid_name", "absolute_magnitude", "close_approach_date", "velocity_kms",
    "miss_distance_km", "is_hazardous", "avg_diameter_km",
)
PROCESSED_COLUMNS = (
    "id", "name", "absolute_magnitude", "est_diameter_km_min_avg", "is_hazardous",
    "close_approach_date", "miss_distance_km", "velocity_km_s", "orbiting_body",
)
RELATIONAL_COLUMNS = PROCESSED_COLUMNS


def first_approach(rec: Column | str = "rec") -> Column:
    """Element 0 of the record's approach list; NULL when the list is NULL or empty."""
    rec = F.col(rec) if isinstance(rec, str) else rec
    return F.get(rec.getField("close_approach_data"), 0)


def bronze_columns(rec: Column | str = "rec") -> list[Column]:
    """The nine bronze columns of a parsed record, in table order."""
    rec = F.col(rec) if isinstance(rec, str) else rec
    km = rec.getField("estimated_diameter").getField("kilometers")
    first = first_approach(rec)
    return [
        rec.getField("id").alias("id"),
        rec.getField("name").alias("asteroid_name"),
        rec.getField("absolute_magnitude_h").alias("absolute_magnitude"),
        km.getField("estimated_diameter_min").alias("diameter_km_min"),
        km.getField("estimated_diameter_max").alias("diameter_km_max"),
        first.getField("close_approach_date").alias("close_approach_date"),
        decimal_text_to_double(
            first.getField("relative_velocity").getField("kilometers_per_second")
        ).alias("velocity_kms"),
        decimal_text_to_double(
            first.getField("miss_distance").getField("kilometers")
        ).alias("miss_distance_km"),
        rec.getField("is_potentially_hazardous_asteroid").alias("is_hazardous"),
    ]


def to_bronze(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows (one per listing), optionally preceded by ``keep`` columns."""
    return listings.select(*keep, *bronze_columns("rec"))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Replace the diameter range by its midpoint ``avg_diameter_km`` (last column).

    Any other column passes through in its place; nothing is filtered.
    """
    return (bronze
            .withColumn("avg_diameter_km", mean_diameter("diameter_km_min", "diameter_km_max"))
            .drop("diameter_km_min", "diameter_km_max"))


def to_processed(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine-column processed frame of the local export.

    The miss distance stays as the original text and the orbited body is kept.
    """
    rec = F.col("rec")
    km = rec.getField("estimated_diameter").getField("kilometers")
    first = first_approach(rec)
    return listings.select(
        *keep,
        rec.getField("id").alias("id"),
        rec.getField("name").alias("name"),
        rec.getField("absolute_magnitude_h").alias("absolute_magnitude"),
        mean_diameter(km.getField("estimated_diameter_min"),
                      km.getField("estimated_diameter_max")).alias("est_diameter_km_min_avg"),
        rec.getField("is_potentially_hazardous_asteroid").alias("is_hazardous"),
        first.getField("close_approach_date").alias("close_approach_date"),
        first.getField("miss_distance").getField("kilometers").alias("miss_distance_km"),
        decimal_text_to_double(
            first.getField("relative_velocity").getField("kilometers_per_second")
        ).alias("velocity_km_s"),
        first.getField("orbiting_body").alias("orbiting_body"),
    )


def to_relational(processed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Coerce processed rows to the relational types and list failed conversions.

    ``cast_errors`` names, in column order, every non-NULL value of ``id``,
    ``close_approach_date`` or ``miss_distance_km`` that does not convert; it
    is empty when all convert.
    """
    id_ = digits_to_bigint("id")
    date = strict_date("close_approach_date")
    dist = decimal_text_to_double("miss_distance_km")

    def failed(src: str, converted: Column) -> Column:
        return F.when(F.col(src).isNotNull() & converted.isNull(), F.lit(src))

    errors = F.filter(
        F.array(failed("id", id_), failed("close_approach_date", date),
                failed("miss_distance_km", dist)),
        lambda x: x.isNotNull())
    return processed.select(
        *keep,
        id_.alias("id"), "name", "absolute_magnitude", "est_diameter_km_min_avg",
        "is_hazardous", date.alias("close_approach_date"), dist.alias("miss_distance_km"),
        "velocity_km_s", "orbiting_body", errors.alias("cast_errors"))


def all_approaches(listed: DataFrame, keep: tuple[str, ...] = ("payload_id", "feed_date", "pos")
                   ) -> DataFrame:
    """One row per element of every record's approach list, with ``approach_pos``."""
    rec = F.col("rec")
    return (listed.select(*keep, rec.getField("id").alias("id"),
                          F.posexplode(rec.getField("close_approach_data"))
                          .alias("approach_pos", "a"))
            .select(*keep, "approach_pos", "id",
                    F.col("a.close_approach_date").alias("close_approach_date"),
                    decimal_text_to_double(F.col("a.relative_velocity.kilometers_per_second"))
                    .alias("velocity_kms"),
                    decimal_text_to_double(F.col("a.miss_distance.kilometers"))
                    .alias("miss_distance_km"),
                    F.col("a.orbiting_body").alias("orbiting_body")))


def nearest_approach_per_object(approaches: DataFrame) -> DataFrame:
    """Per id, its nearest approach over every listed approach.

    Ties go to the earliest date, then orbiting body, then least velocity
    (NULLs last); ``n_approach_dates`` counts the id's distinct dates.
    """
    miss = F.col("miss_distance_km")
    rows = approaches.where(F.col("id").isNotNull() & miss.isNotNull() & ~F.isnan(miss))

    def nulls_last(c: str) -> Column:
        return F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value"))

    order = F.struct(miss.alias("m"), nulls_last("close_approach_date").alias("d"),
                     nulls_last("orbiting_body").alias("b"), nulls_last("velocity_kms").alias("v"))
    best = F.min_by(F.struct("close_approach_date", "orbiting_body", "miss_distance_km",
                             "velocity_kms"), order)
    return (rows.groupBy("id")
            .agg(best.alias("b"), F.countDistinct("close_approach_date").alias("n_approach_dates"))
            .select("id", "b.close_approach_date", "b.orbiting_body", "b.miss_distance_km",
                    "b.velocity_kms", "n_approach_dates"))
