"""The dashboard's star schema: objects, calendar dates, and a fact row per approach.

Every approach of an object shows the same name, size and hazard flag, those
of its most recently fetched version, so a filter on them never splits an
object.  The calendar has no gaps, so charts show days without approaches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import new_work_dir, unique_table_name
from flyby.functions import strict_date
from flyby.operators.history import ATTRIBUTES
from flyby.sinks.tables import publish_table


class UnmatchedFacts(RuntimeError):
    """Fact rows refer to an object or a date that its dimension lacks or repeats."""


@dataclass(frozen=True)
class StarTables:
    """Catalog names of the three tables, and the folder that holds them."""

    root: str
    objects: str
    dates: str
    approaches: str

    @staticmethod
    def fresh(spark: SparkSession) -> "StarTables":
        return StarTables(new_work_dir(spark, "star-schema"), *map(unique_table_name, ("dim_object", "dim_date", "fact_approach")))


def object_dimension(current: DataFrame) -> DataFrame:
    """One row per id with the attributes of its newest current approach; a NULL there stays NULL."""
    newest = F.max_by(F.struct(*ATTRIBUTES), F.struct("fetched_at", "payload_id", "close_approach_date"))
    return current.groupBy("id").agg(newest.alias("v")).select("id", *(F.col("v")[c].alias(c) for c in ATTRIBUTES))


def date_dimension(current: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last approach."""
    day = strict_date("close_approach_date")
    days = (current.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("approach_date")))
    return days.select("approach_date", F.year("approach_date").alias("year"), F.month("approach_date").alias("month"),
                       F.weekofyear("approach_date").alias("iso_week"), F.date_format("approach_date", "EEEE").alias("weekday"))


def approach_fact(current: DataFrame) -> DataFrame:
    return current.select("id", strict_date("close_approach_date").alias("approach_date"), "velocity_kms",
                          "miss_distance_km", "orbiting_body")


def check_references(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise :class:`UnmatchedFacts` unless every fact row finds exactly one row of the dimension."""
    repeated = dimension.groupBy(key).count().where("count > 1").select(key)
    missing = facts.select(key).join(dimension.select(key), key, "left_anti")
    wrong = missing.unionByName(repeated).limit(3).collect()
    if wrong:
        raise UnmatchedFacts(f"{key} missing or repeated in its dimension, e.g. {', '.join(str(r[0]) for r in wrong)}")


def publish(current: DataFrame, t: StarTables, fmt: str = "parquet") -> DataFrame:
    """Publish the star schema of current approaches; return the fact joined to both dimensions.

    ``current`` is read three times and should be a stored table.
    """
    objects = publish_table(object_dimension(current), t.objects, f"{t.root}/{t.objects}", fmt)
    dates = publish_table(date_dimension(current), t.dates, f"{t.root}/{t.dates}", fmt)
    facts = publish_table(approach_fact(current), t.approaches, f"{t.root}/{t.approaches}", fmt)
    check_references(facts, objects, "id")
    check_references(facts, dates, "approach_date")
    return (facts.join(objects, "id").join(dates, "approach_date")
            .select("id", "approach_date", *ATTRIBUTES, "velocity_kms", "miss_distance_km", "orbiting_body"))
