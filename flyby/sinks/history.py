"""The stored approach history: one current row per (id, approach date).

A merge reads the stored rows, adds the new listings, keeps the newest
version of every key and writes the result to a new version folder, then
points the catalog table at it.  The winning listing's document, fetch time,
date key and list position are stored with each row, so merging the same
snapshot again, merging snapshots in another order, or merging everything at
once all give the same table.  Rejected listings (NULL id, bad date) are
appended to a quarantine folder, each once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import stored
from flyby.operators import history


def merge_into_history(listed: DataFrame, root: str, name: str | None = None) -> DataFrame:
    """Merge silver listings (``history.silver_listings``) into the table ``name``.

    Creates the table under ``root`` on first use.  Returns the history read
    back, without the bookkeeping ``feed_date`` and ``pos`` columns.
    """
    spark = listed.sparkSession
    name = name or f"approach_history_{uuid.uuid4().hex[:10]}"
    exists = spark.catalog.tableExists(name)
    new_rows, rejected = history.current_approaches(listed, keep_place=True)
    if exists:
        merged_input = spark.table(name).unionByName(new_rows)
        merged, _ = history.current_approaches(merged_input, keep_place=True)
    else:
        merged = new_rows
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(version)
    point_to(spark, name, version)
    if exists:
        place = ["payload_id", "feed_date", "pos"]
        known = spark.read.schema(rejected.schema).parquet(f"{root.rstrip('/')}/rejected").select(place)
        rejected = rejected.join(known, place, "left_anti")
    rejected.write.mode("append").parquet(f"{root.rstrip('/')}/rejected")
    return spark.table(name).drop("feed_date", "pos")


def withdraw_documents(listed: DataFrame, withdrawn: Column, root: str, name: str) -> DataFrame:
    """Take faulty documents back out of the history table ``name``; return the approaches this changed.

    ``listed`` are the silver listings of all documents, and ``withdrawn`` says
    of each whether its document goes.  An approach that showed a withdrawn version
    gets its best remaining one (``restored``) or leaves the history (``removed``).
    The documents are recorded under ``root``.  Both histories come from one
    pass over the listings.
    """
    keys = ["id", "close_approach_date"]
    values = [c for c in (*history.CURRENT_COLUMNS, "feed_date", "pos") if c not in keys]
    order = history.newest_first_order()
    # Versions without an order are passed over.
    best = stored(listed.where(history.is_mergeable()).groupBy(*keys).agg(
        F.min_by(F.struct(*values, withdrawn.alias("withdrawn")), order).alias("before"),
        F.min_by(F.struct(*values), F.when(~withdrawn, order)).alias("after")), "best-versions")
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    best.where("after IS NOT NULL").select(*keys, "after.*").write.parquet(version)
    changed = best.where("before.withdrawn")
    changed.select(F.col("before.payload_id").alias("payload_id")).distinct().write.mode("append").parquet(
        f"{root.rstrip('/')}/withdrawn")
    point_to(listed.sparkSession, name, version)
    return changed.select(*keys, F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("outcome"),
                          F.col("before.payload_id").alias("withdrawn_payload_id"),
                          F.col("after.payload_id").alias("restored_payload_id"))


def point_to(spark: SparkSession, name: str, folder: str) -> None:
    """Make the catalog table ``name`` show the Parquet files of ``folder``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
