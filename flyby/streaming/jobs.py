"""Streaming jobs over landed payloads.

* :func:`incremental_bronze_append` appends each new good document's bronze
  rows exactly once, tagged with document, date key and list position.
* :func:`snapshot_refresh` keeps the published layers equal to the newest
  good snapshot; older snapshots that land late never replace newer ones.
* :func:`daily_objects` keeps a running count of distinct objects per date.
* :func:`new_objects` emits each object the first time a snapshot lists it.
* :func:`hazard_alerts` alerts once per close hazardous approach.

All run under a checkpoint and resume after a stop without loss or
duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.operators import feed, layers
from flyby.plans import medallion
from flyby.streaming.common import earlier_batches, run_available, write_batch

# 0.05 astronomical units in kilometres.
DEFAULT_MAX_MISS_KM = 7479893.535


def _new_payloads(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Payloads of this batch not processed by an earlier batch, once each."""
    spark = batch.sparkSession
    fresh = feed.distinct_payloads(batch)
    seen = earlier_batches(spark, seen_path, batch_id, ["payload_id"])
    if seen is not None:
        fresh = fresh.join(seen, "payload_id", "left_anti")
    return fresh


def incremental_bronze_append(stream: DataFrame, out_root: str, checkpoint: str):
    """Append bronze rows of each newly arrived good document; quarantine the rest.

    Output folders under ``out_root``: ``bronze`` (payload_id, feed_date,
    pos and the bronze columns), ``quarantine`` (payload_id, reason) and
    ``payloads`` (every processed payload id).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_payloads(batch, f"{out_root}/payloads", batch_id)
        classified = feed.classify_payloads(fresh, dedupe=False).drop("body").persist()
        try:
            good = classified.where(F.col("reason").isNull())
            rows = layers.to_bronze(feed.listings(good), keep=("payload_id", "feed_date", "pos"))
            write_batch(rows, f"{out_root}/bronze", batch_id)
            write_batch(classified.where(F.col("reason").isNotNull()).select("payload_id", "reason"),
                        f"{out_root}/quarantine", batch_id)
            write_batch(classified.select("payload_id"), f"{out_root}/payloads", batch_id)
        finally:
            classified.unpersist()

    return run_available(stream.writeStream.foreachBatch(process), checkpoint)


def snapshot_refresh(stream: DataFrame, t: medallion.LayerTables, state_root: str,
                     checkpoint: str, fmt: str = "parquet"):
    """Rebuild the published layers whenever a newer good snapshot arrives.

    "Newer" orders by run date, then landing time, then payload id.  The key
    of the published snapshot is kept in ``state_root/published``; unusable
    snapshots are recorded in ``state_root/skipped``.
    """
    published_path = f"{state_root}/published"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = feed.classify_payloads(batch).drop("body").persist()
        try:
            write_batch(classified.where(F.col("reason").isNotNull())
                        .select("payload_id", "reason").distinct(),
                        f"{state_root}/skipped", batch_id)
            best = (classified.where(F.col("reason").isNull())
                    .agg(F.max_by(F.struct("run_date", "landed_at", "payload_id"),
                                  F.struct("run_date", "landed_at", "payload_id")).alias("k"))
                    .first()["k"])
        finally:
            classified.unpersist()
        if best is None:
            return
        key = (best["run_date"], best["landed_at"], best["payload_id"])
        current = earlier_batches(spark, published_path, batch_id + 1,
                                  ["run_date", "landed_at", "payload_id"])
        if current is not None:
            row = current.agg(F.max(F.struct("run_date", "landed_at", "payload_id")).alias("k")).first()["k"]
            if row is not None and (row["run_date"], row["landed_at"], row["payload_id"]) >= key:
                return
        docs = feed.good_documents(batch.where(F.col("payload_id") == F.lit(key[2])))
        medallion.run_medallion(docs, t, fmt)
        marker = spark.createDataFrame([key], "run_date date, landed_at timestamp, payload_id bigint")
        write_batch(marker, published_path, batch_id)

    return run_available(stream.writeStream.foreachBatch(process), checkpoint)


def daily_objects(stream: DataFrame, out_path: str, checkpoint: str):
    """Running count of distinct ids per approach date, over the whole stream.

    (date, id) pairs are de-duplicated in the state store, then counted per
    date; each trigger replaces the result table with the complete counts.
    """
    docs = feed.parse_documents(stream, landed_only=True).where(F.col("neo").isNotNull())
    pairs = (layers.to_bronze(feed.listings(docs))
             .where(F.col("close_approach_date").isNotNull() & F.col("id").isNotNull())
             .select("close_approach_date", "id")
             .dropDuplicates(["close_approach_date", "id"]))
    counts = pairs.groupBy("close_approach_date").agg(F.count(F.lit(1)).alias("n_objects"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return run_available(counts.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def _first_seen(stream: DataFrame, out_path: str, checkpoint: str, keys: list[str],
                select_rows, order_cols: list[str], out_cols: list[str]):
    """Emit one row per key the first time any arriving document shows it."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = feed.good_documents(batch, landed_only=True)
        rows = select_rows(docs)
        values = [c for c in out_cols if c not in keys]
        first = (rows.groupBy(*keys)
                 .agg(F.min_by(F.struct(*values), F.struct(*order_cols)).alias("v"))
                 .select(*keys, *[F.col("v")[c].alias(c) for c in values]))
        seen = earlier_batches(spark, out_path, batch_id, keys)
        if seen is not None:
            first = first.join(seen, keys, "left_anti")
        write_batch(first.select(*out_cols), out_path, batch_id)

    return run_available(stream.writeStream.foreachBatch(process), checkpoint)


def new_objects(stream: DataFrame, out_path: str, checkpoint: str):
    """``id, first_payload_id, first_landed_at, first_feed_date`` per new id."""
    def rows(docs: DataFrame) -> DataFrame:
        return (feed.listings(docs, keep=("payload_id", "landed_at"))
                .select(F.col("rec.id").alias("id"), F.col("payload_id").alias("first_payload_id"),
                        F.col("landed_at").alias("first_landed_at"),
                        F.col("feed_date").alias("first_feed_date"))
                .where(F.col("id").isNotNull()))

    return _first_seen(stream, out_path, checkpoint, ["id"], rows,
                       ["first_landed_at", "first_payload_id", "first_feed_date"],
                       ["id", "first_payload_id", "first_landed_at", "first_feed_date"])


def hazard_alerts(stream: DataFrame, out_path: str, checkpoint: str,
                  max_miss_km: float = DEFAULT_MAX_MISS_KM):
    """One alert per (id, date) of a hazardous approach within ``max_miss_km``."""
    def rows(docs: DataFrame) -> DataFrame:
        miss = F.col("miss_distance_km")
        b = layers.to_bronze(feed.listings(docs, keep=("payload_id", "landed_at")),
                             keep=("payload_id", "landed_at", "feed_date", "pos"))
        return b.where(F.col("id").isNotNull() & F.col("close_approach_date").isNotNull()
                       & (F.col("is_hazardous") == F.lit(True)) & miss.isNotNull() & ~F.isnan(miss)
                       & (miss <= F.lit(max_miss_km)))

    return _first_seen(stream, out_path, checkpoint, ["id", "close_approach_date"], rows,
                       ["landed_at", "payload_id", "feed_date", "pos"],
                       ["id", "close_approach_date", "payload_id", "landed_at",
                        "miss_distance_km", "velocity_kms"])
