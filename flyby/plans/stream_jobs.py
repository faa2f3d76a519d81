"""Streaming jobs run over the feed_payloads table of a folder.

Each job reads the table as a file stream, processes everything available
under a fresh checkpoint, and returns its sink read back.  In production the
same streaming functions run continuously over the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import apply_required_conf, new_work_dir
from flyby.operators import feed
from flyby.plans import medallion
from flyby.sinks import landing
from flyby.sinks.monthly import MonthlyStore
from flyby.sources import tables
from flyby.sources.tables import table_path
from flyby.streaming import jobs as streams
from flyby.streaming import live_history
from flyby.streaming.common import payload_stream, read_sink


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    # As a pattern the path may be one file or a folder of part files.
    return payload_stream(spark, table_path(tables_dir, "feed_payloads") + "*")


def incremental_bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "bronze-stream")
    streams.incremental_bronze_append(_stream(spark, tables_dir), root, f"{root}/_checkpoint")
    return read_sink(spark, f"{root}/bronze").withColumn("pos", F.col("pos").cast("int"))


def snapshot_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = medallion.LayerTables.fresh(spark, "refresh-stream")
    streams.snapshot_refresh(_stream(spark, tables_dir), t, f"{t.root}/_state",
                             f"{t.root}/_checkpoint")
    return spark.table(t.daily_trends)


def streaming_daily_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "daily-objects-stream")
    streams.daily_objects(_stream(spark, tables_dir), f"{root}/counts", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/counts")


def streaming_new_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "new-objects-stream")
    streams.new_objects(_stream(spark, tables_dir), f"{root}/objects", f"{root}/_checkpoint")
    return read_sink(spark, f"{root}/objects")


def streaming_hazard_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "hazard-alerts-stream")
    streams.hazard_alerts(_stream(spark, tables_dir), f"{root}/alerts", f"{root}/_checkpoint")
    return read_sink(spark, f"{root}/alerts")


def live_history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed files into the approach history as they arrive; return the daily figures of the history."""
    landing_root, store = new_work_dir(spark, "landing"), MonthlyStore(new_work_dir(spark, "live-history"))
    landed = tables.feed_payloads(spark, tables_dir).where("http_status = 200 AND landed_at IS NOT NULL AND body IS NOT NULL")
    landing.land_each(feed.distinct_payloads(landed), landing_root)
    live_history.live_history(live_history.landed_files(spark, landing_root), store, new_work_dir(spark, "checkpoint"))
    figures = store.read(spark, "figures")
    return live_history.daily_figures(spark.createDataFrame([], live_history.DATED)) if figures is None else figures
