"""The approach history and its daily figures, kept current as raw files land.

Files come one document each, in any order and possibly again.  A document is
merged by when it was fetched, not by when it landed, so late ones never override
newer versions.  The figures of a date come from the merged rows of its month,
which a batch has at hand anyway; nothing else of the history is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import apply_required_conf, stored
from flyby.operators import feed, history
from flyby.sinks.monthly import MonthlyStore, month_of
from flyby.streaming.common import run_available, write_batch

# Each batch rewrites the months it touches, so a backlog is merged in few large ones.
FILES_PER_BATCH = 10_000
FILE_COLUMNS = ("source_file", "payload_id", "fetched_at", "http_status")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# What the figures are made from.
DATED = "close_approach_date string, is_hazardous boolean, velocity_kms double, avg_diameter_km double"


def daily_figures(current: DataFrame) -> DataFrame:
    """Per approach date and hazard flag: approaches, mean velocity and mean diameter, skipping NULL and NaN."""
    def mean(column: str) -> F.Column:
        return F.avg(F.nanvl(column, F.lit(None).cast("double")))

    return current.groupBy("close_approach_date", "is_hazardous").agg(
        F.count(F.lit(1)).alias("n_approaches"), mean("velocity_kms").alias("avg_velocity"), mean("avg_diameter_km").alias("avg_diameter"))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders; by default Spark starts one per folder, which takes longer than reading the files."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def landed_files(spark: SparkSession, landing_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Whole files as a stream, with the payload id and fetch time that ``land_each`` put into their paths."""
    with few_listing_tasks(spark):
        files = (spark.readStream.option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", files_per_batch).text(landing_root, wholetext=True))
    path = F.col("_metadata.file_path")
    return files.select(
        F.col("value").alias("body"), path.alias("source_file"), F.lit(200).alias("http_status"),
        F.regexp_extract(path, r"payload_id=(-?\d+)/", 1).cast("bigint").alias("payload_id"),
        F.timestamp_micros(F.regexp_extract(path, r"fetched_micros=(-?\d+)/", 1).cast("bigint")).alias("fetched_at"))


def merge_listings(listed: DataFrame, store: MonthlyStore, number: int) -> None:
    """Merge silver listings into the store's ``history`` and bring the ``figures`` of their months up to date."""
    spark = listed.sparkSession
    columns = (*history.CURRENT_COLUMNS, "feed_date", "pos")
    new = stored(history.newest_versions(listed.where(history.is_mergeable()), ["id", "close_approach_date"], columns)
                 .withColumn("month", month_of("close_approach_date")), "new-versions")
    months = {row["month"] for row in new.select("month").distinct().collect()}
    if not months:
        return
    old = store.read(spark, "history", number, months)
    rows = new.drop("month") if old is None else old.unionByName(new.drop("month"))
    merged = stored(history.newest_versions(rows, ["id", "close_approach_date"], columns), "merged-months")
    with_month = {name: df.withColumn("month", month_of("close_approach_date"))
                  for name, df in (("history", merged), ("figures", daily_figures(merged)))}
    store.write(with_month, months, number)


def live_history(files: DataFrame, store: MonthlyStore, checkpoint: str):
    """Merge every file of a ``landed_files`` stream; files without a good document go to ``unusable`` with the reason."""
    def process(batch: DataFrame, number: int) -> None:
        apply_required_conf(batch.sparkSession)
        neo = F.col("parsed.near_earth_objects")
        # Of a good document only its listings are stored, of any other one its body.
        docs = (batch.select(*FILE_COLUMNS, "body", F.explode(F.array(feed.parse_body("body"))).alias("parsed"))
                .select(*FILE_COLUMNS, F.when(neo.isNull(), F.col("body")).alias("body"), neo.alias("neo")))
        listed = stored(history.silver_listings(docs, outer=True, keep=(*FILE_COLUMNS, "body")), "listings")
        unusable = listed.where("body IS NOT NULL").withColumn("neo", F.lit(None)).withColumn("reason", feed.quarantine_reason())
        write_batch(unusable.select("source_file", "reason"), f"{store.root}/unusable", number)
        merge_listings(listed, store, number)

    with few_listing_tasks(files.sparkSession):
        return run_available(files.writeStream.foreachBatch(process), checkpoint)
