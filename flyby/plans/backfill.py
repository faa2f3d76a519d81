"""One backfill run: fetch windows, land them, merge them into the history, report.

A ledger table keeps the outcome of every window, so the next run asks only for
windows that have no landed document yet.  The run's steps are stored as they
are done, and each can be repeated: a run that was stopped is simply started again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import new_work_dir, stored, unique_table_name
from flyby.operators import feed, history, requests
from flyby.sinks.history import merge_into_history
from flyby.sources import fetch, landed

REPORT_COLUMNS = ("start_date", "end_date", "outcome", "n_approaches", "n_new", "n_revised")
# What makes a version of an approach differ from another; where it was read does not.
COMPARED = tuple(c for c in history.CURRENT_COLUMNS
                 if c not in ("id", "close_approach_date", "payload_id", "fetched_at"))


@dataclass(frozen=True)
class BackfillStore:
    """Where a backfill keeps its landed files (a folder per run), its ledger and the approach history."""

    landing: str
    history_root: str
    history: str
    ledger_root: str
    ledger: str

    @staticmethod
    def fresh(spark: SparkSession) -> "BackfillStore":
        return BackfillStore(new_work_dir(spark, "backfill-landing"), new_work_dir(spark, "history"),
                             unique_table_name("approach_history"), new_work_dir(spark, "backfill-ledger"),
                             unique_table_name("backfill_ledger"))


def open_windows(asked: DataFrame, store: BackfillStore) -> DataFrame:
    """The windows of ``request_windows`` output that have no landed document yet, once each."""
    spark = asked.sparkSession
    windows = asked.select("start_date", "end_date").distinct()
    if not spark.catalog.tableExists(store.ledger):
        return windows
    done = spark.table(store.ledger).where("outcome = 'landed'").select("start_date", "end_date")
    return windows.join(done, ["start_date", "end_date"], "left_anti")


def land_windows(responses: DataFrame, root: str) -> DataFrame:
    """Land each good response as one line under its window's folder; return every response's outcome.

    ``landed``: status 200 and a good document; ``refused``: status 200 with any
    other body or none; ``failed``: any other last answer.  The outcome comes with
    ``start_date, end_date, payload_id, fetched_at, attempts, http_status``.
    """
    # The parse decides the outcome once; both the files and the outcomes come from it.
    judged = stored(feed.classify_payloads(responses, dedupe=False).select(
        "start_date", "end_date", "payload_id", "fetched_at", F.col("attempt").alias("attempts"), "http_status", "body",
        F.when(F.col("reason").isNull(), F.lit("landed")).when(F.col("http_status") == 200, F.lit("refused"))
        .otherwise(F.lit("failed")).alias("outcome")), "judged-responses")
    (judged.where("outcome = 'landed'")
     .select(F.regexp_replace("body", r"\r\n|\r|\n", " ").alias("value"), "start_date", "end_date")
     .write.partitionBy("start_date", "end_date").text(root))
    return judged.drop("body")


def landed_listings(spark: SparkSession, outcomes: DataFrame, root: str) -> DataFrame:
    """Silver listings of the documents landed in this run, read back from their files."""
    documents = landed.read_feed(spark, root, "lines")[0]
    dates = [F.col(c).cast("string").alias(c) for c in ("start_date", "end_date")]
    run = outcomes.where("outcome = 'landed'").select(
        "start_date", "end_date", "payload_id", "fetched_at", F.col("fetched_at").alias("landed_at"),
        F.date_add(F.to_date("end_date"), 1).alias("run_date"))
    return history.silver_listings(documents.select(*dates, "neo").join(run, ["start_date", "end_date"]))


def compared_with(versions: DataFrame, known: DataFrame | None) -> DataFrame:
    """Per document of ``versions``: ``n_approaches``, and how many of them the history lacks or has otherwise."""
    if known is None:
        new, revised = F.lit(True), F.lit(False)
    else:
        old = known.select("id", "close_approach_date", F.struct(*COMPARED).alias("old"))
        versions = versions.join(old, ["id", "close_approach_date"], "left")
        new = F.col("old").isNull()
        revised = ~new & ~F.struct(*COMPARED).eqNullSafe(F.col("old"))

    def number(which: Column) -> Column:
        return F.count(F.when(which, 1))

    return versions.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n_approaches"), number(new).alias("n_new"),
                                              number(revised).alias("n_revised"))


def run_backfill(asked: DataFrame, transport: fetch.Transport, store: BackfillStore, **options) -> DataFrame:
    """Fetch, land and merge every open window of backfill requests; return one row per window asked for.

    ``start_date, end_date, outcome, n_approaches, n_new, n_revised``: the
    approaches that the window's document lists, each once at its newest
    version, and how many of them the history lacked or had with other values
    before the run.  ``options`` go to :func:`flyby.sources.fetch.fetch_windows`.
    """
    spark = asked.sparkSession
    windows = open_windows(requests.request_windows(asked)[0], store)
    fetched = stored(fetch.fetch_windows(windows, transport, **options), "fetched")
    landing = f"{store.landing}/{unique_table_name('run')}"
    outcomes = land_windows(fetched.withColumn("payload_id", F.xxhash64("start_date", "end_date", "fetched_at")), landing)
    if outcomes.where("outcome = 'landed'").isEmpty():
        counts = outcomes.select("payload_id", *(F.lit(0).alias(c) for c in REPORT_COLUMNS[3:])).limit(0)
    else:
        listed = stored(landed_listings(spark, outcomes, landing), "landed-listings")
        known = spark.table(store.history) if spark.catalog.tableExists(store.history) else None
        valid = listed.where(history.is_mergeable())
        versions = history.newest_versions(valid, ["payload_id", "id", "close_approach_date"], history.CURRENT_COLUMNS)
        counts = stored(compared_with(versions, known), "window-counts")
        merge_into_history(listed, store.history_root, store.history)
    report = stored(outcomes.join(counts, "payload_id", "left").select(
        "start_date", "end_date", "outcome", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in REPORT_COLUMNS[3:]),
        "attempts", "http_status", "fetched_at"), "backfill-report")
    record(report, store)
    return report.select(*REPORT_COLUMNS)


def record(report: DataFrame, store: BackfillStore) -> None:
    """Bring the ledger up to date: windows of this run replace their earlier entries, and attempts add up."""
    spark = report.sparkSession
    new = report.select("start_date", "end_date", "outcome", "attempts", "http_status", "fetched_at")
    path = f"{store.ledger_root}/{unique_table_name('v')}"
    if not spark.catalog.tableExists(store.ledger):
        new.write.parquet(path)
        spark.sql(f"CREATE TABLE {store.ledger} USING parquet LOCATION '{path}'")
        return
    keys = ["start_date", "end_date"]
    old = spark.table(store.ledger)
    before = old.select(*keys, F.col("attempts").alias("before"))
    added = new.join(before, keys, "left").withColumn("attempts", F.col("attempts") + F.coalesce("before", F.lit(0)))
    old.join(new.select(*keys), keys, "left_anti").unionByName(added.drop("before")).write.parquet(path)
    spark.sql(f"ALTER TABLE {store.ledger} SET LOCATION '{path}'")
    spark.catalog.refreshTable(store.ledger)
