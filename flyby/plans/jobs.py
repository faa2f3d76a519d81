"""Jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)``, reads the Parquet
tables it needs from that folder (``feed_payloads``, ``backfill_requests``,
``stored_approaches``) and returns a DataFrame.  Jobs that publish tables or
files write them under a new folder of the shared checkpoint root, with new
table names, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import apply_required_conf, new_work_dir, stored, unique_table_name
from flyby.functions import size_or_null
from flyby.operators import (audits, feed, history, identity, layers, ml, quality, requests,
                             stats, summaries)
from flyby.plans import local_export, medallion, star_schema
from flyby.plans.serving import query_tables
from flyby.schemas import PROCESSED, RELATIONAL
from flyby.sinks import exports, landing, relational
from flyby.sinks import tables as table_sinks
from flyby.sinks.history import merge_into_history, withdraw_documents
from flyby.sinks.versions import merge_versions
from flyby.sources import landed, tables


# ---------------------------------------------------------------- inputs

def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return tables.feed_payloads(spark, tables_dir)


def _docs(spark: SparkSession, tables_dir: str, landed_only: bool = True) -> DataFrame:
    return feed.good_documents(_payloads(spark, tables_dir), landed_only=landed_only)


def _listed_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings (payload_id, feed_date, pos, rec) of good landed documents."""
    return feed.listings(_docs(spark, tables_dir))


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.to_bronze(_listed_raw(spark, tables_dir))


def _bronze_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.to_bronze(_listed_raw(spark, tables_dir), keep=("payload_id", "feed_date", "pos"))


def _silver_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.silver_listings(_docs(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_approaches(_silver_listed(spark, tables_dir))[0]


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.to_processed(_listed_raw(spark, tables_dir))


# ---------------------------------------------------------------- parsing and layers

def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date keys of every good document (landed or not) with their list lengths."""
    return feed.date_list_inventory(_docs(spark, tables_dir, landed_only=False))


def explode_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed record, with its document, date key and list place."""
    rec = F.col("rec")
    return _listed_raw(spark, tables_dir).select(
        "payload_id", "feed_date", F.col("pos").cast("int").alias("pos"),
        rec.getField("id").alias("id"),
        size_or_null(rec.getField("close_approach_data")).cast("int").alias("n_approaches"))


def all_approaches_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every approach of every listed record, with its place in the document."""
    out = layers.all_approaches(_listed_raw(spark, tables_dir))
    return out.withColumn("pos", F.col("pos").cast("int")).withColumn(
        "approach_pos", F.col("approach_pos").cast("int"))


def nearest_approach_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's nearest approach among all approaches any snapshot lists."""
    return layers.nearest_approach_per_object(layers.all_approaches(_listed_raw(spark, tables_dir)))


def to_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-column processed rows of every good landed document."""
    return _processed(spark, tables_dir)


def to_relational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows coerced to the relational types, with failed conversions."""
    return layers.to_relational(_processed(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.to_silver(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- medallion

def _medallion(spark: SparkSession, tables_dir: str) -> tuple[medallion.LayerTables, dict]:
    docs, rejected = feed.judged_documents(_payloads(spark, tables_dir))
    t = medallion.LayerTables.fresh(spark)
    medallion.publish_rejected(rejected, t)
    out = medallion.run_medallion(docs, t)
    return t, out


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish bronze from every good landed document; return it read back by name."""
    docs, rejected = feed.judged_documents(_payloads(spark, tables_dir))
    t = medallion.LayerTables.fresh(spark, "bronze")
    medallion.publish_rejected(rejected, t)
    medallion.publish_bronze(docs, t)
    return spark.table(t.bronze)


def silver_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish bronze then silver; return silver read back by name."""
    t, out = _medallion(spark, tables_dir)
    return spark.table(t.silver)


def gold_analyze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all layers; return the risk_summary gold table read back."""
    t, out = _medallion(spark, tables_dir)
    return spark.table(t.risk_summary)


def daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all layers; return the daily_trends gold table read back."""
    t, out = _medallion(spark, tables_dir)
    return spark.table(t.daily_trends)


def daily_medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run from the newest landed snapshot; returns risk_summary read back."""
    t = medallion.LayerTables.fresh(spark, "daily")
    medallion.daily_refresh(_payloads(spark, tables_dir), t)
    return spark.table(t.risk_summary)


def merge_schema_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a stored bronze table (with an extra legacy column) by silver rows."""
    name = unique_table_name("layer")
    path = new_work_dir(spark, "layer")
    bronze = stored(_bronze(spark, tables_dir), "bronze-rows")
    table_sinks.publish_table(bronze.withColumn("legacy_note", F.lit(None).cast("string")), name, path)
    return table_sinks.merge_schema_overwrite(layers.to_silver(bronze), name, path)


def published_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A parameterised BI query over the published silver and gold tables."""
    t, _ = _medallion(spark, tables_dir)
    sql = (f"SELECT s.close_approach_date, s.is_hazardous, count(*) AS n_listings, "
           f"avg(s.velocity_kms) AS avg_velocity, max(d.object_count) AS day_total "
           f"FROM {t.silver} s JOIN {t.daily_trends} d "
           f"ON s.close_approach_date <=> d.close_approach_date "
           f"WHERE s.miss_distance_km <= :max_miss_km "
           f"GROUP BY s.close_approach_date, s.is_hazardous")
    return query_tables(spark, sql, {"max_miss_km": 7479893.535})


def quarantine_bad_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every unusable response with its reason; return ``payload_id, reason``."""
    payloads = _payloads(spark, tables_dir)
    t = medallion.LayerTables.fresh(spark, "quarantine")
    return medallion.publish_rejected(feed.quarantine_bad_documents(payloads), t).select("payload_id", "reason")


# ---------------------------------------------------------------- local export

def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.risk_report(_processed(spark, tables_dir))


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_report(_processed(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = feed.listings(_docs(spark, tables_dir))
    return quality.validate_records(listed).withColumn("pos", F.col("pos").cast("int"))


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = layers.to_relational(_processed(spark, tables_dir))
    return quality.check_keys(batch, tables.stored_approaches(spark, tables_dir))


def export_processed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed rows as CSV twice to one place; return the CSV read back."""
    path = new_work_dir(spark, "processed-csv")
    processed = _processed(spark, tables_dir)
    exports.export_csv(processed.limit(0), path)
    exports.export_csv(processed, path)
    return exports.read_csv(spark, path, PROCESSED)


def export_processed_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed rows as Parquet twice to one place; return them read back."""
    path = new_work_dir(spark, "processed-parquet")
    processed = _processed(spark, tables_dir)
    exports.export_parquet(processed.limit(0), path)
    exports.export_parquet(processed, path)
    return spark.read.parquet(path)


def _stored_table(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """A new relational table holding the stored rows; returns (name, base folder)."""
    name = unique_table_name("approaches")
    base = new_work_dir(spark, "relational")
    relational.ensure_table(spark, name, f"{base}/initial")
    rows = tables.stored_approaches(spark, tables_dir)
    rows.select(*[F.col(f.name).cast(f.dataType) for f in RELATIONAL.fields]).write.insertInto(name)
    return name, base


def relational_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, load the stored rows, create again; return the table read back."""
    name, base = _stored_table(spark, tables_dir)
    relational.ensure_table(spark, name, f"{base}/initial")
    return spark.table(name)


def _newest_batch_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_export.newest_good_document(_docs(spark, tables_dir))


def relational_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the newest good document's records all-or-nothing; return the table."""
    name, base = _stored_table(spark, tables_dir)
    batch = layers.to_relational(layers.to_processed(feed.listings(_newest_batch_docs(spark, tables_dir))))
    try:
        relational.append_rows(batch, name, report=f"{base}/rejected-batch")
    except relational.BatchRejected:
        pass  # the report says why, and the table is as before
    return spark.table(name)


def relational_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest version of every object into the stored table; return it."""
    name, base = _stored_table(spark, tables_dir)
    listed = feed.listings(_docs(spark, tables_dir), keep=("payload_id", "fetched_at"))
    keep = ("payload_id", "fetched_at", "feed_date", "pos")
    candidates = layers.to_relational(layers.to_processed(listed, keep=keep), keep=keep)
    table, quarantined = relational.upsert_rows(candidates, name, relational.new_version_path(base))
    quarantined.write.parquet(f"{base}/quarantine")
    return table


def load_landed_document(spark: SparkSession, tables_dir: str, landing_root: str) -> DataFrame:
    """The local job on the documents landed under ``landing_root``; returns their risk report.

    The relational table starts with the stored rows.  A refused batch writes
    nothing but the reasons, and gives no rows.
    """
    apply_required_conf(spark)
    name, base = _stored_table(spark, tables_dir)
    out = local_export.ExportPaths.under(f"{base}/exports")
    docs, unusable = landed.read_feed(spark, landing_root, "lines")
    unusable.write.parquet(f"{base}/unusable-documents")
    try:
        return local_export.transform_load(docs, name, f"{base}/initial", out)
    except (local_export.InvalidBatch, relational.BatchRejected):
        return spark.createDataFrame([], local_export.RISK_REPORT_SCHEMA)


# ---------------------------------------------------------------- landing and reading

def land_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land good responses per run date; return ``run_date, payload_id, body_chars``."""
    root = new_work_dir(spark, "landing")
    landing.land_raw(_payloads(spark, tables_dir), root)
    return landing.read_landed(spark, root).select(
        "run_date", "payload_id", F.length("body").cast("bigint").alias("body_chars"))


def landed_feed_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the good responses as files, publish every layer from the files alone; return risk_summary read back."""
    root = new_work_dir(spark, "landing")
    landing.land_raw(_payloads(spark, tables_dir), root)
    t = medallion.LayerTables.fresh(spark, "landed")
    medallion.refresh_from_landing(spark, root, t)
    return spark.table(t.risk_summary)


def raw_archive_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw documents no current approach comes from any more."""
    docs = feed.good_documents(_payloads(spark, tables_dir), keep_body=True)
    return history.archive_plan(docs)


def shareable_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of the good documents with API keys masked; return it read back."""
    docs = feed.good_documents(_payloads(spark, tables_dir), keep_body=True)
    return stored(audits.masked_documents(docs), "shareable-documents")


# ---------------------------------------------------------------- audits

def element_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.element_count_check(_docs(spark, tables_dir))


def api_key_leak_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.api_key_exposures(_payloads(spark, tables_dir))


def fetch_attempt_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = feed.classify_payloads(_payloads(spark, tables_dir)).drop("body", "neo")
    return audits.fetch_attempt_audit(classified)


def landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch month: responses fetched, landed, never landed, landing delay."""
    return audits.landing_latency(_payloads(spark, tables_dir))


def window_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _payloads(spark, tables_dir)
    return audits.window_coverage_gaps(payloads, feed.good_documents(payloads))


def published_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _payloads(spark, tables_dir)
    return audits.published_freshness(payloads, feed.good_documents(payloads))


def late_landings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_landings(_payloads(spark, tables_dir))


def approach_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approach_date_mismatch(_bronze_listed(spark, tables_dir)).withColumn(
        "pos", F.col("pos").cast("int"))


def duplicate_listings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_listings(_bronze_listed(spark, tables_dir))


def name_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.name_id_conflicts(_bronze(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.schema_drift(_payloads(spark, tables_dir))


def stored_vs_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.stored_vs_feed_drift(tables.stored_approaches(spark, tables_dir),
                                       _current(spark, tables_dir))


# ---------------------------------------------------------------- requests

def request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows, rejected = requests.request_windows(tables.backfill_requests(spark, tables_dir))
    rejected.write.parquet(new_work_dir(spark, "requests-without-window"))
    return windows


def request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_audit(tables.backfill_requests(spark, tables_dir))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    windows, _ = requests.request_windows(tables.backfill_requests(spark, tables_dir))
    covered = _docs(spark, tables_dir).select("start_date", "end_date")
    return requests.backfill_plan(windows, covered)


# ---------------------------------------------------------------- history

def approach_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed snapshot into a stored history table; return it read back."""
    root = new_work_dir(spark, "history")
    return merge_into_history(_silver_listed(spark, tables_dir), root)


def object_attribute_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed snapshot into a stored versions table; return it read back."""
    root = new_work_dir(spark, "versions")
    return merge_versions(_silver_listed(spark, tables_dir), root, unique_table_name("object_versions"))


def snapshot_withdrawal(spark: SparkSession, tables_dir: str, start_date: str = "2024-06-10",
                        end_date: str = "2024-06-17") -> DataFrame:
    """Withdraw every snapshot of one window from the stored history; return the approaches this changed."""
    listed, root, name = _silver_listed(spark, tables_dir), new_work_dir(spark, "history"), unique_table_name("approach_history")
    merge_into_history(listed, root, name)
    faulty = (F.col("start_date") == start_date) & (F.col("end_date") == end_date)
    return withdraw_documents(listed, F.coalesce(faulty, F.lit(False)), root, name)


def upcoming_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.upcoming_approaches(_docs(spark, tables_dir))


def monthly_object_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_object_turnover(_current(spark, tables_dir))


def hazard_flag_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hazard_flag_flips(_silver_listed(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_diff(history.silver_listings(_docs(spark, tables_dir), outer=True))


def _outer_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ("payload_id", "run_date", "start_date", "end_date", "fetched_at", "landed_at")
    return feed.listings(_docs(spark, tables_dir), keep=keep, outer=True)


def latest_snapshot_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_snapshot_per_window(_outer_listings(spark, tables_dir))


def daily_trends_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_trends_history(_outer_listings(spark, tables_dir))


def trend_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.trend_restatements(_outer_listings(spark, tables_dir))


def dashboard_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard's dimensions and fact from the approach history; return them joined."""
    current = merge_into_history(_silver_listed(spark, tables_dir), new_work_dir(spark, "history"))
    return star_schema.publish(current, star_schema.StarTables.fresh(spark))


def risk_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.risk_summary_by_run(_outer_listings(spark, tables_dir))


# ---------------------------------------------------------------- summaries of current approaches

def object_approach_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.object_approach_profile(_current(spark, tables_dir))


def daily_hazard_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_hazard_share(_current(spark, tables_dir))


def rolling_7day_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rolling_7day_trends(_current(spark, tables_dir))


def monthly_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_risk_summary(_current(spark, tables_dir))


def orbiting_body_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orbiting_body_summary(_current(spark, tables_dir))


def size_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.size_class_distribution(_current(spark, tables_dir))


def magnitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.magnitude_histogram(_current(spark, tables_dir))


def closest_approaches_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.closest_approaches_topk(_current(spark, tables_dir))


def fastest_approaches_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fastest_approaches_topk(_current(spark, tables_dir))


def distinct_objects_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distinct_objects_per_day(_bronze(spark, tables_dir))


def approx_distinct_objects_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_distinct_objects_per_day(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- statistics

def velocity_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.velocity_quantiles_approx(_current(spark, tables_dir))


def miss_distance_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.miss_distance_percentiles(_current(spark, tables_dir))


def diameter_magnitude_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.diameter_magnitude_fit(_current(spark, tables_dir))


def hazard_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.hazard_classifier(_current(spark, tables_dir))


def hazard_classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC and accuracy of the hazard classifier (one row)."""
    quality = ml.held_out_quality(_current(spark, tables_dir))
    return spark.createDataFrame(
        [(quality["auc"], quality["accuracy"], quality["majority_accuracy"], quality["n_test"])],
        "auc double, accuracy double, majority_accuracy double, n_test bigint")


def object_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.object_identity_components(_bronze(spark, tables_dir))
