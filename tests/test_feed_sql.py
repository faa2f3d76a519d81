"""Feed jobs agree with DuckDB SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from flyby.plans import feed_sql, jobs

from tests.compare import assert_same_rows, rows_of

CASES = [
    ("bronze_ingest", feed_sql.BRONZE_ROWS_SQL),
    ("silver_transform", feed_sql.SILVER_ROWS_SQL),
    ("gold_analyze", feed_sql.RISK_SUMMARY_SQL),
    ("daily_trends", feed_sql.DAILY_TRENDS_SQL),
    ("distinct_objects_per_day", feed_sql.DISTINCT_OBJECTS_PER_DAY_SQL),
    ("explode_objects", feed_sql.EXPLODED_LISTINGS_SQL),
    ("parse_feed", feed_sql.DATE_LIST_INVENTORY_SQL),
    ("api_key_leak_scan", feed_sql.API_KEY_EXPOSURES_SQL),
    ("to_processed", feed_sql.PROCESSED_ROWS_SQL),
    ("daily_report", feed_sql.DAILY_REPORT_SQL),
    ("approach_date_mismatch", feed_sql.APPROACH_DATE_MISMATCH_SQL),
    ("element_count_check", feed_sql.ELEMENT_COUNT_CHECK_SQL),
    ("validate_records", feed_sql.RECORD_ERRORS_SQL),
    ("duplicate_listings_report", feed_sql.DUPLICATE_LISTINGS_SQL),
    ("check_keys", feed_sql.KEY_VIOLATIONS_SQL),
    ("approach_history_upsert", feed_sql.APPROACH_HISTORY_SQL),
    ("object_approach_profile", feed_sql.OBJECT_PROFILE_SQL),
    ("daily_hazard_share", feed_sql.DAILY_HAZARD_SHARE_SQL),
    ("size_class_distribution", feed_sql.SIZE_CLASS_SQL),
    ("magnitude_histogram", feed_sql.MAGNITUDE_HISTOGRAM_SQL),
    ("closest_approaches_topk", feed_sql.CLOSEST_APPROACHES_SQL),
    ("fastest_approaches_topk", feed_sql.FASTEST_APPROACHES_SQL),
    ("all_approaches_flat", feed_sql.ALL_APPROACHES_SQL),
    ("rolling_7day_trends", feed_sql.ROLLING_7DAY_SQL),
    ("miss_distance_percentiles", feed_sql.MISS_DISTANCE_PERCENTILES_SQL),
    ("name_id_conflicts", feed_sql.NAME_ID_CONFLICTS_SQL),
    ("late_landings_report", feed_sql.LATE_LANDINGS_SQL),
    ("latest_snapshot_per_window", feed_sql.LATEST_SNAPSHOT_SQL),
    ("window_coverage_gaps", feed_sql.COVERAGE_GAPS_SQL),
    ("stored_vs_feed_drift", feed_sql.STORED_DRIFT_SQL),
    ("nearest_approach_per_object", feed_sql.NEAREST_APPROACH_SQL),
    ("hazard_flag_flips", feed_sql.HAZARD_FLIPS_SQL),
    ("object_attribute_scd2", feed_sql.OBJECT_VERSIONS_SQL),
    ("daily_trends_history", feed_sql.DAILY_TRENDS_HISTORY_SQL),
    ("snapshot_diff", feed_sql.SNAPSHOT_DIFF_SQL),
    ("export_processed_csv", feed_sql.PROCESSED_ROWS_SQL),
    ("export_processed_parquet", feed_sql.PROCESSED_ROWS_SQL),
    ("merge_schema_overwrite", feed_sql.MERGED_LAYER_SQL),
    ("relational_table_create", feed_sql.STORED_ROWS_SQL),
    ("land_raw_payloads", feed_sql.LANDED_PER_RUN_DATE_SQL),
    ("backfill_plan", feed_sql.BACKFILL_PLAN_SQL),
    ("to_relational", feed_sql.RELATIONAL_ROWS_SQL),
]

STREAM_CASES = [
    ("incremental_bronze_append", feed_sql.TAGGED_BRONZE_SQL),
    ("streaming_daily_objects", feed_sql.DISTINCT_IDS_PER_DAY_SQL),
    ("streaming_new_objects", feed_sql.FIRST_SEEN_OBJECTS_SQL),
    ("streaming_hazard_alerts", feed_sql.HAZARD_ALERTS_SQL),
    ("snapshot_refresh_stream", feed_sql.NEWEST_SNAPSHOT_TRENDS_SQL),
]


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("feed_payloads", "stored_approaches", "backfill_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(rows_of(getattr(jobs, job)(spark, tables_dir)), _duck(tables_dir, sql))


REQUEST_CASES = [("request_windows", feed_sql.REQUEST_WINDOWS_SQL),
                 ("request_audit", feed_sql.REQUEST_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", REQUEST_CASES, ids=[c[0] for c in REQUEST_CASES])
def test_request_jobs_match_sql(spark, tables_dir, job, sql):
    con = duckdb.connect()
    con.execute("CREATE VIEW backfill_requests AS SELECT * FROM "
                f"read_parquet('{tables_dir}/backfill_requests.parquet')")
    assert_same_rows(rows_of(getattr(jobs, job)(spark, tables_dir)), con.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", REQUEST_CASES, ids=[c[0] for c in REQUEST_CASES])
def test_request_jobs_match_sql_on_odd_requests(spark, job, sql):
    from flyby.config import new_work_dir
    from flyby.operators import requests

    from tests.test_requests import SCHEMA, _req

    rows = [_req(1, "2024-03-01 00:00:00", run="2024-03-01"),
            _req(2, "2024-02-01 00:00:00", run="2024-03-01"),
            _req(3, "2024-02-01 00:00:00", run="2024-03-01", start="2026-04-01", end="2026-04-20"),
            _req(4, "2024-03-01 00:00:00"), _req(5, "2024-03-01 00:00:00"),
            _req(6, "2024-03-01 00:00:00", start="2024-05-03", end="2024-05-01"),
            _req(7, "2024-03-02 00:00:00", start="2024-05-03"),
            _req(8, "2024-03-02 00:00:00", run="2024-04-01", end="2024-05-01"),
            _req(9, "2024-03-02 00:00:00", start="2024-05-03", end="2024-05-03")]
    frame = spark.createDataFrame(rows, SCHEMA)
    folder = new_work_dir(spark, "requests")
    frame.write.parquet(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW backfill_requests AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    got = (requests.request_windows(frame)[0] if job == "request_windows"
           else requests.request_audit(frame))
    assert_same_rows(rows_of(got), con.execute(sql).fetchall())


def test_quarantine_and_fetch_audit_match_sql(spark, tables_dir):
    assert_same_rows(rows_of(jobs.quarantine_bad_documents(spark, tables_dir)),
                     _duck(tables_dir, feed_sql.QUARANTINE_REASONS_SQL))
    assert_same_rows(rows_of(jobs.fetch_attempt_audit(spark, tables_dir)),
                     _duck(tables_dir, feed_sql.FETCH_ATTEMPT_AUDIT_SQL))


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_job_matches_sql(spark, tables_dir, job, sql):
    from flyby.plans import stream_jobs

    assert_same_rows(rows_of(getattr(stream_jobs, job)(spark, tables_dir)), _duck(tables_dir, sql))
