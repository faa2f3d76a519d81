"""Feed bodies that are almost good, and landed files without a payload id.

All bodies are made up for these tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flyby.config import new_work_dir, unique_table_name
from flyby.operators import audits, feed, history, layers
from flyby.plans import ingest, local_export, medallion
from flyby.sinks import landing
from flyby.sinks.history import merge_into_history
from flyby.sources import fetch, landed


def record(number: int, day: str = "2024-01-02") -> dict:
    return {"id": str(number), "name": f"object {number}", "absolute_magnitude_h": 20.5,
            "is_potentially_hazardous_asteroid": number % 2 == 0,
            "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.1, "estimated_diameter_max": 0.3}},
            "close_approach_data": [{"close_approach_date": day, "relative_velocity": {"kilometers_per_second": "7.5"},
                                     "miss_distance": {"kilometers": "1000.5"}, "orbiting_body": "Earth"}]}


def body(*records) -> str:
    return json.dumps({"element_count": len(records), "near_earth_objects": {"2024-01-02": list(records)}})


def payloads(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id bigint, body string").select(
        "payload_id", F.date_add(F.lit("2024-01-03").cast("date"), F.col("payload_id").cast("int")).alias("run_date"),
        F.lit("2024-01-02").alias("start_date"), F.lit("2024-01-02").alias("end_date"), F.lit(1).alias("attempt"),
        F.lit(200).alias("http_status"), F.timestamp_seconds("payload_id").alias("fetched_at"),
        F.timestamp_seconds("payload_id").alias("landed_at"), "body")


@pytest.mark.parametrize("text, reason", [
    (body(record(1)) + " more", "not_json"),
    (body(record(1)) + body(record(2)), "not_json"),
    (body(record(1)) + "," + body(record(2)), "not_json"),
    (body(record(1)) + "] more", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ("null", "no_feed"),
    ("[" + body(record(1)) + "]", "no_feed"),
    ('{"near_earth_objects": {"2024-01-02": [], "2024-01-03": 5}}', "bad_date_value"),
])
def test_bodies_that_are_no_single_feed_object_are_set_aside(spark, text, reason):
    rejected = feed.quarantine_bad_documents(payloads(spark, [text])).collect()
    assert [r["reason"] for r in rejected] == [reason]
    assert feed.good_documents(payloads(spark, [text])).count() == 0


def test_elements_that_are_no_objects_leave_the_others_whole(spark):
    docs = feed.good_documents(payloads(spark, [body(record(1), 5, None, "text", [record(2)], record(3))]))
    rows = layers.to_bronze(feed.listings(docs), keep=("pos",)).orderBy("pos").collect()
    assert [r["id"] for r in rows] == ["1", None, None, None, None, "3"]
    assert rows[5]["velocity_kms"] == 7.5 and rows[5]["is_hazardous"] is False


def test_text_fields_with_values_of_other_types_are_null(spark):
    odd = record(2)
    odd |= {"id": 5, "name": {"first": "x"}}
    odd["close_approach_data"][0] |= {"orbiting_body": ["Earth"], "miss_distance": {"kilometers": 7.5},
                                      "relative_velocity": {"kilometers_per_second": True}, "close_approach_date": 20240102}
    named = record(3) | {"name": 'the "id": 5'}
    docs = feed.good_documents(payloads(spark, [body(record(1), odd, named)]))
    rows = layers.to_processed(feed.listings(docs), keep=("pos",)).orderBy("pos").collect()
    assert [(r.id, r.name) for r in rows] == [("1", "object 1"), (None, None), ("3", 'the "id": 5')]
    assert (rows[1].close_approach_date, rows[1].velocity_km_s, rows[1].miss_distance_km, rows[1].orbiting_body) == (None,) * 4
    assert rows[1].est_diameter_km_min_avg == 0.2 and rows[0].miss_distance_km == "1000.5"


def test_drift_counts_the_records_of_good_documents(spark):
    new = {**record(1), "colour": "red"}
    found = audits.schema_drift(payloads(spark, [body(new, 5, new), body(new) + " more", body(record(1))])).collect()
    assert [tuple(r) for r in found] == [("colour", 2, 1)]


def test_landed_files_feed_the_published_tables(spark):
    root = new_work_dir(spark, "landing")
    landing.land_raw(payloads(spark, [body(record(1), record(2)), body(record(3))]), root)
    docs, unreadable = landed.read_feed(spark, f"{root}/run_date=*", "lines")
    tables = medallion.run_medallion(docs, medallion.LayerTables.fresh(spark))
    assert unreadable.count() == 0
    assert sorted(r["id"] for r in tables["silver"].collect()) == ["1", "2", "3"]
    assert [tuple(r) for r in tables["daily_trends"].collect()] == [("2024-01-02", 3)]


def test_a_landed_file_is_loaded_and_exported_once(spark):
    root = new_work_dir(spark, "landing")
    landing.land_raw(payloads(spark, [body(record(1), record(2))]), root)
    docs, _ = landed.read_feed(spark, f"{root}/run_date=*", "lines")
    table, place = unique_table_name("approaches"), new_work_dir(spark, "approaches")
    out = local_export.ExportPaths.under(new_work_dir(spark, "exports"))
    report = local_export.transform_load(docs, table, place, out)
    assert report.count() == 2 and spark.table(table).count() == 2
    assert spark.read.parquet(out.processed_parquet).count() == 2
    for path in (out.processed_csv, out.risk_report_csv, out.daily_report_csv):
        assert spark.read.option("header", True).csv(path).count() > 0
    again = local_export.ExportPaths.under(new_work_dir(spark, "exports"))
    with pytest.raises(Exception, match="batch rejected"):
        local_export.transform_load(docs, table, place, again)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(again.processed_parquet)


def test_a_blank_file_is_reported(spark):
    root = new_work_dir(spark, "landed")
    for text in (" ", body(record(1))):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(root)
    docs, unreadable = landed.read_feed(spark, root, "document")
    assert docs.count() == 1
    assert [r["reason"] for r in unreadable.collect()] == ["not_json"]


def test_merging_a_snapshot_again_adds_no_rejected_listing(spark):
    broken = record(1) | {"id": None}
    listed = history.silver_listings(feed.good_documents(payloads(spark, [body(broken, record(2))])))
    root, name = new_work_dir(spark, "history"), unique_table_name("approach_history")
    for _ in range(2):
        assert merge_into_history(listed, root, name).count() == 1
    assert spark.read.parquet(f"{root}/rejected").count() == 1


def test_fetched_windows_are_landed_without_the_key(spark):
    archive, root = new_work_dir(spark, "archive"), new_work_dir(spark, "landing")
    text = body(record(1))[:-1] + ', "links": {"self": "https://feed.invalid/?api_key=MADEUPKEY123"}}'
    spark.createDataFrame([(text, "2024-01-02", "2024-01-02")], "body string, start_date string, end_date string") \
        .write.partitionBy("start_date", "end_date").text(archive)
    windows = spark.createDataFrame([("2024-01-02", "2024-01-02"), ("2024-02-02", "2024-02-02")],
                                    "start_date string, end_date string")
    uri = archive if "://" in archive else f"file://{archive}"
    refused = ingest.fetch_and_land(windows, fetch.FileTransport(uri), root, backoff_seconds=0.0)
    assert [r["reason"] for r in refused.collect()] == ["http_error"]
    landed_rows = landing.read_landed(spark, root).collect()
    assert [str(r["run_date"]) for r in landed_rows] == ["2024-01-03"]
    assert "MADEUPKEY123" not in landed_rows[0]["body"] and "REDACTED" in landed_rows[0]["body"]
