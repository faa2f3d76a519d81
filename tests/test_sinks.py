"""Publishing, schema merging, exports, the landing area and the relational table."""

from __future__ import annotations

import json
import math

import pytest

from flyby.config import new_work_dir, unique_table_name
from flyby.operators import feed, history, layers
from flyby.plans import medallion
from flyby.schemas import PROCESSED
from flyby.sinks import exports, landing, relational
from flyby.sinks.history import merge_into_history
from flyby.sinks.tables import SchemaConflict, merge_schema_overwrite, publish_table

from tests import golden as g
from tests.compare import assert_same_rows, rows_of


def test_publish_replaces_rows(spark):
    name, path = unique_table_name("t"), new_work_dir(spark, "t")
    publish_table(spark.range(4), name, path)
    publish_table(spark.range(2), name, path)
    assert sorted(r[0] for r in spark.table(name).collect()) == [0, 1]
    assert spark.read.parquet(path).count() == 2


def test_merge_schema_keeps_vanished_columns(spark):
    name, path = unique_table_name("t"), new_work_dir(spark, "t")
    publish_table(spark.createDataFrame([(1, 2.0)], "id bigint, a double"), name, path)
    out = merge_schema_overwrite(spark.createDataFrame([(2, "x")], "id bigint, b string"), name, path)
    assert out.columns == ["id", "a", "b"]
    assert rows_of(out) == [(2, None, "x")]
    with pytest.raises(SchemaConflict):
        merge_schema_overwrite(spark.createDataFrame([(3, "y")], "id bigint, a string"), name, path)
    assert rows_of(spark.table(name)) == [(2, None, "x")]


def test_csv_export_round_trip(spark):
    # Made-up values chosen to stress quoting: commas, quotes, line breaks,
    # surrounding spaces, non-ASCII text, empty strings and NULLs.
    rows = [("1", 'a, "quoted"\nname', 1.5, float("nan"), True, "2024-01-01", " 12.5 ", 3.0, "Éarth"),
            ("2", "", None, 0.25, None, None, None, None, ""),
            (None, "  padded  ", -0.0, 1e-300, False, "x", "far", float("nan"), None)]
    df = spark.createDataFrame(rows, PROCESSED)
    path = new_work_dir(spark, "csv")
    exports.export_csv(spark.createDataFrame(rows[:1], PROCESSED), path)
    exports.export_csv(df, path)
    back = exports.read_csv(spark, path, PROCESSED)
    assert back.columns == df.columns
    assert_same_rows(rows_of(back), rows)
    with open(next(p for p in __import__("glob").glob(f"{path}/part-*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(PROCESSED.fieldNames())


def test_parquet_export_round_trip(spark):
    rows = [("1", "n", float("nan"), None, True, "2024-01-01", "1", None, "Earth")]
    path = new_work_dir(spark, "pq")
    exports.export_parquet(spark.createDataFrame(rows * 3, PROCESSED), path)
    exports.export_parquet(spark.createDataFrame(rows, PROCESSED), path)
    back = spark.read.parquet(path).collect()
    assert len(back) == 1 and math.isnan(back[0]["absolute_magnitude"])
    assert back[0]["est_diameter_km_min_avg"] is None


def _typed(spark, doc, payload_id=1):
    docs = feed.good_documents(g.payload_frame(spark, [g.payload(payload_id, doc)]))
    return layers.to_relational(layers.to_processed(feed.listings(docs)))


def test_relational_create_append_and_reject(spark):
    name, base = unique_table_name("rel"), new_work_dir(spark, "rel")
    relational.ensure_table(spark, name, f"{base}/t")
    relational.append_rows(_typed(spark, g.golden()), name)
    relational.ensure_table(spark, name, f"{base}/t")
    assert spark.table(name).count() == 4
    with pytest.raises(relational.BatchRejected) as err:
        relational.append_rows(_typed(spark, g.golden()), name)
    assert {v[0] for v in err.value.violations} == {"existing_id", "existing_name"}
    assert spark.table(name).count() == 4
    doc = {"near_earth_objects": {"2026-04-18": [
        {**g.record(g.golden(), "1001"), "id": "2001", "name": "(N 1)"},
        {**g.record(g.golden(), "1002"), "id": "2002", "name": "(N 2)"}]}}
    relational.append_rows(_typed(spark, doc), name)
    assert spark.table(name).count() == 6
    bad = {"near_earth_objects": {"2026-04-18": [
        {**g.record(g.golden(), "1001"), "id": "x1", "name": "(N 3)"}]}}
    with pytest.raises(relational.BatchRejected) as err:
        relational.append_rows(_typed(spark, bad), name)
    assert {v[0] for v in err.value.violations} == {"null_id", "cast_error"}
    assert spark.table(name).count() == 6


def test_relational_upsert(spark):
    name, base = unique_table_name("rel"), new_work_dir(spark, "rel")
    relational.ensure_table(spark, name, f"{base}/t")
    relational.append_rows(_typed(spark, g.golden()), name)
    newer = g.golden()
    g.record(newer, "1001")["absolute_magnitude_h"] = 21.0
    g.record(newer, "1002")["name"] = "(T 3)"
    g.record(newer, "1003")["name"] = "(T 4)"
    newer["near_earth_objects"]["2026-04-17"] = [
        {**g.record(g.golden(), "1004"), "id": "3001", "name": "(X)"}]
    keep = ("payload_id", "fetched_at")
    docs = feed.good_documents(g.payload_frame(spark, [
        g.payload(1, g.golden(), fetched="2026-04-22 02:00:00"),
        g.payload(2, newer, fetched="2026-04-23 02:00:00")]))
    listed = feed.listings(docs, keep=keep)
    keep = keep + ("feed_date", "pos")
    candidates = layers.to_relational(layers.to_processed(listed, keep=keep), keep=keep)
    table, quarantined = relational.upsert_rows(candidates, name, relational.new_version_path(base))
    got = {r["id"]: r for r in table.collect()}
    assert sorted(got) == [1001, 1002, 1003, 1004, 3001]
    assert got[1001]["absolute_magnitude"] == 21.0
    assert got[1002]["name"] == "(T 3)"
    assert got[1003]["name"] == "Tést, \"B\""
    assert [r["id"] for r in quarantined.collect()] == [1003]


def test_landing_refuses_failures_and_keeps_newest(spark):
    pretty = json.dumps(g.golden(), indent=2)
    frame = g.payload_frame(spark, [
        g.payload(1, g.golden(), run="2026-04-22", fetched="2026-04-22 02:00:00"),
        g.payload(2, pretty, run="2026-04-22", fetched="2026-04-22 03:00:00"),
        g.payload(3, '{"error": {"message": "bad api_key=SECRET"}}', run="2026-04-23", status=403),
        g.payload(4, '{"near_earth_objects": {"x": ', run="2026-04-24")])
    root = new_work_dir(spark, "landing")
    refused = landing.land_raw(frame, root)
    assert_same_rows(rows_of(refused), [(3, "http_error"), (4, "not_json")])
    back = landing.read_landed(spark, root).collect()
    assert [(str(r["run_date"]), r["payload_id"]) for r in back] == [("2026-04-22", 2)]
    assert "\n" not in back[0]["body"] and len(back[0]["body"]) == len(pretty)
    assert "SECRET" not in str(rows_of(refused))


def test_daily_refresh_fails_before_writing(spark):
    t = medallion.LayerTables.fresh(spark, "daily-test")
    good = g.payload_frame(spark, [g.payload(1, g.golden(), run="2026-04-22")])
    medallion.daily_refresh(good, t)
    assert_same_rows(rows_of(spark.table(t.risk_summary)), g.RISK_SUMMARY)
    broken = g.payload_frame(spark, [g.payload(1, g.golden(), run="2026-04-22"),
                                     g.payload(2, '{"near_earth_objects": {"d": "x"}}',
                                               run="2026-04-23")])
    with pytest.raises(medallion.UnusableSnapshot):
        medallion.daily_refresh(broken, t)
    assert_same_rows(rows_of(spark.table(t.risk_summary)), g.RISK_SUMMARY)
    medallion.daily_refresh(good, t)
    assert_same_rows(rows_of(spark.table(t.daily_trends)), g.DAILY_TRENDS)


def test_history_merge_is_order_independent(spark):
    changed = g.golden()
    g.record(changed, "1001")["absolute_magnitude_h"] = 30.0
    rows = [g.payload(1, g.golden(), fetched="2026-04-22 02:00:00"),
            g.payload(2, changed, fetched="2026-04-23 02:00:00")]
    frame = g.payload_frame(spark, rows)
    all_at_once = merge_into_history(history.silver_listings(feed.good_documents(frame)),
                                     new_work_dir(spark, "h"))
    expected = rows_of(all_at_once)
    name, root = unique_table_name("h"), new_work_dir(spark, "h")
    for i in (1, 0, 1, 0):
        one = g.payload_frame(spark, [rows[i]])
        out = merge_into_history(history.silver_listings(feed.good_documents(one)), root, name)
    assert_same_rows(rows_of(out), expected)
    mags = {r["id"]: r["absolute_magnitude"] for r in out.collect()}
    assert mags["1001"] == 30.0


def test_versions_merge_incrementally(spark):
    from flyby.sinks.versions import merge_versions

    second, third = g.golden(), g.golden()
    g.record(second, "1001")["absolute_magnitude_h"] = 30.0
    g.record(third, "1001")["is_potentially_hazardous_asteroid"] = False
    rows = [g.payload(1, g.golden(), fetched="2026-04-22 02:00:00"),
            g.payload(2, second, fetched="2026-04-23 02:00:00"),
            g.payload(3, third, fetched="2026-04-24 02:00:00")]
    whole = history.object_attribute_scd2(
        history.silver_listings(feed.good_documents(g.payload_frame(spark, rows))))
    expected = rows_of(whole)
    name, root = unique_table_name("versions"), new_work_dir(spark, "versions")
    for i in (2, 0, 0, 1):
        one = g.payload_frame(spark, [rows[i]])
        out = merge_versions(history.silver_listings(feed.good_documents(one)), root, name)
    assert_same_rows(rows_of(out), expected)
    assert len([r for r in expected if r[0] == "1001"]) == 3
