"""The golden document and its one-change variants through every layer."""

from __future__ import annotations

import math

import pytest

from flyby.operators import feed, layers, quality, summaries
from flyby.plans.medallion import feed_layers

from tests import golden as g
from tests.compare import assert_same_rows, rows_of


def _layers(spark, doc):
    return feed_layers(g.payload_frame(spark, [g.payload(1, doc)]))


def test_golden_layers(spark):
    out = _layers(spark, g.golden())
    assert_same_rows(rows_of(out["bronze"]), g.BRONZE)
    assert_same_rows(rows_of(out["silver"]), g.SILVER)
    assert_same_rows(rows_of(out["risk_summary"]), g.RISK_SUMMARY)
    assert_same_rows(rows_of(out["daily_trends"]), g.DAILY_TRENDS)
    docs = feed.good_documents(g.payload_frame(spark, [g.payload(1, g.golden())]))
    processed = layers.to_processed(feed.listings(docs))
    assert_same_rows(rows_of(processed), g.PROCESSED)
    assert processed.columns == ["id", "name", "absolute_magnitude", "est_diameter_km_min_avg",
                                 "is_hazardous", "close_approach_date", "miss_distance_km",
                                 "velocity_km_s", "orbiting_body"]
    report = summaries.risk_report(processed).collect()
    assert [tuple(r) for r in report] == [(False, 6.0, 0.5, 2), (True, 15.5, 1.0, 2)]


def _errors(spark, doc):
    docs = feed.good_documents(g.payload_frame(spark, [g.payload(1, doc)]))
    return sorted(r["error"] for r in quality.validate_records(feed.listings(docs)).collect())


def _bronze_1002(spark, doc):
    rows = [r for r in _layers(spark, doc)["bronze"].collect() if r["id"] == "1002"]
    return rows[0]


def test_empty_approach_list(spark):
    doc = g.golden()
    g.record(doc, "1002")["close_approach_data"] = []
    r = _bronze_1002(spark, doc)
    assert r["close_approach_date"] is None and r["velocity_kms"] is None
    assert r["miss_distance_km"] is None
    assert _errors(spark, doc) == ["no_approach"]


def test_unusable_velocity(spark):
    doc = g.golden()
    g.record(doc, "1002")["close_approach_data"][0]["relative_velocity"]["kilometers_per_second"] = "n/a"
    assert _bronze_1002(spark, doc)["velocity_kms"] is None
    assert _errors(spark, doc) == ["bad_velocity"]


@pytest.mark.parametrize("value", [None, "0.125"])
def test_unusable_diameter(spark, value):
    doc = g.golden()
    g.record(doc, "1002")["estimated_diameter"]["kilometers"]["estimated_diameter_min"] = value
    silver = [r for r in _layers(spark, doc)["silver"].collect() if r["id"] == "1002"][0]
    assert silver["avg_diameter_km"] is None
    assert len(_layers(spark, doc)["bronze"].collect()) == 4
    assert _errors(spark, doc) == ["bad_diameter"]


def test_far_distance_and_nan_velocity(spark):
    doc = g.golden()
    first = g.record(doc, "1002")["close_approach_data"][0]
    first["miss_distance"]["kilometers"] = "far"
    first["relative_velocity"]["kilometers_per_second"] = "NaN"
    r = _bronze_1002(spark, doc)
    assert r["miss_distance_km"] is None and math.isnan(r["velocity_kms"])
    risk = {row[0]: row for row in rows_of(_layers(spark, doc)["risk_summary"])}
    assert math.isnan(risk[False][1])
    docs = feed.good_documents(g.payload_frame(spark, [g.payload(1, doc)]))
    report = {r[0]: r for r in summaries.risk_report(layers.to_processed(feed.listings(docs))).collect()}
    assert report[False][1] == 8.0
    typed = layers.to_relational(layers.to_processed(feed.listings(docs)))
    bad = [r for r in typed.collect() if r["cast_errors"]]
    assert [(r["name"], r["cast_errors"]) for r in bad] == [("(T 2)", ["miss_distance_km"])]


def test_null_flag_date_and_id(spark):
    doc = g.golden()
    rec = g.record(doc, "1002")
    del rec["is_potentially_hazardous_asteroid"]
    rec["close_approach_data"][0]["close_approach_date"] = None
    rec["id"] = None
    out = _layers(spark, doc)
    risk = rows_of(out["risk_summary"])
    assert len(risk) == 3 and sum(r[3] for r in risk) == 3
    assert len(rows_of(out["daily_trends"])) == 3


def test_listed_twice_and_null_element(spark):
    doc = g.golden()
    doc["near_earth_objects"]["2026-04-17"] = [g.record(doc, "1002"), None]
    bronze = rows_of(_layers(spark, doc)["bronze"])
    assert len(bronze) == 6
    assert bronze.count(tuple([None] * 9)) == 1
    assert sorted(_errors(spark, doc)) == ["bad_diameter", "no_approach"]


def test_null_and_empty_lists(spark):
    doc = g.golden()
    doc["near_earth_objects"]["2026-04-17"] = None
    assert len(rows_of(_layers(spark, doc)["bronze"])) == 4
    doc["near_earth_objects"] = {}
    out = _layers(spark, doc)
    assert rows_of(out["bronze"]) == [] and rows_of(out["risk_summary"]) == []


@pytest.mark.parametrize("body,reason", [
    ('{"near_earth_objects": {"2026-04-15": "x"}}', "bad_date_value"),
    ('{"near_earth_objects": {"2026-04-15": [{"id": "1"', "not_json"),
    ('{"error": {"code": "X"}}', "no_feed"),
    ("<html>rate limited</html>", "not_json"),
    ('{"near_earth_objects": "x"}', "no_feed"),
])
def test_unusable_documents_are_quarantined(spark, body, reason):
    frame = g.payload_frame(spark, [g.payload(1, body), g.payload(2, g.golden())])
    assert rows_of(feed.quarantine_bad_documents(frame).select("payload_id", "reason")) == [(1, reason)]
    assert [r["payload_id"] for r in feed.good_documents(frame).collect()] == [2]


def test_status_and_repeated_payloads(spark):
    frame = g.payload_frame(spark, [
        g.payload(1, None, status=None), g.payload(2, '{"error": 1}', status=429),
        g.payload(3, g.golden()), g.payload(3, g.golden())])
    assert_same_rows(rows_of(feed.quarantine_bad_documents(frame).select("payload_id", "reason")),
                     [(1, "no_response"), (2, "http_error")])
    assert len(rows_of(feed_layers(frame)["bronze"])) == 4
