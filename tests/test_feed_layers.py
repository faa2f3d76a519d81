"""Parsing, explosion and the bronze, silver and gold layers against the model."""

from __future__ import annotations

import math

from flyby.plans import jobs

from tests import model as m
from tests.compare import assert_same_rows, rows_of


def _docs(tables_dir, landed_only=True):
    return m.good_documents(m.load(tables_dir, "feed_payloads"), landed_only)


def test_parse_feed_inventory(spark, tables_dir):
    expected = [(d["payload_id"], k, None if v is None else len(v))
                for d in _docs(tables_dir, landed_only=False) for k, v in d["neo"].items()]
    assert_same_rows(rows_of(jobs.parse_feed(spark, tables_dir)), expected)


def test_explode_objects(spark, tables_dir):
    expected = []
    for d, feed_date, pos, rec in m.listings(_docs(tables_dir)):
        approaches = m._get(rec, "close_approach_data")
        n = len(approaches) if isinstance(approaches, list) else None
        expected.append((d["payload_id"], feed_date, pos, m._str(m._get(rec, "id")), n))
    assert_same_rows(rows_of(jobs.explode_objects(spark, tables_dir)), expected)


def test_bronze_ingest_matches_model(spark, tables_dir):
    cols = ["id", "asteroid_name", "absolute_magnitude", "diameter_km_min", "diameter_km_max",
            "close_approach_date", "velocity_kms", "miss_distance_km", "is_hazardous"]
    out = jobs.bronze_ingest(spark, tables_dir)
    assert out.columns == cols
    expected = [tuple(r[c] for c in cols) for r in m.bronze(_docs(tables_dir))]
    assert_same_rows(rows_of(out), expected)


def test_silver_transform_matches_model(spark, tables_dir):
    out = jobs.silver_transform(spark, tables_dir)
    assert out.columns[-1] == "avg_diameter_km" and "diameter_km_min" not in out.columns
    expected = [tuple(m.silver_row(b)[c] for c in out.columns) for b in m.bronze(_docs(tables_dir))]
    assert_same_rows(rows_of(out), expected)


def _risk(rows, flag, vel, diam, ident):
    out = []
    for k, grp in m.group(rows, lambda r: r[flag]).items():
        vals = [r[vel] for r in grp if r[vel] is not None]
        dvals = [r[diam] for r in grp if r[diam] is not None]
        v = float("nan") if any(math.isnan(x) for x in vals) else m.mean(vals)
        d = float("nan") if any(math.isnan(x) for x in dvals) else m.mean(dvals)
        out.append((k, v, d, sum(1 for r in grp if r[ident] is not None)))
    return out


def test_gold_risk_summary(spark, tables_dir):
    silver = [m.silver_row(b) for b in m.bronze(_docs(tables_dir))]
    expected = _risk(silver, "is_hazardous", "velocity_kms", "avg_diameter_km", "id")
    assert_same_rows(rows_of(jobs.gold_analyze(spark, tables_dir)), expected)


def test_daily_trends(spark, tables_dir):
    silver = [m.silver_row(b) for b in m.bronze(_docs(tables_dir))]
    expected = [(k, len(g)) for k, g in m.group(silver, lambda r: r["close_approach_date"]).items()]
    assert_same_rows(rows_of(jobs.daily_trends(spark, tables_dir)), expected)


def test_quarantine_reasons(spark, tables_dir):
    payloads = m.distinct_by_payload(m.load(tables_dir, "feed_payloads"))
    expected = [(r["payload_id"], m.quarantine_reason(r)) for r in payloads
                if m.quarantine_reason(r) is not None]
    assert_same_rows(rows_of(jobs.quarantine_bad_documents(spark, tables_dir)), expected)


def test_element_count_check(spark, tables_dir):
    expected = []
    for d in _docs(tables_dir):
        ec = d["doc"].get("element_count")
        ec = ec if isinstance(ec, int) and not isinstance(ec, bool) else None
        n = sum(len(v or []) for v in d["neo"].values())
        expected.append((d["payload_id"], ec, n, ec == n))
    assert_same_rows(rows_of(jobs.element_count_check(spark, tables_dir)), expected)


def test_processed_and_reports(spark, tables_dir):
    proc = m.processed(_docs(tables_dir))
    out = jobs.to_processed(spark, tables_dir)
    assert_same_rows(rows_of(out), [tuple(r[c] for c in out.columns) for r in proc])
    known = [r for r in proc if r["is_hazardous"] is not None]
    expected = [(k, m.mean(m.nan_free([r["velocity_km_s"] for r in g])),
                 m.mean(m.nan_free([r["est_diameter_km_min_avg"] for r in g])),
                 sum(1 for r in g if r["id"] is not None))
                for k, g in m.group(known, lambda r: r["is_hazardous"]).items()]
    report = jobs.risk_report(spark, tables_dir)
    assert_same_rows(rows_of(report), expected)
    flags = [r["is_hazardous"] for r in report.collect()]
    assert flags == sorted(flags)
    daily = [(k, len(g)) for k, g in m.group(
        [r for r in proc if r["close_approach_date"] is not None],
        lambda r: r["close_approach_date"]).items()]
    out = jobs.daily_report(spark, tables_dir).collect()
    assert_same_rows([tuple(r) for r in out], daily)
    assert [r[0] for r in out] == sorted(r[0] for r in out)


def test_validate_records(spark, tables_dir):
    expected = []
    for d, feed_date, pos, rec in m.listings(_docs(tables_dir)):
        rid = m._str(m._get(rec, "id"))
        lst = m._get(rec, "close_approach_data")
        has = isinstance(lst, list) and len(lst) > 0
        if rec is None or not has:
            expected.append((d["payload_id"], feed_date, pos, rid, "no_approach"))
        if has and m.decimal(m._get(m.first_approach(rec), "relative_velocity",
                                    "kilometers_per_second")) is None:
            expected.append((d["payload_id"], feed_date, pos, rid, "bad_velocity"))
        b = m.bronze_row(rec)
        if rec is None or b["diameter_km_min"] is None or b["diameter_km_max"] is None:
            expected.append((d["payload_id"], feed_date, pos, rid, "bad_diameter"))
    assert_same_rows(rows_of(jobs.validate_records(spark, tables_dir)), expected)
