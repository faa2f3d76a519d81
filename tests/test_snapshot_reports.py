"""Withdrawn snapshots, approaches to come, freshness of the tables and turnover of objects, against a plain model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from flyby.config import new_work_dir, unique_table_name
from flyby.operators import feed, history
from flyby.plans import jobs
from flyby.sinks.history import merge_into_history, withdraw_documents
from tests import golden as g
from tests import model
from tests.compare import assert_same_rows, rows_of


def _good(tables_dir):
    return model.good_documents(model.load(tables_dir, "feed_payloads"))


def test_snapshot_withdrawal(spark, tables_dir):
    docs = _good(tables_dir)
    faulty = {d["payload_id"] for d in docs if (d["start_date"], d["end_date"]) == ("2024-06-10", "2024-06-17")}
    left = {(r["id"], r["close_approach_date"]): r["payload_id"]
            for r in model.current_approaches([d for d in docs if d["payload_id"] not in faulty])}
    expected = []
    for r in model.current_approaches(docs):
        if r["payload_id"] in faulty:
            now = left.get((r["id"], r["close_approach_date"]))
            expected.append((r["id"], r["close_approach_date"], "removed" if now is None else "restored", r["payload_id"], now))
    assert_same_rows(rows_of(jobs.snapshot_withdrawal(spark, tables_dir)), expected)


def test_withdrawn_and_merged_again(spark):
    changed = g.golden()
    g.record(changed, "1001")["name"] = "(wrong)"
    changed["near_earth_objects"]["2026-04-17"] = [{**g.record(g.golden(), "1002"), "id": "9"}]
    listed = history.silver_listings(feed.good_documents(g.payload_frame(spark, [
        g.payload(1, g.golden(), fetched="2026-04-22 02:00:00"), g.payload(2, changed, fetched="2026-04-23 02:00:00")])))
    root, name = new_work_dir(spark, "h"), unique_table_name("h")
    before = rows_of(merge_into_history(listed, root, name))
    for _ in range(2):  # a second withdrawal changes nothing
        changes = withdraw_documents(listed, F.col("payload_id") == 2, root, name).collect()
        assert sorted((r.id, r.outcome) for r in changes) == [("1001", "restored"), ("1002", "restored"), ("1003", "restored"),
                                                              ("1004", "restored"), ("9", "removed")]
        assert {(r.id, r.asteroid_name) for r in spark.table(name).collect()} >= {("1001", "(T 1)")}
        assert spark.table(name).count() == 4
    assert_same_rows(rows_of(merge_into_history(listed, root, name)), before)


def test_upcoming_approaches(spark, tables_dir):
    docs = _good(tables_dir)
    as_of = max(d["run_date"] for d in docs)
    best = {}
    for doc, feed_date, pos, rec in model.listings(docs):
        for n, a in enumerate((rec or {}).get("close_approach_data") or []):
            day = model.strict_date((a or {}).get("close_approach_date"))
            if rec.get("id") is None or day is None or day < as_of:
                continue
            key = rec["id"], a["close_approach_date"], a.get("orbiting_body")
            order = (-doc["fetched_at"].timestamp(), -doc["payload_id"], feed_date, pos, n)
            row = (*key, rec.get("name"), rec.get("is_potentially_hazardous_asteroid"),
                   model.decimal(model._get(a, "miss_distance", "kilometers")),
                   model.decimal(model._get(a, "relative_velocity", "kilometers_per_second")), (day - as_of).days)
            best[key] = min(best.get(key, (order, row)), (order, row), key=lambda x: x[0])
    assert best
    assert_same_rows(rows_of(jobs.upcoming_approaches(spark, tables_dir)), [row for _, row in best.values()])


def test_published_freshness(spark, tables_dir):
    payloads, docs = model.load(tables_dir, "feed_payloads"), _good(tables_dir)
    expected = []
    for day in model.calendar(min(p["run_date"] for p in payloads), max(p["run_date"] for p in payloads)):
        landed = [(d["run_date"], d["landed_at"], d["payload_id"]) for d in docs if d["landed_at"].date() < day + timedelta(days=1)]
        run, _, payload = max(landed, default=(None,) * 3)
        expected.append((day, payload, run, run and (day - run).days))
    assert_same_rows(rows_of(jobs.published_freshness(spark, tables_dir)), expected)


def test_monthly_object_turnover(spark, tables_dir):
    ids = {month: {r["id"] for r in rows} for month, rows in model.group(
        model.current_approaches(_good(tables_dir)), lambda r: r["close_approach_date"][:7]).items()}
    expected = []
    for month, here in ids.items():
        year, number = map(int, month.split("-"))
        before = ids.get(f"{year - (number == 1):04d}-{(number - 2) % 12 + 1:02d}", set())
        earlier = set().union(*(x for m, x in ids.items() if m < month))
        expected.append((month, len(here), len(here - earlier), len(here & before), len(before - here)))
    assert_same_rows(rows_of(jobs.monthly_object_turnover(spark, tables_dir)), expected)
