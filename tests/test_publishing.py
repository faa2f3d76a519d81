"""Publishing from landed files, the dashboard's star schema, and reports on raw documents and restated counts."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from flyby.config import new_work_dir
from flyby.plans import jobs, medallion, star_schema
from flyby.sinks import landing
from tests import golden as g
from tests import model
from tests.compare import assert_same_rows, rows_of


def _good(tables_dir, landed_only=True):
    return model.good_documents(model.load(tables_dir, "feed_payloads"), landed_only)


def test_layers_from_landed_files(spark, tables_dir):
    newest = {}
    for doc in _good(tables_dir, landed_only=False):
        key = (doc["fetched_at"], doc["payload_id"])
        newest[doc["run_date"]] = max(newest.get(doc["run_date"], (key, doc)), (key, doc), key=lambda x: x[0])
    silver = [model.silver_row(b) for b in model.bronze([doc for _, doc in newest.values()])]
    expected = [(flag, model.mean([r["velocity_kms"] for r in rows if r["velocity_kms"] is not None]),
                 model.mean([r["avg_diameter_km"] for r in rows if r["avg_diameter_km"] is not None]),
                 sum(r["id"] is not None for r in rows))
                for flag, rows in model.group(silver, lambda r: r["is_hazardous"]).items()]
    assert_same_rows(rows_of(jobs.landed_feed_medallion(spark, tables_dir)), expected)


@pytest.mark.parametrize("text", ["", "\n", '{"near_earth_objects": {"2026-04-15": [', '{"near_earth_objects": {}} {}'])
def test_one_unusable_file_changes_no_table(spark, text, tmp_path):
    """The second file is damaged on purpose: empty, blank, cut off, or followed by other text."""
    root, t = str(tmp_path / "landing"), medallion.LayerTables.fresh(spark, "landed-test")
    landing.land_raw(g.payload_frame(spark, [g.payload(1, g.golden(), run="2026-04-22")]), root)
    medallion.refresh_from_landing(spark, root, t)
    tables = (t.bronze, t.silver, t.risk_summary, t.daily_trends)
    before = [Counter(map(str, rows_of(spark.table(name)))) for name in tables]
    folder = tmp_path / "landing" / "run_date=2026-04-23"
    folder.mkdir()
    (folder / "part-0.txt").write_text(text)
    with pytest.raises(medallion.UnusableSnapshot, match="run_date=2026-04-23"):
        medallion.refresh_from_landing(spark, root, t)
    assert [Counter(map(str, rows_of(spark.table(name)))) for name in tables] == before
    (folder / "part-0.txt").write_text(json.dumps(g.golden()))
    medallion.refresh_from_landing(spark, root, t)
    assert spark.table(t.bronze).count() == 8


def test_nothing_landed_changes_no_table(spark):
    root = new_work_dir(spark, "landing")
    landing.land_raw(g.payload_frame(spark, [g.payload(1, "{}", run="2026-04-22")]), root)
    with pytest.raises(medallion.UnusableSnapshot, match="no landed file"):
        medallion.refresh_from_landing(spark, root, medallion.LayerTables.fresh(spark, "landed-test"))


def test_star_schema(spark, tables_dir):
    current = model.current_approaches(_good(tables_dir))
    newest = {}
    for row in current:
        key = (row["fetched_at"], row["payload_id"], row["close_approach_date"])
        if row["id"] not in newest or key > newest[row["id"]][0]:
            newest[row["id"]] = key, row
    expected = [(r["id"], model.strict_date(r["close_approach_date"]),
                 *(newest[r["id"]][1][c] for c in ("asteroid_name", "absolute_magnitude", "avg_diameter_km", "is_hazardous")),
                 r["velocity_kms"], r["miss_distance_km"], r["orbiting_body"]) for r in current]
    assert_same_rows(rows_of(jobs.dashboard_star_schema(spark, tables_dir)), expected)


def test_facts_without_dimension_row_fail(spark):
    facts = spark.createDataFrame([("1",), ("2",)], "id string")
    star_schema.check_references(facts, facts, "id")
    for objects in (facts.where("id = '1'"), facts.union(facts)):
        with pytest.raises(star_schema.UnmatchedFacts):
            star_schema.check_references(facts, objects, "id")


def test_trend_restatements(spark, tables_dir):
    runs = {}
    for doc in _good(tables_dir):
        key = (doc["landed_at"], doc["payload_id"])
        if doc["run_date"] not in runs or key > runs[doc["run_date"]][0]:
            runs[doc["run_date"]] = key, doc
    published = defaultdict(list)
    for run_date, (_, doc) in sorted(runs.items()):
        first, last = model.strict_date(doc["start_date"]), model.strict_date(doc["end_date"])
        counts = Counter(b["close_approach_date"] for b in model.bronze([doc]))
        for day in model.calendar(first, last) if first and last else ():
            published[day].append((run_date, counts[day.isoformat()]))
    expected = [(day, len(runs), *runs[0], *runs[-1], sum(a[1] != b[1] for a, b in zip(runs, runs[1:])))
                for day, runs in published.items()]
    assert_same_rows(rows_of(jobs.trend_restatements(spark, tables_dir)), expected)


def test_raw_archive_plan(spark, tables_dir):
    n = Counter(row["payload_id"] for row in model.current_approaches(_good(tables_dir)))
    bodies = {r["payload_id"]: r["body"] for r in model.load(tables_dir, "feed_payloads")}
    expected = [(d["payload_id"], n[d["payload_id"]], not n[d["payload_id"]], len(bodies[d["payload_id"]])) for d in _good(tables_dir)]
    assert_same_rows(rows_of(jobs.raw_archive_plan(spark, tables_dir)), expected)


def test_shareable_raw_feed(spark, tables_dir):
    bodies = {r["payload_id"]: r["body"] for r in model.load(tables_dir, "feed_payloads")}
    masked = {d["payload_id"]: re.subn("api_key=[A-Za-z0-9-]+", "api_key=REDACTED", bodies[d["payload_id"]]) for d in _good(tables_dir)}
    assert {(r.payload_id, r.n_masked, r.body) for r in jobs.shareable_raw_feed(spark, tables_dir).collect()} == {
        (i, n, body) for i, (body, n) in masked.items()}
