"""Streaming jobs: results survive stops, restarts and replays."""

from __future__ import annotations

from flyby.config import new_work_dir
from flyby.operators import feed, layers, summaries
from flyby.plans import medallion
from flyby.plans.medallion import feed_layers
from flyby.streaming import jobs as streams
from flyby.streaming.common import payload_stream, read_sink

from tests import golden as g
from tests.compare import assert_same_rows, rows_of


def _day(doc_date: str, ids: list[str], magnitude: float = 20.0) -> dict:
    base = g.record(g.golden(), "1001")
    recs = []
    for i in ids:
        rec = {**base, "id": i, "name": f"(S {i})", "absolute_magnitude_h": magnitude}
        rec["close_approach_data"] = [{**base["close_approach_data"][0],
                                       "close_approach_date": doc_date,
                                       "miss_distance": {"kilometers": "1000.5"}}]
        recs.append(rec)
    return {"element_count": len(recs), "near_earth_objects": {doc_date: recs}}


def _arrivals(spark):
    """Four arrivals: two runs, a repeated copy, a late older run, a broken body."""
    return [
        [g.payload(1, _day("2026-04-15", ["1", "2"]), run="2026-04-16",
                   landed="2026-04-16 02:00:00"),
         g.payload(2, _day("2026-04-16", ["2", "3"]), run="2026-04-17",
                   landed="2026-04-17 02:00:00")],
        [g.payload(2, _day("2026-04-16", ["2", "3"]), run="2026-04-17",
                   landed="2026-04-17 02:00:00"),
         g.payload(3, '{"near_earth_objects": {"d": "x"}}', run="2026-04-18",
                   landed="2026-04-18 02:00:00")],
        [g.payload(4, _day("2026-04-14", ["1", "4"]), run="2026-04-15",
                   landed="2026-04-19 02:00:00"),
         g.payload(5, _day("2026-04-15", ["1"]), run="2026-04-16", landed=None)],
    ]


def _land(spark, folder, rows):
    g.payload_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run_in_steps(spark, start_query):
    """Land arrivals one by one, restarting the stream from its checkpoint each time."""
    folder = new_work_dir(spark, "arrivals")
    all_rows = []
    for step in _arrivals(spark):
        _land(spark, folder, step)
        all_rows += step
        start_query(payload_stream(spark, folder, max_files_per_trigger=1))
    start_query(payload_stream(spark, folder))
    return all_rows


def _landed_frame(spark, rows):
    return g.payload_frame(spark, [r for r in rows if r[8] is not None])


def test_incremental_bronze_append_exactly_once(spark):
    root = new_work_dir(spark, "inc")
    rows = _run_in_steps(spark, lambda s: streams.incremental_bronze_append(
        s, root, f"{root}/_checkpoint"))
    docs = feed.good_documents(_landed_frame(spark, rows))
    expected = layers.to_bronze(feed.listings(docs), keep=("payload_id", "feed_date", "pos"))
    out = read_sink(spark, f"{root}/bronze")
    assert_same_rows(rows_of(out, expected.columns), rows_of(expected))
    assert rows_of(read_sink(spark, f"{root}/quarantine")) == [(3, "bad_date_value")]


def test_snapshot_refresh_keeps_newest_run(spark):
    t = medallion.LayerTables.fresh(spark, "refresh")
    rows = _run_in_steps(spark, lambda s: streams.snapshot_refresh(
        s, t, f"{t.root}/_state", f"{t.root}/_checkpoint"))
    newest = g.payload_frame(spark, [r for r in rows if r[0] == 2][:1])
    expected = feed_layers(newest)["daily_trends"]
    assert_same_rows(rows_of(spark.table(t.daily_trends)), rows_of(expected))


def test_daily_objects_counts_each_object_once(spark):
    root = new_work_dir(spark, "daily")
    rows = _run_in_steps(spark, lambda s: streams.daily_objects(
        s, f"{root}/counts", f"{root}/_checkpoint"))
    bronze = feed_layers(_landed_frame(spark, rows))["bronze"]
    expected = summaries.distinct_objects_per_day(bronze).select("close_approach_date", "n_objects")
    assert_same_rows(rows_of(spark.read.parquet(f"{root}/counts")), rows_of(expected))


def test_new_objects_and_alerts_emit_once(spark):
    root = new_work_dir(spark, "firsts")
    _run_in_steps(spark, lambda s: streams.new_objects(s, f"{root}/objects",
                                                       f"{root}/_checkpoint"))
    got = {r["id"]: r["first_payload_id"] for r in read_sink(spark, f"{root}/objects").collect()}
    assert got == {"1": 1, "2": 1, "3": 2, "4": 4}
    root = new_work_dir(spark, "alerts")
    _run_in_steps(spark, lambda s: streams.hazard_alerts(s, f"{root}/alerts",
                                                         f"{root}/_checkpoint"))
    alerts = rows_of(read_sink(spark, f"{root}/alerts"), ["id", "close_approach_date", "payload_id"])
    assert_same_rows(alerts, [("1", "2026-04-15", 1), ("2", "2026-04-15", 1),
                              ("2", "2026-04-16", 2), ("3", "2026-04-16", 2),
                              ("1", "2026-04-14", 4), ("4", "2026-04-14", 4)])


def test_replayed_batch_replaces_only_its_own_output(spark):
    from flyby.streaming.common import write_batch

    path = new_work_dir(spark, "sink")
    write_batch(spark.range(3), path, 1)
    write_batch(spark.range(5), path, 2)
    write_batch(spark.range(2), path, 1)
    got = sorted((r["_batch"], r["id"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 0), (1, 1), (2, 0), (2, 1), (2, 2), (2, 3), (2, 4)]
