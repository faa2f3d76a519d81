"""Raw files that land in any order, over several restarts, give one history."""

from __future__ import annotations

import json
import random

from flyby.config import new_work_dir
from flyby.plans import stream_jobs
from flyby.sinks import landing
from flyby.sinks.monthly import MonthlyStore
from flyby.streaming import live_history
from tests import golden as g
from tests import model
from tests.compare import assert_same_rows, rows_of


def _figures(current: list[dict]) -> list[tuple]:
    return [(*key, len(rows), *(model.mean(model.nan_free([r[c] for r in rows])) for c in ("velocity_kms", "avg_diameter_km")))
            for key, rows in model.group(current, lambda r: (r["close_approach_date"], r["is_hazardous"])).items()]


def test_live_history_refresh(spark, tables_dir):
    docs = model.good_documents(model.load(tables_dir, "feed_payloads"))
    assert_same_rows(rows_of(stream_jobs.live_history_refresh(spark, tables_dir)), _figures(model.current_approaches(docs)))


def test_arrival_in_pieces(spark):
    """Files arrive shuffled and repeated, one is cut off on purpose, and the stream restarts after each arrival."""
    changed = g.golden()
    g.record(changed, "1001")["is_potentially_hazardous_asteroid"] = False
    g.record(changed, "1003")["close_approach_data"][0]["relative_velocity"]["kilometers_per_second"] = "NaN"
    other = g.golden()
    for n, records in enumerate(other["near_earth_objects"].values()):
        for record in records:
            record["close_approach_data"][0]["close_approach_date"] = f"2026-05-0{n + 1}"
    rows = [g.payload(1, g.golden(), fetched="2026-04-22 02:00:00"), g.payload(2, changed, fetched="2026-04-23 02:00:00"),
            g.payload(3, other, fetched="2026-04-21 02:00:00"), g.payload(4, '{"near_earth_objects": {', fetched="2026-04-24 02:00:00")]
    docs = [{"payload_id": r[0], "fetched_at": r[7], "neo": model.feed_map(r[9])} for r in rows[:3]]
    current = model.current_approaches(docs)
    for seed in range(2):
        root, store = new_work_dir(spark, "landing"), MonthlyStore(new_work_dir(spark, "live"))
        checkpoint, arriving = new_work_dir(spark, "checkpoint"), [*rows, rows[seed]]
        random.Random(seed).shuffle(arriving)
        untouched = None
        for row in arriving:
            landing.land_each(g.payload_frame(spark, [row]), root)
            live_history.live_history(live_history.landed_files(spark, root, 1), store, checkpoint)
            may = store.versions(spark, 1 << 62).get("2026-05")
            assert untouched in (None, may)  # documents of April leave the files of May alone
            untouched = may
        assert_same_rows(rows_of(store.read(spark, "figures")), _figures(current))
        assert {(r.id, r.close_approach_date, r.payload_id) for r in store.read(spark, "history").collect()} == {
            (r["id"], r["close_approach_date"], r["payload_id"]) for r in current}
        unusable = spark.read.parquet(f"{store.root}/unusable").collect()
        assert [r.reason for r in unusable] == ["not_json"] and "payload_id=4/" in unusable[0].source_file


def test_documents_over_many_lines(spark):
    """A pretty-printed file is one document; a cut one (on purpose) is recorded once, not once per line."""
    text = json.dumps(g.golden(), indent=2)
    rows = [g.payload(1, text, fetched="2026-04-22 02:00:00"), g.payload(2, text[:-9], fetched="2026-04-23 02:00:00")]
    root, store = new_work_dir(spark, "landing"), MonthlyStore(new_work_dir(spark, "live"))
    landing.land_each(g.payload_frame(spark, rows), root)
    live_history.live_history(live_history.landed_files(spark, root), store, new_work_dir(spark, "checkpoint"))
    current = model.current_approaches([{"payload_id": 1, "fetched_at": rows[0][7], "neo": model.feed_map(text)}])
    assert current
    assert_same_rows(rows_of(store.read(spark, "figures")), _figures(current))
    assert [r.reason for r in spark.read.parquet(f"{store.root}/unusable").collect()] == ["not_json"]
