"""A backfill over a made-up service that fails, answers late, refuses and recovers."""

from __future__ import annotations

import json
import time
from datetime import date, datetime

import pytest

from flyby.config import new_work_dir
from flyby.operators import feed, history
from flyby.plans import backfill
from flyby.sinks.history import merge_into_history
from flyby.sources import fetch, replay
from tests import golden as g

GOOD = json.dumps({"links": {"self": "https://feed.invalid/?api_key=MADE-UP-1"}, **g.golden()}, indent=1)
# Per run date of a request: what the service answers to its window, request by request.
REPLIES = {
    22: [(503, 10, "busy"), (200, 31_000, GOOD), (200, 900, GOOD)],
    10: [(None, None, None), (None, None, None), (429, 5, '{"error": "api_key=MADE-UP-2"}'), (200, 40, GOOD)],
    11: [(200, 10, '{"near_earth_objects": {"2026-04-03": "none"}}'), (200, 10, '{"near_earth_objects": {}}')],
    12: [(403, 10, "forbidden")],
    13: [],
}


def window(day: int) -> tuple[str, str]:
    return f"2026-04-{day - 8:02d}", f"2026-04-{day - 1:02d}"


@pytest.fixture
def service(spark):
    rows = [(100 * day + n, *window(day), *reply) for day, replies in REPLIES.items() for n, reply in enumerate(replies)]
    return spark.createDataFrame(rows, "reply_id long, start_date string, end_date string, http_status int, "
                                       "elapsed_ms int, body string").repartition(3)


def test_two_runs(spark, service):
    asked = spark.createDataFrame([(day, datetime(2026, 5, 1), date(2026, 4, day), None, None) for day in (*REPLIES, 22)],
                                  "request_id long, requested_at timestamp, run_date date, start_date date, end_date date")
    store, known = backfill.BackfillStore.fresh(spark), g.golden()
    del known["near_earth_objects"]["2026-04-16"][0]
    g.record(known, "1001")["name"] = "(old)"
    merge_into_history(history.silver_listings(feed.good_documents(g.payload_frame(spark, [g.payload(1, known)]))),
                       store.history_root, store.history)

    def run(served=None) -> dict[tuple, tuple]:
        root = new_work_dir(spark, "replies")
        replay.record_replies(service, root, served)
        report = backfill.run_backfill(asked, replay.ReplayTransport(root), store, max_attempts=3, backoff_seconds=0.0)
        return {(r.start_date, r.end_date): tuple(r)[2:] for r in report.collect()}

    assert run() == {window(22): ("landed", 4, 1, 1), window(10): ("failed", 0, 0, 0), window(11): ("refused", 0, 0, 0),
                     window(12): ("failed", 0, 0, 0), window(13): ("failed", 0, 0, 0)}
    current = {r.id: r for r in spark.table(store.history).collect()}
    assert len(current) == 4 and current["1001"].asteroid_name == "(T 1)"
    files = spark.read.text(store.landing, recursiveFileLookup=True).collect()
    assert len(files) == 1 and "REDACTED" in files[0].value and "MADE-UP" not in str(files)
    # The next run asks only for what is missing, and goes on where the service stopped.
    assert run(spark.table(store.ledger)) == {window(10): ("landed", 4, 0, 0), window(11): ("landed", 0, 0, 0),
                                              window(12): ("failed", 0, 0, 0), window(13): ("failed", 0, 0, 0)}
    ledger = {(r.start_date, r.end_date): (r.outcome, r.attempts) for r in spark.table(store.ledger).collect()}
    assert ledger == {window(22): ("landed", 3), window(10): ("landed", 4), window(11): ("landed", 2),
                      window(12): ("failed", 4), window(13): ("failed", 6)}
    assert spark.table(store.history).count() == 4


def test_slow_answer_ends_by_its_deadline(monkeypatch):
    """An answer that arrives byte by byte, each in time, is given up when the whole takes too long."""
    class Trickle:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return None

        def read1(self, _):
            time.sleep(0.02)
            return b"x"

    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: Trickle())
    began = time.monotonic()
    response = fetch.HttpTransport("https://feed.invalid", "MADE-UP")("2026-04-01", "2026-04-08", 0.2)
    assert response.status is None and "TimeoutError" in response.error
    assert time.monotonic() - began < 2
