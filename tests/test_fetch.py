"""Parallel fetching: bounded retries, redacted errors, replayed archives."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from flyby.config import new_work_dir
from flyby.sources import fetch

# Transports defined here run inside Spark tasks; ship this module with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Answers 429 twice per window, then 200; a made-up service for the test."""

    def __init__(self):
        self.calls = {}

    def __call__(self, start, end, timeout):
        n = self.calls[(start, end)] = self.calls.get((start, end), 0) + 1
        if n <= 2:
            return fetch.Response(429, '{"error": "slow down"}')
        return fetch.Response(200, f'{{"near_earth_objects": {{"{start}": []}}}}')


class BrokenTransport:
    """Always fails with a message that contains a made-up key."""

    def __call__(self, start, end, timeout):
        raise ConnectionError("refused: https://feed.invalid/?api_key=MADEUPKEY123")


def _windows(spark, n):
    return spark.createDataFrame([(f"2024-01-{i:02d}", f"2024-01-{i:02d}") for i in range(1, n + 1)],
                                 "start_date string, end_date string")


def test_retries_until_success(spark):
    out = fetch.fetch_windows(_windows(spark, 6), FlakyTransport(), parallelism=3,
                              max_attempts=3, backoff_seconds=0.0).collect()
    assert len(out) == 6
    assert {(r["attempt"], r["http_status"]) for r in out} == {(3, 200)}


def test_bounded_retries_and_redaction(spark):
    out = fetch.fetch_windows(_windows(spark, 2), BrokenTransport(), parallelism=2,
                              max_attempts=2, backoff_seconds=0.0).collect()
    assert {(r["attempt"], r["http_status"]) for r in out} == {(2, None)}
    assert all("MADEUPKEY123" not in r["error"] and "REDACTED" in r["error"] for r in out)


def test_file_transport_replays_archive(spark):
    root = new_work_dir(spark, "archive")
    spark.createDataFrame([('{"a": 1}\n{"b": 2}', "2024-01-01", "2024-01-08")],
                          "body string, start_date string, end_date string") \
        .write.partitionBy("start_date", "end_date").text(root)
    transport = fetch.FileTransport(root)
    assert transport("2024-01-01", "2024-01-08", 1.0) == fetch.Response(200, '{"a": 1}\n{"b": 2}')
    assert transport("2024-01-09", "2024-01-16", 1.0).status == 404
