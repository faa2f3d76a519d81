"""Backfill requests: windows, audits and the fetch plan, on rows built here."""

from __future__ import annotations

from datetime import date, datetime

from flyby.operators import requests

from tests.compare import assert_same_rows, rows_of

SCHEMA = ("request_id bigint, requested_at timestamp, requested_by string, run_date date, "
          "start_date date, end_date date, reason string")


def _req(rid, at, run=None, start=None, end=None):
    d = date.fromisoformat
    return (rid, datetime.fromisoformat(at), "someone", run and d(run), start and d(start),
            end and d(end), None)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_windows_from_run_dates_and_ranges(spark):
    frame = _frame(spark, [
        _req(1, "2024-03-01 00:00:00", run="2024-03-01"),
        _req(2, "2024-03-01 00:00:00", start="2026-04-01", end="2026-04-20"),
        _req(3, "2024-03-01 00:00:00", run="2024-01-01", start="2024-05-01", end="2024-05-03"),
        _req(4, "2024-03-01 00:00:00"),
        _req(5, "2024-03-01 00:00:00", start="2024-05-03", end="2024-05-01"),
        _req(6, "2024-03-01 00:00:00", start="2024-05-03"),
        _req(7, "2024-03-01 00:00:00", start="2024-05-03", end="2024-05-03"),
    ])
    windows, rejected = requests.request_windows(frame)
    assert_same_rows(rows_of(windows), [
        (1, "2024-02-22", "2024-02-29"),
        (2, "2026-04-01", "2026-04-08"), (2, "2026-04-09", "2026-04-16"),
        (2, "2026-04-17", "2026-04-20"),
        (3, "2024-05-01", "2024-05-03"),
        (7, "2024-05-03", "2024-05-03"),
    ])
    assert_same_rows(rows_of(rejected), [(4, "no_dates"), (5, "end_before_start"), (6, "no_dates")])


def test_request_audit(spark):
    frame = _frame(spark, [
        _req(1, "2024-03-01 00:00:00", run="2024-03-01"),
        _req(2, "2024-02-01 00:00:00", run="2024-03-01"),
        _req(3, "2024-02-01 00:00:00", run="2024-03-01"),
        _req(4, "2024-03-01 00:00:00"),
        _req(5, "2024-03-01 00:00:00"),
        _req(6, "2024-03-01 00:00:00", start="2024-05-03", end="2024-05-01"),
        _req(7, "2024-03-02 00:00:00", start="2024-05-03", end="2024-05-01"),
        _req(8, "2024-03-02 00:00:00", end="2024-05-01"),
        _req(9, "2024-03-02 00:00:00", run="2024-04-01", end="2024-05-01"),
    ])
    assert_same_rows(rows_of(requests.request_audit(frame)), [
        (1, "duplicate", 2), (3, "duplicate", 2),
        (4, "no_dates", None), (5, "no_dates", None),
        (6, "end_before_start", None), (7, "end_before_start", None), (7, "duplicate", 6),
        (8, "no_dates", None),
    ])


def test_backfill_plan(spark):
    windows = spark.createDataFrame(
        [(1, "2024-01-01", "2024-01-08"), (2, "2024-01-01", "2024-01-08"),
         (2, "2024-01-09", "2024-01-16"), (3, "2024-01-17", "2024-01-24")],
        "request_id bigint, start_date string, end_date string")
    covered = spark.createDataFrame([("2024-01-09", "2024-01-16")],
                                    "start_date string, end_date string")
    assert_same_rows(rows_of(requests.backfill_plan(windows, covered)),
                     [("2024-01-01", "2024-01-08", 2, 1), ("2024-01-17", "2024-01-24", 1, 3)])
