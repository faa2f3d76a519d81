"""A small invented feed document with known results, and payload-row builders.

All values are made up for the tests; numbers are exact in binary so results
can be compared with equality.
"""

from __future__ import annotations

import copy
import json
from datetime import date, datetime

GOLDEN = {
    "element_count": 4,
    "near_earth_objects": {
        "2026-04-15": [
            {"id": "1001", "name": "(T 1)", "absolute_magnitude_h": 20.5,
             "is_potentially_hazardous_asteroid": True,
             "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.25,
                                                   "estimated_diameter_max": 0.75}},
             "close_approach_data": [
                 {"close_approach_date": "2026-04-15",
                  "relative_velocity": {"kilometers_per_second": "10.5"},
                  "miss_distance": {"kilometers": "1000000.50"}, "orbiting_body": "Earth"},
                 {"close_approach_date": "1999-01-01",
                  "relative_velocity": {"kilometers_per_second": "99"},
                  "miss_distance": {"kilometers": "9"}, "orbiting_body": "Venus"}]},
            {"id": "1002", "name": "(T 2)", "absolute_magnitude_h": 25,
             "is_potentially_hazardous_asteroid": False,
             "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.125,
                                                   "estimated_diameter_max": 0.375}},
             "close_approach_data": [
                 {"close_approach_date": "2026-04-15",
                  "relative_velocity": {"kilometers_per_second": "4"},
                  "miss_distance": {"kilometers": "45290298.25"}, "orbiting_body": "Earth"}]},
        ],
        "2026-04-16": [
            {"id": "1003", "name": "Tést, \"B\"", "absolute_magnitude_h": 18.0,
             "is_potentially_hazardous_asteroid": True,
             "estimated_diameter": {"kilometers": {"estimated_diameter_min": 1.0,
                                                   "estimated_diameter_max": 2.0}},
             "close_approach_data": [
                 {"close_approach_date": "2026-04-16",
                  "relative_velocity": {"kilometers_per_second": "20.5"},
                  "miss_distance": {"kilometers": "750000"}, "orbiting_body": "Mars"}]},
            {"id": "1004", "name": "(T 4)", "absolute_magnitude_h": 22.25,
             "is_potentially_hazardous_asteroid": False, "undeclared": {"x": 1},
             "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.5,
                                                   "estimated_diameter_max": 1.0}},
             "close_approach_data": [
                 {"close_approach_date": "2026-04-15",
                  "relative_velocity": {"kilometers_per_second": "8.0"},
                  "miss_distance": {"kilometers": "384400"}, "orbiting_body": "Earth"}]},
        ],
        "2026-04-17": [],
    },
}

BRONZE = [
    ("1001", "(T 1)", 20.5, 0.25, 0.75, "2026-04-15", 10.5, 1000000.5, True),
    ("1002", "(T 2)", 25.0, 0.125, 0.375, "2026-04-15", 4.0, 45290298.25, False),
    ("1003", "Tést, \"B\"", 18.0, 1.0, 2.0, "2026-04-16", 20.5, 750000.0, True),
    ("1004", "(T 4)", 22.25, 0.5, 1.0, "2026-04-15", 8.0, 384400.0, False),
]
SILVER = [
    ("1001", "(T 1)", 20.5, "2026-04-15", 10.5, 1000000.5, True, 0.5),
    ("1002", "(T 2)", 25.0, "2026-04-15", 4.0, 45290298.25, False, 0.25),
    ("1003", "Tést, \"B\"", 18.0, "2026-04-16", 20.5, 750000.0, True, 1.5),
    ("1004", "(T 4)", 22.25, "2026-04-15", 8.0, 384400.0, False, 0.75),
]
PROCESSED = [
    ("1001", "(T 1)", 20.5, 0.5, True, "2026-04-15", "1000000.50", 10.5, "Earth"),
    ("1002", "(T 2)", 25.0, 0.25, False, "2026-04-15", "45290298.25", 4.0, "Earth"),
    ("1003", "Tést, \"B\"", 18.0, 1.5, True, "2026-04-16", "750000", 20.5, "Mars"),
    ("1004", "(T 4)", 22.25, 0.75, False, "2026-04-15", "384400", 8.0, "Earth"),
]
RISK_SUMMARY = [(False, 6.0, 0.5, 2), (True, 15.5, 1.0, 2)]
DAILY_TRENDS = [("2026-04-15", 3), ("2026-04-16", 1)]

PAYLOAD_SCHEMA = ("payload_id bigint, request_id bigint, run_date date, start_date string, "
                  "end_date string, attempt int, http_status int, fetched_at timestamp, "
                  "landed_at timestamp, body string")


def golden() -> dict:
    """A deep copy of the golden document, for tests to change."""
    return copy.deepcopy(GOLDEN)


def record(doc: dict, rid: str) -> dict:
    for lst in doc["near_earth_objects"].values():
        for rec in lst or []:
            if rec and rec.get("id") == rid:
                return rec
    raise KeyError(rid)


def payload(payload_id: int, body, run: str = "2026-04-22", status: int | None = 200,
            fetched: str = "2026-04-22 02:00:00", landed: str | None = "2026-04-22 02:01:00",
            start: str = "2026-04-15", end: str = "2026-04-21") -> tuple:
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (payload_id, None, date.fromisoformat(run), start, end, 1, status,
            datetime.fromisoformat(fetched), None if landed is None else datetime.fromisoformat(landed),
            text)


def payload_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)
