"""A brute-force model of the feed semantics in plain Python.

It parses every body with the standard ``json`` module and applies the rules
record by record, with no Spark involved, so that query results can be
compared with an independent computation on small tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_by_payload(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r["payload_id"] not in seen:
            seen.add(r["payload_id"])
            out.append(r)
    return out


def _reject_constant(token):
    raise ValueError(token)


def parse_json(text):
    """The decoded value, or a marker when the text is not one JSON value."""
    if text is None:
        return _BAD
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return _BAD


_BAD = object()


def feed_map(body):
    """The near_earth_objects dict of a good body, else None."""
    doc = parse_json(body)
    if doc is _BAD or not isinstance(doc, dict):
        return None
    neo = doc.get("near_earth_objects")
    if not isinstance(neo, dict):
        return None
    if not all(v is None or isinstance(v, list) for v in neo.values()):
        return None
    return neo


def quarantine_reason(row):
    status = row["http_status"]
    if status is None:
        return "no_response"
    if status != 200:
        return "http_error"
    if feed_map(row["body"]) is not None:
        return None
    doc = parse_json(row["body"])
    if doc is _BAD:
        return "not_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("near_earth_objects"), dict):
        return "no_feed"
    return "bad_date_value"


def good_documents(payloads, landed_only=True):
    out = []
    for r in distinct_by_payload(payloads):
        if r["http_status"] != 200 or (landed_only and r["landed_at"] is None):
            continue
        neo = feed_map(r["body"])
        if neo is not None:
            out.append({**{k: v for k, v in r.items() if k != "body"}, "neo": neo,
                        "doc": json.loads(r["body"])})
    return out


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _str(v):
    return v if isinstance(v, str) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def decimal(text):
    if not isinstance(text, str):
        return None
    if text == "NaN":
        return float("nan")
    return float(text) if DECIMAL.match(text) else None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def first_approach(rec):
    lst = _get(rec, "close_approach_data")
    if isinstance(lst, list) and lst:
        return lst[0] if isinstance(lst[0], dict) else None
    return None


def listings(docs):
    for d in docs:
        for feed_date, lst in d["neo"].items():
            for pos, rec in enumerate(lst or []):
                yield d, feed_date, pos, rec


def bronze_row(rec):
    a = first_approach(rec)
    return {
        "id": _str(_get(rec, "id")),
        "asteroid_name": _str(_get(rec, "name")),
        "absolute_magnitude": _num(_get(rec, "absolute_magnitude_h")),
        "diameter_km_min": _num(_get(rec, "estimated_diameter", "kilometers", "estimated_diameter_min")),
        "diameter_km_max": _num(_get(rec, "estimated_diameter", "kilometers", "estimated_diameter_max")),
        "close_approach_date": _str(_get(a, "close_approach_date")),
        "velocity_kms": decimal(_get(a, "relative_velocity", "kilometers_per_second")),
        "miss_distance_km": decimal(_get(a, "miss_distance", "kilometers")),
        "is_hazardous": _bool(_get(rec, "is_potentially_hazardous_asteroid")),
    }


def silver_row(b):
    lo, hi = b["diameter_km_min"], b["diameter_km_max"]
    out = {k: v for k, v in b.items() if k not in ("diameter_km_min", "diameter_km_max")}
    out["avg_diameter_km"] = None if lo is None or hi is None else (lo + hi) / 2
    return out


def bronze(docs):
    return [bronze_row(rec) for _, _, _, rec in listings(docs)]


def processed(docs):
    out = []
    for _, _, _, rec in listings(docs):
        b = bronze_row(rec)
        a = first_approach(rec)
        lo, hi = b["diameter_km_min"], b["diameter_km_max"]
        out.append({
            "id": b["id"], "name": b["asteroid_name"], "absolute_magnitude": b["absolute_magnitude"],
            "est_diameter_km_min_avg": None if lo is None or hi is None else (lo + hi) / 2,
            "is_hazardous": b["is_hazardous"], "close_approach_date": b["close_approach_date"],
            "miss_distance_km": _str(_get(a, "miss_distance", "kilometers")),
            "velocity_km_s": b["velocity_kms"], "orbiting_body": _str(_get(a, "orbiting_body")),
        })
    return out


def strict_date(text):
    if not isinstance(text, str) or not ISO_DATE.match(text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def current_approaches(docs):
    best = {}
    for d, feed_date, pos, rec in listings(docs):
        s = silver_row(bronze_row(rec))
        if s["id"] is None or strict_date(s["close_approach_date"]) is None:
            continue
        a = first_approach(rec)
        key = (s["id"], s["close_approach_date"])
        order = (-d["fetched_at"].timestamp(), -d["payload_id"], feed_date, pos)
        row = {**s, "orbiting_body": _str(_get(a, "orbiting_body")),
               "payload_id": d["payload_id"], "fetched_at": d["fetched_at"]}
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return [r for _, r in best.values()]


def nan_free(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def mean(values):
    return sum(values) / len(values) if values else None


def group(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def calendar(lo: date, hi: date):
    d = lo
    while d <= hi:
        yield d
        d += timedelta(days=1)


def as_utc(ts: datetime) -> float:
    return ts.timestamp()
