"""Current approaches and the summaries built on them, against the model."""

from __future__ import annotations

import math
from datetime import date, timedelta

from flyby.plans import jobs

from tests import model as m
from tests.compare import assert_same_rows, rows_of


def _current(tables_dir):
    return m.current_approaches(m.good_documents(m.load(tables_dir, "feed_payloads")))


def test_approach_history_upsert(spark, tables_dir):
    out = jobs.approach_history_upsert(spark, tables_dir)
    expected = [tuple(r[c] for c in out.columns) for r in _current(tables_dir)]
    assert_same_rows(rows_of(out), expected)


def test_object_approach_profile(spark, tables_dir):
    expected = []
    for k, g in m.group(_current(tables_dir), lambda r: r["id"]).items():
        miss = m.nan_free([r["miss_distance_km"] for r in g])
        vel = m.nan_free([r["velocity_kms"] for r in g])
        flags = [r["is_hazardous"] for r in g if r["is_hazardous"] is not None]
        expected.append((k, len(g), min(r["close_approach_date"] for r in g),
                         max(r["close_approach_date"] for r in g), min(miss) if miss else None,
                         max(vel) if vel else None, (True in flags) if flags else None))
    assert_same_rows(rows_of(jobs.object_approach_profile(spark, tables_dir)), expected)


def test_daily_hazard_share(spark, tables_dir):
    expected = []
    for k, g in m.group(_current(tables_dir), lambda r: r["close_approach_date"]).items():
        n, h = len(g), sum(1 for r in g if r["is_hazardous"] is True)
        u = sum(1 for r in g if r["is_hazardous"] is None)
        expected.append((k, n, h, u, h / (n - u) if n - u else None))
    assert_same_rows(rows_of(jobs.daily_hazard_share(spark, tables_dir)), expected)


def test_rolling_7day_trends(spark, tables_dir):
    counts = {}
    for r in _current(tables_dir):
        d = date.fromisoformat(r["close_approach_date"])
        counts[d] = counts.get(d, 0) + 1
    expected = []
    for d in m.calendar(min(counts), max(counts)):
        total = sum(counts.get(d - timedelta(days=i), 0) for i in range(7))
        expected.append((d, counts.get(d, 0), total))
    assert_same_rows(rows_of(jobs.rolling_7day_trends(spark, tables_dir)), expected)


def test_monthly_and_body_summaries(spark, tables_dir):
    cur = _current(tables_dir)
    expected = []
    for (month, flag), g in m.group(cur, lambda r: (r["close_approach_date"][:7],
                                                     r["is_hazardous"])).items():
        miss = m.nan_free([r["miss_distance_km"] for r in g])
        expected.append((month, flag, len(g), m.mean(m.nan_free([r["velocity_kms"] for r in g])),
                         m.mean(m.nan_free([r["avg_diameter_km"] for r in g])),
                         min(miss) if miss else None))
    assert_same_rows(rows_of(jobs.monthly_risk_summary(spark, tables_dir)), expected)
    expected = []
    for body, g in m.group(cur, lambda r: r["orbiting_body"]).items():
        miss = m.nan_free([r["miss_distance_km"] for r in g])
        expected.append((body, len(g), len({r["id"] for r in g}),
                         m.mean(m.nan_free([r["velocity_kms"] for r in g])),
                         min(miss) if miss else None))
    assert_same_rows(rows_of(jobs.orbiting_body_summary(spark, tables_dir)), expected)


def _size_class(d):
    if d is None or math.isnan(d):
        return "unknown"
    for name, lower in (("ge_1", 1.0), ("0_5_1", 0.5), ("0_14_0_5", 0.14),
                        ("0_05_0_14", 0.05), ("0_01_0_05", 0.01)):
        if d >= lower:
            return name
    return "lt_0_01"


def test_size_classes_and_magnitude_bins(spark, tables_dir):
    cur = _current(tables_dir)
    expected = [(k, len(g), len({r["id"] for r in g}), sum(1 for r in g if r["is_hazardous"] is True))
                for k, g in m.group(cur, lambda r: _size_class(r["avg_diameter_km"])).items()]
    assert_same_rows(rows_of(jobs.size_class_distribution(spark, tables_dir)), expected)
    with_mag = [r for r in cur if r["absolute_magnitude"] is not None]
    expected = [(k, len(g), sum(1 for r in g if r["is_hazardous"] is True))
                for k, g in m.group(with_mag,
                                    lambda r: math.floor(r["absolute_magnitude"] * 2) / 2).items()]
    assert_same_rows(rows_of(jobs.magnitude_histogram(spark, tables_dir)), expected)


def _topk(cur, value, descending, cols):
    rows = [r for r in cur if r[value] is not None and not math.isnan(r[value])]
    out = []
    for month, g in m.group(rows, lambda r: r["close_approach_date"][:7]).items():
        g.sort(key=lambda r: ((-r[value]) if descending else r[value], r["id"],
                              r["close_approach_date"]))
        out += [(month, i + 1, *[r[c] for c in cols]) for i, r in enumerate(g[:10])]
    return out


def test_topk_reports(spark, tables_dir):
    cur = _current(tables_dir)
    cols = ["id", "asteroid_name", "close_approach_date", "miss_distance_km", "velocity_kms",
            "is_hazardous"]
    assert_same_rows(rows_of(jobs.closest_approaches_topk(spark, tables_dir)),
                     _topk(cur, "miss_distance_km", False, cols))
    cols = ["id", "close_approach_date", "velocity_kms", "miss_distance_km"]
    assert_same_rows(rows_of(jobs.fastest_approaches_topk(spark, tables_dir)),
                     _topk(cur, "velocity_kms", True, cols))


def test_exact_miss_distance_percentiles(spark, tables_dir):
    expected = []
    rows = [r for r in _current(tables_dir)
            if r["miss_distance_km"] is not None and not math.isnan(r["miss_distance_km"])]
    for month, g in m.group(rows, lambda r: r["close_approach_date"][:7]).items():
        vals = sorted(r["miss_distance_km"] for r in g)
        n = len(vals)
        expected.append((month, n, *[vals[(p * n + 99) // 100 - 1] for p in (10, 50, 90)]))
    assert_same_rows(rows_of(jobs.miss_distance_percentiles(spark, tables_dir)), expected)


def test_velocity_quantiles_within_rank_bound(spark, tables_dir):
    rows = [r for r in _current(tables_dir)
            if r["velocity_kms"] is not None and not math.isnan(r["velocity_kms"])]
    by_month = {k: sorted(r["velocity_kms"] for r in g)
                for k, g in m.group(rows, lambda r: r["close_approach_date"][:7]).items()}
    out = jobs.velocity_quantiles_approx(spark, tables_dir).collect()
    assert {r["month"] for r in out} == set(by_month)
    for r in out:
        vals = by_month[r["month"]]
        n = len(vals)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and any(lo <= k <= hi for k in ranks), (r["month"], col)


def test_diameter_magnitude_fit(spark, tables_dir):
    pts = [(r["absolute_magnitude"], math.log10(r["avg_diameter_km"])) for r in _current(tables_dir)
           if r["absolute_magnitude"] is not None and r["avg_diameter_km"] is not None
           and r["avg_diameter_km"] > 0 and math.isfinite(r["avg_diameter_km"])]
    n = len(pts)
    mx = sum(x for x, _ in pts) / n
    my = sum(y for _, y in pts) / n
    sxx = sum((x - mx) ** 2 for x, _ in pts)
    sxy = sum((x - mx) * (y - my) for x, y in pts)
    syy = sum((y - my) ** 2 for _, y in pts)
    slope = sxy / sxx
    row = jobs.diameter_magnitude_fit(spark, tables_dir).first()
    assert row["n_points"] == n
    assert math.isclose(row["slope"], slope, rel_tol=1e-6)
    assert math.isclose(row["intercept"], my - slope * mx, rel_tol=1e-6)
    assert math.isclose(row["r2"], sxy * sxy / (sxx * syy), rel_tol=1e-6)


def test_stored_vs_feed_drift(spark, tables_dir):
    cur = {(r["id"], r["close_approach_date"]): r for r in _current(tables_dir)}

    def num(a, b):
        if a is None and b is None:
            return False
        if a is None or b is None:
            return True
        if math.isnan(a) and math.isnan(b):
            return False
        if math.isnan(a) or math.isnan(b):
            return True
        return abs(a - b) > 1e-9 * max(abs(a), abs(b))

    expected = []
    for s in m.load(tables_dir, "stored_approaches"):
        d = s["close_approach_date"].isoformat() if s["close_approach_date"] else None
        c = cur.get((str(s["id"]), d))
        if c is None:
            expected.append((s["id"], False, None, None, None, None, None, None))
            continue
        expected.append((s["id"], True, s["name"] != c["asteroid_name"],
                         num(s["absolute_magnitude"], c["absolute_magnitude"]),
                         num(s["est_diameter_km_min_avg"], c["avg_diameter_km"]),
                         s["is_hazardous"] != c["is_hazardous"],
                         num(s["velocity_km_s"], c["velocity_kms"]),
                         num(s["miss_distance_km"], c["miss_distance_km"])))
    assert_same_rows(rows_of(jobs.stored_vs_feed_drift(spark, tables_dir)), expected)
