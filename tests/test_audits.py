"""Audits, history views and identity resolution against the model."""

from __future__ import annotations

import re
from datetime import timedelta

from flyby.plans import jobs

from tests import model as m
from tests.compare import assert_same_rows, rows_of


def _payloads(tables_dir):
    return m.load(tables_dir, "feed_payloads")


def _docs(tables_dir, landed_only=True):
    return m.good_documents(_payloads(tables_dir), landed_only)


def test_api_key_leak_scan(spark, tables_dir):
    expected = []
    for r in m.distinct_by_payload(_payloads(tables_dir)):
        keys = re.findall(r"api_key=([A-Za-z0-9-]+)", r["body"] or "")
        if keys:
            expected.append((r["payload_id"], len(keys), len(set(keys))))
    out = jobs.api_key_leak_scan(spark, tables_dir)
    assert out.columns == ["payload_id", "n_exposures", "distinct_keys"]
    assert_same_rows(rows_of(out), expected)


def test_fetch_attempt_audit(spark, tables_dir):
    rows = m.distinct_by_payload(_payloads(tables_dir))
    expected = []
    for (s, e), g in m.group(rows, lambda r: (r["start_date"], r["end_date"])).items():
        good = [r for r in g if m.quarantine_reason(r) is None]
        last = max(g, key=lambda r: (r["fetched_at"], r["payload_id"]))
        expected.append((s, e, len(g), len(good), len(g) - len(good),
                         sum(1 for r in good if r["landed_at"] is not None),
                         min(r["fetched_at"] for r in g), max(r["fetched_at"] for r in g),
                         last["http_status"]))
    assert_same_rows(rows_of(jobs.fetch_attempt_audit(spark, tables_dir)), expected)


def test_window_coverage_gaps(spark, tables_dir):
    rows = _payloads(tables_dir)
    starts = [m.strict_date(r["start_date"]) for r in rows]
    ends = [m.strict_date(r["end_date"]) for r in rows]
    lo, hi = min(d for d in starts if d), max(d for d in ends if d)
    covered = set()
    for d in _docs(tables_dir):
        s, e = m.strict_date(d["start_date"]), m.strict_date(d["end_date"])
        if s and e:
            covered.update(m.calendar(s, e))
    expected, run = [], []
    for d in m.calendar(lo, hi):
        if d in covered:
            if run:
                expected.append((run[0], run[-1], len(run)))
            run = []
        else:
            run.append(d)
    if run:
        expected.append((run[0], run[-1], len(run)))
    assert_same_rows(rows_of(jobs.window_coverage_gaps(spark, tables_dir)), expected)


def test_late_landings(spark, tables_dir):
    landed = [r for r in m.distinct_by_payload(_payloads(tables_dir)) if r["landed_at"]]
    expected = []
    for r in landed:
        newer = [o["run_date"] for o in landed
                 if o["run_date"] > r["run_date"] and o["landed_at"] < r["landed_at"]]
        if newer:
            lag = (r["landed_at"] - r["fetched_at"]) // timedelta(days=1)
            expected.append((r["payload_id"], r["run_date"], r["landed_at"], max(newer), lag))
    assert_same_rows(rows_of(jobs.late_landings_report(spark, tables_dir)), expected)


def test_listing_reports(spark, tables_dir):
    docs = _docs(tables_dir)
    mismatch, per_doc = [], {}
    for d, feed_date, pos, rec in m.listings(docs):
        b = m.bronze_row(rec)
        if b["close_approach_date"] is not None and b["close_approach_date"] != feed_date:
            mismatch.append((d["payload_id"], feed_date, pos, b["id"], b["close_approach_date"]))
        if b["id"] is not None:
            per_doc.setdefault((d["payload_id"], b["id"]), []).append(feed_date)
    assert_same_rows(rows_of(jobs.approach_date_mismatch(spark, tables_dir)), mismatch)
    dups = [(p, i, len(fd), tuple(sorted(set(fd)))) for (p, i), fd in per_doc.items() if len(fd) > 1]
    assert_same_rows(rows_of(jobs.duplicate_listings_report(spark, tables_dir)), dups)


def test_name_id_conflicts(spark, tables_dir):
    pairs = {(b["id"], b["asteroid_name"]) for b in m.bronze(_docs(tables_dir))
             if b["id"] is not None and b["asteroid_name"] is not None}
    expected = []
    for kind, key_i, mem_i in (("name_many_ids", 1, 0), ("id_many_names", 0, 1)):
        grouped = m.group(pairs, lambda p: p[key_i])
        for k, g in grouped.items():
            members = sorted({p[mem_i] for p in g})
            if len(members) > 1:
                expected.append((kind, k, len(members), tuple(members)))
    assert_same_rows(rows_of(jobs.name_id_conflicts(spark, tables_dir)), expected)


DECLARED = {"": {"id", "name", "absolute_magnitude_h", "is_potentially_hazardous_asteroid",
                 "estimated_diameter", "close_approach_data"},
            "estimated_diameter.": {"kilometers"},
            "estimated_diameter.kilometers.": {"estimated_diameter_min", "estimated_diameter_max"},
            "close_approach_data[].": {"close_approach_date", "relative_velocity", "miss_distance",
                                       "orbiting_body"},
            "close_approach_data[].relative_velocity.": {"kilometers_per_second"},
            "close_approach_data[].miss_distance.": {"kilometers"}}


def _undeclared(rec):
    out = set()

    def walk(obj, prefix):
        if not isinstance(obj, dict):
            return
        for k, v in obj.items():
            if k not in DECLARED[prefix]:
                out.add(prefix + k)
            elif prefix + k + "." in DECLARED:
                walk(v, prefix + k + ".")
            elif prefix + k + "[]." in DECLARED and isinstance(v, list):
                for el in v:
                    walk(el, prefix + k + "[].")

    walk(rec, "")
    return out


def test_schema_drift_report(spark, tables_dir):
    records, docs = {}, {}
    for d, _, _, rec in m.listings(_docs(tables_dir)):
        for path in _undeclared(rec):
            records[path] = records.get(path, 0) + 1
            docs.setdefault(path, set()).add(d["payload_id"])
    expected = [(p, n, len(docs[p])) for p, n in records.items()]
    assert_same_rows(rows_of(jobs.schema_drift_report(spark, tables_dir)), expected)


def test_all_and_nearest_approaches(spark, tables_dir):
    flat = []
    for d, feed_date, pos, rec in m.listings(_docs(tables_dir)):
        lst = m._get(rec, "close_approach_data")
        for i, a in enumerate(lst if isinstance(lst, list) else []):
            flat.append((d["payload_id"], feed_date, pos, i, m._str(m._get(rec, "id")),
                         m._str(m._get(a, "close_approach_date")),
                         m.decimal(m._get(a, "relative_velocity", "kilometers_per_second")),
                         m.decimal(m._get(a, "miss_distance", "kilometers")),
                         m._str(m._get(a, "orbiting_body"))))
    assert_same_rows(rows_of(jobs.all_approaches_flat(spark, tables_dir)), flat)
    usable = [r for r in flat if r[4] is not None and r[7] is not None and r[7] == r[7]]
    expected = []
    for k, g in m.group(usable, lambda r: r[4]).items():
        def order(r):
            return (r[7], r[5] is None, r[5] or "", r[8] is None, r[8] or "", r[6] is None,
                    r[6] if r[6] is not None else 0.0)
        best = min(g, key=order)
        expected.append((k, best[5], best[8], best[7], best[6],
                         len({r[5] for r in g if r[5] is not None})))
    assert_same_rows(rows_of(jobs.nearest_approach_per_object(spark, tables_dir)), expected)


def test_distinct_objects_per_day(spark, tables_dir):
    rows = [b for b in m.bronze(_docs(tables_dir)) if b["close_approach_date"] is not None]
    exact = {k: (len({r["id"] for r in g if r["id"] is not None}), len(g))
             for k, g in m.group(rows, lambda r: r["close_approach_date"]).items()}
    assert_same_rows(rows_of(jobs.distinct_objects_per_day(spark, tables_dir)),
                     [(k, a, b) for k, (a, b) in exact.items()])
    approx = {r[0]: r[1] for r in rows_of(jobs.approx_distinct_objects_per_day(spark, tables_dir))}
    assert set(approx) == set(exact)
    for k, (n, _) in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.05 * n)


def test_latest_snapshot_and_history_views(spark, tables_dir):
    docs = _docs(tables_dir)
    expected = []
    for (s, e), g in m.group(docs, lambda d: (d["start_date"], d["end_date"])).items():
        best = max(g, key=lambda d: (d["fetched_at"], d["payload_id"]))
        rows = m.bronze([best])
        expected.append((s, e, best["payload_id"], best["fetched_at"], len(rows),
                         len({r["id"] for r in rows if r["id"] is not None})))
    assert_same_rows(rows_of(jobs.latest_snapshot_per_window(spark, tables_dir)), expected)

    chosen = {}
    for d in docs:
        s, e = m.strict_date(d["start_date"]), m.strict_date(d["end_date"])
        if not s or not e:
            continue
        for day in m.calendar(s, e):
            if day not in chosen or (d["fetched_at"], d["payload_id"]) > (
                    chosen[day]["fetched_at"], chosen[day]["payload_id"]):
                chosen[day] = d
    expected = [(day, d["payload_id"],
                 sum(1 for b in m.bronze([d]) if b["close_approach_date"] == day.isoformat()))
                for day, d in chosen.items()]
    assert_same_rows(rows_of(jobs.daily_trends_history(spark, tables_dir)), expected)


def test_risk_summary_by_run(spark, tables_dir):
    docs = _docs(tables_dir)
    expected = []
    for run, g in m.group(docs, lambda d: d["run_date"]).items():
        best = max(g, key=lambda d: (d["landed_at"], d["payload_id"]))
        silver = [m.silver_row(b) for b in m.bronze([best])]
        for flag, rows in m.group(silver, lambda r: r["is_hazardous"]).items():
            vel = [r["velocity_kms"] for r in rows if r["velocity_kms"] is not None]
            dia = [r["avg_diameter_km"] for r in rows if r["avg_diameter_km"] is not None]
            v = float("nan") if any(x != x for x in vel) else m.mean(vel)
            expected.append((run, flag, v, m.mean(dia), sum(1 for r in rows if r["id"] is not None)))
    assert_same_rows(rows_of(jobs.risk_summary_by_run(spark, tables_dir)), expected)


def _per_doc_first(docs):
    out = {}
    for d, feed_date, pos, rec in m.listings(docs):
        s = m.silver_row(m.bronze_row(rec))
        if s["id"] is None:
            continue
        key = (s["id"], d["payload_id"])
        if key not in out or (feed_date, pos) < out[key][0]:
            out[key] = ((feed_date, pos), d, s)
    return out


def test_scd2_and_flips(spark, tables_dir):
    firsts = _per_doc_first(_docs(tables_dir))
    by_id = m.group(firsts.values(), lambda t: t[2]["id"])
    attrs = ("asteroid_name", "absolute_magnitude", "avg_diameter_km", "is_hazardous")
    versions, flips = [], []
    for oid, g in by_id.items():
        g.sort(key=lambda t: (t[1]["fetched_at"], t[1]["payload_id"]))
        starts, prev = [], None
        last_flag = None
        for _, d, s in g:
            tup = tuple(s[a] for a in attrs)
            if prev is None or any(not (x == y or (x != x and y != y)) for x, y in zip(tup, prev)):
                starts.append((d["fetched_at"], tup))
            prev = tup
            flag = s["is_hazardous"]
            if flag is not None:
                if last_flag is not None and flag != last_flag:
                    flips.append((oid, d["payload_id"], d["fetched_at"], last_flag, flag))
                last_flag = flag
        for i, (t, tup) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            versions.append((oid, t, nxt, *tup, nxt is None))
    assert_same_rows(rows_of(jobs.object_attribute_scd2(spark, tables_dir)), versions)
    assert_same_rows(rows_of(jobs.hazard_flag_flips(spark, tables_dir)), flips)


def test_snapshot_diff(spark, tables_dir):
    docs = _docs(tables_dir)
    cols = ("asteroid_name", "absolute_magnitude", "velocity_kms", "miss_distance_km",
            "is_hazardous", "avg_diameter_km")

    def keyed(d):
        out = {}
        for _, feed_date, pos, rec in m.listings([d]):
            s = m.silver_row(m.bronze_row(rec))
            if s["id"] is None or s["close_approach_date"] is None:
                continue
            k = (s["id"], s["close_approach_date"])
            if k not in out or (feed_date, pos) < out[k][0]:
                out[k] = ((feed_date, pos), tuple(s[c] for c in cols))
        return {k: v for k, (_, v) in out.items()}

    expected = []
    for (s, e), g in m.group(docs, lambda d: (d["start_date"], d["end_date"])).items():
        g.sort(key=lambda d: (d["fetched_at"], d["payload_id"]))
        for prev, cur in zip(g, g[1:]):
            a, b = keyed(prev), keyed(cur)
            for k in b.keys() - a.keys():
                expected.append((s, e, cur["payload_id"], prev["payload_id"], *k, "added"))
            for k in a.keys() - b.keys():
                expected.append((s, e, cur["payload_id"], prev["payload_id"], *k, "removed"))
            for k in a.keys() & b.keys():
                if any(not (x == y or (x != x and y != y)) for x, y in zip(a[k], b[k])):
                    expected.append((s, e, cur["payload_id"], prev["payload_id"], *k, "changed"))
    assert_same_rows(rows_of(jobs.snapshot_diff(spark, tables_dir)), expected)


def test_identity_components(spark, tables_dir):
    pairs = {(b["id"], b["asteroid_name"]) for b in m.bronze(_docs(tables_dir))
             if b["id"] is not None and b["asteroid_name"] is not None}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, n in pairs:
        parent[find(("i", i))] = find(("n", n))
    comps = m.group({i for i, _ in pairs}, lambda i: find(("i", i)))
    expected = []
    for members in comps.values():
        canon = min(members, key=lambda s: (len(s), s))
        expected += [(i, canon, len(members)) for i in members]
    assert_same_rows(rows_of(jobs.object_identity_components(spark, tables_dir)), expected)


def test_check_keys(spark, tables_dir):
    batch = m.processed(_docs(tables_dir))
    ids = [int(r["id"]) if r["id"] and re.fullmatch(r"[0-9]+", r["id"]) else None for r in batch]
    stored = m.load(tables_dir, "stored_approaches")
    stored_ids = {s["id"] for s in stored}
    stored_names = {s["name"] for s in stored if s["name"] is not None}
    expected = []
    if any(i is None for i in ids):
        expected.append(("null_id", None, sum(1 for i in ids if i is None)))
    for k, g in m.group([i for i in ids if i is not None], lambda i: i).items():
        if len(g) > 1:
            expected.append(("duplicate_id", str(k), len(g)))
        if k in stored_ids:
            expected.append(("existing_id", str(k), len(g)))
    names = [r["name"] for r in batch if r["name"] is not None]
    for k, g in m.group(names, lambda n: n).items():
        if len(g) > 1:
            expected.append(("duplicate_name", k, len(g)))
        if k in stored_names:
            expected.append(("existing_name", k, len(g)))
    assert_same_rows(rows_of(jobs.check_keys(spark, tables_dir)), expected)


def test_landing_latency(spark, tables_dir):
    rows = m.distinct_by_payload(_payloads(tables_dir))
    got = {r["fetch_month"]: r for r in jobs.landing_latency(spark, tables_dir).collect()}
    for month, g in m.group(rows, lambda r: r["fetched_at"].strftime("%Y-%m")).items():
        r = got[month]
        delays = sorted((x["landed_at"] - x["fetched_at"]).total_seconds() for x in g if x["landed_at"])
        assert r["n_fetched"] == len(g) and r["n_landed"] == len(delays)
        assert r["n_ok_never_landed"] == sum(1 for x in g if x["http_status"] == 200
                                             and x["landed_at"] is None)
        if delays:
            assert abs(r["max_delay_s"] - delays[-1]) < 1e-6
            assert delays[0] <= r["p50_delay_s"] <= r["p90_delay_s"] <= delays[-1]
    assert len(got) == len({r["fetched_at"].strftime("%Y-%m") for r in rows})
