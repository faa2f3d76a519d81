"""DuckDB SQL stating what several feed jobs return, for checking them.

The SQL reads the same ``feed_payloads`` table with DuckDB's JSON functions
and shares no parsing code with the Spark jobs.  ``sql/good_listings.sql``
finds the list elements of good documents and ``sql/bronze_rows.sql`` turns
them into bronze columns; each constant below appends one final query.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / name).read_text(encoding="utf-8")


def good_listings_sql(landed_only: bool = True) -> str:
    """The common table expressions up to ``good_listings``."""
    landed = "landed_at IS NOT NULL" if landed_only else "TRUE"
    return _read("good_listings.sql").replace("{landed}", landed)


def bronze_sql(landed_only: bool = True) -> str:
    """The common table expressions up to ``bronze``."""
    return good_listings_sql(landed_only) + _read("bronze_rows.sql")


BRONZE_COLUMNS = ("id, asteroid_name, absolute_magnitude, diameter_km_min, diameter_km_max, "
                  "close_approach_date, velocity_kms, miss_distance_km, is_hazardous")

SILVER_SELECT = ("id, asteroid_name, absolute_magnitude, close_approach_date, velocity_kms, "
                 "miss_distance_km, is_hazardous, "
                 "(diameter_km_min + diameter_km_max) / 2 AS avg_diameter_km")

# Bronze rows of every good landed document.
BRONZE_ROWS_SQL = bronze_sql() + f"SELECT {BRONZE_COLUMNS} FROM bronze"

# Silver rows: the diameter range replaced by its midpoint.
SILVER_ROWS_SQL = bronze_sql() + f"SELECT {SILVER_SELECT} FROM bronze"

# Gold risk summary per hazard flag.
RISK_SUMMARY_SQL = bronze_sql() + f"""
SELECT is_hazardous, avg(velocity_kms) AS avg_velocity, avg(avg_diameter_km) AS avg_diameter,
       count(id) AS total_objects
FROM (SELECT {SILVER_SELECT} FROM bronze)
GROUP BY is_hazardous
"""

# Gold daily trends: rows per approach date string.
DAILY_TRENDS_SQL = bronze_sql() + """
SELECT close_approach_date, count(*) AS object_count FROM bronze GROUP BY close_approach_date
"""

# Distinct ids and listings per known approach date.
DISTINCT_OBJECTS_PER_DAY_SQL = bronze_sql() + """
SELECT close_approach_date, count(DISTINCT id) AS n_objects, count(*) AS n_listings
FROM bronze WHERE close_approach_date IS NOT NULL GROUP BY close_approach_date
"""

# One row per listed record with its place and number of approaches.
EXPLODED_LISTINGS_SQL = good_listings_sql() + """
SELECT payload_id, feed_date, CAST(pos AS INTEGER) AS pos,
       json_extract_string(rec, '$.id') AS id,
       CAST(CASE WHEN json_type(rec, '$.close_approach_data') = 'ARRAY'
                 THEN json_array_length(rec, '$.close_approach_data') END AS INTEGER)
           AS n_approaches
FROM good_listings
"""

# Date keys of every good document, landed or not, with their list lengths.
DATE_LIST_INVENTORY_SQL = good_listings_sql(landed_only=False) + """
SELECT payload_id, feed_date,
       CAST(CASE WHEN json_type(lst) = 'ARRAY' THEN json_array_length(lst) END AS INTEGER)
           AS n_listed
FROM good_date_lists
"""

# Exposed API keys per payload: occurrences and distinct values.
API_KEY_EXPOSURES_SQL = """
SELECT payload_id, CAST(len(keys) AS BIGINT) AS n_exposures,
       CAST(len(list_distinct(keys)) AS BIGINT) AS distinct_keys
FROM (SELECT DISTINCT ON (payload_id) payload_id,
             regexp_extract_all(body, 'api_key=([A-Za-z0-9-]+)', 1) AS keys
      FROM feed_payloads WHERE body IS NOT NULL)
WHERE len(keys) > 0
"""

# The nine-column processed rows: distance kept as text, orbited body added.
PROCESSED_ROWS_SQL = bronze_sql() + """
SELECT b.id, b.asteroid_name AS name, b.absolute_magnitude,
       (b.diameter_km_min + b.diameter_km_max) / 2 AS est_diameter_km_min_avg,
       b.is_hazardous, b.close_approach_date,
       json_extract_string(l.rec, '$.close_approach_data[0].miss_distance.kilometers')
           AS miss_distance_km,
       b.velocity_kms AS velocity_km_s,
       json_extract_string(l.rec, '$.close_approach_data[0].orbiting_body') AS orbiting_body
FROM bronze b JOIN good_listings l USING (payload_id, feed_date, pos)
"""

# Processed rows per known approach date, ascending.
DAILY_REPORT_SQL = bronze_sql() + """
SELECT close_approach_date, count(*) AS object_count
FROM bronze WHERE close_approach_date IS NOT NULL
GROUP BY close_approach_date ORDER BY close_approach_date
"""

# Records listed under a date key other than their first approach's date.
APPROACH_DATE_MISMATCH_SQL = bronze_sql() + """
SELECT payload_id, feed_date, CAST(pos AS INTEGER) AS pos, id, close_approach_date
FROM bronze
WHERE close_approach_date IS NOT NULL AND close_approach_date <> feed_date
"""

# Declared element_count against the number of listed elements per document.
ELEMENT_COUNT_CHECK_SQL = good_listings_sql() + """
SELECT d.payload_id, d.element_count, coalesce(n.n_listed, 0) AS n_listed,
       coalesce(d.element_count = coalesce(n.n_listed, 0), false) AS matches
FROM (SELECT payload_id,
             CASE WHEN json_type(body, '$.element_count') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(body, '$.element_count') AS BIGINT) END AS element_count
      FROM docs WHERE payload_id IN (SELECT payload_id FROM good_docs)) d
LEFT JOIN (SELECT payload_id, count(*) AS n_listed FROM good_listings GROUP BY payload_id) n
USING (payload_id)
"""

# Fetch windows of backfill requests: ranges cut into 8-date windows (a range
# wins over a run date), a bare run date gives the 8 dates before it.
REQUEST_WINDOWS_SQL = """
WITH kinds AS (
    SELECT request_id, run_date, start_date, end_date,
           CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
                    THEN 'range'
                WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN 'end_before_start'
                WHEN run_date IS NOT NULL THEN 'run_date'
                ELSE 'no_dates' END AS kind
    FROM backfill_requests
),
ranges AS (
    SELECT request_id, w_start, least(w_start + INTERVAL 7 DAY, end_date) AS w_end
    FROM (SELECT request_id, end_date,
                 unnest(generate_series(start_date, end_date, INTERVAL 8 DAY)) AS w_start
          FROM kinds WHERE kind = 'range')
),
runs AS (
    SELECT request_id, run_date - INTERVAL 8 DAY AS w_start, run_date - INTERVAL 1 DAY AS w_end
    FROM kinds WHERE kind = 'run_date'
)
SELECT request_id, strftime(w_start, '%Y-%m-%d') AS start_date,
       strftime(w_end, '%Y-%m-%d') AS end_date
FROM (SELECT * FROM ranges UNION ALL SELECT * FROM runs)
"""

# Requests naming no usable dates, with the end before the start, or asking
# again for the dates of an earlier request.
REQUEST_AUDIT_SQL = """
WITH ranked AS (
    SELECT *, first_value(request_id) OVER (
                  PARTITION BY run_date, start_date, end_date
                  ORDER BY requested_at, request_id) AS first_id
    FROM backfill_requests
)
SELECT request_id, 'no_dates' AS problem, CAST(NULL AS BIGINT) AS duplicate_of
FROM backfill_requests
WHERE run_date IS NULL AND ((start_date IS NULL) = (end_date IS NULL)) = false
   OR (run_date IS NULL AND start_date IS NULL AND end_date IS NULL)
UNION ALL
SELECT request_id, 'end_before_start', NULL
FROM backfill_requests WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date
UNION ALL
SELECT request_id, 'duplicate', first_id
FROM ranked
WHERE request_id <> first_id
  AND NOT (run_date IS NULL AND start_date IS NULL AND end_date IS NULL)
"""

# Why each payload that cannot yield records was set aside (landing aside).
_REASONS = good_listings_sql(landed_only=False) + """
, reasons AS (
    SELECT payload_id,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN payload_id IN (SELECT payload_id FROM good_docs) THEN NULL
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'OBJECT'
                     OR coalesce(json_type(body, '$.near_earth_objects'), 'NULL') <> 'OBJECT'
                    THEN 'no_feed'
                ELSE 'bad_date_value' END AS reason
    FROM payloads
)
"""

QUARANTINE_REASONS_SQL = _REASONS + """
SELECT payload_id, reason FROM reasons WHERE reason IS NOT NULL
"""

# Fetching per date window: attempts, good documents, failures, latest status.
FETCH_ATTEMPT_AUDIT_SQL = _REASONS + """
SELECT m.start_date, m.end_date, count(*) AS attempts,
       count(*) FILTER (WHERE r.reason IS NULL) AS good,
       count(*) FILTER (WHERE r.reason IS NOT NULL) AS failed,
       count(*) FILTER (WHERE r.reason IS NULL AND m.landed_at IS NOT NULL) AS landed_good,
       timezone('UTC', min(m.fetched_at)) AS first_fetched_at,
       timezone('UTC', max(m.fetched_at)) AS last_fetched_at,
       arg_max(m.http_status, (m.fetched_at, m.payload_id)) AS last_status
FROM (SELECT DISTINCT ON (payload_id) * FROM feed_payloads) m JOIN reasons r USING (payload_id)
GROUP BY m.start_date, m.end_date
"""

# Record errors that make the local export refuse a batch.
RECORD_ERRORS_SQL = bronze_sql() + """
SELECT payload_id, feed_date, CAST(pos AS INTEGER) AS pos, id, error
FROM (SELECT b.payload_id, b.feed_date, b.pos, b.id,
             unnest([
                 CASE WHEN NOT has_approach THEN 'no_approach' END,
                 CASE WHEN has_approach AND b.velocity_kms IS NULL THEN 'bad_velocity' END,
                 CASE WHEN b.diameter_km_min IS NULL OR b.diameter_km_max IS NULL
                      THEN 'bad_diameter' END]) AS error
      FROM bronze b
      JOIN (SELECT payload_id, feed_date, pos,
                   coalesce(json_type(rec, '$.close_approach_data') = 'ARRAY'
                            AND json_array_length(rec, '$.close_approach_data') > 0, false)
                       AS has_approach
            FROM good_listings) l USING (payload_id, feed_date, pos))
WHERE error IS NOT NULL
"""

# Ids listed more than once within one document, with their date keys.
DUPLICATE_LISTINGS_SQL = bronze_sql() + """
SELECT payload_id, id, count(*) AS n_listings, list_sort(list_distinct(list(feed_date))) AS feed_dates
FROM bronze WHERE id IS NOT NULL
GROUP BY payload_id, id HAVING count(*) > 1
"""

# Key violations of all good records against themselves and the stored rows.
KEY_VIOLATIONS_SQL = bronze_sql() + """
, batch AS (
    SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS bid,
           asteroid_name AS name
    FROM bronze
)
SELECT 'null_id' AS violation, CAST(NULL AS VARCHAR) AS key, count(*) AS n_rows
FROM batch WHERE bid IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', CAST(bid AS VARCHAR), count(*) FROM batch
WHERE bid IS NOT NULL GROUP BY bid HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_name', name, count(*) FROM batch
WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'existing_id', CAST(bid AS VARCHAR), count(*) FROM batch
WHERE bid IN (SELECT id FROM stored_approaches) GROUP BY bid
UNION ALL
SELECT 'existing_name', name, count(*) FROM batch
WHERE name IN (SELECT name FROM stored_approaches WHERE name IS NOT NULL) GROUP BY name
"""


def current_approaches_sql() -> str:
    """Common table expressions up to ``current``: one row per (id, approach date).

    The version kept is the listing from the latest fetched document, then
    the greatest payload id, smallest date key and smallest list position.
    """
    return bronze_sql() + """
, listed AS (
    SELECT b.*, (b.diameter_km_min + b.diameter_km_max) / 2 AS avg_diameter_km,
           json_extract_string(l.rec, '$.close_approach_data[0].orbiting_body') AS orbiting_body,
           p.fetched_at
    FROM bronze b
    JOIN good_listings l USING (payload_id, feed_date, pos)
    JOIN (SELECT DISTINCT ON (payload_id) payload_id, fetched_at FROM feed_payloads) p
        USING (payload_id)
    WHERE b.id IS NOT NULL
      AND regexp_full_match(b.close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(b.close_approach_date AS DATE) IS NOT NULL
),
current AS (
    SELECT id, close_approach_date, v.asteroid_name AS asteroid_name,
           v.absolute_magnitude AS absolute_magnitude, v.avg_diameter_km AS avg_diameter_km,
           v.is_hazardous AS is_hazardous, v.velocity_kms AS velocity_kms,
           v.miss_distance_km AS miss_distance_km, v.orbiting_body AS orbiting_body,
           v.payload_id AS payload_id, v.fetched_at AS fetched_at
    FROM (SELECT id, close_approach_date,
                 arg_min({'asteroid_name': asteroid_name, 'absolute_magnitude': absolute_magnitude,
                          'avg_diameter_km': avg_diameter_km, 'is_hazardous': is_hazardous,
                          'velocity_kms': velocity_kms, 'miss_distance_km': miss_distance_km,
                          'orbiting_body': orbiting_body, 'payload_id': payload_id,
                          'fetched_at': fetched_at},
                         (-epoch_us(fetched_at), -payload_id, feed_date, pos)) AS v
          FROM listed GROUP BY id, close_approach_date)
)
"""


# The approach history: the current version of every (id, approach date).
APPROACH_HISTORY_SQL = current_approaches_sql() + """
SELECT id, close_approach_date, asteroid_name, absolute_magnitude, avg_diameter_km, is_hazardous,
       velocity_kms, miss_distance_km, orbiting_body, payload_id,
       timezone('UTC', fetched_at) AS fetched_at
FROM current
"""

# Per object over its current approaches.
OBJECT_PROFILE_SQL = current_approaches_sql() + """
SELECT id, count(*) AS n_approaches, min(close_approach_date) AS first_approach_date,
       max(close_approach_date) AS last_approach_date,
       min(miss_distance_km) FILTER (WHERE NOT isnan(miss_distance_km)) AS min_miss_km,
       max(velocity_kms) FILTER (WHERE NOT isnan(velocity_kms)) AS max_velocity_kms,
       bool_or(is_hazardous) AS ever_hazardous
FROM current GROUP BY id
"""

# Per approach date: approaches, hazardous, unknown flag and hazardous share.
DAILY_HAZARD_SHARE_SQL = current_approaches_sql() + """
SELECT close_approach_date, count(*) AS n_approaches,
       count(*) FILTER (WHERE is_hazardous) AS n_hazardous,
       count(*) FILTER (WHERE is_hazardous IS NULL) AS n_unknown,
       CASE WHEN count(is_hazardous) > 0
            THEN count(*) FILTER (WHERE is_hazardous) / count(is_hazardous) END AS hazardous_share
FROM current GROUP BY close_approach_date
"""

# Current approaches per fixed diameter class.
SIZE_CLASS_SQL = current_approaches_sql() + """
SELECT size_class, count(*) AS n_approaches, count(DISTINCT id) AS n_objects,
       count(*) FILTER (WHERE is_hazardous) AS n_hazardous
FROM (SELECT *, CASE WHEN avg_diameter_km IS NULL OR isnan(avg_diameter_km) THEN 'unknown'
                     WHEN avg_diameter_km >= 1 THEN 'ge_1'
                     WHEN avg_diameter_km >= 0.5 THEN '0_5_1'
                     WHEN avg_diameter_km >= 0.14 THEN '0_14_0_5'
                     WHEN avg_diameter_km >= 0.05 THEN '0_05_0_14'
                     WHEN avg_diameter_km >= 0.01 THEN '0_01_0_05'
                     ELSE 'lt_0_01' END AS size_class
      FROM current)
GROUP BY size_class
"""

# Current approaches per half-magnitude bin.
MAGNITUDE_HISTOGRAM_SQL = current_approaches_sql() + """
SELECT floor(absolute_magnitude * 2) / 2 AS bin_start, count(*) AS n_approaches,
       count(*) FILTER (WHERE is_hazardous) AS n_hazardous
FROM current WHERE absolute_magnitude IS NOT NULL
GROUP BY floor(absolute_magnitude * 2) / 2
"""

# The ten nearest and the ten fastest current approaches of each month.
CLOSEST_APPROACHES_SQL = current_approaches_sql() + """
SELECT month, CAST(rank AS INTEGER) AS rank, id, asteroid_name, close_approach_date,
       miss_distance_km, velocity_kms, is_hazardous
FROM (SELECT *, substr(close_approach_date, 1, 7) AS month,
             row_number() OVER (PARTITION BY substr(close_approach_date, 1, 7)
                                ORDER BY miss_distance_km, id, close_approach_date) AS rank
      FROM current WHERE miss_distance_km IS NOT NULL AND NOT isnan(miss_distance_km))
WHERE rank <= 10
"""

FASTEST_APPROACHES_SQL = current_approaches_sql() + """
SELECT month, CAST(rank AS INTEGER) AS rank, id, close_approach_date, velocity_kms,
       miss_distance_km
FROM (SELECT *, substr(close_approach_date, 1, 7) AS month,
             row_number() OVER (PARTITION BY substr(close_approach_date, 1, 7)
                                ORDER BY velocity_kms DESC, id, close_approach_date) AS rank
      FROM current WHERE velocity_kms IS NOT NULL AND NOT isnan(velocity_kms))
WHERE rank <= 10
"""

# Every approach of every listed record, with its place in the document.
ALL_APPROACHES_SQL = good_listings_sql() + """
, approaches AS (
    SELECT payload_id, feed_date, pos, json_extract_string(rec, '$.id') AS id,
           unnest(json_extract(rec, '$.close_approach_data[*]')) AS a,
           generate_subscripts(json_extract(rec, '$.close_approach_data[*]'), 1) - 1 AS approach_pos
    FROM good_listings
    WHERE json_type(rec, '$.close_approach_data') = 'ARRAY'
),
typed AS (
    SELECT payload_id, feed_date, pos, approach_pos, id,
           json_extract_string(a, '$.close_approach_date') AS close_approach_date,
           json_extract_string(a, '$.relative_velocity.kilometers_per_second') AS v,
           json_extract_string(a, '$.miss_distance.kilometers') AS m,
           json_extract_string(a, '$.orbiting_body') AS orbiting_body
    FROM approaches
)
SELECT payload_id, feed_date, CAST(pos AS INTEGER) AS pos,
       CAST(approach_pos AS INTEGER) AS approach_pos, id, close_approach_date,
       CASE WHEN v = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(v AS DOUBLE) END AS velocity_kms,
       CASE WHEN m = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(m, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(m AS DOUBLE) END AS miss_distance_km,
       orbiting_body
FROM typed
"""

# Daily current approaches with a trailing seven-day total over every date.
ROLLING_7DAY_SQL = current_approaches_sql() + """
, daily AS (
    SELECT CAST(close_approach_date AS DATE) AS d, count(*) AS n FROM current GROUP BY 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily
)
SELECT c.d AS approach_date, coalesce(x.n, 0) AS n_approaches,
       (SELECT coalesce(sum(n), 0) FROM daily w WHERE w.d BETWEEN c.d - 6 AND c.d) AS trailing_7d
FROM calendar c LEFT JOIN daily x ON x.d = c.d
"""

# Exact nearest-rank 10th, 50th and 90th percentile miss distance per month.
MISS_DISTANCE_PERCENTILES_SQL = current_approaches_sql() + """
, ranked AS (
    SELECT substr(close_approach_date, 1, 7) AS month, miss_distance_km AS v,
           row_number() OVER (PARTITION BY substr(close_approach_date, 1, 7)
                              ORDER BY miss_distance_km) AS r,
           count(*) OVER (PARTITION BY substr(close_approach_date, 1, 7)) AS n
    FROM current WHERE miss_distance_km IS NOT NULL AND NOT isnan(miss_distance_km)
)
SELECT month, n AS n_values,
       max(v) FILTER (WHERE r = (10 * n + 99) // 100) AS p10,
       max(v) FILTER (WHERE r = (50 * n + 99) // 100) AS p50,
       max(v) FILTER (WHERE r = (90 * n + 99) // 100) AS p90
FROM ranked GROUP BY month, n
"""

# Names used by several ids and ids listed under several names.
NAME_ID_CONFLICTS_SQL = bronze_sql() + """
, pairs AS (
    SELECT DISTINCT id, asteroid_name FROM bronze
    WHERE id IS NOT NULL AND asteroid_name IS NOT NULL
)
SELECT 'name_many_ids' AS kind, asteroid_name AS key, count(*) AS n_members,
       list_sort(list(id)) AS members
FROM pairs GROUP BY asteroid_name HAVING count(*) > 1
UNION ALL
SELECT 'id_many_names', id, count(*), list_sort(list(asteroid_name))
FROM pairs GROUP BY id HAVING count(*) > 1
"""

# Landed snapshots that landed after a snapshot of a later run date.
LATE_LANDINGS_SQL = """
WITH landed AS (
    SELECT DISTINCT ON (payload_id) payload_id, run_date, fetched_at, landed_at
    FROM feed_payloads WHERE landed_at IS NOT NULL
)
SELECT a.payload_id, a.run_date, timezone('UTC', a.landed_at) AS landed_at,
       max(b.run_date) AS newer_run_date,
       CAST(floor((epoch_us(a.landed_at) - epoch_us(a.fetched_at)) / 86400000000.0) AS INTEGER)
           AS lag_days
FROM landed a JOIN landed b ON b.run_date > a.run_date AND b.landed_at < a.landed_at
GROUP BY a.payload_id, a.run_date, a.landed_at, a.fetched_at
"""

# Newest good landed snapshot of each fetched window and its size.
LATEST_SNAPSHOT_SQL = good_listings_sql() + """
, meta AS (
    SELECT DISTINCT ON (payload_id) payload_id, start_date, end_date, fetched_at
    FROM feed_payloads WHERE payload_id IN (SELECT payload_id FROM good_docs)
),
sizes AS (
    SELECT payload_id, count(*) AS n_records,
           count(DISTINCT json_extract_string(rec, '$.id')) AS n_objects
    FROM good_listings GROUP BY payload_id
),
docs_sized AS (
    SELECT m.*, coalesce(s.n_records, 0) AS n_records, coalesce(s.n_objects, 0) AS n_objects
    FROM meta m LEFT JOIN sizes s USING (payload_id)
)
SELECT start_date, end_date, w.payload_id, timezone('UTC', w.fetched_at) AS fetched_at,
       w.n_records, w.n_objects
FROM (SELECT start_date, end_date,
             arg_max({'payload_id': payload_id, 'fetched_at': fetched_at,
                      'n_records': n_records, 'n_objects': n_objects},
                     (fetched_at, payload_id)) AS w
      FROM docs_sized GROUP BY start_date, end_date)
"""

# Runs of calendar dates that no good landed snapshot covers.
COVERAGE_GAPS_SQL = good_listings_sql() + """
, parsed AS (
    SELECT DISTINCT ON (payload_id) payload_id,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(start_date AS DATE) END AS s,
           CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(end_date AS DATE) END AS e
    FROM feed_payloads
),
covered AS (
    SELECT DISTINCT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d
    FROM parsed
    WHERE payload_id IN (SELECT payload_id FROM good_docs) AND s IS NOT NULL AND e IS NOT NULL
      AND s <= e
),
calendar AS (
    SELECT CAST(unnest(generate_series((SELECT min(s) FROM parsed), (SELECT max(e) FROM parsed),
                                       INTERVAL 1 DAY)) AS DATE) AS d
),
gaps AS (
    SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS island
    FROM calendar WHERE d NOT IN (SELECT d FROM covered)
)
SELECT min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS n_days
FROM gaps GROUP BY island
"""

def _num_differs(a: str, b: str) -> str:
    """Two doubles differ: NULL only equals NULL, NaN only NaN, else relative 1e-9."""
    return (f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN false "
            f"WHEN {a} IS NULL OR {b} IS NULL THEN true "
            f"WHEN isnan({a}) AND isnan({b}) THEN false "
            f"WHEN isnan({a}) OR isnan({b}) THEN true "
            f"ELSE abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b})) END)")


# Each stored relational row against the current feed version of its approach.
STORED_DRIFT_SQL = current_approaches_sql() + f"""
, joined AS (
    SELECT s.*, c.id AS c_id, c.asteroid_name, c.absolute_magnitude AS c_mag,
           c.avg_diameter_km AS c_diam, c.is_hazardous AS c_haz, c.velocity_kms AS c_vel,
           c.miss_distance_km AS c_dist
    FROM stored_approaches s
    LEFT JOIN current c
        ON c.id = CAST(s.id AS VARCHAR)
       AND c.close_approach_date = strftime(s.close_approach_date, '%Y-%m-%d')
)
SELECT id, c_id IS NOT NULL AS matched,
       CASE WHEN c_id IS NOT NULL THEN name IS DISTINCT FROM asteroid_name END AS name_differs,
       CASE WHEN c_id IS NOT NULL THEN {_num_differs("absolute_magnitude", "c_mag")} END
           AS magnitude_differs,
       CASE WHEN c_id IS NOT NULL THEN {_num_differs("est_diameter_km_min_avg", "c_diam")} END
           AS diameter_differs,
       CASE WHEN c_id IS NOT NULL THEN is_hazardous IS DISTINCT FROM c_haz END AS hazard_differs,
       CASE WHEN c_id IS NOT NULL THEN {_num_differs("velocity_km_s", "c_vel")} END
           AS velocity_differs,
       CASE WHEN c_id IS NOT NULL THEN {_num_differs("miss_distance_km", "c_dist")} END
           AS distance_differs
FROM joined
"""

# Each object's nearest approach over every listed approach.
NEAREST_APPROACH_SQL = f"""
WITH flat AS ({ALL_APPROACHES_SQL})
SELECT id, b.close_approach_date AS close_approach_date, b.orbiting_body AS orbiting_body,
       b.miss_distance_km AS miss_distance_km, b.velocity_kms AS velocity_kms, n_approach_dates
FROM (SELECT id,
             arg_min({{'close_approach_date': close_approach_date, 'orbiting_body': orbiting_body,
                      'miss_distance_km': miss_distance_km, 'velocity_kms': velocity_kms}},
                     (miss_distance_km, close_approach_date IS NULL, close_approach_date,
                      orbiting_body IS NULL, orbiting_body, velocity_kms IS NULL, velocity_kms))
                 AS b,
             count(DISTINCT close_approach_date) AS n_approach_dates
      FROM flat
      WHERE id IS NOT NULL AND miss_distance_km IS NOT NULL AND NOT isnan(miss_distance_km)
      GROUP BY id)
"""


def _per_document_sql() -> str:
    """CTEs up to ``per_doc``: per (id, document) the silver values of the id's
    first listing in it (smallest date key, then position), with fetch time."""
    return bronze_sql() + """
, per_doc AS (
    SELECT id, payload_id, fetched_at, v.asteroid_name AS asteroid_name,
           v.absolute_magnitude AS absolute_magnitude, v.avg_diameter_km AS avg_diameter_km,
           v.is_hazardous AS is_hazardous
    FROM (SELECT b.id, b.payload_id, p.fetched_at,
                 arg_min({'asteroid_name': b.asteroid_name,
                          'absolute_magnitude': b.absolute_magnitude,
                          'avg_diameter_km': (b.diameter_km_min + b.diameter_km_max) / 2,
                          'is_hazardous': b.is_hazardous}, (b.feed_date, b.pos)) AS v
          FROM bronze b
          JOIN (SELECT DISTINCT ON (payload_id) payload_id, fetched_at FROM feed_payloads) p
              USING (payload_id)
          WHERE b.id IS NOT NULL
          GROUP BY b.id, b.payload_id, p.fetched_at)
)
"""


# Every change of an object's non-NULL hazard flag between its documents.
HAZARD_FLIPS_SQL = _per_document_sql() + """
SELECT id, payload_id, timezone('UTC', fetched_at) AS fetched_at, from_flag,
       is_hazardous AS to_flag
FROM (SELECT *, lag(is_hazardous) OVER (PARTITION BY id ORDER BY fetched_at, payload_id)
                    AS from_flag
      FROM per_doc WHERE is_hazardous IS NOT NULL)
WHERE from_flag IS NOT NULL AND from_flag <> is_hazardous
"""

# Type-2 versions of each object's name, magnitude, diameter and hazard flag.
OBJECT_VERSIONS_SQL = _per_document_sql() + """
, flagged AS (
    SELECT *, lag({'n': asteroid_name, 'm': absolute_magnitude, 'd': avg_diameter_km,
                   'h': is_hazardous})
                  OVER (PARTITION BY id ORDER BY fetched_at, payload_id) AS prev
    FROM per_doc
),
starts AS (
    SELECT * FROM flagged
    WHERE prev IS NULL
       OR prev.n IS DISTINCT FROM asteroid_name OR prev.m IS DISTINCT FROM absolute_magnitude
       OR prev.d IS DISTINCT FROM avg_diameter_km OR prev.h IS DISTINCT FROM is_hazardous
)
SELECT id, timezone('UTC', fetched_at) AS valid_from,
       timezone('UTC', lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, payload_id))
           AS valid_to,
       asteroid_name, absolute_magnitude, avg_diameter_km, is_hazardous,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, payload_id) IS NULL
           AS is_current
FROM starts
"""

# Per calendar date, the count from the newest snapshot whose window covers it.
DAILY_TRENDS_HISTORY_SQL = bronze_sql() + """
, windows AS (
    SELECT DISTINCT ON (payload_id) payload_id, fetched_at,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(start_date AS DATE) END AS s,
           CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(end_date AS DATE) END AS e
    FROM feed_payloads WHERE payload_id IN (SELECT payload_id FROM good_docs)
),
covering AS (
    SELECT d AS approach_date, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
    FROM (SELECT payload_id, fetched_at,
                 CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d
          FROM windows WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
    GROUP BY d
)
SELECT c.approach_date, c.payload_id,
       (SELECT count(*) FROM bronze b
        WHERE b.payload_id = c.payload_id
          AND b.close_approach_date = strftime(c.approach_date, '%Y-%m-%d')) AS object_count
FROM covering c
"""

# Approaches added, removed or changed versus the previous snapshot of a window.
SNAPSHOT_DIFF_SQL = bronze_sql() + """
, meta AS (
    SELECT DISTINCT ON (payload_id) payload_id, start_date, end_date, fetched_at
    FROM feed_payloads WHERE payload_id IN (SELECT payload_id FROM good_docs)
),
pairs AS (
    SELECT * FROM (SELECT start_date, end_date, payload_id,
                          lag(payload_id) OVER (PARTITION BY start_date, end_date
                                                ORDER BY fetched_at, payload_id) AS prev_payload_id
                   FROM meta)
    WHERE prev_payload_id IS NOT NULL
),
keyed AS (
    SELECT payload_id, id, close_approach_date,
           arg_min({'n': asteroid_name, 'm': absolute_magnitude, 'v': velocity_kms,
                    'd': miss_distance_km, 'h': is_hazardous,
                    'a': (diameter_km_min + diameter_km_max) / 2}, (feed_date, pos)) AS v
    FROM bronze WHERE id IS NOT NULL AND close_approach_date IS NOT NULL
    GROUP BY payload_id, id, close_approach_date
),
cur AS (SELECT p.*, k.id, k.close_approach_date, k.v FROM pairs p JOIN keyed k USING (payload_id)),
old AS (
    SELECT p.*, k.id, k.close_approach_date, k.v
    FROM pairs p JOIN keyed k ON k.payload_id = p.prev_payload_id
)
SELECT coalesce(c.start_date, o.start_date) AS start_date,
       coalesce(c.end_date, o.end_date) AS end_date,
       coalesce(c.payload_id, o.payload_id) AS payload_id,
       coalesce(c.prev_payload_id, o.prev_payload_id) AS prev_payload_id,
       coalesce(c.id, o.id) AS id,
       coalesce(c.close_approach_date, o.close_approach_date) AS close_approach_date,
       CASE WHEN o.v IS NULL THEN 'added' WHEN c.v IS NULL THEN 'removed' ELSE 'changed' END
           AS change
FROM cur c FULL OUTER JOIN old o
    ON c.payload_id = o.payload_id AND c.id = o.id
   AND c.close_approach_date = o.close_approach_date
WHERE o.v IS NULL OR c.v IS NULL
   OR c.v.n IS DISTINCT FROM o.v.n OR c.v.m IS DISTINCT FROM o.v.m
   OR c.v.v IS DISTINCT FROM o.v.v OR c.v.d IS DISTINCT FROM o.v.d
   OR c.v.h IS DISTINCT FROM o.v.h OR c.v.a IS DISTINCT FROM o.v.a
"""

# Bronze rows tagged with document, date key and list position.
TAGGED_BRONZE_SQL = bronze_sql() + f"""
SELECT payload_id, feed_date, CAST(pos AS INTEGER) AS pos, {BRONZE_COLUMNS} FROM bronze
"""

# Distinct ids per known approach date over all good landed documents.
DISTINCT_IDS_PER_DAY_SQL = bronze_sql() + """
SELECT close_approach_date, count(DISTINCT id) AS n_objects
FROM bronze WHERE close_approach_date IS NOT NULL AND id IS NOT NULL
GROUP BY close_approach_date
"""

# A stored bronze table with a legacy column, overwritten by silver rows.
MERGED_LAYER_SQL = bronze_sql() + """
SELECT id, asteroid_name, absolute_magnitude, CAST(NULL AS DOUBLE) AS diameter_km_min,
       CAST(NULL AS DOUBLE) AS diameter_km_max, close_approach_date, velocity_kms,
       miss_distance_km, is_hazardous, CAST(NULL AS VARCHAR) AS legacy_note,
       (diameter_km_min + diameter_km_max) / 2 AS avg_diameter_km
FROM bronze
"""

# Bronze row counts of each landed good document.
RECORDS_PER_DOCUMENT_SQL = good_listings_sql() + """
SELECT g.payload_id, count(l.pos) AS n_records
FROM good_docs g LEFT JOIN good_listings l USING (payload_id)
GROUP BY g.payload_id
"""

# The newest good response per run date, as landed: its id and character count.
LANDED_PER_RUN_DATE_SQL = good_listings_sql(landed_only=False) + """
SELECT run_date, w.payload_id AS payload_id, CAST(length(w.body) AS BIGINT) AS body_chars
FROM (SELECT run_date,
             arg_max({'payload_id': payload_id,
                      'body': regexp_replace(body, '\\r\\n|\\r|\\n', ' ', 'g')},
                     (fetched_at, payload_id)) AS w
      FROM (SELECT DISTINCT ON (payload_id) * FROM feed_payloads)
      WHERE payload_id IN (SELECT payload_id FROM good_docs)
      GROUP BY run_date)
"""

# The stored relational rows, read back after create, load, create again.
STORED_ROWS_SQL = "SELECT * FROM stored_approaches"

# Requested windows that no good landed document covers yet.
BACKFILL_PLAN_SQL = good_listings_sql() + f"""
, windows AS ({REQUEST_WINDOWS_SQL}),
covered AS (
    SELECT DISTINCT start_date, end_date FROM feed_payloads
    WHERE payload_id IN (SELECT payload_id FROM good_docs)
)
SELECT w.start_date, w.end_date, count(DISTINCT w.request_id) AS n_requests,
       min(w.request_id) AS first_request_id
FROM windows w
WHERE NOT EXISTS (SELECT 1 FROM covered c
                  WHERE c.start_date = w.start_date AND c.end_date = w.end_date)
GROUP BY w.start_date, w.end_date
"""

# First listing of every id over landed good documents, earliest landing first.
FIRST_SEEN_OBJECTS_SQL = bronze_sql() + """
SELECT id, w.p AS first_payload_id, timezone('UTC', w.l) AS first_landed_at,
       w.f AS first_feed_date
FROM (SELECT b.id, arg_min({'p': b.payload_id, 'l': m.landed_at, 'f': b.feed_date},
                           (m.landed_at, b.payload_id, b.feed_date)) AS w
      FROM bronze b
      JOIN (SELECT DISTINCT ON (payload_id) payload_id, landed_at FROM feed_payloads) m
          USING (payload_id)
      WHERE b.id IS NOT NULL
      GROUP BY b.id)
"""

# One alert per close hazardous approach, from its earliest landed listing.
HAZARD_ALERTS_SQL = bronze_sql() + """
SELECT id, close_approach_date, w.p AS payload_id, timezone('UTC', w.l) AS landed_at,
       w.m AS miss_distance_km, w.v AS velocity_kms
FROM (SELECT b.id, b.close_approach_date,
             arg_min({'p': b.payload_id, 'l': m.landed_at, 'm': b.miss_distance_km,
                      'v': b.velocity_kms},
                     (m.landed_at, b.payload_id, b.feed_date, b.pos)) AS w
      FROM bronze b
      JOIN (SELECT DISTINCT ON (payload_id) payload_id, landed_at FROM feed_payloads) m
          USING (payload_id)
      WHERE b.id IS NOT NULL AND b.close_approach_date IS NOT NULL AND b.is_hazardous
        AND b.miss_distance_km IS NOT NULL AND NOT isnan(b.miss_distance_km)
        AND b.miss_distance_km <= 7479893.535
      GROUP BY b.id, b.close_approach_date)
"""

# Daily trends of the newest good landed snapshot (greatest run date, landing, id).
NEWEST_SNAPSHOT_TRENDS_SQL = bronze_sql() + """
, newest AS (
    SELECT arg_max(payload_id, (run_date, landed_at, payload_id)) AS payload_id
    FROM (SELECT DISTINCT ON (payload_id) * FROM feed_payloads)
    WHERE payload_id IN (SELECT payload_id FROM good_docs)
)
SELECT close_approach_date, count(*) AS object_count
FROM bronze WHERE payload_id = (SELECT payload_id FROM newest)
GROUP BY close_approach_date
"""

# Processed rows coerced to the relational types, with failed conversions.
RELATIONAL_ROWS_SQL = f"""
WITH processed AS ({PROCESSED_ROWS_SQL}),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS t_id,
           CASE WHEN regexp_full_match(close_approach_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(close_approach_date AS DATE) END AS t_date,
           CASE WHEN miss_distance_km = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(miss_distance_km,
                                       '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(miss_distance_km AS DOUBLE) END AS t_dist
    FROM processed
)
SELECT t_id AS id, name, absolute_magnitude, est_diameter_km_min_avg, is_hazardous,
       t_date AS close_approach_date, t_dist AS miss_distance_km, velocity_km_s, orbiting_body,
       list_filter([CASE WHEN id IS NOT NULL AND t_id IS NULL THEN 'id' END,
                    CASE WHEN close_approach_date IS NOT NULL AND t_date IS NULL
                         THEN 'close_approach_date' END,
                    CASE WHEN miss_distance_km IS NOT NULL AND t_dist IS NULL
                         THEN 'miss_distance_km' END], lambda x: x IS NOT NULL) AS cast_errors
FROM typed
"""
