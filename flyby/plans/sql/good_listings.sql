-- Every list element of every good feed document, with its document, date key
-- and 0-based list position.  {landed} is replaced by a landing condition.
-- A good document: status 200, the body one JSON object whose
-- near_earth_objects is an object of lists (or nulls).
WITH payloads AS (
    SELECT DISTINCT ON (payload_id) payload_id, http_status, landed_at, body
    FROM feed_payloads
),
docs AS (
    SELECT payload_id, body
    FROM payloads
    WHERE http_status = 200 AND {landed}
      AND json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.near_earth_objects') = 'OBJECT'
),
date_lists AS (
    SELECT payload_id, feed_date,
           json_extract(body, '$.near_earth_objects."' || feed_date || '"') AS lst
    FROM (SELECT payload_id, body,
                 unnest(json_keys(body, '$.near_earth_objects')) AS feed_date
          FROM docs)
),
elements AS (
    SELECT payload_id, feed_date, pos - 1 AS pos, rec
    FROM (SELECT payload_id, feed_date,
                 unnest(json_extract(lst, '$[*]')) AS rec,
                 generate_subscripts(json_extract(lst, '$[*]'), 1) AS pos
          FROM date_lists
          WHERE json_type(lst) = 'ARRAY')
),
bad_docs AS (
    SELECT payload_id FROM date_lists WHERE json_type(lst) NOT IN ('ARRAY', 'NULL')
),
good_docs AS (
    SELECT payload_id FROM docs EXCEPT SELECT payload_id FROM bad_docs
),
good_date_lists AS (
    SELECT * FROM date_lists WHERE payload_id IN (SELECT payload_id FROM good_docs)
),
good_listings AS (
    SELECT * FROM elements WHERE payload_id IN (SELECT payload_id FROM good_docs)
)
