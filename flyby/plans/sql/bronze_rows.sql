-- Bronze columns of each listing (appended to good_listings.sql).
, bronze_rows AS (
    SELECT
        payload_id, feed_date, pos,
        json_extract_string(rec, '$.id') AS id,
        json_extract_string(rec, '$.name') AS asteroid_name,
        CASE WHEN json_type(rec, '$.absolute_magnitude_h') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(rec, '$.absolute_magnitude_h') AS DOUBLE) END
            AS absolute_magnitude,
        CASE WHEN json_type(rec, '$.estimated_diameter.kilometers.estimated_diameter_min')
                  IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(rec, '$.estimated_diameter.kilometers.estimated_diameter_min')
                       AS DOUBLE) END AS diameter_km_min,
        CASE WHEN json_type(rec, '$.estimated_diameter.kilometers.estimated_diameter_max')
                  IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(rec, '$.estimated_diameter.kilometers.estimated_diameter_max')
                       AS DOUBLE) END AS diameter_km_max,
        json_extract_string(rec, '$.close_approach_data[0].close_approach_date')
            AS close_approach_date,
        json_extract_string(rec, '$.close_approach_data[0].relative_velocity.kilometers_per_second')
            AS velocity_text,
        json_extract_string(rec, '$.close_approach_data[0].miss_distance.kilometers')
            AS distance_text,
        CASE WHEN json_type(rec, '$.is_potentially_hazardous_asteroid') = 'BOOLEAN'
             THEN CAST(json_extract(rec, '$.is_potentially_hazardous_asteroid') AS BOOLEAN) END
            AS is_hazardous
    FROM good_listings
),
bronze AS (
    SELECT payload_id, feed_date, pos, id, asteroid_name, absolute_magnitude,
           diameter_km_min, diameter_km_max, close_approach_date,
           CASE WHEN velocity_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(velocity_text,
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(velocity_text AS DOUBLE) END AS velocity_kms,
           CASE WHEN distance_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(distance_text,
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(distance_text AS DOUBLE) END AS miss_distance_km,
           is_hazardous
    FROM bronze_rows
)
