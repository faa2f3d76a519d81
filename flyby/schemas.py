"""Declared schemas of the feed and of every published table.

The feed is never schema-inferred: each date key becomes data (a map key), and
only the declared record fields are parsed, so undeclared fields cost nothing
downstream.  Column order of the output tables is part of their definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One approach of a record; velocity and distance arrive as quoted decimals.
APPROACH_DDL = (
    "struct<close_approach_date:string,"
    "relative_velocity:struct<kilometers_per_second:string>,"
    "miss_distance:struct<kilometers:string>,"
    "orbiting_body:string>"
)

# One object record as listed under a date key.
RECORD_DDL = (
    "struct<id:string,name:string,absolute_magnitude_h:double,"
    "is_potentially_hazardous_asteroid:boolean,"
    "estimated_diameter:struct<kilometers:struct<"
    "estimated_diameter_min:double,estimated_diameter_max:double>>,"
    f"close_approach_data:array<{APPROACH_DDL}>>"
)

# The whole feed document: the date-keyed map plus the declared record count.
DOCUMENT_DDL = (
    "struct<element_count:bigint,"
    f"near_earth_objects:map<string,array<{RECORD_DDL}>>>"
)

# Record fields the feed declares, as dotted paths ([] marks list elements).
DECLARED_RECORD_PATHS = (
    "id",
    "name",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
    "estimated_diameter.kilometers.estimated_diameter_min",
    "estimated_diameter.kilometers.estimated_diameter_max",
    "close_approach_data[].close_approach_date",
    "close_approach_data[].relative_velocity.kilometers_per_second",
    "close_approach_data[].miss_distance.kilometers",
    "close_approach_data[].orbiting_body",
)

FEED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BRONZE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("asteroid_name", T.StringType()),
    T.StructField("absolute_magnitude", T.DoubleType()),
    T.StructField("diameter_km_min", T.DoubleType()),
    T.StructField("diameter_km_max", T.DoubleType()),
    T.StructField("close_approach_date", T.StringType()),
    T.StructField("velocity_kms", T.DoubleType()),
    T.StructField("miss_distance_km", T.DoubleType()),
    T.StructField("is_hazardous", T.BooleanType()),
])

SILVER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("asteroid_name", T.StringType()),
    T.StructField("absolute_magnitude", T.DoubleType()),
    T.StructField("close_approach_date", T.StringType()),
    T.StructField("velocity_kms", T.DoubleType()),
    T.StructField("miss_distance_km", T.DoubleType()),
    T.StructField("is_hazardous", T.BooleanType()),
    T.StructField("avg_diameter_km", T.DoubleType()),
])

RISK_SUMMARY = T.StructType([
    T.StructField("is_hazardous", T.BooleanType()),
    T.StructField("avg_velocity", T.DoubleType()),
    T.StructField("avg_diameter", T.DoubleType()),
    T.StructField("total_objects", T.LongType()),
])

DAILY_TRENDS = T.StructType([
    T.StructField("close_approach_date", T.StringType()),
    T.StructField("object_count", T.LongType()),
])

PROCESSED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("absolute_magnitude", T.DoubleType()),
    T.StructField("est_diameter_km_min_avg", T.DoubleType()),
    T.StructField("is_hazardous", T.BooleanType()),
    T.StructField("close_approach_date", T.StringType()),
    T.StructField("miss_distance_km", T.StringType()),
    T.StructField("velocity_km_s", T.DoubleType()),
    T.StructField("orbiting_body", T.StringType()),
])

# The keyed relational table: id is the primary key, name is unique when set.
RELATIONAL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("absolute_magnitude", T.DoubleType()),
    T.StructField("est_diameter_km_min_avg", T.DoubleType()),
    T.StructField("is_hazardous", T.BooleanType()),
    T.StructField("close_approach_date", T.DateType()),
    T.StructField("miss_distance_km", T.DoubleType()),
    T.StructField("velocity_km_s", T.DoubleType()),
    T.StructField("orbiting_body", T.StringType()),
])

RELATIONAL_KEY = "id"
RELATIONAL_UNIQUE = ("name",)
