"""Nothing is cut: long reports, long identity chains, tables of many files, renames that depend on each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flyby.config import new_work_dir, unique_table_name
from flyby.functions.columns import decimal_text_to_double, digits_to_bigint
from flyby.operators.identity import object_identity_components
from flyby.plans import stream_jobs
from flyby.sinks import relational

ROW = ("id long, name string, absolute_magnitude double, est_diameter_km_min_avg double, is_hazardous boolean, "
       "close_approach_date date, miss_distance_km double, velocity_km_s double, orbiting_body string")


def rows(spark, names):
    table = spark.createDataFrame([(i, n, *[None] * 7) for i, n in names], ROW)
    return table.withColumn("cast_errors", F.array().cast("array<string>"))


def test_all_violations_are_reported(spark):
    path = new_work_dir(spark, "violations-test")
    name = unique_table_name("violations_test")
    relational.ensure_table(spark, name, path)
    batch = rows(spark, [(i // 2, f"n{i}") for i in range(3000)])
    with pytest.raises(relational.BatchRejected) as refused:
        relational.append_rows(batch, name)
    assert spark.read.parquet(refused.value.report).count() == 1500
    assert [n for _, n in refused.value.violations] == [1500]
    assert spark.table(name).isEmpty()


@pytest.mark.parametrize("new, expected", [
    ([(1, "y"), (2, "y"), (3, "x")], {1: "x", 2: "y"}),
    ([(1, "y"), (2, "z"), (3, "z"), (4, "x")], {1: "x", 2: "y"}),
    ([(1, "y"), (2, "x")], {1: "y", 2: "x"}),
])
def test_refused_renames_keep_their_names(spark, new, expected):
    base = new_work_dir(spark, "upsert-test")
    name = unique_table_name("upsert_test")
    relational.ensure_table(spark, name, f"{base}/first")
    relational.append_rows(rows(spark, [(1, "x"), (2, "y")]), name)
    candidates = rows(spark, new).select(
        "*", F.lit(1).alias("payload_id"), F.current_timestamp().alias("fetched_at"),
        F.lit("2024-01-01").alias("feed_date"), F.lit(0).alias("pos"))
    table, _ = relational.upsert_rows(candidates, name, relational.new_version_path(base))
    assert {r.id: r.name for r in table.collect()} == expected


def test_long_identity_chain(spark):
    links = [(str(1000 + i), f"n{j}") for i in range(300) for j in (i, i + 1)]
    found = object_identity_components(spark.createDataFrame(links, "id string, asteroid_name string"))
    assert {(r.canonical_id, r.component_size) for r in found.collect()} == {("1000", 300)}


def test_final_line_break_is_no_number(spark):
    found = spark.createDataFrame([("12.5\n", "7\n"), ("12.5", "7")], "a string, b string").select(
        decimal_text_to_double("a"), digits_to_bigint("b")).collect()
    assert [tuple(r) for r in found] == [(None, None), (12.5, 7)]


def test_streams_read_tables_of_many_files(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/feed_payloads.parquet").repartition(3).write.parquet(f"{tmp_path}/feed_payloads.parquet")
    one, many = (stream_jobs.streaming_daily_objects(spark, folder) for folder in (odd_dir, str(tmp_path)))
    assert sorted(one.collect()) == sorted(many.collect()) != []
