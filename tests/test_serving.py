"""Parameterised queries and table functions over the published tables; the feed as a data source."""

from __future__ import annotations

import json

import pytest

from flyby.config import new_work_dir
from flyby.operators import feed
from flyby.plans import medallion, serving
from flyby.sources import replay
from flyby.sources.feed_source import FeedSource
from tests import golden as g
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def published(spark):
    t = medallion.LayerTables.fresh(spark, "served")
    medallion.run_medallion(feed.good_documents(g.payload_frame(spark, [g.payload(1, g.golden())])), t)
    return t


def test_query_with_parameters(spark, published):
    sql = f"SELECT id FROM {published.silver} WHERE miss_distance_km <= :km AND asteroid_name <> :name"
    near = [r[0] for r in g.SILVER if r[5] <= 1000000.5 and r[1] != "x' OR '1'='1"]
    found = serving.query_tables(spark, sql, {"km": 1000000.5, "name": "x' OR '1'='1"})
    assert_same_rows(rows_of(found), [(i,) for i in near])


def test_table_functions(spark, published):
    serving.register_reports(spark, published)
    found = spark.sql("SELECT id, miss_distance_km FROM closest_approaches(DATE'2026-04-15', DATE'2026-04-15', 1000000.5)")
    assert_same_rows(rows_of(found), [(r[0], r[5]) for r in g.SILVER if r[3] == "2026-04-15" and r[5] <= 1000000.5])
    assert_same_rows(rows_of(spark.sql("SELECT * FROM busiest_dates(2)")), [r for r in g.DAILY_TRENDS if r[1] >= 2])
    assert_same_rows(rows_of(spark.sql("SELECT close_approach_date FROM object_history('1003')")), [("2026-04-16",)])


@pytest.fixture(scope="module")
def replies(spark) -> str:
    """A made-up service: its first window fails once and then names a key, its second never answers."""
    rows = [(1, "2024-01-01", "2024-01-08", 503, 5, "busy"),
            (2, "2024-01-01", "2024-01-08", 200, 5, json.dumps({"self": "?api_key=MADE-UP"})),
            (3, "2024-01-09", "2024-01-10", None, None, None)]
    root = new_work_dir(spark, "replies")
    replay.record_replies(spark.createDataFrame(
        rows, "reply_id long, start_date string, end_date string, http_status int, elapsed_ms int, body string"), root)
    spark.dataSource.register(FeedSource)
    return root


EXPECTED = [("2024-01-01", "2024-01-08", 2, 200, '{"self": "?api_key=REDACTED"}'), ("2024-01-09", "2024-01-10", 3, None, None)]


def test_feed_source(spark, replies):
    found = spark.read.format("approach_feed").options(
        replies=replies, start_date="2024-01-01", end_date="2024-01-10", backoff_seconds="0").load()
    assert_same_rows(rows_of(found, ["start_date", "end_date", "attempt", "http_status", "body"]), EXPECTED)


def test_feed_source_as_stream(spark, replies):
    """A restarted stream fetches only dates that came since."""
    out, checkpoint = new_work_dir(spark, "streamed"), new_work_dir(spark, "checkpoint")
    for end, n in (("2024-01-08", 1), ("2024-01-08", 1), ("2024-01-10", 2)):
        stream = spark.readStream.format("approach_feed").options(
            replies=replies, start_date="2024-01-01", end_date=end, backoff_seconds="0").load()
        query = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        query.awaitTermination()
        assert_same_rows(rows_of(spark.read.parquet(out), ["start_date", "end_date", "attempt", "http_status", "body"]), EXPECTED[:n])
