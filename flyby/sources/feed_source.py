"""The feed service as a Spark data source.

After ``spark.dataSource.register(FeedSource)``::

    spark.read.format("approach_feed").options(url=..., api_key=..., start_date="2024-01-01", end_date="2024-01-31").load()

gives one row per window of at most eight dates, fetched in parallel with
retries and the key masked, as :func:`flyby.sources.fetch.fetch_windows` does.  As a stream it
goes on from the last date fetched to yesterday, or to ``end_date``.

Options: ``start_date``, ``end_date``; ``url`` and ``api_key`` of the service, or
``replies``, a folder written by :func:`flyby.sources.replay.record_replies`;
``timeout`` (seconds), ``max_attempts`` and ``backoff_seconds``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from flyby.operators.requests import WINDOW_DATES
from flyby.sources.fetch import FETCH_SCHEMA, HttpTransport, Transport, fetch_one
from flyby.sources.replay import ReplayTransport

COLUMNS = [column.split()[0] for column in FETCH_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Window(InputPartition):
    """The dates of one request."""

    start: str
    end: str


def windows(first: date, last: date) -> list[Window]:
    """The dates from ``first`` to ``last`` in windows of at most ``WINDOW_DATES``."""
    starts = [first + timedelta(days) for days in range(0, (last - first).days + 1, WINDOW_DATES)]
    return [Window(str(start), str(min(start + timedelta(WINDOW_DATES - 1), last))) for start in starts]


class WindowReader:
    """Fetches windows with the options of a data source."""

    def __init__(self, options: dict[str, str]):
        self.options = options

    def transport(self) -> Transport:
        if "replies" in self.options:
            return ReplayTransport(self.options["replies"])
        return HttpTransport(self.options["url"], self.options["api_key"])

    def read(self, partition: Window) -> Iterator[tuple]:
        row = fetch_one(self.transport(), partition.start, partition.end, float(self.options.get("timeout", 30)),
                        int(self.options.get("max_attempts", 3)), float(self.options.get("backoff_seconds", 1)))
        row["fetched_at"] = row["fetched_at"].replace(tzinfo=timezone.utc)
        yield tuple(row[column] for column in COLUMNS)


class RangeReader(WindowReader, DataSourceReader):
    """All windows of the dates asked for."""

    def partitions(self) -> list[Window]:
        return windows(date.fromisoformat(self.options["start_date"]), date.fromisoformat(self.options["end_date"]))


class NewDatesReader(WindowReader, DataSourceStreamReader):
    """The windows of the dates since the last batch; an offset is the first date not fetched yet."""

    def initialOffset(self) -> dict:
        return {"next": self.options["start_date"]}

    def latestOffset(self) -> dict:
        last = self.options.get("end_date") or str(datetime.now(timezone.utc).date() - timedelta(1))
        return {"next": str(date.fromisoformat(last) + timedelta(1))}

    def partitions(self, start: dict, end: dict) -> list[Window]:
        return windows(date.fromisoformat(start["next"]), date.fromisoformat(end["next"]) - timedelta(1))


class FeedSource(DataSource):
    """``approach_feed``: responses of the feed service for a range of dates."""

    @classmethod
    def name(cls) -> str:
        return "approach_feed"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema: StructType) -> RangeReader:
        return RangeReader(dict(self.options))

    def streamReader(self, schema: StructType) -> NewDatesReader:
        return NewDatesReader(dict(self.options))
