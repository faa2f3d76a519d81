"""Fetching feed windows and landing their raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.config import stored
from flyby.sinks import landing
from flyby.sources import fetch


def fetch_and_land(windows: DataFrame, transport: fetch.Transport, root: str, **options) -> DataFrame:
    """Fetch every window and land the good responses under ``root``.

    A response belongs to the run of the day after its window ends.  Returns
    the responses that were not landed, as ``payload_id, reason``.  The
    responses are stored before anything else reads them, so no window is
    fetched twice.  ``options`` go to :func:`flyby.sources.fetch.fetch_windows`.
    """
    fetched = stored(fetch.fetch_windows(windows, transport, **options), "fetched")
    return landing.land_raw(fetched.select(
        F.xxhash64("start_date", "end_date", "fetched_at").alias("payload_id"),
        F.date_add(F.to_date("end_date"), 1).alias("run_date"), "start_date", "end_date",
        "attempt", "http_status", "fetched_at", "body"), root)
