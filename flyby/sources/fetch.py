"""Fetching date windows from the feed service in parallel.

Windows are spread over ``parallelism`` partitions and fetched inside
``mapInPandas``: each task calls the transport for its windows with a
per-request timeout and a bounded number of retries (with exponential
backoff) on timeouts, 429 and 5xx answers.  The number of partitions bounds
the number of concurrent requests against the service.

The transport adds the API key itself, so the key never enters a column,
a path or an error message; bodies (services echo the key in links) and
messages are redacted before they are stored.

Fetching is a side effect that repeats when a task or an action is retried,
so callers land the result once (``sinks.landing``) and read it back, rather
than re-using the fetched DataFrame.
"""

from __future__ import annotations

import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

FETCH_SCHEMA = ("start_date string, end_date string, attempt int, http_status int, "
                "fetched_at timestamp, body string, error string")
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
_KEY_IN_TEXT = re.compile(r"api_key=[A-Za-z0-9-]+")


@dataclass(frozen=True)
class Response:
    status: int | None
    body: str | None
    error: str | None = None


Transport = Callable[[str, str, float], Response]


def redact(text: str | None) -> str | None:
    return None if text is None else _KEY_IN_TEXT.sub("api_key=REDACTED", text)


def read_until(answer: BinaryIO, deadline: float) -> str:
    """The text of an answer that is complete by ``deadline``; a slower one is a timeout.

    A socket's own timeout starts anew with every piece that arrives, so a
    service that sends a little now and then would never reach it.
    """
    pieces = []
    while piece := answer.read1(1 << 16):
        pieces.append(piece)
        if time.monotonic() > deadline:
            raise TimeoutError("the answer was not complete in time")
    return b"".join(pieces).decode("utf-8", errors="replace")


def window_files(root: str, start: str, end: str) -> list[str]:
    """The texts of the files that Spark wrote under ``root`` for a window, partitioned by its two dates."""
    files, path = fs.FileSystem.from_uri(root)
    folder = f"{path}/start_date={start}/end_date={end}"
    if files.get_file_info(folder).type != fs.FileType.Directory:
        return []
    texts = []
    for part in sorted(files.get_file_info(fs.FileSelector(folder)), key=lambda f: f.base_name):
        if not part.base_name.startswith((".", "_")):
            with files.open_input_stream(part.path, compression=None) as stream:
                texts.append(stream.read().decode())
    return texts


@dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url?start_date=..&end_date=..&detailed=true&api_key=..``."""

    base_url: str
    api_key: str

    def __call__(self, start: str, end: str, timeout: float) -> Response:
        query = urllib.parse.urlencode({"start_date": start, "end_date": end,
                                        "detailed": "true", "api_key": self.api_key})
        deadline = time.monotonic() + timeout
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=timeout) as resp:
                return Response(resp.status, read_until(resp, deadline))
        except urllib.error.HTTPError as e:
            try:
                return Response(e.code, read_until(e, deadline))
            except OSError:  # the status says enough
                return Response(e.code, None)
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            return Response(None, None, redact(type(e).__name__ + ": " + str(e)))


@dataclass(frozen=True)
class FileTransport:
    """Serve archived responses from a shared folder (a mirror or a replay).

    The response for a window is the text of the files under
    ``<root>/start_date=<start>/end_date=<end>/``, as written by Spark's text
    writer partitioned by the two dates.  ``root`` is a path or the URI of a
    file system that pyarrow reads.  A window without a folder answers 404.
    """

    root: str

    def __call__(self, start: str, end: str, timeout: float) -> Response:
        texts = window_files(self.root, start, end)
        if not texts:
            return Response(404, '{"error": "not found"}')
        return Response(200, "".join(texts).removesuffix("\n"))


def fetch_one(transport: Transport, start: str, end: str, timeout: float, max_attempts: int,
              backoff_seconds: float) -> dict:
    """Fetch one window with bounded retries; the last attempt's outcome is kept."""
    attempt, resp = 0, Response(None, None)
    for attempt in range(1, max_attempts + 1):
        try:
            resp = transport(start, end, timeout)
        except Exception as e:  # a transport bug must not fail the whole task
            resp = Response(None, None, redact(f"{type(e).__name__}: {e}"))
        if resp.status is not None and resp.status not in RETRY_STATUSES:
            break
        if attempt < max_attempts:
            time.sleep(backoff_seconds * (2 ** (attempt - 1)))
    return {"start_date": start, "end_date": end, "attempt": attempt,
            "http_status": resp.status, "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "body": redact(resp.body), "error": redact(resp.error)}


def fetch_windows(windows: DataFrame, transport: Transport, parallelism: int = 8,
                  timeout: float = 30.0, max_attempts: int = 3,
                  backoff_seconds: float = 1.0) -> DataFrame:
    """Fetch every distinct ``(start_date, end_date)`` window of ``windows``.

    Returns ``start_date, end_date, attempt, http_status, fetched_at, body,
    error`` with one row per window.
    """
    distinct = windows.select("start_date", "end_date").distinct()
    # Ship this module with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One response at a time, so a task never holds the bodies of many windows.
            for start, end in zip(batch["start_date"], batch["end_date"]):
                row = fetch_one(transport, start, end, timeout, max_attempts, backoff_seconds)
                yield pd.DataFrame([row]).astype({"http_status": "Int32", "attempt": "int32"})

    return distinct.repartition(parallelism).mapInPandas(run, FETCH_SCHEMA)
