"""Rehearsing fetches against recorded replies of the feed service.

``record_replies`` stores what the service answered, request by request;
:class:`ReplayTransport` gives the nth request for a window its nth reply,
with the failures, missing answers and delays that were recorded.  No time is
spent waiting: a reply that took longer than the caller's timeout is a timeout.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flyby.sources.fetch import Response, window_files


def record_replies(replies: DataFrame, root: str, served: DataFrame | None = None) -> None:
    """Store ``reply_id, start_date, end_date, http_status, elapsed_ms, body`` under ``root``.

    ``served`` (``start_date, end_date, attempts``) says how many requests for a
    window were answered before; those replies are left out.
    """
    order = Window.partitionBy("start_date", "end_date").orderBy("reply_id")
    rows = replies.select("reply_id", "start_date", "end_date", "http_status", "elapsed_ms", "body")
    if served is not None:
        numbers = (rows.select("reply_id", "start_date", "end_date").withColumn("number", F.row_number().over(order))
                   .join(served.select("start_date", "end_date", "attempts"), ["start_date", "end_date"])
                   .where(F.col("number") <= F.col("attempts")))
        rows = rows.join(numbers.select("reply_id"), "reply_id", "left_anti")
    rows.write.partitionBy("start_date", "end_date").json(root)


@dataclass(frozen=True)
class ReplayTransport:
    """Answer requests from the replies stored under ``root``, a path or URI that pyarrow reads."""

    root: str
    asked: dict[tuple[str, str], int] = field(default_factory=dict)

    def __call__(self, start: str, end: str, timeout: float) -> Response:
        number = self.asked[start, end] = self.asked.get((start, end), 0) + 1
        replies = sorted((json.loads(line) for text in window_files(self.root, start, end) for line in text.splitlines()),
                         key=lambda reply: reply["reply_id"])
        reply = replies[number - 1] if number <= len(replies) else {}
        elapsed = reply.get("elapsed_ms")
        if elapsed is None or elapsed > 1000 * timeout:
            return Response(None, None, f"TimeoutError: no complete answer within {timeout:g} s")
        return Response(reply.get("http_status"), reply.get("body"))


# Ship this module with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
