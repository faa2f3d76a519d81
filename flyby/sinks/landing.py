"""The landing area: raw feed documents stored per run date.

Each run date's folder ``run_date=<yyyy-MM-dd>/`` holds the newest
successful response for that run as one line of JSON text (line breaks in
the body become spaces).  A landing log (``_log/``, Parquet, same
partitioning) records which payload each folder holds.  Both are written with
dynamic partition overwrite, so landing a run date replaces only that
date's folder.  The API key is never written to a column, path or message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import stored
from flyby.operators import feed


def land_raw(payloads: DataFrame, root: str) -> DataFrame:
    """Land good responses under ``root``; return what was refused.

    Responses with another status, or whose body is NULL or not a good
    document, are refused and returned as ``payload_id, reason`` (the body is
    not returned).  Bodies are parsed once, and only those of the newest
    response of each run date are read again to be written.
    """
    judged = stored(feed.classify_payloads(payloads).select("payload_id", "run_date", "fetched_at", "reason"), "judged-payloads")
    newest = F.max_by(F.struct("payload_id", "fetched_at"), F.struct("fetched_at", "payload_id"))
    chosen = stored(judged.where("reason IS NULL").groupBy("run_date").agg(newest.alias("p"))
                    .select("p.payload_id", "p.fetched_at", "run_date"), "newest-payloads")
    bodies = (payloads.select("payload_id", "body").join(chosen.select("payload_id", "run_date"), "payload_id")
              .dropDuplicates(["payload_id"]))
    (bodies.select(F.regexp_replace("body", r"\r\n|\r|\n", " ").alias("value"), "run_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").text(root))
    (chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{root}/_log"))
    return judged.where("reason IS NOT NULL").select("payload_id", "reason")


def land_each(payloads: DataFrame, root: str) -> None:
    """Land every response as a file of its own, as received, under its fetch time and payload id."""
    (payloads.select(F.col("body").alias("value"), F.unix_micros("fetched_at").alias("fetched_micros"), "payload_id")
     .write.mode("append").partitionBy("fetched_micros", "payload_id").text(root))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """``run_date, payload_id, body`` of every landed run date."""
    text = (spark.read.option("basePath", root).text(f"{root}/run_date=*")
            .select(F.col("run_date").cast("date").alias("run_date"), F.col("value").alias("body")))
    log = (spark.read.option("basePath", f"{root}/_log").parquet(f"{root}/_log")
           .select(F.col("run_date").cast("date").alias("run_date"), "payload_id"))
    return text.join(log, "run_date")
