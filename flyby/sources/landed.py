"""Reading landed feed files in either layout.

``document``: each file holds one (possibly pretty-printed) JSON document.
``lines``: each line of each file holds one document.

The layout must be given: reading a pretty-printed file line by line finds
no document, and reading a file of lines as one document finds only the
first, so guessing would silently lose data.  Every document that does not
parse is reported with its file, never read as empty.  So are blank lines, and
files of no bytes, in which Spark's text reader finds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import stored
from flyby.operators import feed

LAYOUTS = ("document", "lines")


def read_documents(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Raw landed documents: ``source_file``, ``line`` (0 for whole files), ``body``.

    Partition columns found in the folder names (such as ``run_date=...``)
    are kept.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    raw = spark.read.text(path, wholetext=(layout == "document"))
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(F.input_file_name().alias("source_file"), *extra, F.col("value").alias("body"))


def empty_files(spark: SparkSession, path: str) -> DataFrame:
    """``source_file`` of the files under ``path`` that hold no byte.

    Spark lists such files but doesn't scan them, so they are those listed but
    not met by a scan for file names, which reads no contents.
    """
    files = spark.read.format("binaryFile").load(path)

    def same_form(name: str) -> F.Column:  # file:///a and file:/a are one file
        return F.regexp_replace(name, "^([a-z0-9]+):///", "$1:/").alias("source_file")

    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string").select(same_form("name"))
    met = files.select("path", F.input_file_name().alias("name")).select(same_form("name"))
    return listed.join(met, "source_file", "left_anti")


def read_feed(spark: SparkSession, path: str, layout: str, one_pass: bool = False,
              needed: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse landed files into ``(documents, unreadable)``.

    ``documents`` has the partition columns, ``source_file``, ``element_count``
    and ``neo`` of every good document; ``unreadable`` has the partition
    columns, ``source_file`` and ``reason`` of every document that is not one;
    for files of no bytes, which have no partition columns, these are NULL.
    With ``one_pass``, what was parsed is stored in the shared folder, so that
    using both doesn't parse the files twice.  Whole documents cost about as much
    to store as to parse, so ``needed`` may first reduce them to what the caller uses.
    It gets good and other documents and returns one row for each, with all columns
    besides ``element_count`` and ``neo`` kept.
    """
    raw = read_documents(spark, path, layout)
    keep = [c for c in raw.columns if c != "body"]
    parsed = (raw.select(*keep, "body", F.explode(F.array(feed.parse_body("body"))).alias("_parsed"))
              .select(*keep, "body", F.lit(200).alias("http_status"),
                      F.col("_parsed.element_count").alias("element_count"),
                      F.col("_parsed.near_earth_objects").alias("neo")))
    parsed = parsed.withColumn("reason", feed.quarantine_reason()).drop("body", "http_status")
    good = F.col("neo").isNotNull()
    if one_pass:
        parsed = stored(needed(parsed) if needed else parsed, "parsed-files")
        good = F.col("reason").isNull()  # the same, without reading the documents
    docs, bad = parsed.where(good).drop("reason"), parsed.where(~good).select(*keep, "reason")
    if one_pass and parsed.select("source_file").distinct().count() == len(raw.inputFiles()):
        return docs, bad  # every file gave a row, so none is empty
    empty = empty_files(spark, path).withColumn("reason", F.lit("empty_file"))
    return docs, bad.unionByName(empty, allowMissingColumns=True)
