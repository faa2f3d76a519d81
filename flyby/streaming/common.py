"""Shared pieces of the streaming jobs.

Sinks are written per micro-batch into ``_batch=<id>`` partitions with
dynamic partition overwrite.  If a batch is replayed after a failure it
rewrites exactly its own partition, so output is exactly-once without any
sink-side transaction.  De-duplication against earlier batches reads only
partitions with a smaller batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.schemas import FEED_PAYLOADS

BATCH_COLUMN = "_batch"


def payload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed payload rows as a stream of Parquet files arriving in ``folder``.

    ``folder`` may also be a pattern.  Rows that never landed (``landed_at`` NULL) are dropped at once.
    """
    reader = spark.readStream.schema(FEED_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(F.col("landed_at").isNotNull())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of the sink at ``path``."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def earlier_batches(spark: SparkSession, path: str, batch_id: int, columns: list[str]
                    ) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when there are none."""
    if not _exists(spark, path):
        return None
    return (spark.read.parquet(path).where(F.col(BATCH_COLUMN) < batch_id).select(*columns))


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """A sink's rows without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available, then wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
