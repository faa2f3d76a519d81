"""The medallion run: raw documents to bronze, silver and two gold tables.

Each layer is written once (by name and path), and the next layer reads it
back by name, as separate scheduled steps would.  Stored columns that a new
run no longer produces are kept as NULL; a column changing type fails the
write before anything is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import apply_required_conf, new_work_dir, unique_table_name
from flyby.operators import feed, layers, summaries
from flyby.sinks.tables import merge_schema_overwrite, publish_table
from flyby.sources import landed


class UnusableSnapshot(RuntimeError):
    """The chosen snapshot is not a good feed document; nothing was written."""


@dataclass(frozen=True)
class LayerTables:
    """Catalog names and storage paths of the four published tables."""

    root: str
    bronze: str
    silver: str
    risk_summary: str
    daily_trends: str
    quarantine: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def fresh(spark: SparkSession, prefix: str = "medallion") -> "LayerTables":
        """New, unused table names under a new folder of the shared root."""
        root = new_work_dir(spark, prefix)
        return LayerTables(root, unique_table_name("bronze_asteroids"),
                           unique_table_name("silver_asteroids"),
                           unique_table_name("risk_summary"), unique_table_name("daily_trends"),
                           unique_table_name("rejected_documents"))


def publish_bronze(docs: DataFrame, t: LayerTables, fmt: str = "parquet") -> DataFrame:
    bronze = layers.to_bronze(feed.listings(docs, keep=()))
    return merge_schema_overwrite(bronze, t.bronze, t.path(t.bronze), fmt)


def publish_silver(spark: SparkSession, t: LayerTables, fmt: str = "parquet") -> DataFrame:
    silver = layers.to_silver(spark.table(t.bronze))
    return merge_schema_overwrite(silver, t.silver, t.path(t.silver), fmt)


def publish_gold(spark: SparkSession, t: LayerTables, fmt: str = "parquet") -> dict[str, DataFrame]:
    silver = spark.table(t.silver)
    risk = merge_schema_overwrite(summaries.risk_summary(silver), t.risk_summary,
                                  t.path(t.risk_summary), fmt)
    daily = merge_schema_overwrite(summaries.daily_trends(silver), t.daily_trends,
                                   t.path(t.daily_trends), fmt)
    return {"risk_summary": risk, "daily_trends": daily}


def publish_rejected(rejected: DataFrame, t: LayerTables, fmt: str = "parquet") -> DataFrame:
    """Store payloads that are no good documents (``payload_id, reason, body``)."""
    return publish_table(rejected, t.quarantine, t.path(t.quarantine), fmt)


def run_medallion(docs: DataFrame, t: LayerTables, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Rebuild bronze, silver, risk_summary and daily_trends from ``docs``."""
    spark = docs.sparkSession
    publish_bronze(docs, t, fmt)
    publish_silver(spark, t, fmt)
    gold = publish_gold(spark, t, fmt)
    return {"bronze": spark.table(t.bronze), "silver": spark.table(t.silver), **gold}


def newest_landed_payload(payloads: DataFrame):
    """Id of the status-200 landed row with the greatest run date (then landing, id)."""
    row = (payloads.where((F.col("http_status") == 200) & F.col("landed_at").isNotNull())
           .agg(F.max_by("payload_id", F.struct("run_date", "landed_at", "payload_id"))
                .alias("payload_id"))
           .first())
    return None if row is None else row["payload_id"]


def daily_refresh(payloads: DataFrame, t: LayerTables, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The daily run: rebuild all layers from the newest landed snapshot only.

    Raises :class:`UnusableSnapshot` before any write when that snapshot is
    not a good document, so the published tables keep their previous rows.
    """
    chosen = newest_landed_payload(payloads)
    if chosen is None:
        raise UnusableSnapshot("no landed snapshot")
    one = payloads.where(F.col("payload_id") == F.lit(chosen))
    docs = feed.good_documents(one, landed_only=True)
    if docs.limit(1).count() == 0:
        raise UnusableSnapshot(f"snapshot {chosen} is not a good feed document")
    return run_medallion(docs, t, fmt)


def refresh_from_landing(spark: SparkSession, landing_root: str, t: LayerTables, fmt: str = "parquet"
                         ) -> dict[str, DataFrame]:
    """Rebuild all layers from every file that the landing area holds, and from nothing else.

    All files are read and checked before the first table is written.  If one
    is empty or holds anything but good documents, :class:`UnusableSnapshot`
    names some of them, all are listed in the folder it names, and the tables keep
    their rows.  Each file is parsed once.
    """
    apply_required_conf(spark)
    docs, unusable = landed.read_feed(spark, landing_root, "lines", one_pass=True)
    if not unusable.isEmpty():
        report = new_work_dir(spark, "unusable-files")
        unusable.write.parquet(report)
        some = unusable.orderBy("source_file").limit(3).collect()
        raise UnusableSnapshot(f"{', '.join(f'{r.source_file} ({r.reason})' for r in some)}; all are listed in {report}")
    if docs.isEmpty():
        raise UnusableSnapshot(f"no landed file in {landing_root}")
    return run_medallion(docs, t, fmt)


def feed_layers(payloads: DataFrame) -> dict[str, DataFrame]:
    """Bronze, silver and both gold summaries of payload rows, without writing.

    The full read path: good documents are parsed with the declared schema,
    exploded to listings and projected, all lazily, for callers that only
    need the results.
    """
    bronze = layers.to_bronze(feed.listings(feed.good_documents(payloads)))
    silver = layers.to_silver(bronze)
    return {"bronze": bronze, "silver": silver,
            "risk_summary": summaries.risk_summary(silver),
            "daily_trends": summaries.daily_trends(silver)}
