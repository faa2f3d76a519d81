"""The local export job: validate, load the relational table, write reports.

One document's records are validated and key-checked first; on any error
the job fails without writing.  Otherwise the batch is appended to the
relational table in one step, the processed rows are exported as Parquet and
CSV, and the risk and daily reports of this batch are written as CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import new_work_dir
from flyby.operators import feed, layers, quality, summaries
from flyby.sinks import exports, relational


RISK_REPORT_SCHEMA = ("is_hazardous boolean, velocity_km_s double, "
                      "est_diameter_km_min_avg double, id bigint")


class InvalidBatch(RuntimeError):
    """Records of the batch fail validation; nothing was loaded or exported.

    ``errors`` has each kind of error with its number; ``report`` is the folder
    with all of them.
    """

    def __init__(self, message: str, errors: list[tuple], report: str):
        super().__init__(message)
        self.errors, self.report = errors, report


@dataclass(frozen=True)
class ExportPaths:
    processed_parquet: str
    processed_csv: str
    risk_report_csv: str
    daily_report_csv: str

    @staticmethod
    def under(root: str) -> "ExportPaths":
        return ExportPaths(f"{root}/table_parquet.parquet", f"{root}/processed.csv",
                           f"{root}/risk_summary.csv", f"{root}/daily_trends.csv")


def newest_good_document(docs: DataFrame) -> DataFrame:
    """The good document with the greatest run date, then landing, then payload id."""
    chosen = docs.agg(F.max_by("payload_id", F.struct("run_date", "landed_at", "payload_id"))
                      .alias("payload_id"))
    return docs.join(chosen, "payload_id", "left_semi")


def transform_load(docs: DataFrame, table: str, table_path: str, out: ExportPaths) -> DataFrame:
    """Run the local job over the records of ``docs``; return the risk report.

    Creates the table if absent, validates records, checks keys, appends the
    batch all-or-nothing and writes the four exports.
    """
    spark: SparkSession = docs.sparkSession
    relational.ensure_table(spark, table, table_path)
    listed = feed.listings(docs, keep=tuple(c for c in ("payload_id", "source_file") if c in docs.columns))
    report = new_work_dir(spark, "record-errors")
    found = quality.validate_records(listed)
    found.write.parquet(report)
    kinds = spark.read.schema(found.schema).parquet(report).groupBy("error").count().orderBy("error").collect()
    if kinds:
        raise InvalidBatch(f"invalid records: {', '.join(k['error'] for k in kinds)}",
                           [tuple(k) for k in kinds], report)
    processed = layers.to_processed(listed)
    relational.append_rows(layers.to_relational(processed), table)
    exports.export_parquet(processed, out.processed_parquet)
    exports.export_csv(processed, out.processed_csv)
    exports.export_csv(summaries.risk_report(processed), out.risk_report_csv, single_file=True)
    exports.export_csv(summaries.daily_report(processed), out.daily_report_csv, single_file=True)
    return summaries.risk_report(spark.read.parquet(out.processed_parquet))
