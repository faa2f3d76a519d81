"""Tables kept by approach month, of which a merge rewrites only the months it touches.

Each merge writes its months to a folder of their own.  A small table of
versions says which folder holds a month now; writing to it is the moment at
which a merge takes effect, for all tables of the store at once.  A merge that
stopped before has changed nothing, and one that is repeated replaces its own entry.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.streaming.common import BATCH_COLUMN, earlier_batches, write_batch


def month_of(date_col: str) -> F.Column:
    """The month of a ``yyyy-MM-dd`` text."""
    return F.substring(date_col, 1, 7)


@dataclass(frozen=True)
class MonthlyStore:
    """Tables under ``root``, each with a column ``month``."""

    root: str

    def versions(self, spark: SparkSession, before: int) -> dict[str, str]:
        """The folder that holds each month, by the merges numbered below ``before``."""
        merges = earlier_batches(spark, f"{self.root}/versions", before, ["month", "folder", BATCH_COLUMN])
        if merges is None:
            return {}
        return dict(merges.groupBy("month").agg(F.max_by("folder", BATCH_COLUMN)).collect())

    def read(self, spark: SparkSession, table: str, before: int = 1 << 62, months: set[str] | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its months; None if there are none."""
        paths = [f"{folder}/{table}/month={month}" for month, folder in self.versions(spark, before).items()
                 if months is None or month in months]
        # Each month may lie in another folder, so the month comes from the rows' own dates.
        return spark.read.parquet(*paths) if paths else None

    def write(self, tables: dict[str, DataFrame], months: set[str], number: int) -> None:
        """Replace ``months`` in all ``tables`` as merge ``number``; each table needs rows in every one of them."""
        folder = f"{self.root}/merge-{number}-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.partitionBy("month").parquet(f"{folder}/{name}")
        spark = next(iter(tables.values())).sparkSession
        write_batch(spark.createDataFrame([(month, folder) for month in sorted(months)], "month string, folder string"),
                    f"{self.root}/versions", number)
