"""Intermediate results kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flyby.config import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later reads don't repeat the work, survive the loss of executors, and
    let Spark plan joins from the files' real size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
