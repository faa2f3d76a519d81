"""Publishing layer tables by catalog name and by path.

Each layer is written once per run, to its path, and registered under its
catalog name pointing at that path, so one write serves both readers by name
and readers by path.  Parquet is the default format; ``format="delta"`` can be
passed where the Delta Lake package is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A column's stored type differs from the type of the new rows."""


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the data at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").save(path)


def publish_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace table ``name`` (stored at ``path``) with ``df``; return it read back."""
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def merge_schema(new_rows: DataFrame, stored_schema: T.StructType) -> DataFrame:
    """Align new rows to a stored schema, keeping vanished columns as NULL.

    Columns come in stored order, then new columns in batch order.  A column
    present on both sides with different types raises :class:`SchemaConflict`
    before anything is written.
    """
    new_types = {f.name: f.dataType for f in new_rows.schema.fields}
    conflicts = [f.name for f in stored_schema.fields
                 if f.name in new_types and new_types[f.name] != f.dataType]
    if conflicts:
        raise SchemaConflict(f"columns change type: {', '.join(conflicts)}")
    spark = new_rows.sparkSession
    empty = spark.createDataFrame([], stored_schema)
    return empty.unionByName(new_rows, allowMissingColumns=True)


def merge_schema_overwrite(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite table ``name`` with ``df``, keeping stored-only columns as NULL.

    Only the stored schema is read, never its rows, so the overwrite does not
    read the table it replaces.
    """
    spark = df.sparkSession
    aligned = merge_schema(df, spark.table(name).schema) if table_exists(spark, name) else df
    return publish_table(aligned, name, path, fmt)
