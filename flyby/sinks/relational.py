"""The keyed relational table: create, append all-or-nothing, upsert.

The table is a catalog table stored as Parquet at a caller-given path, with
``id`` declared as primary key and ``name`` as unique in its table
properties.  Spark does not enforce keys, so every write checks them first
and refuses the whole batch on any violation.  An append is one insert job,
whose output becomes visible only at job commit; an upsert writes the merged
table to a new folder and then repoints the table at it in one catalog call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.config import new_work_dir, shared_root
from flyby.operators.history import newest_first_order
from flyby.operators.layers import RELATIONAL_COLUMNS
from flyby.operators.quality import check_keys
from flyby.schemas import RELATIONAL, RELATIONAL_KEY, RELATIONAL_UNIQUE


class BatchRejected(RuntimeError):
    """A batch was refused.

    ``violations`` has each kind of violation with its number of keys;
    ``report`` is the folder with all of them (violation, key, n_rows).
    """

    def __init__(self, message: str, violations: list[tuple], report: str):
        super().__init__(message)
        self.violations, self.report = violations, report


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in RELATIONAL.fields)


def ensure_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create the relational table if it is absent; an existing one is untouched."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns()}) USING parquet "
        f"LOCATION '{path}' "
        f"TBLPROPERTIES ('primary_key' = '{RELATIONAL_KEY}', "
        f"'unique_keys' = '{','.join(RELATIONAL_UNIQUE)}')")
    return spark.table(name)


def batch_violations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Key violations plus a ``cast_error`` row per failed column conversion."""
    casts = (batch.select(F.explode("cast_errors").alias("key"))
             .groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit("cast_error").alias("violation"), "key", "n_rows"))
    return check_keys(batch, stored).unionByName(casts)


def append_rows(batch: DataFrame, name: str, report: str | None = None) -> DataFrame:
    """Append typed rows (``to_relational`` output) all-or-nothing.

    Raises :class:`BatchRejected` before writing when any row has a cast
    error, a NULL id, or an id or name repeated in the batch or already
    stored.  All violations are then in the folder ``report``, by default a new
    one in the shared folder.  Returns the table read back.
    """
    spark = batch.sparkSession
    report = report or new_work_dir(spark, "rejected-batch")
    found = batch_violations(batch, spark.table(name))
    found.write.parquet(report)
    kinds = (spark.read.schema(found.schema).parquet(report).groupBy("violation").count()
             .orderBy("violation").collect())
    if kinds:
        raise BatchRejected(f"batch rejected: {', '.join(k['violation'] for k in kinds)}",
                            [tuple(k) for k in kinds], report)
    batch.select(*RELATIONAL_COLUMNS).write.insertInto(name)
    return spark.table(name)


def upsert_rows(candidates: DataFrame, name: str, new_path: str) -> tuple[DataFrame, DataFrame]:
    """Merge the newest version of every id into the table.

    ``candidates`` are ``to_relational`` rows with ``payload_id, fetched_at,
    feed_date, pos``.  Rows with cast errors or NULL ids are quarantined; per
    id the newest version is kept; a kept row whose non-NULL name would then
    belong to another id is quarantined and that id keeps its stored row.
    The merged table is written to ``new_path`` and the table repointed there.
    Returns ``(table, quarantined)``.
    """
    spark = candidates.sparkSession
    shared_root(spark)
    stored = spark.table(name)
    bad = (candidates.where((F.size("cast_errors") > 0) | F.col("id").isNull())
           .withColumn("reason", F.when(F.col("id").isNull(), F.lit("null_id"))
                       .otherwise(F.lit("cast_error"))))
    values = [c for c in RELATIONAL_COLUMNS if c != "id"]
    kept = (candidates.where((F.size("cast_errors") == 0) & F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min_by(F.struct(*values), newest_first_order()).alias("v"))
            .select("id", *[F.col("v")[c].alias(c) for c in values])
            .checkpoint())
    # A stored name stays with its owner when the owner gets no new row or
    # its new row keeps the name; any other id claiming it conflicts.  A name
    # no owner keeps may be taken by exactly one id.  A refused row leaves its
    # id with the stored name, which may refuse others: repeat until none is.
    owners = stored.where(F.col("name").isNotNull()).select(F.col("id").alias("owner"), "name")
    applied, conflicted = kept, kept.limit(0)
    while True:
        new_names = applied.where(F.col("name").isNotNull()).select("id", "name")
        renamed = applied.select("id", F.col("name").alias("new_name"))
        keeping = (owners.join(renamed, F.col("owner") == F.col("id"), "left")
                   .where(F.col("id").isNull() | (F.col("new_name") == F.col("name")))
                   .select("name", "owner"))
        claims = new_names.join(keeping, "name", "left")
        taken = claims.where(F.col("owner").isNotNull() & (F.col("owner") != F.col("id"))).select("id")
        contested = (claims.where(F.col("owner").isNull())
                     .groupBy("name").agg(F.count_distinct("id").alias("n_claims"))
                     .where(F.col("n_claims") > 1).select("name"))
        rivals = new_names.join(contested, "name", "left_semi").select("id")
        refused = taken.unionByName(rivals).distinct().checkpoint()
        if refused.isEmpty():
            break
        conflicted = conflicted.unionByName(applied.join(refused, "id", "left_semi")).checkpoint()
        applied = applied.join(refused, "id", "left_anti").checkpoint()
    merged = (stored.join(applied.select("id"), "id", "left_anti")
              .unionByName(applied.select(*RELATIONAL_COLUMNS)))
    merged.select(*RELATIONAL_COLUMNS).write.mode("errorifexists").parquet(new_path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    quarantined = bad.select(*RELATIONAL_COLUMNS, "reason").unionByName(
        conflicted.select(*RELATIONAL_COLUMNS, F.lit("name_conflict").alias("reason")))
    return spark.table(name), quarantined


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
