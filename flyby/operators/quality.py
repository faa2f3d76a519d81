"""Record validation and key checks for loads into the relational table.

The relational table declares ``id`` as its primary key and ``name`` as
unique.  Spark tables cannot enforce either, so every load first runs
:func:`check_keys` and refuses the whole batch when anything is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.functions import decimal_text_to_double
from flyby.operators.layers import first_approach

RECORD_ERRORS = ("no_approach", "bad_velocity", "bad_diameter")


def validate_records(listed: DataFrame) -> DataFrame:
    """One row per listing and error that would make the local export fail.

    The listing's place is kept: every column but ``rec``.

    ``no_approach``: the approach list is NULL or empty (or the element is
    NULL); ``bad_velocity``: an approach exists but its velocity is NULL or
    not decimal text ('NaN' is accepted); ``bad_diameter``: either kilometre
    bound is missing, NULL or not a JSON number.
    """
    rec = F.col("rec")
    approaches = rec.getField("close_approach_data")
    has_approach = approaches.isNotNull() & (F.size(approaches) > 0)
    velocity = first_approach(rec).getField("relative_velocity").getField("kilometers_per_second")
    km = rec.getField("estimated_diameter").getField("kilometers")
    bad_diameter = (km.getField("estimated_diameter_min").isNull()
                    | km.getField("estimated_diameter_max").isNull())
    errors = F.array(
        F.when(rec.isNull() | ~has_approach, F.lit("no_approach")),
        F.when(has_approach & decimal_text_to_double(velocity).isNull(), F.lit("bad_velocity")),
        F.when(rec.isNull() | bad_diameter, F.lit("bad_diameter")))
    return (listed.select(*[c for c in listed.columns if c != "rec"], rec.getField("id").alias("id"),
                          F.explode(errors).alias("error"))
            .where(F.col("error").isNotNull()))


def check_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Key violations of a typed batch against itself and the stored rows.

    Returns ``violation, key, n_rows``.  Every batch row contributes its id
    and its name as (kind, key) pairs, counted in one aggregation; the counts
    meet the stored keys in one join on (kind, key), so the batch is read
    once and only per-key counts are shuffled against the stored table.
    """
    id_text = F.col("id").cast("string")
    keys = batch.select(F.explode(F.array(
        F.struct(F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("id")).alias("kind"),
                 id_text.alias("key")),
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("key")))).alias("k"))
    counts = (keys.select("k.kind", "k.key")
              .where((F.col("kind") == "null_id") | F.col("key").isNotNull())
              .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n_rows")))
    stored_keys = (stored.select(F.explode(F.array(
        F.struct(F.lit("id").alias("kind"), F.col("id").cast("string").alias("key")),
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("key")))).alias("k"))
        .select("k.kind", "k.key").where(F.col("key").isNotNull()).distinct()
        .withColumn("stored", F.lit(True)))
    joined = counts.join(stored_keys, ["kind", "key"], "left")
    kind = F.col("kind")
    violations = F.array(
        F.when(kind == "null_id", F.lit("null_id")),
        F.when((kind != "null_id") & (F.col("n_rows") > 1), F.concat(F.lit("duplicate_"), kind)),
        F.when(F.col("stored"), F.concat(F.lit("existing_"), kind)))
    return (joined.select(F.explode(violations).alias("violation"), "key", "n_rows")
            .where(F.col("violation").isNotNull()))
