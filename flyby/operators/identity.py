"""Object identity: connected components of ids linked through shared names.

Only names used by two or more ids can join ids, so the iteration runs over
that (usually tiny) linked subgraph; every other id is its own component.
Labels spread by minimum-label propagation: each round takes the smallest label
over shared names and then that label's own label, so a label travels about
twice as far each round and long chains settle in few.  The label table is checkpointed to the
shared checkpoint folder so lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.config import shared_root


def id_order_key(c: Column | str) -> Column:
    """Order of ids: shorter first, then by code point."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(F.length(c).alias("len"), c.alias("id"))


def object_identity_components(bronze: DataFrame) -> DataFrame:
    """``id, canonical_id, component_size`` for every distinct id with a name."""
    spark = bronze.sparkSession
    shared_root(spark)
    pairs = (bronze.where(F.col("id").isNotNull() & F.col("asteroid_name").isNotNull())
             .select("id", F.col("asteroid_name").alias("name")).distinct())
    shared_names = (pairs.groupBy("name").agg(F.count(F.lit(1)).alias("n_ids"))
                    .where(F.col("n_ids") > 1).select("name"))
    edges = pairs.join(shared_names, "name", "left_semi").checkpoint()
    labels = edges.select("id").distinct().select("id", id_order_key("id").alias("label"))
    while True:
        name_label = (edges.join(labels, "id").groupBy("name")
                      .agg(F.min("label").alias("label")))
        nearest = edges.join(name_label, "name").groupBy("id").agg(F.min("label").alias("label"))
        onward = labels.select(F.col("id").alias("via"), F.col("label").alias("onward"))
        new_labels = (nearest.join(onward, F.col("label.id") == F.col("via"))
                      .select("id", F.least("label", "onward").alias("label"))).checkpoint()
        changed = (new_labels.alias("n").join(labels.alias("o"), "id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    linked = labels.join(sizes, "label").select(
        "id", F.col("label.id").alias("canonical_id"), "component_size")
    return (pairs.select("id").distinct().join(linked, "id", "left")
            .select("id", F.coalesce("canonical_id", "id").alias("canonical_id"),
                    F.coalesce("component_size", F.lit(1)).cast("bigint").alias("component_size")))
