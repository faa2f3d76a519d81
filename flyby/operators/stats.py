"""Statistics over current approaches: percentiles, a regression fit, a classifier.

Exact percentiles never gather a group into one task: values are range
partitioned and sorted once and numbered within their partition (the
numbering is checkpointed so every later step sees the same one), each
partition reports how many values of each group it holds, and the row at
each wanted rank is then picked by its partition and position.  Approximate quantiles use Spark's mergeable
Greenwald-Khanna sketch, and the fit uses the built-in regression
aggregates, both combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.config import shared_root
from flyby.functions import month_of

def finite_values(df: DataFrame, group: str, value: str) -> DataFrame:
    v = F.col(value)
    return (df.select(F.col(group).alias("g"), v.alias("v"))
            .where(v.isNotNull() & ~F.isnan(v)))


def nearest_rank_percentiles(df: DataFrame, group: str, value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    For percent P the result is the smallest value v such that at least P% of
    the group's values are at most v, i.e. the value of rank ceil(P*n/100).
    NULL and NaN values are skipped.  Returns ``group, n_values`` and one
    column per entry of ``percents`` (name -> integer percent).
    """
    vals = finite_values(df, group, value)
    ordered = vals.repartitionByRange("g", "v").sortWithinPartitions("g", "v")
    mid = F.monotonically_increasing_id()
    shared_root(df.sparkSession)
    # The numbered values are checkpointed: the block counts and the final
    # pick must see the very same numbering, and the input is computed once.
    numbered = ordered.select("g", "v", mid.alias("mid")).select(
        "g", "v", F.shiftright("mid", 33).alias("part"),
        (F.col("mid") - F.shiftleft(F.shiftright("mid", 33), 33)).alias("local")).checkpoint()
    blocks = (numbered.groupBy("g", "part")
              .agg(F.count(F.lit(1)).alias("n_blk"), F.min("local").alias("first_local")))
    by_part = Window.partitionBy("g").orderBy("part")
    blocks = (blocks.withColumn("offset", F.coalesce(F.sum("n_blk").over(
        by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("n", F.sum("n_blk").over(Window.partitionBy("g"))))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(int(p)).alias("p"))
                       for name, p in percents.items()])
    ranks = (blocks.select("g", "part", "n_blk", "first_local", "offset", "n",
                           F.explode(wanted).alias("w"))
             .withColumn("k", F.floor((F.col("w.p") * F.col("n") + 99) / 100))
             .where((F.col("k") > F.col("offset")) & (F.col("k") <= F.col("offset") + F.col("n_blk")))
             .select("g", "part", F.col("w.name").alias("name"), "n",
                     (F.col("first_local") + F.col("k") - F.col("offset") - 1).alias("local")))
    # One query plan: the range exchange is computed once and read by both
    # branches, and adaptive execution broadcasts the rank targets only when
    # their measured size is small.
    picked = numbered.join(ranks, ["g", "part", "local"])
    out = (picked.groupBy("g", "n").pivot("name", list(percents)).agg(F.first("v")))
    return out.select(F.col("g").alias(group), F.col("n").alias("n_values"), *list(percents))


def miss_distance_percentiles(current: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile miss distance per approach month."""
    monthly = current.withColumn("month", month_of("close_approach_date"))
    return nearest_rank_percentiles(monthly, "month", "miss_distance_km",
                                    {"p10": 10, "p50": 50, "p90": 90})


def velocity_quantiles_approx(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile velocity per approach month.

    The rank error of each value is at most ``n_values / accuracy``.
    """
    vals = finite_values(current.withColumn("month", month_of("close_approach_date")),
                         "month", "velocity_kms")
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("g").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select(F.col("g").alias("month"), "n_values",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def diameter_magnitude_fit(current: DataFrame) -> DataFrame:
    """Least-squares line of log10(diameter) against absolute magnitude."""
    d = F.col("avg_diameter_km")
    pts = (current.where(F.col("absolute_magnitude").isNotNull() & d.isNotNull() & (d > 0)
                         & ~F.isnan(d) & (d < F.lit(float("inf"))))
           .select(F.col("absolute_magnitude").alias("x"), F.log10(d).alias("y")))
    return pts.agg(F.regr_slope("y", "x").alias("slope"),
                   F.regr_intercept("y", "x").alias("intercept"),
                   F.regr_r2("y", "x").alias("r2"),
                   F.regr_count("y", "x").alias("n_points"))
