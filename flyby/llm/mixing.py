"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is the rate
its source needs to reach its target share.  The number comes from a hash of
the document's id and a seed, put through the inverse of the Poisson
distribution, so a lost task gives the same copies when it runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.llm.storage import stored

# A rate above this is split into equal parts, each drawn by itself; the sum
# of independent Poisson draws is a Poisson draw with the sum of the rates.
MAX_PART_RATE = 32.0
# 128 repetitions are out of reach at the largest part rate: the chance is under 1e-30.
LONGEST_TABLE = 128


def uniform(*cols: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def cumulative_poisson(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.array_append(acc["cdf"], F.element_at(acc["cdf"], -1) + p).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_TABLE)), start, step, lambda acc: acc["cdf"])


def replication_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source",
                      total_rows: float | None = None) -> DataFrame:
    """``source, rate, parts, cdf``: mean repetitions per document of each source.

    ``weights(source, weight)`` need not sum to one; weights of sources that
    have no documents are left out, and a source without a weight has rate 0.
    The mix has ``total_rows`` rows on average, by default as many as ``docs``.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    given = weights.groupBy(F.col("source").alias("s")).agg(F.sum("weight").alias("weight"))
    counts = stored(counts.join(given, F.col("source").eqNullSafe(F.col("s")), "left")
                    .select("source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")),
                    "source-counts")
    sums = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    scale = (total_rows if total_rows is not None else sums.n or 0) / (sums.weight or 1.0)
    rate = F.col("weight") * scale / F.col("n")
    parts = F.greatest(F.ceil(rate / MAX_PART_RATE), F.lit(1))
    return stored(counts.select("source", rate.alias("rate"), parts.cast("int").alias("parts"))
                  .withColumn("cdf", cumulative_poisson(F.col("rate") / F.col("parts"))), "rates")


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                total_rows: float | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus in random order: the columns of ``docs`` and ``copy``.

    ``copy`` counts a document's repetitions from 1 and replaces a column of
    that name.  A document drawn 0 times is absent.  Documents without a
    source form a source of their own, which needs a weight with a NULL
    source to appear.  Rows that repeat an id are repeated alike.

    The table of rates has a row per source; Spark broadcasts it only if its
    measured size is small, and otherwise splits a large source among tasks.
    The last step sends each copy to a task by a hash of id and copy, and
    orders it there by another, which spreads every source over all files.
    """
    rates = replication_rates(docs, weights, source_col, total_rows).select(
        F.struct("source", "parts", "cdf").alias("_rate"))
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("_rate.parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter(
            F.col("_rate.cdf"), lambda c: c <= uniform(F.col(id_col), part, F.lit(seed)))))
    drawn = (docs.drop("copy").join(rates, F.col(source_col).eqNullSafe(F.col("_rate.source")))
             .withColumn("_copies", draws).where("_copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .drop("_rate", "_copies"))
    place = F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed + 1))
    order = F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed + 2))
    return drawn.repartition(place).sortWithinPartitions(order)
