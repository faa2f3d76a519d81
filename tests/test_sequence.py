"""Bucketed neighbours equal lag and lead over the whole key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from flyby.operators.sequence import neighbors

from tests.compare import assert_same_rows, rows_of


def test_neighbors_match_lag_and_lead(spark):
    # One hot key spread over many buckets (some empty), plus small keys.
    rows = [("hot", i, i * 7 % 13) for i in range(0, 400, 3)]
    rows += [("a", 5, 1), ("b", 1, 2), ("b", 2, 2), ("b", 90, 3)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = neighbors(df, ["k"], ["t"], (F.col("t") / 25).cast("int"), ["t", "v"])
    w = Window.partitionBy("k").orderBy("t")
    want = (df.withColumn("prev", F.lag(F.struct("t", "v")).over(w))
            .withColumn("next", F.lead(F.struct("t", "v")).over(w)))
    cols = ["k", "t", "v", "prev", "next"]
    assert_same_rows(rows_of(got, cols), rows_of(want, cols))
