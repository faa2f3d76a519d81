"""Previous and next rows within a key, without one task per key.

A window partitioned by the key alone sends every row of a hot key (an
object listed by a quarter of all documents, a window re-fetched thousands
of times) to one task.  Here rows are windowed per (key, bucket) -- a bucket
is a coarse, ordered slice of the sort order such as the fetch hour -- and the
rows at bucket edges take their neighbour from the adjacent non-empty bucket,
found with a second window over one row per (key, bucket).  The result equals
``lag``/``lead`` over the key, as long as the bucket never decreases along
the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbors(df: DataFrame, key: list[str], order: list[str], bucket: Column,
              carry: list[str], prev_name: str = "prev", next_name: str = "next") -> DataFrame:
    """Add ``prev_name`` and ``next_name``: structs of ``carry`` on the previous
    and next row of the same key in ``order`` (NULL at the ends).

    ``bucket`` must be monotone in ``order`` (for example the day of a
    timestamp that leads the order).
    """
    b = df.withColumn("_bucket", bucket)
    values = F.struct(*carry)
    within = Window.partitionBy(*key, "_bucket").orderBy(*order)
    local = (b.withColumn("_prev", F.lag(values).over(within))
             .withColumn("_next", F.lead(values).over(within)))
    sort_key = F.struct(*order)
    edges = (b.groupBy(*key, "_bucket")
             .agg(F.min_by(values, sort_key).alias("_first"),
                  F.max_by(values, sort_key).alias("_last")))
    across = Window.partitionBy(*key).orderBy("_bucket")
    edges = edges.select(*key, "_bucket",
                         F.lag("_last").over(across).alias("_before"),
                         F.lead("_first").over(across).alias("_after"))
    joined = local.join(edges, [*key, "_bucket"])
    return (joined
            .withColumn(prev_name, F.coalesce("_prev", "_before"))
            .withColumn(next_name, F.coalesce("_next", "_after"))
            .drop("_bucket", "_prev", "_next", "_before", "_after"))
