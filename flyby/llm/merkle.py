"""Manifests that prove each row of a data set.

Rows become leaves of Merkle trees, one per group, and the trees' roots the
leaves of one more tree, whose root stands for the whole data set.  The
manifest stores which digests each digest was made from.  A proof follows
these records from the root down to one leaf, by the digits of the leaf's
rank, and gathers the digests it passes by; read upwards, they lead from the
leaf back to the root.  A row was changed if they don't.

Digests are lower-case hexadecimal SHA-256 texts.  In the tree of n leaves, every
``FAN_OUT`` consecutive digests make the next one (the last may have fewer,
even one), until one is left.  A record holds ``GENERATIONS`` generations of
digests, so a tree of a billion leaves has three levels of records.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flyby.config import stored

FAN_OUT = 2
GENERATIONS = 10
LEAVES_PER_RECORD = FAN_OUT ** GENERATIONS

PROOF = "array<struct<before:string, after:string>>"
RECORD = "tree bigint, number bigint, n bigint, digest string, below array<array<string>>"


def field(column: Column | str) -> Column:
    """A value as ``length:value`` with its length in UTF-8 bytes, or ``-`` for NULL."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row's values in the given order."""
    return F.sha2(F.concat(*map(field, columns)), 256)


@dataclass(frozen=True)
class Manifest:
    """A manifest's root digest and tables.

    ``leaves`` has the columns of the rows given, the number ``tree`` of their
    group and their ``rank`` in it; ``trees`` has ``tree``, its number of leaves
    ``n`` and its root ``subroot``.  Records come by level, from the leaves up:
    those of the groups' trees, and those of the tree over their roots.
    """

    root: str | None
    leaves: DataFrame
    trees: DataFrame
    group_records: list[DataFrame]
    top_records: list[DataFrame]


def numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """``rows`` with their place in the whole order, from 0, as column ``name``.

    Spark sorts by ranges; only the sizes of the ranges are added up in one
    task.  Equal rows are told apart by where they were read, so that many of
    them still spread over tasks.
    """
    placed = stored(rows.withColumn("_read_at", F.monotonically_increasing_id()).orderBy(*order, "_read_at")
                    .drop("_read_at").withColumn("_at", F.monotonically_increasing_id()), f"numbered-{name}")
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_first") + within)
            .drop("_range", "_first", "_at"))


def parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(digests), FAN_OUT)]


def record_of(rows: pa.Table) -> pa.Table:
    """The record of up to ``LEAVES_PER_RECORD`` consecutive nodes of a tree that has ``n`` of them in all."""
    rows = rows.sort_by("rank")
    n, below = rows["n"][0].as_py(), [rows["digest"].to_pylist()]
    while n > 1 and len(below) <= GENERATIONS:
        below.append(parents(below[-1]))
        n = -(-n // FAN_OUT)
    return pa.table({"tree": rows["tree"][:1], "number": [rows["rank"][0].as_py() // LEAVES_PER_RECORD], "n": [n],
                     "digest": below.pop(), "below": [below]}, schema=pa.schema([
                         ("tree", pa.int64()), ("number", pa.int64()), ("n", pa.int64()), ("digest", pa.string()),
                         ("below", pa.list_(pa.list_(pa.string())))]))


def grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees from ``tree, rank, n, digest``; return each tree's root digest, and the records by level."""
    roots, levels = nodes.where("n = 1").select("tree", "digest"), []
    nodes = nodes.where("n > 1")
    while not nodes.isEmpty():
        records = stored(nodes.withColumn("number", F.expr(f"rank div {LEAVES_PER_RECORD}"))
                         .select("tree", "rank", "n", "digest", "number")
                         .groupBy("tree", "number").applyInArrow(record_of, RECORD), "merkle-records")
        levels.append(records)
        roots = roots.unionByName(records.where("n = 1").select("tree", "digest"))
        nodes = records.where("n > 1").withColumnRenamed("number", "rank")
    return roots, levels


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> Manifest:
    """Build the manifest of ``rows``, which hold their digests in column ``leaf``.

    Groups and, within a group, rows are in ascending order, NULL first and
    texts by their bytes.  Rows equal in ``order`` are ordered by digest, so the
    root doesn't depend on how the rows are stored; repeated rows are leaves of
    their own.  Columns named ``tree`` or ``rank`` are replaced.  Without rows
    there is no root.
    """
    placed = numbered(stored(rows.drop("tree", "rank"), "merkle-leaves"), "_place", group, order, leaf)
    groups = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias("_n"))
    groups = stored(numbered(groups, "tree", "_group"), "merkle-groups")
    leaves = (placed.join(groups, placed[group].eqNullSafe(groups["_group"]))
              .withColumn("rank", F.col("_place") - F.col("_start")).drop("_place", "_start", "_group"))
    roots, group_records = grow(leaves.select("tree", "rank", F.col("_n").alias("n"), F.col(leaf).alias("digest")))
    trees = stored(roots.withColumnRenamed("digest", "subroot")
                   .join(groups.select("tree", F.col("_n").alias("n")), "tree"), "merkle-trees")
    top, top_records = grow(trees.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("rank"),
                                         F.lit(trees.count()).alias("n"), F.col("subroot").alias("digest")))
    root = top.first()
    return Manifest(root and root["digest"], leaves.drop("_n"), trees, group_records, top_records)


def passed_by(below: list[list[str]], at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the leaves ``at`` of a record and each generation upwards, the digests before and after the one chosen."""
    for digests in below:
        runs = [(digests[i - i % FAN_OUT:i], digests[i + 1:i - i % FAN_OUT + FAN_OUT]) for i in range(len(digests))]
        before, after = (np.array(["".join(run[side]) for run in runs], object) for side in (0, 1))
        yield before[at], after[at]
        at = at // FAN_OUT


def follow(requests: pa.Table, found: pa.Table) -> pa.Table:
    """Go from a record to the nodes below that are asked for; the new path segment comes before the old ones."""
    requests = requests.drop_columns("_number")
    if not len(requests) or not len(found):
        return requests.slice(0, 0).append_column("digest", pa.array([], pa.string())).append_column(
            "proof", pa.array([], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))
    at = requests["rank"].to_numpy() % LEAVES_PER_RECORD
    below, above = found["below"][0].as_py(), found["proof"][0].as_py()
    sides = [*passed_by(below, at), *((np.full(len(at), step["before"], object), np.full(len(at), step["after"], object))
                                      for step in above)]
    before, after = (pa.array(np.stack([side[i] for side in sides], 1).ravel(), pa.string()) for i in (0, 1))
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(sides), pa.int32()),
                                     pa.StructArray.from_arrays([before, after], ["before", "after"]))
    return (requests.append_column("digest", pa.array(np.array(below[0], object)[at], pa.string()))
            .append_column("proof", proof))


def descend(starts: DataFrame, requests: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Lead requests for leaves (``tree, rank`` and any other columns) from the roots to the leaves.

    ``starts`` has ``tree, n, digest, proof`` of the roots.  Each level looks up
    the digests reached so far, and goes on only to those that a request needs.
    """
    arrived = requests.join(starts.where("n = 1").select("tree", "digest", "proof"), "tree")
    roots = starts.where("n > 1").select("tree", F.lit(0).cast("bigint").alias("number"), "digest", "proof")
    reached = roots
    for level, records in reversed([*enumerate(levels)]):
        # A digest has one record, however often it occurs.  Roots of smaller trees are found further down.
        found = (reached.join(records.select("digest", "below").dropDuplicates(["digest"]), "digest")
                 .select("tree", "number", "below", "proof"))
        asked = requests if level == 0 else requests.select(
            "tree", F.expr(f"rank div {LEAVES_PER_RECORD ** level}").alias("rank")).distinct()
        fields = ", ".join(f"`{name}` {kind}" for name, kind in asked.dtypes)
        led = (asked.withColumn("_number", F.expr(f"rank div {LEAVES_PER_RECORD}")).groupBy("tree", "_number")
               .cogroup(found.groupBy("tree", "number")).applyInArrow(follow, f"{fields}, digest string, proof {PROOF}"))
        if level == 0:
            return arrived.select(led.columns).unionByName(led)
        reached = roots.unionByName(stored(led, "merkle-reached").withColumnRenamed("rank", "number"))
    return arrived


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``requests`` with the ``subroot`` of their tree and their ``proof``.

    ``requests`` are rows of ``manifest.leaves``, by default all.  A proof has a
    step per generation from the leaf up to the root: the digests before and
    after the row's own that are hashed together with it, joined to one text.
    """
    requests = manifest.leaves if requests is None else requests
    top = manifest.trees.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("rank"), F.col("n").alias("leaves"))
    start = manifest.trees.sparkSession.range(1).select(
        F.col("id").alias("tree"), F.lit(manifest.trees.count()).alias("n"), F.lit(manifest.root).alias("digest"),
        F.expr(f"cast(array() AS {PROOF})").alias("proof"))
    starts = stored(descend(start, top, manifest.top_records)
                    .select(F.col("rank").alias("tree"), F.col("leaves").alias("n"), "digest", "proof"), "merkle-starts")
    return (descend(starts, requests, manifest.group_records).drop("digest")
            .join(manifest.trees.select("tree", "subroot"), "tree"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
