"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least c are at most 2 - 2c apart in squared
distance.  The vectors are rotated and cut into blocks of few dimensions, each
with its share of that budget.  Two vectors within the whole budget are within
a block's share in at least one block, so joining each block by distance finds
every pair; each pair found is then checked by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.llm.components import connected_components
from flyby.llm.storage import stored

BLOCK_DIMENSIONS = 8
# Dimensions of a block that lay out its grid of cells.
GRID_DIMENSIONS = 2
ROTATION_SEED = 7
# Vectors per side of one task's comparison, and vectors of it that search together.
TILE_ROWS = 50_000
BOX_ROWS = 128
# Covers rounding of the block distances; the cosine decides.
SLACK = 1e-6


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads differences evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def turned_by(vectors: np.ndarray) -> np.ndarray:
    """The rotated vectors; a vector's result is the same bits in every task, whatever stands beside it."""
    return np.einsum("ij,jk->ik", vectors, rotation(vectors.shape[1]))


def blocks_of(dimensions: int) -> list[slice]:
    return [slice(i, min(i + BLOCK_DIMENSIONS, dimensions)) for i in range(0, dimensions, BLOCK_DIMENSIONS)]


def usable(vector: str) -> F.Column:
    """Whether a vector can link: not NULL, no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(values: pa.Array) -> np.ndarray:
    """A row per vector, scaled to length 1 in double precision."""
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_width(budget: float, dimensions: int, block_dimensions: int) -> float:
    """Twice the radius of a block; the slack is more than that of a comparison, so near vectors always share a cell."""
    return 2 * math.sqrt(budget * block_dimensions / dimensions + 2 * SLACK) + SLACK


def placed(vectors: DataFrame, dimensions: int, budget: float) -> DataFrame:
    """Each vector at every cell that it may have neighbours in, per block.

    Cells are twice the block's radius wide, so what lies within the radius of
    a vector lies in its own cell or in the nearest one, per grid dimension.
    ``home`` marks the vector's own cell.
    """
    blocks = blocks_of(dimensions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = turned_by(unit_vectors(batch.column("vector")))
            for number, block in enumerate(blocks):
                scaled = turned[:, block][:, :GRID_DIMENSIONS] / cell_width(budget, dimensions, block.stop - block.start)
                own = np.floor(scaled).astype(np.int64)
                beside = np.where(scaled - own < 0.5, -1, 1)
                for corner in np.ndindex(*[2] * own.shape[1]):
                    cell = own + beside * np.array(corner)
                    names = ["/".join(map(str, (number, *c))) for c in cell.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array([number] * len(own), pa.int32()), pa.array(names),
                         pa.array([not any(corner)] * len(own))],
                        names=[*batch.schema.names, "block", "cell", "home"])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(place, f"{fields}, block int, cell string, home boolean")


def tiled(places: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Deal large cells into tiles, so that no task compares more than two times ``TILE_ROWS`` vectors.

    A cell of n parts has n x n tiles: the home vectors of one part against
    all vectors of another.
    """
    parts = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    as_home = F.transform(every, lambda i: F.struct(part.alias("row"), i.alias("column"), F.lit(True).alias("asks")))
    as_other = F.transform(every, lambda i: F.struct(i.alias("row"), part.alias("column"), F.lit(False).alias("asks")))
    sides = F.when(F.col("home"), F.concat(as_home, as_other)).otherwise(as_other)
    return (places.join(cell_counts.select("cell", parts.alias("parts")), "cell")
            .select("id", "copies", "vector", "block", "cell", F.inline(sides)))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked places equal labels, the smallest of those that meet."""
    while len(a := a[differ := labels[a] != labels[b]]):
        b = b[differ]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def boxes_of(points: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the points in groups of at most ``BOX_ROWS``, halved across the widest dimension."""
    todo = [np.arange(len(points))] if len(points) else []
    while todo:
        some = todo.pop()
        if len(some) <= BOX_ROWS:
            yield some
            continue
        widest = np.ptp(points[some], axis=0).argmax()
        some = some[np.argsort(points[some, widest], kind="stable")]
        todo += [some[:len(some) // 2], some[len(some) // 2:]]


def compare_tile(rows: pa.Table, dimensions: int, budget: float, min_cosine: float) -> pa.Table:
    """Links of the asking vectors of a tile: how many each has, and edges that connect the same groups.

    A pair may meet in several blocks; it counts in the first in which it is
    within the block's share.
    """
    blocks, number = blocks_of(dimensions), rows["block"][0].as_py()
    vectors = unit_vectors(rows["vector"].combine_chunks())
    turned = turned_by(vectors).astype(np.float32)
    ids, copies = (rows[c].to_numpy() for c in ("id", "copies"))
    asks = rows["asks"].to_numpy()
    asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    _, labels = np.unique(ids, return_inverse=True)
    first_at = np.full(len(ids), len(ids), np.int64)
    np.minimum.at(first_at, labels, np.arange(len(ids)))
    labels = first_at[labels]
    links = np.zeros(len(ids), np.int64)

    def near(a: np.ndarray, b: np.ndarray, block: slice) -> np.ndarray:
        share = budget * (block.stop - block.start) / dimensions + SLACK
        return ((turned[a, block] - turned[b, block]) ** 2).sum(axis=-1) <= share

    own = turned[others, blocks[number]]
    share = budget * own.shape[1] / dimensions + 10 * SLACK
    ones = np.ones((len(ids), 1), np.float32)
    lengths = (turned[:, blocks[number]] ** 2).sum(axis=1, keepdims=True)
    # The product of a row of one with a row of the other is the squared distance.
    left = np.hstack([turned[:, blocks[number]], lengths, ones])
    right = np.hstack([-2 * turned[:, blocks[number]], ones, lengths])
    for box in boxes_of(turned[asking, blocks[number]]):
        some = asking[box]
        corners = turned[some, blocks[number]]
        outside = np.maximum(np.maximum(corners.min(axis=0) - own, own - corners.max(axis=0)), 0)
        reached = others[np.einsum("ij,ij->i", outside, outside) <= share]
        at = np.nonzero(left[some] @ right[reached].T <= share)
        for piece in range(0, len(at[0]), 1_000_000):
            a, b = some[at[0][piece:piece + 1_000_000]], reached[at[1][piece:piece + 1_000_000]]
            keep = (ids[a] != ids[b]) & near(a, b, blocks[number])
            for earlier in blocks[:number]:
                keep[keep] = ~near(a[keep], b[keep], earlier)
            a, b = a[keep], b[keep]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            labels = merge_labels(labels, a, b)
    told = np.flatnonzero((links > 0) | (labels != np.arange(len(ids))))
    return pa.table({"a": ids[told], "b": ids[labels[told]], "links": links[told]})


def tile_comparison(dimensions: int, budget: float, min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    return lambda tile: compare_tile(tile, dimensions, budget, min_cosine)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = 0.95) -> DataFrame:
    """``id_col, n_links, component_id`` for every row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``min_cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, the row's own included.
    Vectors that are NULL, empty or all zero, or hold a NULL or non-finite
    component, link with nothing, not even with equal ones.  Vectors of
    different lengths are compared only with those of their own length.

    Equal vectors are first reduced to one with a number of copies.  Pairs are
    counted where they are found and never written out; groups leave a task as
    one edge per vector.  The number of comparisons still grows faster than
    the input if the vectors have no structure that the blocks can use.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable("vector"))
    classes = stored(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                     .where("id IS NOT NULL"), "distinct-vectors")
    budget = 2 - 2 * min_cosine
    found = None
    for (dimensions,) in classes.select(F.size("vector")).distinct().collect():
        own = classes.where(F.size("vector") == dimensions)
        places = placed(own, dimensions, budget)
        tiles = tiled(places, stored(places.groupBy("cell").count(), "cell-counts"))
        part = stored(tiles.groupBy("cell", "row", "column")
                      .applyInArrow(tile_comparison(dimensions, budget, min_cosine), "a bigint, b bigint, links bigint"), "links")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.select(id_col, F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    linked = connected_components(found.where("a != b").select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    results = stored(
        classes.join(counts, classes.id == counts.a, "left").join(linked, classes.id == linked.node, "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "vector-links")
    return (vectors.join(results, F.when(usable(vector_col), F.col(vector_col)) == results.vector, "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", id_col).alias("component_id")))
