"""Nearest neighbours by hashing into buckets and probing those next to a query's own.

Each table hashes a vector by some random directions: along each, the vector
falls into a cell of fixed width, and the cells together name its bucket.  The
differences of two vectors along random directions are normally distributed
with their distance as scale, so the chance that a neighbour at a given distance
lies in a bucket follows from how far the query is from that bucket's
walls.  A query visits the buckets in order of that chance until they hold a
neighbour with ``CHANCE`` in each table.  What the tables found is merged and ranked by the
exact inner product.

Neighbours are those with the largest inner product.  Scaling all vectors by
the longest one and adding a component that fills them up to length 1 makes
them the nearest by distance as well, to the query at length 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flyby.config import stored
from flyby.llm.embeddings import usable
from flyby.llm.hash_arrays import hash_of

N_TABLES = 2
CHANCE = 0.8
# Width of a cell, in standard deviations of the vectors along its direction.
CELL_WIDTH = 2.5
# Vectors per bucket to aim at; more vectors get more directions, each of which cuts buckets in this many.
BUCKET_ROWS = 40
CUTS = 2.6
MAX_DIRECTIONS = 16
# Buckets less likely than this are never visited.
LEAST_CHANCE = 1e-6
# Vectors that are looked at to fit the cells and to tell how far neighbours are.
SAMPLE_ROWS = 2_000
# Vectors and queries that meet in one task, and queries that it compares at a time.
SHELF_ROWS = 65_536
SHELF_QUERIES = 1_024
QUERIES_AT_ONCE = 64

normal = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


def rows_of(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row per vector, in double precision."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Index:
    """How vectors are hashed: directions, offsets and widths of the cells for each table.

    ``longest`` is the length of the longest vector; ``sample`` holds prepared
    vectors, among which the neighbour ``nth`` in distance is about as far as the last one wanted.
    """

    longest: float
    directions: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray
    sample: np.ndarray
    nth: int

    def places(self, prepared: np.ndarray, table: int) -> np.ndarray:
        """Where vectors lie along the table's directions, in cells."""
        return np.einsum("ij,jk->ik", prepared, self.directions[table]) / self.widths[table] + self.offsets[table]


def prepared(vectors: np.ndarray, longest: float | np.ndarray) -> np.ndarray:
    """Vectors scaled by the longest and filled up to length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
    return np.hstack([scaled, rest[:, None]])


def fit_index(classes: DataFrame, k: int, seed: int = 7) -> Index:
    """Fit the cells to a sample of at most ``SAMPLE_ROWS`` vectors, the same in every run."""
    n, longest = classes.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)))).first()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil((1 << 20) * 2 * SAMPLE_ROWS / n)
    some = rows_of(classes.where(share).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    sample = prepared(some, longest)
    random = np.random.default_rng(seed)
    n_directions = min(max(round(math.log(n / BUCKET_ROWS, CUTS)), 2), MAX_DIRECTIONS)
    directions = random.standard_normal((N_TABLES, sample.shape[1], n_directions))
    widths = CELL_WIDTH * np.maximum(np.einsum("ij,tjk->tik", sample, directions).std(axis=1), 1e-9)
    return Index(longest, directions, widths, random.random(widths.shape), sample, math.ceil(k * len(sample) / n))


def bucket_of(cells: np.ndarray) -> np.ndarray:
    """A number for each row of cells."""
    return hash_of(*cells.T).view(np.int64)


def shelved(classes: DataFrame, index: Index) -> DataFrame:
    """``tab, bucket, id, vector``: every vector in its bucket of each table."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready = prepared(rows_of(batch["vector"]), index.longest)
            for table in range(N_TABLES):
                buckets = bucket_of(np.floor(index.places(ready, table)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ready), table, np.int32)), pa.array(buckets),
                                                  batch["id"], batch["vector"]], ["tab", "bucket", "id", "vector"])

    kind = dict(classes.dtypes)
    return classes.select("id", "vector").mapInArrow(place, f"tab int, bucket bigint, id bigint, vector {kind['vector']}")


def likely_buckets(places: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The buckets to visit for a query, likeliest first.

    ``places`` are the query's, in cells; ``reach`` is how far its neighbours are, in cells.
    """
    span = np.arange(-4, 5)
    cells = np.floor(places)[:, None] + span
    chances = normal((cells + 1 - places[:, None]) / reach[:, None]) - normal((cells - places[:, None]) / reach[:, None])
    total, chosen = np.ones(1), np.empty((1, 0), np.int64)
    for own, chance in zip(cells, chances):
        joint = total[:, None] * chance
        at, cell = np.nonzero(joint >= LEAST_CHANCE)
        total, chosen = joint[at, cell], np.hstack([chosen[at], own[cell].astype(np.int64)[:, None]])
    order = np.argsort(-total, kind="stable")
    return bucket_of(chosen[order[:np.searchsorted(np.cumsum(total[order]), CHANCE) + 1]])


def probes(queries: DataFrame, index: Index) -> DataFrame:
    """``tab, bucket, query``: the buckets that each query visits."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, ids = rows_of(batch["vector"]), batch["id"].to_numpy()
            # A query's own length doesn't change which inner products are largest.
            ready = prepared(asked, np.linalg.norm(asked, axis=1, keepdims=True))
            apart = np.sqrt(np.maximum(2 - 2 * ready @ index.sample.T, 1e-12))
            reach = np.partition(apart, min(index.nth, apart.shape[1] - 1), axis=1)[:, min(index.nth, apart.shape[1] - 1)]
            for table in range(N_TABLES):
                for query, places, far in zip(ids, index.places(ready, table), reach):
                    buckets = likely_buckets(places, far / index.widths[table])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(buckets), table, np.int32)), pa.array(buckets),
                         pa.array(np.full(len(buckets), query))], ["tab", "bucket", "query"])

    return queries.select("id", "vector").mapInArrow(visit, "tab int, bucket bigint, query bigint")


def best_of(vectors: np.ndarray, ids: np.ndarray, asked: np.ndarray, visited: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query the ``k`` best of the vectors that it visited, as columns of query, id and inner product.

    A matrix product narrows them down; those left are ranked by products that
    are the same bits wherever a vector stands.
    """
    scores = np.where(visited, asked @ vectors.T, -np.inf)
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
    rounding = 1e-9 * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    who, at = np.nonzero(visited & (scores >= (least - rounding)[:, None]))
    exact = np.einsum("ij,ij->i", asked[who], vectors[at])
    order = np.lexsort((ids[at], -exact, who))
    order = order[np.arange(len(who)) - np.searchsorted(who, who) < k]
    return who[order], ids[at[order]], exact[order]


def search_shelf(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare the queries that come to a shelf with the buckets they visit there."""
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(rows) and len(queries):
            vectors, ids = rows_of(rows["vector"]), rows["id"].to_numpy()
            names, bucket = np.unique(rows["bucket"].to_numpy(), return_inverse=True)
            # Queries from the same place visit much the same buckets; the others are skipped.
            queries = queries.take(pa.array(np.argsort([x[0].as_py() for x in queries["buckets"]], kind="stable")))
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                some = queries.slice(start, QUERIES_AT_ONCE)
                visits = np.zeros((len(some), len(names)), bool)
                for visit, buckets in zip(visits, some["buckets"]):
                    visit[np.searchsorted(names, buckets.values.to_numpy())] = True
                near = np.flatnonzero(visits.any(axis=0)[bucket])
                who, at, scores = best_of(vectors[near], ids[near], rows_of(some["vector"]), visits[:, bucket[near]], k)
                found.append((some["query"].to_numpy()[who], at, scores))
        return pa.table(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*found)))))

    return search


def search(rows: DataFrame, sizes: DataFrame, visits: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query, id, score``: the best ``k`` vectors of the visited buckets for each query.

    Buckets share shelves of about ``SHELF_ROWS`` vectors; a larger bucket is
    dealt to several.  If more than ``SHELF_QUERIES`` come to a shelf, they are dealt to copies of it.
    """
    n_shelves = (sizes.agg(F.sum("count")).first()[0] or 0) // SHELF_ROWS + 1
    parts = F.ceil(F.col("count") / SHELF_ROWS)

    def shelf(part) -> F.Column:
        return F.when(parts == 1, F.pmod(F.xxhash64("tab", "bucket"), F.lit(n_shelves))).otherwise(F.xxhash64("tab", "bucket", part))

    coming = stored(visits.join(sizes, ["tab", "bucket"])
                    .select("query", "bucket", "tab", "count", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
                    .groupBy("query", "tab", shelf(F.col("part")).alias("shelf")).agg(F.collect_list("bucket").alias("buckets")), "visits")
    copies = stored(coming.groupBy("tab", "shelf").agg(F.ceil(F.count(F.lit(1)) / SHELF_QUERIES).alias("copies")), "shelves")
    own_part = F.pmod(F.xxhash64("id"), parts)
    standing = (rows.join(sizes, ["tab", "bucket"]).select("tab", "bucket", "id", "vector", shelf(own_part).alias("shelf"))
                .join(copies, ["tab", "shelf"])
                .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)).alias("copy")))
    asking = (coming.join(copies.withColumnRenamed("copies", "n"), ["tab", "shelf"])
              .withColumn("copy", F.pmod(F.xxhash64("query"), F.col("n")))
              .join(queries.select(F.col("id").alias("query"), "vector"), "query"))
    keys = ("tab", "shelf", "copy")
    found = (standing.groupBy(*keys).cogroup(asking.groupBy(*keys))
             .applyInArrow(search_shelf(k), "query bigint, id bigint, score double"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    # A vector may have been found in several tables.
    return stored(found.groupBy("query", "id").agg(F.max("score").alias("score"))
                  .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k), "nearest")


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """``vector, id, ids, asks``: each different vector with its smallest id, its ``k`` smallest ids, and whether it is asked for."""
    ranked = Window.partitionBy("vector").orderBy("id")
    first = (rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
             .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    asked = rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    return stored(first.join(asked, "vector", "left").select(
        "vector", F.get("ids", 0).alias("id"), "ids", F.coalesce("asks", F.lit(False)).alias("asks")), "distinct-vectors")


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` nearest other rows found for each row that ``is_query`` holds for.

    ``score`` is the inner product in double precision; the largest comes
    first, and of equal ones the smallest id.  Vectors that are NULL, empty or all
    zero, hold NULL or non-finite components, or have no id take no part.  Vectors are
    compared with those of their own length.  Equal vectors are searched
    once.  A query for which the buckets hold fewer than ``k`` rows is compared with all.
    """
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable("vector") & F.col("id").isNotNull()))
    # One more than asked for, since a vector finds itself.
    classes = distinct_vectors(rows, k + 1)
    found = []
    for (dimensions,) in classes.where("asks").select(F.size("vector")).distinct().collect():
        own = classes.where(F.size("vector") == dimensions)
        found.append(found_among(own, k + 1))
    if not found:
        return vectors.select(F.col(id_col).alias("query_id"), F.lit(0).alias("rank"), id_col, F.lit(0.0).alias("score")).limit(0)
    near = reduce(DataFrame.unionByName, found)
    answers = (near.join(classes.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
               .groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id"))), 1, k + 1)
                                     .alias("near")))
    asked = rows.where("asks").select(F.col("id").alias("query_id"), "vector")
    answers = answers.join(classes.select(F.col("id").alias("query"), "vector"), "query").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.join(answers, "vector").select("query_id", F.posexplode(others).alias("at", "other"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias(id_col), (-F.col("other.order")).alias("score")))


def found_among(classes: DataFrame, k: int) -> DataFrame:
    """``query, id, score`` of the ``k`` nearest vectors found for each of ``classes`` that is asked for."""
    index, queries = fit_index(classes, k), classes.where("asks")
    rows = stored(shelved(classes, index), "shelved-vectors")
    sizes = stored(rows.groupBy("tab", "bucket").count(), "bucket-sizes")
    near = search(rows, sizes, probes(queries, index), queries, k)
    whole = min(k, classes.count())
    short = stored(queries.join(near.where(F.col("rank") == whole), queries.id == near.query, "left_anti"), "short-answers")
    if short.isEmpty():
        return near.select("query", "id", "score")
    every = sizes.where("tab = 0")
    again = search(rows, every, short.select(F.col("id").alias("query")).crossJoin(every.select("tab", "bucket")), short, k)
    return (near.join(short, near.query == short.id, "left_anti").select("query", "id", "score")
            .unionByName(again.select("query", "id", "score")))
