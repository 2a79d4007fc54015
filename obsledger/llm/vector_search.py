"""Nearest neighbours through an inverted multi-index.

The two halves of a vector are quantised apart, each to one of a few centroids, so a pair of
centroids names a cell. A query rates each centroid by the inner product that the vectors
around it can reach with its half: that with the centroid, and more where they lie far from it.
It visits cells in order of the summed ratings, found with a heap, until it has seen its share
of all vectors. The vectors in these cells are compared exactly.

Equal vectors are indexed once. Of a group of copies, only the smallest ids can be among the
nearest, so no group of copies burdens the search, whatever its size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Centroids for each half: four times the fourth root of the number of vectors, within these bounds.
LEAST_CENTROIDS, MOST_CENTROIDS = 64, 256
#: How many standard deviations beyond its centroid a vector is expected to reach.
REACH = 2.0
#: Vectors that the centroids are fitted on, at most about this many: a random sample of all.
TRAINING_VECTORS = 10_000
#: Vectors and queries that meet in one task, about, and queries that it compares at once.
BLOCK_VECTORS, BLOCK_QUERIES, SLICE_QUERIES = 8192, 16384, 1024


def fit_centroids(halves: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means; starts at vectors spread over the sample."""
    centres = halves[np.linspace(0, len(halves) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = half_distances(halves, centres).argmin(axis=1)
        centres = np.array([halves[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                            for k in range(count)])
    return centres


def half_distances(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centres."""
    return np.square(centres).sum(axis=1) - 2 * halves @ centres.T


class Quantiser:
    """Centroids of one half of the vectors, and how widely the vectors of each are spread."""

    def __init__(self, halves: np.ndarray, count: int):
        self.centres = fit_centroids(halves, count)
        nearest = self.assign(halves)
        apart = np.square(halves - self.centres[nearest]).mean(axis=1)
        members = np.bincount(nearest, minlength=count)
        self.spread = np.sqrt(np.bincount(nearest, weights=apart, minlength=count) / np.maximum(members, 1))

    def assign(self, halves: np.ndarray) -> np.ndarray:
        return half_distances(halves, self.centres).argmin(axis=1)

    def rate(self, halves: np.ndarray) -> np.ndarray:
        """The inner product that vectors around each centroid can reach with each half."""
        return halves @ self.centres.T + REACH * np.linalg.norm(halves, axis=1)[:, None] * self.spread


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Cells from the largest ``first[i] + second[j]`` down until they hold ``enough`` vectors."""
    a, b = (-first).argsort(), (-second).argsort()
    x, y, held = (-first[a]).tolist(), (-second[b]).tolist(), sizes[np.ix_(a, b)].tolist()
    heap, seen, cells = [(x[0] + y[0], 0, 0)], 0, []
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cells.append((int(a[i]), int(b[j])))
        seen += held[i][j]
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return cells


def best_of_each(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` largest finite scores of each row; of equal ones, the first columns."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, -count]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.5) -> DataFrame:
    """The ``k`` nearest other rows of each row where ``is_query`` holds, by largest inner product.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id, score, in
    double precision; equal scores go by vec_id. ``share`` is the part of all distinct vectors
    that a query is compared with: more finds more of the true neighbours.

    Vectors that are null, empty, zero, of another length than most, or that hold a null or
    non-finite component take no part, nor do rows without a vec_id.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks")) \
        .filter(F.col("vec_id").isNotNull() & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                & F.exists("v", lambda x: x != 0)) \
        .withColumn("v", F.transform("v", lambda x: x + 0.0))
    lengths = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    if not lengths:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    dims = lengths[0]["d"]
    usable = usable.filter(F.size("v") == dims)
    distinct = usable.groupBy("v").agg(F.min("vec_id").alias("id")).checkpoint()
    total = distinct.count()
    part = max(1, round(total / TRAINING_VECTORS))
    sample = np.array([row["v"] for row in distinct.filter(F.pmod(F.xxhash64("v"), F.lit(part)) == 0)
                       .limit(2 * TRAINING_VECTORS).select("v").collect()]).reshape(-1, dims)
    if not len(sample):
        sample = np.array([distinct.first()["v"]])
    half = (dims + 1) // 2
    count = int(np.clip(4 * total ** 0.25, LEAST_CENTROIDS, MOST_CENTROIDS))
    quantisers = Quantiser(sample[:, :half], count), Quantiser(sample[:, half:], count)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column("v"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(quantisers[0].assign(v[:, :half])), pa.array(quantisers[1].assign(v[:, half:])),
                 batch.column("v")], names=["id", "i", "j", "v"])

    indexed = distinct.mapInArrow(index, "id long, i long, j long, v array<double>").checkpoint()
    sizes = np.zeros((count, count), np.int64)
    for row in indexed.groupBy("i", "j").count().collect():  # at most MOST_CENTROIDS squared rows
        sizes[row["i"], row["j"]] = row["count"]
    # Blocks hold the vectors of several first halves, or a part of those of one.
    ends = np.cumsum(sizes.sum(axis=1))
    first_block = (ends - sizes.sum(axis=1)) // BLOCK_VECTORS
    blocks = np.maximum((ends - 1) // BLOCK_VECTORS - first_block + 1, 1)

    asking = usable.filter("asks").select(F.col("vec_id").alias("query_id"), "v").join(distinct, "v")
    questions = asking.select("id", "v").distinct()
    query_blocks = max(1, -(-questions.count() // BLOCK_QUERIES))
    enough = max(share * total, k + 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block that it visits, with the least rating of the cells it visits."""
        for batch in batches:
            v = matrix(batch.column("v"))
            rows, to, least = [], [], []
            for n, (first, second) in enumerate(zip(quantisers[0].rate(v[:, :half]), quantisers[1].rate(v[:, half:]))):
                cells = visit_cells(first, second, sizes, enough)
                visited = {int(b) for i in {i for i, _ in cells} for b in range(first_block[i], first_block[i] + blocks[i])}
                rows += [n] * len(visited)
                to += visited
                least += [first[cells[-1][0]] + second[cells[-1][1]]] * len(visited)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), batch.column("v").take(pa.array(rows, pa.int64())),
                 pa.array(to, pa.int64()), pa.array(least, pa.float64())], names=["id", "v", "block", "least"])

    def compare(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"q": [], "id": [], "score": []})]
        if queries.empty or held.empty:
            return out[0]
        held = held.sort_values("id")
        ids, vectors = held["id"].to_numpy(), np.stack(held["v"].to_numpy())
        cells, cell_of = np.unique(held[["i", "j"]].to_numpy(), axis=0, return_inverse=True)
        order = np.argsort(cell_of, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(cell_of))[:-1])
        for at in range(0, len(queries), SLICE_QUERIES):
            asked = queries.iloc[at:at + SLICE_QUERIES]
            v, least = np.stack(asked["v"].to_numpy()), asked["least"].to_numpy()
            rating = quantisers[0].rate(v[:, :half])[:, cells[:, 0]] + quantisers[1].rate(v[:, half:])[:, cells[:, 1]]
            visited = rating >= (least - 1e-9 * np.abs(least))[:, None]  # sums may differ in their last digits
            scores = np.full((len(v), len(ids)), -np.inf)
            for cell, places in enumerate(members):
                asking = np.flatnonzero(visited[:, cell])
                scores[np.ix_(asking, places)] = v[asking] @ vectors[places].T
            row, column = best_of_each(scores, k + 1)
            out.append(pd.DataFrame({"q": asked["id"].to_numpy()[row], "id": ids[column], "score": scores[row, column]}))
        return pd.concat(out[1:])

    by = ["block", "part"]
    queries = questions.mapInArrow(route, "id long, v array<double>, block long, least double") \
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)))
    place = F.element_at(F.array(*(F.struct(F.lit(int(a)).alias("first"), F.lit(int(n)).alias("blocks"))
                                   for a, n in zip(first_block, blocks))), (F.col("i") + 1).cast("int"))
    held = indexed.withColumn("place", place) \
        .withColumn("block", F.expr("place.first + pmod(xxhash64(id), place.blocks)")).drop("place") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    found = queries.groupBy(*by).cogroup(held.groupBy(*by)).applyInPandas(compare, "q long, id long, score double")
    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    # A copy stands behind the k + 1 smallest ids of its group at most.
    copies = usable.join(distinct, "v").select("id", "vec_id").withColumn(
        "n", F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))).filter(F.col("n") <= k + 1).drop("n")
    answers = found.select("q", "id", "score").join(copies, "id").withColumn("n", F.row_number().over(
        Window.partitionBy("q").orderBy(F.desc("score"), "vec_id"))).filter(F.col("n") <= k + 1)
    each = asking.select("query_id", F.col("id").alias("q")).join(answers, "q").filter("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
