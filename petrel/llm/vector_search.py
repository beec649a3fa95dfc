"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves, each quantised with centres of its own, so that
few centres give many cells.  A query walks the pairs of centres in the order of
their summed inner products, until the cells hold the share of all vectors that
reached the wanted recall on a sample.  The vectors there are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrel.workspace import staged

CENTRES = 32  # of each half
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _centres(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centres by k-means, begun from rows spread evenly over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        own = _nearest(points, centres)
        centres = np.array([points[own == k].mean(axis=0) if (own == k).any() else centre
                            for k, centre in enumerate(centres)])
    return centres


@dataclass
class MultiIndex:
    """Centres of both halves, how many vectors each cell holds, and the share of vectors that a query looks at."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray | None = None
    share: float = 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return _nearest(vectors[:, :half], self.left) * len(self.right) + _nearest(vectors[:, half:], self.right)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells by falling sum of the query halves' inner products with the two centres."""
        half = self.left.shape[1]
        near, far = self.left @ query[:half], self.right @ query[half:]
        rows, columns = np.argsort(-near), np.argsort(-far)
        near, far = near[rows].tolist(), far[columns].tolist()
        rows, columns = (rows * len(columns)).tolist(), columns.tolist()
        waiting = [(-near[0] - far[0], 0, 0)]
        while waiting:
            _, i, j = heapq.heappop(waiting)
            yield rows[i] + columns[j]
            if j + 1 < len(far):
                heapq.heappush(waiting, (-near[i] - far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heapq.heappush(waiting, (-near[i + 1] - far[0], i + 1, 0))

    def visited(self, query: np.ndarray) -> list[int]:
        """The filled cells that a query looks at."""
        left, out = self.share * self.sizes.sum(), []
        for cell in self.walk(query):
            if left <= 0:
                break
            if self.sizes[cell]:
                out.append(cell)
                left -= self.sizes[cell]
        return out


def fit_index(sample: np.ndarray, neighbours: int, recall: float, trials: int = 300) -> MultiIndex:
    """Learn the centres from a sample, and the share of vectors to look at from the true neighbours within it."""
    half = sample.shape[1] // 2
    index = MultiIndex(_centres(sample[:, :half], CENTRES), _centres(sample[:, half:], CENTRES))
    cells = index.cells(sample)
    sizes, needed = np.bincount(cells, minlength=len(index.left) * len(index.right)), []
    for k in np.linspace(0, len(sample) - 1, min(trials, len(sample))).astype(int):
        order = np.fromiter(index.walk(sample[k]), int)
        reached = np.empty(len(order))
        reached[order] = np.cumsum(sizes[order]) / len(sample)
        true = np.argsort(-(sample @ sample[k]))[:neighbours + 1]
        needed.append(reached[cells[true[true != k]]])
    needed = np.concatenate(needed)
    index.share = float(np.quantile(needed, recall)) if len(needed) else 1.0
    return index


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them 0."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, rough: np.ndarray,
          count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` best vectors but the query's own, ties to the smaller id."""
    rough = np.where(ids == own, -np.inf, rough)
    if len(rough) > count:
        rough_least = np.partition(rough, len(rough) - count)[len(rough) - count]
        near = np.flatnonzero(rough >= rough_least - 1e-9 * (1 + abs(rough_least)))
    else:
        near = np.arange(len(rough))
    near = near[ids[near] != own]
    scores = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -scores))[:count]
    return ids[near][order], scores[order]


def search_vectors(vectors: DataFrame, queries: Column, neighbours: int = 20, recall: float = 0.96,
                   vec_id: str = "vec_id", vector: str = "embedding", sample_vectors: int = 10_000) -> DataFrame:
    """The nearest vectors of every query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``queries`` marks the rows that are queries; all others but the query's own
    are candidates.  Vectors that are null, zero or not finite, or of another
    length than most, take no part, nor do rows without an id.  Of equal vectors
    only the ones with the smallest ids can be among the nearest, so no more are
    compared.  Repeated rows count once; of several vectors with the id of a query
    the smallest asks.  The index is fitted on about ``sample_vectors`` vectors, picked by
    a hash of the id; it holds all.
    """
    marked = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"),
                            F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("v")) & F.col("vec_id").isNotNull())
    empty = marked.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sizes = marked.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    if not sizes or sizes[0][0] < 2:
        return empty
    marked = marked.where(F.size("v") == sizes[0][0])
    step = max(1, sizes[0][1] // sample_vectors)
    sample = marked.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).select("vec_id", "v").toArrow()
    if not len(sample):
        sample = marked.limit(1).select("vec_id", "v").toArrow()
    order = np.argsort(sample["vec_id"].to_numpy(), kind="stable")
    points = sample["v"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)[order]
    index = fit_index(points, neighbours, recall)

    @F.arrow_udf("int")
    def cell_of(values: pa.Array) -> pa.Array:
        return pa.array(index.cells(values.flatten().to_numpy().reshape(len(values), -1)), pa.int32())

    copy = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    kept = staged(marked.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).dropDuplicates(["v", "vec_id"])
                  .select("vec_id", "v", cell_of("v").alias("cell")), "indexed-vectors")
    index.sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for cell, count in kept.groupBy("cell").count().collect():
        index.sizes[cell] = count
    # Cells in a row share a block; a cell larger than a block is spread over several.
    ends = np.cumsum(index.sizes)
    first_block = (ends - index.sizes) // BLOCK_VECTORS
    blocks = np.maximum(1, -(-index.sizes // BLOCK_VECTORS))

    @F.arrow_udf("int")
    def block_of(cells: pa.Array, ids: pa.Array) -> pa.Array:
        cell = cells.to_numpy()
        return pa.array(first_block[cell] + ids.to_numpy() % blocks[cell], pa.int32())

    @F.arrow_udf("struct<cells:array<int>,blocks:array<int>>")
    def look_up(values: pa.Array) -> pa.Array:
        found = [np.array(index.visited(query)) for query in values.flatten().to_numpy().reshape(len(values), -1)]
        where = [np.unique(np.concatenate([first_block[f] + np.minimum(k, blocks[f] - 1) for k in range(blocks[f].max())]))
                 for f in found]
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(where, pa.list_(pa.int32()))],
                                          ["cells", "blocks"])

    asked = marked.where("asks").groupBy("vec_id").agg(F.min("v").alias("v"))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = (asked.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("part"),
                          look_up("v").alias("look"))
             .select("vec_id", "v", "part", "look.cells", F.explode("look.blocks").alias("block")))
    held = kept.select("vec_id", "v", "cell", block_of("cell", "vec_id").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(there):
            ids, cells, stored = there["vec_id"].to_numpy(), there["cell"].to_numpy(), np.stack(there["v"])
            for first in range(0, len(asking), 256):
                some = asking.iloc[first:first + 256]
                points = np.stack(some["v"])
                for own, query, looked, rough in zip(some["vec_id"], points, some["cells"], points @ stored.T):
                    seen = np.zeros(len(index.sizes), bool)
                    seen[looked] = True
                    at = np.flatnonzero(seen[cells])
                    found, scores = _best(ids[at], stored[at], own, query, rough[at], neighbours)
                    out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (asked.groupBy("block", "part").cogroup(held.groupBy("block", "part"))
             .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
