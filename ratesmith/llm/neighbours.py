"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised on their own, so ``CENTROIDS`` centroids a
half make the square of that many cells. A query visits pairs of centroids in order
of their summed inner product, which a heap yields one by one, until the visited
cells hold enough entries. These are then ranked by their exact inner product.

How many entries are enough is learned with the index: the share that holds nearly
all true neighbours of a sample. Vectors without any structure need a large share.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTROIDS = 16
#: Most entries and most queries that one task compares at once, on average.
_ENTRIES, _QUERIES = 4096, 8192


class MultiIndex(NamedTuple):
    """Centroids of both halves, and the share of all entries that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows that can be compared.

    Rows without id, and vectors that are null, zero or hold null or non-finite values, are left out.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """K-means from evenly spread starting points; an empty cluster keeps its centre."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(rounds):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=count)
        sums = np.stack([points[own == k].sum(axis=0) for k in range(count)])
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_index(vectors: DataFrame, neighbours: int = 20, recall: float = 0.96, max_vectors: int = 10_000) -> MultiIndex | None:
    """Learn centroids and the visited share from at most ``max_vectors`` vectors, chosen by hash.

    ``vectors`` comes from ``usable``. The share is the smallest that would find
    ``recall`` of the sample's true neighbours. Only vectors of the commonest length
    are indexed. Without vectors there is no index.
    """
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not length:
        return None
    rows = vectors.where(F.size("vector") == length[0]).orderBy(F.xxhash64("id"), "id").limit(max_vectors).select("vector").toArrow()
    points = _matrix(rows["vector"])
    half = points.shape[1] // 2
    first, second = _centroids(points[:, :half], CENTROIDS), _centroids(points[:, half:], CENTROIDS)
    cells = _nearest(points[:, :half], first) * CENTROIDS + _nearest(points[:, half:], second)
    counts = np.bincount(cells, minlength=CENTROIDS**2)
    needed = []
    for k in range(min(len(points), 200)):
        scores = points @ points[k]
        scores[k] = -np.inf
        true = np.argsort(-scores)[: min(neighbours, len(points) - 1)]
        order = np.argsort(-np.add.outer(first @ points[k, :half], second @ points[k, half:]).ravel(), kind="stable")
        reached = np.empty(len(order))
        reached[order] = np.cumsum(counts[order])
        needed.extend(reached[cells[true]] / len(points))
    return MultiIndex(first, second, float(np.quantile(needed, recall)) if needed else 1.0)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of positions by falling sum of their values, made one at a time with a heap."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[rows[0]] + second[columns[0]]), 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heapq.heappush(heap, (-(first[rows[i]] + second[columns[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-(first[rows[i + 1]] + second[columns[0]]), i + 1, 0))


def search(entries: DataFrame, queries: DataFrame, index: MultiIndex | None, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` nearest entries found for each query, its own id left out.

    Both inputs come from ``usable``; vectors of another length than the index's
    take no part. Returns query_id, rank (from 1), vec_id and score, the inner
    product in double precision. Equal scores go to the smaller id.
    """
    schema = "query_id bigint, vec_id bigint, score double"
    if index is None:
        return entries.sparkSession.createDataFrame([], schema).selectExpr("query_id", "1 as rank", "vec_id", "score")
    half, length = index.first.shape[1], index.first.shape[1] + index.second.shape[1]
    entries, queries = (x.where(F.size("vector") == length) for x in (entries, queries))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1))
            cells = [_nearest(points[:, :half], index.first), _nearest(points[:, half:], index.second)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x.astype(np.int32)) for x in cells)], names=["id", "vector", "row", "cell"]
            )

    placed = entries.mapInArrow(place, "id bigint, vector array<double>, row int, cell int")
    counts = np.zeros((CENTROIDS, CENTROIDS), np.int64)
    for row, cell, n in placed.groupBy("row", "cell").count().collect():
        counts[row, cell] = n
    # A row of cells is cut into parts of bounded size, and so are the queries.
    parts = np.maximum(-(-counts.sum(axis=1) // _ENTRIES), 1)
    lots = max(1, -(-queries.count() // _QUERIES))
    enough = max(index.share * counts.sum(), 50 * neighbours)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1))
            found = []
            for k, (a, b) in enumerate(zip(points[:, :half] @ index.first.T, points[:, half:] @ index.second.T, strict=True)):
                masks, visited = [0] * CENTROIDS, 0
                for row, cell in cells_in_order(a, b):
                    masks[row] |= 1 << cell
                    visited += counts[row, cell]
                    if visited >= enough:
                        break
                found += [(k, row, part, mask) for row, mask in enumerate(masks) if mask for part in range(parts[row])]
            at, rows, part, masks = (np.array(x) for x in zip(*found, strict=True))
            columns = [x.take(pa.array(at)) for x in batch.columns] + [pa.array(x.astype(np.int32)) for x in (rows, part, masks)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "row", "part", "mask"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, own = left["id"].to_numpy(), right["id"].to_numpy()
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ids) and len(own):
            points, wanted = _matrix(left["vector"]), _matrix(right["vector"])
            cells, masks = left["cell"].to_numpy(), right["mask"].to_numpy()
            pieces = [out]
            for low in range(0, len(own), 512):
                some = slice(low, low + 512)
                scores = wanted[some] @ points.T
                scores[((masks[some, None] >> cells) & 1 == 0) | (own[some, None] == ids)] = -np.inf
                least = np.partition(scores, -min(neighbours, len(ids)), axis=1)[:, -min(neighbours, len(ids))]
                # Matrix products round differently by place, so near ties are settled by one plain sum each.
                query, entry = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & (scores > -np.inf))
                exact = np.einsum("ij,ij->i", wanted[some][query], points[entry])
                order = np.lexsort((ids[entry], -exact, query))
                query, entry, exact = query[order], entry[order], exact[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                kept = rank < neighbours
                pieces.append([own[some][query[kept]], ids[entry[kept]], exact[kept]])
            out = [np.concatenate(x) for x in zip(*pieces, strict=True)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, out), strict=True)))

    part_of = F.pmod(F.xxhash64("id"), F.get(F.array(*map(F.lit, parts.tolist())), F.col("row"))).cast("int")
    lot = F.pmod(F.xxhash64("id"), F.lit(lots)).cast("int")
    entries = placed.withColumn("part", part_of).withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    asked = queries.mapInArrow(route, "id bigint, vector array<double>, row int, part int, mask int").withColumn("lot", lot)
    keys = ["row", "part", "lot"]
    found = entries.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return found.select("query_id", "rank", "vec_id", "score")
