"""Nearest neighbours by collision-counting hashing.

Every block of vectors keeps one sorted array for each projection.  A query
opens a window around its own position in every array and widens all windows
together, which is what hashing again with a larger radius would do.  Vectors
found in enough windows are checked with their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors and queries that meet in one task at once.
BLOCK, QUERIES = 60_000, 512
#: Share of the windows that must hold a vector before it is checked.
COLLISIONS = 0.8
#: Windows widen by this factor until so large a share of the block was checked.
WIDEN, CHECKED = 1.1, 0.08
#: At least so many vectors of a block are checked.
LEAST = 1000


class CollisionIndex:
    """Sorted projections of one block of vectors.

    An extra coordinate brings all vectors to the length ``radius``, so that
    the largest inner product is the smallest distance.  Projections are the
    axes of a random rotation.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float, seed: int = 9):
        self.ids, self.vectors, self.radius = ids, vectors, radius
        extra = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))
        size = vectors.shape[1] + 1
        self.axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        places = (np.column_stack([vectors, extra]) @ self.axes).T
        order = np.argsort(places, axis=1)
        self.sorted = np.take_along_axis(places, order, axis=1)
        # Each vector's place in every sorted array: a window holds a range of places.
        self.places = np.empty(places.shape, np.uint16 if len(ids) <= 1 << 16 else np.int64)
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None, :], axis=1)
        self.step = 1.2 * radius / np.sqrt(size)

    def search(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors found, ties to the smaller id."""
        n, m = len(self.ids), len(self.sorted)
        # Only the direction of a query matters; at the vectors' own length it is nearest to the largest products.
        centre = np.append(query * (self.radius / np.sqrt((query**2).sum())), 0.0) @ self.axes
        width, enough = self.step, min(n, k + 1 + max(LEAST, int(CHECKED * n)))
        while (found := np.flatnonzero(self.collisions(centre, width) >= COLLISIONS * m)).size < enough:
            width *= WIDEN
        found = found[self.ids[found] != without]
        scores = self.vectors[found] @ query
        if len(found) > k:  # rounding depends on a row's place here, so near ties stay in until the exact scores
            last = np.partition(scores, len(scores) - k)[len(scores) - k]
            found = found[scores >= last - 1e-9 * max(1.0, abs(last))]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]

    def collisions(self, centre: np.ndarray, width: float) -> np.ndarray:
        """In how many windows around ``centre`` each vector is."""
        seen = np.zeros(len(self.ids), np.uint8 if len(self.places) < 256 else np.uint16)
        for ordered, places, c in zip(self.sorted, self.places, centre):
            first, end = np.searchsorted(ordered, (c - width, c + width))
            if end > first:
                inside = (places >= places.dtype.type(first)) & (places <= places.dtype.type(end - 1))
                seen += inside.view(np.uint8)
        return seen


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` tells which rows
    ask.  A row is no candidate for queries with its own id.  Null, zero and
    non-finite vectors take no part, nor do those of a length other than the
    commonest, nor null ids.  Vectors meet queries block by block, so no task
    grows with the table.
    """
    sizes = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("n")).count()
    commonest = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    size = commonest["n"] if commonest else 0
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding", size)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    n, n_asking, square = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(norm)).first()
    blocks, groups = -(-n // BLOCK) or 1, -(-n_asking // QUERIES) or 1
    radius = float(square or 0) ** 0.5

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    stored = rows.select("vec_id", "embedding", dealt("block", blocks), every("asking", groups))
    asked = rows.where("asks").select("vec_id", "embedding", dealt("asking", groups), every("block", blocks))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            index = CollisionIndex(block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy()), radius)
            for query_id, query in zip(asking["vec_id"], asking["embedding"]):
                ids, scores = index.search(query, k, query_id)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = vectors.schema["vec_id"].dataType.simpleString()
    near = (
        stored.groupBy("block", "asking")
        .cogroup(asked.groupBy("block", "asking"))
        .applyInPandas(search, f"query_id {key}, vec_id {key}, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
