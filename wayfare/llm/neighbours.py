"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut in two halves, and each half is assigned to its nearest
centroid, so few centroids make many cells.  A search walks through pairs of
centroids by growing summed distance and compares the vectors of the cells it
meets with the original query.  How much it has to visit depends on the data: a
fixed number of vectors is searched exactly through the whole table, which tells how many
vectors must be compared to find the wanted part of the true neighbours.  In a
larger table neighbours are nearer, so a search visits a smaller share of it.

Queries that lie close together are searched as one block, and a vector is sent only to
blocks that visit its cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.llm.tables import staged

SAMPLE = 20_000  # vectors that the centroids are fitted on
TRIED = 200  # vectors searched exactly to see how far a search must go
VECTORS_PER_CELL = 50
MOST_CENTROIDS = 1024  # per half
LEAST_VISITED = 2000  # vectors compared with each query, where there are so many
BLOCK = 4096  # vectors, and queries, that are compared in one group


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    if not points.shape[1]:  # the second half of a single number
        return points[:1]
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        n = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, column, k) for column in points.T], 1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, 1)


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances by inner products: quick, good enough to choose candidates."""
    return (queries**2).sum(1)[:, None] + (points**2).sum(1) - 2 * queries @ points.T


class MultiIndex:
    """Centroids of both halves, the number of vectors per cell and how many of them a search compares."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = max(1, sample.shape[1] // 2)
        parts = sample[:, : self.half], sample[:, self.half :]
        self.centres = [_centroids(p, min(centroids, len(sample))) for p in parts]
        self.sizes = np.zeros((len(self.centres[0]), len(self.centres[1])), np.int64)
        self.visited = 0

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _nearest(vectors[:, : self.half], self.centres[0]), _nearest(vectors[:, self.half :], self.centres[1])

    def _centre_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(queries[:, : self.half], self.centres[0]), _distances(queries[:, self.half :], self.centres[1])

    def covered(self, query: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each cell (i, j) how many vectors a search has met once it has visited that cell."""
        a, b = (d[0] for d in self._centre_distances(query[None]))
        ends = a[i] + b[j]
        filled = np.nonzero(self.sizes)
        reached = a[filled[0]] + b[filled[1]]
        order = np.argsort(reached)
        met = np.concatenate([[0], np.cumsum(self.sizes[filled][order])])
        return met[np.searchsorted(reached[order], ends, "right")]

    def visit(self, query: np.ndarray) -> dict[int, list[int]]:
        """Cells by growing summed distance until enough vectors are covered, as second halves by first half."""
        a, b = (d[0] for d in self._centre_distances(query[None]))
        i_order, j_order = np.argsort(a), np.argsort(b)
        heap, found, covered = [(a[i_order[0]] + b[j_order[0]], 0, 0)], {}, 0
        while heap and covered < self.visited:
            _, x, y = heapq.heappop(heap)
            i, j = int(i_order[x]), int(j_order[y])
            if n := self.sizes[i, j]:
                found.setdefault(i, []).append(j)
                covered += n
            if y + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j_order[y + 1]], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(heap, (a[i_order[x + 1]] + b[j], x + 1, 0))
        return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is complete, finite and not all zero."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select("vec_id", e.cast("array<double>").alias("embedding")).where(finite & F.exists(e, lambda x: x != 0))


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.96) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, itself left out.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; ``score`` is the Euclidean
    distance, ties go to the smaller vec_id.  Rows without a usable vector take no part; with fewer than
    ``k`` others, all are returned.  Only vectors of the same length have a distance, so each length has an index of its own.
    Equal vectors are indexed once, with the k+1 smallest ids, as no result can hold more of them.
    """
    usable, wanted = usable_vectors(vectors), usable_vectors(queries)
    length = F.size("embedding")
    lengths = sorted(r[0] for r in usable.select(length).distinct().collect())
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for n in lengths:
        found = found.unionByName(nearest_of_length(spark, usable.where(length == n), wanted.where(length == n), k, recall))
    return found


def query_blocks(centres: np.ndarray, queries: dict[int, int]) -> dict[int, range]:
    """Numbers of the blocks that hold the queries near each centroid, of which ``queries`` has the count.

    Centroids are taken in order along their longest axis, so a block of about ``BLOCK`` queries covers neighbours.
    """
    middle = centres - centres.mean(0)
    along = middle @ np.linalg.svd(middle, full_matrices=False)[2][0]
    blocks, before = {}, 0
    for i in sorted(queries, key=lambda i: (along[i], i)):
        blocks[i] = range(before // BLOCK, before // BLOCK + -(-queries[i] // BLOCK))
        before += queries[i]
    return blocks


def vectors_to_visit(index: MultiIndex, listed: DataFrame, tried: np.ndarray, k: int, recall: float) -> int:
    """How many vectors a search must compare to find the share ``recall`` of the true ``k`` nearest.

    The ``tried`` vectors are searched through all of ``listed`` (``embedding, i, j``); each task passes on its nearest few.
    """

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            if not len(batch):
                continue
            near = _distances(tried, np.stack(batch["embedding"]))
            picks = np.argpartition(near, min(k, len(batch) - 1), 1)[:, : k + 1]
            rows, columns = np.repeat(np.arange(len(tried)), picks.shape[1]), picks.ravel()
            found = pd.DataFrame({"tried": rows, "distance": near[rows, columns], "i": batch["i"].to_numpy()[columns], "j": batch["j"].to_numpy()[columns]})
            best = pd.concat([best, found]).sort_values("distance").groupby("tried").head(k + 1)
        if best is not None:
            yield best

    first = F.row_number().over(Window.partitionBy("tried").orderBy("distance"))
    found = listed.select("embedding", "i", "j").mapInPandas(closest, "tried int, distance double, i int, j int").withColumn("place", first)
    cells: dict[int, list[tuple[int, int]]] = {}
    for r in found.where((F.col("place") > 1) & (F.col("place") <= k + 1)).collect():  # the first is the vector itself
        cells.setdefault(r["tried"], []).append((r["i"], r["j"]))
    met = [index.covered(tried[t], *np.array(c).T) for t, c in cells.items()]
    return int(np.quantile(np.concatenate(met), recall, method="higher")) if met else 0


def nearest_of_length(spark: SparkSession, usable: DataFrame, wanted: DataFrame, k: int, recall: float) -> DataFrame:
    """The result of :func:`nearest` for usable vectors that all have the same length."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = staged(spark, (
        usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    ))
    total = distinct.count()
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").collect()])
    index = MultiIndex(sample, min(MOST_CENTROIDS, max(1, int((total / VECTORS_PER_CELL) ** 0.5))))

    @F.pandas_udf("i int, j int")
    def cell(embedding: pd.Series) -> pd.DataFrame:
        i, j = index.cells(np.stack(embedding))
        return pd.DataFrame({"i": i, "j": j})

    listed = staged(spark, distinct.withColumn("cell", cell("embedding")).select("ids", "embedding", "cell.*"))
    for row in listed.groupBy("i", "j").count().groupBy("i").agg(F.collect_list("j").alias("j"), F.collect_list("count").alias("n")).collect():
        index.sizes[row["i"], row["j"]] = row["n"]
    index.visited = max(LEAST_VISITED, k + 1)
    if total > index.visited:
        index.visited = max(index.visited, vectors_to_visit(index, listed, sample[:TRIED], k, recall))
    vector_blocks = [int(-(-n // BLOCK)) for n in index.sizes.sum(1)]

    placed = staged(spark, wanted.withColumn("region", cell("embedding")["i"]))
    blocks = query_blocks(index.centres[0], {r["region"]: r["count"] for r in placed.groupBy("region").count().collect()})

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (blocks[region][q % len(blocks[region])], i, block, q, v, js)
                for q, v, region in zip(batch["vec_id"], batch["embedding"], batch["region"], strict=True)
                for i, js in index.visit(v).items() for block in range(vector_blocks[i])
            ]
            yield pd.DataFrame(rows, columns=["query_block", "i", "block", "query_id", "query", "js"])

    def compare(query: pd.DataFrame, vector: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(query) and len(vector):
            points, j, ids = np.stack(vector["embedding"]), vector["j"].to_numpy(), vector["ids"].to_numpy()
            for at in range(0, len(query), 128):
                some = query.iloc[at : at + 128]
                of = np.stack(some["query"])
                near = _distances(of, points)
                for r, js in enumerate(some["js"]):
                    near[r, ~np.isin(j, js)] = np.inf
                best = min(k + 1, len(points))
                picks = np.argpartition(near, best - 1, 1)[:, :best]
                for r, q in enumerate(some["query_id"]):
                    edge = near[r, picks[r]].max()  # equal distances at the edge all count
                    close = np.flatnonzero(near[r] <= edge + 1e-9) if np.isfinite(edge) else picks[r][np.isfinite(near[r, picks[r]])]
                    scores = np.sqrt(((points[close] - of[r]) ** 2).sum(1))
                    found = sorted((s, x) for s, c in zip(scores, close, strict=True) for x in ids[c] if x != q)[:k]
                    parts += [(q, x, s) for s, x in found]
        return pd.DataFrame(parts, columns=["query_id", "vec_id", "score"])

    asked = staged(spark, placed.mapInPandas(visits, "query_block long, i int, block int, query_id long, query array<double>, js array<int>"))
    sizes = F.array(*[F.lit(n) for n in vector_blocks])
    blocked = listed.withColumn("block", F.pmod(F.xxhash64("embedding"), F.greatest(F.lit(1), F.get(sizes, F.col("i")))).cast("int"))
    cells = asked.select(F.col("query_block").alias("wanted_by"), "i", "block", F.explode("js").alias("j")).distinct()
    held = blocked.join(cells, ["i", "j", "block"]).groupBy("wanted_by", "i", "block")
    found = asked.groupBy("query_block", "i", "block").cogroup(held).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
