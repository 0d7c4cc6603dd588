"""Exact nearest neighbours by inner product with paged metric trees.

Vectors become points of a metric space in which a smaller distance means a
larger inner product: one more component fills each vector up to the length
of its tree's longest.  A tree has routers, pages below them, and points in
pages; pages keep their covering radius and their distance to the router,
points their distance to the page's centre.  A query visits pages from the
most to the least promising, twice as many each time, and stops when no page
can hold a better score.  Queries that want a page at the same time visit it
together.  Stored distances rule out pages and points before anything is
computed.

Vectors are dealt to trees of bounded size at random, so equal or clustered
vectors load no tree more than others, and queries come in blocks of bounded
size; every block meets every tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.llm.storage import written
from tickwise.sources.tables import read_table

TREE_SIZE, BLOCK_SIZE, PAGE_SIZE = 4096, 1024, 64
_SLACK = 1e-6  # rounding in distances


class MetricTree:
    """Routers, pages and points over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        square = np.einsum("ij,ij->i", vectors, vectors)
        self.top = float(square.max())
        points = np.column_stack([vectors, np.sqrt(self.top - square)])
        order, starts = self._paged(points, np.argsort(ids, kind="stable"))
        self.vectors, self.ids, points = vectors[order], ids[order], points[order]
        self.bounds = np.append(starts, len(order))
        self.centres = np.stack([points[a:b].mean(axis=0) for a, b in zip(self.bounds, self.bounds[1:])])
        page = np.repeat(np.arange(len(starts)), np.diff(self.bounds))
        self.to_centre = np.linalg.norm(points - self.centres[page], axis=1)
        self.radius = np.maximum.reduceat(self.to_centre, starts)
        self.routers = self.centres[:: max(1, int(len(starts) ** 0.5))]
        apart = np.linalg.norm(self.centres[:, None] - self.routers, axis=2)
        self.parent = apart.argmin(axis=1)
        self.to_parent = apart.min(axis=1)

    @staticmethod
    def _paged(points: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Halve by distance to two far points until pages are small; ties are halved by position."""
        todo, done = [order], []
        while todo:
            part = todo.pop()
            if len(part) <= PAGE_SIZE:
                done.append(part)
                continue
            own = points[part]
            a = own[np.linalg.norm(own - own[0], axis=1).argmax()]
            away = np.linalg.norm(own - a, axis=1)
            nearer = np.argsort(away - np.linalg.norm(own - own[away.argmax()], axis=1), kind="stable")
            todo += [part[nearer[len(part) // 2 :]], part[nearer[: len(part) // 2]]]
        return np.concatenate(done), np.cumsum([0, *map(len, done[:-1])])

    def _most(self, query_square, distance):
        """The largest inner product of a point at this distance or farther."""
        return (query_square + self.top - np.maximum(distance, 0.0) ** 2) / 2 + _SLACK * (1 + query_square + self.top)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each query's best ``k`` points, -inf where there are fewer."""
        n, pages = len(queries), len(self.radius)
        square = np.einsum("ij,ij->i", queries, queries)
        lifted = np.column_stack([queries, np.zeros(n)])
        score, found = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
        to_router = np.linalg.norm(lifted[:, None] - self.routers, axis=2)[:, self.parent]
        bound = self._most(square[:, None], np.abs(to_router - self.to_parent) - self.radius)
        exact = np.zeros((n, pages), dtype=bool)  # whether the bound uses the page's own centre
        live, width = np.arange(n), 1
        while len(live):
            ranked = np.argsort(-bound[live], axis=1)
            wanted, other = ranked[:, :width], np.full(n, -np.inf)
            if width < pages:
                other[live] = bound[live, ranked[:, width]]  # the best bound among pages not wanted yet
            for p in np.unique(wanted):
                mine = live[(wanted == p).any(axis=1)]
                mine = mine[(bound[mine, p] >= score[mine, -1]) & np.isfinite(bound[mine, p])]
                distance = np.linalg.norm(lifted[mine] - self.centres[p], axis=1)
                fresh = ~exact[mine, p]
                exact[mine, p] = True
                bound[mine, p] = np.minimum(bound[mine, p], self._most(square[mine], distance - self.radius[p]))
                visit = ~fresh | (bound[mine, p] >= other[mine])
                mine, distance = mine[visit], distance[visit]
                if len(mine):
                    self._visit(p, mine, distance, square, queries, query_ids, score, found)
                    bound[mine, p] = -np.inf
            left = bound[live].max(axis=1)
            live, width = live[np.isfinite(left) & (left >= score[live, -1])], min(2 * width, pages)
        return score, found

    def _visit(self, p, mine, distance, square, queries, query_ids, score, found):
        k = score.shape[1]
        rows = slice(self.bounds[p], self.bounds[p + 1])
        may = self._most(square[mine, None], np.abs(distance[:, None] - self.to_centre[rows])) >= score[mine, -1:]
        some = np.flatnonzero(may.any(axis=0))
        new = queries[mine] @ self.vectors[rows][some].T
        ids = self.ids[rows][some]
        new[ids == query_ids[mine, None]] = -np.inf
        better = (new > score[mine, -1:]) | (new == score[mine, -1:]) & (ids < found[mine, -1:])
        changed = np.flatnonzero(better.any(axis=1))
        mine, new, better = mine[changed], new[changed], better[changed]
        # The better points are sorted among those each query had, and the first k stay.
        row, point = np.nonzero(better)
        owner = np.concatenate([np.repeat(np.arange(len(mine)), k), row])
        all_scores = np.concatenate([score[mine].ravel(), new[better]])
        all_ids = np.concatenate([found[mine].ravel(), ids[point]])
        order = np.lexsort((all_ids, -all_scores, owner))
        best = order[np.searchsorted(owner[order], np.arange(len(mine)))[:, None] + np.arange(k)]
        score[mine], found[mine] = all_scores[best], all_ids[best]


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * x) per component; rows with a null or non-finite part are left out."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & fine & (F.size(x) > 0)).select(
        F.col("vec_id").cast("bigint"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("v"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` rows with the largest inner product per query.

    Both tables have vec_id and v, an array of whole numbers; only vectors of
    the query's length are compared, and not the query's own row.  Ties go to
    the smaller vec_id.  Repeated ids are searched and found as often as they
    occur in ``vectors``; a query id counts once.
    """
    vectors, queries = written(vectors, "vectors"), written(queries.dropDuplicates(["vec_id"]), "queries")
    trees = max(1, -(-vectors.count() // TREE_SIZE))
    blocks = max(1, -(-queries.count() // BLOCK_SIZE))
    # One number for tree and block deals the pairs evenly.
    pairs = lambda own, others, count: F.explode(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda o: own(o)))
    tree, block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (trees, blocks))
    points = vectors.select(pairs(lambda b: tree * blocks + b, "block", blocks).alias("pair"), F.size("v").alias("d"), "vec_id", "v")
    asked = queries.select(pairs(lambda t: t * blocks + block, "tree", trees).alias("pair"), F.size("v").alias("d"), "vec_id", "v")

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = MetricTree(np.stack(points["v"]), points["vec_id"].to_numpy())
        ids = asked["vec_id"].to_numpy()
        score, found = tree.search(np.stack(asked["v"]), ids, k)
        held = np.isfinite(score)
        return pd.DataFrame({"query_id": np.repeat(ids, held.sum(axis=1)), "vec_id": found[held],
                             "score": score[held].astype("int64")})

    near = (points.groupBy("pair", "d").cogroup(asked.groupBy("pair", "d"))
            .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = quantized(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
