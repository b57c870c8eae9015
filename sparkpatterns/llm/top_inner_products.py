"""Exact search for the largest inner products with ball trees.

Candidates are split into shards, and every shard gets a ball tree. A query descends into a ball
only if the bound ``q . centre + |q| * radius`` can still reach its k-th best score. Each query is
first answered in one shard; that k-th score then prunes its search in all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpatterns.llm.scratch import written
from sparkpatterns.llm.vectors import matrix, usable
from sparkpatterns.sources.tables import read_table

#: Candidates in a shard, queries in a block, and points in a leaf.
SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF = 256


class BallTree:
    """Balls over the rows of ``points``; children split a ball along its widest direction."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.centre = points.mean(axis=0)
        away = points - self.centre
        distance = np.sqrt((away**2).sum(axis=1))
        self.radius = float(distance.max()) * (1 + 1e-9)
        self.children: list[BallTree] = []
        self.points, self.ids = points, ids
        if len(points) > LEAF:
            order = np.argsort(away @ away[distance.argmax()], kind="stable")
            half = len(order) // 2
            self.children = [BallTree(points[part], ids[part]) for part in (order[:half], order[half:])]


class TopScores:
    """The ``k`` best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int):
        self.queries, self.own, self.floor, self.k = queries, ids, floor, k
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def kth(self, of: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[of, -1], self.floor[of])

    def search(self, ball: BallTree, of: np.ndarray) -> None:
        """Visit ``ball`` for the queries ``of``, the more promising child first."""
        if not len(of):
            return
        if not ball.children:
            return self._scan(ball, of)
        bounds = [self.queries[of] @ c.centre + self.norms[of] * c.radius for c in ball.children]
        slack = 1e-6 * (1 + np.abs(bounds[0]))
        for left_first in (True, False):
            part = (bounds[0] >= bounds[1]) == left_first
            for k in (0, 1) if left_first else (1, 0):
                able = of[part][bounds[k][part] + slack[part] >= self.kth(of[part])]
                self.search(ball.children[k], able)

    def _scan(self, leaf: BallTree, of: np.ndarray) -> None:
        scores = self.queries[of] @ leaf.points.T
        scores[self.own[of][:, None] == leaf.ids[None, :]] = -np.inf
        hit = (scores >= self.kth(of)[:, None]).any(axis=1)
        of, scores = of[hit], scores[hit]
        all_scores = np.hstack([self.scores[of], scores])
        all_ids = np.hstack([self.ids[of], np.broadcast_to(leaf.ids, scores.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.k]
        self.scores[of] = np.take_along_axis(all_scores, best, axis=1)
        self.ids[of] = np.take_along_axis(all_ids, best, axis=1)


def _search_shard(k: int):
    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(points):
            tree = BallTree(matrix(points["v"]), points["vec_id"].to_numpy())
            floor = queries["floor"].to_numpy().astype(np.float64)
            top = TopScores(matrix(queries["q"]), queries["query_id"].to_numpy(), np.nan_to_num(floor, nan=-np.inf), k)
            top.search(tree, np.arange(len(queries)))
            row, column = np.nonzero(np.isfinite(top.scores))
            found = {"query_id": top.own[row], "vec_id": top.ids[row, column], "score": top.scores[row, column].astype(np.int64)}
        return pa.table({c: pa.array(x, pa.int64()) for c, x in found.items()})

    return search


def top_inner_products(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` points with the largest inner product per query.

    ``queries`` is (query_id, v) and ``points`` (vec_id, v), with v an array of whole numbers. A
    point with the query's id is left out, ties go to the smaller id, and a query gets fewer rows
    only if there are fewer points. Vectors are compared with those of the same length only.
    Repeated rows of a query are answered once.
    """
    queries = queries.dropDuplicates(["query_id"])
    shards = max(1, math.ceil(points.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    own_block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    home = F.pmod(F.xxhash64("query_id", F.lit("home")), F.lit(shards))
    queries = queries.select("query_id", F.col("v").alias("q"), F.size("v").alias("dims"), own_block.alias("block"), home.alias("home"))
    points = points.select(
        "vec_id",
        "v",
        F.size("v").alias("dims"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
    )
    keys = ["dims", "shard", "block"]

    def search(asked: DataFrame) -> DataFrame:
        pairs = asked.groupBy(*keys).cogroup(points.groupBy(*keys))
        return pairs.applyInArrow(_search_shard(k), "query_id long, vec_id long, score long")

    at_home = queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("double"))
    first = written(search(at_home.select(*keys, "query_id", "q", "floor")), "home-shards")
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    others = queries.join(floors, "query_id", "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))
    )
    rest = search(others.where("shard <> home").select(*keys, "query_id", "q", "floor"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_by_inner_product(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best partners, among all vectors, of each vector whose id is divisible by ``every``.
    Components are scaled by 256 and rounded down."""
    vectors = read_table(spark, data_dir, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = vectors.select("vec_id", scaled.alias("v"))
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries, vectors, k)
