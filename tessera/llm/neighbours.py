"""Approximate nearest neighbours by inner product with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.embedding_dedup import by_length, usable
from tessera.llm.groups import stored

BRANCHES = 8
ROUNDS = 10
# The tree is fitted, and its recall calibrated, on at most this many vectors; all are indexed.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 400
# Vectors and queries that meet in one task, and queries scored at a time.
CELL_ROWS = 20_000
CELL_QUERIES = 5_000
QUERIES_AT_ONCE = 128


@dataclass
class Tree:
    """Nodes of a k-means tree: a centre each, their children, and a leaf number for those without.

    ``held`` counts the indexed rows of each leaf.
    """

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray
    visits: int = 1
    held: np.ndarray | None = None

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root, always the child with the nearest centre."""
        found = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            if not self.children[node] or not len(members):
                found[members] = self.leaf[node]
                continue
            nearest = _nearest(rows[members], self.centres[self.children[node]])
            waiting += [(child, members[nearest == k]) for k, child in enumerate(self.children[node])]
        return found

    def best_leaves(self, queries: np.ndarray, visits: int | None = None, least_rows: int = 0) -> list[list[int]]:
        """The leaves that each query visits, best bin first: ``visits``, or more until they hold ``least_rows``.

        A priority queue holds the open nodes by the inner product of their
        centre with the query; the best one is opened or, if a leaf, visited.
        """
        visits = visits or self.visits
        found = []
        for scores in (queries @ self.centres.T).tolist():
            queue, leaves, rows = [(0.0, 0)], [], 0
            while queue and (len(leaves) < visits or rows < least_rows):
                node = heapq.heappop(queue)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (-scores[child], child))
                else:
                    leaves.append(int(self.leaf[node]))
                    rows += 0 if self.held is None else int(self.held[leaves[-1]])
            found.append(leaves)
        return found


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int = 1) -> Tree:
    """Split a sample by k-means into ``BRANCHES`` groups, and each again until it has ``leaf_rows`` or fewer."""
    random = np.random.default_rng(seed)
    centres, children, waiting = [sample.mean(0)], [[]], [(0, sample)]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        means = rows[random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(ROUNDS):
            nearest = _nearest(rows, means)
            used = np.unique(nearest)
            means = np.stack([rows[nearest == k].mean(0) for k in used])
        nearest = _nearest(rows, means)
        if len(used := np.unique(nearest)) < 2:  # equal vectors can't be split
            continue
        for k in used:
            children[node].append(len(centres))
            waiting.append((len(centres), rows[nearest == k]))
            centres.append(means[k])
            children.append([])
    leaf = np.cumsum([not c for c in children]) - 1
    return Tree(np.stack(centres), children, leaf)


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = CALIBRATION_QUERIES) -> int:
    """Widen the visit to more leaves until the sample's own neighbours are found with the wanted recall."""
    asked = np.linspace(0, len(sample) - 1, min(queries, len(sample)), dtype=int)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-scores, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    leaves, n_leaves = tree.leaves_of(sample), int(tree.leaf.max()) + 1
    turn = np.zeros((len(asked), n_leaves))
    for row, order in enumerate(tree.best_leaves(sample[asked], n_leaves)):
        turn[row, order] = np.arange(n_leaves)
    needed = np.take_along_axis(turn, leaves[true], 1)
    visits = 1
    while visits < n_leaves and (needed < visits).mean() < recall:
        visits += max(1, visits // 8)
    return min(visits, n_leaves)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = 0.97, leaves: int = 16) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner
    product in double precision; ties go to the smaller id, and fewer rows than
    ``k`` give all of them. ``recall`` is the share of true neighbours that the
    number of visited leaves is calibrated to; a query visits more where those
    hold too few rows. Vectors are compared with those of
    the same length, in a tree for each length. Null, zero and non-finite vectors
    and rows without an id take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("embedding")))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    trees = {}
    for same in by_length(sample.map(len).to_numpy()):
        some = _matrix(sample.iloc[same])
        tree = trees[some.shape[1]] = grow_tree(some, max(BRANCHES, len(some) // leaves))
        tree.visits = calibrate(tree, some, k, recall)
    shared = spark.sparkContext.broadcast(trees)

    def in_trees(shared: Broadcast, vectors: pd.Series, find: Callable[[Tree, np.ndarray], Sequence]) -> pd.Series:
        """What ``find`` gives for the vectors of each length; a length outside the sample is a single leaf."""
        found = np.empty(len(vectors), object)
        for same in by_length(vectors.map(len).to_numpy()):
            matrix = _matrix(vectors.iloc[same])
            tree = shared.value.get(matrix.shape[1]) or Tree(np.zeros((1, matrix.shape[1])), [[]], np.zeros(1, int))
            for place, value in zip(same, find(tree, matrix)):
                found[place] = value
        return pd.Series(found)

    @F.pandas_udf("int")
    def leaf_of(vector: pd.Series) -> pd.Series:
        return in_trees(shared, vector, Tree.leaves_of).astype("int32")

    def numbered(leaf: Column) -> Column:
        """A leaf's number among those of all lengths."""
        return F.shiftleft(F.size("embedding").cast("long"), 32) + leaf

    # Only the k + 1 smallest ids of equal vectors can be among anyone's k nearest.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))
    distinct = rows.withColumn("_n", first).where(F.col("_n") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    indexed = stored(distinct.withColumn("leaf", numbered(leaf_of("embedding"))))
    for tree in trees.values():
        tree.held = np.zeros(int(tree.leaf.max()) + 1, np.int64)
    for leaf, held in indexed.groupBy("leaf").agg(F.sum(F.size("ids"))).collect():
        if leaf >> 32 in trees:
            trees[leaf >> 32].held[leaf & 0xFFFFFFFF] = held
    counted = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("array<int>")
    def leaves_for(vector: pd.Series) -> pd.Series:
        return in_trees(counted, vector, lambda tree, queries: tree.best_leaves(queries, least_rows=k + 1))

    asked = stored(rows.where("asks").select(F.col("id").alias("query_id"), "embedding", F.explode(
        leaves_for("embedding")).alias("leaf")).withColumn("leaf", numbered(F.col("leaf"))))

    def parts(df: DataFrame, limit: int) -> Column:
        """How many parts of at most about ``limit`` rows each leaf has."""
        large = df.groupBy("leaf").count().where(F.col("count") > limit).collect()
        counts = F.create_map(*[F.lit(x) for r in large for x in (r[0], -(-r[1] // limit))]) if large else None
        return F.lit(1) if counts is None else F.coalesce(counts[F.col("leaf")], F.lit(1))

    sizes, crowds = parts(indexed, CELL_ROWS), parts(asked, CELL_QUERIES)

    def dealt(df: DataFrame, key: str, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        """Deal a leaf's rows to its parts, and repeat them for every part of the other side."""
        return df.withColumn(names[0], F.pmod(F.xxhash64(key), own).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), other - 1)))

    def score(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if found.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "ids": np.array([], object), "score": []})
        found = found.assign(least=found["ids"].str[0]).sort_values("least")  # ties in order of id
        matrix, ids, best = _matrix(found["embedding"]).T, found["ids"].to_numpy(), []
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries.iloc[at: at + QUERIES_AT_ONCE]
            scores = _matrix(some["embedding"]) @ matrix
            top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            best.append(pd.DataFrame({
                "query_id": np.repeat(some["query_id"].to_numpy(), top.shape[1]), "ids": ids[top.ravel()],
                "score": np.take_along_axis(scores, top, 1).ravel()}))
        return pd.concat(best)

    cell = ["leaf", "rows_part", "queries_part"]
    candidates = (
        dealt(indexed, "embedding", sizes, crowds, ("rows_part", "queries_part")).groupBy(*cell)
        .cogroup(dealt(asked, "query_id", crowds, sizes, ("queries_part", "rows_part")).groupBy(*cell))
        .applyInPandas(score, "query_id long, ids array<long>, score double")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        candidates.select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
