"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is grown on a bounded sample of the vectors; then every vector is put
into its leaf. A query walks the tree best-bin-first: a priority queue holds the
nodes met so far, the one with the nearest centre is opened next, and leaves are
visited in the order they come up. How many leaves a query visits is calibrated:
for a bounded set of queries the exact neighbours are found among all vectors,
and visits are widened until the wanted share of those neighbours is reached.

A leaf that still holds many vectors gets a subtree of its own, grown on an
executor from a sample of that leaf, and so on below. So leaves stay small and the
work per query stays the same however many vectors there are. At every level the
number of leaves to visit is calibrated with the same queries.

Only copies of one vector can't be told apart by a tree. Candidates of a leaf that
stays large are split into parts and its queries into blocks. Every part meets
every block in a task of their own, so no task grows with the leaf.

Distances are Euclidean, computed in double precision on the original vectors.
Vectors that are null or zero, hold null or non-finite components, or have
another length than most vectors take no part. With fewer candidates than asked
for, a query gets all of them. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import cut, read

SAMPLE_VECTORS = 20_000
LEAF_VECTORS = 100
BRANCHES = 8
CALIBRATION_QUERIES = 100
RECALL = 0.97
ROWS_PER_TASK = 100_000
QUERIES_PER_TASK = 20_000
LARGE_LEAF = 10_000
LEVELS_BELOW = 3
LEAVES_OF_TREE = 1 << 16
BROADCAST_ROWS = 500_000


@dataclass
class Tree:
    """Inner nodes hold the centres of their children; a child below 0 is leaf ``-1 - child``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)  # vectors of the sample in each leaf

    def grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        """Add a subtree over ``points`` and return its number."""
        centres = k_means(points, BRANCHES, rng) if len(points) > LEAF_VECTORS else points[:0]
        nearest = squared_distances(points, centres).argmin(axis=1) if len(centres) > 1 else None
        if nearest is None:
            self.sizes.append(len(points))
            return -len(self.sizes)
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self.grow(points[nearest == i], rng) for i in range(len(centres))]
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        leaf = np.zeros(len(points), np.int64)
        open_nodes = [(0, np.arange(len(points)))] if self.centres else []
        while open_nodes:
            node, rows = open_nodes.pop()
            nearest = squared_distances(points[rows], self.centres[node]).argmin(axis=1)
            for i, child in enumerate(self.children[node]):
                below = rows[nearest == i]
                if child < 0:
                    leaf[below] = -1 - child
                elif len(below):
                    open_nodes.append((child, below))
        return leaf

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        queue = [(0.0, 0 if self.centres else -1)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            near = squared_distances(query[None, :], self.centres[node])[0].tolist()
            for distance, child in zip(near, self.children[node]):
                heapq.heappush(queue, (distance, child))

    def first_bins(self, query: np.ndarray, visits: int, more_than: int, sizes: Callable[[int], int]) -> list[int]:
        """The first ``visits`` leaves, or more until they hold over ``more_than`` vectors."""
        leaves, seen = [], 0
        for leaf in self.best_bins(query):
            if len(leaves) >= visits and seen > more_than:
                break
            leaves.append(leaf)
            seen += sizes(leaf)
        return leaves


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` distinct centres; a single one if all points are equal."""
    centres = np.unique(points[rng.choice(len(points), min(k, len(points)), replace=False)], axis=0)
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.unique([points[nearest == i].mean(axis=0) for i in used], axis=0)
    return centres


def usable(vectors: DataFrame) -> DataFrame:
    """Rows ``vec_id, vector`` of the vectors that take part, as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common["length"] if common else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest_in(ids: np.ndarray, points: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` points nearest to a query, without its own row."""
    distance = np.sqrt(((points - query) ** 2).sum(axis=1))
    distance[ids == own] = np.inf
    if len(ids) > k:
        limit = np.partition(distance, k - 1)[k - 1]
        among = np.flatnonzero(distance <= limit)
    else:
        among = np.arange(len(ids))
    best = among[np.lexsort((ids[among], distance[among]))][:k]
    best = best[np.isfinite(distance[best])]
    return best, distance[best]


FOUND = "query_id long, vec_id long, score double, leaf long"


def _found(queries: list, ids: np.ndarray, points: np.ndarray, leaves: np.ndarray, k: int) -> pa.Table:
    columns: list[list] = [[], [], [], []]
    for own, query in queries:
        best, distance = nearest_in(ids, points, own, query, k)
        for column, values in zip(columns, ([own] * len(best), ids[best], distance, leaves[best])):
            column.extend(values)
    types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
    names = ["query_id", "vec_id", "score", "leaf"]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def best_ranks(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def widest(turns: list[int], recall: float) -> int:
    """How many leaves to visit so that ``recall`` of the neighbours, met at these turns from 0, is found."""
    return sorted(turns)[min(len(turns) - 1, int(np.ceil(recall * len(turns))))] + 1 if turns else 1


def calibrate(tree: Tree, placed: DataFrame, queries: DataFrame, k: int, recall: float) -> tuple[int, list[tuple[int, int]]]:
    """The number of leaves to visit so that ``recall`` of the true neighbours is found.

    Also returns the pairs of query and neighbour that this was measured with.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()
    asked = [(row["vec_id"], np.array(row["vector"])) for row in sample]

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = (batch.column(name).to_numpy() for name in ("vec_id", "leaf"))
            if len(ids):
                yield from _found(asked, ids, matrix(batch.column("vector")), leaves, k).to_batches()

    truth = best_ranks(placed.mapInArrow(exact, FOUND), k).select("query_id", "vec_id", "leaf").collect()
    turn = {own: {leaf: i for i, leaf in enumerate(tree.best_bins(query))} for own, query in asked}
    visits = widest([turn[row["query_id"]][row["leaf"]] for row in truth], recall)
    return visits, [(row["query_id"], row["vec_id"]) for row in truth]


def compact(rows: DataFrame) -> DataFrame:
    """Stored ``rows``, to be broadcast in joins if they are few."""
    rows = cut(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def subtrees(placed: DataFrame, first: int) -> DataFrame:
    """Rows ``leaf, tree`` for the large leaves numbered from ``first`` on whose vectors differ."""
    large = placed.where(F.col("leaf") >= first).groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"))
    drawn = F.pmod(F.xxhash64("vec_id", "leaf"), F.col("rows")) < SAMPLE_VECTORS
    sample = placed.join(compact(large.where(F.col("rows") > LARGE_LEAF)), "leaf").where(drawn)

    def grow(points: pa.Table) -> pa.Table:
        tree = Tree()
        tree.grow(matrix(points.column("vector")), np.random.default_rng(0))
        grown = [(points.column("leaf")[0].as_py(), pickle.dumps((tree.centres, tree.children, tree.sizes)))] if len(tree.sizes) > 1 else []
        types = {"leaf": pa.int64(), "tree": pa.binary()}
        return pa.table({name: pa.array([row[i] for row in grown], kind) for i, (name, kind) in enumerate(types.items())})

    return cut(sample.select("leaf", "vector").groupBy("leaf").applyInArrow(grow, "leaf long, tree binary"))


def leaves_below(rows: DataFrame, trees: DataFrame, choose: Callable[[Tree, np.ndarray], list]) -> DataFrame:
    """Rows ``vec_id, vector, leaves`` for the rows whose leaf has a tree: the leaves of it chosen for each vector.

    Rows of a leaf are spread over tasks of bounded size, each with a copy of the tree.
    """
    parts = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_TASK).cast("int").alias("parts"))
    parts = compact(parts.join(trees.select("leaf"), "leaf"))
    dealt = rows.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    copies = trees.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def run(points: pa.Table, copy: pa.Table) -> pa.Table:
        leaves: list = []
        if points.num_rows:
            tree = Tree(*pickle.loads(copy.column("tree")[0].as_py()))
            above = (points.column("leaf")[0].as_py() + 1) * LEAVES_OF_TREE
            leaves = [[above + int(leaf) for leaf in some] for some in choose(tree, matrix(points.column("vector")))]
        return points.select(["vec_id", "vector"]).append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    by = ("leaf", "part")
    sides = dealt.select("vec_id", "vector", *by).groupBy(*by), copies.select("tree", *by).groupBy(*by)
    return sides[0].cogroup(sides[1]).applyInArrow(run, "vec_id long, vector array<double>, leaves array<long>")


def split_large_leaves(
    placed: DataFrame, asked: DataFrame, truth: list[tuple[int, int]], k: int, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Candidates and queries, both ``vec_id, vector, leaf``, moved from large leaves into leaves of subtrees.

    ``truth`` has pairs of query and true neighbour, to calibrate the visits of each level.
    """
    columns = ("vec_id", "vector", F.explode("leaves").alias("leaf"))
    pairs = placed.sparkSession.createDataFrame(truth, "query_id long, near_id long")
    first = 0
    for _ in range(LEVELS_BELOW):
        trees = subtrees(placed, first)
        if trees.isEmpty():
            break
        first = (first + 1) * LEAVES_OF_TREE
        split = compact(trees.select("leaf"))
        moved = leaves_below(placed, trees, lambda tree, points: tree.leaf_of(points)[:, None])
        placed = cut(placed.join(split, "leaf", "left_anti").select("vec_id", "vector", "leaf").unionByName(moved.select(*columns)))

        measured = asked.join(F.broadcast(pairs.select(F.col("query_id").alias("vec_id")).distinct()), "vec_id")
        order = leaves_below(measured, trees, lambda tree, points: [list(tree.best_bins(point)) for point in points])
        order = order.select(F.col("vec_id").alias("query_id"), F.posexplode("leaves").alias("turn", "leaf"))
        homes = placed.join(F.broadcast(pairs), F.col("vec_id") == F.col("near_id")).select("query_id", "leaf")
        visits = widest([row["turn"] for row in order.join(homes, ["query_id", "leaf"]).select("turn").collect()], recall)

        def visit(tree: Tree, points: np.ndarray, visits: int = visits) -> list[list[int]]:
            return [tree.first_bins(point, visits, k, tree.sizes.__getitem__) for point in points]

        moved = leaves_below(asked, trees, visit).select(*columns)
        asked = cut(asked.join(split, "leaf", "left_anti").select("vec_id", "vector", "leaf").unionByName(moved))
    return placed, asked


def deal(placed: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates and queries with the ``leaf, part, block`` in which they meet.

    Both have rows ``vec_id, vector, leaf``. Each query meets every candidate of
    its leaf once.
    """
    parts = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).cast("int").alias("parts"))
    blocks = asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_TASK).cast("int").alias("blocks"))
    tasks = compact(parts.join(blocks, "leaf"))

    def one_of(number: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(number)).cast("int")

    def all_of(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    row = ("vec_id", "vector", "leaf")
    return (
        placed.join(tasks, "leaf").select(*row, one_of("parts").alias("part"), all_of("blocks").alias("block")),
        asked.join(tasks, "leaf").select(*row, all_of("parts").alias("part"), one_of("blocks").alias("block")),
    )


def search(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """Rows ``query_id, rank, vec_id, score``: up to ``k`` neighbours of each query row.

    Queries are the rows of ``vectors`` that fulfil ``is_query``; all other rows
    are candidates, and so are the other queries.
    """
    rows = usable(vectors)
    share = min(1.0, SAMPLE_VECTORS / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = rows.where(drawn).select("vector").limit(2 * SAMPLE_VECTORS).toArrow().column("vector")
    tree = Tree()
    if len(sample):
        tree.grow(matrix(sample), np.random.default_rng(0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(tree.leaf_of(matrix(batch.column("vector"))), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, leaf], ["vec_id", "vector", "leaf"])

    placed = cut(rows.mapInArrow(place, "vec_id long, vector array<double>, leaf long"))
    queries = placed.where(is_query).select("vec_id", "vector")
    visits, truth = calibrate(tree, placed, queries, k, recall)
    held = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaves that each query visits."""
        for batch in batches:
            points = matrix(batch.column("vector")) if batch.num_rows else []
            visited = [tree.first_bins(point, visits, k, lambda leaf: held.get(leaf, 0)) for point in points]
            leaves = pa.array(visited, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["vec_id", "vector", "leaves"])

    def compare(asked: pa.Table, points: pa.Table) -> pa.Table:
        if not asked.num_rows or not points.num_rows:
            return _found([], np.array([]), np.array([]), np.array([]), k)
        queries = list(zip(asked.column("vec_id").to_pylist(), matrix(asked.column("vector"))))
        ids, leaves = (points.column(name).to_numpy() for name in ("vec_id", "leaf"))
        return _found(queries, ids, matrix(points.column("vector")), leaves, k)

    visited = cut(queries.mapInArrow(visit, "vec_id long, vector array<double>, leaves array<long>"))
    asked = visited.select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    points, asked = deal(*split_large_leaves(placed, asked, truth, k, recall))
    by = ("leaf", "part", "block")
    found = asked.groupBy(*by).cogroup(points.groupBy(*by)).applyInArrow(compare, FOUND)
    return best_ranks(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return search(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
