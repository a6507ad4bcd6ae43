"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf, the SHA-256 of its columns. The leaves of a tree (here one for
each language) are ordered by their key, and every ``FAN_OUT`` consecutive nodes
become the SHA-256 of their digests, until one is left. The trees' digests, in turn,
are hashed to the root.

A parent retains a copy of its hash state from before each child. To check a changed
row, the state before its place is resumed with the new digest and the siblings to
its right only; nothing to its left is hashed again.

Trees are built in blocks of ``FAN_OUT ** LEVELS`` consecutive nodes, each a group of
bounded size, however many rows a language has. The blocks' digests are the nodes of
the next turn, so every turn leaves 512 times fewer. On the way back, each block gets
the path from its own digest to the root. Hash states can't leave their process, so
a path names the siblings and a task makes the states above a block once from them.

Rows without a key come first, and rows with equal keys are ordered by their
digests; repeated rows are leaves of their own. Empty tables give empty results.
Columns that no leaf uses are ignored.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import ascii_lower, cut, read

FAN_OUT = 8
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPER_EVERY = 3


def leaf(values: list[Column]) -> Column:
    """SHA-256 of some values, each with its number of bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def resumed(state: Any, digest: str, right: bytes) -> str:
    """Finish a copy of a hash state with a child's digest and those to its right."""
    state = state.copy()
    state.update(digest.encode())
    state.update(right)
    return state.hexdigest()


class Parent:
    """A node with the hash states from before each of its children."""

    def __init__(self, children: list[str]):
        self.children = children
        state, self.states = sha256(), []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """The digest with another child in ``slot``."""
        return resumed(self.states[slot], replacement, "".join(self.children[slot + 1 :]).encode())

    def siblings(self, slot: int) -> bytes:
        return "".join(self.children[:slot] + self.children[slot + 1 :]).encode()


def grow(digests: list[str], whole: bool) -> list[list[Parent]]:
    """The levels of parents above some consecutive nodes.

    A ``whole`` tree ends with its last node; a part of one always has ``LEVELS`` levels.
    """
    levels: list[list[Parent]] = []
    while len(digests) > 1 if whole else len(levels) < LEVELS:
        levels.append([Parent(digests[at : at + FAN_OUT]) for at in range(0, len(digests), FAN_OUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 in the given order, as ``place``, and count them as ``total``.

    Rows are sorted by range; only the ranges' row counts are summed up in order.
    """
    nodes = cut(nodes)
    # Rows that are equal in all columns are told apart by their stored position.
    keys = ["tree", *order, "stored"]
    ranges = nodes.withColumn("stored", F.monotonically_increasing_id()).repartitionByRange(*keys)
    rows = cut(
        ranges.sortWithinPartitions(*keys)
        .drop("stored")
        .withColumn("range", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
    )
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        F.col("tree").alias("of"),
        F.col("range").alias("within"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("rows").over(in_tree).alias("total"),
    )
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("within"))
    return rows.join(cut(offsets), same).withColumn("place", F.col("row") + F.col("offset")).drop(
        "of", "within", "offset", "range", "row"
    )


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def block_digests(nodes: DataFrame) -> DataFrame:
    """One node ``tree, place, total, digest`` for each block of nodes."""

    def run(table: pa.Table) -> pa.Table:
        digests = table.sort_by("place").column("digest").to_pylist()
        total = table.column("total")[0].as_py()
        levels = grow(digests, total <= BLOCK)
        return pa.table(
            {
                "tree": table.column("tree")[:1],
                "place": table.column("block")[:1],
                "total": pa.array([-(-total // BLOCK)], pa.int64()),
                "digest": pa.array([levels[-1][0].digest if levels else digests[0]]),
            }
        )

    rows = in_blocks(nodes).select("tree", "block", "place", "total", "digest")
    return rows.groupBy("tree", "block").applyInArrow(run, "tree string, place long, total long, digest string")


def path_ends(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Give each node its path to the root, from the paths ``tree, place`` of the blocks.

    A path holds the joined digests of the siblings left and right of it, level by
    level, and the digests of its tree and of the root.
    """

    def run(table: pa.Table, above: pa.Table) -> pa.Table:
        table, end = table.sort_by("place"), above.to_pylist()[0]
        levels = grow(table.column("digest").to_pylist(), table.column("total")[0].as_py() <= BLOCK)
        rows = []
        for slot, place in enumerate(table.column("place").to_pylist()):
            left, right = [], []
            for parents in levels:
                slot, at = divmod(slot, FAN_OUT)
                left.append("".join(parents[slot].children[:at]))
                right.append("".join(parents[slot].children[at + 1 :]))
            rows.append(end | {"place": place, "left": left + end["left"], "right": right + end["right"]})
        return pa.Table.from_pylist(rows, above.schema)

    rows = in_blocks(nodes).select("tree", "block", "place", "total", "digest")
    paths = paths.toDF(*paths.columns)  # they may stem from the same rows
    return rows.groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(run, paths.schema)


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every turn, from the given ones to a single one for each tree."""
    turns = [nodes]
    while not turns[-1].where("total > 1").isEmpty():
        turns.append(cut(block_digests(turns[-1])))
    return turns


def block_paths(leaves: list[DataFrame]) -> DataFrame:
    """The path of each block of leaves, from the turns of all trees."""
    tops = leaves[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    roots = climb(placed(tops, ["name"]))
    none = F.array().cast("array<string>")
    top = [F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), none.alias("left"), none.alias("right")]
    paths = roots[-1].select("tree", "place", *top)
    for turn in reversed(roots):
        paths = cut(path_ends(turn, paths))
    named = roots[0].select("place", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    paths = named.join(paths.drop("tree", "subroot"), "place").select(
        "tree", F.lit(0).cast("long").alias("place"), "subroot", "root", "left", "right"
    )
    for turn in reversed(leaves[1:]):
        paths = cut(path_ends(turn, paths))
    return paths


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of rows ``tree, key, digest`` and fold their ``replacement`` digests into it.

    Adds ``subroot``, ``root``, ``proof``, which is the SHA-256 of all siblings on the
    way to the root, and ``folded``: the root as it would be with the replacement.
    """
    turns = climb(placed(leaves, ["key", "digest"]))

    def run(table: pa.Table, above: pa.Table) -> pa.Table:
        table, end = table.sort_by("place"), above.to_pylist()[0]
        levels = grow(table.column("digest").to_pylist(), table.column("total")[0].as_py() <= BLOCK)
        beyond = [(sha256(left.encode()), right.encode()) for left, right in zip(end["left"], end["right"])]
        siblings = "".join(chain.from_iterable(zip(end["left"], end["right"])))
        proofs, folded = [], []
        for slot, digest in enumerate(table.column("replacement").to_pylist()):
            proof = sha256()
            for parents in levels:
                slot, at = divmod(slot, FAN_OUT)
                proof.update(parents[slot].siblings(at))
                digest = parents[slot].fold(at, digest)
            proof.update(siblings.encode())
            for before, right in beyond:
                digest = resumed(before, digest, right)
            proofs.append(proof.hexdigest())
            folded.append(digest)
        same = {name: pa.array([end[name]] * table.num_rows, pa.string()) for name in ("subroot", "root")}
        table = table.select(["tree", "key", "digest", "replacement"])
        for name, values in (same | {"proof": pa.array(proofs), "folded": pa.array(folded)}).items():
            table = table.append_column(name, values)
        return table

    key, paths = leaves.schema["key"].dataType.simpleString(), block_paths(turns)
    return (
        in_blocks(turns[0])
        .groupBy("tree", "block")
        .cogroup(paths.toDF(*paths.columns).groupBy("tree", "place"))
        .applyInArrow(
            run,
            f"tree string, key {key}, digest string, replacement string, "
            "subroot string, root string, proof string, folded string",
        )
    )


def document_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that some of them were lower-cased."""
    docs = read(spark, folder, "documents")
    values = [F.col(name) for name in COLUMNS]
    tampered = F.when(F.col("text").isNotNull(), ascii_lower(F.col("text")))
    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % TAMPER_EVERY == 0
    leaves = docs.select(
        F.col("lang").cast("string").alias("tree"),
        F.col("doc_id").alias("key"),
        leaf(values).alias("digest"),
        leaf([*values[:-1], F.when(chosen, tampered).otherwise(F.col("text"))]).alias("replacement"),
    )
    return prove(leaves).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
