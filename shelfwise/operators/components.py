"""Connected components of a large graph with DataFrame joins and aggregations.

Implements the alternating Large-Star / Small-Star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round
is two aggregations and two joins over the edge list; the number of rounds
grows with the logarithm of the component size, not with the length of the
longest chain. Edges are checkpointed every round into the cluster's
checkpoint folder, so lineage stays short and a lost executor costs one
round, not the whole job.

Node ids are 64-bit integers; each component is labelled with its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest node around ``u``."""
    both = _undirected(edges)
    # Read back from storage, it lets Spark split the join of a node with very many edges.
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    out = both.join(low, on="u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and each smaller neighbour of ``u`` to the smallest of them."""
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    members = oriented.join(low, on="u").select(F.col("v").alias("u"), "m")
    centre = low.select("u", "m")
    out = members.unionByName(centre)
    return out.select("u", F.col("m").alias("v"))


def _clean(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Number and combined hash of distinct edges: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a long column ``id``; ``edges`` has long columns ``u`` and
    ``v`` (any direction, repeats allowed). Returns ``(id, component)``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    current = _clean(edges).checkpoint()
    before, now = None, _digest(current)
    while now != before:
        current = _clean(_small_star(_clean(_large_star(current)))).checkpoint()
        before, now = now, _digest(current)
    roots = current.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("root"))
    return (
        nodes.select("id")
        .distinct()
        .join(roots, on="id", how="left")
        .select("id", F.coalesce(F.col("root"), F.col("id")).alias("component"))
    )
