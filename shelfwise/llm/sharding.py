"""Even sharding of documents by a consistent-hash ring with bounded loads.

The ring has ``2 ** RING_BITS`` arcs; a document belongs to the arc on which the
hash of its id falls, and an arc to the shard whose virtual node comes next,
clockwise. A shard takes no more rows than its capacity, and documents beyond it
continue clockwise to the next shard with room. The capacities add up to the
number of documents, so shard counts are at most one apart. Adding a shard moves
mostly the documents it takes over.

Only the number of documents on each arc comes to the driver, where the overflow
is settled. Documents are then numbered within their arc, and a join with the
settled ranges gives each its shard and a gapless slot there.

A null text has no bytes. Ids are expected to be unique; rows that repeat an id
fall on one arc and are numbered in it like any others. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import read

LEAST_RING_BITS = 14
VIRTUAL_NODES = 64
RANGES = "arc int, first long, last long, shard int, first_slot long"


def ring_hash(*key: Column) -> Column:
    return F.xxhash64(*key)


def arc_of(position: Column, ring_bits: int) -> Column:
    """The arc of a hash on a ring of ``2 ** ring_bits`` arcs."""
    return F.pmod(F.shiftright(position, 64 - ring_bits), F.lit(1 << ring_bits)).cast("int")


def owners_of_arcs(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each arc of the ring; every shard owns one at least.

    The virtual nodes of a shard depend on its number alone, so one more shard
    takes arcs from the others and changes no other arc. The ring is as fine as
    the number of shards needs.
    """
    nodes = spark.range(shards * virtual_nodes).select("id", ring_hash(F.lit("node"), F.col("id")))
    nodes = sorted((id_ // virtual_nodes, position) for id_, position in nodes.collect())
    bits = LEAST_RING_BITS
    while True:
        at = {(position >> (64 - bits)) % (1 << bits): shard for shard, position in nodes}
        if len(set(at.values())) == shards:
            break
        bits += 1
    owner = at[min(at)]
    owners = [0] * (1 << bits)
    for arc in reversed(range(len(owners))):
        owner = at.get(arc, owner)
        owners[arc] = owner
    return owners


def capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def settle(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple]:
    """Ranges ``(arc, first, last, shard, first_slot)`` of documents per arc.

    First every arc fills its own shard; what overflows continues clockwise.
    """
    ranges, filled, left = [], [0] * len(room), {}

    def take(arc: int, first: int, shard: int) -> int:
        rows = min(counts[arc] - first, room[shard] - filled[shard])
        if rows > 0:
            ranges.append((arc, first, first + rows - 1, shard, filled[shard]))
            filled[shard] += rows
        return first + max(0, rows)

    for arc in sorted(counts):
        taken = take(arc, 0, owners[arc])
        if taken < counts[arc]:
            left[arc] = taken
    # Arcs whose shards are full are passed only once.
    onward = [(arc + 1) % len(owners) for arc in range(len(owners))]
    for arc, taken in left.items():
        while taken < counts[arc]:
            step, passed = arc, []
            while filled[owners[step]] == room[owners[step]]:
                passed.append(step)
                step = onward[step]
            for full in passed:
                onward[full] = step
            taken = take(arc, taken, owners[step])
    return ranges


def assign_shards(docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Rows ``doc_id, size, text_crc32, shard, slot``; one per document."""
    spark = docs.sparkSession
    owners = owners_of_arcs(spark, shards, virtual_nodes)
    arc = arc_of(ring_hash(F.lit("key"), F.col("doc_id")), len(owners).bit_length() - 1)
    counts = {row[0]: row[1] for row in docs.groupBy(arc.alias("arc")).count().collect()}
    ranges = settle(counts, owners, capacities(sum(counts.values()), shards))
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        arc.alias("arc"),
    )
    order = Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", (F.row_number().over(order) - 1).cast("long"))
    settled = spark.createDataFrame(ranges, RANGES)
    return numbered.join(
        settled,
        (numbered["arc"] == settled["arc"]) & numbered["place"].between(settled["first"], settled["last"]),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("first_slot") + F.col("place") - F.col("first")).alias("slot"),
    )


def document_shards_job(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in shards whose row counts are at most one apart."""
    return assign_shards(read(spark, folder, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
