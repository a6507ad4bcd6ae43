"""Packing documents into as few token sequences as possible.

Documents longer than a sequence are cut into pieces of its length; no other
document is cut. The pieces are dealt into blocks of bounded size, and each block
is packed by a grouping genetic algorithm, whose genes are whole sequences:

- a child takes over well-filled sequences from one parent, keeps those of the
  other that hold none of their pieces, swaps displaced pieces for others where that
  fills a sequence better, and puts the rest where it fits best;
- every block has several islands with a population each, which evolve in tasks
  of their own; after an epoch each island's best packing moves on to the next;
- a block is done when it needs no more sequences than its tokens fill;
- the emptiest sequences of all blocks are then packed again in the same way,
  until they come from a single block.

Every piece is placed exactly once. A null text counts as empty and is the end id
alone. Rows that repeat a ``doc_id`` are packed like any others.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import cut, read
from shelfwise.llm.words import partwise_encoder, tokenizer_path
from shelfwise.llm.worker import small_batches

CAPACITY = 4096
BLOCK_PIECES = 8192
ISLANDS = 2
EPOCHS = 3
POPULATION = 6
GENERATIONS = 30
# How many sequences get a chance to swap pieces in a generation, and from how many pieces of either side.
REFILLED = 32
SWAPPED = 6

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"

Sequences = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Rows ``doc_id, piece, start, length, ids_crc32`` for the token ids of every document."""
    import numpy as np

    end = np.uint32(end_id).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = partwise_encoder(tokenizer_file)
        for batch in small_batches(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)


class Block:
    """The packing of one block of pieces, given by their lengths."""

    def __init__(self, lengths: list[int], capacity: int, rng: random.Random):
        self.lengths, self.capacity, self.rng = lengths, capacity, rng
        self.least = -(-sum(lengths) // capacity)

    def room(self, sequence: list[int]) -> int:
        return self.capacity - sum(map(self.lengths.__getitem__, sequence))

    def fit(self, pieces: list[int], sequences: Sequences) -> Sequences:
        """Put pieces, in the order given, where the least room is left; opens new sequences if needed."""
        rooms = sorted((self.room(sequence), i) for i, sequence in enumerate(sequences))
        for piece in pieces:
            length = self.lengths[piece]
            at = bisect_left(rooms, (length, -1))
            if at < len(rooms):
                room, i = rooms.pop(at)
                sequences[i].append(piece)
            else:
                room, i = self.capacity, len(sequences)
                sequences.append([piece])
            insort(rooms, (room - length, i))
        return sequences

    def longest_first(self, pieces: list[int], noise: float = 0.0) -> list[int]:
        return sorted(pieces, key=lambda i: -self.lengths[i] * (1 + noise * self.rng.random()))

    def cost(self, sequences: Sequences) -> tuple[int, int]:
        """Fewer sequences first; then rather full and empty ones than half-full ones."""
        return len(sequences), -sum((self.capacity - self.room(s)) ** 2 for s in sequences)

    def cross(self, mother: Sequences, father: Sequences) -> Sequences:
        """Inject well-filled sequences of the father into the mother's packing."""
        fullest = sorted(father, key=self.room)[: max(1, len(father) // 2)]
        injected = [list(s) for s in self.rng.sample(fullest, max(1, len(fullest) // 2))]
        taken = {piece for sequence in injected for piece in sequence}
        kept, displaced = injected, []
        for sequence in mother:
            if taken.isdisjoint(sequence):
                kept.append(list(sequence))
            else:
                displaced += [piece for piece in sequence if piece not in taken]
        # The emptiest sequence gives up its pieces too, so that one may be saved.
        emptiest = max(range(len(kept)), key=lambda i: self.room(kept[i]))
        displaced += kept.pop(emptiest)
        # So do some others, or all packings would soon be alike.
        for _ in range(min(self.rng.randrange(4), len(kept) - 1)):
            displaced += kept.pop(self.rng.randrange(len(kept)))
        self.replace(kept, displaced)
        return self.fit(self.longest_first(displaced), kept)

    def replace(self, sequences: Sequences, loose: list[int]) -> None:
        """Swap up to three pieces of some sequences for one or two loose ones that fill them better.

        Loose pieces become smaller that way, and fit in more easily afterwards.
        """
        for sequence in self.rng.sample(sequences, min(len(sequences), REFILLED)):
            room = self.room(sequence)
            some = self.rng.sample(sequence, min(len(sequence), SWAPPED))
            outs = [out for size in (1, 2, 3) for out in combinations(some, size)]
            for out in outs if room else ():
                given = sum(map(self.lengths.__getitem__, out))
                offered = self.rng.sample(loose, min(len(loose), SWAPPED))
                ins = [i for size in (1, 2) for i in combinations(offered, size)]
                gains = [sum(map(self.lengths.__getitem__, i)) - given for i in ins]
                best = max((g, i) for g, i in zip([*gains, 0], [*ins, ()]) if g <= room)
                if best[0] > 0:
                    sequence[:] = [piece for piece in sequence if piece not in out] + list(best[1])
                    loose[:] = [piece for piece in loose if piece not in best[1]] + list(out)
                    break

    def evolve(self, elites: list[Sequences], generations: int) -> Sequences:
        """The best packing after some generations, starting with ``elites`` among the population."""
        everything = list(range(len(self.lengths)))
        people = [*elites] or [self.fit(self.longest_first(everything), [])]
        best = min(people, key=self.cost)
        if len(best) <= self.least:
            return best
        while len(people) < POPULATION:
            people.append(self.fit(self.longest_first(everything, noise=0.3), []))
        ranked = sorted(((self.cost(s), i, s) for i, s in enumerate(people)), key=lambda p: p[:2])
        for generation in range(generations):
            if ranked[0][0][0] <= self.least:
                break
            mother, father = self.rng.sample(ranked[: POPULATION // 2 + 1], 2)
            child = self.cross(mother[2], father[2])
            if any(self.cost(child) == cost for cost, _, _ in ranked):
                continue
            ranked[-1] = (self.cost(child), POPULATION + generation, child)
            ranked.sort(key=lambda p: p[:2])
        return ranked[0][2]


def to_sequences(numbers: list[int]) -> Sequences:
    sequences: Sequences = [[] for _ in range(max(numbers) + 1)]
    for piece, number in enumerate(numbers):
        sequences[number].append(piece)
    return sequences


STATE = "block long, island int, lengths array<long>, least int, used int, sequence array<int>, offset array<int>"


def evolve_islands(state: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Let every island evolve for an epoch; ``elites`` are the packings it starts from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                rng = random.Random(f"{row['block']}/{row['island']}/{epoch}")
                block = Block(row["lengths"], capacity, rng)
                found = block.evolve([to_sequences(e) for e in row["elites"]], GENERATIONS)
                sequence, offset = [0] * len(block.lengths), [0] * len(block.lengths)
                for number, pieces in enumerate(found):
                    at = 0
                    for piece in pieces:
                        sequence[piece], offset[piece] = number, at
                        at += block.lengths[piece]
                rows.append(
                    {key: row[key] for key in ("block", "island", "lengths")}
                    | {"least": block.least, "used": len(found), "sequence": sequence, "offset": offset}
                )
            schema = pa.schema(
                [("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int64()))]
                + [("least", pa.int32()), ("used", pa.int32())]
                + [("sequence", pa.list_(pa.int32())), ("offset", pa.list_(pa.int32()))]
            )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return state.repartition("block", "island").mapInArrow(run, STATE)


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``token_pieces``."""
    pieces = cut(pieces)
    blocks = -(-pieces.count() // block_pieces) or 1
    placed = pack_blocks(pieces, capacity, blocks, 0)
    return merge_emptiest(placed, capacity, max(block_pieces, 2 * capacity), blocks, blocks)


def merge_emptiest(placed: DataFrame, capacity: int, block_pieces: int, blocks: int, first: int) -> DataFrame:
    """Pack the emptiest sequence of each of the ``blocks`` again; new blocks are numbered from ``first``."""
    if blocks == 1:
        return placed
    placed = cut(placed)
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    emptiest = cut(
        filled.groupBy(F.shiftright("sequence_id", 32).alias("block"))
        .agg(F.min(F.struct("filled", "sequence_id")).alias("least"))
        .select("least.sequence_id")
    )
    loose = cut(placed.join(emptiest, "sequence_id", "left_semi").drop("sequence_id", "offset"))
    # With at least twice as many pieces as a sequence has tokens, a block fills
    # more than one, so every turn leaves fewer pieces.
    fewer = loose.count() // block_pieces or 1
    again = pack_blocks(loose, capacity, fewer, first)
    again = cut(merge_emptiest(again, capacity, block_pieces, fewer, first + fewer))
    if again.select("sequence_id").distinct().count() >= emptiest.count():
        return placed
    return placed.join(emptiest, "sequence_id", "left_anti").unionByName(again)


def pack_blocks(pieces: DataFrame, capacity: int, blocks: int, first: int) -> DataFrame:
    """Deal stored pieces into blocks, numbered from ``first``, and pack each by itself."""
    # Numbers of the stored rows spread repeated rows too, and stay the same when a task runs again.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)) + first
    row = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    # A block holds about block_pieces rows, however many rows there are.
    dealt = cut(pieces.withColumn("block", block).groupBy("block").agg(F.sort_array(F.collect_list(row)).alias("rows")))
    state = dealt.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("rows.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("elites"),
    )
    for epoch in range(EPOCHS):
        evolved = cut(evolve_islands(state, capacity, epoch))
        open_blocks = evolved.groupBy("block").agg(F.min(F.col("used") - F.col("least")).alias("excess"))
        if open_blocks.where("excess > 0").isEmpty():
            break
        migrants = evolved.select(
            "block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("sequence").alias("migrant")
        )
        state = evolved.join(migrants, ["block", "island"]).select(
            "block", "island", "lengths", F.array("sequence", "migrant").alias("elites")
        )
    best = evolved.groupBy("block").agg(
        F.min_by(F.struct("sequence", "offset"), F.struct("used", "island")).alias("best")
    )
    placed = F.explode(F.arrays_zip("rows", "best.sequence", "best.offset")).alias("placed")
    return dealt.join(best, "block").select("block", placed).select(
        "placed.rows.*",
        (F.shiftleft("block", 32) + F.col("placed.sequence")).alias("sequence_id"),
        F.col("placed.offset").cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    return pack(token_pieces(docs, tokenizer_file, end_id))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
