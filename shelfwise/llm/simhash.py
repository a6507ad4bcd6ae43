"""Near-duplicate documents by SimHash, compared on vertical bit planes.

A document's fingerprint has a bit for each of the 64 bits of a hash, set if
more than half of the document's shingles have it. Documents whose fingerprints
differ in at most ``radius`` bits are linked, and linked documents form a group.

Equal fingerprints are first collapsed to one row. Cut into ``radius + 3`` bands,
two fingerprints within the radius agree in at least three bands, so only rows
that share the values of some three bands meet. With a radius of 3 that is half
of all bits: a billion unrelated fingerprints have hardly any group of more than
a few rows. There each fingerprint is compared with 64 others at a time: the
fingerprints are stored as bit planes, differing bits are added to bitwise
carry-save counters, and a block is abandoned as soon as all of its 64 counters
exceed the radius. Of the pairs found, a task reports only enough links to
connect them (no more than it has rows).

Groups with very many fingerprints are split into parts, and every two parts meet
in a task of their own, so no task grows with the largest group and no pair is
left out.

Null and empty texts have fingerprint zero. Rows without ``doc_id`` get a
fingerprint, and the smallest id of their group if it has one. Of every group
one row is kept, also if ids repeat or are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import ROW, cut, keep_rows, numbered, read
from shelfwise.llm.worker import small_batches
from shelfwise.operators.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SHARED_BANDS = 3
HASH_SEED = 42
PART_ROWS = 1 << 15
WORDS_AT_ONCE = 1 << 16


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Big-endian XXH64 digests of the shingles, one row of 8 bytes each."""
    from xxhash import xxh64_digest

    if len(words) < length:
        shingles: Iterator[bytes] = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(length))))
    digests = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
    return np.frombuffer(digests, np.uint8).reshape(-1, 8)


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned integer."""
    words = (text or "").encode().lower().split()
    ones, total = np.zeros(64, np.int64), 0
    # Long texts are counted in runs of words that overlap by a shingle less one.
    for start in range(0, max(1, len(words) - length + 1), WORDS_AT_ONCE):
        digests = shingle_hashes(words[start : start + WORDS_AT_ONCE + length - 1], length)
        ones += np.unpackbits(digests, axis=1).sum(axis=0, dtype=np.int64)
        total += len(digests)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, length: int = SHINGLE_WORDS, row: str | None = None) -> DataFrame:
    """Rows ``doc_id, bits``: the fingerprint as a signed 64-bit integer.

    A column ``row`` that names the documents' rows is passed on as ``ROW``.
    """
    ids = {"doc_id": "long"} | ({ROW: "string"} if row else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            bits = [fingerprint(text.as_py(), length) for text in batch.column("text")]
            signed = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ids), signed], [*ids, "bits"])

    columns = [F.col("doc_id").cast("long"), *([F.col(row).alias(ROW)] if row else []), F.col("text").cast("string")]
    return docs.select(*columns).mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in (ids | {"bits": "long"}).items()))


def bit_planes(bits: np.ndarray) -> np.ndarray:
    """Plane ``b`` holds bit ``b`` of all fingerprints, 64 of them in a word."""
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint64)
    padded[: len(bits)] = bits
    columns = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(columns.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(
    bits: np.ndarray, planes: np.ndarray, row: np.ndarray, block: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare fingerprint ``row[i]`` with the 64 of ``block[i]``, for all i.

    Returns the rows and blocks that have a match, and a word with a bit for
    each fingerprint of the block within the radius.
    """
    counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(row), np.uint64)
    query = bits[row]
    for plane in range(64):
        mine = np.uint64(0) - ((query >> np.uint64(plane)) & np.uint64(1))
        carry = planes[plane][block] ^ mine
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if plane % 8 == 7:
            beyond = over | _greater(counters, radius)
            alive = beyond != np.uint64(0xFFFFFFFFFFFFFFFF)
            if not alive.all():
                row, block, query, over = row[alive], block[alive], query[alive], over[alive]
                counters = [counter[alive] for counter in counters]
            if not len(row):
                break
    return row, block, ~(over | _greater(counters, radius))


def _greater(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bit set where the number held by the counters exceeds ``radius``."""
    greater = np.zeros_like(counters[0])
    for i, counter in enumerate(counters):  # from the lowest bit up
        greater = (greater & counter) if radius >> i & 1 else (greater | counter)
    return greater


class Links:
    """Union-find over the rows of a task; keeps one link per joined row."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(shorter := self.root[self.root], self.root):
                self.root = shorter


def near_links(bits: np.ndarray, group_end: np.ndarray, radius: int, at_once: int = 1 << 20) -> np.ndarray:
    """For rows sorted by group, the first row that each is linked with.

    ``group_end[i]`` is where the group of row i ends; rows of one group are
    compared with each other.
    """
    planes, links = bit_planes(bits), Links(len(bits))
    rows = np.arange(len(bits))
    first, last = (rows + 1) // 64, (group_end - 1) // 64
    blocks = np.where(group_end > rows + 1, last - first + 1, 0)
    ends = np.cumsum(blocks)
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + at_once, "right")))
        row = np.repeat(rows[start:stop], blocks[start:stop])
        before = np.repeat(ends[start:stop] - blocks[start:stop], blocks[start:stop])
        block = first[row] + np.arange(done, done + len(row)) - before
        row, block, found = within_radius(bits, planes, row, block, radius)
        for bit in range(64):
            hit = (found >> np.uint64(bit) & np.uint64(1)).astype(bool)
            other = block[hit] * 64 + bit
            inside = other < len(bits)
            links.add(row[hit][inside], other[inside])
        start = stop
    return links.root


def meeting_keys(bits: str, radius: int = RADIUS) -> Column:
    """Keys of a fingerprint; two fingerprints within the radius have one in common.

    There is a key for every choice of ``SHARED_BANDS`` bands: a hash of the bits in them.
    """
    bands = radius + SHARED_BANDS
    edges = [64 * band // bands for band in range(bands + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    chosen = [sum(some) for some in combinations(masks, SHARED_BANDS)]
    signed = [mask - (mask >> 63 << 64) for mask in chosen]
    return F.array(*(F.xxhash64(F.lit(mask), F.col(bits).bitwiseAND(F.lit(mask))) for mask in signed))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``u, v`` that connect all fingerprints within the radius.

    ``prints`` has distinct ``bits`` and a distinct ``id`` for each.
    """
    rows = prints.select("id", "bits", F.explode(meeting_keys("bits", radius)).alias("key"))
    crowded = (
        rows.groupBy("key")
        .count()
        .where(F.col("count") > part_rows)
        .select("key", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = (
        rows.join(crowded, "key", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("id", "bits", "key", part.alias("part"), other.alias("other"))
        .select(
            "id",
            "bits",
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bits, meeting in whole_groups(batches):
            change = np.flatnonzero(np.diff(meeting)) + 1
            sizes = np.diff(np.concatenate([[0], change, [len(meeting)]]))
            ends = np.repeat(np.cumsum(sizes), sizes)
            root = near_links(bits.view(np.uint64), ends, radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["u", "v"])

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "u long, v long")


def whole_groups(
    batches: Iterator[pa.RecordBatch], rows_at_once: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of consecutive batches, joined so that no run of equal last values is cut."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if batch.num_rows:
            held.append(tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        if sum(len(columns[0]) for columns in held) >= rows_at_once:
            ids, bits, meeting = map(np.concatenate, zip(*held))
            cut_at = int(np.searchsorted(meeting, meeting[-1]))
            if cut_at:
                yield ids[:cut_at], bits[:cut_at], meeting[:cut_at]
            held = [(ids[cut_at:], bits[cut_at:], meeting[cut_at:])]
    if held:
        ids, bits, meeting = map(np.concatenate, zip(*held))
        yield ids, bits, meeting


def near_groups(
    docs: DataFrame, length: int = SHINGLE_WORDS, radius: int = RADIUS, row: str | None = None
) -> DataFrame:
    """Rows ``doc_id, bits, component, component_id``, and ``ROW`` if ``row`` names one; one per document.

    ``component`` names the documents linked with this one, directly or through
    others, itself included; ``component_id`` is their smallest ``doc_id``.
    """
    prints = cut(fingerprints(docs, length, row))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    links = fingerprint_links(distinct.select(F.col("bits").alias("id"), "bits"), radius)
    groups = connected_components(distinct.select(F.col("bits").alias("id")), links)
    members = cut(distinct.join(groups, distinct["bits"] == groups["id"]).drop("id"))
    names = cut(members.groupBy("component").agg(F.min("least").alias("component_id")))
    named = members.join(names, "component").select("bits", "component", "component_id")
    return prints.join(named, "bits")


def drop_near_copies(
    docs: DataFrame, length: int = SHINGLE_WORDS, radius: int = RADIUS, from_files: bool = False
) -> DataFrame:
    """``docs`` with one row of every group: the one with the smallest id, or one of several such rows.

    ``from_files`` saves a copy of ``docs`` that are read from Parquet files as they are.
    """
    stored, row = numbered(docs, from_files)
    best = near_groups(stored, length, radius, row).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_rows(stored, row, best.groupBy("component").agg(F.min(ROW).alias(ROW)))


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group it belongs to."""
    return near_groups(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
