"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct shingles. Documents are linked if their
sets share at least ``percent`` per cent of their union, and linked documents,
directly or through others, form a group.

1. Documents with equal sets are collapsed to one, so copies cost nothing later.
2. Signatures are cut into bands; sets that agree in a whole band are candidates.
3. Their signatures are compared batch by batch. After each batch, a pair is
   dropped if the posterior probability that it is similar enough, given the
   matches so far, is below ``MISS``. A task reports no more links than it has rows.
4. The sets connected by surviving pairs meet, each once, and the survivors are
   verified on the full sets; pairs that are already connected through others need
   no check.

Buckets and groups too large for a task are split into parts, and every two parts
meet in a task of their own, so no pair is left out.

Banding misses a pair of exactly 85 per cent with a chance of 4 in 10 million, and
the batches with one of about ``MISS`` each; more similar pairs are missed still
less. Shingles are compared by 64-bit hashes.

Documents without words, null and empty texts included, have an empty set and are
linked with nothing. Rows without ``doc_id`` take part; a group is named by its
smallest id, or by null if it has none. Repeated rows get equal results. Empty
tables give empty results, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import cut, read
from shelfwise.llm.simhash import Links
from shelfwise.llm.worker import run_ends, small_batches, whole_runs
from shelfwise.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_HASHES = 25, 5
HASHES = BANDS * BAND_HASHES
BATCH = 25
MISS = 1e-6
PART_ROWS = 2048
PART_SHINGLES = 1 << 20

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 3)
_DRAWN = np.random.default_rng(42)
_FACTORS = _DRAWN.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _DRAWN.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_BAND_FACTORS = _DRAWN.integers(0, 1 << 63, (BANDS, BAND_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, after lower-casing A-Z."""
    from xxhash import xxh64_digest

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxh64_digest, words)), np.uint64)
    length = min(length, len(words))
    shingles = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        shingles = shingles * _WORD_FACTOR + hashes[i : i + len(shingles)]
    return np.unique(shingles)


def signature(shingles: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    keys = (shingles * _WORD_FACTOR >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(keys), at_once):
        hashed = np.multiply.outer(_FACTORS, keys[at : at + at_once])
        hashed += _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def fewest_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """The least number of matches among ``compared`` hashes that keeps a pair.

    With a uniform prior, the posterior probability of at least ``similarity``
    after m matches is that of at most m successes in ``compared + 1`` trials.
    """
    trials, below = compared + 1, 0.0
    for matches in range(trials):
        below += comb(trials, matches) * similarity**matches * (1 - similarity) ** (trials - matches)
        if below >= miss:
            return matches
    return compared


def surviving(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs ``a[i], b[i]`` of rows that no batch of hashes rules out, and their matches."""
    matches = np.zeros(len(a), np.int32)
    for start in range(0, HASHES, BATCH):
        batch = signatures[:, start : start + BATCH]
        matches = matches + (batch[a] == batch[b]).sum(axis=1, dtype=np.int32)
        kept = matches >= fewest_matches(start + BATCH, similarity)
        a, b, matches = a[kept], b[kept], matches[kept]
    return a, b, matches


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """Rows ``doc_id, n_shingles, digest, bands, signature``; ``digest`` is the same for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in small_batches(batches, "text"):
            sets = [shingle_set(text.as_py(), length) for text in batch.column("text")]
            found = np.array([signature(one) for one in sets], np.uint32).reshape(-1, HASHES)
            keys = (found.reshape(-1, BANDS, BAND_HASHES) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
            ends = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(one) for one in sets], pa.int64()),
                    pa.array([xxh3_128_digest(one) for one in sets], pa.binary()),
                    pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64))),
                    # Half of each value is enough to compare two signatures.
                    pa.array([one.tobytes() for one in found.astype(np.uint16)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "bands", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
    )


def meetings(rows: DataFrame, group: str, parts: DataFrame) -> DataFrame:
    """Deal rows to tasks so that any two rows of a group meet, as column ``meeting``.

    ``parts`` names the groups to be split and their number of parts.
    """
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (
        rows.join(parts, group, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("meeting", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
        .drop("parts", "part", "other", group)
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )


def probable_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``u, v`` that connect all candidates which their signatures don't rule out."""
    keys = sets.select("id", F.explode("bands").alias("bucket"))
    shared = cut(keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    parts = shared.where(F.col("rows") > PART_ROWS).select(
        "bucket", F.ceil(F.col("rows") / PART_ROWS).cast("long").alias("parts")
    )
    rows = keys.join(shared.select("bucket"), "bucket").join(sets.select("id", "signature"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "meeting"):
            ids, ends = table.column("id").to_numpy(), run_ends(table.column("meeting").to_numpy())
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
            links, first = Links(len(ids)), np.arange(len(ids))
            for apart in range(1, len(ids)):
                first = first[first + apart < ends[first]]
                if not len(first):
                    break
                open_ = first[links.root[first] != links.root[first + apart]]
                a, b, _ = surviving(signatures, open_, open_ + apart, similarity)
                links.add(a, b)
            linked = np.flatnonzero(links.root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[links.root[linked]])], ["u", "v"])

    return meetings(rows, "bucket", parts).mapInArrow(run, "u long, v long")


def verified(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that share ``percent`` per cent, enough to connect all that do.

    Sets that resemble the others most come first: they link many at once, and
    pairs that are connected already need no check.
    """
    if len(sets) < 2:
        return []
    signatures = np.array([signature(one) for one in sets], np.uint32).astype(np.uint16)
    sizes, links, found = np.array([len(one) for one in sets]), Links(len(sets)), []
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    coded, marked = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(values), bool)
    sample = signatures[:: -(-len(sets) // 64)]
    resemblance = sum((signatures == one).sum(axis=1) for one in sample)
    waiting = np.ones(len(sets), bool)
    for row in np.argsort(-resemblance, kind="stable"):
        waiting[row] = False
        fits = 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])
        others = np.flatnonzero(waiting & fits & (links.root != links.root[row]))
        others = surviving(signatures, others, np.full(len(others), row), percent / 100)[0]
        if not len(others):
            continue
        marked[coded[row]] = True
        starts = np.cumsum([0, *sizes[others[:-1]]])
        shared = np.add.reduceat(marked[np.concatenate([coded[i] for i in others])].astype(np.int64), starts)
        marked[coded[row]] = False
        near = others[100 * shared >= percent * (sizes[row] + sizes[others] - shared)]
        near = near[np.unique(links.root[near], return_index=True)[1]]
        links.add(np.full(len(near), row), near)
        found += [(int(row), int(other)) for other in near]
    return found


def verified_links(docs: DataFrame, sets: DataFrame, probable: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``u, v`` that connect all probable partners whose full sets are similar enough."""
    ends = probable.select(F.col("u").alias("id")).union(probable.select("v"))
    clusters = cut(connected_components(ends, probable).withColumnRenamed("component", "cluster"))
    members = cut(clusters.join(sets.select("id", "least", "digest", "n_shingles"), "id"))
    size = F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count(F.lit(1)) / PART_ROWS)
    parts = cut(members.groupBy("cluster").agg(F.ceil(size).cast("long").alias("parts")).where("parts > 1"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = members.join(texts, F.col("doc_id").eqNullSafe(F.col("least"))).select("id", "cluster", "digest", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        def links(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
            ids = list(sets)
            pairs = verified(list(sets.values()), percent)
            columns = [pa.array([ids[pair[end]] for pair in pairs], pa.int64()) for end in (0, 1)]
            return pa.RecordBatch.from_arrays(columns, ["u", "v"])

        meeting, held = None, {}
        for batch in batches:
            for id_, digest, text, now in zip(*(batch.column(c) for c in ("id", "digest", "text", "meeting"))):
                if now != meeting:
                    yield links(held)
                    meeting, held = now, {}
                one = shingle_set(text.as_py(), length)
                # Another text may have the same doc_id.
                if xxh3_128_digest(one) == digest.as_py():
                    held[id_.as_py()] = one
        yield links(held)

    return meetings(rows, "cluster", parts).mapInArrow(run, "u long, v long")


def near_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id``; one per document."""
    found = cut(sketches(docs, length))
    sets = found.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("least"),
        *(F.any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")),
    )
    sets = cut(sets.withColumn("id", F.monotonically_increasing_id()))
    probable = cut(probable_links(sets, percent / 100))
    links = cut(verified_links(docs, sets, probable, length, percent))
    groups = cut(connected_components(links.select(F.col("u").alias("id")).union(links.select("v")), links))
    linked = cut(groups.join(sets.select("id", "least", "digest"), "id"))
    names = cut(linked.groupBy("component").agg(F.min("least").alias("component_id")))
    alone = cut(sets.select("digest", "least").join(linked.select("digest"), "digest", "left_anti"))
    named = linked.join(names, "component").select("digest", "component_id").union(alone)
    words = found.select("doc_id", "n_shingles", "digest")
    return (
        words.where("n_shingles > 0")
        .join(cut(named), "digest")
        .select("doc_id", "n_shingles", "component_id")
        .union(words.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def minhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group; shingles of three words, 85 per cent shared."""
    groups = near_groups(read(spark, folder, "documents"), length=3, percent=85)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
