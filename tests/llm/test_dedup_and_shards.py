"""Exact copies, SimHash groups and shards against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, sharding, simhash
from tests.support import assert_same_rows


def test_exact_copies_match_sql(spark, data_root):
    for tables in ("sf0.001", "sf0.01"):
        folder = str(data_root / tables)
        assert_same_rows(exact_dedup.exact_copies_job(spark, folder), folder, exact_dedup.EXACT_COPIES)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.octet_length(text) % 3])
def test_copies_are_compared_by_whole_text(docs, digest):
    """A digest that many texts share must not join them."""
    found = exact_dedup.find_copies(docs, digest=digest).collect()
    keep = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found}
    assert len(found) == docs.count()
    assert keep[1] == (2, 2, False) and keep[2] == (2, 2, True)
    assert keep[3] == (3, 1, True)  # only A-Z are lower-cased
    assert keep[5] == (6, 2, False) and keep[6] == (6, 2, True)
    assert keep[10] == (12, 2, False)
    assert keep[None] == (9, 2, False)


def test_dropping_copies_keeps_all_columns(docs, no_docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7, 8, 9, 11, 12, 13]
    assert exact_dedup.drop_copies(no_docs).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_one_row_stays_of_copies_with_equal_or_no_ids(docs, drop):
    """A table loaded twice, and texts that occur only without ids."""
    nameless = docs.where("doc_id in (1, 3)").withColumn("text", F.concat("text", F.lit(" again")))
    nameless = nameless.withColumn("doc_id", F.lit(None).cast("long"))
    once = docs.union(nameless)
    twice = once.union(once)
    expected = sorted(r.doc_id for r in drop(docs).collect())
    kept = drop(twice).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == expected
    assert sorted(r.text for r in kept if r.doc_id is None) == ["Hello world again", "ÑANDÚ corre again"]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.octet_length(text) % 3])
def test_one_row_of_each_text_is_marked_as_kept(docs, digest):
    found = exact_dedup.find_copies(docs.union(docs), digest=digest)
    assert found.count() == 2 * docs.count()
    assert sorted(r.doc_id for r in found.where("kept").collect()) == [2, 3, 4, 6, 7, 8, 9, 11, 12, 13]


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_rows_of_files_need_no_copy(spark, docs, scratch, drop):
    docs.union(docs).write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    found, expected = drop(stored, from_files=True), drop(docs)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_version(docs, monkeypatch):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 50)
    for row in docs.collect():
        assert simhash.fingerprint(row.text) == plain_fingerprint(row.text)


@pytest.mark.parametrize("part_rows", [1 << 15, 40])
def test_linked_fingerprints_match_brute_force(spark, part_rows):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 40)
    prints = {int(s) for s in seeds}
    for seed in seeds:  # chains of fingerprints that drift apart
        for _ in range(8):
            for bit in rng.integers(0, 63, rng.integers(1, 5)):
                seed ^= 1 << int(bit)
            prints.add(int(seed))
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= 3:
            root[find(a)] = find(b)
    rows = spark.createDataFrame([(p, p) for p in prints], "id long, bits long")
    links = simhash.fingerprint_links(rows, part_rows=part_rows).collect()
    assert all((r.u ^ r.v).bit_count() <= 3 * len(prints) for r in links)
    joined = {p: p for p in prints}

    def top(p):
        while joined[p] != p:
            p = joined[p]
        return p

    for r in links:
        joined[top(r.u)] = top(r.v)
    assert {frozenset(q for q in prints if top(q) == top(p)) for p in prints} == {
        frozenset(q for q in prints if find(q) == find(p)) for p in prints
    }


def test_near_groups_of_odd_rows(docs, no_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_groups(docs).collect()}
    assert groups[5] == groups[6] == groups[7] == 5  # no words
    assert groups[10] == groups[11] == groups[12] == 10
    assert groups[None] == groups[9] == 9
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 8, 9, 10, 13]
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_shards_are_even_and_gapless(spark, docs, no_docs):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    for shards in (7, 16):
        by = {}
        for r in sharding.assign_shards(rows, shards).collect():
            assert r.size == 3
            by.setdefault(r.shard, []).append(r.slot)
        assert {len(slots) for slots in by.values()} <= {1000 // shards, 1000 // shards + 1}
        assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    assert sharding.assign_shards(docs, 4).count() == docs.count()
    assert sharding.assign_shards(no_docs, 4).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(rows, n).collect()} for n in (9, 10))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.4 * len(before)  # a plain modulo would move nine tenths


def test_thousands_of_shards_are_even(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    counts = sharding.assign_shards(rows, 2000).groupBy("shard").count().collect()
    assert len(counts) == 2000 and {r["count"] for r in counts} == {4, 5}


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_fingerprints_share_a_key(spark, radius):
    rng = np.random.default_rng(radius)
    pairs = []
    for bits in rng.integers(-(2**63), 2**63, 300):
        flipped = rng.choice(64, radius, replace=False).astype(np.uint64)
        other = np.bitwise_xor.reduce(np.uint64(1) << flipped, initial=bits.view(np.uint64))
        pairs.append((int(bits), int(other.view(np.int64))))
    rows = spark.createDataFrame(pairs, "a long, b long")
    keys = [simhash.meeting_keys(name, radius) for name in ("a", "b")]
    assert rows.where(F.arrays_overlap(*keys)).count() == len(pairs)


def test_unrelated_fingerprints_hardly_meet(spark):
    """Groups stay small however many fingerprints there are."""
    for rows in (10_000, 200_000):
        prints = spark.range(rows).select(F.xxhash64("id").alias("bits"))
        groups = prints.select(F.explode(simhash.meeting_keys("bits")).alias("key")).groupBy("key").count()
        assert groups.agg(F.max("count")).first()[0] <= 4
