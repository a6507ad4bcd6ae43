"""MinHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import minhash


def plain_groups(rows: list[tuple], length: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        several = zip(*(words[i:] for i in range(length)))
        sets.append({tuple(words)} if 0 < len(words) < length else set(several))
    root = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    ids = defaultdict(list)
    for (doc_id, _), r in zip(rows, root):
        ids[r].append(doc_id)
    least = {r: min((i for i in some if i is not None), default=None) for r, some in ids.items()}
    return [(doc_id, len(one), least[r]) for (doc_id, _), one, r in zip(rows, sets, root)]


def edited_copies() -> list[tuple[int, str]]:
    """Texts made up for the test: originals, copies with some words replaced, and copies of those."""
    rng, texts = random.Random(3), []
    for _ in range(6):
        original = [f"w{rng.randrange(400)}" for _ in range(120)]
        for _ in range(25):
            words = list(original)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(120)] = f"w{rng.randrange(400)}"
            texts.append(" ".join(words))
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("part_rows", [2048, 10])
def test_groups_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(minhash, "PART_ROWS", part_rows)
    rows = edited_copies()
    found = minhash.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted(map(tuple, found)) == sorted(plain_groups(rows, 3, 85))


def test_odd_rows(docs, no_docs):
    twice = docs.union(docs)
    rows = [(r.doc_id, r.text) for r in twice.collect()]
    key = str
    found = minhash.near_groups(twice, 3, 85).collect()
    assert sorted(map(tuple, found), key=key) == sorted(plain_groups(rows, 3, 85), key=key)
    assert minhash.near_groups(no_docs).count() == 0


def test_texts_with_a_shared_id_are_told_apart(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (1, "something else entirely, but with the same id"), (2, text + " end")]
    found = minhash.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {(r.doc_id, r.component_id) for r in found.where(F.col("n_shingles") > 50).collect()} == {(1, 1), (2, 1)}


@pytest.mark.parametrize("compared", [25, 75, 125])
def test_pruning_keeps_to_the_miss_probability(compared):
    """The fewest matches allowed, against the posterior summed up over a fine grid."""
    grid = (np.arange(100_000) + 0.5) / 100_000

    def posterior(matches: int) -> float:
        weights = grid**matches * (1 - grid) ** (compared - matches)
        return weights[grid >= 0.85].sum() / weights.sum()

    fewest = minhash.fewest_matches(compared, 0.85, miss=1e-4)
    assert posterior(fewest - 1) < 1e-4 <= posterior(fewest)
