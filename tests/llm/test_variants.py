"""Spelling variants against a search through all possible edits."""

from __future__ import annotations

import re
from collections import Counter
from itertools import count
from zlib import crc32

import pytest

from shelfwise.llm import variants


def plain_counts(rows: list[tuple], slip_every: int) -> Counter:
    counts: Counter[str] = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % slip_every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 5:
                counts[word] += 1
    return counts


def plain_variants(n: dict[str, int]) -> set[tuple]:
    letters, near = {c for word in n for c in word}, {}
    for word in n:
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts} | {a + c + b for a, b in cuts for c in letters}
        edits |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[word] = [v for v in edits if v in n and v != word]
    form = {}
    for word, some in near.items():
        best = min(some, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


WORDS = {  # made up for the test: repeated letters, ties, chains, a very long word
    "letter": 40, "leter": 9, "lettter": 9, "lettr": 4, "lettar": 20, "lattar": 9, "litter": 40, "bitter": 80,
    "aaaaa": 3, "aaaaaa": 7, "aaaaaaa": 15, "ÀÀÀÀÀ": 4, "àÀÀÀÀ": 9, "zebra": 5, "zebr" + "a" * 3000: 3,
    "zebr" + "a" * 3001: 8, "alone": 6, "étude": 4, "etude": 4,
}


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_variants_match_all_edits(spark, partitions):
    rows = spark.createDataFrame(list(WORDS.items()), "word string, n long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = variants.spelling_variants(rows).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(WORDS)
    assert set(map(tuple, found)) == plain_variants(WORDS)


def test_counts_with_simulated_slips(docs, no_docs):
    twice = docs.union(docs)
    rows = [(r.doc_id, r.text) for r in twice.collect()]
    for every in (2, 97):
        found = variants.word_counts(twice, slip_every=every)
        assert {r.word: r.n for r in found.collect()} == plain_counts(rows, every)
    assert variants.spelling_variants(variants.word_counts(no_docs)).count() == 0


def test_ranges_give_shared_nodes_one_number():
    words = sorted(["tea", "team", "tear", "tell", "ten", "tent", "to", "a", "teas"])
    whole = list(variants.trie_paths(words, count(1)))
    firsts = [words[0], words[3], words[6]]
    places = [*zip(firsts, variants.trie_paths(firsts, count(1))), ("", [0])]
    parts = []
    for i, some in enumerate((words[:3], words[3:6], words[6:])):
        parts += variants.trie_paths(some, count(1000 * (i + 1)), places[i], places[i + 1])
    same = {(a, b) for one, other in zip(whole, parts) for a, b in zip(one, other)}
    assert len(same) == len({a for a, _ in same}) == len({b for _, b in same})
