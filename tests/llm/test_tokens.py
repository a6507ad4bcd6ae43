"""Token operators against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shelfwise.llm import packing, piece_sampling, token_counts, token_store, words


@pytest.fixture(scope="module")
def encode(vocabulary):
    from tokenizers import Tokenizer

    def of(name):
        tokenizer = Tokenizer.from_file(vocabulary(name))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return of


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_partwise_ids_equal_the_library(docs, vocabulary, encode, name, monkeypatch):
    own, library = words.PartwiseEncoder(vocabulary(name)), encode(name)
    texts = [row.text for row in docs.collect()]
    texts += ["a<|endoftext|> b <|endoftext|>c", "x <|endoftext|> y", " <|endof text|>", "e\u0301 \u0301e n\u0303o"]
    for most_kept in (words.MOST_KEPT, 5):
        monkeypatch.setattr(words, "MOST_KEPT", most_kept)
        for text, ids in zip(texts, own.encode(texts), strict=True):
            assert np.frombuffer(ids, np.uint32).tolist() == library(text)


def test_counts_of_every_prefix(vocabulary, encode):
    counter, library = token_counts.PrefixCounter(vocabulary("byte_bpe_50k.json")), encode("byte_bpe_50k.json")
    for text in ("", "  we'll go\n\n  there", "a!!<|endoftext|> b", "naïve 漢字 '' 're", "\xa0 \x1c x"):
        exact = [len(library(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text) == exact
        for budget in range(6):
            longest = max(i for i, n in enumerate(exact) if n <= budget)
            assert counter.measure(text, budget) == (exact[-1], longest)


def test_token_counts_of_odd_rows(docs, no_docs, vocabulary, encode):
    path, library = vocabulary("byte_bpe_50k.json"), encode("byte_bpe_50k.json")
    text_of = {r.doc_id: r.text for r in docs.collect()}
    for row in token_counts.count_tokens(docs, path, 10).collect():
        assert row.n_tokens == len(library(text_of[row.doc_id]))
        assert row.n_bytes == len((text_of[row.doc_id] or "").encode())
    assert token_counts.count_tokens(no_docs, path, 10).count() == 0


def test_stored_ids_come_back(spark, docs, no_docs, vocabulary, encode, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 64)
    path, library = vocabulary("byte_bpe_50k.json"), encode("byte_bpe_50k.json")
    token_store.write_ids(docs, f"{scratch}/ids", path, end_id=0)
    found = {r.doc_id: r for r in token_store.read_ids(spark, f"{scratch}/ids").collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id or 0):
        ids = library(row.text) + [0]
        assert np.frombuffer(found[row.doc_id].ids, np.uint32).tolist() == ids
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    token_store.write_ids(no_docs, f"{scratch}/none", path, end_id=0)
    assert token_store.read_ids(spark, f"{scratch}/none").count() == 0


def test_sampled_pieces_decode_and_repeat(docs, no_docs, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    first, again = (piece_sampling.sample_pieces(docs, path, seed=3).collect() for _ in range(2))
    assert first == again and all(r.lossless for r in first)
    moved = piece_sampling.sample_pieces(docs.repartition(5), path, seed=3).collect()
    assert {r.doc_id: r for r in moved} == {r.doc_id: r for r in first}
    assert piece_sampling.sample_pieces(docs, path, seed=4).collect() != first
    assert piece_sampling.sample_pieces(no_docs, path).count() == 0


def test_segmentations_follow_their_weights(vocabulary):
    sampler = piece_sampling.PieceSampler(vocabulary("piece_bpe_32k.model"), 1.0)
    weight = {}

    def walk(left, ids, w):
        if not left:
            weight[ids] = w
        for i in range(1, len(left) + 1):
            if left[:i] in sampler.pieces:
                piece, share = sampler.pieces[left[:i]]
                walk(left[i:], (*ids, piece), w * share)

    walk("▁there", (), 1.0)
    n = 50_000
    pieces, starts = sampler.sample(["there"] * n, np.arange(n), seed=0)
    drawn = Counter(tuple(pieces[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:]))
    total = sum(weight.values())
    assert set(drawn) <= set(weight)
    for ids, w in weight.items():
        assert abs(drawn[ids] / n - w / total) < 5 * math.sqrt(0.25 / n)


def test_packing_places_every_token_once(docs, no_docs, vocabulary, encode):
    path, library = vocabulary("word_bpe_49k.json"), encode("word_bpe_49k.json")
    capacity = 64
    placed = packing.pack(packing.token_pieces(docs, path, 1, capacity), capacity).collect()
    text_of = {r.doc_id: r.text for r in docs.collect()}
    ends: dict[int, int] = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
        ids = np.array(library(text_of[row.doc_id]) + [1], np.uint32)[row.start : row.start + row.length]
        assert row.length == len(ids) and row.ids_crc32 == crc32(ids.tobytes())
    assert max(ends.values()) <= capacity
    assert sum(ends.values()) == sum(len(library(text)) + 1 for text in text_of.values())
    assert packing.pack(packing.token_pieces(no_docs, path, 1)).count() == 0


def test_evolution_saves_sequences():
    """Made-up lengths on which placing the longest first needs one sequence too many."""
    import random

    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6] * 3
    for seed in range(5):
        block = packing.Block(lengths, 60, random.Random(seed))
        first = block.fit(block.longest_first(list(range(len(lengths)))), [])
        best = block.evolve([first], 400)
        assert len(first) == 10 and len(best) == 9
        assert sorted(piece for sequence in best for piece in sequence) == list(range(len(lengths)))
        assert all(block.room(sequence) >= 0 for sequence in best)


def test_partly_empty_sequences_of_blocks_are_merged(spark):
    pieces = spark.range(400).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "10L AS length", "id AS ids_crc32")
    placed = packing.pack(pieces, capacity=100, block_pieces=50).collect()
    assert sorted(r.doc_id for r in placed) == list(range(400))
    assert len({(r.sequence_id, r.offset) for r in placed}) == 400
    assert len({r.sequence_id for r in placed}) == 40  # as many as the tokens fill
