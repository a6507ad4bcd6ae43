"""The whole corpus pipeline against a plain version of its stages."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.llm.test_dedup_and_shards import plain_fingerprint


def plain_survivors(rows: list[tuple[int, str | None]]) -> set[int]:
    """Ids that stay: with a letter, largest id of equal texts, smallest id of near ones."""
    lettered = {i: text for i, text in rows if text and any(map(str.isalpha, text))}
    by_text = {text.encode().lower(): i for i, text in sorted(lettered.items())}
    prints = {i: plain_fingerprint(lettered[i]) for i in by_text.values()}
    root = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {i: new if r == old else r for i, r in root.items()}
    return set(root.values())


def test_pipeline_keeps_and_packs_one_document_of_each_group(spark, docs, vocabulary, scratch, monkeypatch):
    from tokenizers import Tokenizer

    docs.where("doc_id is not null").write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setenv("TOKENIZER_DIR", vocabulary(""))
    found = defaultdict(list)
    places = defaultdict(list)
    for row in corpus_pipeline.run(spark, scratch).collect():
        found[row.doc_id].append((row.piece, row.start, row.length))
        places[row.sequence_id].append((row.offset, row.length))
    rows = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    assert set(found) == plain_survivors(list(rows.items()))
    encode = Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode
    for doc_id, pieces in found.items():
        assert sum(length for _, _, length in pieces) == len(encode(rows[doc_id], add_special_tokens=False).ids) + 1
    for some in places.values():
        ends = [0, *(offset + length for offset, length in sorted(some))]
        assert [offset for offset, _ in sorted(some)] == ends[:-1] and ends[-1] <= 4096
