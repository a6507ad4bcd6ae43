"""Spelling variants of a corpus's words, found through pairs of trie nodes.

All words are entered into two tries, one of the words and one of the reversed
words, and every node gets a number. A pair (prefix node, suffix node) then stands
for a word cut in two, or for a word with one letter skipped:

- two words with a common pair that skips a letter differ in just that letter;
- if a word's pair with a skipped letter is another word's pair without one, the
  other word lacks just that letter.

So one grouping by pairs of integers finds all words at a distance of one inserted,
deleted or replaced letter, each exactly once. A group has at most as many words as
the alphabet has letters, and one more.

The words are sorted by range, and every task numbers the nodes of its own range. A
node that several ranges share lies on the way to the first word of one of them;
those few words are numbered beforehand.

Null and empty texts have no words; for a null ``doc_id`` the simulated slips use
the empty text. Repeated rows count again. Further columns are ignored, and empty
tables give empty results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, count
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import cut, read
from shelfwise.llm.worker import run_starts, small_batches, whole_runs

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_SEEN = 3
TIMES_AS_FREQUENT = 2
SLIP_EVERY = 97
MOST_HELD = 300_000
# Numbers below this are left for nodes that several ranges share.
NODES_A_RANGE = 1 << 40

# Whether a pair stands for a whole word, or skips a letter of it. Of equal letters
# in a row only the last counts as left out, so that a word lacks it once.
WHOLE, REPLACED, LEFT_OUT = 0, 1, 2


def word_counts(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """Rows ``word, n`` for the words of all texts, A-Z lower-cased.

    With ``slip_every``, about one in so many words of each document loses a
    letter, chosen by the checksum of ``doc_id`` and word. That simulates typing
    errors, to measure how well variants are found.
    """
    find = re.compile(LETTERS).findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"]
            )

        for batch in small_batches(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = Counter(find((text or "").encode().lower().decode()))
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in words.items():
                    if slip_every:
                        checksum = crc32(word.encode(), start)
                        if checksum % slip_every == 0:
                            at = checksum % len(word)
                            word = word[:at] + word[at + 1 :]
                    if len(word) >= LEAST_LETTERS:
                        held[word] += n
            if len(held) >= MOST_HELD:
                yield rows()
                held.clear()
        yield rows()

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "word string, n long"
    )
    return found.groupBy("word").agg(F.sum("n").alias("n"))


Place = tuple[str, list[int]]


def trie_paths(
    words: Iterable[str], fresh: Iterator[int], before: Place = ("", [0]), after: Place = ("", [0])
) -> Iterator[list[int]]:
    """For each of some sorted words, the numbers of the trie's nodes from its root to the word.

    ``before`` and ``after`` are words at both ends with the numbers of their
    nodes; only nodes that lie on neither's way get a ``fresh`` number.
    """
    last, path = before
    for word in words:
        known, ahead = len(commonprefix([last, word])), len(commonprefix([after[0], word]))
        path = path[: known + 1] + after[1][known + 1 : ahead + 1]
        path += [next(fresh) for _ in range(len(path), len(word) + 1)]
        last = word
        yield path


def by_range(words: DataFrame, column: str) -> tuple[DataFrame, dict[int, tuple[Place, Place]]]:
    """``words`` stored in ranges of ``column``, and the places at both ends of each range.

    The driver sees one word for each range.
    """
    ordered = cut(words.repartitionByRange(column).sortWithinPartitions(column))
    first = ordered.groupBy(F.spark_partition_id().alias("range")).agg(F.min(column).alias("word")).orderBy("range")
    ranges, firsts = zip(*first.collect()) if not ordered.isEmpty() else ((), ())
    places = [*zip(firsts, trie_paths(firsts, count(1))), ("", [0])]
    return ordered, dict(zip(ranges, zip(places, places[1:])))


def with_paths(
    batches: Iterator[pa.RecordBatch], ends: dict[int, tuple[Place, Place]]
) -> Iterator[tuple[pa.RecordBatch, list[str], list[list[int]]]]:
    """The batches of this task's range, with their words and the words' paths."""
    number = TaskContext.get().partitionId()
    fresh = count((number + 1) * NODES_A_RANGE)
    before, after = ends.get(number, (None, None))
    for batch in batches:
        words = batch.column("word").to_pylist()
        if words:
            paths = list(trie_paths(words, fresh, before, after))
            before = words[-1], paths[-1]
            yield batch, words, paths


def node_pairs(words: DataFrame) -> DataFrame:
    """Rows ``prefix, suffix, role, id, n``: all cuts of the words ``id, word, n``, with and without a skipped letter."""
    ordered, ends = by_range(words, "word")

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, paths in with_paths(batches, ends):
            nodes = pa.array([np.array(path, np.int64).tobytes() for path in paths], pa.binary())
            yield batch.append_column("nodes", nodes)

    numbered = ordered.mapInArrow(forward, "id long, word string, n long, nodes binary")
    backward, tails = by_range(numbered.withColumn("word", F.reverse("word")), "word")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, paths in with_paths(batches, tails):
            prefix = np.frombuffer(b"".join(batch.column("nodes").to_pylist()), np.int64)
            suffix = np.fromiter(chain.from_iterable(map(reversed, paths)), np.int64, len(prefix))
            word = np.repeat(np.arange(len(found)), [len(path) for path in paths])
            # A word has a node more than letters; "\0" fills that place.
            letters = np.frombuffer("".join(w[::-1] + "\0" for w in found).encode("utf-32-le"), np.uint32)
            skipped = np.flatnonzero(letters)
            role = np.where(letters[skipped] == letters[skipped + 1], REPLACED, LEFT_OUT)
            at = np.concatenate([word, word[skipped]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([prefix, prefix[skipped]])),
                    pa.array(np.concatenate([suffix, suffix[skipped + 1]])),
                    pa.array(np.concatenate([np.full(len(word), WHOLE), role]).astype(np.int32)),
                    batch.column("id").take(pa.array(at)),
                    batch.column("n").take(pa.array(at)),
                ],
                ["prefix", "suffix", "role", "id", "n"],
            )

    return backward.mapInArrow(pairs, "prefix long, suffix long, role int, id long, n long")


def near_words(words: DataFrame) -> DataFrame:
    """Rows ``id, n_near, best`` for the words ``id, word, n`` that have a word at distance one.

    ``best`` holds ``n`` and ``id`` of the most frequent of these, the smallest id first.
    """
    keys = ("prefix", "suffix")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, *keys):
            role, ids, n = (table.column(name).to_numpy() for name in ("role", "id", "n"))
            starts = run_starts(*(table.column(key).to_numpy() for key in keys))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(role))))
            # The better word stands first in its group, so places can be compared instead of words.
            place, nowhere = np.arange(len(role)), len(role)

            def first(chosen: np.ndarray) -> np.ndarray:
                return np.minimum.reduceat(np.where(chosen, place, nowhere), starts)[group]

            def many(chosen: np.ndarray) -> np.ndarray:
                return np.add.reduceat(chosen.astype(np.int64), starts)[group]

            whole, skips, left_out = role == WHOLE, role != WHOLE, role == LEFT_OUT
            best = first(skips)
            second = first(skips & (place != best))
            best = np.where(place == best, second, best)
            best = np.where(left_out, np.minimum(best, first(whole)), best)
            best = np.where(whole, first(left_out), best)
            near = np.where(whole, many(left_out), many(skips) - 1 + np.where(left_out, many(whole), 0))
            some = np.flatnonzero(near)
            columns = [ids[some], near[some], n[best[some]], ids[best[some]]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "near", "best_n", "best_id"])

    found = (
        node_pairs(words)
        .repartition(*keys)
        .sortWithinPartitions(*keys, F.desc("n"), "id")
        .mapInArrow(run, "id long, near long, best_n long, best_id long")
    )
    best = F.max(F.struct(F.col("best_n").alias("n"), (-F.col("best_id")).alias("before")))
    return (
        found.groupBy("id")
        .agg(F.sum("near").alias("n_near"), best.alias("best"))
        .select("id", "n_near", F.struct("best.n", (-F.col("best.before")).alias("id")).alias("best"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow the links ``id, form_id`` to their ends: rows ``id, root_id``.

    Every turn doubles the steps taken, and a form is at least twice as frequent
    as its word, so a few turns suffice.
    """
    roots = cut(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        jumped = cut(roots.join(further, "root_id", "left").select("id", "root_id", "next_id"))
        roots = jumped.select("id", F.coalesce("next_id", "root_id").alias("root_id"))
        if jumped.where("next_id is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Rows ``word, form, root, n, n_near, form_n`` for the words ``word, n``.

    ``form`` is the most frequent word at distance one, if it is at least
    ``TIMES_AS_FREQUENT`` times as frequent; ``root`` is the last form reached.
    """
    # The order of the numbers is that of the words.
    words = cut(counts.repartitionByRange("word").sortWithinPartitions("word"))
    words = cut(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = cut(words.select("id", "n").join(near_words(words), "id"))
    forms = near.where(F.col("best.n") >= TIMES_AS_FREQUENT * F.col("n")).select(
        "id", F.col("best.id").alias("form_id"), F.col("best.n").alias("form_n")
    )
    form_words = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    root_words = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    linked = cut(forms.join(last_forms(forms), "id").join(form_words, "form_id").join(root_words, "root_id"))
    return (
        words.join(near.select("id", "n_near"), "id", "left")
        .join(linked.select("id", "form", "root", "form_n"), "id", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Variants among the words of all documents, some of which got simulated typing errors."""
    counts = word_counts(read(spark, folder, "documents"), slip_every=SLIP_EVERY)
    return spelling_variants(counts.where(F.col("n") >= LEAST_SEEN))
