"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to three bytes deep. In a context a
byte is coded by how often it followed there; a byte that never did is coded by
an escape and the next shorter context, in which the bytes just excluded no
longer count. The language whose statistics code a text in the fewest bits wins,
and the score is its probability given the code lengths.

The statistics come from a bounded sample of labelled documents and are frozen.
The cost of every byte in every context is therefore worked out once, and a text
is scored by looking up each of its bytes in that table. Every labelled language
is learned. A table covers a few languages, so each has room for its contexts
however many there are; further languages have tables of their own, which a task
goes through in turn.

Documents without any letter, null and empty ones among them, are ``und`` with a
score of 0, as are all documents if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import read
from shelfwise.llm.worker import small_batches
from shelfwise.session import work_dir

DOCS_PER_LANGUAGE = 1000
LANGUAGES_AT_ONCE = 4
TABLES_KEPT = 8
BYTES_AT_ONCE = 4 << 20
MOST_LETTERS = 128
MOST_CELLS = 6_000_000
LEAST_SEEN = 8
UNDETERMINED = "und"
BREAK = b"\n\n\n"


@dataclass
class Model:
    """Frozen statistics. Bytes are numbered by frequency; 0 stands for all rare ones."""

    languages: list[str]
    letter_of: np.ndarray  # by byte
    context_of: np.ndarray  # by the last three letters, the oldest first
    bits: np.ndarray  # by language, context and letter
    others: list[Broadcast] = field(default_factory=list)  # models of further languages

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        joined = np.frombuffer(BREAK + BREAK.join(texts) + BREAK, np.uint8)
        letters, size = self.letter_of[joined], self.bits.shape[2]
        before = (letters[:-3] * size + letters[1:-2]) * size + letters[2:-1]
        cell = self.context_of[before] * size + letters[3:]
        lengths = np.array([len(text) for text in texts])
        ends = np.cumsum(lengths + len(BREAK)) - len(BREAK)
        # Sums over the texts and, in between, over the breaks, which are left out.
        bounds = np.stack([ends - lengths, ends], axis=1).ravel()
        sums = [np.add.reduceat(bits.ravel()[cell], bounds, dtype=np.float64)[::2] for bits in self.bits]
        return np.stack(sums, axis=1) * (lengths > 0)[:, None]


def classify(models: Iterable[Model], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each text among those of all models, and its probability."""
    data = [text.encode() for text in texts]
    best, least, total = np.full(len(data), "", object), np.full(len(data), np.inf), np.zeros(len(data))
    for model in models:
        lengths = model.code_lengths(data)
        low = lengths.min(axis=1)
        better = low < least
        best[better] = np.array(model.languages, object)[lengths.argmin(axis=1)[better]]
        lower = np.minimum(least, low)
        total *= np.exp2(-np.minimum(least - lower, 1000))
        total += np.exp2(-np.minimum(lengths - lower[:, None], 1000)).sum(axis=1)
        least = lower
    return best, 1 / total


def in_turn(tables: list[Broadcast], kept: int) -> Iterator[Model]:
    """The models one after the other; only the first ``kept`` stay in memory."""
    for i, table in enumerate(tables):
        path = getattr(table, "_path", None)  # none if Spark has decrypted the value already
        yield table.value if i < kept or path is None else table.load_from_path(path)


def drawn(doc_id: Column, rows: Column, per_language: int) -> Column:
    """Whether a hash puts a document among about ``per_language`` of ``rows``."""
    share = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)).cast("double") / (1 << 30)
    return share * rows < per_language


def draw(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of the id."""
    counts = F.broadcast(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")))
    chosen = drawn(F.col("doc_id"), F.col("rows"), per_language)
    return labelled.join(counts, "lang").where(chosen).select("lang", "text")


def count_grams(sample: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs per language; single occurrences are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer(BREAK + text.encode(), np.uint8).astype(np.int64)
                gram, n = np.unique(
                    data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram), pa.array(n)], ["lang", "gram", "n"]
                )

    grams = sample.mapInArrow(run, "lang string, gram long, n long")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1")


def learn(labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> Model | None:
    """Fit the model to rows ``doc_id, text, lang``; those without text or language are passed over."""
    usable = labelled.where((F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    spark = labelled.sparkSession
    path = work_dir(spark, "grams")
    # Sorted, so that reading a few languages skips the others.
    count_grams(draw(usable, per_language)).sort("lang", "gram").write.parquet(path)
    grams = spark.read.parquet(path)
    languages = sorted(row["lang"] for row in grams.select("lang").distinct().collect())
    share = MOST_CELLS // max(1, min(LANGUAGES_AT_ONCE, len(languages)))
    first, others = None, []
    for start in range(0, len(languages), LANGUAGES_AT_ONCE):
        some = languages[start : start + LANGUAGES_AT_ONCE]
        table = grams.where(F.col("lang").isin(some)).toArrow().to_pandas()
        lang = np.searchsorted(some, table["lang"].to_numpy(str))
        model = freeze(some, lang, table["gram"].to_numpy(), table["n"].to_numpy(), share)
        if first is None:
            first = model
        else:
            others.append(spark.sparkContext.broadcast(model))
    return first and replace(first, others=others)


def freeze(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, share: int) -> Model:
    """Work out the cost table, with ``share`` cells a language, from the counts of four-byte runs."""
    seen = np.bincount(gram & 255, n, 256)
    frequent = np.argsort(-seen, kind="stable")[: min(MOST_LETTERS, int((seen > 0).sum()))]
    letter_of = np.zeros(256, np.int32)
    letter_of[frequent] = np.arange(1, len(frequent) + 1)
    size, rare = len(frequent) + 1, 256 - len(frequent)
    a, b, c, letter = (letter_of[gram >> shift & 255] for shift in (24, 16, 8, 0))

    contexts = share // size
    context_of = np.zeros(size**3, np.int32)
    chance = np.full((len(languages), 1, size), 1 / 256)
    chance[:, :, 0] *= rare
    chance = _code(_tally(lang, np.zeros_like(letter), letter, n, chance.shape), chance)
    for depth, suffix in enumerate((c, b * size + c, (a * size + b) * size + c), start=1):
        # Every language's most frequent contexts of this depth, each below the one that is a byte shorter.
        keys, place = np.unique(suffix, return_inverse=True)
        weight = np.bincount(place, n)
        room = max(0, contexts - chance.shape[1])
        kept = np.sort(np.lexsort((-weight, _best_rank(lang, place, n, len(keys))))[:room])
        kept = kept[weight[kept] >= LEAST_SEEN]
        number = np.full(len(keys), -1)
        number[kept] = np.arange(len(kept))
        inside = number[place] >= 0
        shape = (len(languages), len(kept), size)
        tally = _tally(lang[inside], number[place][inside], letter[inside], n[inside], shape)
        grid = context_of.reshape(-1, size**depth)
        parent = grid[0, keys[kept]]
        grid[:, keys[kept]] = chance.shape[1] + np.arange(len(kept))
        chance = np.concatenate([chance, _code(tally, chance[:, parent])], axis=1)
    bits = -np.log2(chance)
    bits[:, :, 0] += np.log2(max(1, rare))
    return Model(languages, letter_of, context_of, bits.astype(np.float32))


def _best_rank(lang: np.ndarray, context: np.ndarray, n: np.ndarray, contexts: int) -> np.ndarray:
    """The rank of each context by frequency, in the language where it ranks highest."""
    pairs, place = np.unique(lang * contexts + context, return_inverse=True)
    of, context = np.divmod(pairs, contexts)
    order = np.lexsort((-np.bincount(place, n), of))
    rank = np.arange(len(pairs)) - np.searchsorted(of, of)
    best = np.full(contexts, len(pairs))
    np.minimum.at(best, context[order], rank)
    return best


def _tally(lang: np.ndarray, context: np.ndarray, letter: np.ndarray, n: np.ndarray, shape: tuple) -> np.ndarray:
    cell = (lang * shape[1] + context) * shape[2] + letter
    return np.bincount(cell, n, int(np.prod(shape))).reshape(shape)


def _code(tally: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of all letters in contexts with these counts, escaping to the shorter contexts."""
    total, kinds = tally.sum(axis=2, keepdims=True), (tally > 0).sum(axis=2, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(1, total + kinds), 1.0)
    left = np.where(tally > 0, 0.0, shorter)
    rest = left.sum(axis=2, keepdims=True)
    met = tally / np.maximum(1, total + kinds)
    return np.where(tally > 0, met, escape * left / np.maximum(rest, 1e-12)).clip(1e-9)


def predict(model: Model | None, text: Column) -> Column:
    """A column ``struct<lang: string, score: double>`` for a text column."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    spark = SparkSession.getActiveSession()
    # Each holds at most MOST_CELLS costs.
    tables, kept = [spark.sparkContext.broadcast(replace(model, others=[])), *model.others], TABLES_KEPT

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores, held, size = [], [], [], 0
            for text in [*texts, None]:
                if text is not None:
                    held.append(text)
                    size += len(text)
                if held and (text is None or size > BYTES_AT_ONCE):
                    found = classify(in_turn(tables, kept), held)
                    languages += found[0].tolist()
                    scores += found[1].tolist()
                    held, size = [], 0
            yield pd.DataFrame({"lang": languages, "score": scores})

    found = run(F.coalesce(text, F.lit("")))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def keep_identified(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` without those whose language cannot be told.

    Without a model every text with a letter stays: it has a language, if an unknown one.
    """
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predict(model, F.col("text"))["lang"] != UNDETERMINED)


def held_out() -> Column:
    """A fixed quarter of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = predict(learn(docs.where(~held_out())), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
