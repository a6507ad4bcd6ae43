"""Exact deduplication of documents that stays even under very large groups of copies.

Texts are combined three times, each time grouped by digest and whole text,
so that no two different texts are ever taken for copies:

1. every task combines the copies it reads;
2. the partial rows of a digest are merged within ``salts`` salted groups, so
   a text held by a third of all rows never meets in one task;
3. the few winners of the salts are merged into one row per text.

Every document then finds its group by digest. Only ids and digests take part
in that join, and Spark splits its hot keys.

Exactly one row of every group is kept: the one with the largest ``doc_id``, and
one of several such rows. A null ``doc_id`` loses against any other. Further columns
are kept, whatever their names.

Empty inputs give empty results. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import ROW, ascii_lower, cut, keep_rows, numbered, read

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(
    docs: DataFrame,
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per distinct text: ``digest, text, keep_id, group_size``.

    Texts are compared after lower-casing A-Z. ``keep_id`` is the largest id.
    """
    text = ascii_lower(F.col("text"))
    rows = docs.select(
        "doc_id",
        text.alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    salted = rows.groupBy(digest(F.col("text")).alias("digest"), "text", "salt").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def match_copies(
    docs: DataFrame,
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256,
    row: str | None = None,
) -> DataFrame:
    """One stored row per document: ``doc_id, digest, text_no, keep_id, group_size`` and ``ROW``.

    If different texts share a digest, ``text_no`` tells them apart and their
    documents are matched by whole text; with SHA-256 that is never needed.
    ``row`` is the column that names the documents' rows; without one they are
    numbered here.
    """
    groups = copy_groups(docs, salts, digest)
    per_digest = cut(
        groups.groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"),
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
        )
    )
    text = ascii_lower(F.col("text"))
    number = [F.col(row).alias(ROW)] if row else []
    ids = docs.select("doc_id", *number, digest(text).alias("digest"))
    alone = per_digest.where("texts = 1").select("digest", F.lit(0).cast("long").alias("text_no"), "keep_id", "group_size")
    found = ids.join(alone, "digest")
    shared = per_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        whole = docs.select("doc_id", *number, text.alias("text"), digest(text).alias("digest"))
        by_text = cut(
            groups.join(shared, "digest", "left_semi").withColumn("text_no", F.monotonically_increasing_id())
        )
        found = found.unionByName(whole.join(by_text, ["digest", "text"]).drop("text"))
    return cut(found if number else found.withColumn(ROW, F.monotonically_increasing_id()))


def winners(found: DataFrame) -> DataFrame:
    """The number of the row that stays, for every group of ``match_copies``."""
    best = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return best.groupBy("digest", "text_no").agg(F.min(ROW).alias(ROW)).select(ROW)


def find_copies(
    docs: DataFrame,
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``."""
    found = match_copies(docs, salts, digest)
    first = winners(found).withColumn("first", F.lit(True))
    return found.join(first, ROW, "left").select(
        "doc_id", "keep_id", "group_size", F.coalesce("first", F.lit(False)).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    ``from_files`` saves a copy of ``docs`` that are read from Parquet files as they are.
    """
    stored, row = numbered(docs, from_files)
    return keep_rows(stored, row, winners(match_copies(stored, row=row)))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    found = find_copies(read(spark, folder, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


EXACT_COPIES = """
WITH texts AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
