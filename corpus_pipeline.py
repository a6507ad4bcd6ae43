"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with all their columns; the last returns the place of every piece in the
packed sequences. ``docs`` is always a table read from Parquet files. Stages are written to the cluster's shared folder, so a lost
executor or a restart never repeats more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.columns import read
from shelfwise.llm.exact_dedup import drop_copies
from shelfwise.llm.language_id import keep_identified, learn
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.simhash import drop_near_copies
from shelfwise.llm.words import tokenizer_path
from shelfwise.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without any letter."""
    return keep_identified(docs, learn(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for the case of A-Z."""
    return drop_copies(docs, from_files=True)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with nearly equal SimHash fingerprints."""
    return drop_near_copies(docs, from_files=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", deduplicate),
    ("near_dedup", deduplicate_near),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
