"""Column expressions and small DataFrame steps that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, work_dir
from shelfwise.sources.tables import table_path

ROW = "__row"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table with the columns it has; extra columns are passed on."""
    return spark.read.parquet(table_path(folder, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty.

    ``lower`` is many times faster than ``translate`` and does the same for
    texts without multi-byte characters.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(translated)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder, so that later steps
    survive lost executors without computing it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def numbered(docs: DataFrame, from_files: bool = False) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row for good, and that column's name.

    Ids may repeat or be missing. With ``from_files``, ``docs`` are rows just as
    they stand in Parquet files, which are named by file and position; other
    rows are numbered and stored first.
    """
    name, taken = ROW, {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    if from_files:
        place = F.concat("_metadata.file_path", F.lit("#"), F.col("_metadata.row_index").cast("string"))
        return docs.withColumn(name, place), name
    path = work_dir(docs.sparkSession, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id().cast("string")).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name


def keep_rows(stored: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The ``numbered`` documents whose ``row`` is in the column ``ROW`` of ``kept``, without that name."""
    return stored.join(kept.select(F.col(ROW).alias(row)), row, "left_semi").drop(row)
