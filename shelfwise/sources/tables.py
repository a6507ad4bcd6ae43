"""Reading the extracts as batch or streaming DataFrames with declared schemas.

A table lives at ``<folder>/<name>.parquet``, which may be one Parquet file or
a folder of Parquet files (as Spark writes them).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.operators.merge import require_columns
from shelfwise.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one extract with its declared schema, which the whole plan can rely on.

    Fails naming every declared column that the extract lacks; Spark would
    otherwise fill it with NULLs without a word.
    """
    declared, path = schema or TABLES[name], table_path(folder, name)
    require_columns(spark.read.parquet(path).columns, declared.names, f"table {name}")
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def stream_path(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream; new files are new input.

    A single Parquet file is streamed by watching its parent folder with a
    file-name filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        parent, base = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return stream_path(spark, table_path(folder, name), TABLES[name], max_files_per_trigger)
