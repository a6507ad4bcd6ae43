"""Parallel reads of the operational databases over JDBC.

A JDBC read without a partition column runs as one task holding one
connection. These readers split a table on a numeric or date column into
``num_partitions`` ranges, each read by its own task, and push filters and
column lists into the database's own SQL. ``num_partitions`` also caps the
number of concurrent connections the database sees.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """Where a table lives, and the column on which its read is split into ranges."""

    url: str
    table: str
    split_column: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, options: Mapping[str, str]
) -> tuple[object, object]:
    """The smallest and greatest value of ``column``, asked of the database in one query."""
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", probe)
        .load()
        .first()
    )
    return row["lo"], row["hi"]


def read_options(
    url: str,
    table: str,
    options: Mapping[str, str],
    partition_column: str | None = None,
    bounds: tuple[object, object] | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """The reader options for one table: split into ranges when bounds are known."""
    out = {**options, "url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column and bounds and None not in bounds:
        lo, hi = bounds
        out.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lo),
                "upperBound": str(hi),
                "numPartitions": str(num_partitions),
            }
        )
    return out


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    Without a partition column (or on an empty table) the read is a single
    task. Rows outside the probed bounds still land in the first or last
    range, so none are lost.
    """
    bounds = None
    if partition_column:
        bounds = column_bounds(spark, url, table, partition_column, options)
    opts = read_options(url, table, options, partition_column, bounds, num_partitions, fetch_size)
    return spark.read.format("jdbc").options(**opts).load()


def read_jdbc_tables(
    spark: SparkSession, tables: Mapping[str, JdbcTable], num_partitions: int = 8
) -> dict[str, DataFrame]:
    """Lazy DataFrames of tables that may live in different databases."""
    return {
        name: read_jdbc(spark, at.url, at.table, at.options, at.split_column, num_partitions)
        for name, at in tables.items()
    }
