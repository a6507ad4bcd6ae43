"""Exact row positions and fixed-size batches without a global sort.

A plain ``row_number`` over a whole group runs that group in one task, and
one workbook may hold a large share of all rows. Instead rows are cut into
blocks of consecutive order values; each block is numbered on its own (at
most ``block_rows`` rows per window partition), and a running sum over the
per-block counts, which are few, gives each block's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BLOCK_ROWS = 1 << 16


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    name: str = "position",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add each row's rank by ``order_col`` within its group, from 1.

    ``order_col`` must be a whole number unique within a group (a sheet row
    number), so a block of ``block_rows`` consecutive values holds at most
    that many rows.
    """
    group_cols = list(group_cols)
    blocked = df.withColumn("__block", F.floor(F.col(order_col) / F.lit(block_rows)))
    counts = blocked.groupBy(*group_cols, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy(*group_cols, "__block").orderBy(order_col)
    numbered = blocked.withColumn("__rank", F.row_number().over(within))
    return (
        numbered.join(offsets, on=[*group_cols, "__block"])
        .withColumn(name, (F.col("__offset") + F.col("__rank")).cast("long"))
        .drop("__block", "__rank", "__offset")
    )


def with_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    size: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``position`` and ``batch``: consecutive batches of ``size`` rows from 1."""
    if size < 1:
        raise ValueError("batch size must be at least 1")
    positioned = with_positions(df, group_cols, order_col, "position", block_rows)
    return positioned.withColumn(
        "batch", (F.floor((F.col("position") - 1) / F.lit(size)) + 1).cast("long")
    )


def ordered_values(order: str, value: str | Column) -> tuple:
    """Aggregate and extractor for values gathered in order: (agg column, array column)."""
    packed = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), (F.col(value) if isinstance(value, str) else value).alias("v"))))
    return packed, lambda c: F.transform(c, lambda x: x.getField("v"))
