"""Aggregation building blocks that stay partial (map-side) under hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its greatest value over the whole table.

    The maximum is an uncorrelated scalar subquery: Spark runs it first as a
    small partial aggregation and filters the scan with the single value.
    """
    newest = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == newest)


def sorted_distinct_array(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    keep_null: bool = False,
) -> DataFrame:
    """Per key, the distinct values of ``value`` as an ascending array.

    With ``keep_null`` one NULL is appended last when any row's value is NULL.
    ``collect_set`` merges map-side (each task sends one set per key, holding
    only its distinct values), so a hot key never ships its raw rows and the
    array holds no more than the key's distinct values.
    """
    return df.groupBy(*keys).agg(
        distinct_sorted(value, keep_null).alias(name)
    )


def distinct_sorted(value: Column, keep_null: bool = False) -> Column:
    """Aggregate: ascending distinct non-NULL values, plus one NULL last if asked."""
    values = F.array_sort(F.collect_set(value))
    if not keep_null:
        return values
    has_null = F.max(value.isNull())
    return F.when(has_null, F.array_append(values, F.lit(None))).otherwise(values)
