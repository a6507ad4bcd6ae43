"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def with_total_before(df: DataFrame, order: Column, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order``, 0 for the first.

    ``order`` must differ between rows. Rows are sorted by range and stored, so
    that each task adds up its own range; the ranges' sums, one row for each
    partition, are added up in order and broadcast.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(order).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("__range")
        .agg(F.sum(value).alias("__sum"))
        .select("__range", F.coalesce(F.sum("__sum").over(earlier.orderBy("__range")), F.lit(0)).alias("__offset"))
    )
    within = F.coalesce(F.sum(value).over(earlier.partitionBy("__range").orderBy(order)), F.lit(0))
    return (
        ranges.withColumn("__within", within)
        .join(F.broadcast(offsets), "__range")
        .withColumn(name, F.col("__offset") + F.col("__within"))
        .drop("__range", "__within", "__offset")
    )
