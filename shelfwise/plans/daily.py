"""The day's four table loads as one job, each reported on its own."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import funnel, pricing, stock
from shelfwise.session import work_dir
from shelfwise.sinks.publish import publish
from shelfwise.sources.tables import read_tables

REPORT = "load string, succeeded boolean, rows_out long, rows_held long, error string"


def refresh_price_book(spark: SparkSession, folder: str, root: str, as_of: dt.date | str) -> tuple[str, str]:
    """Publish the quarantined candidates and then the book; returns both versions."""
    prices, costs, book = read_tables(spark, folder, "price_list", "cost_files", "price_book")
    candidates = pricing.price_book_rows(prices, costs, as_of)
    held = publish(pricing.quarantined_candidates(candidates), f"{root}_quarantine")
    return publish(pricing.apply_candidates(book, candidates), root), held


def backfill_funnel(spark: SparkSession, folder: str, root: str, as_of: dt.date | str) -> tuple[str, str]:
    return funnel.publish_funnel_backfill(
        spark, *read_tables(spark, folder, "journey", "funnel_export"), root, f"{root}_quarantine"
    )


def daily_update(spark: SparkSession, folder: str, target: str, as_of: dt.date | str) -> DataFrame:
    """Publish all four tables below ``target``; one report row per load.

    A load that fails leaves its table's old version current and stops no other.
    """
    loads: dict[str, Callable] = {
        "price_book_refresh": refresh_price_book,
        "warehouse_snapshot_refresh": lambda *args: (stock.publish_warehouse_snapshot(*args), None),
        "store_snapshot_refresh": lambda *args: (stock.publish_store_snapshot(*args), None),
        "funnel_views_backfill": backfill_funnel,
    }
    report = []
    for name, load in loads.items():
        try:
            published, held = load(spark, folder, f"{target.rstrip('/')}/{name}", as_of)
            rows_held = spark.read.parquet(held).count() if held else 0
            report.append((name, True, spark.read.parquet(published).count(), rows_held, None))
        except Exception as error:
            report.append((name, False, None, None, f"{type(error).__name__}: {error}"))
    return spark.createDataFrame(report, REPORT)


def daily_update_job(spark: SparkSession, folder: str, as_of: dt.date | str) -> DataFrame:
    return daily_update(spark, folder, work_dir(spark, "daily-update"), as_of)
