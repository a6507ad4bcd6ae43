"""What the shop knows about each marketplace card, side by side, and which cards earn most."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.running import with_total_before
from shelfwise.plans.funnel import backfill_views
from shelfwise.plans.pricing import price_book_refresh
from shelfwise.plans.stock import sku_store_totals, store_snapshot, warehouse_snapshot
from shelfwise.sources.tables import read_tables

# Cards that bring the first 80 per cent of revenue are class A, those up to 95 class B.
CLASS_LIMITS = {"A": 80, "B": 95}
RECENT_DAYS = 7


def revenue_classes(cards: DataFrame, journey: DataFrame, book: DataFrame) -> DataFrame:
    """Cards in classes A, B and C by their share of revenue, at current prices.

    A card's class depends on the revenue of all cards that earn more. Revenue
    is first summed up per value, so cards that earn the same share a class, and
    the values are added up range by range.
    """
    orders = journey.groupBy("nm_id").agg(F.sum("orders").alias("orders"))
    earned = (
        cards.select("nm_id", F.col("vendor_code").alias("mdc"))
        .distinct()
        .join(book.select("mdc", "price_retail"), "mdc")
        .join(orders, "nm_id", "left")
        .select("nm_id", F.coalesce("orders", F.lit(0)).alias("orders"), "price_retail")
        .withColumn("revenue", F.col("orders") * F.col("price_retail"))
        .drop("price_retail")
    )
    values = earned.groupBy("revenue").agg(F.sum(F.col("revenue").cast("decimal(38,0)")).alias("together"))
    ahead = with_total_before(values, F.desc("revenue"), F.col("together"), "ahead").select("revenue", "ahead")
    total = earned.agg(F.sum(F.col("revenue").cast("decimal(38,0)")).alias("total"))
    label = F.lit("C")
    for name, share in reversed(CLASS_LIMITS.items()):
        label = F.when(100 * F.col("ahead") < share * F.col("total"), name).otherwise(label)
    # The total is a single row.
    return earned.join(ahead.join(F.broadcast(total)), "revenue").select(
        "nm_id", "orders", "revenue", label.alias("revenue_class")
    )


def repricing_base(
    cards: DataFrame,
    book: DataFrame,
    stores: DataFrame,
    warehouse: DataFrame,
    facts: DataFrame,
    as_of: dt.date | str,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Each card with its price, cost, stock and the funnel figures of the last days.

    Every side is summed up per SKU or card before it is joined, so cards that
    share a SKU each show its full figures. What is not known is NULL.
    """
    day = F.lit(as_of).cast("date")
    recent = facts.where((F.col("date") >= F.date_sub(day, days)) & (F.col("date") < day))
    figures = ("views", "clicks", "orders")
    return (
        cards.select("nm_id", F.col("vendor_code").alias("mdc"))
        .distinct()
        .join(book.select("mdc", "price_retail", "cost"), "mdc", "left")
        .join(sku_store_totals(stores).select("mdc", F.col("units").alias("store_units")), "mdc", "left")
        .join(warehouse.groupBy("mdc").agg(F.sum("total").alias("warehouse_units")), "mdc", "left")
        .join(recent.groupBy("nm_id").agg(*(F.sum(name).alias(name) for name in figures)), "nm_id", "left")
        .select("nm_id", "mdc", "price_retail", "cost", "store_units", "warehouse_units", *figures)
    )


# ---------------------------------------------------------------- jobs


def revenue_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_classes(*read_tables(spark, folder, "cards", "journey", "price_book"))


def repricing_base_job(spark: SparkSession, folder: str, as_of: dt.date | str) -> DataFrame:
    cards, prices, costs, book, balances, stock, journey, export = read_tables(
        spark, folder, "cards", "price_list", "cost_files", "price_book",
        "store_balances", "warehouse_stock", "journey", "funnel_export",
    )
    return repricing_base(
        cards,
        price_book_refresh(prices, costs, book, as_of),
        store_snapshot(balances, as_of),
        warehouse_snapshot(stock, as_of),
        backfill_views(journey, export),
        as_of,
    )
