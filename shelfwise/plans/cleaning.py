"""Lookup tables of the cleaning rules over the values the extracts hold.

Each job lists every distinct raw value of a column with what the cleaning
rule makes of it, so a data steward can see at a glance which raw spellings
parse, which fall to NULL and which brands and price types come out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.cleaning import (
    normalize_sku,
    parse_money,
    parse_quantity,
    price_type_decode,
    zone_brand,
)
from shelfwise.sources.tables import read_table


def parse_money_table(price_list: DataFrame, cost_files: DataFrame) -> DataFrame:
    """Every distinct money text of prices and costs, NULL included, with its value."""
    texts = (
        price_list.select(F.col("Price").alias("text"))
        .unionByName(cost_files.select(F.col("CostRUB").alias("text")))
        .distinct()
    )
    return texts.select("text", parse_money("text").alias("money"))


def parse_quantity_table(warehouse_stock: DataFrame) -> DataFrame:
    """Every distinct quantity text of the warehouse stock, NULL included, with its value."""
    texts = (
        warehouse_stock.select(F.col("QuantityInPack").alias("text"))
        .unionByName(warehouse_stock.select(F.col("Total").alias("text")))
        .distinct()
    )
    return texts.select("text", parse_quantity("text").alias("quantity"))


def zone_brand_table(price_list: DataFrame) -> DataFrame:
    """Every distinct price zone, NULL included, with the brand it names."""
    zones = price_list.select(F.col("PriceZone").alias("zone")).distinct()
    return zones.select("zone", zone_brand("zone").alias("zone_brand"))


def price_type_table(price_list: DataFrame) -> DataFrame:
    """Every distinct price-change reason, NULL included, with its price type."""
    reasons = price_list.select(F.col("ReasonforPriceChange").alias("reason")).distinct()
    return reasons.select("reason", price_type_decode("reason").alias("price_type"))


def normalize_sku_table(price_list: DataFrame) -> DataFrame:
    """Every distinct non-NULL SKU spelling of the price rows with its fixed code."""
    skus = price_list.where(F.col("MDK").isNotNull()).select(F.col("MDK").alias("mdk")).distinct()
    return skus.select("mdk", normalize_sku("mdk").alias("mdc"))


def parse_money_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_money_table(
        read_table(spark, folder, "price_list"), read_table(spark, folder, "cost_files")
    )


def parse_quantity_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_quantity_table(read_table(spark, folder, "warehouse_stock"))


def zone_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    return zone_brand_table(read_table(spark, folder, "price_list"))


def price_type_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_type_table(read_table(spark, folder, "price_list"))


def normalize_sku_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_sku_table(read_table(spark, folder, "price_list"))
