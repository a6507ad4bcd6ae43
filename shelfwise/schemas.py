"""Declared schemas of the input extracts and the published tables.

Inputs are read with these schemas instead of inferring them, so a changed
extract fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE_LIST = _struct(
    ("MDK", StringType()),
    ("Brand", StringType()),
    ("Season", StringType()),
    ("Department", StringType()),
    ("Class", StringType()),
    ("Subclass", StringType()),
    ("Intake", StringType()),
    ("ReasonforPriceChange", StringType()),
    ("PriceZone", StringType()),
    ("Price", StringType()),
    ("PricesOnDate", DateType()),
)

COST_FILES = _struct(
    ("MDK", StringType()),
    ("CostRUB", StringType()),
    ("DateUP", DateType()),
)

WAREHOUSE_STOCK = _struct(
    ("Date", DateType()),
    ("Brand", StringType()),
    ("Season", StringType()),
    ("Department", StringType()),
    ("Class", StringType()),
    ("Subclass", StringType()),
    ("Collection", StringType()),
    ("Model", StringType()),
    ("MDK", StringType()),
    ("Article", StringType()),
    ("Barcode", StringType()),
    ("Nomenclature", StringType()),
    ("Intake", StringType()),
    ("Prepack", StringType()),
    ("QuantityInPack", StringType()),
    ("Total", StringType()),
)

STORE_BALANCES = _struct(
    ("MDK", StringType()),
    ("WarehouseNumber", StringType()),
    ("InitialStatus", LongType()),
    ("EndPeriod", TimestampNTZType()),
    ("LoadedAt", TimestampNTZType()),
)

CARDS = _struct(
    ("vendor_code", StringType()),
    ("nm_id", StringType()),
    ("imt_id", StringType()),
    ("updated_at", TimestampNTZType()),
)

JOURNEY = _struct(
    ("nm_id", StringType()),
    ("date", DateType()),
    ("views", LongType()),
    ("clicks", LongType()),
    ("orders", LongType()),
)

FUNNEL_EXPORT = _struct(
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("nm_id", StringType()),
    ("date", StringType()),
    ("views", LongType()),
    ("labels", StringType()),
)

DISCOUNT_SHEET = _struct(
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("mdc", StringType()),
    ("nm_id", LongType()),
    ("price", LongType()),
    ("discount", LongType()),
)

SALE_SHEET = _struct(
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("mdc", StringType()),
    ("nm_id", StringType()),
    ("price", DoubleType()),
    ("sale_price", StringType()),
)

PRICE_BOOK = _struct(
    ("mdc", StringType()),
    ("brand_name", StringType()),
    ("season_code", StringType()),
    ("department_name", StringType()),
    ("mainclass_name", StringType()),
    ("subclass_name", StringType()),
    ("intake", StringType()),
    ("price_type", StringType()),
    ("price_retail", LongType()),
    ("cost", MONEY),
)

API_RESPONSES = _struct(
    ("kind", StringType()),
    ("request_id", StringType()),
    ("sent_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

WAREHOUSE_SNAPSHOT = _struct(
    ("date", DateType()),
    ("brand", StringType()),
    ("season", StringType()),
    ("department", StringType()),
    ("class", StringType()),
    ("subclass", StringType()),
    ("collection", StringType()),
    ("model", StringType()),
    ("mdc", StringType()),
    ("article", StringType()),
    ("barcode", StringType()),
    ("nomenclature", StringType()),
    ("intake", StringType()),
    ("prepack", StringType()),
    ("quantity_in_pack", DoubleType()),
    ("total", DoubleType()),
)

STORE_SNAPSHOT = _struct(
    ("date", DateType()),
    ("mdc", StringType()),
    ("store_number", StringType()),
    ("eop_u", LongType()),
)

REQUESTS = _struct(
    ("kind", StringType()),
    ("request_id", StringType()),
    ("n_items", LongType()),
    ("body", StringType()),
)

RESPONSES = _struct(
    ("kind", StringType()),
    ("request_id", StringType()),
    ("sent_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

TABLES: dict[str, StructType] = {
    "price_list": PRICE_LIST,
    "cost_files": COST_FILES,
    "warehouse_stock": WAREHOUSE_STOCK,
    "store_balances": STORE_BALANCES,
    "cards": CARDS,
    "cards_next": CARDS,
    "journey": JOURNEY,
    "funnel_export": FUNNEL_EXPORT,
    "discount_sheet": DISCOUNT_SHEET,
    "sale_sheet": SALE_SHEET,
    "price_book": PRICE_BOOK,
    "api_responses": API_RESPONSES,
}
