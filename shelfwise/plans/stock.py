"""Warehouse and store stock snapshots, their history and stock reports.

Store balances are the largest input, and one SKU may hold a large share of
its rows. Every aggregation here is an ordinary ``sum``/``count`` that Spark
combines map-side before the shuffle, so a hot SKU contributes one partial
row per task, not its raw rows. The day filter compares the bare
``EndPeriod`` column with constants, so it reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.cleaning import parse_quantity
from shelfwise.operators.grouping import sorted_distinct_array
from shelfwise.operators.merge import conform_to, require_rows
from shelfwise.schemas import STORE_SNAPSHOT, WAREHOUSE_SNAPSHOT
from shelfwise.sinks.publish import publish
from shelfwise.sources.tables import read_table, read_tables


# Units that every store should have of each SKU it sells.
REPLENISH_TO = 10


def _day(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


# ---------------------------------------------------------------- store stock


def yesterday_balances(balances: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Balance rows whose period ended yesterday: [as_of - 1 day, as_of) at midnight."""
    day = _day(as_of)
    start = F.date_sub(day, 1).cast("timestamp_ntz")
    end = day.cast("timestamp_ntz")
    return balances.where((F.col("EndPeriod") >= start) & (F.col("EndPeriod") < end))


def _sum_per_store(rows: DataFrame, date: Column) -> DataFrame:
    return rows.groupBy(date.alias("date"), F.col("MDK").alias("mdc"),
                        F.col("WarehouseNumber").alias("store_number")).agg(
        F.sum("InitialStatus").alias("eop_u")
    )


def store_snapshot(balances: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Yesterday's units per SKU and store, stamped with the run date.

    NULL SKU or store is a group of its own; an all-NULL group sums to NULL.
    """
    return _sum_per_store(yesterday_balances(balances, as_of), _day(as_of)).select(
        "date", "mdc", "store_number", "eop_u"
    )


def store_stock_history(balances: DataFrame) -> DataFrame:
    """The daily store snapshot of every day the balances cover, in one pass.

    A balance row belongs to the snapshot taken the day after its period
    ended, so this equals ``store_snapshot`` run for every day, late rows
    included.
    """
    return _sum_per_store(balances, F.date_add(F.to_date("EndPeriod"), 1))


def store_stock_deltas(history: DataFrame) -> DataFrame:
    """Day-over-day change of each SKU's units in each store.

    ``lag`` over (mdc, store) ordered by date: one shuffle, and a window
    partition holds one row per day of that SKU in that store.
    """
    w = Window.partitionBy("mdc", "store_number").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev = F.when(prev_date == F.date_sub(F.col("date"), 1), F.lag("eop_u").over(w))
    return history.select(
        "date", "mdc", "store_number", "eop_u", prev.alias("prev_eop_u")
    ).withColumn("delta", F.col("eop_u") - F.col("prev_eop_u"))


def sku_store_totals(snapshot: DataFrame) -> DataFrame:
    """Per SKU: stores with a row, stores holding stock, and total units."""
    return snapshot.groupBy("mdc").agg(
        F.count("store_number").alias("stores"),
        F.count_if(F.col("eop_u") > 0).alias("stocked_stores"),
        F.sum("eop_u").alias("units"),
    )


def priced_stock_value(snapshot: DataFrame, price_book: DataFrame) -> DataFrame:
    """Per store: units, their value at book retail prices, and units with no price."""
    prices = price_book.select("mdc", "price_retail", F.lit(True).alias("__priced"))
    joined = snapshot.join(prices, on="mdc", how="left")
    priced = F.col("__priced").isNotNull()
    zero = F.lit(0).cast("long")
    return joined.groupBy("store_number").agg(
        F.coalesce(F.sum("eop_u"), zero).alias("units"),
        F.coalesce(
            F.sum(F.when(priced, F.col("eop_u") * F.col("price_retail"))), zero
        ).alias("retail_value"),
        F.coalesce(F.sum(F.when(~priced, F.col("eop_u"))), zero).alias("unpriced_units"),
    )


def late_balance_rows(balances: DataFrame) -> DataFrame:
    """Balance rows loaded more than 24 hours after their period ended."""
    late = balances.where(
        F.col("LoadedAt") > F.timestamp_add("HOUR", F.lit(24), F.col("EndPeriod"))
    )
    return late.select(
        F.col("MDK").alias("mdc"),
        F.col("WarehouseNumber").alias("store_number"),
        "InitialStatus",
        "EndPeriod",
        "LoadedAt",
        F.timestamp_diff("HOUR", F.col("EndPeriod"), F.col("LoadedAt")).alias("delay_hours"),
    )


def approx_distinct_skus_per_store(balances: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store, the estimated number of distinct SKUs it ever held a balance for.

    HyperLogLog++ sketches (16,384 registers at the default ``rsd``) merge
    map-side, so no (store, SKU) pair is ever shuffled; the relative standard
    deviation of about 0.8 % keeps a 5 % error six deviations away for every
    store.
    """
    return (
        balances.where(F.col("WarehouseNumber").isNotNull())
        .groupBy(F.col("WarehouseNumber").alias("store_number"))
        .agg(F.approx_count_distinct("MDK", rsd).cast("double").alias("skus"))
    )


def stockout_risk(
    history: DataFrame, price_book: DataFrame, horizon_days: int = 7, lookback_days: int = 28
) -> DataFrame:
    """Score each SKU and store for running out of stock within ``horizon_days``.

    Daily outflow is the mean fall in units between consecutive days over
    the last ``lookback_days`` of the history (rises are deliveries and count
    as no outflow). Days of cover = latest units / outflow. The score is
    ``1 - cover / horizon`` clipped to [0, 1]: 1 means out of stock already,
    0 means the stock lasts the horizon. ``retail_at_risk`` values the units
    the store is expected to miss within the horizon at book retail prices.

    Every SKU-store pair of the history has a row, scored from its latest
    balance, however old. If that balance is unknown, so are the score and
    the figures that follow from it.
    """
    latest_day = history.agg(F.max("date")).scalar()
    recent = F.col("date") > F.date_sub(latest_day, lookback_days)
    # A fall counts if both of its days lie in the window.
    seen = F.when(F.date_sub("date", 1) > F.date_sub(latest_day, lookback_days), F.col("delta"))
    fall = F.when(F.col("delta").isNotNull(), F.greatest(-F.col("delta"), F.lit(0)))
    # The deltas leave each pair's days in order, and the last one's running figures
    # cover them all. So a task needs no hash table of its pairs.
    by_day = Window.partitionBy("mdc", "store_number").orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_pair = (
        store_stock_deltas(history)
        .withColumn("delta", F.when(recent, seen))
        .select(
            "mdc",
            "store_number",
            F.when(F.col("date").isNotNull(), F.col("eop_u")).alias("units"),
            F.col("date").alias("last_date"),
            F.avg(fall).over(so_far).alias("daily_outflow"),
            F.count("delta").over(so_far).alias("observed_days"),
            F.lead(F.lit(True)).over(by_day).isNull().alias("__last"),
        )
        .where("__last")
    )
    cover = F.when(F.col("daily_outflow") > 0, F.col("units") / F.col("daily_outflow"))
    units = F.col("units")
    score = (
        F.when(units.isNull(), F.lit(None).cast("double"))
        .when(units <= 0, F.lit(1.0))
        .when(cover.isNull(), F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - cover / horizon_days)))
    )
    missing = F.coalesce(F.col("daily_outflow"), F.lit(0.0)) * horizon_days - units
    shortfall = F.when(units.isNotNull(), F.greatest(missing, F.lit(0.0)))
    scored = per_pair.select(
        "mdc",
        "store_number",
        "last_date",
        F.col("units"),
        F.col("daily_outflow"),
        cover.alias("days_of_cover"),
        score.alias("risk_score"),
        F.when(units.isNotNull(), (units <= 0) | F.coalesce(cover < horizon_days, F.lit(False))).alias(
            "stockout_within_horizon"
        ),
        shortfall.alias("expected_short_units"),
        "observed_days",
    )
    prices = price_book.select("mdc", "price_retail")
    return scored.join(prices, on="mdc", how="left").withColumn(
        "retail_at_risk", F.col("expected_short_units") * F.col("price_retail")
    )


def stock_cover_by_brand(risk: DataFrame, price_book: DataFrame) -> DataFrame:
    """Days of store stock cover per brand and season, from the per-store risk scores.

    Brand and season come from the price book; SKUs missing from it form a
    NULL group. ``days_of_cover`` is total units over total daily outflow
    (NULL without outflow); ``pairs_at_risk`` counts SKU-store pairs expected
    to run out within the horizon.
    """
    brands = price_book.select("mdc", "brand_name", "season_code")
    # Pairs are summed per SKU first: they far outnumber the SKUs that meet the book.
    per_sku = risk.groupBy("mdc").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("units").alias("units"),
        F.sum("daily_outflow").alias("daily_outflow"),
        F.count_if("stockout_within_horizon").alias("pairs_at_risk"),
    )
    per_brand = per_sku.join(brands, on="mdc", how="left").groupBy("brand_name", "season_code").agg(
        F.count_distinct("mdc").alias("skus"),
        F.sum("pairs").alias("pairs"),
        F.sum("units").alias("units"),
        F.sum("daily_outflow").alias("daily_outflow"),
        F.sum("pairs_at_risk").alias("pairs_at_risk"),
    )
    cover = F.when(F.col("daily_outflow") > 0, F.col("units") / F.col("daily_outflow"))
    return per_brand.withColumn("days_of_cover", cover)


# ---------------------------------------------------------------- warehouse stock

_WAREHOUSE_COLUMNS = {
    "brand": "Brand",
    "season": "Season",
    "department": "Department",
    "class": "Class",
    "subclass": "Subclass",
    "collection": "Collection",
    "model": "Model",
    "mdc": "MDK",
    "article": "Article",
    "barcode": "Barcode",
    "nomenclature": "Nomenclature",
    "intake": "Intake",
    "prepack": "Prepack",
}


def current_stock_rows(stock: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return stock.where(F.col("Date") >= _day(as_of))


def warehouse_snapshot(stock: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Warehouse rows dated today or later, quantities parsed, stamped with the run date."""
    return current_stock_rows(stock, as_of).select(
        _day(as_of).alias("date"),
        *[F.col(src).alias(dst) for dst, src in _WAREHOUSE_COLUMNS.items()],
        parse_quantity("QuantityInPack").alias("quantity_in_pack"),
        parse_quantity("Total").alias("total"),
    )


def warehouse_brand_totals(snapshot: DataFrame) -> DataFrame:
    """Per brand and season of the snapshot: rows, total units and unparsed totals."""
    return snapshot.groupBy("brand", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total").alias("total"),
        F.count_if(F.col("total").isNull()).alias("unparsed"),
    )


def barcode_conflicts(stock: DataFrame) -> DataFrame:
    """Barcodes the warehouse stock assigns to two or more SKUs, with those SKUs."""
    pairs = stock.where(F.col("Barcode").isNotNull() & F.col("MDK").isNotNull())
    arrays = sorted_distinct_array(pairs, ["Barcode"], F.col("MDK"), "skus")
    return arrays.where(F.size("skus") >= 2).select(F.col("Barcode").alias("barcode"), "skus")


def store_replenishment(stores: DataFrame, warehouse: DataFrame, target: int = REPLENISH_TO) -> DataFrame:
    """Units of each SKU to send to the stores below ``target``, scarce stock shared evenly.

    Every unit goes to the store that has the fewest by then, ties to the
    smallest store number. So the emptiest stores all rise to a common level,
    which follows from sums over the stores in order of stock, and what is left
    over gives the first of them one unit more. A SKU has at most one row for each
    store here, however large its history is.
    """
    low = stores.where("mdc is not null and store_number is not null and eop_u is not null").select(
        "mdc", "store_number", F.greatest("eop_u", F.lit(0)).alias("stock")
    )
    supply = warehouse.groupBy("mdc").agg(F.floor(F.sum("total")).cast("long").alias("supply"))
    in_order = Window.partitionBy("mdc").orderBy("stock", "store_number")
    per_sku, level_first = Window.partitionBy("mdc"), Window.partitionBy("mdc", "filled").orderBy("store_number")
    filled = (
        low.where(F.col("stock") < target)
        .join(supply, "mdc", "left")
        .withColumn("supply", F.greatest(F.coalesce("supply", F.lit(0)), F.lit(0)))
        # Stores are filled as long as the supply lifts all emptier ones to their stock.
        .withColumn("missing", F.row_number().over(in_order) * F.col("stock") - F.sum("stock").over(in_order))
        .withColumn("filled", F.col("missing") <= F.col("supply"))
        .withColumn("stores", F.count_if("filled").over(per_sku))
        .withColumn("units", F.col("supply") + F.sum(F.when(F.col("filled"), F.col("stock"))).over(per_sku))
    )
    level = F.least(F.lit(target), F.floor(F.col("units") / F.col("stores"))).cast("long")
    rest = F.when(F.col("level") < target, F.col("units") - F.col("level") * F.col("stores")).otherwise(0)
    extra = (F.row_number().over(level_first) <= F.col("rest")).cast("long")
    return (
        filled.withColumn("level", level)
        .withColumn("rest", rest)
        .withColumn("sent", F.when(F.col("filled"), F.col("level") - F.col("stock") + extra).otherwise(0))
        .select("mdc", "store_number", "stock", F.col("sent").cast("long").alias("units_to_send"))
    )


# ---------------------------------------------------------------- jobs


def store_snapshot_refresh_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Yesterday's store snapshot; fails when no balance row falls on yesterday."""
    balances = read_table(spark, folder, "store_balances")
    require_rows(yesterday_balances(balances, as_of), "store snapshot")
    return store_snapshot(balances, as_of)


def publish_store_snapshot(
    spark: SparkSession, folder: str, target_root: str, as_of: dt.date | str | None = None
) -> str:
    """Replace the published store snapshot in one step; returns the new version.

    Rows are aligned to the snapshot's declared columns and types first.
    """
    return publish(conform_to(store_snapshot_refresh_job(spark, folder, as_of), STORE_SNAPSHOT), target_root)


def store_stock_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_stock_history(read_table(spark, folder, "store_balances"))


def publish_store_history(spark: SparkSession, folder: str, target_root: str) -> str:
    """Publish the whole daily store history as a new version, partitioned by day.

    Partitioning by ``date`` lets readers of one day or a range of days
    prune every other day's files.
    """
    history = conform_to(store_stock_history_job(spark, folder), STORE_SNAPSHOT)
    return publish(history, target_root, partition_by=["date"])


def store_stock_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_stock_deltas(store_stock_history_job(spark, folder))


def sku_store_totals_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    return sku_store_totals(store_snapshot(read_table(spark, folder, "store_balances"), as_of))


def priced_stock_value_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    snapshot = store_snapshot(read_table(spark, folder, "store_balances"), as_of)
    return priced_stock_value(snapshot, read_table(spark, folder, "price_book"))


def late_balance_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_balance_rows(read_table(spark, folder, "store_balances"))


def approx_distinct_skus_per_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_skus_per_store(read_table(spark, folder, "store_balances"))


def stockout_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    history = store_stock_history_job(spark, folder)
    return stockout_risk(history, read_table(spark, folder, "price_book"))


def stock_cover_by_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    book = read_table(spark, folder, "price_book")
    return stock_cover_by_brand(stockout_risk(store_stock_history_job(spark, folder), book), book)


def warehouse_snapshot_refresh_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Today's warehouse snapshot; fails when no stock row is dated today or later."""
    stock = read_table(spark, folder, "warehouse_stock")
    require_rows(current_stock_rows(stock, as_of), "warehouse snapshot")
    return warehouse_snapshot(stock, as_of)


def publish_warehouse_snapshot(
    spark: SparkSession, folder: str, target_root: str, as_of: dt.date | str | None = None
) -> str:
    """Replace the published warehouse snapshot in one step; returns the new version.

    Rows are aligned to the snapshot's declared columns and types first.
    """
    snapshot = warehouse_snapshot_refresh_job(spark, folder, as_of)
    return publish(conform_to(snapshot, WAREHOUSE_SNAPSHOT), target_root)


def warehouse_brand_totals_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    stock = read_table(spark, folder, "warehouse_stock")
    return warehouse_brand_totals(warehouse_snapshot(stock, as_of))


def barcode_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return barcode_conflicts(read_table(spark, folder, "warehouse_stock"))


def store_replenishment_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None, target: int = REPLENISH_TO
) -> DataFrame:
    balances, stock = read_tables(spark, folder, "store_balances", "warehouse_stock")
    return store_replenishment(store_snapshot(balances, as_of), warehouse_snapshot(stock, as_of), target)
