"""Prices that the marketplaces hold, rebuilt from the requests they accepted.

A reply with status 200 applies the items of its request at the time it was
sent, except the items it lists as errors. Everything here follows from those
applied items: the price each card has now, the price it had on a past day, what
a deeper discount did to orders, and which cards are out of line with the book.

Requests are not parsed back from JSON: items are the sheet rows with the
request number that ``repricing`` gives them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.cleaning import strict_int64
from shelfwise.operators.batching import with_batches
from shelfwise.operators.running import with_total_before
from shelfwise.plans.funnel import backfill_views
from shelfwise.plans.repricing import DISCOUNT_BATCH, discount_body, request_id, sale_number
from shelfwise.plans.responses import OK_STATUS
from shelfwise.sources.tables import read_tables

DAYS_COMPARED = 7


def discount_items(sheet: DataFrame, size: int = DISCOUNT_BATCH) -> DataFrame:
    """The items of all marketplace-A requests: ``request_id, position, card_id, price, discount, sale_price``."""
    return with_batches(sheet, ["source_file"], "row_no", size).select(
        F.lit("discount").alias("kind"),
        request_id("discount").alias("request_id"),
        "position",
        F.col("nm_id").cast("string").alias("card_id"),
        F.col("price").cast("double").alias("price"),
        "discount",
        F.lit(None).cast("double").alias("sale_price"),
    )


def sale_items(sheet: DataFrame) -> DataFrame:
    """The items of all marketplace-B requests, one request for each workbook."""
    return sheet.withColumn("batch", F.lit(1)).select(
        F.lit("sale").alias("kind"),
        request_id("sale").alias("request_id"),
        F.col("row_no").alias("position"),
        F.col("nm_id").alias("card_id"),
        "price",
        F.lit(None).cast("long").alias("discount"),
        F.when(F.col("sale_price") != "", sale_number(F.col("sale_price"))).alias("sale_price"),
    )


def applied_items(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Every item with the time at which a reply applied it; one row for each such reply."""
    errors = F.try_variant_get(F.try_parse_json("body"), "$.errors", "array<variant>")
    replies = responses.where(F.col("status") == OK_STATUS).select(
        "request_id", "sent_at", F.sha2(F.coalesce("body", F.lit("")), 256).alias("reply"), errors.alias("errors")
    )
    rejected = replies.where(F.col("request_id").startswith("sale:")).select(
        "request_id", "sent_at", "reply", F.explode("errors").alias("error")
    )
    rejected = rejected.select(
        "request_id", "sent_at", "reply", F.try_variant_get("error", "$.sku", "string").alias("card_id")
    ).distinct()
    sent = items.where(F.col("card_id").isNotNull() & F.col("price").isNotNull())
    times = replies.select("request_id", "sent_at", "reply").distinct()
    return (
        sent.join(times, "request_id")
        .join(rejected, ["request_id", "sent_at", "reply", "card_id"], "left_anti")
        .drop("reply")
    )


def last_item() -> Column:
    """The item applied last: by time, then by request, then by its place in the request."""
    return F.max(F.struct("sent_at", "request_id", "position", "price", "discount", "sale_price")).alias("last")


def live_card_prices(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Per marketplace and card, the values of the item applied last."""
    per_card = applied_items(items, responses).groupBy("kind", "card_id").agg(last_item())
    values = ("price", "discount", "sale_price", "request_id", "sent_at")
    return per_card.select("kind", "card_id", *(f"last.{name}" for name in values))


def results_by_price(facts: DataFrame, items: DataFrame, responses: DataFrame) -> DataFrame:
    """Views, clicks and orders of each card at every price and discount it has had.

    A price counts from the first midnight at or after its reply. Each card's
    prices, at most one a day, and its daily facts are put in order of date, and
    every fact takes the latest price before it.
    """
    # A microsecond less than a day later, the date is that of the next midnight.
    valid_from = F.to_date(F.col("sent_at") + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND"))
    prices = (
        applied_items(items, responses)
        .groupBy(F.col("card_id").alias("nm_id"), valid_from.alias("date"))
        .agg(last_item())
        .select("nm_id", "date", F.struct("last.price", "last.discount").alias("held"))
    )
    steps = prices.unionByName(facts.withColumn("fact", F.lit(True)), allowMissingColumns=True)
    in_order = Window.partitionBy("nm_id").orderBy("date", F.col("fact").asc_nulls_first())
    priced = steps.withColumn("held", F.last("held", ignorenulls=True).over(in_order)).where(
        F.col("fact") & F.col("held").isNotNull()
    )
    return priced.groupBy(
        "nm_id", F.col("held.price").cast("long").alias("price"), F.col("held.discount").alias("discount")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(F.sum(name).alias(name) for name in ("views", "clicks", "orders")),
    )


def discount_effect(items: DataFrame, responses: DataFrame, facts: DataFrame, days: int = DAYS_COMPARED) -> DataFrame:
    """Per discount, the facts of repriced cards in the days before and after the price was accepted.

    Every repricing is spread over its days, so facts are matched by card and
    date alone, and a fact counts for every repricing whose days hold it.
    """
    accepted = responses.where(F.col("status") == OK_STATUS).groupBy("request_id").agg(
        F.to_date(F.min("sent_at")).alias("day")
    )
    repricings = (
        items.where(F.col("card_id").isNotNull())
        .groupBy("request_id", "card_id")
        .agg(F.max(F.struct("position", "discount")).alias("last"))
        .join(accepted, "request_id")
        .groupBy("card_id", "day", F.col("last.discount").alias("discount"))
        .agg(F.count(F.lit(1)).alias("repricings"))
    )
    offsets = F.array(*(F.lit(i) for i in range(-days, days + 1) if i))
    spread = repricings.withColumn("offset", F.explode(offsets)).select(
        F.col("card_id").alias("nm_id"),
        F.date_add("day", F.col("offset")).alias("date"),
        "discount",
        "repricings",
        F.when(F.col("offset") < 0, "before").otherwise("after").alias("side"),
    )
    names = [f"{name}_{side}" for side in ("before", "after") for name in ("views", "clicks", "orders")]

    def total(name: str) -> Column:
        value, side = name.split("_")
        return F.sum(F.when(F.col("side") == side, F.col(value) * F.col("repricings"))).alias(name)

    sums = spread.join(facts, ["nm_id", "date"]).groupBy("discount").agg(*map(total, names))
    counts = repricings.groupBy("discount").agg(F.sum("repricings").alias("repricings"))
    none = {name: F.lit(None).cast("long") for name in names}
    both = counts.withColumns(none).unionByName(sums.withColumn("repricings", F.lit(None).cast("long")))
    return both.groupBy("discount").agg(
        F.sum("repricings").alias("repricings"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names),
    )


def price_sync_requests(
    cards: DataFrame, book: DataFrame, live: DataFrame, run_date: dt.date | str, size: int = DISCOUNT_BATCH
) -> DataFrame:
    """Marketplace-A requests for all cards that are not known to hold the book's price.

    The discount a card holds is sent along. Items are in ascending card order,
    cut into requests of ``size``. A book price of 0 means that it is unknown.
    """
    held = live.where("kind = 'discount'").select("card_id", F.col("price").alias("held"), "discount")
    wanted = book.where("price_retail > 0").select("mdc", F.col("price_retail").alias("price"))
    items = (
        cards.select(strict_int64("nm_id", "nm_id").alias("nm_id"), F.col("vendor_code").alias("mdc"))
        .distinct()
        .join(wanted, "mdc")
        .join(held, F.col("nm_id").cast("string") == F.col("card_id"), "left")
        .where(~F.col("price").cast("double").eqNullSafe(F.col("held")))
        .select("nm_id", "price", "discount")
    )
    placed = with_total_before(items, F.col("nm_id"), F.lit(1), "before").withColumn(
        "batch", (F.floor(F.col("before") / size) + 1).cast("long")
    )
    batches = placed.withColumn("source_file", F.lit(f"price_book/{run_date}")).groupBy("source_file", "batch")
    return discount_body(batches, order="nm_id")


# ---------------------------------------------------------------- jobs


def live_card_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    discounts, sales, responses = read_tables(spark, folder, "discount_sheet", "sale_sheet", "api_responses")
    return live_card_prices(discount_items(discounts).unionByName(sale_items(sales)), responses)


def results_by_price_job(spark: SparkSession, folder: str) -> DataFrame:
    sheet, responses, journey, export = read_tables(
        spark, folder, "discount_sheet", "api_responses", "journey", "funnel_export"
    )
    return results_by_price(backfill_views(journey, export), discount_items(sheet), responses)


def discount_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    sheet, responses, journey, export = read_tables(
        spark, folder, "discount_sheet", "api_responses", "journey", "funnel_export"
    )
    return discount_effect(discount_items(sheet), responses, backfill_views(journey, export))


def price_sync_requests_job(
    spark: SparkSession, folder: str, run_date: dt.date | str, size: int = DISCOUNT_BATCH
) -> DataFrame:
    cards, book, sheet, responses = read_tables(
        spark, folder, "cards", "price_book", "discount_sheet", "api_responses"
    )
    return price_sync_requests(cards, book, live_card_prices(discount_items(sheet), responses), run_date, size)
