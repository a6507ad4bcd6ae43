"""Price book: cost loads, cleaned zone-1 price rows and the upsert by SKU.

The daily price book takes today's zone-1 price rows whose zone names the
row's own brand, attaches each SKU's top cost from the newest cost load,
cleans prices and SKU codes, and upserts the result by SKU into the existing
book. SKUs whose cleaned rows disagree are quarantined instead of applied.

Plan shape: the cost side is reduced to one row per SKU by a partial
aggregation (``max``) before the join, so a hot SKU never gathers its raw
rows in one task; AQE broadcasts it when its measured size is under the
broadcast threshold and sort-merge joins it otherwise. Filters on the price
scan (date, zone suffix, excluded SKUs) are pushed into Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.cleaning import (
    normalize_sku,
    parse_money,
    price_type_decode,
    truncate_to_long,
    zone_brand,
)
from shelfwise.operators.grouping import latest_rows, sorted_distinct_array
from shelfwise.operators.merge import upsert_supplied_columns, upsert_whole_row
from shelfwise.schemas import MONEY, PRICE_BOOK
from shelfwise.sources.tables import read_table

# The price zone whose rows feed the book, and SKUs never published.
ZONE_SUFFIX = "ПЗ1"
EXCLUDED_SKUS = ("YW607-01X",)

BOOK_COLUMNS = [f.name for f in PRICE_BOOK.fields]
_DESCRIPTIVE = {
    "mdc": "MDK",
    "brand_name": "Brand",
    "season_code": "Season",
    "department_name": "Department",
    "mainclass_name": "Class",
    "subclass_name": "Subclass",
    "intake": "Intake",
}


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


# ---------------------------------------------------------------- cost loads


def latest_cost_load(cost_files: DataFrame) -> DataFrame:
    """Every cost row of the newest load (one load date for the whole table)."""
    return latest_rows(cost_files, "DateUP")


def top_cost_per_sku(cost_files: DataFrame) -> DataFrame:
    """Per raw SKU text, the greatest cost text of the newest load and its value.

    Texts compare in code-point order, so ``950,00`` outranks ``1 200,00``
    as the warehouse ranks them; NULL only when every text is NULL.
    """
    top = latest_cost_load(cost_files).groupBy("MDK").agg(F.max("CostRUB").alias("CostRUB"))
    return top.select("MDK", "CostRUB", parse_money("CostRUB").alias("cost"))


def top_cost_numeric(cost_files: DataFrame) -> DataFrame:
    """Per raw SKU text, the numerically greatest parsable cost of the newest load."""
    return (
        latest_cost_load(cost_files)
        .groupBy("MDK")
        .agg(F.max(parse_money("CostRUB")).alias("cost"))
    )


def cost_load_history(cost_files: DataFrame) -> DataFrame:
    """Per cost load and raw SKU text, the greatest cost text and its value."""
    top = cost_files.groupBy("DateUP", "MDK").agg(F.max("CostRUB").alias("CostRUB"))
    return top.select("DateUP", "MDK", "CostRUB", parse_money("CostRUB").alias("cost"))


def cost_changes(cost_files: DataFrame) -> DataFrame:
    """Per raw SKU, each cost load whose top cost differs from the SKU's previous load.

    Built on ``cost_load_history`` (one row per load and SKU), so the window
    over a SKU holds one row per load it appears in. NULL costs compare as
    values; a SKU's first load is not a change.
    """
    history = cost_load_history(cost_files)
    w = Window.partitionBy("MDK").orderBy("DateUP")
    with_prev = history.select(
        "MDK",
        "DateUP",
        "cost",
        F.lag("DateUP").over(w).alias("prev_DateUP"),
        F.lag("cost").over(w).alias("prev_cost"),
    )
    return with_prev.where(
        F.col("prev_DateUP").isNotNull() & ~F.col("cost").eqNullSafe(F.col("prev_cost"))
    ).select("MDK", "DateUP", "prev_DateUP", "cost", "prev_cost")


def sku_costs(cost_files: DataFrame, cost_order: str = "raw") -> DataFrame:
    """``(MDK, cost)`` per raw SKU of the newest load, ranked as text or as number."""
    if cost_order == "raw":
        return top_cost_per_sku(cost_files).select("MDK", "cost")
    if cost_order == "numeric":
        return top_cost_numeric(cost_files)
    raise ValueError(f"cost_order must be 'raw' or 'numeric', not {cost_order!r}")


# ---------------------------------------------------------------- price rows


def own_zone_rows(price_list: DataFrame, excluded: Sequence[str] = EXCLUDED_SKUS) -> DataFrame:
    """Zone-1 price rows, of any date, whose zone names their own brand."""
    return price_list.where(
        F.col("PriceZone").endswith(ZONE_SUFFIX)
        & F.col("MDK").isNotNull()
        & ~F.col("MDK").isin(list(excluded))
    ).where(zone_brand("PriceZone") == F.col("Brand"))


def _zone_rows(
    price_list: DataFrame, since: Column, excluded: Sequence[str]
) -> DataFrame:
    """Own-brand zone-1 price rows dated ``since`` or later."""
    return own_zone_rows(price_list, excluded).where(F.col("PricesOnDate") >= since)


def _project(priced: DataFrame, *extra: Column) -> DataFrame:
    return priced.select(
        *[F.col(src).alias(dst) for dst, src in _DESCRIPTIVE.items()],
        price_type_decode("ReasonforPriceChange").alias("price_type"),
        parse_money("Price").alias("price"),
        F.col("cost"),
        *extra,
    )


def _clean(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.select(
        normalize_sku("mdc").alias("mdc"),
        *[F.col(c) for c in list(_DESCRIPTIVE)[1:]],
        F.col("price_type"),
        truncate_to_long("price").alias("price_retail"),
        F.coalesce(F.col("cost"), F.lit(0).cast(MONEY)).cast(MONEY).alias("cost"),
        *[F.col(c) for c in extra],
    )


def _projected_rows(
    price_list: DataFrame,
    costs: DataFrame,
    as_of: dt.date | str | None,
    excluded: Sequence[str],
    distinct: bool = True,
) -> DataFrame:
    """Distinct projected price rows before clean-up, with cost still nullable.

    ``has_cost_row`` tells whether the newest load holds the raw SKU at all;
    it depends on the raw SKU only, so it does not change which rows are
    distinct.
    """
    priced = _zone_rows(price_list, _as_of(as_of), excluded).join(
        costs.withColumn("has_cost_row", F.lit(True)), on="MDK", how="left"
    )
    has_cost = F.coalesce(F.col("has_cost_row"), F.lit(False)).alias("has_cost_row")
    projected = _project(priced, has_cost)
    return projected.distinct() if distinct else projected


def price_moves(price_list: DataFrame, excluded: Sequence[str] = EXCLUDED_SKUS) -> DataFrame:
    """Per SKU and zone-1 zone, each price date whose retail price differs from the previous one.

    Rows are those that feed the price book apart from the date filter. A
    day's price is the greatest truncated retail price among its rows (rows
    without a parsable price are left out); ``change`` is the difference to
    the previous priced day of the same SKU and zone.
    """
    priced = own_zone_rows(price_list, excluded).select(
        normalize_sku("MDK").alias("mdc"),
        F.col("PriceZone").alias("zone"),
        F.col("PricesOnDate").alias("date"),
        parse_money("Price").cast("long").alias("price"),
    ).where(F.col("price").isNotNull() & F.col("date").isNotNull())
    daily = priced.groupBy("mdc", "zone", "date").agg(F.max("price").alias("price"))
    w = Window.partitionBy("mdc", "zone").orderBy("date")
    moves = daily.select(
        "mdc",
        "zone",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        "price",
        F.lag("price").over(w).alias("prev_price"),
    )
    return moves.where(
        F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price"))
    ).withColumn("change", F.col("price") - F.col("prev_price"))


def price_zone_gaps(
    price_list: DataFrame,
    price_book: DataFrame,
    as_of: dt.date | str | None = None,
    excluded: Sequence[str] = EXCLUDED_SKUS,
) -> DataFrame:
    """Book SKUs with current price rows of which none can refresh the book.

    ``reason`` is ``no_zone1_row`` when none of the SKU's rows dated today or
    later is in zone 1, and ``other_brand_zone`` when its zone-1 rows all name
    another brand (or none); ``rows`` counts those rows. The book then keeps
    an older price for the SKU.
    """
    current = price_list.where(
        (F.col("PricesOnDate") >= _as_of(as_of))
        & F.col("MDK").isNotNull()
        & ~F.col("MDK").isin(list(excluded))
    )
    zone1 = F.coalesce(F.col("PriceZone").endswith(ZONE_SUFFIX), F.lit(False))
    feeds = zone1 & F.coalesce(zone_brand("PriceZone") == F.col("Brand"), F.lit(False))
    per_sku = current.groupBy(normalize_sku("MDK").alias("mdc")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(zone1).alias("__zone1"),
        F.max(feeds).alias("__feeds"),
    )
    gaps = per_sku.where(~F.col("__feeds")).join(price_book.select("mdc"), on="mdc", how="left_semi")
    reason = F.when(F.col("__zone1"), F.lit("other_brand_zone")).otherwise(F.lit("no_zone1_row"))
    return gaps.select("mdc", reason.alias("reason"), "rows")


def price_book_rows(
    price_list: DataFrame,
    cost_files: DataFrame,
    as_of: dt.date | str | None = None,
    excluded: Sequence[str] = EXCLUDED_SKUS,
    cost_order: str = "raw",
) -> DataFrame:
    """Today's cleaned zone-1 price rows with their top cost, before any upsert.

    Rows repeated after projection count once; rows that only become equal
    after the SKU letter fix both stay, as the warehouse query leaves them.
    """
    rows = _projected_rows(price_list, sku_costs(cost_files, cost_order), as_of, excluded)
    return _clean(rows)


def rows_with_costs(
    price_list: DataFrame,
    costs: DataFrame,
    as_of: dt.date | str | None = None,
    excluded: Sequence[str] = EXCLUDED_SKUS,
) -> DataFrame:
    """``price_book_rows`` with the per-SKU costs ``(MDK, cost)`` already computed."""
    return _clean(_projected_rows(price_list, costs, as_of, excluded))


def price_book_candidates(
    price_list: DataFrame,
    cost_files: DataFrame,
    as_of: dt.date | str | None = None,
    excluded: Sequence[str] = EXCLUDED_SKUS,
) -> DataFrame:
    """The cleaned price rows as upsert candidates, repeats not yet removed.

    The upsert compares each SKU's lowest and highest candidate, which
    repeats do not change, so the de-duplicating shuffle is left out.
    """
    rows = _projected_rows(price_list, sku_costs(cost_files), as_of, excluded, distinct=False)
    return _clean(rows)


def missing_cost_skus(
    price_list: DataFrame,
    cost_files: DataFrame,
    as_of: dt.date | str | None = None,
    excluded: Sequence[str] = EXCLUDED_SKUS,
) -> DataFrame:
    """SKUs of today's price rows whose cost came out missing, with the reason.

    ``no_cost_row`` when the newest load lacks the raw SKU, ``unparsed_cost``
    when its top cost text does not parse; the first wins for a mixed SKU.
    """
    rows = _projected_rows(price_list, sku_costs(cost_files), as_of, excluded)
    return (
        rows.where(F.col("cost").isNull())
        .select(
            normalize_sku("mdc").alias("mdc"),
            F.when(F.col("has_cost_row"), F.lit("unparsed_cost"))
            .otherwise(F.lit("no_cost_row"))
            .alias("reason"),
        )
        .groupBy("mdc")
        .agg(F.min("reason").alias("reason"))
    )


def price_book_repeated_skus(candidates: DataFrame) -> DataFrame:
    """SKUs whose cleaned rows hold two or more different rows, with their count."""
    return (
        candidates.distinct()
        .groupBy("mdc")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def sku_lookalike_collisions(price_list: DataFrame, cost_files: DataFrame) -> DataFrame:
    """Normalized SKU codes reached by two or more different raw spellings."""
    spellings = (
        price_list.select(F.col("MDK"))
        .unionByName(cost_files.select("MDK"))
        .where(F.col("MDK").isNotNull())
        .distinct()
        .withColumn("mdc", normalize_sku("MDK"))
    )
    arrays = sorted_distinct_array(spellings, ["mdc"], F.col("MDK"), "spellings")
    return arrays.where(F.size("spellings") >= 2).select("mdc", "spellings")


# ---------------------------------------------------------------- the upsert


def _split_candidates(candidates: DataFrame) -> DataFrame:
    """Per SKU, the lowest and highest candidate row: equal means one variant.

    ``min``/``max`` over the packed row are ordinary partial aggregates, so
    the check costs one shuffle on ``mdc`` whatever the number of rows.
    """
    packed = F.struct(*[F.col(c) for c in BOOK_COLUMNS])
    return candidates.groupBy("mdc").agg(
        F.min(packed).alias("__lo"), F.max(packed).alias("__hi")
    )


def quarantined_candidates(candidates: DataFrame) -> DataFrame:
    """Candidate rows of SKUs whose candidates disagree; none of them is applied."""
    split = _split_candidates(candidates).where(~F.col("__lo").eqNullSafe(F.col("__hi")))
    return candidates.distinct().join(split.select("mdc"), on="mdc", how="left_semi")


def apply_candidates(book: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert the single-variant candidates by ``mdc`` into ``book``.

    A quarantined SKU keeps its book row (or stays absent); nothing is
    deleted; a NULL candidate value overwrites.
    """
    split = _split_candidates(candidates)
    accepted = split.where(F.col("__lo").eqNullSafe(F.col("__hi"))).select(
        "mdc", *[F.col("__lo").getField(c).alias(c) for c in BOOK_COLUMNS if c != "mdc"]
    )
    return upsert_whole_row(book.select(*BOOK_COLUMNS), accepted, ["mdc"], unique_source=True)


def price_book_refresh(
    price_list: DataFrame,
    cost_files: DataFrame,
    price_book: DataFrame,
    as_of: dt.date | str | None = None,
    excluded: Sequence[str] = EXCLUDED_SKUS,
) -> DataFrame:
    """The price book after today's upsert of cleaned price rows by SKU.

    Running it again on its own output with the same inputs gives the same
    table.
    """
    candidates = price_book_candidates(price_list, cost_files, as_of, excluded)
    return apply_candidates(price_book, candidates)


def price_book_changes(book: DataFrame, refreshed: DataFrame) -> DataFrame:
    """SKUs a refresh inserts, deletes or changes, with old and new price and cost.

    One full outer join on ``mdc`` (unique on both sides); a row counts as
    changed when any column differs, NULLs compared as values.
    """
    old = book.select(*BOOK_COLUMNS, F.lit(True).alias("__old"))
    new = refreshed.select(*BOOK_COLUMNS, F.lit(True).alias("__new"))
    joined = old.alias("o").join(new.alias("n"), on="mdc", how="full_outer")
    same = F.col("o.__old").isNotNull() & F.col("n.__new").isNotNull()
    for c in BOOK_COLUMNS[1:]:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (
        F.when(F.col("o.__old").isNull(), F.lit("insert"))
        .when(F.col("n.__new").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return joined.where(~same).select(
        "mdc",
        change.alias("change"),
        F.col("o.price_retail").alias("old_price_retail"),
        F.col("n.price_retail").alias("new_price_retail"),
        F.col("o.cost").alias("old_cost"),
        F.col("n.cost").alias("new_cost"),
    )


def price_book_replay(
    price_list: DataFrame,
    cost_files: DataFrame,
    price_book: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    excluded: Sequence[str] = EXCLUDED_SKUS,
) -> DataFrame:
    """The book as daily refreshes from ``start`` to ``end`` would have left it.

    Only the date filter changes from day to day, and it only drops rows as
    the day advances. So for each SKU, give each distinct candidate the
    latest price date among its rows (``seen``): on day D the candidates are
    those seen on or after D. The last day with exactly one candidate is
    ``min(seen of the newest, end)`` provided the runner-up was seen before
    that day, and its value is the newest candidate. One pass replaces the
    day-by-day loop, however long the range.
    """
    start_c, end_c = F.lit(start).cast("date"), F.lit(end).cast("date")
    priced = _zone_rows(price_list, start_c, excluded).join(
        sku_costs(cost_files), on="MDK", how="left"
    )
    cleaned = _clean(_project(priced, F.col("PricesOnDate").alias("__seen_on")), "__seen_on")
    seen = cleaned.groupBy(*BOOK_COLUMNS).agg(F.max("__seen_on").alias("__seen"))
    rank = Window.partitionBy("mdc").orderBy(F.col("__seen").desc())
    top2 = seen.withColumn("__rank", F.row_number().over(rank)).where(F.col("__rank") <= 2)
    per_sku = top2.groupBy("mdc").agg(
        F.max(F.when(F.col("__rank") == 1, F.struct(*[F.col(c) for c in BOOK_COLUMNS]))).alias(
            "__row"
        ),
        F.max(F.when(F.col("__rank") == 1, F.col("__seen"))).alias("__first"),
        F.max(F.when(F.col("__rank") == 2, F.col("__seen"))).alias("__second"),
    )
    last_day = F.least(F.col("__first"), end_c)
    applied = per_sku.where(
        F.col("__second").isNull() | (F.col("__second") < last_day)
    ).select("mdc", *[F.col("__row").getField(c).alias(c) for c in BOOK_COLUMNS if c != "mdc"])
    return upsert_whole_row(price_book.select(*BOOK_COLUMNS), applied, ["mdc"], unique_source=True)


def price_book_price_patch(price_book: DataFrame, discount_sheet: DataFrame) -> DataFrame:
    """Set ``price_retail`` from discount workbooks, touching no other column.

    Per SKU the row with the greatest (source_file, row_no) wins, NULL price
    included; SKUs new to the book are inserted with NULL elsewhere.
    """
    source = discount_sheet.where(F.col("mdc").isNotNull()).select(
        "mdc", F.col("price").alias("price_retail"), "source_file", "row_no"
    )
    return upsert_supplied_columns(
        price_book.select(*BOOK_COLUMNS), source, ["mdc"], order_by=["source_file", "row_no"]
    )


def discount_vs_book(price_book: DataFrame, discount_sheet: DataFrame) -> DataFrame:
    """Per SKU of the discount workbooks, the winning sheet price against the book's price.

    The winning row is the one a price patch would apply (greatest
    (source_file, row_no)); ``book_price`` is NULL for SKUs the book lacks and
    ``difference`` is NULL when either price is.
    """
    winners = (
        discount_sheet.where(F.col("mdc").isNotNull())
        .groupBy("mdc")
        .agg(F.max(F.struct("source_file", "row_no", "price")).alias("__win"))
        .select(
            "mdc",
            F.col("__win.price").alias("sheet_price"),
            F.col("__win.source_file").alias("source_file"),
            F.col("__win.row_no").alias("row_no"),
        )
    )
    book = price_book.select("mdc", F.col("price_retail").alias("book_price"))
    return winners.join(book, on="mdc", how="left").select(
        "mdc",
        "book_price",
        "sheet_price",
        (F.col("sheet_price") - F.col("book_price")).alias("difference"),
        "source_file",
        "row_no",
    )


def unlisted_priced_skus(price_book: DataFrame, cards: DataFrame) -> DataFrame:
    """Price-book SKUs that no marketplace card carries as its vendor code."""
    listed = cards.select(F.col("vendor_code").alias("mdc")).distinct()
    return price_book.join(listed, on="mdc", how="left_anti").select(
        "mdc", "brand_name", "price_retail"
    )


def card_price_coverage(
    price_book: DataFrame, cards: DataFrame, discount_sheet: DataFrame
) -> DataFrame:
    """Per brand: book SKUs, those with a marketplace card, with a discount row, with both.

    SKUs match as exact text. Cards and discount rows are reduced to their
    distinct SKU codes before the joins, so a hot SKU adds one row per side.
    """
    carded = cards.select(F.col("vendor_code").alias("mdc")).distinct().withColumn("__card", F.lit(True))
    listed = (
        discount_sheet.where(F.col("mdc").isNotNull())
        .select("mdc")
        .distinct()
        .withColumn("__sheet", F.lit(True))
    )
    book = price_book.select("mdc", "brand_name")
    flags = book.join(carded, on="mdc", how="left").join(listed, on="mdc", how="left")
    has_card = F.col("__card").isNotNull()
    has_sheet = F.col("__sheet").isNotNull()
    per_brand = flags.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(has_card).alias("with_card"),
        F.count_if(has_sheet).alias("with_discount_row"),
        F.count_if(has_card & has_sheet).alias("with_both"),
    )
    return per_brand.withColumn(
        "card_share", F.col("with_card").cast("double") / F.col("skus").cast("double")
    )


def approx_price_quantiles_by_brand(price_book: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per brand, the approximate median and 90th percentile of retail price.

    ``percentile_approx`` keeps a mergeable sketch per brand, so a brand of
    any size costs one partial aggregation; rank error is about 1/accuracy.
    """
    q = F.percentile_approx(F.col("price_retail").cast("double"), [0.5, 0.9], accuracy)
    return price_book.groupBy("brand_name").agg(q.alias("__q")).select(
        "brand_name",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
    )


def price_book_margins(price_book: DataFrame) -> DataFrame:
    """Per brand and season: SKUs, SKUs with a cost, weighted margin and SKUs sold below cost.

    Only rows with a positive retail price and a positive cost count towards
    the margin: ``margin = 1 - sum(cost) / sum(price_retail)`` over them
    (NULL when there are none). Totals are exact decimals.
    """
    costed = (F.col("price_retail") > 0) & (F.col("cost") > 0)
    wide = "decimal(38,2)"
    per_brand = price_book.groupBy("brand_name", "season_code").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(costed).alias("costed_skus"),
        F.sum(F.when(costed, F.col("price_retail"))).cast(wide).alias("retail_total"),
        F.sum(F.when(costed, F.col("cost"))).cast(wide).alias("cost_total"),
        F.count_if(costed & (F.col("price_retail") < F.col("cost"))).alias("below_cost_skus"),
    )
    margin = 1 - F.col("cost_total").cast("double") / F.col("retail_total").cast("double")
    return per_brand.withColumn("margin", F.when(F.col("retail_total") > 0, margin))


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def latest_cost_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_cost_load(read_table(spark, folder, "cost_files"))


def top_cost_per_sku_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_cost_per_sku(read_table(spark, folder, "cost_files"))


def top_cost_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_cost_numeric(read_table(spark, folder, "cost_files"))


def cost_load_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return cost_load_history(read_table(spark, folder, "cost_files"))


def price_zone_gaps_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    price_list, book = _tables(spark, folder, "price_list", "price_book")
    return price_zone_gaps(price_list, book, as_of)


def price_moves_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_moves(read_table(spark, folder, "price_list"))


def cost_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return cost_changes(read_table(spark, folder, "cost_files"))


def price_book_rows_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None, cost_order: str = "raw"
) -> DataFrame:
    price_list, cost_files = _tables(spark, folder, "price_list", "cost_files")
    return price_book_rows(price_list, cost_files, as_of, cost_order=cost_order)


def missing_cost_skus_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    price_list, cost_files = _tables(spark, folder, "price_list", "cost_files")
    return missing_cost_skus(price_list, cost_files, as_of)


def price_book_repeated_skus_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    price_list, cost_files = _tables(spark, folder, "price_list", "cost_files")
    return price_book_repeated_skus(price_book_rows(price_list, cost_files, as_of))


def sku_lookalike_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    price_list, cost_files = _tables(spark, folder, "price_list", "cost_files")
    return sku_lookalike_collisions(price_list, cost_files)


def price_book_refresh_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    price_list, cost_files, book = _tables(spark, folder, "price_list", "cost_files", "price_book")
    return price_book_refresh(price_list, cost_files, book, as_of)


def price_book_quarantine_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    price_list, cost_files = _tables(spark, folder, "price_list", "cost_files")
    return quarantined_candidates(price_book_rows(price_list, cost_files, as_of))


def price_book_replay_job(
    spark: SparkSession, folder: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    price_list, cost_files, book = _tables(spark, folder, "price_list", "cost_files", "price_book")
    return price_book_replay(price_list, cost_files, book, start, end)


def price_book_changes_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """What today's refresh would change in the price book, for review before publishing."""
    price_list, cost_files, book = _tables(spark, folder, "price_list", "cost_files", "price_book")
    return price_book_changes(book, price_book_refresh(price_list, cost_files, book, as_of))


def price_book_price_patch_job(spark: SparkSession, folder: str) -> DataFrame:
    book, sheet = _tables(spark, folder, "price_book", "discount_sheet")
    return price_book_price_patch(book, sheet)


def discount_vs_book_job(spark: SparkSession, folder: str) -> DataFrame:
    book, sheet = _tables(spark, folder, "price_book", "discount_sheet")
    return discount_vs_book(book, sheet)


def unlisted_priced_skus_job(spark: SparkSession, folder: str) -> DataFrame:
    book, cards = _tables(spark, folder, "price_book", "cards")
    return unlisted_priced_skus(book, cards)


def price_book_margins_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_book_margins(read_table(spark, folder, "price_book"))


def card_price_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    book, cards, sheet = _tables(spark, folder, "price_book", "cards", "discount_sheet")
    return card_price_coverage(book, cards, sheet)


def approx_price_quantiles_by_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_brand(read_table(spark, folder, "price_book"))
