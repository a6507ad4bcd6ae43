"""Sales-funnel backfill: overwrite daily views from workbook exports.

Export rows carry the workbook they came from and their sheet row, so "the
last row wins" is well defined: among rows with the same card and day, the
greatest (source_file, row_no). Rows whose date is not an exact
``yyyy-MM-dd`` calendar day are quarantined. Winners update existing facts
only; facts are never inserted.

Plan shape: winners come from one aggregation on (nm_id, date) that keeps
the greatest packed (source_file, row_no, views) per key with partial
combining; the update is one left join on the same key, which is unique on
both sides, so no key can skew it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.cleaning import iso_date
from shelfwise.operators.merge import update_matched
from shelfwise.sinks.publish import publish
from shelfwise.sources.tables import read_table

KEYS = ["nm_id", "date"]


def with_usable_date(export: DataFrame) -> DataFrame:
    """Export rows with ``day``: the date when it is an exact calendar day, else NULL."""
    return export.withColumn("day", iso_date("date"))


def quarantined_rows(export: DataFrame) -> DataFrame:
    """Export rows whose date cannot be read; they are never applied."""
    return (
        with_usable_date(export)
        .where(F.col("day").isNull())
        .select("source_file", "row_no", "nm_id", "date", "views")
    )


def winning_views(export: DataFrame) -> DataFrame:
    """Per (nm_id, date) of usable rows, the views of the greatest (source_file, row_no)."""
    usable = with_usable_date(export).where(F.col("day").isNotNull())
    latest = F.max(F.struct("source_file", "row_no", "views"))
    return usable.groupBy("nm_id", F.col("day").alias("date")).agg(
        latest.getField("views").alias("views")
    )


def superseded_rows(export: DataFrame) -> DataFrame:
    """Usable export rows that a later row for the same card and day overwrites.

    Each row comes with the winning file, row and views, so workbook owners
    can see which figures never reached the funnel.
    """
    usable = with_usable_date(export).where(F.col("day").isNotNull())
    winners = usable.groupBy("nm_id", "day").agg(
        F.max(F.struct("source_file", "row_no", "views")).alias("__win")
    )
    joined = usable.join(winners, on=["nm_id", "day"])
    lost = (F.col("source_file") != F.col("__win.source_file")) | (
        F.col("row_no") != F.col("__win.row_no")
    )
    return joined.where(lost).select(
        "source_file",
        "row_no",
        "nm_id",
        F.col("day").alias("date"),
        "views",
        F.col("__win.source_file").alias("winning_file"),
        F.col("__win.row_no").alias("winning_row_no"),
        F.col("__win.views").alias("winning_views"),
    )


def backfill_views(journey: DataFrame, export: DataFrame) -> DataFrame:
    """The funnel facts after overwriting views from the export; nothing is inserted.

    A winner's NULL views overwrite; ids match as exact text.
    """
    return update_matched(journey, winning_views(export), KEYS, ["views"])


def unmatched_rows(export: DataFrame, journey: DataFrame) -> DataFrame:
    """Usable export rows whose card and day match no fact, superseded rows included."""
    usable = with_usable_date(export).where(F.col("day").isNotNull())
    keys = journey.select(*KEYS)
    return usable.join(
        keys, on=[usable.nm_id == keys.nm_id, usable.day == keys.date], how="left_anti"
    ).select("source_file", "row_no", "nm_id", F.col("day").alias("date"), "views")


def changed_facts(journey: DataFrame, export: DataFrame) -> DataFrame:
    """Facts whose views the backfill changes, with views before and after."""
    winners = winning_views(export).withColumnRenamed("views", "new_views")
    joined = journey.join(winners, on=KEYS, how="inner")
    return joined.where(~F.col("views").eqNullSafe(F.col("new_views"))).select(
        "nm_id", "date", F.col("views").alias("old_views"), "new_views"
    )


def journey_gaps(facts: DataFrame) -> DataFrame:
    """Per card, each run of days missing between two days that have facts.

    ``lag`` over the card's days ordered by date (one shuffle on nm_id, a
    window partition holds one row per day of one card); a gap is reported
    as its first and last missing day and its length, not day by day.
    """
    days = facts.select("nm_id", "date").distinct()
    w = Window.partitionBy("nm_id").orderBy("date")
    with_prev = days.withColumn("__prev", F.lag("date").over(w))
    gaps = with_prev.where(F.datediff("date", "__prev") > 1)
    return gaps.select(
        "nm_id",
        F.date_add("__prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "__prev") - 1).cast("long").alias("missing_days"),
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Per day: cards and the sums of views, clicks and orders (NULL when all NULL)."""
    return facts.groupBy("date").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"),
    )


def card_conversion(facts: DataFrame) -> DataFrame:
    """Per card: days, total views, clicks and orders, and clicks per view."""
    per_card = facts.groupBy("nm_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"),
    )
    rate = F.when(F.col("views") != 0, F.col("clicks").cast("double") / F.col("views"))
    return per_card.withColumn("click_rate", rate)


def top_cards_by_views(journey: DataFrame, share: float = 0.001) -> DataFrame:
    """Cards drawing at least ``share`` of all views, with their view totals.

    Per-card sums combine map-side, and the grand total is a scalar
    subquery over the same scan, so no card's rows meet in one task. The
    totals are exact, which is within any error the estimate allows.
    """
    total = journey.agg(F.sum("views")).scalar()
    per_card = journey.groupBy("nm_id").agg(F.sum("views").alias("v"))
    # Compare in whole numbers (v * den >= total * num) so the boundary is exact.
    ratio = Fraction(str(share)).limit_denominator(10**9)
    threshold = F.col("v") * F.lit(ratio.denominator) >= total * F.lit(ratio.numerator)
    return per_card.where(threshold).select(
        "nm_id", F.col("v").cast("double").alias("views_est")
    )


def views_forecast(
    facts: DataFrame, horizon_days: int = 7, level_days: int = 14, season_days: int = 28
) -> DataFrame:
    """Daily views per card for the ``horizon_days`` after the history ends.

    The forecast is a level times a weekday factor. The level is the card's
    mean daily views over the last ``level_days`` days of the history; the
    weekday factor is the card's mean views on that weekday over the last
    ``season_days`` days divided by its mean over those days (1 when the card
    has no views on record). Days without a view count are skipped.

    Every card of the facts gets a forecast for every day. A card without
    counted days in the level window is forecast at its mean over the season
    window, or else over all its days; one that never had a count gets NULL.

    The facts are read once: a row per card and weekday holds all sums, and a
    card has at most seven of them.
    """
    last = facts.agg(F.max("date")).scalar()
    windows = {
        "level": F.col("date") > F.date_sub(last, level_days),
        "season": F.col("date") > F.date_sub(last, season_days),
        "ever": F.lit(True),
    }
    views = F.col("views").cast("double")
    per_weekday = facts.groupBy("nm_id", F.dayofweek("date").alias("weekday")).agg(
        *[F.sum(F.when(inside, views)).alias(f"{name}_views") for name, inside in windows.items()],
        *[F.count(F.when(inside, views)).alias(f"{name}_days") for name, inside in windows.items()],
    )

    def mean(name: str) -> Column:
        days = F.sum(f"{name}_days")
        return F.when(days > 0, F.sum(f"{name}_views") / days)

    weekday_mean = F.when(F.col("season_days") > 0, F.col("season_views") / F.col("season_days"))
    per_card = per_weekday.groupBy("nm_id").agg(
        F.coalesce(mean("level"), mean("season"), mean("ever")).alias("level"),
        mean("season").alias("season_mean"),
        F.map_from_entries(F.collect_list(F.struct("weekday", weekday_mean.alias("mean")))).alias("weekdays"),
    )
    days = per_card.select(
        "*", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("date")
    )
    on_weekday = F.try_element_at("weekdays", F.dayofweek("date"))
    factor = F.when(
        (F.col("season_mean") > 0) & on_weekday.isNotNull(), on_weekday / F.col("season_mean")
    ).otherwise(F.lit(1.0))
    return days.select("nm_id", "date", (F.col("level") * factor).alias("views_forecast"))


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "journey"), read_table(spark, folder, "funnel_export")


def funnel_views_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    journey, export = _inputs(spark, folder)
    return backfill_views(journey, export)


def publish_funnel_backfill(
    spark: SparkSession, journey: DataFrame, export: DataFrame, target_root: str, quarantine_root: str
) -> tuple[str, str]:
    """Write the quarantined rows and then the updated facts as new versions.

    The facts become current only when their write commits, so a failed run
    leaves the previous facts readable. They are partitioned by day, so a
    reader of one day or a range of days prunes the rest.
    """
    quarantine_path = publish(quarantined_rows(export), quarantine_root)
    facts_path = publish(backfill_views(journey, export), target_root, partition_by=["date"])
    return facts_path, quarantine_path


def funnel_export_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return superseded_rows(read_table(spark, folder, "funnel_export"))


def funnel_date_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined_rows(read_table(spark, folder, "funnel_export"))


def funnel_unmatched_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    journey, export = _inputs(spark, folder)
    return unmatched_rows(export, journey)


def funnel_changed_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    journey, export = _inputs(spark, folder)
    return changed_facts(journey, export)


def journey_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return journey_gaps(read_table(spark, folder, "journey"))


def journey_daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(funnel_views_backfill_job(spark, folder))


def card_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_conversion(funnel_views_backfill_job(spark, folder))


def approx_top_cards_by_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_cards_by_views(read_table(spark, folder, "journey"))


def views_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return views_forecast(funnel_views_backfill_job(spark, folder))

