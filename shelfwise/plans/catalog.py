"""Marketplace card consolidation: split models, id checks and card groups.

A product model (the SKU code up to its first '-') should list all its cards
in one marketplace bundle. These jobs find models spread over several
bundles, build the merge request that moves all their cards into one, and
report the ids and bundles that would get in the way.

Per-model arrays are built with ``collect_set``, which combines map-side:
each task sends one set of distinct values per model, so a model holding a
large share of the cards never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.cleaning import is_int64_text, model_code, strict_int64
from shelfwise.operators.components import connected_components
from shelfwise.operators.grouping import distinct_sorted
from shelfwise.sources.tables import read_table, read_tables


def typed_cards(cards: DataFrame) -> DataFrame:
    """Cards with their model code and ids as longs; a bad id fails the job."""
    return cards.select(
        model_code("vendor_code").alias("md"),
        F.col("vendor_code"),
        strict_int64("nm_id", "nm_id").alias("nm_id"),
        strict_int64("imt_id", "imt_id").alias("bundle_id"),
    )


def split_models(cards: DataFrame) -> DataFrame:
    """Models whose cards sit in more than one bundle, with their ids.

    ``bundle_ids`` is ascending with one NULL appended when some card has no
    bundle; ``total_mdc`` counts rows, repeated rows included.
    """
    per_model = typed_cards(cards).groupBy("md").agg(
        F.count(F.lit(1)).alias("total_mdc"),
        distinct_sorted(F.col("bundle_id"), keep_null=True).alias("bundle_ids"),
        distinct_sorted(F.col("vendor_code")).alias("vendor_codes"),
        distinct_sorted(F.col("nm_id")).alias("nm_ids"),
    )
    bundle_count = F.size(F.array_compact("bundle_ids")).cast("long")
    return per_model.select(
        "md",
        bundle_count.alias("bundle_count"),
        "total_mdc",
        "bundle_ids",
        "vendor_codes",
        "nm_ids",
    ).where(F.col("bundle_count") > 1)


def card_id_check(cards: DataFrame) -> DataFrame:
    """Card rows whose nm_id is missing or not an integer, or whose bundle id is not one.

    An empty result means the consolidation can run.
    """
    bad_nm = F.col("nm_id").isNull() | ~is_int64_text("nm_id")
    bad_imt = F.col("imt_id").isNotNull() & ~is_int64_text("imt_id")
    return cards.where(bad_nm | bad_imt).select("vendor_code", "nm_id", "imt_id")


def bundle_mixed_models(cards: DataFrame) -> DataFrame:
    """Bundles holding cards of two or more models, with those models."""
    per_bundle = (
        typed_cards(cards)
        .where(F.col("bundle_id").isNotNull())
        .groupBy(F.col("bundle_id").alias("imt_id"))
        .agg(distinct_sorted(F.col("md")).alias("models"))
    )
    return per_bundle.where(F.size("models") >= 2).select(
        "imt_id", F.size("models").cast("long").alias("model_count"), "models"
    )


def merge_requests(models: DataFrame) -> DataFrame:
    """One merge request per split model: move all its cards into its smallest bundle.

    ``nmIDs`` lists every card of the model, those already in the target
    bundle too. Building requests sends nothing; ``request_id`` is stable
    across runs so delivery can skip requests that already succeeded.
    """
    body = F.to_json(
        F.struct(
            F.array_min("bundle_ids").alias("targetIMT"),
            F.col("nm_ids").alias("nmIDs"),
        )
    )
    return models.select(
        F.lit("merge").alias("kind"),
        F.concat(F.lit("merge:"), F.col("md")).alias("request_id"),
        F.size("nm_ids").cast("long").alias("n_items"),
        body.alias("body"),
    )


def merge_outcome(models: DataFrame, next_cards: DataFrame) -> DataFrame:
    """Per merge request, how many of its cards sit in the target bundle in a later card extract.

    A request whose cards are not all there has ``merged`` false, so that it can
    be sent again; ``absent`` counts cards that the later extract lacks.
    """
    wanted = models.select(
        F.concat(F.lit("merge:"), F.col("md")).alias("request_id"),
        F.array_min("bundle_ids").alias("target_imt"),
        F.explode("nm_ids").alias("nm_id"),
    )
    later = typed_cards(next_cards).select("nm_id", "bundle_id", F.lit(True).alias("present")).distinct()
    per_card = (
        wanted.join(later, "nm_id", "left")
        .groupBy("request_id", "target_imt", "nm_id")
        .agg(
            F.coalesce(F.bool_or(F.col("bundle_id") == F.col("target_imt")), F.lit(False)).alias("moved"),
            F.coalesce(F.bool_or("present"), F.lit(False)).alias("present"),
        )
    )
    counts = per_card.groupBy("request_id", "target_imt").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count_if("moved").alias("in_target"),
        F.count_if(~F.col("present")).alias("absent"),
    )
    return counts.withColumn("merged", F.col("in_target") == F.col("n_cards"))


def merge_preview(cards: DataFrame) -> DataFrame:
    """Each card a merge request would move: its model, the bundle it leaves and the target.

    Models are those of ``split_models``; the target is the model's smallest
    bundle. Cards already in the target stay out; a card without a bundle
    moves from NULL. Per model only the target and the bundle count are
    aggregated (no arrays), then joined back to the model's cards.
    """
    typed = typed_cards(cards).select("md", "nm_id", "bundle_id").distinct()
    targets = (
        typed.groupBy("md")
        .agg(
            F.min("bundle_id").alias("to_bundle"),
            F.count_distinct("bundle_id").alias("__bundles"),
        )
        .where(F.col("__bundles") > 1)
        .select("md", "to_bundle")
    )
    moves = typed.join(targets, on="md")
    return moves.where(~F.col("bundle_id").eqNullSafe(F.col("to_bundle"))).select(
        "md", "nm_id", F.col("bundle_id").alias("from_bundle"), "to_bundle"
    )


def card_groups(cards: DataFrame) -> DataFrame:
    """Cards linked through shared models and shared bundles, however long the chain.

    All cards of a model are linked, so each model is first collapsed into
    one node, named by its smallest card id. Bundles then link models: each
    bundle links its models to its smallest model (one edge per model and
    bundle, never all pairs), and the connected components of that much
    smaller model graph are the groups. ``group_id`` is the smallest card id
    of a group, which is the smallest model id of its component.
    """
    typed = typed_cards(cards).select("nm_id", "md", "bundle_id").distinct()
    model_ids = typed.groupBy("md").agg(F.min("nm_id").alias("model_id"))
    placed = typed.join(model_ids, on="md")
    in_bundles = placed.where(F.col("bundle_id").isNotNull()).select("bundle_id", "model_id").distinct()
    smallest = in_bundles.groupBy("bundle_id").agg(F.min("model_id").alias("v"))
    edges = in_bundles.join(smallest, on="bundle_id").select(F.col("model_id").alias("u"), "v")
    labels = connected_components(model_ids.select(F.col("model_id").alias("id")), edges)
    grouped = placed.select("nm_id", "model_id").distinct().join(
        labels.withColumnRenamed("id", "model_id"), on="model_id"
    )
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, on="component").select(
        "nm_id", F.col("component").alias("group_id"), "group_size"
    )


def split_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_models(read_table(spark, folder, "cards"))


def card_id_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_id_check(read_table(spark, folder, "cards"))


def bundle_mixed_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return bundle_mixed_models(read_table(spark, folder, "cards"))


def card_merge_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_requests(split_models(read_table(spark, folder, "cards")))


def bundle_merge_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_preview(read_table(spark, folder, "cards"))


def card_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_groups(read_table(spark, folder, "cards"))


def merge_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    cards, later = read_tables(spark, folder, "cards", "cards_next")
    return merge_outcome(split_models(cards), later)
