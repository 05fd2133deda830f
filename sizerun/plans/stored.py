"""Queries that maintain tables in the shared directory and track offer changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog import offers
from sizerun.catalog.brands import find_transitive_aliases
from sizerun.functions.availability import count_status
from sizerun.jobs.current_catalog import CurrentCatalog
from sizerun.jobs.feed_archive import FeedArchive
from sizerun.jobs.reclassify import LABEL_COLUMNS, ReclassifiedSizeRows
from sizerun.jobs.size_row_tables import AppendOnlySizeRows, DailySizeRows
from sizerun.plans import inputs
from sizerun.rules import SANCTION
from sizerun.sources.replay import split_into_deliveries, split_updates_into_deliveries
from sizerun.sources.tables import read_table, repartition_if_needed
from sizerun.sources.workspace import new_folder, write_table


def size_rows_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load size rows from the listings, append rows from the updates, and return the table."""
    aliases = inputs.aliases(spark, data_dir)
    table = AppendOnlySizeRows(spark, new_folder(spark, "size-rows"), aliases)
    table.load(inputs.listings(spark, data_dir))
    table.apply(inputs.updates(spark, data_dir))
    return table.read().select(
        "sales_id",
        "origin",
        "source_id",
        "size_pos",
        "retailer",
        "brand_name",
        "category",
        "size",
        "size_group",
        "is_available",
        "status",
        "warning_sanction",
    )


def daily_folder_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition size rows by crawl day, backfill the updates, and report changes per partition."""
    table = DailySizeRows(
        spark, new_folder(spark, "daily-rows"), inputs.aliases(spark, data_dir)
    )
    table.load(inputs.listings(spark, data_dir))
    table.apply(inputs.updates(spark, data_dir))
    is_backfilled = F.col("origin") == offers.FROM_UPDATES
    return (
        table.read()
        .groupBy("crawl_day")
        .agg(
            F.count_if(~is_backfilled).alias("rows_before"),
            F.count("*").alias("rows_after"),
            count_status(SANCTION, "warning_sanction").alias("sanctions_after"),
            F.bool_or(is_backfilled).alias("rewritten"),
        )
    )


def current_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each offer's latest listing, upsert each delivery of updates, and return the catalog."""
    catalog = CurrentCatalog(spark, new_folder(spark, "current-catalog"))
    catalog.load(inputs.listings(spark, data_dir))
    for delivery in split_updates_into_deliveries(
        inputs.updates(spark, data_dir), count=2
    ):
        catalog.apply(delivery)
    return catalog.read()


def catalog_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load size rows, apply transitive aliases and draft rules, and report each row's outcome."""
    listings = inputs.listings(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    drafts = read_table(spark, data_dir, "draft_rules")
    table = ReclassifiedSizeRows(spark, new_folder(spark, "reclassified-rows"))
    table.load(listings, aliases)
    table.apply(
        repartition_if_needed(listings),
        find_transitive_aliases(listings, aliases),
        drafts,
    )
    return table.revisions().select(
        "sales_id", "listing_id", "size", *LABEL_COLUMNS, "changed_columns", "outcome"
    )


def feed_typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON feed as a typed table and extract the offer, badge and shipping fields.

    Missing values and type mismatches, such as a quoted number, are returned as null.
    """
    archive = FeedArchive(spark, new_folder(spark, "feed-archive"))
    for delivery in split_into_deliveries(
        read_table(spark, data_dir, "feed_lines"), F.col("line_id"), 2
    ):
        archive.load(repartition_if_needed(delivery))
    badges = archive.value("badges").map_elements(lambda badge: badge.of_kind("string"))
    shipping = archive.value("shipping")
    return archive.read().select(
        "line_id",
        "item_pos",
        "file_name",
        archive.value("offer_id").of_kind("long").alias("offer_id"),
        archive.value("weight_g").number().alias("weight_g"),
        archive.value("on_promo").of_kind("boolean").alias("on_promo"),
        F.array_size(badges).alias("n_badges"),
        F.array_join(badges, ",").alias("badge_list"),
        shipping.member("days").of_kind("long").alias("shipping_days"),
        shipping.member("free").of_kind("boolean").alias("shipping_free"),
    )


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, removed or changed by the updates."""
    before = offers.latest_listing_versions(
        inputs.listings(spark, data_dir), offers.REPORTED_COLUMNS
    )
    updated = offers.latest_update_versions(
        inputs.updates(spark, data_dir), offers.REPORTED_COLUMNS
    )
    after = offers.resolve_current_versions(before.unionByName(updated)).filter(
        ~F.col("is_removed")
    )
    return offers.changes(before, after)


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each offer's name, list price and size range."""
    versions = offers.history(inputs.listings(spark, data_dir))
    return write_table(versions, new_folder(spark, "offer-history"))
