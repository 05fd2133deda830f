"""Shared query inputs, read from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog import products
from sizerun.catalog.attributes import with_brand
from sizerun.catalog.offers import get_latest_listings
from sizerun.catalog.size_rows import (
    SIZE_ROW_INPUTS,
    deduplicate_listings,
    assign_sales_ids_in_load_order,
)
from sizerun.sources.replay import land_feed_lines
from sizerun.sources.tables import read_table, repartition_if_needed
from sizerun.sources.workspace import new_folder


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw listings, including duplicates."""
    return read_table(spark, data_dir, "listings")


def read_repartitioned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw listings, repartitioning for expensive per-row work if there are few files."""
    return repartition_if_needed(listings(spark, data_dir))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of the live update feed."""
    return read_table(spark, data_dir, "listing_updates")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw JSON feed, repartitioning for parsing if there are few files."""
    return repartition_if_needed(read_table(spark, data_dir, "feed_lines"))


def restore_feed_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived raw JSON feed as files in a new directory and return its path."""
    feed_dir = new_folder(spark, "feed-files")
    land_feed_lines(feed_lines(spark, data_dir), feed_dir)
    return feed_dir


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the brand alias table."""
    return read_table(spark, data_dir, "brand_aliases")


def distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings and remove exact duplicates."""
    return deduplicate_listings(listings(spark, data_dir))


def load_branded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated listings with their canonical brand."""
    return with_brand(distinct(spark, data_dir), aliases(spark, data_dir))


def load_numbered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated, cleaned listings and assign each a range of `sales_id` values."""
    return assign_sales_ids_in_load_order(
        read_repartitioned_listings(spark, data_dir), aliases(spark, data_dir)
    )


def load_current_stock(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load the latest listing for each offer, then drop those with a null `available_size`."""
    latest_listings = get_latest_listings(
        listings(spark, data_dir), [*SIZE_ROW_INPUTS, *columns]
    )
    return latest_listings.filter(F.isnotnull("available_size"))


def product_offers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load the latest listing for each offer, with the product it belongs to."""
    return products.product_offers(
        listings(spark, data_dir), aliases(spark, data_dir), columns
    )
