"""Queries that profile and clean raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog import attributes, offers, size_rows
from sizerun.jobs.ingest import ingest_feed, validate_listings
from sizerun.operators.profiling import null_profile, summarize_deduplication
from sizerun.plans import inputs
from sizerun.schemas import LISTING_FIELDS
from sizerun.sources.json_feed import infer_schema
from sizerun.sources.workspace import new_folder


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed and return both the accepted records and quarantined malformed lines."""
    result = ingest_feed(inputs.feed_lines(spark, data_dir), new_folder(spark, "feed"))
    rows = result.accepted.unionByName(result.quarantined, allowMissingColumns=True)
    return rows.select(
        "line_id", "item_pos", "file_name", *LISTING_FIELDS, "corrupt_record"
    )


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON feed's schema, returning each key with its type and frequency."""
    return infer_schema(inputs.feed_lines(spark, data_dir))


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return null_profile(inputs.listings(spark, data_dir).drop("listing_id"))


def listing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw listings and count the occurrences of each."""
    return inputs.distinct(spark, data_dir)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings before and after removing exact duplicates."""
    return summarize_deduplication(inputs.distinct(spark, data_dir))


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid listings separately, and return each listing's validation result."""
    result = validate_listings(
        inputs.listings(spark, data_dir), new_folder(spark, "validation")
    )
    reasons = result.quarantined.select("listing_id", "reasons").unionByName(
        result.accepted.select("listing_id", F.lit("").alias("reasons"))
    )
    return reasons.select(
        "listing_id", (F.col("reasons") == "").alias("is_valid"), "reasons"
    )


def size_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode listings into one row per offered size, cleaned, parsed and flagged if in stock."""
    return size_rows.explode_size_tokens(
        inputs.read_repartitioned_listings(spark, data_dir)
    ).select(
        "listing_id",
        "size_pos",
        "raw_token",
        "size",
        "size_number",
        "size_letter",
        "is_available",
    )


def listing_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each listing's sizes that is in stock and the resulting status."""
    listings = inputs.listings(spark, data_dir).filter(F.isnotnull("total_sizes"))
    return attributes.with_availability(listings).select(
        "listing_id",
        "total_offered_items",
        "available_items",
        "availability_percentage",
        "status",
    )


def corrected_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's availability with the same cleaning applied to both size lists."""
    listings = inputs.read_repartitioned_listings(spark, data_dir).filter(
        F.isnotnull("total_sizes")
    )
    return attributes.with_corrected_availability(listings).select(
        "listing_id",
        "offered_sizes",
        "in_stock_sizes",
        "stray_sizes",
        "sold_out",
        "corrected_ratio",
        "corrected_status",
    )


def listing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's price, rating and review count (excluding outliers) as numbers."""
    parsed = attributes.with_measures(inputs.listings(spark, data_dir))
    return parsed.select("listing_id", *attributes.MEASURE_SOURCE_COLUMNS)


def brand_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to its canonical brand and sub-brand."""
    listings = inputs.listings(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    return attributes.with_brand(listings, aliases).select(
        "listing_id", "brand_key", "brand_name", "sub_brand_name", "is_mapped"
    )


def product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's category, as supplied or inferred from keywords in its name."""
    listings = inputs.listings(spark, data_dir).withColumn(
        "is_supplied", F.isnotnull("category")
    )
    return attributes.with_category(listings).select(
        "listing_id", "category", "is_supplied"
    )


def product_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's material or style, as supplied or inferred from name and description."""
    listings = inputs.read_repartitioned_listings(spark, data_dir)
    flagged = listings.withColumn("is_supplied", F.isnotnull("subcategory"))
    return attributes.with_subcategory(flagged).select(
        "listing_id", "subcategory", "is_supplied"
    )


def color_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing's colour to its colour family."""
    classified = attributes.with_color_group(inputs.listings(spark, data_dir))
    return classified.select("listing_id", "color", "color_group")


def catalog_size_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, classified and scored table of all offered sizes, with surrogate keys."""
    return size_rows.explode_size_rows(
        inputs.load_numbered_listings(spark, data_dir), keep=["listing_id"]
    )


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each offer, with its crawl count and first-seen time."""
    listings = inputs.listings(spark, data_dir)
    return offers.get_latest_listings(listings).join(
        offers.count_crawls(listings), "offer_id"
    )
