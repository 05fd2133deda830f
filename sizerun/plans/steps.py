"""Queries that expose the input and output of each catalog job step, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sizerun.catalog import attributes, star
from sizerun.catalog.size_rows import explode_size_rows, size_rows, explode_size_tokens
from sizerun.functions import sizes, text
from sizerun.plans import inputs
from sizerun.rules import NOT_BRA, SIZE_GROUPS
from sizerun.sources import json_feed

_TOKEN_COLUMNS = ("listing_id", "size_pos", "size")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON feed records in which each key is null or missing."""
    return json_feed.null_counts(inputs.feed_lines(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the JSON feed records, ignoring formatting, and count the occurrences of each."""
    return json_feed.parse_distinct_records(inputs.feed_lines(spark, data_dir))


def split_size_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both size lists into raw tokens, one row per token."""
    size_lists = inputs.listings(spark, data_dir).unpivot(
        "listing_id", ["total_sizes", "available_size"], "list_name", "size_list"
    )
    tokens = F.posexplode(sizes.raw_tokens("size_list")).alias("size_pos", "raw_token")
    return size_lists.select("listing_id", "list_name", tokens)


def explode_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the offered sizes into one row per token."""
    return _tokens(spark, data_dir).select("listing_id", "size_pos", "raw_token")


def clean_size_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offered size token before and after cleaning."""
    return _tokens(spark, data_dir).select(
        "listing_id", "size_pos", "raw_token", "size"
    )


def parse_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cleaned size into its numeric and letter components."""
    return _tokens(spark, data_dir).select(
        *_TOKEN_COLUMNS, "size_number", "size_letter"
    )


def size_available_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each cleaned size appears in the list of available sizes."""
    return _tokens(spark, data_dir).select(*_TOKEN_COLUMNS, "is_available")


def non_bra_size_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out letter sizes and panty sizes."""
    is_not_bra = sizes.has_size_in(F.col("size"), [NOT_BRA])
    return _tokens(spark, data_dir).filter(~is_not_bra).select(*_TOKEN_COLUMNS)


def size_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned size with its size group, including sizes that the filters drop."""
    return _tokens(spark, data_dir).select(*_TOKEN_COLUMNS, "size_group")


def known_size_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the sizes classified as Small, Medium, Large or Extra Large."""
    is_known = sizes.has_size_in(F.col("size"), SIZE_GROUPS)
    return size_group(spark, data_dir).filter(is_known)


def category_size_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known sizes, excluding dress sizes on bra listings."""
    rows = size_rows(inputs.read_repartitioned_listings(spark, data_dir))
    return rows.select("listing_id", "category", "size")


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listing's offered and available sizes."""
    return _load_listings_with_availability(spark, data_dir).select(
        "listing_id", "total_offered_items", "available_items"
    )


def availability_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each listing's sizes that is in stock."""
    return _load_listings_with_availability(spark, data_dir).select(
        "listing_id", "availability_percentage"
    )


def availability_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's availability ratio and the resulting status."""
    return _load_listings_with_availability(spark, data_dir).select(
        "listing_id", "availability_percentage", "status"
    )


def extra_large_sanction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size row's listing status and derived sanction label (Extra Large rows only)."""
    return size_rows(inputs.read_repartitioned_listings(spark, data_dir)).select(
        "listing_id", "size", "size_group", "status", "warning_sanction"
    )


def review_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review count and its parsed value, with outlier values discarded."""
    return inputs.listings(spark, data_dir).select(
        "listing_id",
        F.col("review_count").alias("raw_review_count"),
        attributes.parse_measures()["review_count"].alias("review_count"),
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three measures and two counts to their fact table types."""
    return attributes.with_measures(
        _load_listings_with_availability(spark, data_dir)
    ).select(
        "listing_id",
        *attributes.MEASURE_SOURCE_COLUMNS,
        "total_offered_items",
        "available_items"
    )


def brand_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw brand name and its normalized lookup key."""
    lookup_key = text.brand_key("brand_name").alias("brand_key")
    return inputs.listings(spark, data_dir).select(
        "listing_id", "brand_name", lookup_key
    )


def brand_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct brand spelling with its alias lookup result and row count."""
    grouped_by_brand = _load_listings_with_brand(spark, data_dir).groupBy(
        "brand_key", "brand_name", "sub_brand_name", "is_mapped"
    )
    return grouped_by_brand.agg(F.count("*").alias("n_rows"))


def flatten_brand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listing's alias lookup result into the product dimension's two brand columns."""
    return _load_listings_with_brand(spark, data_dir).select(
        "listing_id", "brand_name", "sub_brand_name"
    )


def optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON feed record's category and subcategory, or null where the key is missing."""
    columns = ("page_url", "product_name", "category", "subcategory")
    feed_schema = json_feed.infer_struct_type(inputs.feed_lines(spark, data_dir))
    schema = StructType(
        [feed_schema[name] for name in columns if name in feed_schema.names]
    )
    feed = json_feed.read_feed(
        spark, inputs.restore_feed_files(spark, data_dir), schema
    )
    return attributes.with_optional_columns(feed)


def join_size_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the separators in both size lists to commas without whitespace."""
    return inputs.listings(spark, data_dir).select(
        "listing_id",
        sizes.normalize_separators("total_sizes").alias("total_sizes"),
        sizes.normalize_separators("available_size").alias("available_size"),
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size row's four surrogate keys, with its source listing and position."""
    rows = explode_size_rows(
        inputs.load_numbered_listings(spark, data_dir), keep=["listing_id"]
    )
    keys = ("sales_id", *star.DIMENSION_KEYS.values())
    return star.with_row_keys(rows).select("listing_id", "size_pos", *keys)


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_size_tokens(inputs.read_repartitioned_listings(spark, data_dir))


def _load_listings_with_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = inputs.listings(spark, data_dir).filter(F.isnotnull("total_sizes"))
    return attributes.with_availability(listings)


def _load_listings_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributes.with_brand(
        inputs.listings(spark, data_dir), inputs.aliases(spark, data_dir)
    )
