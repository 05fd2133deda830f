"""Explode listings into one row per offered size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog import attributes
from sizerun.functions import sizes
from sizerun.functions.availability import offered_list, stocked_sizes
from sizerun.functions.text import row_digest
from sizerun.operators.arrays import explode_column
from sizerun.operators.joins import filter_new_keys, join_and_deduplicate
from sizerun.operators.ordering import Ordering, RunningSum
from sizerun.operators.profiling import deduplicate_with_counts
from sizerun.rules import (
    BRAS,
    DEFAULT_RULES,
    EXTRA_LARGE,
    OK,
    SIZE_GROUPS,
    CatalogRules,
)
from sizerun.sources.workspace import materialize

# Raw columns that determine a listing's size rows.
SIZE_ROW_INPUTS = ("product_name", "category", "total_sizes", "available_size")

# Schema of a size row after `sales_id` is assigned.
SIZE_ROW_TYPES = {
    "size_pos": "int",
    "sales_id": "bigint",
    "brand_name": "string",
    "sub_brand_name": "string",
    "color": "string",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "retailer": "string",
    "size": "string",
    "size_number": "int",
    "size_letter": "string",
    "size_group": "string",
    "color_group": "string",
    "is_available": "int",
    "sales_amount": "float",
    "rating": "float",
    "review_count": "float",
    "total_offered_items": "int",
    "available_items": "int",
    "availability_percentage": "float",
    "status": "string",
    "warning_sanction": "string",
    "total_sizes": "string",
    "available_size": "string",
}


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate raw listings, keeping the lowest `listing_id` and adding a `copies` count."""
    return deduplicate_with_counts(listings, "listing_id")


def explode_size_tokens(listings: DataFrame) -> DataFrame:
    """Explode `total_sizes` into one row per token, without filtering any sizes.

    Adds `size_pos`, `raw_token`, the cleaned `size`, `size_number`, `size_letter`, `size_group`
    and `is_available`.
    """
    tokens = (
        listings.withColumns(
            {"_sizes": F.split(offered_list(), ","), "_stock": stocked_sizes()}
        )
        .select(
            "*",
            F.posexplode(sizes.raw_tokens("total_sizes")).alias(
                "size_pos", "raw_token"
            ),
        )
        .withColumn("size", F.get("_sizes", "size_pos"))
    )
    return _with_size_attributes(tokens, DEFAULT_RULES).drop("_sizes")


def with_eligible_sizes(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Fill `category`, and add two cleaned size lists: `offered_list` and `eligible_list`.

    Dress sizes are blanked in `eligible_list` when the category is band-sized or null.
    """
    offered_sizes = F.col("offered_list")
    band_sizes = F.col("eligible_list")
    # Compare the lists first to short-circuit the category rules for most listings, unless a
    # downstream report needs the category.
    all_eligible = (offered_sizes == band_sizes) | ~F.col("category").isin(
        *rules.band_sized_categories
    )
    return (
        listings.withColumn("offered_list", offered_list(rules))
        .withColumn(
            "eligible_list", sizes.blank_sizes(offered_sizes, rules.dress_sizes)
        )
        .transform(attributes.with_category, rules)
        .withColumn(
            "eligible_list", F.when(all_eligible, offered_sizes).otherwise(band_sizes)
        )
    )


def size_rows(
    listings: DataFrame,
    rules: CatalogRules = DEFAULT_RULES,
    groups: Sequence[str] = SIZE_GROUPS,
    repeats: bool = True,
) -> DataFrame:
    """Explode listings into size rows without assigning sales IDs. No shuffle is needed.

    Each row has its listing's columns, category and availability, plus `size`, `size_number`,
    `size_letter`, `size_group`, `is_available` and `warning_sanction`.

    Args:
        listings: Batch or streaming DataFrame of listings with raw size lists.
        rules: Classification and scoring rules.
        groups: Size groups to include. Other sizes are filtered out before the explode.
        repeats: Whether to keep duplicate sizes within a listing.
    """
    if set(groups) < set(SIZE_GROUPS):
        # Spark pushes this filter below deduplication, so non-matching listings aren't shuffled.
        listings = listings.filter(
            sizes.has_size_in(offered_list(rules), groups, rules)
        )
    selected_sizes = sizes.sizes_in_groups(F.col("eligible_list"), groups, rules)
    rows = (
        attributes.with_availability(with_eligible_sizes(listings, rules), rules)
        .withColumn("_stock", stocked_sizes(rules))
        .withColumn(
            "size",
            F.explode(selected_sizes if repeats else F.array_distinct(selected_sizes)),
        )
        .transform(_with_size_attributes, rules)
    )
    if len(groups) == 1:
        # A literal avoids computing the group and lets Spark constant-fold later filters on it.
        rows = rows.withColumn("size_group", F.lit(groups[0]))
    return _with_warning_sanction(rows).drop("offered_list", "eligible_list")


def extra_large_bra_rows(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the Extra Large bra size rows, which are the rows subject to sanctions."""
    return size_rows(
        attributes.filter_by_category(listings, BRAS, rules), rules, [EXTRA_LARGE]
    )


def extra_large_bra_listings(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings that have `extra_large_bra_rows`, for listing-level reports.

    Adds availability and two arrays of distinct sizes: `xl_offered` and its out-of-stock subset,
    `xl_missing`. Sizes are not exploded into rows, so no re-aggregation is needed.
    """
    has_xl_size = sizes.has_size_in(offered_list(rules), [EXTRA_LARGE], rules)
    xl_offered = F.array_distinct(
        sizes.sizes_in_groups(F.col("eligible_list"), [EXTRA_LARGE], rules)
    )
    in_stock_sizes = F.coalesce(stocked_sizes(rules), F.array())
    return (
        with_eligible_sizes(
            attributes.filter_by_category(listings, BRAS, rules).filter(has_xl_size),
            rules,
        )
        .transform(attributes.with_availability, rules)
        # Exploding a single-element array stops Spark from re-evaluating the list in the filter.
        .withColumn("xl_offered", F.explode(F.array(xl_offered)))
        .filter(F.size("xl_offered") > 0)
        .withColumn("xl_missing", F.array_except("xl_offered", in_stock_sizes))
        .drop("offered_list", "eligible_list")
    )


def is_extra_large_bra() -> Column:
    """Check whether a size row is an Extra Large bra size, as in `extra_large_bra_rows`."""
    return (F.col("category") == BRAS) & (F.col("size_group") == EXTRA_LARGE)


def size_group_counts(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count each listing's size rows by size group without exploding its sizes.

    Adds category, availability and `group_counts`, an array with one struct of `size_group`,
    `n_rows` and `available_rows` per group.
    """

    def count_sizes(group_sizes: Column, group: Column) -> Column:
        available_sizes = F.filter(
            group_sizes, lambda size: F.array_contains("_stock", size)
        )
        return F.struct(
            group.alias("size_group"),
            F.size(group_sizes).alias("n_rows"),
            F.size(available_sizes).alias("available_rows"),
        )

    eligible_sizes = F.col("eligible_list")
    sizes_by_group = F.array(
        *(
            sizes.sizes_in_groups(eligible_sizes, [group], rules)
            for group in SIZE_GROUPS
        )
    )
    return (
        with_eligible_sizes(listings.filter(F.isnotnull("total_sizes")), rules)
        .transform(attributes.with_availability, rules)
        # Explode a single-element array so the stock list is split once per listing, not per size.
        .withColumn("_stock", F.explode(F.array(stocked_sizes(rules))))
        .withColumn(
            "group_counts",
            F.zip_with(sizes_by_group, F.lit(list(SIZE_GROUPS)), count_sizes),
        )
        .drop("offered_list", "eligible_list", "_stock")
    )


def with_retained_sizes(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Classify distinct listings, add `kept_list` and `n_kept`, and drop long text columns."""
    return _with_retained_size_list(_drop_long_text_columns(listings, rules), rules)


def assign_sales_ids(
    cleaned_listings: DataFrame,
    ordering: Ordering,
    aliases: DataFrame | None = None,
    rules: CatalogRules = DEFAULT_RULES,
    first_id: int = 1,
) -> DataFrame:
    """Assign a `sales_id` range to each listing in a materialized `with_retained_sizes` result.

    Assigning IDs to listings rather than size rows shuffles about a tenth as many rows. The result
    has `first_sales_id` and the remaining attributes; `explode_size_rows` turns it into size rows.
    """
    return (
        ordering.look_back(cleaned_listings, first_sales_id=RunningSum(F.col("n_kept")))
        .withColumn("first_sales_id", F.col("first_sales_id") + first_id)
        .transform(_with_attributes, aliases, rules)
    )


def assign_sales_ids_to_distinct(
    records: DataFrame,
    id_col: str,
    aliases: DataFrame | None = None,
    rules: CatalogRules = DEFAULT_RULES,
    first_id: int = 1,
    known: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate raw records and assign ID ranges like `assign_sales_ids`, in `id_col` order.

    Keeps the first record per `digest` and skips digests already in `known`. Deduplication and ID
    assignment use only digests and counts. The records are then re-read and shuffled once, after
    long text columns are dropped and before attributes are added.
    """
    digest_hash = F.xxhash64("digest").alias("_tag")
    first_occurrences = (
        with_retained_sizes(records, rules)
        .groupBy("digest")
        .agg(F.min(id_col).alias(id_col), F.min("n_kept").alias("n_kept"))
    )
    if known is not None:
        first_occurrences = filter_new_keys(
            materialize(first_occurrences), known, "digest"
        )
    first_occurrences = materialize(
        first_occurrences.select(id_col, digest_hash, "n_kept")
    )
    range_starts = (
        Ordering.fit(first_occurrences, (), F.col(id_col), ties=["_tag"])
        .look_back(first_occurrences, _before=RunningSum(F.col("n_kept")))
        .select(id_col, "_tag", (F.col("_before") + first_id).alias("first_sales_id"))
    )
    deduplicated = join_and_deduplicate(
        _drop_long_text_columns(records, rules).select("*", digest_hash),
        range_starts,
        id_col,
        "_tag",
    )
    return _with_attributes(
        _with_retained_size_list(deduplicated.drop("_tag"), rules), aliases, rules
    )


def explode_size_rows(
    numbered_listings: DataFrame,
    rules: CatalogRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode numbered listings into size rows with the `keep` columns, then `SIZE_ROW_TYPES`."""
    positions = F.array_compact(
        F.transform("_sizes", lambda size, index: F.when(size != "", index))
    )
    rows = (
        numbered_listings.withColumns(
            {
                "_sizes": F.split("kept_list", ","),
                "_stock": stocked_sizes(rules),
                "total_sizes": sizes.normalize_separators("total_sizes"),
                "available_size": sizes.normalize_separators("available_size"),
            }
        )
        .withColumn("_positions", positions)
        .transform(explode_column, "_positions", "_nth", "size_pos")
        .withColumns(
            {
                "size": F.get("_sizes", "size_pos"),
                "sales_id": F.col("first_sales_id") + F.col("_nth"),
            }
        )
    )
    return _with_warning_sanction(_with_size_attributes(rows, rules)).select(
        *keep, *SIZE_ROW_TYPES
    )


def assign_sales_ids_in_load_order(
    listings: DataFrame,
    aliases: DataFrame | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Hash raw listings and apply `assign_sales_ids_to_distinct` in `listing_id` order."""
    digest = row_digest(listings, listings.drop("listing_id").columns)
    records = listings.withColumn("digest", digest)
    return assign_sales_ids_to_distinct(records, "listing_id", aliases, rules).drop(
        "digest"
    )


def with_size_parts(rows: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Derive `size_number`, `size_letter` and `size_group` from a cleaned `size`."""
    size = F.col("size")
    return rows.withColumn("size_number", sizes.size_number(size)).withColumns(
        {
            "size_letter": sizes.size_letter(size),
            "size_group": sizes.size_group(size, F.col("size_number"), rules),
        }
    )


def _drop_long_text_columns(listings: DataFrame, rules: CatalogRules) -> DataFrame:
    classified = attributes.with_subcategory(
        listings.filter(F.isnotnull("total_sizes")), rules
    )
    return classified.drop("description", "page_url", "copies")


def _with_retained_size_list(listings: DataFrame, rules: CatalogRules) -> DataFrame:
    return (
        with_eligible_sizes(listings, rules)
        .withColumn(
            "kept_list",
            sizes.blank_sizes_outside_groups(
                F.col("eligible_list"), SIZE_GROUPS, rules
            ),
        )
        .withColumn("n_kept", F.size(F.array_remove(F.split("kept_list", ","), "")))
        .drop("offered_list", "eligible_list")
    )


def _with_attributes(
    listings: DataFrame, aliases: DataFrame | None, rules: CatalogRules
) -> DataFrame:
    return (
        attributes.with_brand(listings, aliases)
        .transform(attributes.with_color_group, rules)
        .transform(attributes.with_measures, rules)
        .transform(attributes.with_availability, rules)
        .drop("brand_key", "is_mapped", "mrp")
    )


def _with_size_attributes(rows: DataFrame, rules: CatalogRules) -> DataFrame:
    is_available = F.when(F.array_contains("_stock", F.col("size")), 1).otherwise(0)
    return (
        with_size_parts(rows, rules)
        .withColumn("is_available", is_available)
        .drop("_stock")
    )


def _with_warning_sanction(rows: DataFrame) -> DataFrame:
    is_flagged = (F.col("size_group") == EXTRA_LARGE) & (F.col("status") != OK)
    return rows.withColumn(
        "warning_sanction", F.when(is_flagged, F.col("status")).otherwise("")
    )
