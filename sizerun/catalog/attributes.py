"""Listing-level cleaning: brand, category, style, colour, measures and availability.

Each `with_*` step adds or replaces a few columns and keeps the rest, so they compose in any order.
They run before listings are exploded, so each is evaluated once per listing rather than per size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.functions.availability import item_counts, availability_status
from sizerun.functions.keywords import (
    all_matching_labels,
    contains_any,
    first_matching_label,
    mentions,
)
from sizerun.functions.numbers import rounded_percent, parse_number
from sizerun.functions.sizes import distinct_sizes
from sizerun.functions.text import brand_key
from sizerun.rules import DEFAULT_RULES, OTHER_CATEGORY, UNKNOWN_COLOR, CatalogRules
from sizerun.sources.tables import built_in_aliases

# Maps each numeric measure to its raw source column.
MEASURE_SOURCE_COLUMNS = {
    "sales_amount": "mrp",
    "rating": "rating",
    "review_count": "review_count",
}

# Separates name from description. No keyword contains it, so a match cannot span both fields.
_TEXT_SEPARATOR = "\n"


def with_optional_columns(listings: DataFrame) -> DataFrame:
    """Add `category` and `subcategory` as null columns if they are missing from the input."""
    missing_columns = [
        name for name in ("category", "subcategory") if name not in listings.columns
    ]
    return listings.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in missing_columns)
    )


def with_brand(listings: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Standardise `brand_name`, and add `brand_key`, `sub_brand_name` and `is_mapped`.

    Unmapped brands keep their spelling, lowercased. Spark broadcasts the alias table if its files
    are under the session's broadcast threshold, and otherwise falls back to a shuffle join.
    """
    if aliases is None:
        aliases = built_in_aliases(listings.sparkSession)
    alias_lookup = aliases.select(
        "brand_key", F.struct("brand_name", "sub_brand_name").alias("_alias")
    )
    return (
        listings.withColumn("brand_key", brand_key("brand_name"))
        .join(alias_lookup, "brand_key", "left")
        .withColumns(
            {
                "brand_name": F.coalesce("_alias.brand_name", "brand_key"),
                "sub_brand_name": F.coalesce("_alias.sub_brand_name", F.lit("")),
                "is_mapped": F.isnotnull("_alias"),
            }
        )
        .drop("_alias")
    )


def category_matches(rules: CatalogRules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each category to a predicate that matches its keywords in `product_name`."""
    product_name = F.col("product_name")
    return {
        label: mentions(product_name, keywords)
        for label, keywords in rules.category_keywords.items()
    }


def category_from_name(rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Return the first category matching `product_name`: Other if none, null for a null name."""
    return first_matching_label(
        category_matches(rules), F.when(F.isnotnull("product_name"), OTHER_CATEGORY)
    )


def with_category(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Fill a null `category` from the product name. Existing values, including '', are kept."""
    return with_optional_columns(listings).withColumn(
        "category", F.coalesce("category", category_from_name(rules))
    )


def filter_by_category(
    listings: DataFrame, category: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings that `with_category` assigns to `category`, with that column filled.

    Rules after this category's own are skipped, and the filter can be pushed down to the scan.
    """
    labels = list(rules.category_keywords)
    if category in labels:
        product_name = F.col("product_name")
        candidate_labels = labels[: labels.index(category) + 1]
        inferred_category = first_matching_label(
            {
                label: mentions(product_name, rules.category_keywords[label])
                for label in candidate_labels
            }
        )
    else:
        inferred_category = category_from_name(rules)
    filtered = with_optional_columns(listings).filter(
        F.coalesce("category", inferred_category) == category
    )
    return filtered.withColumn("category", F.lit(category))


def with_subcategory(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Fill a null `subcategory` with the first style that matches the name or description."""
    subcategory = F.coalesce("subcategory", first_matching_label(_style_matches(rules)))
    return _with_style_column(
        with_optional_columns(listings), "subcategory", subcategory
    )


def with_styles(listings: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Add `styles`: every style that matches the name or description, in rule order."""
    return _with_style_column(
        listings, "styles", all_matching_labels(_style_matches(rules))
    )


def _style_matches(rules: CatalogRules) -> dict[str, Column]:
    text = F.col("_text")
    lowercase_text = F.col("_lowered")
    return {
        label: mentions(text, keywords, lowercase_text)
        for label, keywords in rules.style_keywords.items()
    }


def _with_style_column(listings: DataFrame, name: str, column: Column) -> DataFrame:
    return (
        listings.withColumn(
            "_text", F.concat_ws(_TEXT_SEPARATOR, "product_name", "description")
        )
        .withColumn("_lowered", F.lower("_text"))
        .withColumn(name, column)
        .drop("_text", "_lowered")
    )


def color_matches(
    lowercase_color: Column, rules: CatalogRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Map each colour family to a predicate that matches its shades in `lowercase_color`."""
    match_fn = mentions if rules.whole_word_colors else contains_any
    return {
        family: match_fn(lowercase_color, shades)
        for family, shades in rules.color_shades.items()
    }


def with_color_group(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Add `color_group`: the first colour family that matches `color`, or 'unknown'."""
    family = first_matching_label(
        color_matches(F.col("color_group"), rules), UNKNOWN_COLOR
    )
    return listings.withColumn("color_group", F.lower("color")).withColumn(
        "color_group", family
    )


def parse_measures(rules: CatalogRules = DEFAULT_RULES) -> dict[str, Column]:
    """Parse list price (`sales_amount`), rating and review count as floats.

    Unparseable values and review counts above `rules.max_review_count` become null.
    """
    review_count = parse_number(F.col("review_count"), "double")
    return {
        "sales_amount": parse_number(F.col("mrp")),
        "rating": parse_number(F.col("rating")),
        "review_count": F.when(
            review_count <= rules.max_review_count, review_count.cast("float")
        ),
    }


def with_measures(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Add `sales_amount` and parse `rating` and `review_count`, if their source columns exist."""
    return listings.withColumns(
        {
            name: value
            for name, value in parse_measures(rules).items()
            if MEASURE_SOURCE_COLUMNS[name] in listings.columns
        }
    )


def with_availability(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Add both item counts, `availability_percentage` (a ratio, to two decimals) and `status`.

    Unless `rules.clean_lists` is set, every token in the raw lists is counted, so the ratio can be
    negative or above 1. The ratio and status are null for a listing without a size list.
    """
    offered_count, in_stock_count = item_counts(rules)
    percent = F.col("_percent")
    return (
        listings.withColumns(
            {"total_offered_items": offered_count, "available_items": in_stock_count}
        )
        .withColumn(
            "_percent",
            rounded_percent(F.col("available_items"), F.col("total_offered_items")),
        )
        .withColumns(
            {
                "availability_percentage": (percent / 100).cast("float"),
                "status": availability_status(percent, rules),
            }
        )
        .drop("_percent")
    )


def with_corrected_availability(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Add corrected availability and sold-out sizes, using identically normalised size lists."""
    percent = rounded_percent(F.col("in_stock_sizes"), F.col("offered_sizes"))
    return (
        listings.withColumns(
            {
                "_offered": distinct_sizes("total_sizes"),
                "_stocked": distinct_sizes("available_size"),
            }
        )
        .withColumn("_sold_out", F.array_except("_offered", "_stocked"))
        .withColumns(
            {
                "offered_sizes": F.size("_offered"),
                "in_stock_sizes": F.size("_offered") - F.size("_sold_out"),
            }
        )
        .withColumns(
            {
                "stray_sizes": F.size("_stocked") - F.col("in_stock_sizes"),
                "sold_out": F.array_join("_sold_out", ","),
                "corrected_ratio": percent / 100,
                "corrected_status": availability_status(percent, rules),
            }
        )
        .drop("_offered", "_stocked", "_sold_out")
    )
