"""Brand alias table maintenance: find unmapped brands and suggest aliases by fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.functions.text import brand_key
from sizerun.operators.edit_distance import (
    find_nearest_targets,
    find_shortest_edit_chains,
)

# Shorter keys cause false positives, as they are often one edit away from an unrelated brand.
MIN_KEY_LENGTH = 5


def find_unmapped_brands(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each non-empty `brand_key` missing from the alias table, with its row count."""
    brand_counts = listings.groupBy(brand_key("brand_name").alias("brand_key")).agg(
        F.count("*").alias("n_rows")
    )
    return brand_counts.filter(F.col("brand_key") != "").join(
        aliases, "brand_key", "left_anti"
    )


def suggest_aliases(
    listings: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unmapped brand with its closest alias within `max_distance` edits, if any."""
    unmapped = find_unmapped_brands(listings, aliases)
    nearest_matches = find_nearest_targets(
        _select_matchable_keys(unmapped, "text"),
        _select_matchable_keys(aliases, "target"),
        max_distance,
    )
    suggestions = _with_alias(nearest_matches, aliases).select(
        F.col("text").alias("brand_key"),
        F.col("target").alias("nearest_key"),
        F.col("brand_name").alias("suggested_brand"),
        "distance",
    )
    return unmapped.join(suggestions, "brand_key", "left")


def find_transitive_aliases(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the unmapped brands linked to an alias by a chain of single-character edits."""
    unmapped = find_unmapped_brands(listings, aliases)
    edit_chains = find_shortest_edit_chains(
        _select_matchable_keys(unmapped, "text"),
        _select_matchable_keys(aliases, "target"),
    )
    return _with_alias(edit_chains, aliases).select(
        F.col("text").alias("brand_key"),
        "hops",
        F.col("target").alias("alias_key"),
        "brand_name",
        "sub_brand_name",
    )


def _select_matchable_keys(brands: DataFrame, output_col: str) -> DataFrame:
    matchable = brands.filter(F.length("brand_key") >= MIN_KEY_LENGTH)
    return matchable.select(F.col("brand_key").alias(output_col))


def _with_alias(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    return matches.join(aliases.withColumnRenamed("brand_key", "target"), "target")
