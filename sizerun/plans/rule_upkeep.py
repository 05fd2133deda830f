"""Queries for maintaining the size rules, the keyword rules and the brand alias table."""

from pyspark.sql import DataFrame, SparkSession

from sizerun.catalog import brands
from sizerun.plans import inputs
from sizerun.reports import blind_spots, rule_quality
from sizerun.sources.tables import read_table


def size_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct offered size with its size group and frequency."""
    return rule_quality.size_vocabulary(inputs.listings(spark, data_dir))


def size_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sizes and listings removed by the size filters for each retailer."""
    return rule_quality.size_filter_funnel(inputs.distinct(spark, data_dir))


def keyword_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each category, style and colour rule matches, is applied or is shadowed."""
    return rule_quality.keyword_coverage(inputs.distinct(spark, data_dir))


def supplied_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retailer-supplied categories with those inferred by the keyword rules."""
    return rule_quality.supplied_category_conflicts(inputs.distinct(spark, data_dir))


def unclassified_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in unclassified names and in unclassified colours."""
    return rule_quality.unclassified_terms(inputs.distinct(spark, data_dir))


def draft_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the analysts' draft rules against the listings that are still unclassified."""
    draft_rules = read_table(spark, data_dir, "draft_rules")
    return rule_quality.draft_rule_matches(
        inputs.read_repartitioned_listings(spark, data_dir), draft_rules
    )


def brand_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known alias for each unmapped brand spelling."""
    listings = inputs.listings(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    return brands.suggest_aliases(listings, aliases)


def brand_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped spellings transitively linked to an alias by single-character edits."""
    return brands.find_transitive_aliases(
        inputs.listings(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def retailer_sizing_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each retailer's sizing system and Extra Large sizes missed due to centimetre bands."""
    return blind_spots.sizing_systems(inputs.distinct(spark, data_dir))


def fibre_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's fibre composition from the percentages in descriptions."""
    return blind_spots.fibre_composition(inputs.listings(spark, data_dir))


def sanction_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check each sanctioned Extra Large bra listing against the JSON feed's crawl."""
    feed_lines = inputs.feed_lines(spark, data_dir)
    return blind_spots.cross_check_sanctions(
        inputs.distinct(spark, data_dir), feed_lines
    )
