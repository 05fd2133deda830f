"""Data quality checks for input that would fail the catalog job or silently distort its output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.attributes import MEASURE_SOURCE_COLUMNS, parse_measures
from sizerun.functions.sizes import token_count
from sizerun.functions.text import join_true_condition_names
from sizerun.rules import DEFAULT_RULES, CatalogRules


def with_validation_results(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Add `reasons` (comma-separated failed checks) and `is_valid` (true if all checks pass)."""
    parsed_measures = parse_measures(rules)

    def is_blank(column_name: str) -> Column:
        return F.isnull(column_name) | (F.trim(column_name) == "")

    def is_invalid_measure(measure: str) -> Column:
        return (
            F.isnotnull(MEASURE_SOURCE_COLUMNS[measure])
            & parsed_measures[measure].isNull()
        )

    reasons = join_true_condition_names(
        {
            "no_name": is_blank("product_name"),
            "no_brand": is_blank("brand_name"),
            "no_retailer": is_blank("retailer"),
            "no_sizes": is_blank("total_sizes"),
            "no_stock_list": F.isnull("available_size"),
            "overstocked": token_count("available_size") > token_count("total_sizes"),
            "bad_price": is_invalid_measure("sales_amount"),
            "bad_rating": is_invalid_measure("rating"),
            "bad_review_count": is_invalid_measure("review_count"),
        }
    )
    return listings.withColumn("reasons", reasons).withColumn(
        "is_valid", F.col("reasons") == ""
    )
