"""Expressions that score how much of a listing's size range is in stock."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sizerun.functions.sizes import (
    clean_size_list,
    distinct_sizes,
    raw_tokens,
    token_count,
)
from sizerun.rules import DEFAULT_RULES, OK, SANCTION, STATUSES, WARNING, CatalogRules

# Sentinel size count for an unreadable stock list. It always results in a sanction.
UNKNOWN_STOCK = -1


def offered_list(rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Return `total_sizes` as a cleaned, comma-separated list."""
    if rules.clean_lists:
        return F.array_join(distinct_sizes("total_sizes"), ",")
    return clean_size_list("total_sizes")


def stocked_sizes(rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Return the array of in-stock sizes that cleaned sizes are matched against."""
    return (
        distinct_sizes("available_size")
        if rules.clean_lists
        else raw_tokens("available_size")
    )


def item_counts(rules: CatalogRules = DEFAULT_RULES) -> tuple[Column, Column]:
    """Return a listing's offered and in-stock size counts."""
    if rules.clean_lists:
        offered = distinct_sizes("total_sizes")
        return F.size(offered), F.size(F.array_intersect(offered, stocked_sizes(rules)))
    in_stock_count = F.coalesce(token_count("available_size"), F.lit(UNKNOWN_STOCK))
    return token_count("total_sizes"), in_stock_count


def availability_status(
    percent_in_stock: Column, rules: CatalogRules = DEFAULT_RULES
) -> Column:
    """Map a whole-number percentage to Sanction, Warning or OK. Null input returns null."""
    return (
        F.when(percent_in_stock < rules.sanction_below, SANCTION)
        .when(percent_in_stock < rules.warning_below, WARNING)
        .when(percent_in_stock.isNotNull(), OK)
    )


def status_rank(status: Column) -> Column:
    """Return the numeric rank of a status; higher is better."""
    return F.array_position(F.lit(list(STATUSES)), status)


def count_status(status: str, column: str = "status") -> Column:
    """Return an aggregate expression that counts the rows with the given status."""
    return F.count_if(F.col(column) == status)
