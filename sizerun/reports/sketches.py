"""Approximate reports built on fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.attributes import with_availability, with_measures
from sizerun.catalog.offers import filter_with_observation_key
from sizerun.functions.dates import utc_week_start
from sizerun.rules import DEFAULT_RULES, SANCTION, CatalogRules

# HyperLogLog with 2^14 registers has a standard error of 0.8% and uses at most 16 KB.
_HLL_LOG_REGISTERS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch with n counters has an error of at most 3.5/n of the total count. Using
# _COUNTERS_PER_ITEM / min_share counters keeps the error below min_share / 4.
_COUNTERS_PER_ITEM = 16


def weekly_offer_sketches(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Build HLL sketches of all offers and of sanctioned offers per retailer and UTC week."""
    sanctioned_offer_id = F.when(F.col("status") == SANCTION, F.col("offer_id"))
    return (
        with_availability(filter_with_observation_key(listings), rules)
        .groupBy("retailer", utc_week_start("scraped_at").alias("week_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("offer_id", _HLL_LOG_REGISTERS).alias("offers"),
            F.hll_sketch_agg(sanctioned_offer_id, _HLL_LOG_REGISTERS).alias(
                "sanctioned"
            ),
        )
    )


def distinct_offers(weekly_sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate distinct offers per week, per retailer and overall."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
            f"{sketch_col}_estimate"
        )

    scope = F.get(F.lit(["week", "retailer", None, "all"]), F.grouping_id().cast("int"))
    estimates = weekly_sketches.rollup("retailer", "week_start").agg(
        scope.alias("scope"),
        F.sum("n_rows").alias("n_rows"),
        estimate_distinct("offers"),
        estimate_distinct("sanctioned"),
    )
    return estimates.select("scope", *estimates.drop("scope").columns)


def measure_quantiles(
    listings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute approximate percentiles of price, review count and availability per retailer."""
    measures = ["sales_amount", "review_count", "availability_percentage"]
    probabilities = [percentile / 100 for percentile in percentiles]
    exploded_quantiles = F.inline(F.arrays_zip("quantile_pct", "estimate"))
    return (
        with_availability(with_measures(listings, rules), rules)
        .unpivot(["retailer"], measures, "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("retailer", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("quantile_pct", F.lit(list(percentiles)))
        .select("retailer", "measure", "n_values", exploded_quantiles)
        .select("retailer", "measure", "quantile_pct", "n_values", "estimate")
    )


def frequent_sold_out(size_rows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the (brand, size) pairs that account for at least `min_share` of sold-out rows.

    There are no false negatives, no pair with a share below `min_share / 2` is returned, and the
    count error is less than `min_share / 4` of the total.
    """
    max_items_tracked = round(_COUNTERS_PER_ITEM / min_share)
    # Cleaned sizes never contain a colon, so splitting on the first colon is safe.
    item = F.concat_ws(":", F.upper("size"), "brand_name")
    top_k = F.call_function(
        "approx_top_k", item, F.lit(round(2 / min_share)), F.lit(max_items_tracked)
    )
    parts = F.split("item", ":", 2)
    return (
        size_rows.filter((F.col("is_available") == 0) & F.isnotnull("brand_name"))
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * min_share))
        .select(
            parts[1].alias("brand_name"),
            parts[0].alias("size"),
            F.col("count").alias("rows_estimate"),
            "total_rows",
        )
    )
