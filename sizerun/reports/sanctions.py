"""Reports on sanctions for low Extra Large bra availability, and on their reliability.

Reports that count sizes take size rows. Those that count listings take the output of
`extra_large_bra_listings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sizerun.catalog.attributes import (
    filter_by_category,
    with_availability,
    with_corrected_availability,
)
from sizerun.catalog.size_rows import (
    is_extra_large_bra,
    size_group_counts,
    with_eligible_sizes,
)
from sizerun.functions.availability import (
    count_status,
    status_rank,
    availability_status,
)
from sizerun.functions.dates import utc_day
from sizerun.functions.numbers import rounded_percent, share_of_total
from sizerun.functions.sizes import sizes_in_groups
from sizerun.operators.joins import lookup_join
from sizerun.operators.picking import top_per_key
from sizerun.rules import (
    BRAS,
    DEFAULT_RULES,
    EXTRA_LARGE,
    SANCTION,
    WARNING,
    CatalogRules,
)


def sanction_counts(size_rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count Extra Large bra rows and their warnings and sanctions per group."""
    return (
        size_rows.filter(is_extra_large_bra())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("xl_rows"),
            count_status(WARNING, "warning_sanction").alias("warnings"),
            count_status(SANCTION, "warning_sanction").alias("sanctions"),
        )
    )


def retailer_sanctions(size_rows: DataFrame) -> DataFrame:
    """Rank retailers by Extra Large bra sanction count. Ties share a rank."""
    return sanction_counts(size_rows, "retailer").withColumn(
        "sanction_rank", _sanction_rank()
    )


def sanction_rate_ranking(bras: DataFrame, z_score: float = 1.96) -> DataFrame:
    """Rank retailers by the sanction rate of their Extra Large bra listings.

    Ranking by count is biased towards large retailers, and ranking by raw rate towards small ones.
    To avoid both, this ranks by `rate_floor`, the lower bound of the Wilson score interval.
    """
    counts = bras.groupBy("retailer").agg(
        F.count("*").alias("n_listings"), count_status(SANCTION).alias("sanctioned")
    )
    total = F.col("n_listings")
    sanctioned = F.col("sanctioned")
    z_squared = z_score**2
    margin = z_score * F.sqrt(sanctioned * (1 - sanctioned / total) + z_squared / 4)
    lower_bound = F.when(
        sanctioned > 0, (sanctioned + z_squared / 2 - margin) / (total + z_squared)
    ).otherwise(0.0)
    rates = counts.withColumns(
        {"sanction_rate": sanctioned / total, "rate_floor": lower_bound}
    )
    return rates.withColumn(
        "rate_rank", F.rank().over(Window.orderBy(F.desc("rate_floor")))
    )


def threshold_sweep(
    size_rows: DataFrame, thresholds: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute each retailer's sanction count and rank at each percentage threshold."""
    percent = F.round(F.col("availability_percentage") * 100.0).alias("percent")
    is_sanctioned = F.col("percent") < F.col("threshold_pct")
    return (
        sanction_counts(size_rows, "retailer", percent)
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .groupBy("retailer", "threshold_pct")
        .agg(
            F.sum("xl_rows").alias("xl_rows"),
            F.sum(F.when(is_sanctioned, F.col("xl_rows")).otherwise(0)).alias(
                "sanctions"
            ),
        )
        .withColumn("sanction_rank", _sanction_rank("threshold_pct"))
    )


def trend(size_rows: DataFrame) -> DataFrame:
    """Count daily sanctions per retailer, with rolling rates for the last and prior seven days."""
    day_window = Window.partitionBy("retailer").orderBy(F.unix_date("crawl_day"))

    def rolling_rate(start_offset: int, end_offset: int) -> Column:
        frame = day_window.rangeBetween(start_offset, end_offset)
        return F.sum("sanctions").over(frame) / F.sum("xl_rows").over(frame)

    day = utc_day("scraped_at").alias("crawl_day")
    daily = sanction_counts(
        size_rows.filter(F.isnotnull("scraped_at")), "retailer", day
    )
    return daily.drop("warnings").withColumns(
        {"rate_7d": rolling_rate(-6, 0), "prior_rate_7d": rolling_rate(-13, -7)}
    )


def brand_rollup(bras: DataFrame) -> DataFrame:
    """Count warned and sanctioned Extra Large bra listings per sub-brand, per brand and overall."""
    status, count = F.col("status"), F.col("count")
    by_retailer = bras.groupBy(
        "brand_name", "sub_brand_name", "retailer", "status"
    ).count()
    level = F.get(
        F.lit(["sub_brand", "brand", None, "total"]), F.grouping_id().cast("int")
    )
    sanctioned = F.sum(F.when(status == SANCTION, count).otherwise(0))
    sanctioned_retailer = F.when(status == SANCTION, F.col("retailer"))
    totals = by_retailer.rollup("brand_name", "sub_brand_name").agg(
        level.alias("rollup_level"),
        F.sum(count).alias("n_listings"),
        F.sum(F.when(status == WARNING, count).otherwise(0)).alias("warned"),
        sanctioned.alias("sanctioned"),
        (sanctioned / F.sum(count)).alias("sanction_rate"),
        F.count_distinct(sanctioned_retailer).alias("sanctioned_retailers"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def extra_large_rescore(
    bras: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Rescore each bra listing on Extra Large sizes only and compare with its overall status."""
    percent = rounded_percent(F.col("xl_in_stock"), F.col("xl_sizes"))
    overall_rank = status_rank(F.col("status"))
    xl_rank = status_rank(availability_status(percent, rules))
    verdict = (
        F.when(overall_rank < xl_rank, "too_harsh")
        .when(overall_rank > xl_rank, "too_mild")
        .otherwise("same")
    )
    listings = bras.withColumns(
        {
            "xl_sizes": F.size("xl_offered"),
            "xl_in_stock": F.size("xl_offered") - F.size("xl_missing"),
        }
    )
    return listings.select(
        "listing_id",
        "retailer",
        "xl_sizes",
        "xl_in_stock",
        (percent / 100).alias("xl_ratio"),
        availability_status(percent, rules).alias("xl_status"),
        "status",
        verdict.alias("verdict"),
    )


def extra_large_stock_gap(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Compare in-stock rates of Extra Large and other sizes of the same bra, per retailer."""

    def in_stock_rate(extra_large: bool) -> Column:
        groups = F.filter(
            "group_counts",
            lambda group: (group["size_group"] == EXTRA_LARGE) == extra_large,
        )
        in_stock, offered = (
            F.aggregate(groups[name], F.lit(0), lambda acc, x: acc + x)
            for name in ("available_rows", "n_rows")
        )
        return F.try_divide(in_stock, offered)

    rates = F.struct(
        in_stock_rate(True).alias("xl_rate"), in_stock_rate(False).alias("other_rate")
    )
    bras = (
        size_group_counts(filter_by_category(listings, BRAS, rules), rules)
        .select("retailer", F.inline_outer(F.array(rates)))
        .withColumn("gap", F.col("xl_rate") - F.col("other_rate"))
        .filter(F.isnotnull("gap"))
    )
    return bras.groupBy("retailer").agg(
        F.count("*").alias("n_listings"),
        F.count_if(F.col("gap") < 0).alias("worse_listings"),
        F.avg("xl_rate").alias("xl_rate"),
        F.avg("other_rate").alias("other_rate"),
        F.avg("gap").alias("mean_gap"),
        (F.stddev_samp("gap") / F.sqrt(F.count("*"))).alias("std_error"),
    )


def correction_impact(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count listing status transitions per retailer after cleaning both size lists the same way."""
    scored = (
        listings.filter(F.isnotnull("total_sizes"))
        .transform(with_availability, rules)
        .transform(with_corrected_availability, rules)
        .transform(with_eligible_sizes, rules)
    )
    xl_sizes = sizes_in_groups(F.col("eligible_list"), [EXTRA_LARGE], rules)
    xl_bra_rows = F.when(F.col("category") == BRAS, F.size(xl_sizes)).otherwise(0)
    transitions = scored.groupBy("retailer", "status", "corrected_status").agg(
        F.count("*").alias("n_listings"), F.sum(xl_bra_rows).alias("xl_bra_rows")
    )
    return transitions.withColumn(
        "retailer_share", share_of_total("n_listings", "retailer")
    )


def audit_sample(
    listings: DataFrame,
    per_stratum: int = 20,
    seed: int = 0,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Sample listings for manual review, stratified by retailer and status, with sampling weights.

    The sampling order depends only on `listing_id` and `seed`, so the result is deterministic.
    """
    strata = ["retailer", "status"]
    scored = with_availability(listings.filter(F.isnotnull("total_sizes")), rules)
    scored = scored.select(*strata, "listing_id")
    hash_order = [F.xxhash64(F.lit(seed), "listing_id"), "listing_id"]
    sampled = top_per_key(scored, strata, hash_order, per_stratum, "draw").drop("draw")
    stratum_counts = scored.groupBy(*strata).agg(
        F.count("listing_id").alias("stratum_listings")
    )
    weight = F.col("stratum_listings") / F.least("stratum_listings", F.lit(per_stratum))
    return lookup_join(sampled, stratum_counts, strata).withColumn("weight", weight)


def _sanction_rank(*partition_cols: str) -> Column:
    return F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("sanctions"))
    )
