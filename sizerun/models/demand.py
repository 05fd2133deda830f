"""Unmet demand per size group, estimated from sell-out and restock rates.

No sales data is available, so the sell-out rate of in-stock sizes is used as a proxy for demand.
Assuming that rate holds during a stock-out, unmet demand is the expected number of sell-outs over
that period. Changes that revert between crawls are not observed, so both rates are lower bounds;
they are most useful for comparing size groups.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.catalog import offers
from sizerun.functions.availability import offered_list, stocked_sizes
from sizerun.functions.dates import MICROS_PER_DAY, micros_between
from sizerun.functions.numbers import share_of_total
from sizerun.functions.sizes import size_group, size_number, sizes_in_groups
from sizerun.operators.ordering import NearestNonNull
from sizerun.operators.picking import first_per_key
from sizerun.rules import DEFAULT_RULES, SIZE_GROUPS, CatalogRules


def estimate_size_demand_gap(
    listings_df: DataFrame, updates_df: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the sell-out rate, restock rate and unmet demand for each size group.

    `undersupply_index` is the group's demand share divided by its share of in-stock days. A value
    above 1 means the group is undersupplied.
    """
    in_stock_days = F.col("in_stock_days")
    sold_out_days = F.col("sold_out_days")
    movements_df = _compute_stock_movements(listings_df, updates_df, rules)
    group_key = size_group(F.col("size"), size_number("size"), rules).alias(
        "size_group"
    )
    totals_df = movements_df.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in movements_df.drop("size").columns)
    )
    sell_out_rate = F.try_divide("sell_outs", in_stock_days)
    demand_share = share_of_total(sell_out_rate * (in_stock_days + sold_out_days))
    return totals_df.withColumns(
        {
            "sell_outs_per_day": sell_out_rate,
            "restocks_per_day": F.try_divide("restocks", sold_out_days),
            "unmet_demand": sell_out_rate * sold_out_days,
            "unmet_share": sold_out_days / (in_stock_days + sold_out_days),
            "demand_share": demand_share,
            "supply_share": share_of_total(in_stock_days),
            "undersupply_index": F.try_divide(
                demand_share, share_of_total(in_stock_days)
            ),
        }
    )


def _compute_stock_movements(
    listings_df: DataFrame, updates_df: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Aggregate stock changes per size across consecutive offer observations that both list it.

    Changes are assumed to occur at the interval midpoint. Removals list no sizes, so periods when
    an offer was delisted are excluded. Offered and stocked sizes are normalized the same way;
    otherwise a size spelled differently in the two lists would appear permanently sold out.
    """
    columns = [*offers.OBSERVATION_KEY, *offers.SIZE_LIST_COLUMNS]
    observations_df = offers.filter_with_observation_key(
        listings_df.filter(offers.has_both_size_lists())
        .select(*columns, F.struct(F.lit(0), "listing_id").alias("arrival"))
        .union(
            updates_df.filter(offers.has_both_size_lists() | offers.is_removal())
            .withColumn(
                "total_sizes", F.when(~offers.is_removal(), F.col("total_sizes"))
            )
            .select(*columns, F.struct(F.lit(1), "update_id"))
        )
    )
    cleaning_rules = replace(rules, clean_lists=True)
    deduped_df = first_per_key(
        observations_df, offers.OBSERVATION_KEY, "arrival"
    ).withColumns(
        {
            "offered": sizes_in_groups(
                offered_list(cleaning_rules), SIZE_GROUPS, rules
            ),
            "stocked": stocked_sizes(cleaning_rules),
        }
    )
    was_in_stock = F.col("was")
    is_in_stock = F.col("now")
    days_in_stock = F.col("days") * (was_in_stock + is_in_stock) / 2
    return (
        offers.build_observation_ordering(observations_df)
        .look_back(
            deduped_df,
            before=NearestNonNull(F.struct("scraped_at", "offered", "stocked")),
        )
        .withColumn(
            "days", micros_between("before.scraped_at", "scraped_at") / MICROS_PER_DAY
        )
        .withColumn("size", F.explode(F.array_intersect("before.offered", "offered")))
        .withColumns(
            {
                "was": F.array_contains("before.stocked", F.col("size")).cast("int"),
                "now": F.array_contains("stocked", F.col("size")).cast("int"),
            }
        )
        .groupBy("size")
        .agg(
            F.count("*").alias("n_intervals"),
            F.count_if(was_in_stock > is_in_stock).alias("sell_outs"),
            F.count_if(was_in_stock < is_in_stock).alias("restocks"),
            F.sum(days_in_stock).alias("in_stock_days"),
            F.sum(F.col("days") - days_in_stock).alias("sold_out_days"),
        )
    )
