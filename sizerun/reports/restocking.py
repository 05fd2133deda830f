"""Reports on currently sold-out sizes and their in-stock alternatives.

These reports take each offer's latest listing with a readable stock list, either as size rows
or as the output of `extra_large_bra_listings`.
"""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sizerun.catalog.products import PRODUCT_KEY
from sizerun.operators.itemsets import find_frequent_itemsets
from sizerun.operators.joins import lookup_join
from sizerun.operators.picking import top_per_key
from sizerun.reports.inventory import band_cup_rows
from sizerun.rules import EXTRA_LARGE
from sizerun.sources.workspace import materialize

# Cup sizes in ascending order for the American, British and continental sizing systems.
CUP_SEQUENCES = (
    ("AAA", "AA", "A", "B", "C", "D", "DD", "DDD", "G", "H", "I", "J", "K"),
    ("DDD", "DDDD", "H"),
    ("D", "DD", "E", "F", "FF", "G", "GG", "H", "HH", "J", "JJ", "K", "KK"),
    ("D", "E", "F", "G"),
)


def worst_offers(bras: DataFrame, per_retailer: int = 10) -> DataFrame:
    """Return each retailer's top bras by sold-out Extra Large size count, then by review count."""
    offers = bras.withColumn("xl_sold_out", F.size("xl_missing")).filter(
        F.col("xl_sold_out") > 0
    )
    order_by = [F.desc("xl_sold_out"), F.desc_nulls_last("review_count"), "offer_id"]
    return top_per_key(
        offers, ["retailer"], order_by, per_retailer, "urgency_rank"
    ).select(
        "retailer",
        "urgency_rank",
        "offer_id",
        "product_name",
        "xl_sold_out",
        "review_count",
        "status",
    )


def sold_out_band_runs(size_rows: DataFrame) -> DataFrame:
    """Find runs of consecutive sold-out bands for each offer and cup (gaps and islands).

    `is_hole` marks runs with in-stock bands on both sides. Each window partition holds at most one
    row per two-digit band.
    """
    cup_window = Window.partitionBy("offer_id", "cup")
    bands = (
        band_cup_rows(size_rows)
        .groupBy("offer_id", "cup", "band")
        .agg(F.max("is_available").alias("in_stock"))
        .withColumns(
            {
                "stocked_below": F.sum("in_stock").over(cup_window.orderBy("band")),
                "stocked": F.sum("in_stock").over(cup_window),
            }
        )
    )
    sold_out = bands.filter(F.col("in_stock") == 0)
    runs = sold_out.groupBy("offer_id", "cup", "stocked_below", "stocked")
    return runs.agg(
        F.min("band").alias("first_band"),
        F.max("band").alias("last_band"),
        F.count("*").cast("int").alias("n_bands"),
        F.col("stocked_below").between(1, F.col("stocked") - 1).alias("is_hole"),
    ).drop("stocked_below", "stocked")


def sister_size_cover(size_rows: DataFrame) -> DataFrame:
    """Count sold-out bra sizes with a sister size in stock, by retailer and size group.

    A sister size has the same cup volume: one band up and one cup down, or the reverse, so 40DD
    and 44C can substitute for 42D. A sold-out size with no substitute means a lost sale.

    Cups are adjacent if they are consecutive in any of the `CUP_SEQUENCES`. Sizes with an unknown
    cup have no sister size; they count as sold out and also as `unplaced_sizes`.
    """
    band, cup = F.col("band"), F.col("cup")
    adjacent_cups = sorted(
        {" ".join(pair) for cups in CUP_SEQUENCES for pair in pairwise(cups)}
    )

    def is_sister_size(other: Column) -> Column:
        is_cup_down = F.concat_ws(" ", other["cup"], cup).isin(adjacent_cups)
        is_cup_up = F.concat_ws(" ", cup, other["cup"]).isin(adjacent_cups)
        return (other["band"] == band + 2) & is_cup_down | (
            other["band"] == band - 2
        ) & is_cup_up

    is_known_cup = cup.isin(sorted({name for cups in CUP_SEQUENCES for name in cups}))
    # Each partition holds one listing's sizes; only known cups across three bands are collected.
    band_window = Window.partitionBy("offer_id").orderBy("band").rangeBetween(-2, 2)
    in_stock_size = F.when(
        (F.col("in_stock") == 1) & is_known_cup, F.struct("band", "cup")
    )
    sold_out = (
        band_cup_rows(size_rows)
        .groupBy("offer_id", "retailer", "size_group", "band", "cup")
        .agg(F.max("is_available").alias("in_stock"))
        .withColumn("stocked_nearby", F.collect_list(in_stock_size).over(band_window))
        .filter(F.col("in_stock") == 0)
        .withColumn("covered", F.exists("stocked_nearby", is_sister_size).cast("int"))
    )
    return sold_out.groupBy("retailer", "size_group").agg(
        F.count("*").alias("sold_out_sizes"),
        F.sum("covered").alias("covered_sizes"),
        F.avg("covered").alias("cover_rate"),
        F.count_if(~is_known_cup).alias("unplaced_sizes"),
    )


def sold_out_size_sets(
    bras: DataFrame,
    max_sizes: int = 4,
    min_support: Fraction = Fraction(5, 100),
    min_baskets: int = 3,
) -> DataFrame:
    """Find frequent itemsets of Extra Large sizes that are sold out together on the same bra."""
    sold_out = F.array_distinct(F.transform("xl_missing", lambda size: F.upper(size)))
    baskets = bras.select(sold_out.alias("items"))
    return find_frequent_itemsets(baskets, max_sizes, min_support, min_baskets).select(
        F.array_join("itemset", ",").alias("sizes"),
        F.size("itemset").alias("n_sizes"),
        "n_baskets",
        "support",
    )


def extra_large_alternatives(size_rows: DataFrame) -> DataFrame:
    """Count other retailers stocking each sold-out Extra Large size and find their cheapest offer.

    The input must include the product key. To avoid a self-join on offers, each retailer is first
    reduced to its cheapest in-stock offer per product and size. A retailer's alternative is the
    cheapest of these, or the second cheapest if the retailer itself ranks first.
    """
    item_key = [*PRODUCT_KEY, "size"]
    offered = materialize(
        size_rows.filter((F.col("size_group") == EXTRA_LARGE) & F.isnotnull("retailer"))
        .withColumns(
            {
                "size": F.upper("size"),
                "price": F.when(F.col("sales_amount") > 0, F.col("sales_amount")),
            }
        )
        .groupBy("offer_id", *item_key, "retailer", "price")
        .agg((F.max("is_available") == 1).alias("in_stock"))
    )
    price_sort_key = F.struct(F.isnull("price").alias("unpriced"), "price", "offer_id")
    best_per_retailer = offered.groupBy(*item_key, "retailer").agg(
        F.min(F.when(F.col("in_stock"), price_sort_key)).alias("own")
    )
    price_window = Window.partitionBy(*item_key).orderBy(F.asc_nulls_last("own"))
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_best = F.row_number().over(price_window) == 1
    alternatives = best_per_retailer.select(
        *item_key,
        "retailer",
        (F.count("own").over(full_window) - F.isnotnull("own").cast("int")).alias(
            "n_retailers"
        ),
        F.when(is_best, F.lead("own").over(price_window))
        .otherwise(F.first("own").over(price_window))
        .alias("best"),
    )
    return lookup_join(
        offered.filter(~F.col("in_stock")), alternatives, [*item_key, "retailer"]
    ).select(
        "offer_id",
        "size",
        "retailer",
        "n_retailers",
        F.col("best.offer_id").alias("best_offer_id"),
        F.col("best.price").alias("best_price"),
    )
