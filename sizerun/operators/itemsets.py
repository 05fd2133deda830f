"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so thirty frequently co-occurring items produce a billion
frequent itemsets. This implementation extends itemsets one item at a time and stops at the limit.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.sources.tables import repartition_if_needed
from sizerun.sources.workspace import materialize, release


def find_frequent_itemsets(
    baskets: DataFrame, max_items: int, min_support: Fraction, min_baskets: int = 1
) -> DataFrame:
    """Find all itemsets of up to `max_items` items that meet the support thresholds.

    Args:
        baskets: One row per basket, with an array of distinct `items`. Empty baskets count
            toward the total.
        max_items: Maximum itemset size.
        min_support: Minimum fraction of all baskets that must contain an itemset.
        min_baskets: Minimum number of baskets that must contain an itemset.

    Returns:
        A DataFrame with `itemset` (sorted), `n_baskets` and `support`.
    """
    basket_counts = materialize(
        baskets.groupBy(F.sort_array("items").alias("items")).count()
    )
    total_baskets = basket_counts.agg(F.sum("count")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    def count_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.sum("count").alias("n_baskets"))
        return materialize(counts.filter(F.col("n_baskets") >= min_count))

    basket_items = basket_counts.withColumn("item", F.explode("items"))
    frequent_items = count_frequent(basket_items, "item")
    levels = [frequent_items.select(F.array("item").alias("itemset"), "n_baskets")]
    prefixes = materialize(
        _merge_extendable_itemsets(
            _extend_itemsets(
                basket_items.join(frequent_items, "item", "left_semi")
                .groupBy("items", "count")
                .agg(F.sort_array(F.collect_list("item")).alias("rest"))
                .withColumn("itemset", F.slice("rest", 1, 0))
            )
        )
    )
    for size in range(2, max_items + 1):
        # Count candidates on the fly and materialize only those that are frequent and extendable.
        candidates = _extend_itemsets(repartition_if_needed(prefixes))
        levels.append(count_frequent(candidates, "itemset"))
        if size < max_items:
            next_prefixes = materialize(
                _merge_extendable_itemsets(
                    candidates.join(levels[-1], "itemset", "left_semi")
                )
            )
            release(prefixes)
            prefixes = next_prefixes
    release(basket_counts, prefixes)
    return reduce(DataFrame.unionByName, levels).withColumn(
        "support", F.try_divide("n_baskets", F.lit(total_baskets))
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend `itemset` with each item in `rest`, keeping the subsequent items as the new `rest`."""
    return prefixes.select("*", F.posexplode("rest").alias("at", "item")).select(
        F.array_append("itemset", F.col("item")).alias("itemset"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "count",
    )


def _merge_extendable_itemsets(candidates: DataFrame) -> DataFrame:
    """Filter to extendable itemsets and sum their basket counts by `itemset` and `rest`."""
    extendable_df = candidates.filter(F.size("rest") > 0)
    return extendable_df.groupBy("itemset", "rest").agg(F.sum("count").alias("count"))
