"""Inventory reports on the distribution and availability of sizes, styles and colours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sizerun.catalog.attributes import filter_by_category, with_color_group, with_styles
from sizerun.catalog.size_rows import size_group_counts
from sizerun.functions.numbers import rounded_percent, share_of_total
from sizerun.operators.arrays import explode_column
from sizerun.rules import (
    BRAS,
    DEFAULT_RULES,
    SANCTION,
    SIZE_GROUP_PREFIXES,
    CatalogRules,
)
from sizerun.sources.workspace import materialize


def stock_counts(size_rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total (`n_rows`) and in-stock (`available_rows`) size rows per group."""
    return size_rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum("is_available").alias("available_rows")
    )


def size_group_share(size_rows: DataFrame) -> DataFrame:
    """Return each size group's share of all offered sizes."""
    return _percent_shares(size_rows, "size_group")


def bra_subcategory_share(size_rows: DataFrame) -> DataFrame:
    """Return each material or style's share of the offered bra sizes."""
    return _percent_shares(size_rows.filter(F.col("category") == BRAS), "subcategory")


def retailer_size_matrix(size_rows: DataFrame) -> DataFrame:
    """Pivot to one row per retailer, with a row count and in-stock rate for each size group."""
    counts, rates = [], []
    for group, prefix in SIZE_GROUP_PREFIXES.items():
        is_in_group = F.col("size_group") == group
        offered = F.sum(F.when(is_in_group, F.col("n_rows")).otherwise(0))
        in_stock = F.sum(F.when(is_in_group, F.col("available_rows")))
        counts.append(offered.alias(f"{prefix}_rows"))
        rates.append(F.try_divide(in_stock, offered).alias(f"{prefix}_rate"))
    group_counts = stock_counts(size_rows, "retailer", "size_group")
    return group_counts.groupBy("retailer").agg(*counts, *rates)


def availability_cube(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate availability by retailer, category and size group, with all subtotals.

    `grouping_level` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. A listing
    has one retailer and one category, so its counts are additive once computed per size group and
    overall. The cube therefore runs on a few rows per retailer and needs no distinct count.
    """
    measures = ("n_rows", "available_rows", "sanction_rows")

    def sum_across_groups(name: str) -> Column:
        return F.aggregate(
            f"group_counts.{name}", F.lit(0), lambda acc, x: acc + x
        ).alias(name)

    null_group = F.lit(None).cast("string").alias("size_group")
    overall = F.struct(
        null_group, sum_across_groups("n_rows"), sum_across_groups("available_rows")
    )
    sanction_rows = F.when(F.col("status") == SANCTION, F.col("n_rows")).otherwise(0)
    base_counts = (
        size_group_counts(listings, rules)
        .select(
            "retailer",
            "category",
            "status",
            F.inline(F.array_append("group_counts", overall)),
        )
        .withColumn("sanction_rows", sanction_rows)
        .filter(F.col("n_rows") > 0)
        .groupBy("retailer", "category", "size_group")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count("*").alias("n_listings"),
        )
    )
    keys = ["retailer", "category", "size_group"]
    groupings = [
        keys,
        ["retailer", "size_group"],
        ["category", "size_group"],
        ["size_group"],
    ]
    level = (F.grouping_id() + F.isnull("size_group").cast("int")).cast("int")
    totals = [F.sum(name).alias(name) for name in (*measures, "n_listings")]
    cube = base_counts.groupingSets(groupings, *keys).agg(
        level.alias("grouping_level"), *totals
    )
    return cube.select("grouping_level", *keys, *measures, "n_listings")


def band_cup_rows(size_rows: DataFrame) -> DataFrame:
    """Filter to bra sizes with a two-digit band and an A to K cup, and add `band` and `cup`."""
    is_band_cup_size = (F.col("category") == BRAS) & F.col("size").rlike(
        "^[0-9]{2}[A-Ka-k]+$"
    )
    return size_rows.filter(is_band_cup_size).withColumns(
        {
            "band": F.left("size", F.lit(2)).try_cast("int"),
            "cup": F.upper(F.substr("size", F.lit(3))),
        }
    )


def band_cup_grid(size_rows: DataFrame) -> DataFrame:
    """Report supply for every band and cup combination, including those with no offers."""
    by_brand = stock_counts(band_cup_rows(size_rows), "band", "cup", "brand_name")
    size_stats = materialize(
        by_brand.groupBy("band", "cup").agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("brand_name").alias("n_brands"),
            (F.sum("available_rows") / F.sum("n_rows")).alias("in_stock_rate"),
        )
    )
    # Bands have two digits, so the collected list holds at most 100 values.
    band_totals = size_stats.groupBy("band").agg(F.sum("n_rows").alias("band_rows"))
    bands = band_totals.agg(F.collect_list(F.struct("band", "band_rows"))).scalar()
    cups = size_stats.select("cup").distinct()
    grid = cups.withColumn("bands", bands).select("cup", F.inline("bands"))
    filled = grid.join(size_stats, ["band", "cup"], "left").fillna(
        0, ["n_rows", "n_brands"]
    )
    return filled.withColumn("band_share", F.col("n_rows") / F.col("band_rows")).drop(
        "band_rows"
    )


def color_mix(size_rows: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Report each colour group's share, in-stock rate and top colour by category and size group."""
    colors = with_color_group(
        stock_counts(size_rows, "category", "size_group", "color"), rules
    )
    frequency_sort_key = F.when(
        F.isnotnull("color"), F.struct(-F.col("n_rows"), "color")
    )
    color_groups = colors.groupBy("category", "size_group", "color_group").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("available_rows") / F.sum("n_rows")).alias("in_stock_rate"),
        F.min_by("color", frequency_sort_key).alias("top_color"),
    )
    share = share_of_total("n_rows", "category", "size_group").alias("share")
    return color_groups.select(
        "category",
        "size_group",
        "color_group",
        "n_rows",
        share,
        "in_stock_rate",
        "top_color",
    )


def bra_style_pairs(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the co-occurrence count and lift of each pair of styles in bra listings.

    Listings are pre-aggregated by style set, so pair generation is bounded by the size of the
    rule table and doesn't grow with the data.
    """
    label_a = F.col("label_a")
    label_b = F.col("label_b")
    share = F.col("share")
    bras = with_styles(filter_by_category(listings, BRAS, rules), rules)
    # Add an empty sentinel label to every bra; its count gives the total number of bras.
    labels = F.sort_array(F.array_append("styles", "")).alias("labels")
    pairs = (
        bras.groupBy(labels)
        .count()
        .transform(explode_column, "labels", "at", "label_a")
        .withColumn(
            "label_b", F.explode(F.slice("labels", F.col("at") + 1, F.size("labels")))
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("n_listings"))
        .withColumn(
            "share",
            F.col("n_listings") / F.max("n_listings").over(Window.partitionBy()),
        )
    )

    def get_support(label: Column) -> Column:
        return F.max(F.when(label_a == label_b, share)).over(Window.partitionBy(label))

    lift = F.when(
        label_a != label_b, share / (get_support(label_a) * get_support(label_b))
    )
    return pairs.withColumn("lift", lift).filter(label_a != "")


def _percent_shares(size_rows: DataFrame, key: str) -> DataFrame:
    counts = size_rows.groupBy(key).agg(F.count("*").alias("n_rows"))
    # Supplied labels are free text, so an unpartitioned window could be too large for one task.
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.withColumn(
        "share_pct", rounded_percent(100 * F.col("n_rows"), total) / 100
    )
