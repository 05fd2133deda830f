"""Queries on offered inventory, stock availability and sanctions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog.attributes import (
    filter_by_category,
    with_measures,
    with_subcategory,
)
from sizerun.catalog.size_rows import (
    extra_large_bra_rows,
    extra_large_bra_listings,
    size_rows,
)
from sizerun.plans import inputs
from sizerun.reports import inventory, restocking, sanctions, stock_history
from sizerun.rules import BRAS, EXTRA_LARGE


def retailer_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by the sanctions on their Extra Large bras."""
    return sanctions.retailer_sanctions(
        extra_large_bra_rows(inputs.distinct(spark, data_dir))
    )


def size_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each size group's share of the offered inventory."""
    return inventory.size_group_share(size_rows(inputs.distinct(spark, data_dir)))


def bra_subcategory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the bra inventory in each subcategory (material or style)."""
    bras = filter_by_category(inputs.distinct(spark, data_dir), BRAS)
    return inventory.bra_subcategory_share(size_rows(with_subcategory(bras)))


def bra_style_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the materials and styles that co-occur in bra listings."""
    return inventory.bra_style_pairs(inputs.distinct(spark, data_dir))


def retailer_size_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each retailer's offered sizes and in-stock rates by size group."""
    return inventory.retailer_size_matrix(size_rows(inputs.distinct(spark, data_dir)))


def availability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability by retailer, category and size group, with all subtotals."""
    return inventory.availability_cube(inputs.distinct(spark, data_dir))


def band_cup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bra supply by band and cup size."""
    return inventory.band_cup_grid(
        size_rows(
            filter_by_category(inputs.load_branded_listings(spark, data_dir), BRAS)
        )
    )


def color_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offered colours and their availability by category and size group."""
    return inventory.color_mix(size_rows(inputs.distinct(spark, data_dir)))


def brand_sanction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up Extra Large bra warnings and sanctions by sub-brand, brand and overall."""
    return sanctions.brand_rollup(
        extra_large_bra_listings(inputs.load_branded_listings(spark, data_dir))
    )


def extra_large_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a bra's overall status overstates or understates Extra Large availability."""
    return sanctions.extra_large_rescore(
        extra_large_bra_listings(inputs.distinct(spark, data_dir))
    )


def extra_large_stock_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retailer's Extra Large availability with the other sizes of the same bras."""
    listings = inputs.distinct(spark, data_dir).filter(F.isnotnull("available_size"))
    return sanctions.extra_large_stock_gap(listings)


def sanction_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by the sanction rate of their current offers, regardless of catalog size."""
    offers = inputs.load_current_stock(spark, data_dir, ["retailer"])
    return sanctions.sanction_rate_ranking(extra_large_bra_listings(offers))


def sanction_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's sanctions and rank at every threshold from 5% to 100%."""
    return sanctions.threshold_sweep(
        extra_large_bra_rows(inputs.distinct(spark, data_dir))
    )


def sanction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's daily sanctions and rolling weekly rates."""
    return sanctions.trend(extra_large_bra_rows(inputs.distinct(spark, data_dir)))


def sanction_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses caused by size list formatting for each retailer."""
    return sanctions.correction_impact(inputs.distinct(spark, data_dir))


def sanction_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 listings per retailer and status for manual audit."""
    return sanctions.audit_sample(inputs.distinct(spark, data_dir))


def worst_offers_per_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's top 10 bras by Extra Large restocking priority."""
    offers = inputs.load_current_stock(spark, data_dir, ["retailer", "review_count"])
    return restocking.worst_offers(extra_large_bra_listings(with_measures(offers)))


def sold_out_band_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive sold-out bands for each bra and cup size."""
    bras = filter_by_category(inputs.load_current_stock(spark, data_dir), BRAS)
    return restocking.sold_out_band_runs(size_rows(bras))


def sister_size_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a sold-out bra size has a sister size in stock in the same offer."""
    bras = filter_by_category(
        inputs.load_current_stock(spark, data_dir, ["retailer"]), BRAS
    )
    return restocking.sister_size_cover(size_rows(bras))


def sold_out_size_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of Extra Large bra sizes that are frequently sold out together."""
    offers = inputs.load_current_stock(spark, data_dir)
    return restocking.sold_out_size_sets(extra_large_bra_listings(offers))


def extra_large_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-stock alternative offers and their prices for each sold-out Extra Large size."""
    offers = inputs.product_offers(
        spark, data_dir, ["category", "total_sizes", "available_size", "mrp"]
    )
    priced_offers = with_measures(offers.filter(F.isnotnull("available_size")))
    return restocking.extra_large_alternatives(
        size_rows(priced_offers, groups=[EXTRA_LARGE])
    )


def daily_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each retailer's offers by end-of-day status."""
    return stock_history.daily_stock_position(inputs.listings(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and restock time of each Extra Large stockout."""
    return stock_history.stockout_spells(inputs.listings(spark, data_dir))


def restock_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve of Extra Large stockouts: the fraction lasting over N days."""
    return stock_history.restock_curve(stockout_spells(spark, data_dir))


def size_range_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that delisted Extra Large sizes and flag whether this improved their status."""
    return stock_history.size_range_cuts(inputs.listings(spark, data_dir))
