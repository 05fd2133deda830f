"""Queries that compute estimates from data sketches and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from sizerun.catalog.size_rows import extra_large_bra_rows, size_rows
from sizerun.models import category, demand, effects, price, risk, segments, styles
from sizerun.plans import inputs
from sizerun.reports import sketches
from sizerun.sources.workspace import new_folder, write_table


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly offer sketches and use them to estimate distinct offers at each rollup level."""
    weekly = sketches.weekly_offer_sketches(inputs.listings(spark, data_dir))
    return sketches.distinct_offers(
        write_table(weekly, new_folder(spark, "offer-sketches"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price, review count and availability per retailer."""
    return sketches.measure_quantiles(inputs.listings(spark, data_dir))


def approx_frequent_sold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently sold-out brand and size combinations, with approximate counts."""
    return sketches.frequent_sold_out(
        size_rows(inputs.load_branded_listings(spark, data_dir))
    )


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product name."""
    return category.predict_categories(inputs.listings(spark, data_dir))


def list_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a list price for each offer."""
    return price.predict_prices(
        inputs.listings(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def sanction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each observation of an offer, predict the risk of a sanction at its next observation."""
    return risk.predict_sanction_risk(inputs.listings(spark, data_dir))


def assortment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers' brand assortments into five segments by size mix and stock level."""
    return segments.assortment_segments(
        size_rows(inputs.load_branded_listings(spark, data_dir))
    )


def retailer_brand_stock_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each retailer and each brand on Extra Large stockouts."""
    return effects.estimate_stock_effects(
        extra_large_bra_rows(inputs.load_branded_listings(spark, data_dir))
    )


def description_style_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials and styles in descriptions that the rules miss, with their share of bras."""
    return styles.discover_styles(inputs.listings(spark, data_dir))


def size_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each size group's unmet demand and flag undersupplied groups."""
    return demand.estimate_size_demand_gap(
        inputs.listings(spark, data_dir), inputs.updates(spark, data_dir)
    )
