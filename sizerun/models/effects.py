"""Separate retailer and brand effects on Extra Large stock-outs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.size_rows import is_extra_large_bra
from sizerun.operators.ridge import fit_two_way_effects
from sizerun.reports.inventory import stock_counts
from sizerun.sources.workspace import materialize


def estimate_stock_effects(size_rows_df: DataFrame, penalty: float = 50) -> DataFrame:
    """Return the raw in-stock rate and adjusted `stock_index` for each retailer and brand.

    The index is 1 plus the additive effect on the in-stock rate, controlling for the other factor,
    so values below 1 indicate lower availability. The ridge penalty shrinks each effect toward
    zero, equivalent to adding `penalty` average rows.
    """
    xl_df = size_rows_df.filter(is_extra_large_bra()).dropna(
        subset=["retailer", "brand_name"]
    )
    counts_df = materialize(
        stock_counts(xl_df, "retailer", F.col("brand_name").alias("brand"))
    )
    in_stock_rate = F.sum("available_rows") / F.sum("n_rows")
    overall_rate = counts_df.agg(in_stock_rate).first()[0] or 0.0
    residuals_df = counts_df.select(
        F.col("retailer").alias("left"),
        F.col("brand").alias("right"),
        F.col("n_rows").alias("weight"),
        (F.col("available_rows") - overall_rate * F.col("n_rows")).alias("total"),
    )
    stock_index_df = fit_two_way_effects(residuals_df, penalty).select(
        F.when(F.col("side") == "left", "retailer").otherwise("brand").alias("factor"),
        F.col("level").alias("factor_value"),
        (1 + F.col("effect")).alias("stock_index"),
    )
    return (
        counts_df.unpivot(
            ["n_rows", "available_rows"],
            ["retailer", "brand"],
            "factor",
            "factor_value",
        )
        .groupBy("factor", "factor_value")
        .agg(F.sum("n_rows").alias("n_rows"), in_stock_rate.alias("raw_rate"))
        .join(stock_index_df, ["factor", "factor_value"])
    )
