"""Profile null counts and exact duplicates in any DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return a single row of null counts per column, weighting each input row by `weight`."""

    def count_nulls(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.isnull(name), weight)), F.lit(0)).alias(name)

    return df.agg(*map(count_nulls, df.columns))


def deduplicate_with_counts(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in `copies`.

    If given, `id_col` is excluded from the comparison and its minimum among duplicates is kept.
    """
    id_aggs = [F.min(id_col).alias(id_col)] if id_col else []
    grouped = df.groupBy(*(name for name in df.columns if name != id_col))
    return grouped.agg(*id_aggs, F.count("*").alias("copies")).select(
        *df.columns, "copies"
    )


def summarize_deduplication(deduplicated_df: DataFrame) -> DataFrame:
    """Summarize `deduplicate_with_counts` output as original, cleaned and removed row counts."""
    counts = deduplicated_df.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("original_rows"),
        F.count("*").alias("cleaned_rows"),
    )
    return counts.withColumn(
        "removed_rows", F.col("original_rows") - F.col("cleaned_rows")
    )
