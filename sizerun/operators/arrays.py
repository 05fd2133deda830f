"""Explode array columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_column(
    rows: DataFrame, array: str, position: str, element: str
) -> DataFrame:
    """Explode an array column into one row per element, with its position.

    For a regular explode, Spark infers a filter on the array's size and pushes it down, which
    evaluates the array expression twice. An outer explode avoids that filter.
    """
    exploded_df = rows.select("*", F.posexplode_outer(array).alias(position, element))
    return exploded_df.filter(F.isnotnull(position))
