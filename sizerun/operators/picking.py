"""Select the first or top N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, sorted ascending by `order_by`.

    The whole row is shuffled as a single struct, so prune unneeded columns beforehand.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), sort_key).alias("_row")
    )
    return first_rows.select(*keys, "_row.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, with a 1-based row number in `rank_col`.

    Spark plans a filtered row number as a window group limit on both sides of the shuffle, so
    each task shuffles at most `limit` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)
