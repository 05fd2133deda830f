"""Strategies for joining a large table to a table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sizerun.functions.numbers import bitmap_index_and_mask
from sizerun.sources.workspace import materialize

# A run is a range of 32 consecutive keys. Each task sorts about `_ROWS_PER_TASK` rows per table
# in memory.
_RUN_BITS = 5
_ROWS_PER_TASK = 600_000

# Bitmap size for `with_bitmap_filter_flag`: a prime number of bits, about a million 64-bit words.
_SCREEN_BITS = 2**26 - 5


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join to a lookup `table` that has one row per key.

    The join keys are packed into a struct, which forces a shuffle directly before the join on
    both sides, even if `table` was just grouped by the same keys. Adaptive query execution (AQE)
    can only split a skewed partition when the plan has this shape.
    """
    join_key = F.struct(*keys)
    lookup_df = table.withColumn("_key", join_key).drop(*keys)
    return rows.withColumn("_key", join_key).join(lookup_df, "_key", how).drop("_key")


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join with up to about `block_rows` matches per left row per task.

    AQE splits skewed partitions by input bytes, not by output rows. Here the right rows of a
    skewed key are salted into blocks, and its left rows are replicated to every block.
    """
    n_blocks = F.ceil(F.count("*") / block_rows).alias("_blocks")
    skewed_keys = materialize(right.groupBy(*keys).agg(n_blocks).filter("_blocks > 1"))
    # Size estimates ignore rows added by an explode, so force a sort-merge join over a broadcast.
    if skewed_keys.isEmpty():
        return left.hint("merge").join(right, list(keys))
    n_salts = F.coalesce("_blocks", F.lit(1))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        salted_df = lookup_join(rows, skewed_keys, keys, "left").withColumn(
            "_block", salt
        )
        return salted_df.drop("_blocks").repartition(n_partitions, *keys, "_block")

    replicated_left = repartition_with_salt(
        left, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_right = repartition_with_salt(
        right, F.pmod(F.xxhash64(*right.columns), n_salts)
    )
    return (
        replicated_left.hint("merge")
        .join(salted_right, [*keys, "_block"])
        .drop("_block")
    )


def deal_in_runs(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition rows by short runs of consecutive integer keys, for use with `join_runs`.

    Rows with adjacent keys often share values, so colocating them compresses shuffle output far
    better than partitioning by the key itself. Shuffle size is then a poor estimate of task
    memory, so `row_count` determines the partition count. Pass the same count for all tables.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, row_count // _ROWS_PER_TASK), F.shiftright(key, _RUN_BITS)
    )


def join_runs(left: DataFrame, right: DataFrame, key: str, dealt_by: str) -> DataFrame:
    """Inner join two co-partitioned outputs of `deal_in_runs` on `key` without another shuffle.

    `right` must be partitioned by `key`, and `left` by `dealt_by`, which must hold the same values
    as its `key` column.
    """
    right_key = F.col("_key")
    same_run = F.shiftright(dealt_by, _RUN_BITS) == F.shiftright(right_key, _RUN_BITS)
    # Use `between` because an equality predicate on the key would reshuffle both sides.
    join_condition = same_run & F.col(key).between(right_key, right_key)
    return left.join(
        right.withColumnRenamed(key, "_key").hint("merge"), join_condition
    ).drop("_key")


def join_and_deduplicate(
    rows: DataFrame, lookup_df: DataFrame, id_col: str, tag_col: str
) -> DataFrame:
    """Join `rows` to `lookup_df` on `id_col` and `tag_col`, keeping one match per lookup row.

    The join and deduplication share a single shuffle that colocates adjacent ids. Ids are integers
    and may be duplicated or null. Tags in `lookup_df` must be unique and non-null.
    """
    payload_cols = [name for name in lookup_df.columns if name not in (id_col, tag_col)]
    markers = lookup_df.select(id_col, tag_col, F.struct(*payload_cols).alias("_pick"))
    is_data_row = F.isnull("_pick")
    markers_first_window = Window.partitionBy(F.shiftright(id_col, 10)).orderBy(
        id_col, tag_col, is_data_row
    )
    follows_marker = is_data_row & (
        F.lag(tag_col).over(markers_first_window) == F.col(tag_col)
    )
    return (
        rows.unionByName(markers, allowMissingColumns=True)
        .withColumn(
            "_picked", F.when(follows_marker, F.lag("_pick").over(markers_first_window))
        )
        .filter(F.isnotnull("_picked"))
        .select(*rows.columns, "_picked.*")
    )


def with_bitmap_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the row's integer `key` is absent from `keys_df`.

    Broadcasts a bitmap of bounded size to avoid shuffling `rows`. Collisions can produce false
    positives, so the flagged rows still need an exact join.
    """
    bit_position = F.pmod(F.coalesce(key, F.lit(0)), F.lit(_SCREEN_BITS))
    word_index, bit_mask = bitmap_index_and_mask(bit_position)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    joined_df = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined_df.select(*rows.columns, is_set.alias(flag_col))


def broadcast_if_few(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Add a broadcast hint if `table` has at most `max_rows` rows.

    Triggers a count and assumes narrow rows. Larger tables are left to a shuffle join.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def filter_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is not in the existing table.

    Existing keys are first semi-joined to the incoming keys. If the incoming batch is small enough
    to broadcast, the existing table needs only a single-column scan and no shuffle. For larger
    batches, each task deduplicates the existing keys before the shuffle.
    """
    matched_keys = (
        existing_df.select(key)
        .distinct()
        .join(incoming_df.select(key), key, "left_semi")
    )
    return incoming_df.join(matched_keys, key, "left_anti")
