"""Skew-tolerant running aggregates and previous/next values over ordered groups.

A window function processes each group in a single task. This module splits skewed groups into
blocks of consecutive positions: the window runs within each block, and one summary row per block
propagates the result across block boundaries. Without skewed groups the plan is a regular window.
Block boundaries affect only load balancing, never the result.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Session config: groups with more rows than this are considered skewed and split into blocks.
MAX_GROUP_ROWS_SETTING = "spark.sizerun.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 20_000

# Above this many skewed groups, split all groups instead of listing the skewed ones in a filter.
MAX_LISTED_GROUPS = 1_000

_BLOCKS_PER_TASK = 8
_MAX_BLOCKS = 50_000
_SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate over all rows preceding, or all rows following, the current row."""

    value: Column

    @abstractmethod
    def along(self, value: Column) -> Column:
        """Return the aggregate expression to evaluate over an ordered window."""

    @abstractmethod
    def combine(self, near: Column, far: Column) -> Column:
        """Merge the within-block result (`near`) with the cross-block result (`far`)."""

    def of_block(self, order: Column, ahead: bool) -> Column:
        """Return the aggregate expression that summarizes an entire block."""
        return self.along(self.value)


class RunningSum(RunningAggregate):
    """Running sum, or 0 if there are no values."""

    def along(self, value: Column) -> Column:
        return F.sum(value)

    def combine(self, near: Column, far: Column) -> Column:
        return F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))


class RunningMax(RunningAggregate):
    """Running maximum, or null if there are no values."""

    def along(self, value: Column) -> Column:
        return F.max(value)

    def combine(self, near: Column, far: Column) -> Column:
        return F.greatest(near, far)


class NearestNonNull(RunningAggregate):
    """Non-null value closest to the current row, or null if there is none."""

    def along(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def combine(self, near: Column, far: Column) -> Column:
        return F.coalesce(near, far)

    def of_block(self, order: Column, ahead: bool) -> Column:
        agg_func = F.min_by if ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), order))


@dataclass(frozen=True)
class Ordering:
    """Grouping keys, sort order and block assignment for skewed groups. Create with `fit`."""

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    block: Column | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        position: Column,
        ties: Sequence[str] = (),
    ) -> Self:
        """Detect skewed groups and estimate their block boundaries.

        Args:
            rows: The rows to order, or a superset of them that is cheaper to scan.
            keys: Grouping columns. If empty, all rows form one group, which is always split.
            position: Numeric sort key within each group. Must not be null or NaN.
            ties: Tiebreaker columns for rows with the same position.
        """
        base_ordering = cls(tuple(keys), (position, *map(F.col, ties)))
        if keys:
            limit = int(
                rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, None)
                or DEFAULT_MAX_GROUP_ROWS
            )
            group_hash = F.xxhash64(*keys)
            skewed_groups = (
                rows.groupBy(group_hash).count().filter(F.col("count") > limit)
            )
            skewed_counts = dict(skewed_groups.take(MAX_LISTED_GROUPS + 1))
            if not skewed_counts:
                return base_ordering
            if len(skewed_counts) <= MAX_LISTED_GROUPS:
                is_skewed = group_hash.isin(*skewed_counts)
                boundaries = _estimate_block_boundaries(
                    rows.filter(is_skewed), position, sum(skewed_counts.values())
                )
                return replace(
                    base_ordering,
                    block=F.when(is_skewed, _block_index(position, boundaries)),
                )
        return replace(
            base_ordering,
            block=_block_index(
                position, _estimate_block_boundaries(rows, position, rows.count())
            ),
        )

    def within(self, *keys: str) -> Self:
        """Return a copy of this ordering with additional grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    def look_back(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over the preceding rows in each row's group."""
        return self._accumulate(rows, columns, ahead=False)

    def look_ahead(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over the following rows in each row's group."""
        return self._accumulate(rows, columns, ahead=True)

    def _accumulate(
        self, rows: DataFrame, columns: dict[str, RunningAggregate], ahead: bool
    ) -> DataFrame:
        if self.block is None:
            row_window = _exclusive_window(self.keys, self.order, ahead)
            return rows.withColumns(
                {
                    name: agg.combine(
                        agg.along(agg.value).over(row_window), F.lit(None)
                    )
                    for name, agg in columns.items()
                }
            )

        blocked_df = rows.withColumn(
            "_block", F.struct(*self.keys, self.block.alias("_number"))
        )
        sort_key = F.struct(*self.order)
        block_summaries = (
            blocked_df.filter(self.block.isNotNull())
            .groupBy("_block")
            .agg(
                *(
                    agg.of_block(sort_key, ahead).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        cross_block_window = _exclusive_window(
            [f"_block.{key}" for key in self.keys], [F.col("_block._number")], ahead
        )
        cross_block_df = block_summaries.select(
            "_block",
            *(
                agg.along(F.col(name)).over(cross_block_window).alias(f"_far_{name}")
                for name, agg in columns.items()
            ),
        )
        row_window = _exclusive_window(["_block"], self.order, ahead)
        within_block_df = blocked_df.withColumns(
            {
                name: agg.along(agg.value).over(row_window)
                for name, agg in columns.items()
            }
        )
        return within_block_df.join(cross_block_df, "_block", "left").select(
            *rows.columns,
            *(
                agg.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
                for name, agg in columns.items()
            ),
        )


def number_rows(rows: DataFrame, position: str, name: str) -> DataFrame:
    """Assign row numbers 1..N in parallel by a unique numeric column. Scans `rows` repeatedly."""
    counted_df = Ordering.fit(rows, (), F.col(position)).look_back(
        rows, _before=RunningSum(F.lit(1))
    )
    return counted_df.withColumn(name, F.col("_before") + 1).drop("_before")


def _exclusive_window(
    keys: Sequence[str], order: Sequence[Column], ahead: bool
) -> WindowSpec:
    # Reverse the sort to look ahead, because Spark recomputes a shrinking frame for every row.
    sort_cols = [column.desc() if ahead else column for column in order]
    return (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _estimate_block_boundaries(
    rows: DataFrame, position: Column, row_count: int
) -> list[float]:
    """Estimate boundaries for blocks of roughly equal size from a bounded sample."""
    spark = rows.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sample_size = min(n_tasks * _BLOCKS_PER_TASK, _MAX_BLOCKS) * _SAMPLES_PER_BLOCK
    sample_df = rows.select(position.cast("double")).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    positions = sorted(
        pos
        for (pos,) in sample_df.take(2 * sample_size)
        if pos is not None and math.isfinite(pos)
    )
    return sorted(set(positions[::_SAMPLES_PER_BLOCK]))


def _block_index(position: Column, boundaries: Sequence[float]) -> Column:
    """Count the boundaries at or before `position` using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<double>")
    steps = [2**bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, index + step - 1) <= position.cast("double")
        return F.when(can_advance, index + step).otherwise(index)

    return F.coalesce(F.aggregate(F.lit(steps), F.lit(0), advance), F.lit(0))
