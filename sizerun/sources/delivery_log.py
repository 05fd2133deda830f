"""Parquet tables stored as numbered batches (deliveries), with idempotent, retry-safe writes.

Each delivery has its own folder and becomes visible only once Spark writes its `_SUCCESS` marker.
Committed folders are immutable, so readers never see a partial delivery. Each table supports a
single writer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sizerun.operators.joins import lookup_join, with_bitmap_filter_flag
from sizerun.operators.picking import first_per_key
from sizerun.sources.file_system import list_committed_folders

# Column recording the ID of the delivery that wrote each row.
DELIVERY_COLUMN = "delivery"

# Hash bucket column used to cluster a keyed table's files, and the number of buckets.
_BUCKET, _BUCKETS = "bucket", 1_024


class DeliveryLog:
    """An append-only table of committed deliveries. `options` are passed to the Parquet writer."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, **options: str
    ) -> None:
        self.spark = spark
        self.path = path
        self._options = options
        self._reader = spark.read.schema(f"{schema}, {DELIVERY_COLUMN} bigint")
        self.columns = self._reader.parquet().drop(DELIVERY_COLUMN).columns

    def next_number(self) -> int:
        """Return the ID following the last committed delivery, or 0 for a new table."""
        return max(self._numbers("delivery"), default=-1) + 1

    def has(self, delivery_id: int) -> bool:
        """Return whether the given delivery is committed."""
        return bool(
            list_committed_folders(self.spark, self._folder("delivery", delivery_id))
        )

    def write(self, df: DataFrame, delivery_id: int) -> None:
        """Write a delivery unless it is already committed, overwriting any partial attempt."""
        if not self.has(delivery_id):
            delivery_df = df.select(
                *self.columns, F.lit(delivery_id).cast("bigint").alias(DELIVERY_COLUMN)
            )
            self._store(delivery_df, "delivery", delivery_id)

    def append(self, df: DataFrame) -> None:
        """Write `df` as the next delivery."""
        self.write(df, self.next_number())

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed deliveries, or only those with an ID less than `before`."""
        folders = [
            self._folder("delivery", n) for n in self._numbers("delivery", before)
        ]
        return self._reader.parquet(*folders).select(self.columns)

    def read_delivery(self, delivery_id: int) -> DataFrame:
        """Read a single committed delivery."""
        return self._reader.parquet(self._folder("delivery", delivery_id)).select(
            self.columns
        )

    def _store(self, df: DataFrame, prefix: str, delivery_id: int) -> None:
        # Enable the _SUCCESS marker explicitly, since some clusters disable it.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**self._options).mode("overwrite").parquet(
            self._folder(prefix, delivery_id)
        )

    def _folder(self, prefix: str, delivery_id: int) -> str:
        return f"{self.path}/{prefix}-{delivery_id:010d}"

    def _numbers(self, prefix: str, before: int | None = None) -> list[int]:
        folder_names = list_committed_folders(self.spark, f"{self.path}/{prefix}-*")
        delivery_ids = (int(name.removeprefix(f"{prefix}-")) for name in folder_names)
        return [n for n in delivery_ids if before is None or n < before]


class UpsertLog(DeliveryLog):
    """A merge-on-read table in which each delivery upserts rows by key.

    A delivery writes only changed rows. A full snapshot is written every `snapshot_every`
    deliveries, which bounds the number of folders a read has to merge.

    Files are clustered by a hash bucket of `locality`, an expression over the key columns that
    defaults to all of them. Lookups skip row groups that contain none of the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
        locality: Column | None = None,
        **options: str,
    ) -> None:
        super().__init__(spark, path, f"{schema}, {_BUCKET} int", **options)
        self.columns = self.columns[:-1]
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        key_hash = F.xxhash64(*self.keys) if locality is None else F.xxhash64(locality)
        self._bucket = F.pmod(key_hash, F.lit(_BUCKETS)).cast("int")

    def write(self, df: DataFrame, delivery_id: int) -> None:
        """Write a delivery, and a snapshot if one is due. `df` must be unique by key."""
        super().write(df, delivery_id)
        if (
            delivery_id - max(self._numbers("snapshot"), default=0)
            >= self.snapshot_every
        ):
            snapshot_df = self.read(before=delivery_id + 1).withColumn(
                DELIVERY_COLUMN, F.lit(delivery_id).cast("long")
            )
            self._store(snapshot_df, "snapshot", delivery_id)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        columns: Sequence[str] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally selecting only the keys and `columns`.

        `matching` has a subset of the key columns and filters the result with a semi join. The
        scan is pruned to its buckets, or to those of `near` if given. Without `matching`, only the
        later deliveries are deduplicated; the base folder, which holds most rows, is just
        anti-joined against their keys.
        """
        output_cols = self.columns if columns is None else [*self.keys, *columns]
        if matching is not None:
            history_df = self.history(before, matching if near is None else near)
            return self._newest(
                lookup_join(history_df, matching, matching.columns, "left_semi"),
                output_cols,
            )
        folders = self._live_folders(before)
        base_df = self._reader.parquet(*folders[:1])
        updates_df = self._reader.parquet(*folders[1:])
        if len(folders) < 2:
            return base_df.select(output_cols)
        return self._merge(base_df, updates_df, output_cols)

    def history(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot and all later deliveries, including superseded rows.

        If `near` is given, the scan is pruned to the buckets that its rows hash to.
        """
        folders = self._live_folders(before)
        df = self._reader.parquet(*folders)
        if folders and near is not None:
            buckets = [
                str(bucket)
                for (bucket,) in near.select(self._bucket).distinct().collect()
            ]
            df = df.filter(f"{_BUCKET} IN ({', '.join(buckets) or 'NULL'})")
        return df.drop(_BUCKET) if folders else df.drop(_BUCKET).limit(0)

    def _live_folders(self, before: int | None) -> list[str]:
        snapshot_id = max(self._numbers("snapshot", before), default=-1)
        folders = [self._folder("snapshot", snapshot_id)] if snapshot_id >= 0 else []
        delivery_ids = (n for n in self._numbers("delivery", before) if n > snapshot_id)
        return [*folders, *(self._folder("delivery", n) for n in delivery_ids)]

    def _store(self, df: DataFrame, prefix: str, delivery_id: int) -> None:
        super()._store(
            self._laid_out(df.withColumn(_BUCKET, self._bucket)), prefix, delivery_id
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)

    def _merge(
        self, base_df: DataFrame, updates_df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        unchanged_df = lookup_join(
            base_df.select(output_cols),
            updates_df.select(self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest(updates_df, output_cols))

    def _newest(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        latest_df = first_per_key(
            df.select(*output_cols, DELIVERY_COLUMN), self.keys, -F.col(DELIVERY_COLUMN)
        )
        return latest_df.select(*output_cols)


class GroupedUpsertLog(UpsertLog):
    """An upsert log for tables that are read in full and updated in small groups of rows.

    `group` names an integer column that must never change for a given `key`. Writes need no
    shuffle, and reads shuffle little more than the groups that have updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        group: str,
        **options: str,
    ) -> None:
        super().__init__(spark, path, schema, [key], locality=F.lit(0), **options)
        self.group = group

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df

    def _merge(
        self, base_df: DataFrame, updates_df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        key = F.col(self.keys[0])
        may_have_updates = F.col("_is_touched")
        flagged_df = with_bitmap_filter_flag(
            base_df, updates_df, self.group, "_is_touched"
        )
        group_window = Window.partitionBy(self.group).orderBy(
            key, F.desc(DELIVERY_COLUMN)
        )
        last_updated_key = F.max(F.when(F.col("_is_later"), key)).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_df = (
            flagged_df.filter(may_have_updates)
            .unionByName(
                updates_df.withColumn("_is_later", F.lit(True)),
                allowMissingColumns=True,
            )
            .withColumn("_is_replaced", key.eqNullSafe(last_updated_key))
            .filter(~F.col("_is_replaced"))
        )
        return (
            flagged_df.filter(~may_have_updates)
            .select(output_cols)
            .unionByName(merged_df.select(output_cols))
        )
