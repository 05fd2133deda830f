"""Size row tables that ingest new deliveries incrementally, without a full reload.

Every stored row carries a digest of its source record. A delivery inserts only records with a new
digest, so applying it is idempotent. Records that produce no size rows needn't be tracked,
because their duplicates produce none either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog.offers import FROM_LISTINGS, FROM_UPDATES, is_removal
from sizerun.catalog.size_rows import (
    SIZE_ROW_TYPES,
    explode_size_rows,
    assign_sales_ids_to_distinct,
)
from sizerun.functions.dates import utc_day
from sizerun.functions.text import row_digest
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.schemas import RECORD_COLUMNS
from sizerun.session import temporary_settings
from sizerun.sources.delivery_log import DeliveryLog
from sizerun.sources.file_system import exists, write_new_file
from sizerun.sources.workspace import materialize

_LINEAGE_TYPES = {
    "origin": "string",
    "source_id": "bigint",
    "digest": "binary",
    "crawl_day": "date",
}
STORED_SCHEMA = ", ".join(map(" ".join, (_LINEAGE_TYPES | SIZE_ROW_TYPES).items()))

_ROW_ID_COLUMNS = {FROM_LISTINGS: "listing_id", FROM_UPDATES: "update_id"}

# Concurrent writers keep one file open per day, avoiding a per-task sort that would spill to disk.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _prepare_new_listings(
    delivery: DataFrame,
    origin: str,
    existing_rows: DataFrame | None,
    aliases: DataFrame | None,
    rules: CatalogRules,
) -> DataFrame:
    """Clean the records not yet stored and assign them sales IDs after the current maximum."""
    incoming = delivery.select(
        F.col(_ROW_ID_COLUMNS[origin]).alias("source_id"), *RECORD_COLUMNS
    )
    records = incoming.withColumns(
        {
            "origin": F.lit(origin),
            "digest": row_digest(incoming, RECORD_COLUMNS),
            "crawl_day": utc_day("scraped_at"),
        }
    )
    max_id = (
        0
        if existing_rows is None
        else existing_rows.agg(F.max("sales_id")).first()[0] or 0
    )
    return assign_sales_ids_to_distinct(
        records, "source_id", aliases, rules, max_id + 1, known=existing_rows
    )


class AppendOnlySizeRows:
    """An append-only table of size rows, with one directory per delivery."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aliases: DataFrame | None = None,
        rules: CatalogRules = DEFAULT_RULES,
    ) -> None:
        self.log = DeliveryLog(spark, path, STORED_SCHEMA, compression="zstd")
        self.aliases = aliases
        self.rules = rules

    def load(self, listings: DataFrame) -> None:
        """Append size rows from raw listings."""
        self._append(listings, FROM_LISTINGS)

    def apply(self, updates: DataFrame) -> None:
        """Append a delivery of updates. Removals have no sizes and are skipped."""
        self._append(updates.filter(~is_removal()), FROM_UPDATES)

    def read(self) -> DataFrame:
        """Read all stored size rows."""
        return self.log.read()

    def _append(self, delivery: DataFrame, origin: str) -> None:
        existing_rows = self.read() if self.log.next_number() else None
        new_listings = _prepare_new_listings(
            delivery, origin, existing_rows, self.aliases, self.rules
        )
        self.log.append(
            explode_size_rows(new_listings, self.rules, keep=list(_LINEAGE_TYPES))
        )


class DailySizeRows:
    """A table of size rows partitioned by `crawl_day`, the UTC date the listing was scraped.

    A backfill first stages complete partitions under `_backfills`, then overwrites the table's
    partitions from that copy. An interrupted backfill is completed by the next one. Published
    staging copies can be expired, except for the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aliases: DataFrame | None = None,
        rules: CatalogRules = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.path = path
        self.backfills = DeliveryLog(
            spark, f"{path}/_backfills", STORED_SCHEMA, compression="zstd"
        )
        self.aliases = aliases
        self.rules = rules

    def load(self, listings: DataFrame) -> None:
        """Overwrite the table with size rows from raw listings."""
        new_listings = _prepare_new_listings(
            listings, FROM_LISTINGS, None, self.aliases, self.rules
        )
        self._write(self._rows_by_day(new_listings), "static")

    def apply(self, updates: DataFrame) -> list[str | None]:
        """Backfill late updates, rewriting only the affected partitions, and return their dates."""
        self.finish_backfill()
        existing_rows = self.read()
        delivery = updates.filter(~is_removal())
        new_listings = materialize(
            _prepare_new_listings(
                delivery, FROM_UPDATES, existing_rows, self.aliases, self.rules
            )
        )
        day = F.col("crawl_day").cast("string")
        days = [
            day_str
            for (day_str,) in new_listings.filter("n_kept > 0")
            .select(day)
            .distinct()
            .collect()
        ]
        if days:
            affected_rows = existing_rows.filter(
                day.isin(days) | (day.isNull() & F.lit(None in days))
            )
            self.backfills.append(
                affected_rows.unionByName(self._rows_by_day(new_listings))
            )
            self.finish_backfill()
        return days

    def finish_backfill(self) -> None:
        """Publish the partitions of the latest backfill, unless its success marker exists."""
        backfill_id = self.backfills.next_number() - 1
        marker_path = f"{self.backfills.path}/published-{backfill_id}"
        if backfill_id >= 0 and not exists(self.spark, marker_path):
            self._write(self.backfills.read_delivery(backfill_id), "dynamic")
            write_new_file(self.spark, marker_path, b"")

    def read(self) -> DataFrame:
        """Read all stored size rows. Filtering on `crawl_day` enables partition pruning."""
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def _rows_by_day(self, listings: DataFrame) -> DataFrame:
        # Rebalance to write few files per day, while still splitting days too large for one file.
        rebalanced = listings.hint("rebalance", "crawl_day")
        return explode_size_rows(rebalanced, self.rules, keep=list(_LINEAGE_TYPES))

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = rows.write.options(
            partitionOverwriteMode=overwrite_mode, compression="zstd"
        )
        with temporary_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.mode("overwrite").partitionBy("crawl_day").parquet(self.path)
