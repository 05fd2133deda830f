"""Jobs that process each update feed record once, regardless of file arrival order.

Record digests are stored by crawl day for deduplication. Duplicates share a crawl day, so a batch
reads only the digests for the days it contains, regardless of the size of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sizerun.catalog.offers import is_removal
from sizerun.catalog.size_rows import extra_large_bra_rows
from sizerun.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from sizerun.functions.text import row_digest
from sizerun.reports.sanctions import sanction_counts
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from sizerun.sources.delivery_log import DeliveryLog, UpsertLog
from sizerun.streaming.job import MicroBatchJob, first_seen

# An update is on time if it is received within this many hours of its crawl.
MAX_DELAY_HOURS = 48

_CONTENT_COLUMNS = (*RECORD_COLUMNS, "is_removed")


def is_on_time() -> Column:
    """Return whether an update arrived on time. Evaluated per row, independent of batching."""
    delay = micros_between("scraped_at", "received_at")
    return delay.between(0, MAX_DELAY_HOURS * MICROS_PER_HOUR).eqNullSafe(True)


class UpdateDedup(MicroBatchJob):
    """Appends deduplicated on-time records to `records` and late rows to `set_aside`."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.seen = _open_dedup_log(spark, folder)
        self.records = DeliveryLog(
            spark, f"{folder}/records", f"{RECORD_SCHEMA}, is_removed boolean"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        late_writer = self._append_to(source.filter(~is_on_time()), "set_aside")
        return super().writers(source) | {"set_aside": late_writer}

    def process(self, updates: DataFrame, batch_id: int) -> None:
        with first_seen(
            _filter_on_time_records(updates), self.seen, batch_id
        ) as new_records:
            self.records.write(new_records, batch_id)

    def read(self) -> DataFrame:
        return self.records.read()


class DailySanctions(MicroBatchJob):
    """Counts Extra Large bra warnings and sanctions per retailer and UTC day, including today."""

    _KEYS = ("crawl_day", "retailer")
    _COUNTERS = ("xl_rows", "warnings", "sanctions")

    def __init__(
        self, spark: SparkSession, folder: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        schema = "crawl_day date, retailer string, xl_rows bigint, warnings bigint, sanctions bigint"
        self.seen = _open_dedup_log(spark, folder)
        self.counts = UpsertLog(
            spark,
            f"{folder}/daily_counts",
            schema,
            self._KEYS,
            locality=F.col("crawl_day"),
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        records = _filter_on_time_records(updates.filter(~is_removal()))
        day = utc_day("scraped_at").alias("crawl_day")
        with first_seen(records, self.seen, batch_id) as new_records:
            deltas = sanction_counts(
                extra_large_bra_rows(new_records, self.rules), day, "retailer"
            )
            stored = self.counts.read(
                batch_id, matching=new_records.select(day, "retailer").distinct()
            )
            totals = (F.sum(name).alias(name) for name in self._COUNTERS)
            updated_counts = (
                deltas.unionByName(stored).groupBy(*self._KEYS).agg(*totals)
            )
            self.counts.write(updated_counts, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


def _filter_on_time_records(updates: DataFrame) -> DataFrame:
    digest = row_digest(updates, _CONTENT_COLUMNS).alias("digest")
    return updates.filter(is_on_time()).select(*_CONTENT_COLUMNS, digest)


def _open_dedup_log(spark: SparkSession, folder: str) -> UpsertLog:
    return UpsertLog(
        spark,
        f"{folder}/seen",
        "digest binary, scraped_at timestamp",
        ["digest", "scraped_at"],
        locality=utc_day("scraped_at"),
    )
