"""Streaming catalog job that transforms incoming JSON files into scored size rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sizerun.catalog import attributes
from sizerun.catalog.size_rows import SIZE_ROW_TYPES, size_rows
from sizerun.functions.text import text_digest
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.schemas import RECORD_COLUMNS
from sizerun.sources.delivery_log import DeliveryLog, UpsertLog
from sizerun.sources.json_feed import parse_records
from sizerun.sources.workspace import cached
from sizerun.streaming.job import MicroBatchJob, first_seen

_SIZE_COLUMNS = (
    "retailer",
    "product_name",
    "brand_name",
    "sub_brand_name",
    "category",
    "subcategory",
    "color_group",
    "size",
    "size_group",
    "is_available",
    "sales_amount",
    "availability_percentage",
    "status",
    "warning_sanction",
)


class FeedSizeRows(MicroBatchJob):
    """Appends size rows for new records to `size_rows` and malformed lines to `quarantine`.

    The source is a stream of feed lines. Duplicates can arrive arbitrarily late, so the job
    retains the 32-byte digest of every record indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: DataFrame | None = None,
        rules: CatalogRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.aliases = aliases
        columns = ", ".join(f"{name} {SIZE_ROW_TYPES[name]}" for name in _SIZE_COLUMNS)
        self.size_rows = DeliveryLog(
            spark, f"{folder}/size_rows", f"page_url string, {columns}"
        )
        self.seen = UpsertLog(spark, f"{folder}/seen", "digest binary", ["digest"])

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        malformed_df = (
            parse_records(source, ()).select("file_name", "corrupt_record").dropna()
        )
        return super().writers(source) | {
            "quarantine": self._append_to(malformed_df, "quarantine")
        }

    def process(self, lines: DataFrame, batch_id: int) -> None:
        valid_df = parse_records(lines, RECORD_COLUMNS).filter(
            F.isnull("corrupt_record")
        )
        digest = text_digest(RECORD_COLUMNS).alias("digest")
        with (
            cached(valid_df.select(*RECORD_COLUMNS, digest)) as records,
            first_seen(records, self.seen, batch_id) as new_records,
        ):
            size_rows_df = (
                attributes.with_brand(new_records, self.aliases)
                .transform(attributes.with_subcategory, self.rules)
                .transform(attributes.with_color_group, self.rules)
                .transform(attributes.with_measures, self.rules)
                .transform(size_rows, self.rules)
            )
            self.size_rows.write(size_rows_df, batch_id)

    def read(self) -> DataFrame:
        return self.size_rows.read()
