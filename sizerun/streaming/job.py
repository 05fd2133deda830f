"""Base classes and helpers for streaming jobs: storage, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.session import is_single_machine, temporary_settings
from sizerun.sources.delivery_log import UpsertLog
from sizerun.sources.workspace import materialize, release

# On a cluster, store state in RocksDB instead of on the heap, unless the session overrides this.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output, state and checkpoints in one shared folder."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current output. The job must have processed at least one batch."""

    def start(self, source: DataFrame, **trigger: bool | str) -> list[StreamingQuery]:
        """Start or resume the job. `trigger` is passed to `DataStreamWriter.trigger`."""
        writers = self.writers(source)
        # Each query copies the session settings at startup, so they can be restored afterwards.
        with temporary_settings(
            source.sparkSession, stream_settings(source.sparkSession)
        ):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**(trigger or {"processingTime": "0 seconds"}))
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(source, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _append_to(self, df: DataFrame, table: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")


class MicroBatchJob(StreamJob):
    """A streaming job that processes each micro-batch as a DataFrame via `foreachBatch`.

    Batch n reads the job's tables as they were before that batch and writes delivery n, so
    retries after a failure are idempotent.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": source.writeStream.foreachBatch(self.process)}


@contextmanager
def first_seen(
    records: DataFrame, seen: UpsertLog, batch_id: int
) -> Iterator[DataFrame]:
    """Yield distinct records whose `digest` is in no earlier batch, then add them to `seen`.

    Duplicates within the batch are combined before the shuffle, and each digest is stored once.
    """
    seen_digests = seen.history(batch_id, near=records).select("digest")
    new_records = materialize(
        records.distinct().join(seen_digests, "digest", "left_anti")
    )
    try:
        yield new_records
        seen.write(new_records, batch_id)
    finally:
        release(new_records)


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for starting a stateful query."""
    # No output depends on the watermark advancing, so no-data batches would only rewrite state.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    sc = spark.sparkContext
    if is_single_machine(spark):
        # State partitions are never coalesced, and on one machine more than one per core is wasted.
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        settings["spark.sql.shuffle.partitions"] = str(
            min(partitions, sc.defaultParallelism)
        )
    else:
        settings |= {
            key: spark.conf.get(key, default)
            for key, default in LARGE_STATE_SETTINGS.items()
        }
    return settings
