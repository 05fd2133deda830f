"""Streaming exact deduplication over Parquet files, with state that never expires.

Texts are duplicates if they are identical after removing whitespace. For each digest, Spark's
RocksDB state store holds the ID of the first document seen and a *locator* (file and row) for its
content, never the content itself. When a later document matches a stored digest, both texts are
fetched by locator and compared in full, so a hash collision never merges distinct documents.

All logic uses native Spark expressions. Partial aggregation runs before the state update, so a
heavily duplicated text reaches the state store as one row per task.
"""

import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sizerun.llm.text import WHITESPACE, text_or_empty
from sizerun.operators.joins import broadcast_if_few, lookup_join
from sizerun.session import temporary_settings
from sizerun.sources.file_system import list_committed_folders
from sizerun.sources.workspace import (
    materialize,
    release,
    create_temporary_folder,
    write_table,
)
from sizerun.streaming.job import LARGE_STATE_SETTINGS, stream_settings

_ROCKSDB_STATE_SETTINGS = LARGE_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_LOCATOR_TYPE = "struct<file: string, row: long>"


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all whitespace."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def sha256_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `content`."""
    return F.unhex(F.sha2(content, 256))


class ExactDeduplicator:
    """Deduplicates documents that arrive as Parquet files under a landing path.

    Args:
        spark: The Spark session.
        landing: A Parquet file or a directory of them. Files must not change after landing,
            because locators reference their rows.
        folder: A shared directory for the checkpoint and ledger. Reuse it to resume the job.
        schema: The schema of the `doc_id` and `text` columns in the files.
        digest: A hash function that maps normalized content to a binary state key.
        files_per_batch: The maximum number of files per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        schema: str | StructType = "doc_id long, text string",
        digest: Callable[[Column], Column] = sha256_digest,
        files_per_batch: int = 10_000,
    ) -> None:
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.digest = digest
        self.files_per_batch = files_per_batch

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the stream. `trigger` is forwarded to `DataStreamWriter.trigger`."""
        writer = (
            self._state_updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._record_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
        )
        with temporary_settings(
            self.spark, stream_settings(self.spark) | _ROCKSDB_STATE_SETTINGS
        ):
            return writer.start()

    def catch_up(self) -> None:
        """Process all files that have landed since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def ledger(self) -> DataFrame:
        """Return one row per processed document, with its matching state entry.

        `is_copy` is true if the document is a verified duplicate of document `first_id`.
        `collision` holds the normalized content if only the digest matches, and is otherwise null.
        """
        id_type = self.schema["doc_id"].dataType.simpleString()
        schema = (
            f"digest binary, doc_id {id_type}, n_chars int, locator {_LOCATOR_TYPE}, "
            f"first_id {id_type}, first_locator {_LOCATOR_TYPE}, collision string, is_copy boolean"
        )
        batches = list_committed_folders(self.spark, f"{self.folder}/ledger/*")
        paths = (f"{self.folder}/ledger/{batch}" for batch in batches)
        return self.spark.read.schema(schema).parquet(*paths)

    def decisions(self) -> DataFrame:
        """Return the deduplication result for each processed document.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.

        Each duplicate group keeps the document whose raw text has the most code points, breaking
        ties by smallest `doc_id` (nulls last). Among identical rows, exactly one is kept. Null,
        empty and whitespace-only texts are all equal. Results don't depend on arrival order.
        """
        ledger = self.ledger()
        group_keys = ["first_locator", "collision"]
        canonical_docs = ledger.groupBy(*group_keys).agg(
            F.min(_precedence()).alias("keeper"), F.count("*").alias("group_size")
        )
        return lookup_join(ledger, canonical_docs, group_keys).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _state_updates(self) -> DataFrame:
        """Stream one state entry per digest and one row per input file in each micro-batch."""
        parent, _, name = self.landing.rpartition("/")
        reader = self.spark.readStream.schema(self.schema).options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        # The file source requires a directory or a glob, and a glob can also match a single file.
        fingerprints = self._fingerprints(reader.parquet(f"{parent}/{{{name}}}"))
        keys = F.array(
            F.struct("digest", F.lit(None).cast("string").alias("file")),
            F.struct(F.lit(None).cast("binary").alias("digest"), F.col("locator.file")),
        )
        # The timestamp is fixed per micro-batch, even on replay, so a state entry never changes.
        entry = F.struct(
            F.current_timestamp().alias("seen"), _precedence().alias("document")
        )
        return (
            fingerprints.select(F.inline(keys), entry.alias("entry"))
            .groupBy("digest", "file")
            .agg(F.min("entry").alias("entry"))
            .select(
                "digest",
                "file",
                F.col("entry.document.doc_id").alias("first_id"),
                F.col("entry.document.locator").alias("first_locator"),
            )
        )

    def _record_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's digest matches and write its ledger rows idempotently."""
        temp_dir = create_temporary_folder(self.spark)
        write_table(batch, temp_dir.path)
        # The streaming session has AQE disabled, so it wouldn't split a skewed digest's partition.
        updates = self.spark.read.schema(batch.schema).parquet(temp_dir.path)
        entries = updates.filter(F.col("file").isNull()).drop("file")
        batch_docs = materialize(
            self._fingerprints(self._read_files(updates.select("file"))).join(
                entries, "digest"
            )
        )
        is_candidate = F.col("locator") != F.col("first_locator")
        candidates = batch_docs.filter(is_candidate).select("locator", "first_locator")
        contents = self._fetch(
            candidates.select(F.explode(F.array(*candidates.columns)).alias("locator"))
        )
        collisions = (
            candidates.join(contents, "locator")
            .join(contents.toDF("first_locator", "first_content"), "first_locator")
            .filter(F.col("content") != F.col("first_content"))
            .select("locator", F.col("content").alias("collision"))
        )
        verified_docs = batch_docs.join(collisions, "locator", "left")
        write_table(
            verified_docs.withColumn(
                "is_copy", is_candidate & F.col("collision").isNull()
            ),
            f"{self.folder}/ledger/{batch_id:010d}",
        )
        release(batch_docs, contents)
        temp_dir.remove()

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            self.digest(remove_whitespace(text_or_empty())).alias("digest"),
            "doc_id",
            F.length(text_or_empty()).alias("n_chars"),
            _row_locator(),
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalized `content` at each `locator`, reading only the referenced files."""
        texts = self._read_files(locators.select("locator.file")).select(
            _row_locator(), "text"
        )
        matched = texts.join(
            broadcast_if_few(locators.distinct()), "locator", "left_semi"
        )
        content = remove_whitespace(text_or_empty())
        return materialize(matched.select("locator", content.alias("content")))

    def _read_files(self, files: DataFrame) -> DataFrame:
        """Read the documents in each `file`.

        The paths are collected to the driver, which needs such a list to plan any scan.
        """
        raw_paths = (unquote(uri) for (uri,) in files.dropna().distinct().collect())
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in raw_paths
        )
        return self.spark.read.schema(self.schema).parquet(*escaped_paths)


def find_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Return `ExactDeduplicator.decisions` for a Parquet table, streaming directly from `path`."""
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    job = ExactDeduplicator(spark, path, create_temporary_folder(spark).path, schema)
    job.catch_up()
    return job.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping all columns. The input is first staged in shared storage."""
    spark = docs.sparkSession
    staging_path = create_temporary_folder(spark).path
    staging_columns = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    staged_docs = write_table(
        docs.toDF(*staging_columns), staging_path, compression="zstd"
    )
    duplicates = materialize(
        find_exact_duplicates(spark, staging_path).filter("NOT kept").select("locator")
    )
    deduplicated = staged_docs.select("*", _row_locator()).join(
        broadcast_if_few(duplicates), "locator", "left_anti"
    )
    return deduplicated.select(*staging_columns).toDF(*docs.columns)


def _row_locator() -> Column:
    locator = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return locator.cast(_LOCATOR_TYPE).alias("locator")


def _precedence() -> Column:
    """Return a sort key that ranks the document to keep first."""
    return F.struct(
        (-F.col("n_chars")).alias("brevity"),
        F.col("doc_id").isNull().alias("is_anonymous"),
        "doc_id",
        "locator",
    )
