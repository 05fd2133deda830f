"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including any extra columns. Null text is treated as
empty, each row is treated as a separate document, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sizerun.llm.exact_dedup import drop_exact_duplicates
from sizerun.llm.host_quality import filter_by_quality
from sizerun.llm.mixing import mix_documents
from sizerun.llm.near_dedup import drop_near_duplicates
from sizerun.llm.queries import byte_tokens
from sizerun.sources.workspace import (
    scratch_scope,
    create_temporary_folder,
    write_table,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, fail a quality rule or come from a mostly failing source."""
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Prefer the longest text, then the smallest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones by up to 2x."""
    return mix_documents(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and hash the decoded tokens as a round-trip check."""
    return byte_tokens(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet.

    When a stage finishes, its temporary tables and the previous stage's output are deleted.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_dir = None
    for _, stage in STAGES:
        output_dir = create_temporary_folder(spark)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs
