"""Named queries, each applying one operator to a full table in a data directory.

Large outputs, such as texts and token ids, are reported as digests so that runs are cheap to
compare.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.llm.exact_dedup import find_exact_duplicates
from sizerun.llm.host_quality import evaluate_documents
from sizerun.llm.html.extraction import extract_main_text, fit_classifier
from sizerun.llm.licenses.scan import distinct_labels, scan_licenses
from sizerun.llm.mixing import sample_mix
from sizerun.llm.near_dedup import find_near_duplicate_groups
from sizerun.llm.pii.patterns import PATTERN_KINDS
from sizerun.llm.pii.scan import bootstrap_tagger, find_personal_data
from sizerun.llm.substring_dedup import remove_repeated_passages
from sizerun.llm.text import normalize_whitespace
from sizerun.llm.tokens import vocabulary_path
from sizerun.llm.tokens.bpe import ByteBpe, encode_and_decode
from sizerun.llm.tokens.pretrained import tokenize
from sizerun.llm.tokens.store import read_token_store, write_token_store
from sizerun.sources.tables import repartition_if_needed
from sizerun.sources.workspace import create_temporary_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its pattern matches."""
    docs = _table(spark, data_dir, "documents")
    detections = find_personal_data(repartition_if_needed(docs), bootstrap_tagger(docs))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, smoothed host failure rate and `kept` flag."""
    return evaluate_documents(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("fails.too_short") | F.col("fails.repeated_words")).alias("base_failed"),
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and text digest."""
    return remove_repeated_passages(
        repartition_if_needed(_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    return byte_tokens(
        repartition_if_needed(_table(spark, data_dir, "documents"))
    ).drop("ids")


def byte_tokens(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and return the `byte_bpe` columns followed by the token `ids`."""
    encoded = encode_and_decode(
        docs, ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a corpus-sized sample, using temperature sampling to flatten the source distribution."""
    return sample_mix(_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(spark, f"{data_dir}/documents.parquet").select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a token store, then read it back and summarise each document."""
    docs = repartition_if_needed(_table(spark, data_dir, "documents"))
    path = create_temporary_folder(spark).path
    tokens = tokenize(
        docs, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT_ID, by_word=True
    )
    write_token_store(tokens, path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest document id."""
    groups = find_near_duplicate_groups(
        repartition_if_needed(_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = _table(spark, data_dir, "pages")
    extracted = extract_main_text(repartition_if_needed(pages), fit_classifier(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions and all licenses matched in its text."""
    name_matches = F.filter("matches", lambda match: match["is_name"])
    return scan_licenses(
        repartition_if_needed(_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for `exact_dedup`, `near_dedup` or `substring_dedup`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
