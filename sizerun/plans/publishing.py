"""Queries that build, export and join the star schema. Files are written to the shared directory."""

import sys
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from sizerun.catalog import star
from sizerun.catalog.size_rows import explode_size_rows
from sizerun.jobs.export import export_catalog, read_star, read_star_records, write_star
from sizerun.plans import inputs
from sizerun.sources import json_feed
from sizerun.sources.csv_folders import TRIMMED_DIALECT
from sizerun.sources.workspace import materialize, new_folder, release

# Limits files that are read back whole to tens of megabytes each.
_RECORDS_PER_SMALL_FILE = "200000"

# A listing's values repeat on each of its size rows, so uncompressed files are many times larger.
_COMPRESSION = "gzip"


def catalog_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full catalog job on the archived JSON feed and return the exported rows.

    The job's report is printed to stderr.
    """
    feed_dir = inputs.restore_feed_files(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    report = export_catalog(spark, feed_dir, new_folder(spark, "star"), aliases)
    with redirect_stdout(sys.stderr):
        report.show()
    return star.build_wide_table(star.with_row_keys(report.size_rows))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived feed from JSON files, with one typed column per key."""
    return json_feed.read_feed(spark, inputs.restore_feed_files(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as CSV and return the fact table read back from the files."""
    return _export_and_read_star(spark, data_dir)[star.FACT_TABLE]


def star_csv_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as CSV, then read the four tables back and join them."""
    return star.join_star(_export_and_read_star(spark, data_dir), row_keys=True)


def star_legacy_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema in the legacy trimmed CSV dialect and return the written records.

    Strings are stripped of leading and trailing whitespace, and quotes are backslash-escaped. Nulls
    are written as empty fields and empty strings as `""`. The files are uncompressed, as legacy
    consumers expect.
    """
    output_dir = new_folder(spark, "trimmed-star")
    numbered_listings = _materialize_numbered_listings(spark, data_dir)
    tables = star.build_row_keyed_star(explode_size_rows(numbered_listings))
    write_star(
        tables, output_dir, maxRecordsPerFile=_RECORDS_PER_SMALL_FILE, **TRIMMED_DIALECT
    )
    release(numbered_listings)
    return read_star_records(spark, output_dir)


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as CSV and check the referential integrity of the exported tables."""
    return star.audit_star(_export_and_read_star(spark, data_dir))


def entity_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entity-keyed star schema and return its fact table.

    The dimensions have one row per product, retailer and size, respectively.
    """
    output_dir = new_folder(spark, "entity-star")
    numbered_listings = _materialize_numbered_listings(spark, data_dir)
    write_star(
        star.build_entity_keyed_star(numbered_listings), output_dir, _COMPRESSION
    )
    release(numbered_listings)
    facts = read_star(spark, output_dir, entity_keys=True)[star.FACT_TABLE]
    return facts.withColumnRenamed("Warning_Sanction", "warning_sanction")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one row per size row."""
    return _build_row_star(spark, data_dir)["dim_product"]


def dim_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retailer dimension, with one row per size row."""
    return _build_row_star(spark, data_dir)["dim_retailer"]


def dim_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the size dimension, with one row per size row."""
    return _build_row_star(spark, data_dir)["dim_size"]


def fact_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with the measures and labels of each size row."""
    return _build_row_star(spark, data_dir)[star.FACT_TABLE]


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of all four tables as one wide table."""
    rows = star.with_row_keys(
        star.get_preview_size_rows(inputs.load_numbered_listings(spark, data_dir))
    )
    return star.preview(star.build_wide_table(rows), "sales_id")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the entity-keyed fact table to its product, retailer and size dimensions."""
    return star.join_star(
        star.build_entity_keyed_star(_materialize_numbered_listings(spark, data_dir))
    )


def _build_row_star(spark: SparkSession, data_dir: str) -> star.StarTables:
    return star.build_row_keyed_star(
        explode_size_rows(inputs.load_numbered_listings(spark, data_dir))
    )


def _materialize_numbered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    internal_columns = ("listing_id", "offer_id", "scraped_at")
    return materialize(
        inputs.load_numbered_listings(spark, data_dir).drop(*internal_columns),
        compression="zstd",
    )


def _export_and_read_star(spark: SparkSession, data_dir: str) -> star.StarTables:
    output_dir = new_folder(spark, "star")
    numbered_listings = _materialize_numbered_listings(spark, data_dir)
    write_star(
        star.build_row_keyed_star(explode_size_rows(numbered_listings)),
        output_dir,
        _COMPRESSION,
    )
    release(numbered_listings)
    return read_star(spark, output_dir)
