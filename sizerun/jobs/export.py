"""Catalog export job: converts raw JSON listings into a star schema of CSV folders."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog import star
from sizerun.catalog.size_rows import (
    explode_size_rows,
    assign_sales_ids,
    with_retained_sizes,
)
from sizerun.functions.text import text_digest
from sizerun.operators.joins import deal_in_runs, join_runs
from sizerun.operators.ordering import Ordering
from sizerun.operators.profiling import summarize_deduplication
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.sources import json_feed
from sizerun.sources.csv_folders import read_csv, read_trimmed_records, write_csv
from sizerun.sources.tables import repartition_if_needed
from sizerun.sources.workspace import materialize, release

# Output folder, alongside the four tables, for the type and null count of every raw column.
RAW_COLUMNS = "raw_columns"

_RECORD_COLUMNS = {
    "dim_product": "product_record",
    "dim_retailer": "retailer_record",
    "dim_size": "size_record",
    star.FACT_TABLE: "fact_record",
}

# Replaces the digits of a record's key during the shuffle.
_KEY_PLACEHOLDER = "\x01"


@dataclass(frozen=True)
class ExportReport:
    """The input profile and output tables of one catalog export.

    Attributes:
        raw_columns: Each key of the feed with its inferred type and null count.
        row_counts: Row counts before and after deduplication.
        size_rows: The size rows with their sales IDs.
        tables: The four tables, as passed to the writer.
        previews: The first rows of each table.
    """

    raw_columns: DataFrame
    row_counts: DataFrame
    size_rows: DataFrame
    tables: star.StarTables
    previews: star.StarTables

    def show(self) -> None:
        """Print the profile of the input, and the schema and first rows of each table."""
        print("Raw columns")
        self.raw_columns.orderBy("field_name").show(
            self.raw_columns.count(), truncate=False
        )
        print("Rows before and after removing repeats")
        self.row_counts.show()
        for table, preview in self.previews.items():
            print(table)
            preview.printSchema()
            preview.show(truncate=False)


def export_catalog(
    spark: SparkSession,
    input_path: str,
    output: str,
    aliases: DataFrame | None = None,
    rules: CatalogRules = DEFAULT_RULES,
    entity_keys: bool = False,
    compression: str = "none",
    **csv_options: str | bool,
) -> ExportReport:
    """Clean the JSON listings at `input_path` and overwrite the four CSV folders under `output`.

    Surrogate keys are assigned in content-hash order. They don't depend on file order,
    partitioning or retries, so every run on the same input gives the same four tables.

    Args:
        spark: The Spark session.
        input_path: A file, folder or glob of line-delimited JSON.
        output: The output folder, with one subfolder per table and the profile in `raw_columns`.
        aliases: The brand dictionary; by default the built-in one.
        rules: The rules used to classify and score listings.
        entity_keys: Give the dimensions one row per entity instead of one per size row.
        compression: The codec of the CSV files, such as "gzip".
        csv_options: Options for Spark's CSV writer, such as `csv_folders.TRIMMED_DIALECT`.
    """
    lines = repartition_if_needed(json_feed.read_lines(spark.read, input_path))
    records = json_feed.parse_distinct_records(lines)
    hashed = records.withColumn("digest", text_digest(records.drop("copies").columns))
    cleaned = materialize(
        with_retained_sizes(hashed.drop("other_fields", "corrupt_record"), rules)
    )
    ordering = Ordering.fit(cleaned, (), F.xxhash64("digest"), ties=["digest"])
    with_ids = materialize(assign_sales_ids(cleaned, ordering, aliases, rules))
    release(cleaned)
    size_rows = explode_size_rows(with_ids, rules)
    if entity_keys:
        tables = preview_tables = star.build_entity_keyed_star(with_ids, rules)
    else:
        tables = star.build_row_keyed_star(size_rows)
        preview_tables = star.build_row_keyed_star(
            star.get_preview_size_rows(with_ids, rules)
        )
    with ThreadPoolExecutor(1) as pool:
        profile_future = pool.submit(
            inheritable_thread_target(spark)(json_feed.null_counts), lines
        )
        write_star(tables, output, compression, **csv_options)
    raw_columns = profile_future.result()
    write_csv(raw_columns, f"{output}/{RAW_COLUMNS}", compression, **csv_options)
    return ExportReport(
        raw_columns=raw_columns,
        row_counts=summarize_deduplication(records),
        size_rows=size_rows,
        tables=tables,
        previews={
            table: star.preview(preview_tables[table], key)
            for table, key in star.TABLE_KEYS.items()
        },
    )


def write_star(
    tables: star.StarTables,
    output: str,
    compression: str = "none",
    **csv_options: str | bool,
) -> None:
    """Overwrite one CSV folder per table under `output`. The writes run concurrently."""
    spark = tables[star.FACT_TABLE].sparkSession

    def write_table(table: str) -> None:
        write_csv(tables[table], f"{output}/{table}", compression, **csv_options)

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), table)
            for table in tables
        ]
    for future in futures:
        future.result()


def read_star(
    spark: SparkSession, folder: str, entity_keys: bool = False
) -> star.StarTables:
    """Read the exported fact and dimension tables using their declared schemas."""
    return {
        table: read_csv(
            spark, f"{folder}/{table}", star.table_schema(table, entity_keys)
        )
        for table in star.STAR_COLUMNS
    }


def read_star_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four raw CSV records per `sales_id` from a row-keyed, trimmed-dialect export."""
    n_lines = spark.read.text(f"{folder}/dim_retailer").count()
    record = F.col("record")
    key_text = F.col("key").cast("string")
    placeholder = F.lit(_KEY_PLACEHOLDER)

    def replace_in_record(old: Column, new: Column) -> Column:
        return F.when(F.col("has_mark"), record).otherwise(F.replace(record, old, new))

    def read_records(table: str) -> DataFrame:
        key_index = star.STAR_COLUMNS[table].index(star.TABLE_KEYS[table])
        return (
            read_trimmed_records(spark, f"{folder}/{table}", key_index)
            # Without their keys, the records of a listing are nearly identical and compress well.
            .withColumn("has_mark", record.contains(placeholder))
            .withColumn("record", replace_in_record(key_text, placeholder))
            .transform(deal_in_runs, "key", n_lines)
            .select(
                "key",
                replace_in_record(placeholder, key_text).alias(_RECORD_COLUMNS[table]),
            )
        )

    joined = reduce(
        partial(join_runs, key="key", dealt_by="key"),
        map(read_records, _RECORD_COLUMNS),
    )
    return joined.withColumnRenamed("key", "sales_id")
