"""Readers for input tables, each a Parquet file or folder at `<data_dir>/<table>.parquet`."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from sizerun.rules import BRAND_SPELLINGS
from sizerun.schemas import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files at `path` using the declared schema of an input table."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few splits to use half the cores.

    The shuffle only pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        len(df.inputFiles()) < cores and 2 * df.rdd.getNumPartitions() < cores
    )
    return df.repartition(cores) if has_few_splits else df


def stream_updates(spark: SparkSession, folder: str, **options: int | str) -> DataFrame:
    """Stream listing updates from Parquet files in a landing folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["listing_updates"])
    return reader.options(**options).parquet(folder)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the plan, so no task needs a Python worker."""
    row_type = DataType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def built_in_aliases(spark: SparkSession) -> DataFrame:
    """Return the built-in brand aliases with the `brand_aliases` table schema."""
    rows = ((key, *brand) for brand, keys in BRAND_SPELLINGS.items() for key in keys)
    return literal_table(spark, rows, TABLE_SCHEMAS["brand_aliases"])
