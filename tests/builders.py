"""Builders for small test tables. All shops, brands, products and malformed text are synthetic."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sizerun.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

_DEFAULT_RECORD = {
    "product_name": "Lace Bra",
    "brand_name": "Acme",
    "retailer": "Shop A",
    "total_sizes": "34B, 36B, 38B, 42D",
    "available_size": "34B, 36B, 38B, 42D",
    "mrp": "40",
    "offer_id": 1,
    "scraped_at": START_TIME,
}


def hours_after_start(hours: float) -> datetime:
    """Return `START_TIME` plus the given number of hours."""
    return START_TIME + timedelta(hours=hours)


def listing(listing_id: int, **values) -> dict:
    """Build a listing for a fully stocked bra, with field overrides from `values`."""
    return {"listing_id": listing_id, **_DEFAULT_RECORD, **values}


def update(update_id: int, **values) -> dict:
    """Build an update with the `listing` defaults and no delay, with overrides from `values`."""
    record = {"update_id": update_id, **_DEFAULT_RECORD, **values}
    return {"received_at": record["scraped_at"] or START_TIME, **record}


def feed_lines(lines: Iterable[str]) -> list[dict]:
    """Build feed line rows, numbered from 0 and assigned round-robin to two files."""
    return [
        {"line_id": line_id, "file_name": f"week-{line_id % 2}.json", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of an input table."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(itertools.zip_longest(names, row))
        for row in rows
    ]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = records(df.select(*columns) if columns else df)
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
