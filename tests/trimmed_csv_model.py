"""Simple, unoptimized reference implementation of the trimmed CSV dialect."""

import re

import numpy as np
import pyarrow as pa

from sizerun.catalog.star import FACT_TABLE, STAR_COLUMNS

_BLANKS = "".join(map(chr, range(0x21)))


def serialize_field(value: object, is_first: bool) -> str:
    """Serialize a value as a CSV field, trimming, quoting and escaping strings as needed."""
    if not isinstance(value, str):
        return "" if value is None else str(value)
    trimmed = value.strip(_BLANKS)
    if (
        not trimmed
        or re.search('[,"\n\r]', value.lstrip(_BLANKS))
        or is_first
        and value[0] == "#"
    ):
        return '"' + re.sub(r'["\\]', r"\\\g<0>", trimmed) + '"'
    return trimmed


def assert_records_match(records: pa.Table, size_rows: pa.Table) -> None:
    """Assert that each size row matches its four CSV records, one per star schema table.

    Floats in the fact table may use any representation that parses back to the same float32.
    """
    sorted_tables = (
        table.sort_by("sales_id").to_pylist() for table in (records, size_rows)
    )
    for actual_row, size_row in zip(*sorted_tables, strict=True):
        sales_id, *csv_records = actual_row.values()
        assert sales_id == size_row["sales_id"]
        for csv_record, (table, columns) in zip(
            csv_records, STAR_COLUMNS.items(), strict=True
        ):
            values = [size_row[column.lower()] for column in columns]
            expected_fields = [
                serialize_field(value, i == 0) for i, value in enumerate(values)
            ]
            for i, actual_field in enumerate(
                csv_record.split(",") if table == FACT_TABLE else ()
            ):
                if (
                    isinstance(values[i], float)
                    and np.float32(actual_field) == values[i]
                ):
                    expected_fields[i] = actual_field
            assert csv_record == ",".join(expected_fields)
