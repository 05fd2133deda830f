"""A simple, unoptimized reference implementation of feed parsing using Python's `json` module."""

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from sizerun.schemas import LISTING_FIELDS
from tests.builders import write_tables


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_line(line: str) -> list[dict] | None:
    """Parse a line into records with string values, or return None if it is malformed."""
    if not line.strip():
        return []
    try:
        value = json.loads(
            line, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    items = value if isinstance(value, list) else [value]
    if not all(isinstance(item, dict) for item in items):
        return None
    return [
        {
            key: val if isinstance(val, str | None) else _to_compact_json(val)
            for key, val in item.items()
        }
        for item in items
    ]


def expected_ingested_rows(data_dir: str) -> Iterator[tuple]:
    """Yield the rows expected from ingesting the feed in `data_dir`."""
    for line in pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist():
        items = parse_line(line["raw_line"])
        corrupt_record = line["raw_line"] if items is None else None
        for index, item in enumerate([{}] if items is None else items):
            yield line["line_id"], index, line["file_name"], *map(
                item.get, LISTING_FIELDS
            ), corrupt_record


def expected_archived_rows(data_dir: str) -> Iterator[tuple]:
    """Yield the rows expected from the typed archive of the feed in `data_dir`."""

    def typed_or_none(value: object, *allowed_types: type) -> object:
        return value if type(value) in allowed_types else None

    def int64_or_none(value: object) -> int | None:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    for line in pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist():
        value = json.loads(line["raw_line"]) if parse_line(line["raw_line"]) else []
        for index, item in enumerate(value if isinstance(value, list) else [value]):
            weight, badges = typed_or_none(
                item.get("weight_g"), int, float
            ), typed_or_none(item.get("badges"), list)
            shipping = typed_or_none(item.get("shipping"), dict) or {}
            yield (
                line["line_id"],
                index,
                line["file_name"],
                int64_or_none(item.get("offer_id")),
                None if weight is None else float(weight),
                typed_or_none(item.get("on_promo"), bool),
                None if badges is None else len(badges),
                (
                    None
                    if badges is None
                    else ",".join(badge for badge in badges if type(badge) is str)
                ),
                int64_or_none(shipping.get("days")),
                typed_or_none(shipping.get("free"), bool),
            )


def write_feed_as_listings(
    data_dir: str, folder: Path, keys: Sequence[str] | None = None
) -> str:
    """Write a dataset whose listings are the feed's distinct records, projected onto `keys`."""
    distinct_records = {
        frozenset(
            (key, value)
            for key, value in item.items()
            if value is not None and (keys is None or key in keys)
        )
        for line in pq.read_table(f"{data_dir}/feed_lines.parquet")[
            "raw_line"
        ].to_pylist()
        for item in parse_line(line) or ()
    }
    listings = [
        (listing_id, *map(dict(record).get, LISTING_FIELDS), f"page {listing_id}")
        for listing_id, record in enumerate(distinct_records)
    ]
    aliases = pq.read_table(f"{data_dir}/brand_aliases.parquet").to_pylist()
    return write_tables(folder, listings=listings, brand_aliases=aliases)


def _to_compact_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        entries = (
            f"{_to_compact_json(key)}:{_to_compact_json(val)}"
            for key, val in value.items()
        )
        return "{" + ",".join(entries) + "}"
    if isinstance(value, RawJsonNumber):
        return value
    # Spark uses uppercase hex digits in Unicode escapes, while Python uses lowercase.
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(r"(?<=\\u00[01])[a-f]", lambda match: match[0].upper(), text)
