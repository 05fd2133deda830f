"""Ingestion jobs that split incoming data into accepted and quarantined rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.validation import with_validation_results
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.schemas import LISTING_FIELDS
from sizerun.sources.json_feed import parse_records
from sizerun.sources.workspace import materialize, write_table


class Sorted(NamedTuple):
    """DataFrames backed by the two tables that a job wrote."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest_feed(lines: DataFrame, output: str) -> Sorted:
    """Parse feed lines into `output/records`, and write malformed ones to `output/quarantine`."""
    parsed = materialize(parse_records(lines))
    is_valid = F.isnull("corrupt_record")
    return Sorted(
        write_table(
            parsed.filter(is_valid).drop("corrupt_record"), f"{output}/records"
        ),
        write_table(
            parsed.filter(~is_valid).drop(*LISTING_FIELDS), f"{output}/quarantine"
        ),
    )


def validate_listings(
    listings: DataFrame, output: str, rules: CatalogRules = DEFAULT_RULES
) -> Sorted:
    """Write valid listings to `output/accepted`, the rest with reasons to `output/quarantine`."""
    validated = with_validation_results(listings, rules)
    is_valid = F.col("is_valid")
    return Sorted(
        write_table(
            validated.filter(is_valid).select(listings.columns), f"{output}/accepted"
        ),
        write_table(
            validated.filter(~is_valid).drop("is_valid"), f"{output}/quarantine"
        ),
    )
