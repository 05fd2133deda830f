"""Offer history: observations, latest listings, versioning and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.catalog.attributes import with_availability
from sizerun.functions.text import join_true_condition_names
from sizerun.operators.ordering import NearestNonNull, Ordering, RunningSum
from sizerun.operators.picking import first_per_key
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.schemas import LISTING_FIELDS

OBSERVATION_KEY = ("offer_id", "scraped_at")
SIZE_LIST_COLUMNS = ("total_sizes", "available_size")
PAGE_COLUMNS = (*LISTING_FIELDS, "page_url")

# Values of the `origin` column. "listings" sorts first, so it wins ties between versions.
FROM_LISTINGS = "listings"
FROM_UPDATES = "updates"

# Columns that determine which version of an offer takes precedence.
PRECEDENCE_COLUMNS = ("scraped_at", "origin", "source_id")

# A change in these columns starts a new version of an offer.
VERSIONED_COLUMNS = ("product_name", "mrp", "total_sizes")

# Columns compared for the change report.
REPORTED_COLUMNS = (
    "product_name",
    "brand_name",
    "color",
    "total_sizes",
    "available_size",
    "mrp",
)


def has_observation_key() -> Column:
    """Check that `offer_id` and `scraped_at`, both required for offer history, are non-null."""
    return F.isnotnull("offer_id") & F.isnotnull("scraped_at")


def filter_with_observation_key(listings: DataFrame) -> DataFrame:
    """Return the rows that satisfy `has_observation_key`."""
    return listings.filter(has_observation_key())


def has_both_size_lists() -> Column:
    """Check that the crawler captured both the offered and the in-stock size lists."""
    return F.isnotnull("total_sizes") & F.isnotnull("available_size")


def newest_first() -> Column:
    """Return a numeric sort key that orders rows by descending `scraped_at`."""
    return F.bitwise_not(F.unix_micros("scraped_at"))


def sightings(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by offer and crawl time, keeping the lowest `listing_id` and its `columns`."""
    observations = filter_with_observation_key(listings).select(
        *OBSERVATION_KEY, "listing_id", *columns
    )
    return first_per_key(observations, OBSERVATION_KEY, "listing_id")


def build_observation_ordering(listings: DataFrame) -> Ordering:
    """Build a per-offer ordering by crawl time, splitting skewed offers into blocks."""
    return Ordering.fit(
        filter_with_observation_key(listings), ["offer_id"], F.unix_micros("scraped_at")
    )


def get_latest_listings(
    listings: DataFrame, columns: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Return the latest listing for each offer, with `listing_id`, `scraped_at` and `columns`."""
    observations = filter_with_observation_key(listings).select(
        "offer_id", "listing_id", *columns, "scraped_at"
    )
    return first_per_key(observations, ["offer_id"], newest_first(), "listing_id")


def count_crawls(listings: DataFrame) -> DataFrame:
    """Return each offer's count of distinct crawl times (`n_sightings`) and `first_seen_at`."""
    return (
        filter_with_observation_key(listings)
        .groupBy("offer_id")
        .agg(
            F.count_distinct("scraped_at").alias("n_sightings"),
            F.min("scraped_at").alias("first_seen_at"),
        )
    )


def history(
    listings: DataFrame, columns: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever an offer's `columns` change.

    Versions are numbered from 1, and each is valid until the next starts.
    """
    ordering = build_observation_ordering(listings)
    tracked_values = F.struct(*columns)
    observations = ordering.look_back(
        sightings(listings, columns), previous=NearestNonNull(tracked_values)
    )
    observations = observations.withColumn(
        "starts", (~tracked_values.eqNullSafe(F.col("previous"))).cast("int")
    )
    observations = ordering.look_back(
        observations.drop("previous"), earlier_starts=RunningSum(F.col("starts"))
    )
    observations = ordering.look_ahead(
        observations, next_seen_at=NearestNonNull(F.col("scraped_at"))
    )
    version_no = (
        (F.col("earlier_starts") + F.col("starts")).cast("int").alias("version_no")
    )
    return observations.groupBy("offer_id", version_no, *columns).agg(
        F.min("scraped_at").alias("valid_from"),
        F.max_by("next_seen_at", "scraped_at").alias("valid_to"),
        F.count("*").alias("n_sightings"),
    )


def is_removal() -> Column:
    """Check whether an update marks its page as removed."""
    return F.col("is_removed").eqNullSafe(True)


def version_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema for version records with the given string columns."""
    string_fields = "".join(f"{name} string, " for name in columns)
    return (
        "offer_id bigint, origin string, source_id bigint, scraped_at timestamp, "
        f"{string_fields}is_removed boolean"
    )


def latest_listing_versions(
    listings: DataFrame, columns: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Return each offer's latest listing as a version record that can be merged with updates."""
    latest_listings = get_latest_listings(listings, columns).withColumn(
        "is_removed", F.lit(False)
    )
    return _as_versions(latest_listings, FROM_LISTINGS, "listing_id", columns)


def latest_update_versions(
    updates: DataFrame, columns: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Return each offer's latest update as a version record, keeping removals as tombstones."""
    return resolve_current_versions(
        _as_versions(
            filter_with_observation_key(updates), FROM_UPDATES, "update_id", columns
        )
    )


def resolve_current_versions(versions: DataFrame) -> DataFrame:
    """Return each offer's latest version. On ties, prefer listings, then the lowest `source_id`."""
    return first_per_key(versions, ["offer_id"], _precedence())


def find_superseding_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming versions to upsert, with any superseded stored version in `replaced`.

    Both inputs must have one version per offer.
    """
    existing = stored.select(
        "offer_id", _precedence().alias("_held"), F.struct("*").alias("replaced")
    )
    should_upsert = F.isnull("_held") | (_precedence() < F.col("_held"))
    return (
        incoming.join(existing, "offer_id", "left").filter(should_upsert).drop("_held")
    )


def changes(
    before: DataFrame, after: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return the offers that were added, removed or changed between two catalog snapshots."""

    def prepare_snapshot(offers: DataFrame, struct_name: str) -> DataFrame:
        values = F.struct(*REPORTED_COLUMNS, "status")
        return with_availability(offers, rules).select(
            "offer_id", values.alias(struct_name)
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = join_true_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in REPORTED_COLUMNS}
    )
    return (
        prepare_snapshot(before, "old")
        .join(prepare_snapshot(after, "new"), "offer_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "offer_id",
            change_kind.alias("change_kind"),
            F.when(change_kind == "changed", changed_columns)
            .otherwise("")
            .alias("changed_columns"),
            old["status"].alias("status_before"),
            new["status"].alias("status_after"),
        )
    )


def _as_versions(
    df: DataFrame, origin: str, id_col: str, columns: Sequence[str]
) -> DataFrame:
    return df.select(
        "offer_id",
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("source_id"),
        "scraped_at",
        *columns,
        is_removal().alias("is_removed"),
    )


def _precedence() -> Column:
    return F.struct(newest_first(), "origin", "source_id")
