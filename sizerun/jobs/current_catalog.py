"""A stored table of every offer's current listing, kept up to date by merging in updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog import offers
from sizerun.operators.joins import filter_new_keys
from sizerun.schemas import TABLE_SCHEMAS
from sizerun.sources.delivery_log import DeliveryLog, UpsertLog
from sizerun.sources.workspace import materialize


class CurrentCatalog:
    """The latest version of each offer by crawl time, regardless of arrival order.

    A merge writes only the offers that it changes. Removals are stored as tombstones, so that a
    stale update can't restore a removed offer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = offers.version_schema(offers.PAGE_COLUMNS)
        self.versions = UpsertLog(spark, f"{path}/offers", schema, ["offer_id"])
        self.rejected = DeliveryLog(
            spark, f"{path}/rejected", TABLE_SCHEMAS["listing_updates"]
        )

    def load(self, listings: DataFrame) -> None:
        """Upsert the latest listing of each offer."""
        self._merge(offers.latest_listing_versions(listings))

    def apply(self, updates: DataFrame) -> None:
        """Upsert a delivery. Updates missing an offer ID or crawl time are quarantined once."""
        invalid_updates = updates.filter(~offers.has_observation_key()).distinct()
        self.rejected.append(
            filter_new_keys(invalid_updates, self.rejected.read(), "update_id")
        )
        self._merge(offers.latest_update_versions(updates))

    def read(self) -> DataFrame:
        """Return one row per offer that is still listed."""
        return self.versions.read().filter(~F.col("is_removed")).drop("is_removed")

    def _merge(self, incoming: DataFrame) -> None:
        if self.versions.next_number():
            incoming = materialize(incoming)
            stored = self.versions.read(
                matching=incoming.select("offer_id"), columns=offers.PRECEDENCE_COLUMNS
            )
            incoming = offers.find_superseding_versions(incoming, stored).drop(
                "replaced"
            )
        self.versions.append(incoming)
