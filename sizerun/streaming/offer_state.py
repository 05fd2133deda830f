"""Stateful micro-batch jobs that compare each batch of updates with the stored offer state.

State lives in a table keyed by offer rather than in a per-key callback, so each batch runs as
ordinary joins, aggregations and windows: processing stays in the JVM, and a skewed offer is split
across tasks. A batch reads only the state buckets that it touches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog import offers
from sizerun.catalog.attributes import with_availability, with_brand, with_measures
from sizerun.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from sizerun.operators.joins import filter_new_keys
from sizerun.operators.ordering import RunningMax, NearestNonNull, Ordering
from sizerun.operators.picking import first_per_key
from sizerun.rules import DEFAULT_RULES, OK, SANCTION, WARNING, CatalogRules
from sizerun.sources.delivery_log import DeliveryLog, UpsertLog
from sizerun.sources.workspace import cached
from sizerun.streaming.job import MicroBatchJob
from sizerun.streaming.updates import is_on_time

REMOVED = "Removed"

# A sanction counts as recovered if the offer is restocked within this many hours.
RECOVERY_HOURS = 72

_MIN_ARRIVAL = -(2**63)


class StatusAlerts(MicroBatchJob):
    """Appends an alert whenever an offer transitions between OK, Warning, Sanction and Removed.

    Updates are processed in arrival order. An update is accepted only if it was crawled after all
    previously received updates for the same offer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        base_schema = "update_id bigint, offer_id bigint, scraped_at timestamp"
        self.statuses = UpsertLog(
            spark, f"{folder}/statuses", f"{base_schema}, status string", ["offer_id"]
        )
        self.alerts = DeliveryLog(
            spark,
            f"{folder}/alerts",
            f"{base_schema}, old_status string, new_status string",
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        scraped_at = F.col("scraped_at")
        incoming = (
            with_availability(offers.filter_with_observation_key(updates), self.rules)
            .withColumn(
                "status", F.when(offers.is_removal(), REMOVED).otherwise(status)
            )
            .filter(status.isNotNull())
            .select(
                *self.statuses.columns, F.unix_micros("received_at").alias("arrival")
            )
        )
        ordering = Ordering.fit(
            incoming, ["offer_id"], F.col("arrival"), ties=["update_id"]
        )
        stored = self.statuses.read(
            batch_id, matching=incoming.select("offer_id").distinct()
        )
        history = incoming.distinct().unionByName(
            stored.withColumn("arrival", F.lit(_MIN_ARRIVAL))
        )
        history = ordering.look_back(history, newest=RunningMax(scraped_at))
        history = history.filter(F.isnull("newest") | (scraped_at > F.col("newest")))
        history = ordering.look_back(history, old_status=NearestNonNull(status))
        with cached(history.filter(F.col("arrival") > _MIN_ARRIVAL)) as accepted:
            transitions = accepted.filter(~status.eqNullSafe(F.col("old_status")))
            self.alerts.write(
                transitions.withColumnRenamed("status", "new_status"), batch_id
            )
            latest_statuses = first_per_key(
                accepted, ["offer_id"], offers.newest_first()
            )
            self.statuses.write(latest_statuses, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class RetailerScoreboard(MicroBatchJob):
    """Maintains live offer counts by retailer and status.

    Counts are updated incrementally: each batch adds the superseding versions and subtracts the
    versions they replace. Delivery 0 is the initial catalog, and batch n is delivery n + 1.
    """

    # Maps each counter column to the status it counts.
    COUNTERS = {
        "ok_offers": OK,
        "warning_offers": WARNING,
        "sanction_offers": SANCTION,
        "unscored_offers": None,
    }
    _TRACKED = ("retailer", "status")

    def __init__(
        self, spark: SparkSession, folder: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.versions = UpsertLog(
            spark,
            f"{folder}/offers",
            offers.version_schema(self._TRACKED),
            ["offer_id"],
        )
        counters = ", ".join(
            f"{name} bigint" for name in ("live_offers", *self.COUNTERS)
        )
        self.boards = DeliveryLog(
            spark, f"{folder}/scoreboard", f"retailer string, {counters}"
        )

    def load(self, listings: DataFrame) -> None:
        """Initialize from the latest listings. Required before the first batch; ignored later."""
        scored = with_availability(listings, self.rules)
        self.versions.write(offers.latest_listing_versions(scored, self._TRACKED), 0)
        delta = self._entry(F.struct("*"), 1).alias("entry")
        deltas = self.versions.read_delivery(0).select(delta)
        self.boards.write(self._add_up(deltas.select("entry.*")), 0)

    def process(self, updates: DataFrame, batch_id: int) -> None:
        _require_initial_load(self.boards)
        delivery_number = batch_id + 1
        incoming = offers.latest_update_versions(
            with_availability(updates, self.rules), self._TRACKED
        )
        stored = self.versions.read(
            delivery_number, matching=updates.select("offer_id").distinct()
        )
        with cached(offers.find_superseding_versions(incoming, stored)) as new_versions:
            self.versions.write(new_versions, delivery_number)
            increment = self._entry(F.struct("*"), 1)
            decrement = self._entry(F.col("replaced"), -1)
            deltas = new_versions.select(F.inline(F.array(increment, decrement)))
            combined = deltas.unionByName(
                self.boards.read_delivery(delivery_number - 1)
            )
            self.boards.write(self._add_up(combined), delivery_number)

    def read(self) -> DataFrame:
        return self.boards.read_delivery(self.boards.next_number() - 1)

    def _entry(self, version: Column, sign: int) -> Column:
        """Build a version's retailer count deltas, which are zero for a removal or null version."""
        weight = F.when(~version["is_removed"], sign).otherwise(0)
        counters = (
            F.when(version["status"].eqNullSafe(status), weight)
            .otherwise(0)
            .alias(name)
            for name, status in self.COUNTERS.items()
        )
        retailer = version["retailer"].alias("retailer")
        return F.struct(retailer, weight.alias("live_offers"), *counters)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("live_offers", *self.COUNTERS))
        return counts.groupBy("retailer").agg(*totals).filter(F.col("live_offers") > 0)


class PriceChanges(MicroBatchJob):
    """Appends deduplicated updates whose list price differs from the stored catalog price."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: DataFrame | None = None,
        rules: CatalogRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.aliases = aliases
        self.prices = DeliveryLog(
            spark,
            f"{folder}/prices",
            "offer_id bigint, priced_at timestamp, old_price float",
        )
        self.changes = UpsertLog(
            spark,
            f"{folder}/price_changes",
            "update_id bigint, offer_id bigint, retailer string, brand_name string, "
            "old_price float, new_price float, price_ratio double",
            ["update_id"],
        )

    def load(self, listings: DataFrame) -> None:
        """Store the baseline prices. Required before the first batch; ignored later."""
        prices = with_measures(
            offers.get_latest_listings(listings, ["mrp"])
        ).withColumnsRenamed({"scraped_at": "priced_at", "sales_amount": "old_price"})
        self.prices.write(prices.filter(F.col("old_price") > 0), 0)

    def process(self, updates: DataFrame, batch_id: int) -> None:
        _require_initial_load(self.prices)
        old_price = F.col("old_price")
        new_price = F.col("new_price")
        incoming = (
            with_measures(updates.filter(~offers.is_removal()))
            .withColumnRenamed("sales_amount", "new_price")
            .filter(new_price > 0)
            .select(
                "update_id",
                "offer_id",
                "scraped_at",
                "retailer",
                "brand_name",
                "new_price",
            )
            .distinct()
        )
        price_changes = (
            filter_new_keys(
                incoming, self.changes.history(batch_id, near=updates), "update_id"
            )
            .join(self.prices.read_delivery(0), "offer_id")
            .filter(
                (F.col("scraped_at") > F.col("priced_at")) & (new_price != old_price)
            )
            .withColumn("price_ratio", new_price / old_price)
        )
        self.changes.write(with_brand(price_changes, self.aliases), batch_id)

    def read(self) -> DataFrame:
        return self.changes.read()


class SanctionRecoveries(MicroBatchJob):
    """Matches each sanction to the first restock within `RECOVERY_HOURS`, if there is one.

    A sanction is published immediately and updated when a restock arrives. Restocks are also
    stored because they can arrive out of order. Duplicates are merged by observation key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.sightings = UpsertLog(
            spark,
            f"{folder}/sightings",
            "offer_id bigint, scraped_at timestamp, sanctioned boolean, stocked boolean, "
            "recovered_at timestamp",
            offers.OBSERVATION_KEY,
            locality=utc_day("scraped_at"),
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        window_micros = RECOVERY_HOURS * MICROS_PER_HOUR
        crawl_micros = F.unix_micros("scraped_at")
        is_valid = is_on_time() & offers.has_both_size_lists() & ~offers.is_removal()
        incoming = with_availability(
            offers.filter_with_observation_key(updates).filter(is_valid), self.rules
        ).select(
            *offers.OBSERVATION_KEY,
            (F.col("status") == SANCTION).alias("sanctioned"),
            (F.col("status") != SANCTION).alias("stocked"),
            F.lit(True).alias("is_new"),
        )
        # Observations interact within the recovery window on either side, so read all those days.
        offsets = F.lit(
            [*range(-window_micros, window_micros, 24 * MICROS_PER_HOUR), window_micros]
        )
        days = incoming.select("scraped_at", F.explode(offsets).alias("shift")).select(
            F.timestamp_micros(crawl_micros + F.col("shift")).alias("scraped_at")
        )
        stored = self.sightings.read(
            batch_id, incoming.select("offer_id").distinct(), near=days
        )
        combined = incoming.unionByName(stored, allowMissingColumns=True)
        merged = combined.groupBy(*offers.OBSERVATION_KEY).agg(
            *(
                F.bool_or(name).alias(name)
                for name in ("sanctioned", "stocked", "is_new")
            ),
            F.max("recovered_at").alias("published"),
        )
        with cached(merged) as observations:
            restock = NearestNonNull(F.when(F.col("stocked"), F.col("scraped_at")))
            is_recovered = F.col("sanctioned") & (
                micros_between("scraped_at", "restock") <= window_micros
            )
            upserts = (
                offers.build_observation_ordering(observations)
                .look_ahead(observations, restock=restock)
                .withColumn(
                    "recovered_at",
                    F.least("published", F.when(is_recovered, F.col("restock"))),
                )
                .filter(
                    F.col("is_new")
                    | ~F.col("recovered_at").eqNullSafe(F.col("published"))
                )
            )
            self.sightings.write(upserts, batch_id)

    def read(self) -> DataFrame:
        sanctions = self.sightings.read().filter("sanctioned")
        sanctioned_at = F.col("scraped_at").alias("sanctioned_at")
        return sanctions.select("offer_id", sanctioned_at, "recovered_at")


def _require_initial_load(table: DeliveryLog) -> None:
    if not table.next_number():
        raise RuntimeError(
            f"{table.path} is empty; load the listings before the first batch"
        )
