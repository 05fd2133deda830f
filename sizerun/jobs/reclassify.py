"""Incremental reclassification of stored size rows, without reloading or reassigning IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sizerun.catalog.size_rows import (
    SIZE_ROW_TYPES,
    explode_size_rows,
    assign_sales_ids_in_load_order,
)
from sizerun.functions.text import brand_key, join_true_condition_names
from sizerun.operators.joins import with_bitmap_filter_flag
from sizerun.reports.rule_quality import draft_rule_matches
from sizerun.rules import DEFAULT_RULES, CatalogRules
from sizerun.schemas import TABLE_SCHEMAS
from sizerun.sources.delivery_log import DeliveryLog, GroupedUpsertLog, UpsertLog
from sizerun.sources.workspace import materialize, scratch_scope

# The target column of each keyword rule set, and all columns that new rules can change.
_RULE_COLUMNS = {
    "category": "category",
    "subcategory": "subcategory",
    "color": "color_group",
}
LABEL_COLUMNS = ("brand_name", "sub_brand_name", *_RULE_COLUMNS.values())

UNCHANGED = "unchanged"
UPDATED = "updated"
REMOVED = "removed"

_ROW_TYPES = {"listing_id": "bigint", **SIZE_ROW_TYPES}
_REVISION_TYPES = {**_ROW_TYPES, "changed_columns": "string", "outcome": "string"}
_CHANGE_TYPES = _REVISION_TYPES | {f"old_{name}": "string" for name in LABEL_COLUMNS}


class ReclassifiedSizeRows:
    """Size rows keyed by `sales_id`, with their brand dictionary and a change log.

    Only affected rows are written. They go to the change log before the table, so an interrupted
    run is completed by the next one. Nothing is written if the rules cause no changes.

    Attributes:
        dictionary: The active brand aliases.
        changes: Each updated or removed row with its new values, and the old ones as `old_*`.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CatalogRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.dictionary = UpsertLog(
            spark, f"{path}/aliases", TABLE_SCHEMAS["brand_aliases"], ["brand_key"]
        )
        self.changes = DeliveryLog(spark, f"{path}/changes", _to_ddl(_CHANGE_TYPES))
        self._rows = GroupedUpsertLog(
            spark,
            f"{path}/rows",
            _to_ddl(_REVISION_TYPES),
            "sales_id",
            "listing_id",
            compression="zstd",
        )

    def load(self, listings: DataFrame, aliases: DataFrame) -> None:
        """Run the initial load from raw listings. Does nothing if the table is already loaded."""
        self.dictionary.write(aliases, 0)
        if not self._rows.has(0):
            with scratch_scope():
                with_ids = assign_sales_ids_in_load_order(
                    listings, self.dictionary.read(), self.rules
                )
                size_rows = explode_size_rows(with_ids, self.rules, keep=["listing_id"])
                revision_defaults = {
                    "changed_columns": F.lit(""),
                    "outcome": F.lit(UNCHANGED),
                }
                self._rows.write(size_rows.withColumns(revision_defaults), 0)

    def apply(
        self, listings: DataFrame, aliases: DataFrame, draft_rules: DataFrame
    ) -> None:
        """Relabel the rows of the loaded `listings` using new or changed aliases and keyword rules.

        A dress-size row is removed if its new category is band-sized.
        """
        if not self._rows.has(0):
            raise ValueError("Load the table before applying rules to it")
        self._publish_changes()
        with scratch_scope():
            alias_updates = aliases.select(self.dictionary.columns).subtract(
                self.dictionary.read()
            )
            alias_updates = materialize(alias_updates)
            labels = materialize(self._new_labels(listings, alias_updates, draft_rules))
            changed_rows = materialize(self._changed_rows(labels))
            if not changed_rows.isEmpty():
                self.changes.append(changed_rows)
                self._publish_changes()
            # Commit aliases last, so a retry after a failure still sees them as new and applies them.
            if not alias_updates.isEmpty():
                self.dictionary.append(alias_updates)

    def read(self) -> DataFrame:
        """Return the current size rows, reflecting all rules applied so far."""
        return self.revisions().filter(F.col("outcome") != REMOVED).select(*_ROW_TYPES)

    def revisions(self) -> DataFrame:
        """Return all rows, even removed ones, with their latest `changed_columns` and `outcome`."""
        return self._rows.read()

    def _new_labels(
        self, listings: DataFrame, alias_updates: DataFrame, draft_rules: DataFrame
    ) -> DataFrame:
        """Return one row per affected listing, with each label as `new_*`; null means unchanged."""
        brand_keys = listings.select(
            "listing_id", brand_key("brand_name").alias("brand_key")
        )
        rule_labels = draft_rule_matches(listings, draft_rules, self.rules).withColumns(
            {
                name: F.when(F.col("rule_set") == rule_set, F.col("rule_label"))
                for rule_set, name in _RULE_COLUMNS.items()
            }
        )
        return (
            brand_keys.join(alias_updates, "brand_key")
            .unionByName(rule_labels, allowMissingColumns=True)
            .groupBy("listing_id")
            .agg(*(F.max(name).alias(f"new_{name}") for name in LABEL_COLUMNS))
        )

    def _changed_rows(self, labels: DataFrame) -> DataFrame:
        change_flags = {
            name: ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
            for name in LABEL_COLUMNS
        }
        is_band_sized = F.col("category").isin(*self.rules.band_sized_categories)
        is_removed = is_band_sized & F.col("size").isin(*self.rules.dress_sizes)
        outcome = F.when(is_removed, REMOVED).when(
            F.col("changed_columns") != "", UPDATED
        )
        return (
            with_bitmap_filter_flag(self.read(), labels, "listing_id", "may_change")
            .filter("may_change")
            .join(labels, "listing_id")
            .withColumns({f"old_{name}": F.col(name) for name in LABEL_COLUMNS})
            .withColumns(
                {name: F.coalesce(f"new_{name}", name) for name in LABEL_COLUMNS}
            )
            .withColumn("changed_columns", join_true_condition_names(change_flags))
            .withColumn("outcome", outcome)
            .filter(F.isnotnull("outcome"))
            .select(*_CHANGE_TYPES)
        )

    def _publish_changes(self) -> None:
        """Apply pending changes to the table. Log delivery n becomes table delivery n + 1."""
        for delivery_number in range(
            self._rows.next_number() - 1, self.changes.next_number()
        ):
            self._rows.write(
                self.changes.read_delivery(delivery_number), delivery_number + 1
            )


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(map(" ".join, column_types.items()))
