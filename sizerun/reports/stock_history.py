"""Stock history reports, reconstructed from irregularly crawled raw listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sizerun.catalog.attributes import with_availability
from sizerun.catalog.offers import (
    SIZE_LIST_COLUMNS,
    has_both_size_lists,
    newest_first,
    sightings,
    build_observation_ordering,
)
from sizerun.catalog.size_rows import SIZE_ROW_INPUTS, size_rows
from sizerun.functions.availability import count_status, offered_list, status_rank
from sizerun.functions.dates import MICROS_PER_DAY, micros_between, utc_day
from sizerun.functions.sizes import sizes_in_groups
from sizerun.operators.ordering import NearestNonNull
from sizerun.operators.picking import first_per_key
from sizerun.rules import DEFAULT_RULES, EXTRA_LARGE, SANCTION, WARNING, CatalogRules


def daily_stock_position(
    listings: DataFrame, valid_days: int = 7, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count offers by retailer and status at the end of each UTC day, up to the last crawl date.

    Each observation is forward-filled until the offer's next one, for at most `valid_days` days.
    Observations are first deduplicated per offer and day, so each window partition is bounded by
    the number of days.
    """
    observations = sightings(listings, ["retailer", *SIZE_LIST_COLUMNS]).filter(
        has_both_size_lists()
    )
    observations = with_availability(observations, rules).select(
        "offer_id",
        utc_day("scraped_at").alias("seen_day"),
        "scraped_at",
        "retailer",
        "status",
    )
    next_seen_day = F.lead("seen_day").over(
        Window.partitionBy("offer_id").orderBy("seen_day")
    )
    last_valid_day = F.least(
        F.date_sub(next_seen_day, 1), F.date_add("seen_day", valid_days - 1)
    )
    positions = (
        first_per_key(observations, ["offer_id", "seen_day"], newest_first())
        .withColumn("last_valid_day", last_valid_day)
        .withColumn("stock_day", F.explode(F.sequence("seen_day", "last_valid_day")))
        .groupBy("stock_day", "retailer")
        .agg(
            F.count("*").alias("n_offers"),
            count_status(WARNING).alias("warning_offers"),
            count_status(SANCTION).alias("sanction_offers"),
            F.count_if(F.col("seen_day") < F.col("stock_day")).alias("carried_offers"),
        )
    )
    crawled_day = F.when(
        F.col("carried_offers") < F.col("n_offers"), F.col("stock_day")
    )
    return (
        positions.withColumn("last_day", F.max(crawled_day).over(Window.partitionBy()))
        .filter(F.col("stock_day") <= F.col("last_day"))
        .drop("last_day")
    )


def stockout_spells(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return each run of consecutive sold-out observations per offer and Extra Large size.

    Sold-out observations with the same next restock time form one stockout spell.
    """
    observations = sightings(listings, SIZE_ROW_INPUTS).filter(has_both_size_lists())
    xl_size_rows = size_rows(observations, rules, [EXTRA_LARGE], repeats=False)
    in_stock = F.col("is_available") == 1
    return (
        build_observation_ordering(listings)
        .within("size")
        .look_ahead(
            xl_size_rows,
            restocked_at=NearestNonNull(F.when(in_stock, F.col("scraped_at"))),
        )
        .filter(~in_stock)
        .groupBy("offer_id", "size", "restocked_at")
        .agg(
            F.min("scraped_at").alias("started_at"),
            F.max("scraped_at").alias("last_seen_at"),
            F.count("*").alias("n_sightings"),
        )
        .select(
            "offer_id",
            "size",
            "started_at",
            "last_seen_at",
            "restocked_at",
            "n_sightings",
        )
    )


def restock_curve(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve: the fraction of stockouts lasting more than N whole days.

    Averaging only completed spells would exclude the longest, so open spells are right-censored at
    their last observation. A spell that ends after 36 hours survives day 1 and is `restocked` on
    day 2; one censored after 36 hours is `still_open` on day 1. The result has a row for every day
    up to the longest spell.
    """
    observed_until = F.coalesce("restocked_at", "last_seen_at")
    duration_days = micros_between("started_at", observed_until) / MICROS_PER_DAY
    last_day = F.when(F.isnull("restocked_at"), F.floor(duration_days)).otherwise(
        F.ceil(duration_days)
    )
    counts = spells.groupBy(last_day.alias("last_day")).agg(
        F.count("restocked_at").alias("restocked"),
        F.count_if(F.isnull("restocked_at")).alias("still_open"),
    )
    asc_window = Window.orderBy("last_day")
    desc_window = Window.orderBy(F.desc("last_day"))
    at_risk = F.sum(F.col("restocked") + F.col("still_open")).over(desc_window)
    survival_factor = 1 - F.col("restocked") / F.col("at_risk")
    prior_survival = F.product(survival_factor).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last_day = (F.col("days_out") == F.col("last_day")).cast("long")
    return (
        counts.withColumn("at_risk", at_risk)
        .withColumns(
            {
                "before": prior_survival,
                "previous": F.lag("last_day", 1, -1).over(asc_window),
            }
        )
        .withColumn(
            "days_out", F.explode(F.sequence(F.col("previous") + 1, "last_day"))
        )
        .withColumns(
            {name: F.col(name) * is_last_day for name in ("restocked", "still_open")}
        )
        .withColumn(
            "sold_out_share", F.coalesce("before", F.lit(1.0)) * survival_factor
        )
        .select("days_out", "restocked", "still_open", "at_risk", "sold_out_share")
    )


def size_range_cuts(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Find observations where an offer dropped Extra Large sizes and flag status improvements."""
    xl_sizes = sizes_in_groups(offered_list(rules), [EXTRA_LARGE], rules)
    observations = (
        sightings(listings, ["retailer", *SIZE_LIST_COLUMNS])
        .filter(has_both_size_lists())
        .transform(with_availability, rules)
        .withColumn("sizes", F.transform(xl_sizes, F.upper))
    )
    status_before = F.col("previous.status")
    status_after = F.col("status")
    return (
        build_observation_ordering(listings)
        .look_back(observations, previous=NearestNonNull(F.struct("sizes", "status")))
        .withColumn("dropped", F.sort_array(F.array_except("previous.sizes", "sizes")))
        .filter(F.array_size("dropped") > 0)
        .select(
            "offer_id",
            "scraped_at",
            "retailer",
            F.array_join("dropped", ",").alias("dropped_sizes"),
            F.array_size("dropped").alias("n_dropped"),
            status_before.alias("status_before"),
            status_after.alias("status_after"),
            (status_rank(status_after) > status_rank(status_before)).alias("improved"),
        )
    )
