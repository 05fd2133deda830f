"""Reports on data the rules do not cover: metric bands, fibre blends and other crawls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sizerun.catalog import offers
from sizerun.catalog.attributes import (
    filter_by_category,
    with_availability,
    with_category,
)
from sizerun.catalog.size_rows import with_eligible_sizes
from sizerun.functions import sizes
from sizerun.functions.availability import offered_list
from sizerun.functions.dates import MICROS_PER_HOUR, micros_between
from sizerun.functions.text import find_all
from sizerun.operators.joins import lookup_join
from sizerun.operators.ordering import NearestNonNull, Ordering
from sizerun.operators.picking import first_per_key
from sizerun.rules import (
    BRAS,
    DEFAULT_RULES,
    EXTRA_LARGE,
    SANCTION,
    WARNING,
    CatalogRules,
)
from sizerun.sources.json_feed import parse_records
from sizerun.sources.workspace import materialize

_FIBRE_MENTION_PATTERN = r"(?<![0-9])(?<![0-9]\.)([0-9]{1,3}(?:\.[0-9])?)% *(\p{L}+)"
_BAND_AND_CUP_PATTERN = "(?<![^,])[0-9]{2,3}[A-Ka-k]++(?![^,])"
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"


def sizing_systems(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Detect each retailer's bra sizing system and count the metric sizes the rules miss.

    Bands below 60 are treated as inches, and multiples of 5 from 60 to 130 as centimetres, so 95D
    converts to 42D. The `missed_` columns count metric sizes that are Extra Large once converted.
    """
    band = sizes.size_number("size")
    cup = F.upper(sizes.size_letter("size"))
    is_inch = band < 60
    is_metric = band.between(60, 130) & (band % 5 == 0)
    inch_band = ((band + 10) * 2 / 5).cast("int")
    inch_size = F.concat(inch_band.cast("string"), cup)
    is_missed_xl = is_metric & (
        sizes.size_group(inch_size, inch_band, rules) == EXTRA_LARGE
    )
    n_inch = F.count_if(is_inch)
    n_metric = F.count_if(is_metric)
    sizing_system = F.when(n_inch > n_metric, "inch").when(n_metric > n_inch, "metric")
    return (
        with_availability(filter_by_category(listings, BRAS, rules), rules)
        .withColumn(
            "size", F.explode(find_all(offered_list(rules), _BAND_AND_CUP_PATTERN))
        )
        .groupBy("retailer")
        .agg(
            sizing_system.alias("sizing_system"),
            n_inch.alias("inch_tokens"),
            n_metric.alias("metric_tokens"),
            (F.count("*") - n_inch - n_metric).alias("unclear_tokens"),
            F.count_if(is_missed_xl).alias("missed_xl_rows"),
            F.count_if(is_missed_xl & (F.col("status") == WARNING)).alias(
                "missed_warnings"
            ),
            F.count_if(is_missed_xl & (F.col("status") == SANCTION)).alias(
                "missed_sanctions"
            ),
        )
    )


def fibre_composition(
    listings: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Report offer counts, main-fibre counts and mean content by category and fibre.

    An offer is included if the percentages in its latest description sum to a multiple of 100,
    which allows for separately listed components such as shell and lining.
    """
    text = F.lower("description")
    amount = F.col("amount")
    percents = find_all(text, _FIBRE_MENTION_PATTERN, 1).cast("array<decimal(4, 1)>")
    mentions = F.inline(
        F.arrays_zip(percents, find_all(text, _FIBRE_MENTION_PATTERN, 2))
    )
    offer_window = Window.partitionBy("offer_id")
    offer_fibres = (
        with_category(
            offers.get_latest_listings(
                listings, ["product_name", "category", "description"]
            ),
            rules,
        )
        .select("offer_id", "category", mentions.alias("percent", "fibre"))
        .filter(F.col("percent") > 0)
        .groupBy("offer_id", "category", "fibre")
        .agg(F.sum((F.col("percent") * 10).cast("long")).alias("amount"))
        .withColumns(
            {
                "total": F.sum(amount).over(offer_window),
                "is_main": amount == F.max(amount).over(offer_window),
                "is_first": F.col("fibre") == F.min("fibre").over(offer_window),
            }
        )
        .filter(F.col("total") % 1_000 == 0)
    )
    fibre_stats = materialize(
        offer_fibres.groupBy("category", "fibre").agg(
            F.count("*").alias("n_offers"),
            F.count_if("is_main").alias("main_offers"),
            F.count_if("is_first").alias("stated"),
            F.avg(amount / F.col("total")).alias("mean_content"),
        )
    )
    category_totals = fibre_stats.groupBy("category").agg(
        F.sum("stated").alias("n_stated")
    )
    return lookup_join(fibre_stats, category_totals, ["category"]).select(
        "category",
        "fibre",
        "n_offers",
        "main_offers",
        (F.col("n_offers") / F.col("n_stated")).alias("offer_share"),
        "mean_content",
    )


def cross_check_sanctions(
    listings: DataFrame,
    feed_lines: DataFrame,
    rules: CatalogRules = DEFAULT_RULES,
    max_hours: int = 72,
) -> DataFrame:
    """Compare each sanctioned Extra Large bra listing with its offer's nearest feed reading.

    The reading, reported in the `witness_` columns, may be up to `max_hours` earlier or later; ties
    go to the earlier line. This as-of join unions listings and readings into one timeline per offer
    to avoid joining each listing to all of its readings.
    """
    sanctioned = (
        with_availability(
            with_eligible_sizes(filter_by_category(listings, BRAS, rules), rules), rules
        )
        .filter(F.col("status") == SANCTION)
        .filter(sizes.has_size_in(F.col("eligible_list"), [EXTRA_LARGE], rules))
        .select("listing_id", "offer_id", "retailer", "scraped_at")
    )
    events = materialize(
        sanctioned.unionByName(
            _extract_feed_readings(feed_lines, rules), allowMissingColumns=True
        )
    )
    keyed_events = offers.filter_with_observation_key(events)
    reading = NearestNonNull(F.col("reading"))
    timeline = Ordering.fit(
        keyed_events, ["offer_id"], F.unix_micros("scraped_at"), ties=["listing_id"]
    )
    with_readings = timeline.look_ahead(
        timeline.look_back(keyed_events, before=reading), after=reading
    )

    def match_within_tolerance(side: str) -> Column:
        gap = F.abs(micros_between(f"{side}.read_at", "scraped_at"))
        return F.when(
            gap <= max_hours * MICROS_PER_HOUR, F.struct(gap, F.col(side).alias("seen"))
        )

    nearest = F.least(
        match_within_tolerance("before"), match_within_tolerance("after")
    )["seen"]
    is_confirmed = nearest["status"] == SANCTION
    return (
        with_readings.unionByName(
            events.filter(~offers.has_observation_key()), allowMissingColumns=True
        )
        .filter(F.isnotnull("listing_id"))
        .select(
            *sanctioned.columns,
            nearest["line_id"].alias("witness_line_id"),
            nearest["read_at"].alias("witness_at"),
            nearest["status"].alias("witness_status"),
            F.when(is_confirmed, "confirmed")
            .when(~is_confirmed, "disputed")
            .otherwise("unseen")
            .alias("verdict"),
        )
    )


def _extract_feed_readings(feed_lines: DataFrame, rules: CatalogRules) -> DataFrame:
    """Return the first valid feed `reading` for each offer and timestamp."""
    offer_id = F.col("offer_id")
    scraped_at = F.col("scraped_at")
    numeric_id = offer_id.try_cast("long")
    records = parse_records(
        feed_lines, [*offers.OBSERVATION_KEY, *offers.SIZE_LIST_COLUMNS]
    ).withColumns(
        {
            "offer_id": F.when(numeric_id.cast("string") == offer_id, numeric_id),
            "scraped_at": F.when(
                scraped_at.rlike(_UTC_TIMESTAMP_PATTERN),
                scraped_at.try_cast("timestamp"),
            ),
        }
    )
    scored = with_availability(
        offers.filter_with_observation_key(records).filter(
            offers.has_both_size_lists()
        ),
        rules,
    )
    reading = F.struct(
        "line_id", "item_pos", scraped_at.alias("read_at"), "status"
    ).alias("reading")
    readings = scored.select(*offers.OBSERVATION_KEY, reading)
    return first_per_key(readings, offers.OBSERVATION_KEY, "reading")
