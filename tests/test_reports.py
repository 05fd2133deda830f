"""Report tests with hand-computed results, to catch errors shared by a query and its SQL."""

import json

import pytest

from sizerun.plans import QUERIES
from tests.builders import feed_lines, hours_after_start, listing, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, listings, *columns, **tables):
        rows = [
            listing(i, **{"offer_id": i, **overrides})
            for i, overrides in enumerate(listings, 1)
        ]
        data_dir = write_tables(tmp_path, listings=rows, **tables)
        return values(QUERIES[name](spark, data_dir), *columns)

    return run_query


def make_daily_observations(*daily_overrides):
    """Build observations of a single offer, spaced one day apart."""
    return [
        {"offer_id": 1, "scraped_at": hours_after_start(24 * day), **overrides}
        for day, overrides in enumerate(daily_overrides)
    ]


def test_sold_out_runs_ignore_bands_not_offered(run):
    offer = {
        "total_sizes": "30B, 32B, 36B, 38B, 40B, 40b, 42B",
        "available_size": "30B, 40b",
    }
    assert run("sold_out_band_runs", [offer]) == [
        (1, "B", 32, 38, 3, True),
        (1, "B", 42, 42, 1, False),
    ]


def test_stockout_spells_ignore_observations_missing_the_size(run):
    sold_out = {"available_size": "34B"}
    observations = make_daily_observations(
        sold_out,
        {"available_size": None},
        {"total_sizes": "34B"},
        sold_out,
        {},
        sold_out,
    )
    assert run("stockout_spells", observations) == [
        (
            1,
            "42D",
            hours_after_start(0),
            hours_after_start(72),
            hours_after_start(96),
            2,
        ),
        (1, "42D", hours_after_start(120), hours_after_start(120), None, 1),
    ]


def test_reverting_to_previous_price_creates_new_version(run):
    observations = make_daily_observations({}, {"color": "Red"}, {"mrp": None}, {})
    assert run(
        "offer_history", observations, "version_no", "mrp", "valid_to", "n_sightings"
    ) == [
        (1, "40", hours_after_start(48), 2),
        (2, None, hours_after_start(72), 1),
        (3, "40", None, 1),
    ]


def test_dropping_extra_large_sizes_improves_status(run):
    observations = make_daily_observations(
        {"available_size": "34B"}, {"available_size": "34B", "total_sizes": "34B, 36B"}
    )
    assert run("size_range_cuts", observations) == [
        (1, hours_after_start(24), "Shop A", "42D", 1, "Sanction", "OK", True)
    ]


def test_daily_stock_position_forward_fills_for_one_week(run):
    positions = run(
        "daily_stock_position",
        [{}, {"scraped_at": hours_after_start(24 * 9)}],
        "stock_day",
    )
    assert positions == [
        (hours_after_start(24 * day).date(),) for day in (*range(7), 9)
    ]


def test_alternatives_exclude_same_retailer(run):
    offers = [
        {"available_size": ""},
        {"mrp": "10"},
        {"retailer": "Shop B", "mrp": "free"},
        {"retailer": "Shop C", "mrp": "50", "product_name": "LACE-BRA"},
        {"retailer": "Shop D", "mrp": "5", "product_name": "Mesh Bra"},
    ]
    assert run("extra_large_alternatives", offers) == [(1, "42D", "Shop A", 2, 4, 50)]


def test_sister_size_requires_adjacent_band_and_same_cup_volume(run):
    offer = {"total_sizes": "40DD, 42D, 42DD, 44C", "available_size": "40DD"}
    assert run("sister_size_cover", [offer]) == [
        ("Shop A", "Extra Large", 3, 1, 1 / 3, 0)
    ]


def test_sister_size_cover_counts_all_sold_out_cups(run):
    offer = {"total_sizes": "42F, 44E, 42HH, 42BC", "available_size": "44E"}
    assert run("sister_size_cover", [offer]) == [
        ("Shop A", "Extra Large", 3, 1, 1 / 3, 1)
    ]


def test_restock_curve_computes_daily_stockout_survival(run):
    # Three stockouts end after 36, 48 and 100 hours; one is still open (censored) at 60 hours.
    final_observations = [(36, "42D"), (48, "42D"), (100, "42D"), (60, "34B")]
    observations = [
        {
            "offer_id": offer_id,
            "scraped_at": hours_after_start(hours),
            "available_size": stock,
        }
        for offer_id, final_observation in enumerate(final_observations)
        for hours, stock in [(0, "34B"), final_observation]
    ]
    assert run("restock_curve", observations) == [
        (0, 0, 0, 4, 1.0),
        (1, 0, 0, 4, 1.0),
        (2, 2, 1, 4, 0.5),
        (3, 0, 0, 1, 0.5),
        (4, 0, 0, 1, 0.5),
        (5, 1, 0, 1, 0.0),
    ]


def test_category_model_handles_high_cardinality_labels(run):
    offers = [
        {"product_name": f"v{n % 3} w{n // 3}", "category": f"C{n // 3}"}
        for n in range(900)
    ]
    predictions = run("category_model", offers, "known_category", "predicted_category")
    assert all(known == predicted for known, predicted in predictions)


def test_price_model_fits_premium_brands_and_ignores_outliers(run):
    offers = [{"mrp": "40"}] * 180 + [{"brand_name": "Luxe", "mrp": "600"}] * 30
    offers += [{"mrp": "4000"}] * 4
    for known, predicted in run(
        "list_price_model", offers, "known_price", "predicted_price"
    ):
        assert predicted == pytest.approx(600 if known == 600 else 40, rel=0.1)


def test_alias_chains_match_beyond_suggestion_distance_limit(run):
    offers = [{"brand_name": name} for name in ("Acme Lom", "Acm Lom", "Acm Lo", "Acm")]
    aliases = {"brand_aliases": [("acme loom", "Acme Loom", "")]}
    assert run(
        "brand_alias_suggestions", offers, "brand_key", "distance", **aliases
    ) == [
        ("acm", None),
        ("acm lo", None),
        ("acm lom", 2),
        ("acme lom", 1),
    ]
    assert run("brand_alias_chains", offers, "brand_key", "hops", **aliases) == [
        ("acm lo", 3),
        ("acm lom", 2),
        ("acme lom", 1),
    ]


def test_sanction_rate_ranking_penalizes_small_samples(run):
    sold_out = {"available_size": ""}
    offers = [{"retailer": "Tiny", **sold_out}, *[sold_out] * 8, {}, {}]
    assert run(
        "sanction_rate_ranking", offers, "rate_rank", "retailer", "rate_floor"
    ) == [
        (1, "Shop A", pytest.approx(0.490, abs=1e-3)),
        (2, "Tiny", pytest.approx(0.207, abs=1e-3)),
    ]


def test_detects_extra_large_sizes_in_metric_bands(run):
    offer = {
        "total_sizes": "75B, 95d, 110H, 110G, 34B, 77C, XL",
        "available_size": "75B",
    }
    assert run("retailer_sizing_systems", [offer]) == [
        ("Shop A", "metric", 1, 4, 1, 2, 0, 2)
    ]


def test_fibre_composition_ignores_incomplete_compositions(run):
    valid_descriptions = [
        "Shell 80% Nylon, 20%  silk; lining 100%silk, 0% wool",
        "12.5% silk 87.5% nylon",
    ]
    offers = [
        {"description": text}
        for text in (*valid_descriptions, "60% wool", "1100% wool", None)
    ]
    assert run("fibre_composition", offers) == [
        ("Bras", "nylon", 2, 1, 1.0, pytest.approx(0.6375)),
        ("Bras", "silk", 2, 1, 1.0, pytest.approx(0.3625)),
    ]


def test_sanction_cross_check_uses_feed_record_nearest_in_time(run):
    # Cases: two equidistant records, one at the tolerance, one beyond it, and an exact time match.
    feed_records = [
        (1, 5, "a"),
        (1, -5, "a,b,c"),
        (2, -72, "a,b,c"),
        (3, 73, "a"),
        (4, 1, "a,b,c"),
    ]
    lines = feed_lines(
        json.dumps(
            {
                "offer_id": offer_id,
                "scraped_at": f"{hours_after_start(hours):%Y-%m-%dT%H:%M:%SZ}",
                "total_sizes": "a,b,c,d",
                "available_size": stock,
            }
        )
        for offer_id, hours, stock in [*feed_records, (4, 0, "a"), ("03", 0, "a")]
    )
    offers = [{"available_size": "34B"}] * 4 + [
        {"available_size": "34B", "offer_id": None},
        {},
    ]
    columns = ("listing_id", "witness_line_id", "verdict")
    assert run("sanction_cross_check", offers, *columns, feed_lines=lines) == [
        (1, 0, "confirmed"),
        (2, 2, "disputed"),
        (3, None, "unseen"),
        (4, 5, "confirmed"),
        (5, None, "unseen"),
    ]
