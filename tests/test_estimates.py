"""Test sketches and samples against exact counts, and models against held-out data."""

import math

import numpy as np
import pytest

from sizerun.catalog.size_rows import size_rows
from sizerun.models.category import predict_categories
from sizerun.models.demand import estimate_size_demand_gap
from sizerun.models.price import predict_prices
from sizerun.models.risk import predict_sanction_risk
from sizerun.models.segments import FEATURE_COLUMNS, assortment_segments
from sizerun.models.styles import discover_styles
from sizerun.plans import QUERIES, build_sql
from tests.builders import (
    make_dataframe,
    hours_after_start,
    listing,
    records,
    update,
    values,
)
from tests.comparison import run_sql

NO_RETAILER = {"retailer": "(none)"}


@pytest.fixture(scope="module")
def run(spark, data_root):
    return lambda name, scale="sf0.01": QUERIES[name](
        spark, str(data_root / scale)
    ).toPandas()


@pytest.fixture(scope="module")
def exact(data_root):
    return lambda name: run_sql(build_sql(name), data_root / "sf0.01").to_pandas()


@pytest.fixture(scope="module")
def scored(exact):
    """Return every listing with its status and numeric measures."""
    scores_df = exact("record_scores").drop(columns=["rating", "review_count"])
    return (
        scores_df.merge(exact("record_measures"))
        .query("origin == 'listings'")
        .fillna(NO_RETAILER)
    )


def test_approx_distinct_offers_are_within_tolerance_at_every_scope(run, scored):
    observations_df = scored.dropna(subset=["offer_id", "scraped_at"])
    weeks = observations_df.scraped_at.dt.tz_localize(None).dt.to_period("W")
    observations_df = observations_df.assign(week=weeks.dt.start_time.dt.date)
    estimates_df = run("approx_distinct_offers").fillna(NO_RETAILER)
    n_retailer_weeks = observations_df.groupby(["retailer", "week"]).ngroups
    assert (
        len(estimates_df) == n_retailer_weeks + observations_df.retailer.nunique() + 1
    )
    for row in estimates_df.itertuples():
        scope_df = (
            observations_df
            if row.scope == "all"
            else observations_df[observations_df.retailer == row.retailer]
        )
        scope_df = (
            scope_df[scope_df.week == row.week_start]
            if row.scope == "week"
            else scope_df
        )
        n_sanctioned = scope_df[scope_df.status == "Sanction"].offer_id.nunique()
        assert row.n_rows == len(scope_df)
        assert row.offers_estimate == pytest.approx(
            scope_df.offer_id.nunique(), rel=0.03
        )
        assert row.sanctioned_estimate == pytest.approx(n_sanctioned, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(run, scored):
    estimates_df = run("approx_measure_quantiles").fillna(NO_RETAILER)
    by_retailer = dict(list(scored.groupby("retailer")))
    measures = list(estimates_df.measure.unique())
    assert (
        len(estimates_df)
        == 5 * (scored.groupby("retailer")[measures].count() > 0).sum().sum()
    )
    for row in estimates_df.itertuples():
        observed = by_retailer[row.retailer][row.measure].dropna()
        min_rank = (observed < row.estimate).sum() + 1
        max_rank = (observed <= row.estimate).sum()
        tolerance = len(observed) / 200 + 1
        assert row.n_values == len(observed) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.quantile_pct * len(observed) / 100
            <= max_rank + tolerance
        )


def test_approx_frequent_sold_out_has_no_false_negatives(run, exact):
    sold_out_df = (
        exact("listed_size_rows").query("is_available == 0").dropna(subset="brand_name")
    )
    counts = sold_out_df.groupby(["brand_name", sold_out_df["size"].str.upper()]).size()
    total = len(sold_out_df)
    estimates_df = run("approx_frequent_sold_out").set_index(["brand_name", "size"])
    assert set(estimates_df.total_rows) == {total}
    assert set(counts[counts >= total / 1000].index) <= set(estimates_df.index)
    assert counts[estimates_df.index].min() >= total / 2000
    assert (
        counts[estimates_df.index] - estimates_df.rows_estimate
    ).abs().max() <= total / 2000


def test_audit_sample_is_stratified_unbiased_and_deterministic(
    run, exact, scored, configure
):
    strata = ["retailer", "status"]
    is_distinct = scored.source_id.isin(exact("listing_dedup").listing_id)
    population_df = scored[is_distinct].dropna(subset="status")
    ids = population_df.set_index("source_id", drop=False).groupby(strata).source_id
    sample_df = run("sanction_audit_sample").fillna(NO_RETAILER)
    assert (
        sample_df.groupby(strata).listing_id.nunique().equals(ids.size().clip(upper=20))
    )
    assert sample_df.groupby(strata).weight.sum().tolist() == pytest.approx(
        ids.size().tolist()
    )
    percentile_ranks = ((ids.rank() - 0.5) / ids.transform("size"))[
        sample_df.listing_id
    ]
    assert abs(percentile_ranks.mean() - 0.5) < 1.2 / math.sqrt(len(sample_df))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert set(run("sanction_audit_sample").listing_id) == set(sample_df.listing_id)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_model_beats_majority_class_baseline_on_test_split(run, scale):
    predictions_df = run("category_model", scale)
    train_df = predictions_df[predictions_df.split == "train"]
    test_df = predictions_df[predictions_df.split == "test"]
    assert set(predictions_df.predicted_category) <= set(train_df.known_category)
    assert predictions_df.confidence.between(0, 1).all()
    n_errors = (test_df.predicted_category != test_df.known_category).sum()
    assert (
        n_errors
        <= (test_df.known_category != train_df.known_category.mode()[0]).sum() / 2
    )


def test_held_out_labels_do_not_leak_into_category_model(spark):
    def predict_with_label(held_out_label):
        rows = [
            listing(1, product_name="Silk Robe", category="Sleep"),
            listing(9, product_name="SILK ROBE", category=""),
            listing(2, product_name="Lace Bra", category="Bras"),
            listing(5, product_name="Long Robe", category=held_out_label),
            listing(6, product_name=""),
            listing(7, product_name=None),
        ]
        result_df = predict_categories(make_dataframe(spark, "listings", rows))
        return values(
            result_df, "listing_id", "split", "predicted_category", "confidence"
        )

    predictions = predict_with_label("Hats")
    assert predictions == predict_with_label("Bras")
    expected_splits = [(1, "train"), (2, "train"), (5, "test"), (6, "unlabelled")]
    assert [row[:2] for row in predictions] == expected_splits
    assert predictions[2][2] == "Sleep"


@pytest.mark.parametrize(("label", "confidence"), [("Bras", 1), (None, None)])
def test_category_model_handles_one_or_zero_training_classes(spark, label, confidence):
    rows = [
        listing(1, category=label),
        listing(5, product_name="Robe", category="Sleep"),
    ]
    result_df = predict_categories(make_dataframe(spark, "listings", rows))
    assert (
        values(result_df, "predicted_category", "confidence")
        == [(label, confidence)] * 2
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_beats_median_baseline_on_test_split(run, scale):
    offers_df = run("list_price_model", scale)
    test_df = offers_df[offers_df.split == "test"]
    median_price = offers_df[offers_df.split == "train"].known_price.median()
    assert np.isfinite(np.log(offers_df.predicted_price)).all()
    median_log_error = (
        np.log(test_df.predicted_price / test_df.known_price).abs().median()
    )
    assert (
        median_log_error
        <= 0.6 * np.log(median_price / test_df.known_price).abs().median()
    )


def test_single_valid_training_price_is_predicted_for_every_offer(spark):
    rows = [
        listing(1, offer_id=1, mrp="20"),
        listing(2, offer_id=2, mrp="1e999"),
        listing(3, offer_id=5, mrp="999"),
        listing(
            4, offer_id=6, mrp="-1", brand_name=None, retailer=None, product_name=None
        ),
    ]
    prices = values(
        predict_prices(make_dataframe(spark, "listings", rows)), "predicted_price"
    )
    assert prices == [(pytest.approx(20),)] * 4


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sanction_risk_has_high_auc_and_is_calibrated_on_test_split(run, scale):
    test_df = run("sanction_risk_model", scale).query("split == 'test'")
    n_positives = test_df.next_sanctioned.sum()
    rank_sum = test_df.risk.rank()[test_df.next_sanctioned == 1].sum()
    auc = (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(test_df) - n_positives)
    )
    assert auc >= 0.8
    assert test_df.risk.mean() == pytest.approx(
        test_df.next_sanctioned.mean(), abs=0.05
    )


def test_future_observations_do_not_leak_into_sanction_risk(spark):
    def score_first_observation(future_sizes):
        available_sizes = ["34B", "34B", "34B, 36B", "34B, 36B, 38B", "34B"]
        train_rows = [
            listing(i, scraped_at=hours_after_start(i), available_size=sizes)
            for i, sizes in enumerate(available_sizes)
        ]
        test_rows = [
            listing(10, offer_id=5),
            listing(
                11, offer_id=5, scraped_at=hours_after_start(1), available_size=None
            ),
            listing(
                12,
                offer_id=5,
                scraped_at=hours_after_start(2),
                available_size=future_sizes,
            ),
        ]
        result_df = predict_sanction_risk(
            make_dataframe(spark, "listings", train_rows + test_rows)
        )
        return values(
            result_df.where("listing_id = 10"), "split", "next_sanctioned", "risk"
        )[0]

    split, next_sanctioned, risk = score_first_observation("")
    assert (split, next_sanctioned) == ("test", 1)
    assert score_first_observation("34B, 36B") == ("test", 0, pytest.approx(risk))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_converges_to_compact_segments(run, scale):
    assortments_df = run("assortment_segments", scale)
    points = assortments_df[list(FEATURE_COLUMNS)].to_numpy()
    centroids_df = assortments_df.groupby("segment")[list(FEATURE_COLUMNS)].mean()
    distances = np.linalg.norm(points[:, None] - centroids_df.to_numpy(), axis=2)
    assert list(centroids_df.index) == [0, 1, 2, 3, 4]
    assert assortments_df.distance.tolist() == pytest.approx(
        distances[assortments_df.index, assortments_df.segment]
    )
    assert (assortments_df.distance <= distances.min(axis=1) + 0.01).mean() >= 0.99
    assert (assortments_df.distance**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_segments_do_not_depend_on_partitioning(run, configure):
    def compute_segments():
        return (
            run("assortment_segments", "sf0.001")
            .set_index(["retailer", "brand_name"])
            .segment
        )

    baseline = compute_segments()
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert compute_segments().to_dict() == baseline.to_dict()


def test_few_distinct_points_get_one_segment_each(spark):
    rows = [
        listing(1),
        listing(2, retailer="Shop B"),
        listing(3, retailer="", total_sizes="30A"),
    ]
    result_df = assortment_segments(size_rows(make_dataframe(spark, "listings", rows)))
    assert values(result_df, "retailer", "segment", "distance") == [
        ("", 1, 0),
        ("Shop A", 0, 0),
        ("Shop B", 0, 0),
    ]


def test_unevenly_spaced_points_leave_no_empty_segments(spark):
    size_lists = [
        "30A",
        "42D",
        *("34B," * count + "38B" for count in (20, 199, 200, 201)),
    ]
    rows = [
        listing(i, retailer=f"Shop {i}", total_sizes=sizes)
        for i, sizes in enumerate(size_lists)
    ]
    result_df = assortment_segments(size_rows(make_dataframe(spark, "listings", rows)))
    assert set(values(result_df, "segment")) == {(segment,) for segment in range(5)}


def test_stock_effects_satisfy_normal_equations(run, exact):
    bras_df = exact("extra_large_bra_rows").dropna(subset=["retailer", "brand_name"])
    effects_df = (
        run("retailer_brand_stock_effects")
        .set_index(["factor", "factor_value"])
        .sort_index()
    )
    factors = {"retailer": bras_df.retailer, "brand": bras_df.brand_name}
    fitted = sum(
        levels.map(effects_df.stock_index[factor] - 1)
        for factor, levels in factors.items()
    )
    residual = bras_df.is_available - bras_df.is_available.mean() - fitted
    for factor, levels in factors.items():
        factor_df = effects_df.loc[factor]
        penalties = 50 * (factor_df.stock_index - 1)
        np.testing.assert_allclose(residual.groupby(levels).sum(), penalties, atol=1e-7)
        np.testing.assert_allclose(
            bras_df.is_available.groupby(levels).mean(), factor_df.raw_rate
        )
        assert levels.value_counts().to_dict() == factor_df.n_rows.to_dict()


def test_discovers_terms_that_share_context_with_known_styles(spark):
    fabrics = ["cotton", "nylon", "modal", "modal", "Modal", "cupro"]
    rows = [
        listing(
            i,
            offer_id=i,
            product_name="Bra",
            description=f"Wash cold. {i}% {fabric}, soft",
        )
        for i, fabric in enumerate(fabrics)
    ]
    rows += [listing(8, offer_id=8), listing(9, offer_id=9, description="")]
    assert values(discover_styles(make_dataframe(spark, "listings", rows))) == [
        ("modal", "Nylon", 1.0, 3, 3 / 8, 3)
    ]


def test_discovers_fibres_missing_from_rules_in_supplied_tables(run):
    assert {"modal", "polyester", "silk", "viscose"} <= set(
        run("description_style_topics").term
    )


def test_sizes_that_sell_out_faster_are_undersupplied(spark):
    def make_observation(builder, day, available_sizes, **overrides):
        size_fields = {"total_sizes": "34B, 42 D", "available_size": available_sizes}
        return builder(
            day, scraped_at=hours_after_start(24 * day), **size_fields, **overrides
        )

    listings = [
        make_observation(listing, 0, "34B, 42d"),
        make_observation(listing, 1, None),
        make_observation(listing, 2, "34B"),
    ]
    updates = [
        make_observation(update, 4, "34B"),
        make_observation(update, 6, "42 D"),
        make_observation(update, 7, None, is_removed=True),
        make_observation(update, 30, "34B"),
    ]
    gaps_df = estimate_size_demand_gap(
        make_dataframe(spark, "listings", listings),
        make_dataframe(spark, "listing_updates", updates),
    )
    columns = (
        "size_group",
        "sell_outs",
        "restocks",
        "in_stock_days",
        "sold_out_days",
        "unmet_demand",
    )
    assert values(gaps_df, *columns) == [
        ("Extra Large", 1, 1, 2, 4, 2),
        ("Medium", 1, 0, 5, 1, 0.2),
    ]
    undersupply_by_group = {
        row["size_group"]: row["undersupply_index"] for row in records(gaps_df)
    }
    assert undersupply_by_group == pytest.approx({"Extra Large": 2.5, "Medium": 0.4})
