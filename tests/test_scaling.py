"""Tests for query plan properties that only matter on large or skewed input."""

import random
import re
from fractions import Fraction
from itertools import chain

import pytest
from pyspark.sql import functions as F

from sizerun.operators import edit_distance, itemsets
from sizerun.operators.joins import join_in_blocks, lookup_join
from sizerun.operators.ordering import Ordering
from sizerun.operators.set_similarity import find_signature_matches
from sizerun.plans import QUERIES
from sizerun.reports.rule_quality import draft_rule_matches
from sizerun.sources.delivery_log import UpsertLog
from sizerun.sources.replay import land_updates
from sizerun.sources.tables import repartition_if_needed, stream_updates
from sizerun.sources.workspace import materialize
from sizerun.streaming.offer_state import StatusAlerts
from tests.builders import make_dataframe, listing, update


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_executed_nodes(df):
    """Run a query and return its physical plan nodes, including subqueries but not reused nodes."""

    def flatten_plan(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if name.endswith("QueryStage"):
            return flatten_plan(node.plan())
        child_seqs = (node.children(), node.subqueries())
        children = (seq.apply(i) for seq in child_seqs for i in range(seq.size()))
        return (
            []
            if name.startswith("Reused")
            else [node, *chain(*map(flatten_plan, children))]
        )

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def test_skewed_group_is_split_evenly_despite_clustered_positions(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"),
        F.pow("id", 3).cast("bigint").alias("position"),
    )
    block = Ordering.fit(df, ["key"], F.col("position")).block
    block_sizes = dict(df.groupBy(block).count().collect())
    assert block_sizes.pop(None) == 200_000
    assert max(block_sizes.values()) < 5_000


def test_lookup_against_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") % 9 == 0, F.col("id") % 1000)
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.count("*"), F.sum("id")
    )
    assert joined_df.collect()[0][0] == 200_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_micro_batches_run_with_adaptive_execution(spark, tmp_path):
    plans = []

    class PlanCapturingJob(StatusAlerts):
        def process(self, updates, batch_id):
            plans.append(get_executed_plan(updates.groupBy("offer_id").count()))

    land_updates(
        make_dataframe(spark, "listing_updates", [update(1)]), f"{tmp_path}/landing"
    )
    PlanCapturingJob(spark, f"{tmp_path}/job").catch_up(
        stream_updates(spark, f"{tmp_path}/landing")
    )
    assert "AdaptiveSparkPlan" in plans[0]


@pytest.mark.parametrize("name", ["worst_offers_per_retailer", "sanction_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["listing_availability", "color_family", "brand_standardize"]
)
def test_row_level_cleaning_avoids_shuffle_and_prunes_description(plan, name):
    assert not re.search(r"\bExchange|description", plan(name))


def test_retailer_sanctions_scans_once_and_filters_to_bras_before_shuffle(plan):
    plan_text = plan("retailer_sanctions")
    assert plan_text.count("FileScan") == 1
    assert "= Bras" in plan_text.rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ["bra_style_pairs", "draft_rule_matches"])
def test_style_rules_are_evaluated_once(plan, name):
    assert plan(name).count("(?:polyamide") == 1


def test_style_shares_evaluate_rules_once_without_window(spark, data_root):
    nodes = collect_executed_nodes(
        QUERIES["bra_subcategory_share"](spark, str(data_root / "sf0.001"))
    )
    plan_text = "\n".join(node.simpleString(1_000) for node in nodes)
    assert plan_text.count("(?:polyamide") == plan_text.count("FileScan") == 1
    assert "Window" not in plan_text


def test_long_description_is_exploded_only_for_draft_rule_anchors(spark):
    description = " ".join(f"word{i}" for i in range(5_000))
    unstyled_listings = [
        listing(i, product_name="Bra", description=description) for i in range(20)
    ]
    draft_rules_df = make_dataframe(
        spark, "draft_rules", [(1, "subcategory", "word7 word8", "Ribbed")]
    )
    matches_df = draft_rule_matches(
        make_dataframe(spark, "listings", unstyled_listings), draft_rules_df
    )
    generate_nodes = [
        node
        for node in collect_executed_nodes(matches_df)
        if node.nodeName() == "Generate"
    ]
    assert matches_df.count() == 20
    # Each listing has one row per rule set.
    assert (
        max(node.metrics().apply("numOutputRows").value() for node in generate_nodes)
        <= 3 * 20
    )


def test_skips_repartition_when_input_has_enough_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, numPartitions=parallelism).write.parquet(f"{tmp_path}/many")
    df = spark.read.parquet(f"{tmp_path}/many")
    assert repartition_if_needed(df) is df


@pytest.mark.parametrize("name", ["availability_cube", "catalog_size_rows"])
def test_listings_are_not_regrouped_or_deduplicated_twice(plan, name):
    plan_text = plan(name)
    assert "hashpartitioning(listing_id" not in plan_text
    assert len(re.findall(r"Exchange hashpartitioning\(product_name", plan_text)) <= 1


@pytest.mark.parametrize(
    "name",
    [
        "brand_sanction_rollup",
        "extra_large_rescore",
        "extra_large_stock_gap",
        "sanction_rate_ranking",
        "worst_offers_per_retailer",
    ],
)
def test_listing_level_reports_do_not_explode_sizes(plan, name):
    assert not re.search(
        r"hashpartitioning\([^)]*listing_id|Generate .*\[size#", plan(name)
    )


def test_small_batch_prunes_state_scan(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    state = UpsertLog(spark, str(tmp_path), "id bigint", ["id"])
    state.append(spark.range(200_000))
    pruned_df = state.history(near=spark.range(2))
    assert {0, 1} <= {row.id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 60_000


def test_long_names_with_small_vocabulary_yield_few_candidate_pairs(spark):
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(60)]
    rows = [(i, "brand", rng.sample(vocabulary, 16), 16) for i in range(8_000)]
    token_sets_df = make_dataframe(
        spark, "id bigint, group string, words array<string>, size int", rows
    )
    assert find_signature_matches(token_sets_df, 15, Fraction(4, 5)).count() < 50 * len(
        rows
    )


def test_block_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(2_000).withColumn("key", F.expr("id DIV 2000"))
    pairs_df = join_in_blocks(
        left_df, left_df.toDF("other", "key"), ["key"], block_rows=100
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 2_000**2 > 2 * max(rows_per_task)


@pytest.fixture
def staged(monkeypatch):
    """Record the columns and row count of each DataFrame the search operators materialize."""
    materializations = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materializations.append((materialized_df.columns, materialized_df.count()))
        return materialized_df

    for module in (edit_distance, itemsets):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return materializations


def test_largest_itemsets_are_counted_without_materializing(spark, staged):
    rng = random.Random(0)
    baskets = [(rng.sample("abcdefghijklmnopqrst", 12),) for _ in range(100)]
    itemsets.find_frequent_itemsets(
        make_dataframe(spark, "items array<string>", baskets), 3, Fraction(1, 10)
    )
    assert max(count for _, count in staged) < 100 * 12 * 11 / 2


def test_edit_chain_search_materializes_only_frontier_without_text(spark, staged):
    texts_df = make_dataframe(
        spark, "text string", [("x" * 200 + "y" * hops,) for hops in range(1, 5)]
    )
    edit_distance.find_shortest_edit_chains(
        texts_df, make_dataframe(spark, "target string", [("x" * 200,)])
    )
    assert all("text" not in columns for columns, _ in staged)
    assert [count for _, count in staged[2:]] == [1, 1, 1, 1, 0]
