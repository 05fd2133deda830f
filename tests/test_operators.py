"""Test generic operators against brute-force results on random input with hot keys and nulls."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sizerun.operators import ordering
from sizerun.operators.components import connected_components
from sizerun.operators.edit_distance import (
    find_nearest_targets,
    find_shortest_edit_chains,
)
from sizerun.operators.itemsets import find_frequent_itemsets
from sizerun.operators.ordering import RunningMax, NearestNonNull, Ordering, RunningSum
from sizerun.operators.ridge import fit_two_way_effects
from sizerun.operators.set_similarity import find_similar_pairs, find_spanning_edges
from tests.builders import make_dataframe, records, values


@pytest.fixture
def rng():
    return random.Random(1)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_connected_components(edges):
    components = {}
    for left, right, *_ in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def generate_random_words(rng, count, lengths):
    return sorted(
        {"".join(rng.choices("ab:🌸", k=rng.choice(lengths))) for _ in range(count)}
    )


def column(spark, name, texts):
    return make_dataframe(spark, f"{name} string", [(text,) for text in texts])


@pytest.mark.parametrize(("max_rows", "max_listed"), [(10_000, 10), (60, 10), (5, 1)])
def test_running_aggregates_do_not_depend_on_group_splitting(
    spark, configure, monkeypatch, rng, max_rows, max_listed
):
    configure({ordering.MAX_GROUP_ROWS_SETTING: max_rows})
    monkeypatch.setattr(ordering, "MAX_LISTED_GROUPS", max_listed)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {i % 9}"]),
            rng.choice([rng.randint(-99, 99), 2**63 - rng.randint(1, 99)]),
            i,
            rng.choice([None, None, None, rng.randint(-9, 99)]),
        )
        for i in range(600)
    ]
    df = make_dataframe(spark, "key string, position bigint, tie int, value int", rows)
    order = Ordering.fit(df, ["key"], F.col("position"), ["tie"])
    value = F.col("value")
    result = order.look_back(
        df, total=RunningSum(value), top=RunningMax(value), last=NearestNonNull(value)
    )
    result = records(
        order.look_ahead(result, rest=RunningSum(value), next=NearestNonNull(value))
    )

    assert (order.block is None, len(result)) == (max_rows > len(rows), len(rows))
    for row in result:
        current_pos = (row["position"], row["tie"])
        group = sorted(
            ((position, tiebreaker), v)
            for key, position, tiebreaker, v in rows
            if key == row["key"]
        )
        non_null = [(pos, v) for pos, v in group if v is not None]
        preceding = [v for pos, v in non_null if pos < current_pos]
        following = [v for pos, v in non_null if pos > current_pos]
        assert (row["total"], row["rest"]) == (sum(preceding), sum(following))
        assert row["top"] == max(preceding, default=None)
        assert (row["last"], row["next"]) == (
            next(reversed(preceding), None),
            next(iter(following), None),
        )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_finds_every_similar_pair_exactly_once(spark, rng, threshold):
    vocabulary = [f"w{i}" for i in range(70)]
    word_sets = []
    for size in (*range(1, 20), 33, 60):
        base_words = rng.sample(vocabulary, size)
        for _ in range(9):
            sampled_words = rng.sample(base_words, max(1, size - rng.randint(0, 3)))
            words = set(
                sampled_words + rng.sample(vocabulary, rng.choice((0, 0, 1, 2)))
            )
            word_sets.append((len(word_sets), rng.choice("aaab"), words))
    expected = [
        (left_id, right_id, left_group, len(a & b), len(a | b))
        for (left_id, left_group, a), (right_id, right_group, b) in combinations(
            word_sets, 2
        )
        if left_group == right_group and len(a & b) >= threshold * len(a | b)
    ]
    df = make_dataframe(
        spark,
        "id int, group string, words array<string>",
        [(*key, list(word_set)) for *key, word_set in word_sets],
    )
    assert values(find_similar_pairs(df, threshold)) == expected
    assert find_connected_components(
        values(find_spanning_edges(df, threshold))
    ) == find_connected_components(expected)


def test_spanning_edges_connect_large_cluster_without_enumerating_pairs(spark):
    words = F.array_append(F.lit(list("abcdefghi")), F.col("id").cast("string"))
    similar_sets_df = spark.range(5_000).withColumns(
        {"group": F.lit("a"), "words": words}
    )
    edges = values(find_spanning_edges(similar_sets_df, Fraction(4, 5)))
    assert edges == [(0, node) for node in range(5_000)]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_nearest_target_within_max_distance(spark, rng, max_distance):
    texts = generate_random_words(rng, 400, range(1, 12))
    targets = generate_random_words(rng, 40, range(1, 12))
    nearest_by_text = {
        text: min((edit_distance(text, target), target) for target in targets)
        for text in texts
    }
    result_df = find_nearest_targets(
        column(spark, "text", texts), column(spark, "target", targets), max_distance
    )
    assert values(result_df, "text", "distance", "target") == [
        (text, *nearest)
        for text, nearest in nearest_by_text.items()
        if nearest[0] <= max_distance
    ]


def test_shortest_edit_chains_match_breadth_first_search(spark, rng):
    words = generate_random_words(rng, 330, (4, 5, 6))
    targets = rng.sample(words, 12)
    texts = sorted(set(words) - set(targets))
    expected, frontier, unvisited, hops = (
        [],
        {target: target for target in targets},
        texts,
        0,
    )
    while frontier:
        hops += 1
        candidates_by_text = {
            text: [
                target
                for word, target in frontier.items()
                if edit_distance(word, text) == 1
            ]
            for text in unvisited
        }
        frontier = {
            text: min(candidates)
            for text, candidates in candidates_by_text.items()
            if candidates
        }
        unvisited = [text for text in unvisited if text not in frontier]
        expected += [(text, hops, target) for text, target in frontier.items()]
    result_df = find_shortest_edit_chains(
        column(spark, "text", texts), column(spark, "target", targets)
    )
    assert hops > 3 and unvisited
    assert values(result_df) == sorted(expected)


def test_connected_components_of_long_chain_star_and_clique(spark, rng):
    nodes = rng.sample(range(-1000, 1000), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    clique = nodes[490:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *combinations(clique * 2, 2),
    ]
    result_df = connected_components(
        make_dataframe(spark, "left_id int, right_id int", edges)
    )
    assert values(result_df) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
        if node != min(component)
    )


def test_counts_every_frequent_itemset(spark, rng):
    baskets = [
        rng.sample("abcdefghi", rng.randint(0, 7)) + [f"rare {i}"] for i in range(200)
    ]
    baskets.append([])
    counts = Counter(
        itemset
        for items in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(items), size)
    )
    df = make_dataframe(spark, "items array<string>", [(items,) for items in baskets])
    assert values(find_frequent_itemsets(df, 3, Fraction(1, 10))) == sorted(
        (list(itemset), count, count / 201)
        for itemset, count in counts.items()
        if count >= 20.1
    )


def test_ridge_solver_matches_closed_form_solution(spark, rng):
    pairs = [(left, right) for left in "abc" for right in "awxy" if rng.random() < 0.7]
    pairs.append(("", "z"))
    cells = [
        (*pair, weight := rng.randint(1, 5000), rng.uniform(-1, 1) * weight)
        for pair in pairs
    ]
    levels = sorted({level for pair in pairs for level in zip(("left", "right"), pair)})
    design_matrix = np.array(
        [[level in zip(("left", "right"), pair) for level in levels] for pair in pairs]
    )
    weights, totals = np.array([cell[2:] for cell in cells]).T
    normal_matrix = (design_matrix.T * weights) @ design_matrix + 50 * np.eye(
        len(levels)
    )
    expected_effects = np.linalg.solve(normal_matrix, design_matrix.T @ totals)

    df = make_dataframe(
        spark, "left string, right string, weight bigint, total double", cells
    )
    assert values(fit_two_way_effects(df, 50)) == [
        (*level, pytest.approx(effect, abs=1e-7))
        for level, effect in zip(levels, expected_effects, strict=True)
    ]
