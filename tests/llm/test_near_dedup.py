"""Tests for near-duplicate grouping against brute force and for odd sketch accuracy."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sizerun.llm.near_dedup import (
    NearDuplicateRule,
    assign_blocks,
    find_near_duplicate_groups,
)
from sizerun.llm.odd_sketch import Sketcher, hamming_distances
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(texts: list) -> list[dict]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": label,
            "kept": label == i,
        }
        for i, label in enumerate(component_ids)
    ]


@pytest.mark.parametrize("block_shingles", [500_000, 3_000])
def test_groups_match_brute_force(spark, block_shingles):
    rng = random.Random(0)
    base_text = random_text(0, 150)
    chain_words = split_words(random_text(1, 700))
    long_text = random_text(2, 40_000)
    texts = [
        # A large cluster of variants with shared edits, so some are linked only to each other.
        *(
            replace_words(
                base_text, rng.sample(range(5, 150, 12), rng.randrange(9)), n % 4
            )
            for n in range(260)
        ),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 560, 14)),
        *(f"{random_text(3, 90)} {random_text(100 + n, 10 + n)}" for n in range(40)),
        random_text(4, 79),
        random_text(4, 104),
        random_text(5, 78),
        random_text(5, 104),
        "Few WORDS",
        "few\nwords",
        "few words more",
        "É",
        "é",
        long_text,
        replace_words(long_text, range(0, 40_000, 100), "long"),
        *ODD_TEXTS,
        *ODD_TEXTS,
    ]
    rule = NearDuplicateRule(block_shingles=block_shingles)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), rule
    )
    assert collect_sorted_by_id(groups_df) == brute_force_dedup(texts)


def test_blocking_splits_short_text_cluster_and_pairs_unlinked_nodes_with_all_members(
    spark,
):
    cluster_df = spark.range(1_200).selectExpr(
        "0L AS home",
        "id AS node",
        "IF(id < 400, 0, id) AS component",
        "60L AS n_shingles",
    )
    assignments = assign_blocks(
        cluster_df, NearDuplicateRule().block_shingles
    ).collect()
    assert sorted(row.node for row in assignments) == list(range(1_200))
    blocks = {
        (row.block, tuple(row.meets), row.component != row.home) for row in assignments
    }
    for block, partners, is_unlinked in blocks:
        if is_unlinked:
            assert all(
                other in partners and block in other_partners
                for other, other_partners, _ in blocks
            )
    rows_per_block_pair = Counter(
        frozenset((row.block, other)) for row in assignments for other in row.meets
    )
    assert max(rows_per_block_pair.values()) < len(assignments) / 4


@pytest.mark.parametrize("similarity", [0.5, 0.75, 0.95])
def test_sketches_estimate_similarity_without_false_negatives(similarity):
    sketcher, rng = Sketcher(), np.random.PCG64(7)
    n_exclusive = round(200 * (1 - similarity))
    distances, band_matches = [], []
    for _ in range(400):
        union = rng.random_raw(400)
        (bands, sketch), (other_bands, other_sketch) = map(
            sketcher.summarize, (union[n_exclusive:], union[:-n_exclusive])
        )
        distances.append(int(hamming_distances(sketch, other_sketch)))
        band_matches.append((bands == other_bands).any())
    estimates = [sketcher.similarity(distance) for distance in distances]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.std(estimates) < 0.06 * (1 - similarity) ** 0.5
    pass_rate = np.mean(
        (np.array(distances) <= sketcher.max_distance(0.75)) & band_matches
    )
    assert pass_rate == 1 if similarity >= 0.75 else pass_rate < 0.02


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="miss links"):
        NearDuplicateRule(threshold_pct=40)
