"""Tests for the mixing exponent solver and sampling within per-source token budgets."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from sizerun.llm.mixing import MixTarget, sample_mix, solve_exponent
from sizerun.operators.ordering import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)

SIZES = np.array([10.0, 200.0, 5_000.0])
COUNTS = np.array([3.0, 2.0, 1.0])


def compute_sizes_and_weights(target: MixTarget) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.repeat(SIZES, COUNTS.astype(int))
    raw_weights = sizes ** solve_exponent(SIZES, COUNTS, target)
    return sizes, raw_weights / raw_weights.sum()


def test_exponent_meets_entropy_target():
    _, weights = compute_sizes_and_weights(MixTarget(entropy=0.8, max_epochs=1e9))
    assert -(weights @ np.log(weights)) == pytest.approx(0.8 * np.log(6))


def test_max_epochs_takes_precedence_over_entropy_target():
    sizes, weights = compute_sizes_and_weights(MixTarget(entropy=0.8, max_epochs=4))
    assert (weights * sizes.sum() / sizes).max() == pytest.approx(4)


def test_exponent_is_one_when_entropy_target_is_already_met():
    assert solve_exponent(SIZES, COUNTS, MixTarget(entropy=0.05)) == 1


def test_rejects_infeasible_token_budget():
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, COUNTS, MixTarget(tokens=10**6))


def test_sampling_fills_source_budgets_regardless_of_partitioning(spark, configure):
    texts = [*(random_text(n, 5 + n % 20) for n in range(900)), *ODD_TEXTS]
    sources = (
        ["hot"] * 700 + ["mid"] * 150 + ["small"] * 30 + [None] * (20 + len(ODD_TEXTS))
    )
    docs_df = with_conflicting_columns(documents(spark, texts, sources=sources))
    target = MixTarget(entropy=0.9, max_epochs=3.5, block_tokens=150)
    samples = sample_mix(docs_df, target).collect()

    tokens_by_source = Counter()
    for source, text in zip(sources, texts, strict=True):
        tokens_by_source[source] += len(split_words(text)) + 1
    raw_weights = {
        source: tokens ** samples[0].exponent
        for source, tokens in tokens_by_source.items()
    }
    for source, tokens in tokens_by_source.items():
        source_rows = sorted(
            (row for row in samples if row.source == source), key=lambda r: r.position
        )
        weight = raw_weights[source] / sum(raw_weights.values())
        sampled_tokens, doc_counts = sum(row.n_tokens for row in source_rows), Counter(
            row.doc_id for row in source_rows
        )
        assert source_rows[0].weight == pytest.approx(weight)
        assert 0 <= round(weight * tokens_by_source.total()) - sampled_tokens < 25
        assert sampled_tokens <= 3.5 * tokens + 1
        sample_counts = [
            doc_counts[doc_id]
            for doc_id, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )

    configure({MAX_GROUP_ROWS_SETTING: "10"})
    assert Counter(sample_mix(docs_df.repartition(5), target).collect()) == Counter(
        samples
    )
    reseeded = sample_mix(docs_df, replace(target, seed=1)).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in samples}


def test_single_source_is_sampled_exactly_once(spark):
    ids = [1, 1, None, 2]
    docs_df = documents(spark, ["same", "same", None, random_text(0, 100_000)], ids=ids)
    assert Counter(row.doc_id for row in sample_mix(docs_df).collect()) == Counter(ids)
