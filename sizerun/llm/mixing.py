"""Temperature sampling: flatten the source distribution and sample a data mix that follows it.

A source with a share p of all tokens gets a weight proportional to p ** exponent. An exponent of 1
gives the natural distribution and 0 a uniform one. The exponent is found by bisection, and each
source's token budget is its weight times the size of the mix.

Each source's documents are hashed into blocks, and each pass over the source (an *epoch*) visits
the blocks in a new random order. The budget covers some full epochs followed by a partial one, so
running totals are only needed across blocks and within one boundary block per source.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sizerun.llm.text import text_or_empty, row_struct, extract_words
from sizerun.operators.joins import lookup_join
from sizerun.operators.ordering import Ordering, RunningSum
from sizerun.sources.workspace import materialize, release

_BISECTION_STEPS = 50
_MAX_KEY = 2**63 - 1


@dataclass(frozen=True)
class MixTarget:
    """Data mix settings. Flattening stops at `entropy` or `max_epochs`, whichever is hit first.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of a uniform mix's entropy.
        max_epochs: Maximum ratio of sampled tokens to available tokens for any source.
        tokens: Total token budget. Defaults to the size of the corpus.
        block_tokens: Target block size in tokens.
        seed: Random seed for block assignment and ordering.
    """

    entropy: float = 0.999
    max_epochs: float = 1.25
    tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or self.block_tokens < 1:
            raise ValueError(
                "entropy must lie in [0, 1]; max_epochs and block_tokens above 0"
            )


DEFAULT_MIX_TARGET = MixTarget()


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Solve for the sampling exponent, given `counts[i]` sources of `sizes[i]` tokens each.

    Raises:
        ValueError: If even the natural distribution would exceed `target.max_epochs`.
    """
    total = sizes @ counts
    budget = total if target.tokens is None else target.tokens
    if len(sizes) and budget > target.max_epochs * total:
        raise ValueError(
            f"{budget:.0f} tokens exceed {target.max_epochs} epochs of the corpus"
        )
    if len(sizes) < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts < target.entropy * math.log(
            counts.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= target.max_epochs

    return max(
        _bisect_min_exponent(is_below_target_entropy),
        _bisect_min_exponent(is_within_max_epochs),
    )


def compute_source_budgets(
    token_counts: DataFrame, target: MixTarget = DEFAULT_MIX_TARGET
) -> DataFrame:
    """Compute `source_tokens`, `exponent`, `weight` and `budget` per `source` from `n_tokens`."""
    sources = materialize(
        token_counts.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2T) distinct sizes.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = solve_exponent(sizes, counts, target)
    total_budget = sizes @ counts if target.tokens is None else target.tokens
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(sizes**exponent @ counts))
    )
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * float(total_budget)).cast("long"),
        }
    )


def sample_mix(docs: DataFrame, target: MixTarget = DEFAULT_MIX_TARGET) -> DataFrame:
    """Return one row per sampled copy of a document. Sort by `position` to get the mix order.

    The columns are `doc_id`, `source`, `n_tokens`, `epoch`, `block`, `position`, `weight` and
    `exponent`. Positions range from 0 to about 1 in every source, so sources interleave evenly.

    A document's token count is its word count plus one end-of-document token, so null or empty
    text counts as one token. A null source is treated like any other. Documents are never
    truncated, budgets are never exceeded, and duplicate rows are sampled together. The result is
    deterministic for given rows and seed.
    """
    token_counts = materialize(
        docs.select("doc_id", "source", _token_count(), _sampling_key(target))
    )
    return _sample_rows(token_counts, token_counts, target).select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    )


def mix_documents(docs: DataFrame, target: MixTarget = DEFAULT_MIX_TARGET) -> DataFrame:
    """Return each row of `docs` as many times as `sample_mix` samples it. Reads `docs` twice."""
    token_counts = materialize(
        docs.select("source", _token_count(), _sampling_key(target))
    )
    sampled = _sample_rows(
        docs.select(row_struct(), "source", _sampling_key(target)), token_counts, target
    )
    release(token_counts)
    return sampled.select("row.*")


def _sample_rows(
    df: DataFrame, token_counts: DataFrame, target: MixTarget
) -> DataFrame:
    """Sample `df` by `source` and `key`. `token_counts` must hold the same rows with `n_tokens`."""
    budgets = compute_source_budgets(token_counts, target).withColumns(
        {
            "whole_epochs": F.expr("budget DIV source_tokens"),
            "remainder": F.col("budget") % F.col("source_tokens"),
            "n_blocks": F.ceil(F.col("source_tokens") / target.block_tokens),
        }
    )

    def assign_blocks(input_df: DataFrame) -> DataFrame:
        return lookup_join(input_df, budgets, ["source"]).withColumn(
            "block", F.pmod("key", "n_blocks")
        )

    cutoffs = _partial_epoch_cutoffs(assign_blocks(token_counts), target)
    with_cutoffs = lookup_join(assign_blocks(df), cutoffs, ["source", "block"], "left")
    n_copies = F.col("whole_epochs") + F.when(
        F.col("key") <= F.col("last_key"), 1
    ).otherwise(0)
    epochs = F.when(n_copies > 0, F.sequence(F.lit(0).cast("long"), n_copies - 1))
    progress = F.col("epoch") + _block_position(F.col("epoch"), target)
    return with_cutoffs.withColumn("epoch", F.explode(epochs)).withColumn(
        "position", progress * F.col("source_tokens") / F.col("budget")
    )


def _partial_epoch_cutoffs(doc_blocks: DataFrame, target: MixTarget) -> DataFrame:
    """Return the blocks in each source's partial epoch with their inclusive `last_key` cutoffs."""
    blocks = materialize(
        doc_blocks.groupBy("source", "block", "whole_epochs", "remainder")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("turn", _block_position(F.col("whole_epochs"), target))
    )
    block_ordering = Ordering.fit(blocks, ["source"], F.col("turn"), ties=["block"])
    selected_blocks = materialize(
        block_ordering.look_back(blocks, spent=RunningSum(F.col("block_tokens")))
        .withColumn("allowance", F.col("remainder") - F.col("spent"))
        .filter(F.col("allowance") > 0)
        .select("source", "block", "block_tokens", "allowance")
    )
    fits_budget = F.col("block_tokens") <= F.col("allowance")
    full_blocks = selected_blocks.filter(fits_budget).select(
        "source", "block", F.lit(_MAX_KEY).alias("last_key")
    )
    key_window = Window.partitionBy("source", "block").orderBy("key")
    boundary_blocks = (
        lookup_join(
            doc_blocks, selected_blocks.filter(~fits_budget), ["source", "block"]
        )
        .groupBy("source", "block", "allowance", "key")
        .agg(F.sum("n_tokens").alias("key_tokens"))
        .withColumn("spent", F.sum("key_tokens").over(key_window))
        .filter(F.col("spent") <= F.col("allowance"))
        .groupBy("source", "block")
        .agg(F.max("key").alias("last_key"))
    )
    cutoffs = materialize(full_blocks.unionByName(boundary_blocks))
    release(blocks, selected_blocks)
    return cutoffs


def _token_count() -> Column:
    return (F.size(extract_words(text_or_empty())).cast("long") + 1).alias("n_tokens")


def _sampling_key(target: MixTarget) -> Column:
    return F.xxhash64(F.lit(target.seed), "doc_id", text_or_empty()).alias("key")


def _block_position(epoch: Column, target: MixTarget) -> Column:
    """Return a block's pseudorandom position within an epoch, between 0 and 1."""
    return F.xxhash64(F.lit(target.seed), "source", "block", epoch) / 2.0**64 + 0.5


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
