"""Exact Jaccard self-join of word sets that avoids an all-pairs comparison within each group.

Small sets are joined on their possible intersections, so the join produces no false positives
regardless of word frequency. Sets with too many such subsets are joined on a signature that
combines two filters. The prefix filter requires similar sets to share one of their rarest words
(Xiao et al., "Efficient similarity joins for near duplicate detection"). The partition filter
requires them to be identical within one partition of the vocabulary (Arasu et al., "Efficient exact
set-similarity joins"). The first is selective if some words are rare, the second if none are.
"""

import json
import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.operators.joins import join_in_blocks, lookup_join
from sizerun.sources.workspace import materialize

# A set is small if it has at most this many words and this many possible intersections.
_MAX_SMALL_SET_SIZE = 32
_MAX_SUBSETS = 128

# The signature count grows with the number of vocabulary partitions, so sets that would need more
# than this skip the partition filter.
_MAX_PARTS = 12

_BUCKET_KEYS = ["group", "shared", "count"]


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets in the same group with Jaccard similarity of at least `threshold`.

    Args:
        sets: A materialized DataFrame of `id` (unique), `group` and `words` (a non-empty array of
            distinct words).
        threshold: Minimum Jaccard similarity, in (0, 1].

    Returns:
        A DataFrame of `left_id` (the lower ID), `right_id`, `group`, `shared_words` (intersection
        size) and `all_words` (union size).
    """
    members = _intersection_buckets(sets, threshold)
    own_count = F.size("own")
    hubs = members.filter(_is_hub()).withColumnsRenamed(
        {"id": "other_id", "own": "other_own"}
    )
    unique_matches = join_in_blocks(members, hubs, _BUCKET_KEYS).filter(
        ((own_count > F.col("count")) | (F.col("id") < F.col("other_id")))
        & ~F.arrays_overlap("own", "other_own")
    )
    pairs = _as_pairs(
        unique_matches, F.size("shared"), F.size("shared") + own_count + F.col("count")
    )
    return _with_pairs_of_large_sets(pairs, sets, threshold)


def find_spanning_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`left_id`, `right_id`) edges with the connected components of `find_similar_pairs`.

    Small sets are connected to the minimum ID in their bucket instead of to each other, so 1,000
    mutually similar sets produce about 1,000 edges rather than 500,000.
    """
    members = _intersection_buckets(sets, threshold)
    is_connected = F.bool_or(_is_hub()) & (F.count("*") > 1)
    min_ids = members.groupBy(*_BUCKET_KEYS).agg(
        F.when(is_connected, F.min("id")).alias("left_id")
    )
    edges = lookup_join(
        members.hint("merge"), min_ids.filter(F.isnotnull("left_id")), _BUCKET_KEYS
    )
    return _with_pairs_of_large_sets(
        edges.select("left_id", F.col("id").alias("right_id")), sets, threshold
    )


def _omissions_by_size(threshold: Fraction) -> list[list[tuple[int, ...]]]:
    """For each small set size, list the combinations of positions that a similar set may omit."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    by_size = []
    for size in range(_MAX_SMALL_SET_SIZE + 1):
        counts = range(size - math.ceil(threshold * size) + 1)
        if sum(math.comb(size, count) for count in counts) > _MAX_SUBSETS:
            break
        by_size.append(
            [combo for count in counts for combo in combinations(range(size), count)]
        )
    return by_size


def _intersection_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Enumerate the splits of each small set into intersection (`shared`) and difference (`own`).

    Each split is emitted once per feasible `count`, the number of words outside the intersection
    in a matching set of equal or smaller size.
    """
    omissions = F.from_json(
        F.lit(json.dumps(_omissions_by_size(threshold))), "array<array<array<int>>>"
    )
    splits = (
        sets.withColumn("words", F.sort_array("words"))
        .withColumn("positions", F.explode(F.get(omissions, F.size("words"))))
        .withColumn("own", F.transform("positions", lambda pos: F.get("words", pos)))
        .select("id", "group", "own", F.array_except("words", "own").alias("shared"))
    )
    own_count = F.size("own")
    max_union_size = F.floor(
        F.size("shared") * threshold.denominator / threshold.numerator
    )
    max_count = (max_union_size - F.size("shared") - own_count).cast("int")
    return splits.withColumn(
        "count", F.explode(F.sequence(F.lit(0), F.least(own_count, max_count)))
    )


def _is_hub() -> Column:
    """Check whether `own` has exactly `count` words, so the set matches all sets in its bucket."""
    return F.size("own") == F.col("count")


def _with_pairs_of_large_sets(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    min_large_size = len(_omissions_by_size(threshold))
    sets = sets.select("id", "group", "words", F.size("words").alias("size"))
    if sets.filter(F.col("size") >= min_large_size).isEmpty():
        return pairs
    return pairs.union(
        _find_pairs_by_signature(sets, min_large_size, threshold).select(pairs.columns)
    )


def _find_pairs_by_signature(
    sets: DataFrame, min_larger_size: int, threshold: Fraction
) -> DataFrame:
    """Return the similar pairs whose larger set has at least `min_larger_size` words."""
    size = F.col("size")
    other_size = F.col("other_size")
    # Positional filter: two sets can share at most the words from their first common one onward.
    max_overlap = F.least(size - F.col("at"), other_size - F.col("other_at"))
    candidates = (
        find_signature_matches(sets, min_larger_size, threshold)
        .filter(
            (other_size < size)
            | ((other_size == size) & (F.col("id") < F.col("other_id")))
        )
        .filter(
            _meets_threshold(threshold, max_overlap, size + other_size - max_overlap)
        )
        .select("id", "other_id")
        .distinct()
    )
    other_sets = sets.select(
        F.col("id").alias("other_id"), F.col("words").alias("other_words")
    )
    pairs = _as_pairs(
        candidates.join(sets, "id").join(other_sets, "other_id"),
        F.size(F.array_intersect("words", "other_words")),
        F.size(F.array_union("words", "other_words")),
    )
    return pairs.filter(
        _meets_threshold(threshold, F.col("shared_words"), F.col("all_words"))
    )


def find_signature_matches(
    sets: DataFrame, min_larger_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per signature that a large set shares with any other set."""
    size = F.col("size")
    sets = sets.filter(size >= math.ceil(threshold * min_larger_size))
    words = sets.select("id", "group", "size", F.explode("words").alias("word"))
    frequency_sorted_sets = materialize(
        lookup_join(words, words.groupBy("group", "word").count(), ["group", "word"])
        .groupBy("id", "group", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )

    def build_signatures(min_overlap: Fraction, max_size: Column) -> DataFrame:
        prefix_length = (
            size - F.ceil(size * min_overlap.numerator / min_overlap.denominator) + 1
        )
        n_parts, part = F.col("n_parts"), F.col("part")
        part_counts = F.transform(
            F.sequence(size, max_size), lambda n: _n_parts(n, threshold)
        )
        part_words = F.filter(
            "words", lambda word: F.pmod(F.hash(word), n_parts) == part
        )
        return (
            frequency_sorted_sets.withColumn(
                "n_parts", F.explode(F.array_distinct(part_counts))
            )
            .withColumn(
                "part",
                F.explode(F.sequence(F.lit(0), F.greatest(n_parts - 1, F.lit(0)))),
            )
            .withColumn(
                "part", F.xxhash64(n_parts, part, F.when(n_parts > 0, part_words))
            )
            .select(
                "id",
                "group",
                "size",
                "part",
                F.posexplode(F.slice("words", 1, prefix_length.cast("int"))).alias(
                    "at", "word"
                ),
            )
        )

    larger = build_signatures(threshold, size).filter(size >= min_larger_size)
    max_match_size = F.floor(size * threshold.denominator / threshold.numerator).cast(
        "int"
    )
    smaller = build_signatures(
        2 * threshold / (1 + threshold), max_match_size
    ).withColumnsRenamed({"id": "other_id", "size": "other_size", "at": "other_at"})
    return join_in_blocks(larger, smaller, ["group", "part", "word"])


def _n_parts(larger_size: Column, threshold: Fraction) -> Column:
    """Return the number of vocabulary partitions, or 0 if it would exceed `_MAX_PARTS`.

    Using one more than the maximum size of the symmetric difference guarantees that similar sets
    are identical in at least one partition (pigeonhole principle).
    """
    max_diff_ratio = 2 * (1 - threshold) / (1 + threshold)
    n_parts = (
        F.floor(
            larger_size * max_diff_ratio.numerator / max_diff_ratio.denominator
        ).cast("int")
        + 1
    )
    return F.when(n_parts <= _MAX_PARTS, n_parts).otherwise(0)


def _meets_threshold(
    threshold: Fraction, intersection_size: Column, union_size: Column
) -> Column:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _as_pairs(
    joined: DataFrame, intersection_size: Column, union_size: Column
) -> DataFrame:
    return joined.select(
        F.least("id", "other_id").alias("left_id"),
        F.greatest("id", "other_id").alias("right_id"),
        "group",
        intersection_size.alias("shared_words"),
        union_size.alias("all_words"),
    )
