"""Exact edit-distance matching using equi-joins. Distances are measured in code points."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.operators.joins import lookup_join
from sizerun.operators.picking import first_per_key
from sizerun.sources.workspace import materialize, release


def find_nearest_targets(
    texts: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest `target` within `max_distance` edits of each `text`, and its `distance`.

    Each target is split into `max_distance + 1` segments, so any matching text contains at least
    one segment unchanged and near its original position (Li et al., "Pass-Join"). Levenshtein
    distance is computed only for candidate pairs that share such a segment. Ties resolve to the
    first target in code point order, and unmatched texts are dropped.
    """
    n_segments = max_distance + 1
    segment_index = F.col("part")
    target_length = F.col("target_length")
    shift = F.col("shift")

    def extract_segment(text_col: str, offset: Column | int) -> Column:
        start = F.floor(target_length * segment_index / n_segments)
        end = F.floor(target_length * (segment_index + 1) / n_segments)
        return F.substr(
            text_col, (start + offset + 1).cast("int"), (end - start).cast("int")
        )

    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    target_segments = targets.select(
        "target",
        F.length("target").alias("target_length"),
        segment_indices.alias("part"),
    ).withColumn("piece", extract_segment("target", 0))
    text_length = F.length("text")
    candidate_lengths = F.sequence(
        text_length - max_distance, text_length + max_distance
    )
    # At least one unchanged segment has at most `segment_index` edits before it and the rest after.
    probes = (
        texts.select("text", F.explode(candidate_lengths).alias("target_length"))
        .withColumn("part", segment_indices)
        .withColumn("shift", F.explode(F.sequence(-segment_index, segment_index)))
        .filter(
            F.abs(text_length - target_length - shift) <= max_distance - segment_index
        )
        .withColumn("piece", extract_segment("text", shift))
    )
    candidates = probes.join(
        target_segments, ["target_length", "part", "piece"]
    ).select(
        "text",
        "target",
        F.levenshtein("text", "target", max_distance).alias("distance"),
    )
    return first_per_key(
        candidates.filter(F.col("distance") >= 0), ["text"], "distance", "target"
    )


def find_shortest_edit_chains(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest `target` reachable from each `text` through a path of single edits.

    Every intermediate string must be in `texts`. Returns `text`, `hops` and `target` for reachable
    texts; ties resolve to the first target in code point order. The inputs must be deduplicated
    and disjoint.

    Runs a breadth-first search from the targets, one hop per iteration. Neighbours are joined
    through shared wildcard patterns, which avoids a pairwise explosion of near-identical texts.
    Patterns are materialized once, as hashes, and each iteration writes only newly visited texts.
    """
    key = F.unhex(F.md5("text")).alias("key")
    start_nodes = targets.select(F.col("target").alias("text"), "target")
    all_patterns = materialize(
        _generate_one_edit_patterns(
            texts.select("text").union(start_nodes.select("text")).select("text", key)
        )
    )
    shared_patterns = (
        all_patterns.groupBy("pattern")
        .count()
        .filter(F.col("count") > 1)
        .select("pattern")
    )
    patterns = materialize(
        lookup_join(all_patterns, shared_patterns, ["pattern"], "left_semi")
    )
    release(all_patterns)

    levels = [start_nodes.select(key, "target", F.lit(0).alias("hops"))]
    min_target = F.min("target").alias("target")
    while not levels[-1].isEmpty():
        frontier_patterns = (
            patterns.join(levels[-1], "key").groupBy("pattern").agg(min_target)
        )
        neighbours = (
            lookup_join(patterns, frontier_patterns, ["pattern"])
            .groupBy("key")
            .agg(min_target)
        )
        # Visited neighbours of the frontier can only be in the last two levels.
        unvisited_df = neighbours.join(
            reduce(DataFrame.union, levels[-2:]), "key", "left_anti"
        )
        levels.append(materialize(unvisited_df.withColumn("hops", F.lit(len(levels)))))
    release(patterns)
    reachable_df = texts.select("text", key).join(
        reduce(DataFrame.union, levels), "key"
    )
    return reachable_df.select("text", "hops", "target")


def _generate_one_edit_patterns(keys: DataFrame) -> DataFrame:
    """Generate hashed single-wildcard patterns for the text of each `key`.

    The wildcard replaces a character, or is inserted before a character or at the end.
    Two distinct texts are one edit apart if and only if they share a `pattern`.
    """
    position = F.col("at")
    prefix = F.left("text", position)
    suffix = F.substr("text", position + F.col("replaced") + 1)
    return (
        keys.withColumn("replaced", F.explode(F.lit([0, 1])))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .filter(position + F.col("replaced") <= F.length("text"))
        .select(
            "key",
            F.unhex(F.md5(F.concat_ws(":", position, prefix, suffix))).alias("pattern"),
        )
    )
