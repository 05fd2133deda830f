"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

Two documents are linked if the Jaccard similarity of their word shingle sets meets a threshold.
Candidate pairs share an LSH band, are filtered by odd sketch distance, and are then verified on
the full sets. Shingles are stored as 64-bit hashes.

Only the connected components are needed, so buckets are never expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's *pivot*, its most central member. This takes
   linear time and merges most of a duplicate cluster into one component.
3. Members outside their pivot's component may still link to another member. Those that share too
   few shingles with other components provably cannot, and are pruned. The rest are split into
   blocks of bounded size that are compared pairwise, emitting only links that merge components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sizerun.llm.hashing import window_hashes, word_hashes
from sizerun.llm.odd_sketch import Sketcher, hamming_distances
from sizerun.llm.tasks import Columns, map_groups, map_values, offsets_from_lengths
from sizerun.llm.text import text_or_empty, row_struct
from sizerun.operators.components import connected_components
from sizerun.operators.joins import broadcast_if_few, lookup_join
from sizerun.sources.workspace import materialize, release

_MAX_MISS_PROBABILITY = 0.01

# Per-document overhead added to the shingle count; it bounds the number of documents per block.
_DOCUMENT_WEIGHT = 256

# Split a cluster even if it fits in one block, because comparisons grow quadratically with its
# size. Each extra block replicates the cluster once more, so the number of such blocks is capped.
_SPREAD_BLOCKS, _SPREAD_BLOCK_DOCUMENTS = 8, 64


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity criteria and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle.
        threshold_pct: Minimum Jaccard similarity for a link, in percent.
        sketcher: Computes LSH bands and sketches. A lower threshold needs shorter bands.
        block_shingles: Target block size for step 3, in shingles. It doesn't affect the result.
    """

    shingle_words: int = 5
    threshold_pct: int = 75
    sketcher: Sketcher = Sketcher()
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.sketcher.miss_probability(self.threshold_pct / 100)
            > _MAX_MISS_PROBABILITY
        ):
            raise ValueError(
                "These bands would miss links at this threshold; use shorter ones"
            )

    @property
    def max_distance(self) -> int:
        """Maximum sketch Hamming distance for a candidate pair to reach exact verification."""
        return self.sketcher.max_distance(self.threshold_pct / 100)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted distinct shingle hashes of UTF-8 text, lowercasing A-Z.

        Text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        hashes = word_hashes(text.lower().split())
        shingles = np.sort(window_hashes(hashes, min(self.shingle_words, len(hashes))))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def is_link(
        self, intersection_size: int | Column, size_sum: int | Column
    ) -> bool | Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return (
            100 + self.threshold_pct
        ) * intersection_size >= self.threshold_pct * size_sum


DEFAULT_NEAR_DUPLICATE_RULE = NearDuplicateRule()


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule = DEFAULT_NEAR_DUPLICATE_RULE
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest `doc_id` in the connected component (nulls last). `kept` is true
    for exactly one row per component, even with duplicate rows. A document with no words,
    including one with null text, has no shingles and forms its own component.
    """
    groups = _cluster_documents(_assign_node_ids(docs.select("doc_id", "text")), rule)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = DEFAULT_NEAR_DUPLICATE_RULE
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns."""
    indexed_docs = _assign_node_ids(docs)
    duplicates = materialize(
        _cluster_documents(indexed_docs, rule).filter("NOT kept").select("node")
    )
    return indexed_docs.join(broadcast_if_few(duplicates), "node", "left_anti").select(
        "row.*"
    )


def assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each `node` in a `home` group a `block` and the blocks to compare it with (`meets`).

    External nodes, whose `component` differs from `home`, are compared with every member. Blocks
    of the `home` component itself are numbered last and need no comparison with each other. Blocks
    are sized by `n_shingles`.
    """
    is_external = F.col("component") != F.col("home")

    def count_blocks(condition: Column) -> Column:
        n_docs = F.count_if(condition)
        weight = F.sum(
            F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT).otherwise(0)
        )
        n_for_size = F.least(F.ceil(weight / block_shingles), n_docs)
        n_for_parallelism = F.least(
            F.ceil(n_docs / _SPREAD_BLOCK_DOCUMENTS), F.lit(_SPREAD_BLOCKS)
        )
        return F.greatest(n_for_size, n_for_parallelism)

    block_counts = members.groupBy("home").agg(
        count_blocks(is_external).alias("outer"),
        count_blocks(~is_external).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(is_external, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_external, n_outer + n_inner).otherwise(n_outer) - 1
    )
    with_counts = lookup_join(members, block_counts.filter(n_outer > 0), ["home"])
    return with_counts.select(
        *members.columns, block.alias("block"), paired_blocks.alias("meets")
    )


def _assign_node_ids(docs: DataFrame) -> DataFrame:
    """Assign each `row` a unique `node` ID, materialized so that retries cannot change the IDs."""
    node = F.monotonically_increasing_id().alias("node")
    return materialize(docs.select(node, row_struct()), compression="zstd")


def _cluster_documents(indexed_docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    texts = indexed_docs.select(
        "node", "row.doc_id", text_or_empty("row.text").cast("binary").alias("text")
    )
    signatures = materialize(
        map_values(
            texts,
            ["node", "doc_id"],
            F.col("text"),
            partial(_sketch_documents, rule),
            "n_shingles long, set_digest binary, bands array<long>, sketch array<long>",
        )
    )
    distinct_sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("node").alias("node"))
    )
    pivot_pairs = _pair_with_pivots(signatures.join(distinct_sets, "node", "left_semi"))
    candidate_nodes = broadcast_if_few(pivot_pairs.select("node").distinct())
    shingled = map_values(
        texts.join(candidate_nodes, "node", "left_semi"),
        ["node"],
        F.col("text"),
        lambda values: [
            [rule.shingles(text).view(np.int64) for text in values.to_pylist()]
        ],
        "shingles array<long>",
    )
    shingle_sets = materialize(
        shingled.join(signatures.drop("doc_id", "set_digest"), "node")
    )

    pivot_roots = connected_components(
        _verify_pivot_links(pivot_pairs, shingle_sets, rule)
    )
    merged_roots = connected_components(
        _find_block_links(
            _find_unresolved_nodes(pivot_pairs, pivot_roots, shingle_sets, rule),
            shingle_sets,
            rule,
        )
    )
    components = _relabel(
        _relabel(distinct_sets, "node", pivot_roots), "node", merged_roots
    )
    members = materialize(
        signatures.join(
            components.withColumnRenamed("node", "component"), "set_digest", "left"
        ).select(
            "node",
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component"),
        )
    )
    release(
        signatures, distinct_sets, pivot_pairs, shingle_sets, pivot_roots, merged_roots
    )

    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    canonical_docs = members.groupBy("component").agg(F.min(sort_key).alias("keeper"))
    return lookup_join(members, canonical_docs, ["component"]).withColumns(
        {
            "component_id": F.col("keeper.doc_id"),
            "kept": F.col("node") == F.col("keeper.node"),
        }
    )


def _sketch_documents(rule: NearDuplicateRule, texts: pa.Array) -> Columns:
    def compute_signature(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            *rule.sketcher.summarize(shingles),
        )

    return list(
        zip(
            *(compute_signature(rule.shingles(text)) for text in texts.to_pylist()),
            strict=True,
        )
    )


def _pair_with_pivots(signatures: DataFrame) -> DataFrame:
    """Pair each `node` in a shared LSH bucket with the bucket's `pivot`, including self-pairs.

    The pivot is the member with the largest total bucket size, which in a cluster of copies is the
    original text. `has_others` is true if any of the pair's buckets has more than two members.
    """
    node_buckets = signatures.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(node_buckets.join(shared_buckets, "bucket"))
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    pivots = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node"))["node"].alias("pivot"))
    )
    pivot_pairs = materialize(
        lookup_join(members, pivots, ["bucket"])
        .groupBy("node", "pivot")
        .agg((F.max("count") > 2).alias("has_others"))
    )
    release(shared_buckets, members)
    return pivot_pairs


def _verify_pivot_links(
    pivot_pairs: DataFrame, shingle_sets: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the node-pivot pairs that meet the similarity threshold.

    Pairs are filtered by sketch distance first to avoid shuffling full sets for dissimilar pairs.
    """

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        values = shingle_sets.select("node", column)
        with_left = pairs.join(values.toDF("left_id", "left"), "left_id")
        return with_left.join(values.toDF("right_id", "right"), "right_id")

    pairs = (
        pivot_pairs.filter("node != pivot")
        .select("node", "pivot")
        .toDF("left_id", "right_id")
    )
    left, right = F.col("left"), F.col("right")
    word_indices = range(rule.sketcher.bits // 64)
    distance = sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in word_indices)
    candidates = (
        join_both_sides(pairs, "sketch")
        .filter(distance <= rule.max_distance)
        .select(*pairs.columns)
    )
    intersection_size = F.size(F.array_intersect(left, right)).cast("long")
    meets_threshold = rule.is_link(
        intersection_size, F.size(left).cast("long") + F.size(right)
    )
    return (
        join_both_sides(candidates, "shingles")
        .filter(meets_threshold)
        .select(*pairs.columns)
    )


def _find_unresolved_nodes(
    pivot_pairs: DataFrame,
    pivot_roots: DataFrame,
    shingle_sets: DataFrame,
    rule: NearDuplicateRule,
) -> DataFrame:
    """Return the nodes in each `home` group that may still link to another `component`.

    A bucket's `home` is its pivot's component, so every candidate pair shares a `home` group. The
    number of shingles a node shares with the group's other components is an upper bound on the
    intersection size of any such link.
    """
    bucket_members = pivot_pairs.filter("has_others").select(
        F.col("pivot").alias("home"), "node", F.col("node").alias("component")
    )
    node_groups = materialize(
        _relabel(
            _relabel(bucket_members, "home", pivot_roots), "component", pivot_roots
        ).distinct()
    )
    multi_component_groups = (
        node_groups.filter("component != home").select("home").distinct()
    )
    members = lookup_join(node_groups, multi_component_groups, ["home"]).join(
        shingle_sets, "node"
    )
    node_shingles = members.select(
        *node_groups.columns, "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("home", "shingle")
        .agg(
            (F.min("component") < F.max("component")).alias("is_contested"),
            F.min("n_shingles").alias("smallest_set"),
        )
        .filter("is_contested")
    )
    max_intersection = F.count("*")
    could_link = rule.is_link(
        max_intersection,
        F.first("n_shingles") + F.greatest(max_intersection, F.min("smallest_set")),
    )
    unresolved_nodes = materialize(
        lookup_join(node_shingles, shared_shingles, ["home", "shingle"])
        .groupBy(*node_groups.columns)
        .agg(F.first("n_shingles").alias("n_shingles"), could_link.alias("could_link"))
        .filter("could_link")
    )
    release(node_groups)
    return unresolved_nodes


def _find_block_links(
    unresolved_nodes: DataFrame, shingle_sets: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Find links between components, using one *tile* for each pair of blocks to compare.

    Each `home` group's tiles are assigned to tasks round-robin. Hash partitioning would cause skew
    through collisions, and adaptive query execution, which sizes partitions by bytes, would
    coalesce many small but slow tiles into one task.
    """
    tile_keys = ["task", "home", "low", "high"]
    n_partitions = int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_index = F.hash("home") + F.expr("high * (high + 1) DIV 2 + low")
    tiles = (
        assign_blocks(unresolved_nodes, rule.block_shingles)
        .join(shingle_sets.drop("n_shingles"), "node")
        .withColumn("other", F.explode("meets"))
        .select(
            "home",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "component",
            "bands",
            "sketch",
            "shingles",
        )
        .withColumn("task", F.pmod(tile_index, F.lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "task")
    )
    return map_groups(
        tiles,
        tile_keys,
        partial(_build_spanning_forest, rule),
        "left_id long, right_id long",
    )


def _build_spanning_forest(rule: NearDuplicateRule, tile: pa.Table) -> Columns:
    """Build a spanning forest of the links between two blocks, or within a single block."""

    def to_matrix(column: str) -> np.ndarray:
        return pc.list_flatten(tile[column]).to_numpy().reshape(len(tile), -1)

    bands = to_matrix("bands")
    sketches = to_matrix("sketch")
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    shingle_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), offsets_from_lengths(sizes)[1:-1]
    )
    in_left = np.zeros(len(encoded.dictionary), dtype=bool)
    component = tile["component"].to_numpy().copy()
    block = tile["block"].to_numpy()
    is_candidate = block == tile["high"][0].as_py()
    left_ids, right_ids = [], []
    for left in np.flatnonzero(block == tile["low"][0].as_py()):
        is_candidate[left] = False
        candidates = np.flatnonzero(is_candidate & (component != component[left]))
        candidates = candidates[
            hamming_distances(sketches[candidates], sketches[left]) <= rule.max_distance
        ]
        in_left[shingle_sets[left]] = True
        for right in candidates[(bands[candidates] == bands[left]).any(axis=1)]:
            if component[right] == component[left]:
                continue
            if rule.is_link(
                np.count_nonzero(in_left[shingle_sets[right]]),
                sizes[left] + sizes[right],
            ):
                left_ids.append(component[left])
                right_ids.append(component[right])
                component[component == component[right]] = component[left]
        in_left[shingle_sets[left]] = False
    return left_ids, right_ids


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node ID in `column` with its component root, if it has one."""
    with_roots = rows.join(
        roots.select(F.col("node").alias(column), "root"), column, "left"
    )
    return with_roots.withColumn(column, F.coalesce("root", column)).select(
        *rows.columns
    )
