"""Remove repeated passages by compacting the corpus's de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1 words, and a
document is a walk along such edges. A repeated passage is a path of repeated edges.

1. A prefilter on short fingerprints drops edges that occur once, shuffling eight bytes per edge.
2. The walks along the remaining edges are grouped by node to find the *junctions*, where walks
   branch, merge, begin or end.
3. Joining the junctions back splits each walk into maximal nonbranching paths. Every occurrence of
   an edge then lies in a copy of the same path, so one join compacts paths of any length.
4. Each path's text is read from its source coordinates and hashed. The path is a duplicate only if
   the same words also occur at other coordinates, which removes the prefilter's false positives.

Documents are packed into *chunks*, and a coordinate is a chunk id and a word offset within it.
"""

import math
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.llm.hashing import pair_hashes, window_hashes, word_hashes
from sizerun.llm.tasks import (
    Columns,
    list_column,
    map_batches,
    map_groups,
    run_bounds,
    offsets_from_lengths,
    slice_batches,
)
from sizerun.llm.text import WHITESPACE, text_or_empty
from sizerun.operators.joins import lookup_join
from sizerun.sources.workspace import materialize, release

_CHUNK_BYTES = 1 << 18
_FINGERPRINT_BATCH_BYTES = 1 << 22

# Approximate amount of input text whose edges go into one prefilter bucket.
_BUCKET_BYTES = 1 << 23

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, fingerprint_bits: int = 32
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Windows are matched against
    the original input, without normalizing words. Texts shorter than a window, including null and
    empty ones, have nothing removed. Duplicate rows count as repeats of each other.

    Args:
        docs: The input documents.
        window: The window size in words, at least 2.
        fingerprint_bits: The prefilter's fingerprint width, at most 32. Doesn't affect the result.

    Returns:
        One row per document with `doc_id`, `n_words`, `n_removed`, the removed `spans` (zero-based
        word offsets, end exclusive), and the remaining `text` with its original whitespace.
    """
    if window < 2 or not 1 <= fingerprint_bits <= 32:
        raise ValueError(
            "A window has at least 2 words, and a fingerprint 1 to 32 bits"
        )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    chunks = materialize(
        map_batches(
            texts,
            _pack_chunks,
            f"doc_ids array<{id_type}>, texts array<binary>, n_bytes long",
        ).withColumn("chunk", F.monotonically_increasing_id()),
        compression="zstd",
    )
    candidate_edges = _find_candidate_edges(chunks, window, fingerprint_bits)
    walks = materialize(
        map_batches(
            chunks.drop("doc_ids").join(candidate_edges, "chunk"),
            partial(_build_walks, window),
            "chunk long, start int, words binary",
        ).withColumn("walk", F.monotonically_increasing_id()),
        compression="zstd",
    )
    release(candidate_edges)
    repeated_spans = _verify_repeated_spans(_nonbranching_paths(walks, window))
    release(walks)
    return map_batches(
        chunks.join(repeated_spans, "chunk", "left"),
        _remove_spans_from_chunks,
        f"doc_id {id_type}, n_words long, n_removed long, "
        "spans array<struct<start: int, end: int>>, text binary",
    ).withColumn("text", F.col("text").cast("string"))


def _find_candidate_edges(
    chunks: DataFrame, window: int, fingerprint_bits: int
) -> DataFrame:
    """Return the `offsets` of edges with a non-unique fingerprint, grouped by `chunk`."""
    (n_bytes,) = chunks.agg(F.sum("n_bytes")).first()
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil((n_bytes or 0) / _BUCKET_BYTES), 2 * n_partitions)
    bucketed_edges = map_batches(
        chunks.drop("doc_ids"),
        partial(_fingerprint_edges, window, fingerprint_bits, n_buckets),
        "bucket long, fingerprints array<int>, chunks array<long>, offsets array<int>",
    )
    return materialize(
        map_groups(
            bucketed_edges,
            ["bucket"],
            _filter_repeated_fingerprints,
            "chunk long, offsets array<int>",
        )
        .groupBy("chunk")
        .agg(F.flatten(F.collect_list("offsets")).alias("offsets")),
        compression="zstd",
    )


def _nonbranching_paths(walks: DataFrame, window: int) -> DataFrame:
    """Return the coordinates and text digest of each occurrence of a compacted path."""
    visits = map_batches(
        walks.select("walk", "words"),
        partial(_emit_walk_nodes, window),
        "node long, passage long, walk long, step int",
    )
    junctions = materialize(
        visits.groupBy("node")
        .agg((F.min("passage") < F.max("passage")).alias("is_junction"))
        .filter("is_junction")
        .select("node")
    )
    split_points = (
        visits.join(junctions, "node", "left_semi")
        .groupBy("walk")
        .agg(F.collect_list("step").alias("cuts"))
    )
    paths = materialize(
        map_batches(
            walks.join(split_points, "walk", "left"),
            partial(_digest_paths, window),
            "chunk long, start int, end int, spelling binary",
        )
    )
    release(junctions)
    return paths


def _verify_repeated_spans(paths: DataFrame) -> DataFrame:
    """Return the `starts` and `ends` of paths with a duplicate digest, grouped by `chunk`."""
    repeated = paths.groupBy("spelling").count().filter(F.col("count") > 1)
    spans = materialize(
        lookup_join(paths, repeated, ["spelling"], "left_semi")
        .groupBy("chunk")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    release(paths)
    return spans


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _CHUNK_BYTES):
        lists = (
            pa.ListArray.from_arrays([0, len(batch)], column)
            for column in batch.columns
        )
        yield *lists, [batch["text"].nbytes]


def _fingerprint_edges(
    window: int, bits: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fingerprint the edges and group them by hash bucket.

    To limit skew, each batch sends at most two occurrences of an edge to its bucket. The rest are
    known duplicates and go to a negative bucket unique to the batch.
    """
    for batch in slice_batches(batches, "n_bytes", _FINGERPRINT_BATCH_BYTES):
        edges = [_hash_edges(texts.as_py(), window) for texts in batch["texts"]]
        offsets, hashes = map(np.concatenate, zip(*edges, strict=True))
        chunks = np.repeat(
            batch["chunk"].to_numpy(), [len(starts) for starts, _ in edges]
        )
        buckets = (hashes >> np.uint64(32)).astype(np.int64) % n_buckets
        hash_order = np.argsort(hashes)
        sorted_hashes = hashes[hash_order]
        buckets[hash_order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = -1
        order = np.argsort(buckets * len(hashes) + np.arange(len(hashes)))
        bounds = run_bounds(buckets[order])
        keys = buckets[order[bounds[:-1]]]
        fingerprints = (hashes & np.uint64(2**bits - 1)).astype(np.int32)
        yield (
            np.where(keys < 0, ~batch["chunk"][0].as_py(), keys),
            *(
                list_column(column[order], bounds)
                for column in (fingerprints, chunks, offsets)
            ),
        )


def _hash_edges(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of a chunk's windows that don't cross a document boundary."""
    documents = [text.split() for text in texts]
    hashes = window_hashes(word_hashes(list(chain.from_iterable(documents))), window)
    doc_indices = np.repeat(
        np.arange(len(documents)), [len(words) for words in documents]
    )
    offsets = np.flatnonzero(doc_indices[: len(hashes)] == doc_indices[window - 1 :])
    return offsets.astype(np.int32), hashes[offsets]


def _filter_repeated_fingerprints(bucket: pa.Table) -> Columns:
    fingerprints, chunks, offsets = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("fingerprints", "chunks", "offsets")
    )
    is_candidate = np.full(len(offsets), bucket["bucket"][0].as_py() < 0)
    order = np.argsort(fingerprints)
    duplicate_indices = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    is_candidate[order[duplicate_indices]] = is_candidate[
        order[duplicate_indices + 1]
    ] = True
    chunks = chunks[is_candidate]
    bounds = run_bounds(chunks)
    return chunks[bounds[:-1]], list_column(offsets[is_candidate], bounds)


def _build_walks(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield maximal runs of consecutive candidate edges, along with their text."""
    for chunk, texts, candidate_offsets in _rows(batches, "chunk", "texts", "offsets"):
        words = b" ".join(texts.as_py()).split()
        offsets = np.sort(candidate_offsets.values.to_numpy())
        bounds = run_bounds(offsets - np.arange(len(offsets)))
        starts, ends = offsets[bounds[:-1]], offsets[bounds[1:] - 1] + window
        walk_texts = [
            b" ".join(words[start:end]) for start, end in zip(starts, ends, strict=True)
        ]
        yield np.full(len(starts), chunk.as_py()), starts, walk_texts


def _emit_walk_nodes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each walk's nodes. `passage` hashes a node's in- and out-edge; it is 0 at endpoints."""
    for batch in slice_batches(batches, "words"):
        walks = [words.split() for words in batch["words"].to_pylist()]
        lengths = np.array([len(words) for words in walks])
        hashes = word_hashes(list(chain.from_iterable(walks)))
        n_nodes = lengths - window + 2
        node_offsets = offsets_from_lengths(n_nodes)
        steps = np.arange(node_offsets[-1]) - np.repeat(node_offsets[:-1], n_nodes)
        positions = steps + np.repeat(offsets_from_lengths(lengths)[:-1], n_nodes)
        before = hashes.take(positions - 1, mode="clip")
        after = hashes.take(positions + window - 1, mode="clip")
        edge_pair_hashes = pair_hashes(before, after)
        edge_pair_hashes[node_offsets[:-1]] = edge_pair_hashes[node_offsets[1:] - 1] = 0
        nodes = window_hashes(hashes, window - 1)[positions]
        walk_ids = np.repeat(batch["walk"].to_numpy(), n_nodes)
        yield nodes.view(np.int64), edge_pair_hashes.view(np.int64), walk_ids, steps


def _digest_paths(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "words"):
        paths = []
        for walk in batch.to_pylist():
            words = walk["words"].split()
            walk_start = walk["start"]
            split_points = sorted({0, *(walk["cuts"] or ()), len(words) - window + 1})
            for first, last in pairwise(split_points):
                end = last + window - 1
                digest = sha256(b" ".join(words[first:end])).digest()
                paths.append(
                    (walk["chunk"], walk_start + first, walk_start + end, digest)
                )
        yield list(zip(*paths, strict=True))


def _remove_spans_from_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for doc_ids, texts, starts, ends in _rows(
        batches, "doc_ids", "texts", "starts", "ends"
    ):
        texts = texts.as_py()
        word_starts = [_word_starts(text) for text in texts]
        lengths = [len(offsets) for offsets in word_starts]
        coverage_deltas = np.zeros(sum(lengths) + 1, np.int64)
        if starts.is_valid:
            np.add.at(coverage_deltas, starts.values.to_numpy(), 1)
            np.add.at(coverage_deltas, ends.values.to_numpy(), -1)
        removed = np.split(
            coverage_deltas.cumsum()[:-1] > 0, offsets_from_lengths(lengths)[1:-1]
        )
        results = map(_remove_words, texts, word_starts, removed)
        yield doc_ids.values, lengths, *zip(*results, strict=True)


def _remove_words(
    text: bytes, word_starts: np.ndarray, removed: np.ndarray
) -> tuple[int, list, bytes]:
    """Remove flagged words and their trailing whitespace; return the count, spans and new text."""
    if not removed.any():
        return 0, [], text
    span_bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    keep_bounds = [
        0,
        *np.append(word_starts, len(text))[span_bounds].tolist(),
        len(text),
    ]
    remaining = b"".join(
        text[start:end]
        for start, end in zip(keep_bounds[::2], keep_bounds[1::2], strict=True)
    )
    return (
        int(removed.sum()),
        [tuple(span) for span in span_bounds.reshape(-1, 2).tolist()],
        remaining,
    )


def _word_starts(text: bytes) -> np.ndarray:
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text, np.uint8))
    return np.flatnonzero(in_word[1:] > in_word[:-1])


def _rows(
    batches: Iterator[pa.RecordBatch], *names: str
) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*(batch[name] for name in names), strict=True)
