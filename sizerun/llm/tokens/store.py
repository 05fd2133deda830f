"""Random-access storage for Huffman-encoded token ids, sorted by `doc_id`.

A store is a directory containing three Parquet tables.

| Table | Row contents |
| --- | --- |
| `code` | A token id, its corpus frequency, and its canonical code length |
| `blocks` | Consecutive documents as one bitstream, decodable with only the Huffman code |
| `shards` | The global token offset of a shard (the blocks written by one task) |

Documents are byte-aligned within a block. A *checkpoint* records the bit offset of a document's
first id and of every 256th id after it, so the runs between checkpoints can be decoded in parallel
or individually. `shards` is written last and marks the store as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sizerun.llm.tasks import (
    Columns,
    list_column,
    map_batches,
    map_values,
    offsets_from_lengths,
    slice_batches,
)
from sizerun.llm.tokens.huffman import HuffmanCode
from sizerun.llm.tokens.pretrained import ID_TYPE
from sizerun.sources.workspace import materialize, release

CHECKPOINT_IDS = 256

# Exclusive upper bound on token ids. Limits the size of the collected and broadcast code table.
ID_LIMIT = 1 << 22


def write_token_store(
    tokens_df: DataFrame, path: str, max_code_bits: int = 18, block_ids: int = 1 << 18
) -> None:
    """Write the output of `tokenize` (`doc_id` and packed `ids`) to a new token store.

    Documents are encoded before sorting, so they are shuffled once, in compressed form. Null `ids`
    are treated as empty. A null `doc_id` sorts first, and rows with duplicate `doc_id` values are
    kept, ordered by payload hash. Blocks hold about `block_ids` ids and never split a document.
    """
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    staged_df = materialize(tokens_df.select("doc_id", ids), compression="zstd")
    code = _write_huffman_code(staged_df, path, max_code_bits)
    encoded_df = materialize(
        map_values(
            staged_df,
            ["doc_id"],
            F.col("ids"),
            partial(_encode_documents, code),
            "n_tokens long, checkpoints array<long>, payload binary",
        ).withColumn("serial", F.monotonically_increasing_id())
    )
    release(staged_df)

    # `serial` breaks ties so range partitioning can split heavily duplicated rows and avoid skew.
    sort_keys = ("doc_id", F.xxhash64("payload"), "serial")
    sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks_df = map_batches(
        sorted_df.withColumn("shard", F.spark_partition_id()),
        partial(_assemble_blocks, block_ids),
        "shard int, first long, n_ids long, "
        f"doc_ids array<{tokens_df.schema['doc_id'].dataType.simpleString()}>, "
        "n_tokens array<long>, checkpoints array<long>, payload binary",
    )
    blocks_df.write.parquet(f"{path}/blocks")
    release(encoded_df)

    written_df = tokens_df.sparkSession.read.parquet(f"{path}/blocks")
    shard_sizes_df = written_df.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and packed `ids`."""
    blocks_df = _read_blocks_with_offsets(spark, path)
    doc_id_type = blocks_df.schema["doc_ids"].dataType.elementType.simpleString()
    return map_batches(
        blocks_df,
        partial(_decode_documents, _read_huffman_code(spark, path)),
        f"doc_id {doc_id_type}, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets `[start, stop)` as rows of `start` and packed `ids`.

    Only the checkpoint runs that overlap the range are decoded.
    """
    block_stop = F.col("start") + F.col("n_ids")
    overlaps = F.greatest("start", F.lit(start)) < F.least(block_stop, F.lit(stop))
    return map_batches(
        _read_blocks_with_offsets(spark, path).filter(overlaps),
        partial(_decode_range, _read_huffman_code(spark, path), start, stop),
        "start long, ids binary",
    )


def _write_huffman_code(tokens_df: DataFrame, path: str, max_bits: int) -> Broadcast:
    spark = tokens_df.sparkSession
    partial_counts_df = map_batches(
        tokens_df.select("ids"), _count_token_ids, "id int, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["count"].to_numpy()
    code = HuffmanCode.from_counts(counts, max_bits)
    table = pa.table(
        {"id": ids, "count": counts[ids], "bits": code.lengths[ids].astype(np.int8)}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/code")
    return spark.sparkContext.broadcast(code)


def _read_huffman_code(spark: SparkSession, path: str) -> Broadcast:
    table = spark.read.schema("id int, bits byte").parquet(f"{path}/code").toArrow()
    ids = table["id"].to_numpy()
    lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
    lengths[ids] = table["bits"].to_numpy()
    return spark.sparkContext.broadcast(HuffmanCode(lengths))


def _read_blocks_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read blocks with their global `start` offsets. There is at most one shard per partition."""
    shards_df = F.broadcast(spark.read.parquet(f"{path}/shards"))
    blocks_df = spark.read.parquet(f"{path}/blocks").join(shards_df, "shard")
    return blocks_df.withColumn("start", F.col("shard_start") + F.col("first"))


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    documents = packed.to_pylist()
    counts = np.array([len(ids) // ID_TYPE.itemsize for ids in documents])
    return np.frombuffer(b"".join(documents), ID_TYPE).astype(np.intp), counts


def _count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(ID_LIMIT, np.int64)
    for batch in slice_batches(batches, "ids"):
        ids, _ = _unpack_ids(batch["ids"])
        if ids.max(initial=0) >= ID_LIMIT:
            raise ValueError(f"Token ids must lie below {ID_LIMIT}")
        batch_counts = np.bincount(ids)
        counts[: len(batch_counts)] += batch_counts
    used_ids = np.flatnonzero(counts)
    yield used_ids, counts[used_ids]


def _compute_checkpoint_runs(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of checkpoint runs per document and the number of ids in each run."""
    n_runs = -(-n_tokens // CHECKPOINT_IDS)
    bounds = offsets_from_lengths(n_runs)
    token_offsets = CHECKPOINT_IDS * (
        np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_runs)
    )
    return n_runs, np.minimum(
        np.repeat(n_tokens, n_runs) - token_offsets, CHECKPOINT_IDS
    )


def _encode_documents(code: Broadcast, packed: pa.Array) -> Columns:
    ids, n_tokens = _unpack_ids(packed)
    data, byte_bounds, offsets = code.value.encode(ids, n_tokens)
    n_runs, run_sizes = _compute_checkpoint_runs(n_tokens)
    checkpoints = offsets[offsets_from_lengths(run_sizes)[:-1]] - np.repeat(
        8 * byte_bounds[:-1], n_runs
    )
    payloads = [data[start:end] for start, end in pairwise(byte_bounds)]
    return n_tokens, list_column(checkpoints, offsets_from_lengths(n_runs)), payloads


def _assemble_blocks(
    block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    offset_in_shard = 0
    for block in slice_batches(batches, "n_tokens", block_ids):
        payloads, n_tokens = block["payload"].to_pylist(), block["n_tokens"].to_numpy()
        doc_bit_offsets = (
            8 * offsets_from_lengths([len(payload) for payload in payloads])[:-1]
        )
        n_runs, _ = _compute_checkpoint_runs(n_tokens)
        checkpoints = block["checkpoints"].flatten().to_numpy() + np.repeat(
            doc_bit_offsets, n_runs
        )
        row = (
            block["shard"][0].as_py(),
            offset_in_shard,
            n_tokens.sum(),
            block["doc_id"].to_pylist(),
            n_tokens,
            checkpoints,
            b"".join(payloads),
        )
        yield [[value] for value in row]
        offset_in_shard += n_tokens.sum()


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, "payload"):
        for block in batch.to_pylist():
            array_cols = ("n_tokens", "checkpoints")
            yield block | {name: np.array(block[name], np.int64) for name in array_cols}


def _decode_documents(
    code: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        _, run_sizes = _compute_checkpoint_runs(block["n_tokens"])
        ids = code.value.decode(
            block["payload"], block["checkpoints"], run_sizes
        ).astype(ID_TYPE)
        bounds = offsets_from_lengths(block["n_tokens"])
        documents = [ids[start:end].tobytes() for start, end in pairwise(bounds)]
        yield block["doc_ids"], block["start"] + bounds[:-1], block[
            "n_tokens"
        ], documents


def _decode_range(
    code: Broadcast, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        _, run_sizes = _compute_checkpoint_runs(block["n_tokens"])
        bounds = block["start"] + offsets_from_lengths(run_sizes)
        mask = (bounds[1:] > start) & (bounds[:-1] < stop)
        ids = code.value.decode(
            block["payload"], block["checkpoints"][mask], run_sizes[mask]
        )
        run_start = bounds[:-1][mask][0]
        out_start = max(start, block["start"])
        yield [out_start], [
            ids[out_start - run_start : stop - run_start].astype(ID_TYPE).tobytes()
        ]
