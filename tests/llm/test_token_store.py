"""Tests for Huffman codes against brute force and lossless token store round trips."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sizerun.llm.tasks import offsets_from_lengths
from sizerun.llm.tokens import vocabulary_path
from sizerun.llm.tokens.huffman import HuffmanCode
from sizerun.llm.tokens.pretrained import tokenize
from sizerun.llm.tokens.store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@many_examples
@given(
    st.lists(st.integers(0, 12).map(lambda power: 3**power), min_size=2, max_size=8),
    st.integers(3, 6),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits).lengths.astype(int)
    min_total_bits = min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min_total_bits


def test_codes_are_canonical():
    assert HuffmanCode(np.array([3, 1, 0, 3, 2])).codes.tolist() == [
        0b110,
        0b0,
        0,
        0b111,
        0b10,
    ]


@many_examples
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1), st.integers(6, 20)
)
def test_sequences_decode_from_their_offsets(sequences, max_bits):
    code = HuffmanCode.from_counts(2 ** np.arange(40), max_bits)
    ids, counts = np.concatenate(sequences), np.array([len(ids) for ids in sequences])
    data, _, offsets = code.encode(ids, counts)
    assert (
        code.decode(data, offsets[offsets_from_lengths(counts)[:-1]], counts).tolist()
        == ids.tolist()
    )


def test_store_round_trip_preserves_tokens_and_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    lengths = [0, 1, 255, 256, 257, 0, 300_000, *rng.integers(0, 900, 80)]
    rows = [
        (None, pack_token_ids([7])),
        (-5, None),
        *[(-1, pack_token_ids([3, 4]))] * 60,
    ]
    rows += [
        (i, pack_token_ids(rng.zipf(1.3, size) % 70_000))
        for i, size in enumerate(lengths)
    ]
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "ids": ids} for doc_id, ids in rows[::-1]]
    )
    tokens_df = spark.createDataFrame(table).repartition(3)
    path = str(tmp_path / "store")
    write_token_store(tokens_df, path, block_ids=2_000)

    contents = [ids or b"" for _, ids in rows]
    starts = offsets_from_lengths([len(ids) // 4 for ids in contents])
    assert read_token_store(spark, path).orderBy("doc_id", "start").collect() == [
        (doc_id, start, len(ids) // 4, ids)
        for (doc_id, _), start, ids in zip(rows, starts, contents, strict=False)
    ]
    for start, stop in [(100, 700), (150_000, 150_001), (290_000, 10**9), (9, 9)]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert (
            b"".join(ids for _, ids in chunks)
            == b"".join(contents)[4 * start : 4 * stop]
        )
    stored_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "store" / "blocks").glob("*.parquet")
    )
    assert stored_bytes < 1.2 * starts[-1]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(tokens_df, path)


@pytest.mark.parametrize("ids", [[], [1]])
def test_store_round_trips_empty_and_single_token_documents(spark, tmp_path, ids):
    tokens_df = spark.createDataFrame(
        pa.table({"doc_id": [0, 1], "ids": [pack_token_ids(ids)] * 2})
    )
    write_token_store(tokens_df, str(tmp_path / "store"))
    rows = collect_sorted_by_id(read_token_store(spark, str(tmp_path / "store")))
    assert [row["ids"] for row in rows] == [pack_token_ids(ids)] * 2


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_encoding_of_full_text(spark, name, by_word):
    texts = [
        *ODD_TEXTS,
        "It's ΟΔΟΣ e ́x   a<|endoftext|>b 's 2024",
        random_text(0, 30_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    assert [
        row["ids"]
        for row in collect_sorted_by_id(
            tokenize(docs_df, vocabulary_path(name), 1, by_word)
        )
    ] == [
        pack_token_ids(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
        for text in texts
    ]


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize(
            documents(spark, []), vocabulary_path("byte_bpe_50k.json"), 1, by_word=True
        )
