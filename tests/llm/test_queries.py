"""Tests for the named queries on the supplied documents and pages, and on empty tables."""

import html
import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from sizerun.llm import queries
from sizerun.llm.tokens import vocabulary_path
from sizerun.llm.tokens.bpe import SPLIT_PATTERN, ByteBpe
from tests.comparison import assert_same_table
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_host_quality import compute_text_metrics
from tests.llm.test_pii import find_reference_spans


@pytest.fixture(scope="module")
def data_dir(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    return (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "substring_dedup"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(data_dir / "documents.parquet"))
        expected = pa.table(connection.sql(queries.get_reference_sql(name)))
    assert_same_table(getattr(queries, name)(spark, str(data_dir)).toArrow(), expected)


def test_personal_data(spark, data_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, str(data_dir))),
        texts,
        strict=True,
    ):
        spans = find_reference_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row["base_sha256"] == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert not row["spans"] or re.search("[0-9@]", text)


def test_host_quality(spark, data_dir, texts):
    rows = collect_sorted_by_id(queries.host_quality(spark, str(data_dir)))
    for row, text in zip(rows, texts, strict=True):
        assert compute_text_metrics(text).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < max(50, 2 * row["n_repeat_words"])
        )
    predictions = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    for label in pq.read_table(data_dir / "labels.parquet").to_pylist():
        assert predictions.get(label["doc_id"]) in (None, bool(label["quality"]))


def test_byte_bpe(spark, data_dir, texts):
    ranks = ByteBpe.from_file(vocabulary_path(queries.BYTE_VOCABULARY)).ranks
    reference_tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, text in zip(
        collect_sorted_by_id(queries.byte_bpe(spark, str(data_dir))), texts, strict=True
    ):
        ids = reference_tokenizer.encode_ordinary(text)
        assert [*row.values()][1:] == [
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(text),
        ]


def test_token_store(spark, data_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(vocabulary_path(queries.WORD_VOCABULARY))
    )
    start = 0
    for row, text in zip(
        collect_sorted_by_id(queries.token_store(spark, str(data_dir))),
        texts,
        strict=True,
    ):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert [*row.values()][1:] == [start, len(ids), zlib.crc32(ids)]
        start += len(ids)


def test_main_text(spark, data_dir):
    pages = (
        pq.read_table(data_dir / "pages.parquet").sort_by("page_id")["html"].to_pylist()
    )
    for row, page in zip(
        collect_sorted_by_id(queries.main_text(spark, str(data_dir))),
        pages,
        strict=True,
    ):
        fragments = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        lines = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert row["text"] == "\n".join(filter(None, lines))
        assert row["n_chars"] == len(row["text"])


def test_license_scan(spark, data_dir, texts):
    labels_by_phrase = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    for row, text in zip(
        collect_sorted_by_id(queries.license_scan(spark, str(data_dir))),
        texts,
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in labels_by_phrase.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        assert [*row.values()][1:6] == [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(row["labels"].split(","))


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.host_quality,
        queries.substring_dedup,
        queries.byte_bpe,
        queries.temperature_mix,
        queries.exact_dedup,
        queries.token_store,
        queries.near_dedup,
        queries.main_text,
        queries.license_scan,
    ],
)
def test_empty_tables_return_no_rows(spark, data_dir, tmp_path, query):
    for filename in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(data_dir / filename).empty_table(), tmp_path / filename
        )
    assert query(spark, str(tmp_path)).collect() == []
