"""Tests for each stage of the corpus pipeline on synthetic documents."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq

import corpus_pipeline
from sizerun.sources.workspace import materialize
from tests.llm.corpus import (
    ODD_TEXTS,
    document_table,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)


def test_stages_produce_expected_rows_and_preserve_schema(spark):
    clean = [(n, random_text(n, 120), "large" if n < 60 else None) for n in range(80)]
    clean += [
        (None, random_text(80, 120), "large"),
        (81, random_text(81, 20_000), "long"),
    ]
    low_quality = [
        (100 + n, text, "large")
        for n, text in enumerate([*ODD_TEXTS, "spam and eggs " * 40])
    ]
    duplicates = [clean[1], clean[1], (200, clean[2][1].replace(" ", "\n"), None)]
    near_duplicates = [
        (300, replace_words(clean[3][1], [50], 0), "large"),
        (4, clean[4][1] + " too", "large"),
    ]
    ids, texts, sources = zip(
        *clean, *low_quality, *duplicates, *near_duplicates, strict=True
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=ids, sources=sources)
    )

    outputs, current_df = [], docs_df
    for _, stage in corpus_pipeline.STAGES:
        current_df = materialize(stage(spark, current_df, "unused"))
        outputs.append(current_df)
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        output.collect() for output in outputs
    )

    def count_by_id(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_by_id(filtered) == count_by_id(clean + duplicates + near_duplicates)
    assert count_by_id(exact_deduped) == count_by_id(clean + near_duplicates)
    assert count_by_id(near_deduped) == count_by_id(clean)
    assert set(mixed) <= set(near_deduped) <= set(docs_df.collect())
    assert sum(row.source is None for row in mixed) == 25
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (tmp_path / "documents.parquet").exists()
