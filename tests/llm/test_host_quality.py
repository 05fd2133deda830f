"""Test document metrics against brute force, and host rejection on synthetic hosts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sizerun.llm.host_quality import fit_prior, extract_host, evaluate_documents
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def compute_text_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\n", "#", "\r\n", "\t", "\U0001f600 ", "\n"]
    texts = [
        *ODD_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n x\nx\r\n \n ",
        random_text(1, 30_000) + " a b c" * 9_000,
        *("".join(rng.choices(fragments, k=length)) for length in range(80)),
    ]
    rows = collect_sorted_by_id(
        evaluate_documents(with_conflicting_columns(documents(spark, texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        assert compute_text_metrics(text).items() <= row.items()


def test_quality_rules_and_host_rejection(spark):
    valid_text = random_text(0, 80)
    failing_text_by_rule = {
        "too_short": random_text(1, 49),
        "repeated_words": "buy it now " * 30,
        "repeated_lines": valid_text + "\nmenu" * 9,
        "symbols": valid_text.replace(" ", " | "),
        "capitals": valid_text.upper(),
        "long_words": " ".join(word * 5 for word in valid_text.split()),
    }
    texts_by_host = {
        "farm": [valid_text] * 5 + [""] * 95,
        "unlucky": [valid_text, "", "", ""],
        None: [valid_text] + [""] * 60,
        **{
            f"site{n}": [valid_text] * 40 + list(failing_text_by_rule.values())
            for n in range(12)
        },
    }
    sources, texts = zip(
        *((host, text) for host in texts_by_host for text in texts_by_host[host]),
        strict=True,
    )
    rows = collect_sorted_by_id(
        evaluate_documents(documents(spark, texts, sources=sources))
    )

    assert {row["host"] for row in rows if row["host_rejected"]} == {"farm"}
    for row, text in zip(rows, texts, strict=True):
        assert row["kept"] == (text == valid_text and row["host"] != "farm")
    for rule, row in zip(
        failing_text_by_rule, rows[-len(failing_text_by_rule) :], strict=True
    ):
        assert [name for name, failed in row["fails"].items() if failed] == [rule]


def test_hosts_are_not_rejected_when_failure_rates_are_uniform(spark):
    texts = [random_text(0, 60), *[""] * 9] * 12
    evaluated = evaluate_documents(
        documents(spark, texts, sources=[f"s{n // 30}" for n in range(120)])
    )
    assert evaluated.filter("kept").count() == 12


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5_000)
    failure_rates = rng.beta(2, 8, 5_000)
    host_stats = pa.table(
        {"n_docs": doc_counts, "n_failed": rng.binomial(doc_counts, failure_rates)}
    )
    prior = fit_prior(spark.createDataFrame(host_stats))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extract_host(spark):
    host_by_url = {"https://WWW.Example.org:80/a#b": "example.org", "not a url": None}
    assert list(
        spark.range(1)
        .select(*(extract_host(F.lit(url)) for url in host_by_url))
        .first()
    ) == [*host_by_url.values()]
