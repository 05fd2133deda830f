"""Tests for substring deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from sizerun.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
    split_words,
)


def assert_equals_brute_force(rows: list[dict], texts: list, window: int) -> None:
    corpus = [split_words(text) for text in texts]
    ngrams_per_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in corpus
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, corpus, ngrams_per_doc, strict=True):
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        } == removed


@pytest.mark.parametrize(("window", "fingerprint_bits"), [(2, 32), (7, 3)])
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, window, fingerprint_bits
):
    rng = random.Random(window)
    alphabet = "abc" if window > 2 else split_words(random_text(0, 60))
    texts = [" ".join(rng.choices(alphabet, k=length)) for length in range(70)]
    texts += [*ODD_TEXTS, "x " * 40, "y " * window, "p q r " * 9 + "s"]
    result_df = remove_repeated_passages(
        documents(spark, texts), window, fingerprint_bits
    )
    assert_equals_brute_force(collect_sorted_by_id(result_df), texts, window)


def test_handles_shared_passages_duplicates_and_long_texts(spark):
    passage = random_text(0, 60)
    base_text = random_text(1, 200)
    long_text = random_text(2, 60_000)
    texts = [
        f"Kept\n\nas written:\t{passage}\nand  this too.\n",
        *(
            f"{random_text(10 + n, n)} {passage} {random_text(90 + n, 20)}"
            for n in range(50)
        ),
        *(replace_words(base_text, [n * 9], n) for n in range(20)),
        f"{random_text(3, 34)} one",
        f"{random_text(3, 34)} two",
        f"{random_text(4, 35)} twice {random_text(4, 35)}",
        random_text(5, 20),
        random_text(6, 20),
        f"{random_text(5, 20)} {random_text(6, 20)}",
        random_text(7, 40),
        random_text(7, 40).upper(),
        long_text,
        " ".join(split_words(long_text)[50_000:50_100]),
        *ODD_TEXTS,
        random_text(8, 40),
        random_text(8, 40),
        random_text(9, 40),
    ]
    ids = [*range(len(texts) - 3), 900, 900, None]
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, texts, ids=ids))
        )
    )
    assert [row["doc_id"] for row in rows] == ids
    assert rows[0]["text"] == "Kept\n\nas written:\tand  this too.\n"
    assert_equals_brute_force(rows, texts, 35)
