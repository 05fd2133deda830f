"""Tests for PII patterns and decoding against brute force, gradients, and held-out accuracy."""

import re
from dataclasses import astuple, replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sizerun.llm.pii.examples import generate_synthetic_examples
from sizerun.llm.pii.network import N_SYMBOLS, BiLstmCrf, viterbi_decode
from sizerun.llm.pii.patterns import find_pattern_spans
from sizerun.llm.pii.scan import find_personal_data, mask_personal_data, train_tagger
from sizerun.llm.pii.tagger import SpanTagger
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

# Every address, number and key in this file is synthetic.
FRAGMENTS = [
    *"@.+- (x0é",
    "a@b.c",
    "ann",
    "10.0.0.1",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "+1 (555) 010",
]


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(numbers: list[int]) -> bool:
        doubled = (number * (1 + i % 2) for i, number in enumerate(reversed(numbers)))
        return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger() -> SpanTagger:
    return SpanTagger.train(
        generate_synthetic_examples(
            [random_text(seed, 100) for seed in range(50)], 20_000
        )
    )


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1(", "@a-"])
def test_patterns_avoid_excessive_backtracking(unit):
    assert all(span.kind == "ip" for span in find_pattern_spans(unit * 200_000))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        array.astype(float) for array in astuple(BiLstmCrf.initial(3, 2, 3, rng))
    ]
    weights[-1] += rng.normal(size=(3, 3))
    batch = rng.integers(N_SYMBOLS, size=(6, 4)), rng.integers(3, size=(6, 4))
    loss, gradients = BiLstmCrf(*weights).gradient(*batch)
    for array, gradient in zip(weights, astuple(gradients), strict=True):
        perturbation = 1e-7 * rng.normal(size=array.shape)
        array += perturbation
        loss_delta = BiLstmCrf(*weights).gradient(*batch)[0] - loss
        assert loss_delta == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-3, abs=0
        )
        array -= perturbation


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = [0, 1, 7, 9, 14]
    tags = viterbi_decode(scores, np.array(bounds), transitions)
    for start, stop in zip(bounds, bounds[1:], strict=False):
        path_scores = {
            path: scores[range(start, stop), path].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(tags[start:stop]) == max(path_scores, key=path_scores.get)


def test_pruned_decoding_matches_full_search(tagger):
    text = " ".join(
        text
        for text, _ in generate_synthetic_examples([random_text(99, 200)], 60, seed=2)
    )
    symbols = np.minimum([ord(character) for character in text], N_SYMBOLS - 1)
    scores = tagger.network.scores(symbols[:, None])[:, :, 0]
    tags = viterbi_decode(scores, np.array([0, len(text)]), tagger.network.transition)
    (spans,) = replace(tagger, stride=len(text), context=0).tag([text])
    tagged_positions = [i for span in spans for i in range(span.start, span.end)]
    assert tagged_positions == list(np.flatnonzero(tags))


def test_held_out_accuracy(tagger):
    held_out = generate_synthetic_examples(
        [random_text(seed, 100) for seed in range(100, 150)], 2_000, seed=1
    )
    spans_per_text = tagger.tag([text for text, _ in held_out])
    predicted = {(i, span) for i, spans in enumerate(spans_per_text) for span in spans}
    expected = {(i, span) for i, (_, spans) in enumerate(held_out) for span in spans}
    assert len(predicted & expected) > 0.9 * max(len(expected), len(predicted))


def test_spans_are_not_split_at_window_boundaries(tagger):
    phone = "(555) 010-4477"
    filler = random_text(0, 200)
    starts = range(tagger.stride - len(phone) - 2, tagger.stride + 3)
    texts = [f"{filler[1 - start:]} {phone} {filler}" for start in starts]
    assert tagger.tag(texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]


def test_detects_and_masks_pii_across_entire_documents(spark, tagger):
    long_text = random_text(1, 200_000)
    clean_text = "In 2019 version 4.2 cost $19.99, and we met at noon."
    email_text = "\U0001f600 ann@example.org or ann [at] example [dot] org"
    texts = [
        *ODD_TEXTS,
        clean_text,
        f"{long_text} 555-010-4477",
        email_text,
        email_text,
        email_text,
    ]
    ids = [*range(len(texts) - 3), 90, 90, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids=ids))
    rows = collect_sorted_by_id(find_personal_data(docs_df, tagger))
    assert [[tuple(span.values()) for span in row["spans"]] for row in rows] == [
        *[[]] * (len(ODD_TEXTS) + 1),
        [("phone", len(long_text) + 1, len(long_text) + 13, False)],
        *[[("email", 2, 17, True), ("email", 21, len(email_text), False)]] * 3,
    ]
    assert [
        row["text"] for row in collect_sorted_by_id(mask_personal_data(docs_df, tagger))
    ] == [
        *(text or "" for text in ODD_TEXTS),
        clean_text,
        f"{long_text} [PHONE]",
        *["\U0001f600 [EMAIL] or [EMAIL]"] * 3,
    ]


def test_learns_new_entity_type_from_labelled_rows(spark):
    rows = [
        (f"{random_text(n, 3)} PAT/{n:04d} {random_text(-n, 3)}", [("patient", 21, 29)])
        for n in range(300)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None, None)],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    trained_tagger = train_tagger(labelled_df, steps=100)
    assert trained_tagger.tag(["seen PAT/0815 today"]) == [[("patient", 5, 13)]]
