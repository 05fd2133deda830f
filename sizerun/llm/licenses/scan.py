"""Scan a DataFrame of documents for licenses without shuffling the text."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.llm.licenses.automaton import Template, split_normalized_words
from sizerun.llm.licenses.wording import LICENSE_NAMES, NOTICES
from sizerun.llm.tasks import Columns, map_values
from sizerun.llm.text import text_or_empty

# Number of matched literal words that halves the remaining uncertainty (1 - score).
_WORDS_PER_HALVING = 3


def scan_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `matches`, sorted distinct `labels` and `score`.

    Each match has a `label`, zero-based `start` and `end` word offsets, a literal word count
    `n_fixed`, and an `is_name` flag for name-only matches. The score grows from 0 towards 1 with
    the largest `n_fixed`. Null or empty text has no words, no matches and a score of 0.

    Args:
        docs: The documents to scan.
        notices: (label, template) pairs; see `automaton` for the markup syntax.
        names: Mapping from license name to label. Every occurrence of a name is a match.
    """
    scan_batch = partial(
        _scan,
        [Template(label, name) for name, label in names.items()],
        [Template(label, markup) for label, markup in notices],
    )
    scanned = map_values(
        docs,
        ["doc_id"],
        text_or_empty().cast("binary"),
        scan_batch,
        "n_words long, matches "
        "array<struct<start: long, end: long, n_fixed: int, label: string, is_name: boolean>>",
    )
    max_literal_words = F.coalesce(F.array_max("matches.n_fixed"), F.lit(0))
    return scanned.withColumns(
        {
            "labels": distinct_labels(F.col("matches")),
            "score": 1 - F.pow(0.5, max_literal_words / _WORDS_PER_HALVING),
        }
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def _scan(
    names: Sequence[Template], notices: Sequence[Template], texts: pa.Array
) -> Columns:
    def find_matches(words: list[bytes]) -> Iterator[tuple]:
        vocabulary = set(words)
        for name in names:
            if name.may_match(vocabulary):
                yield from (
                    (*match, name.label, True) for match in name.accepted(words)
                )
        for notice in notices:
            if notice.may_match(vocabulary):
                yield from (
                    (*match, notice.label, False) for match in notice.find(words)
                )

    tokenized = [split_normalized_words(text) for text in texts.to_pylist()]
    return [len(words) for words in tokenized], [
        sorted(find_matches(words)) for words in tokenized
    ]
