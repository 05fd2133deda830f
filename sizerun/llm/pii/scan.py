"""Detect and mask PII in a DataFrame of documents.

The tagger is trained on a bounded sample and has a few thousand weights, which are serialised with
the tasks. Every text is then scanned in full within its input partition, without a shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.llm.pii.examples import generate_synthetic_examples
from sizerun.llm.pii.patterns import Span, find_pattern_spans
from sizerun.llm.pii.tagger import LabelledText, SpanTagger
from sizerun.llm.tasks import Columns, bounded_sample, map_values
from sizerun.llm.text import text_or_empty

# Minimal patterns a predicted span must match to be accepted. Unlisted kinds are not validated.
_EVIDENCE_PATTERNS = {
    "email": re.compile(
        r"(?is)(?>.+?(?:@|[(\[]at[)\]])).*\.\w\w|(?>.+?(?:@|\bat\b)).*\bdot\b.."
    ),
    "ip": re.compile(r"(?:[^.:]*+[.:]){3}."),
    "card": re.compile(r"(?:\D*+\d){13}"),
    "phone": re.compile(r"(?:\D*+\d){9}"),
    "national_id": re.compile(r"(?:\D*+\d){9}"),
    "iban": re.compile(r"[A-Z](?:\D*+\d){12}"),
    "secret": re.compile(r"(?=\D*+\d|AKIA)[!-~]{16}"),
}


def train_tagger(
    labelled: DataFrame, max_examples: int = 20_000, **options: int
) -> SpanTagger:
    """Train a tagger on up to `max_examples` short texts with `spans` (`kind`, `start`, `end`).

    `options` are passed to `SpanTagger.train`. A null `spans` value is treated as empty.
    """
    rows = bounded_sample(
        labelled, F.struct(text_or_empty().alias("text"), "spans"), max_examples
    )
    examples = [
        LabelledText(
            text, [Span(span.kind, span.start, span.end) for span in spans or ()]
        )
        for text, spans in rows
    ]
    return SpanTagger.train(examples, **options)


def bootstrap_tagger(
    docs: DataFrame,
    max_documents: int = 500,
    excerpt_chars: int = 1_000,
    n_examples: int = 20_000,
    **options: int,
) -> SpanTagger:
    """Train a tagger without manual labels by injecting synthetic PII into sampled excerpts."""
    excerpts = bounded_sample(
        docs, F.left(text_or_empty(), F.lit(excerpt_chars)), max_documents
    )
    return SpanTagger.train(
        generate_synthetic_examples(excerpts, n_examples), **options
    )


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each document's `doc_id` and PII `spans` (`kind`, `start`, `end`, `by_pattern`).

    Spans use code point offsets and are sorted by start. They include all pattern matches, plus
    tagger predictions that overlap none of them. A null or empty text has no spans.
    """
    return map_values(
        docs,
        ["doc_id"],
        text_or_empty(),
        lambda texts: [list(_scan(tagger, texts.to_pylist()))],
        "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>",
    )


def mask_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id` and `text`, with PII spans replaced by placeholders such as `[EMAIL]`."""
    return map_values(
        docs, ["doc_id"], text_or_empty(), partial(_mask, tagger), "text string"
    )


def _scan(
    tagger: SpanTagger, texts: Sequence[str]
) -> Iterator[list[tuple[str, int, int, bool]]]:
    for text, predicted_spans in zip(texts, tagger.tag(texts), strict=True):
        pattern_spans = find_pattern_spans(text)
        starts = [span.start for span in pattern_spans]
        running_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]
        spans = [(*span, True) for span in pattern_spans] + [
            (kind, start, end, False)
            for kind, start, end in predicted_spans
            if running_max_end[bisect_left(starts, end)] <= start
            if kind not in _EVIDENCE_PATTERNS
            or _EVIDENCE_PATTERNS[kind].match(text, start, end)
        ]
        yield sorted(spans, key=lambda span: span[1])


def _mask(tagger: SpanTagger, column: pa.Array) -> Columns:
    texts, masked = column.to_pylist(), []
    for text, spans in zip(texts, _scan(tagger, texts), strict=True):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        masked.append("".join([*parts, text[cursor:]]))
    return [masked]
