"""Test the BPE transducer against tiktoken and the streaming UTF-8 decoder against Python's."""

from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sizerun.llm.tokens import vocabulary_path
from sizerun.llm.tokens.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from sizerun.llm.tokens.transducer import INITIAL_STATE, MergeTransducer
from sizerun.llm.tokens.utf8 import Utf8Decoder
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

EDGE_BYTES = b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
FRAGMENTS = [
    *"aeht -=.0\n'é \x1c\x85",
    "the",
    "ing",
    "'ll",
    "  ",
    "----",
    "漢",
    "\U0001f600",
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def bpe(request) -> ByteBpe:
    return ByteBpe.from_file(vocabulary_path(request.param))


@pytest.fixture(scope="module")
def library(bpe) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )


@many_examples
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x7FF)).map(
        "".join
    )
)
def test_token_ids_match_tiktoken_and_decode_incrementally(bpe, library, text):
    token_ids = bpe.encode(text).tolist()
    assert token_ids == library.encode_ordinary(text)
    assert "".join(bpe.decode_stream([token_id] for token_id in token_ids)) == text


@pytest.mark.parametrize(
    "piece",
    ["a" * 3_000, "-" * 1_001, "0123456789" * 90, random_text(0, 900).replace(" ", "")],
    ids=["letter", "dashes", "digits", "syllables"],
)
def test_lookahead_is_bounded_and_full_transition_cache_preserves_output(
    bpe, library, piece
):
    transducer = MergeTransducer(bpe.ranks, max_transitions=300)
    state = INITIAL_STATE
    output = b""
    for byte in piece.encode():
        emitted, state = transducer.feed(state, bytes([byte]))
        output += emitted
        assert len(state[0]) < 200
    assert list(
        array("i", output + transducer.finish(state))
    ) == library.encode_ordinary(piece)


@many_examples
@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES))))
def test_incremental_utf8_decoding_matches_builtin_decode(chunks):
    decoder, chunks = Utf8Decoder(), [bytes(chunk) for chunk in chunks]
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode("utf-8", "replace")


def test_document_encode_decode_round_trip(spark, bpe, library):
    texts = [
        *ODD_TEXTS,
        random_text(0, 200_000),
        "a <|endoftext|> b",
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 90, 90, None]
    docs = with_conflicting_columns(documents(spark, texts, ids=doc_ids))
    assert collect_sorted_by_id(encode_and_decode(docs, bpe)) == [
        {
            "doc_id": doc_id,
            "ids": library.encode_ordinary(text or ""),
            "decoded": text or "",
        }
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    encoded = encode_documents(docs, bpe).union(spark.sql("SELECT -1, NULL"))
    decoded = [
        row["text"] for row in collect_sorted_by_id(decode_documents(encoded, bpe))
    ]
    assert decoded == ["", *(text or "" for text in texts)]
