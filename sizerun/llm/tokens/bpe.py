"""Byte-level BPE tokenization of document DataFrames, matching tiktoken's output.

Rows are encoded within their input partitions, without a shuffle. Only the vocabulary is broadcast.
"""

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sizerun.llm.tasks import Columns, list_column, map_values, offsets_from_lengths
from sizerun.llm.text import text_or_empty
from sizerun.llm.tokens.transducer import INITIAL_STATE, MergeTransducer
from sizerun.llm.tokens.utf8 import Utf8Decoder

# Pre-tokenization: contractions, letters, digits, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 700_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_FEED = 2_048


class ByteBpe:
    """Byte-level BPE tokenizer defined by a token-to-rank mapping and a split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, treating special tokens as ordinary text."""
        pieces = self.pattern.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def decode_stream(
        self, id_chunks: Iterable[Sequence[int] | pa.Array]
    ) -> Iterator[str]:
        """Decode chunks of token ids incrementally, yielding only complete characters."""
        decoder = Utf8Decoder()
        for ids in filter(len, id_chunks):
            tokens = self._tokens.take(ids)
            if tokens.null_count:
                raise IndexError("An id is null or not in the vocabulary")
            yield decoder.feed(
                tokens.buffers()[-1][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.finish()

    def __reduce__(self) -> tuple:
        """Pickle only the vocabulary and pattern, excluding cached state."""
        return type(self), (self.ranks, self.pattern.pattern)

    @cached_property
    def _pieces(self) -> dict[str, bytes]:
        return _PieceEncodingCache(self.ranks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )


class _PieceEncodingCache(dict[str, bytes]):
    """Bounded cache of packed token ids per text piece, computed on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._transducer = MergeTransducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self._ranks:
            packed_ids = array("i", [self._ranks[data]]).tobytes()
        else:
            emitted, state = self._transducer.feed(INITIAL_STATE, data)
            packed_ids = emitted + self._transducer.finish(state)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(data) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


def encode_documents(docs_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return `doc_id` and token `ids` per document. Null or empty text produces an empty array."""
    return _map_with_vocabulary(
        docs_df, text_or_empty(), bpe, _encode, "ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. A null array decodes to an empty string.

    Invalid UTF-8, which can occur in model output, decodes to replacement characters.
    """
    ids = F.coalesce(F.col("ids"), F.array().cast("array<int>"))
    return _map_with_vocabulary(encoded_df, ids, bpe, _decode, "text string")


def encode_and_decode(docs_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode documents and add a `decoded` column for round-trip validation, in a single pass."""

    def round_trip(tokenizer: ByteBpe, texts: pa.Array) -> Columns:
        (ids,) = _encode(tokenizer, texts)
        return ids, *_decode(tokenizer, ids)

    return _map_with_vocabulary(
        docs_df, text_or_empty(), bpe, round_trip, "ids array<int>, decoded string"
    )


def _map_with_vocabulary(
    df: DataFrame,
    value: Column,
    bpe: ByteBpe,
    func: Callable[[ByteBpe, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(bpe)
    return map_values(
        df, ["doc_id"], value, lambda batch: func(broadcast_bpe.value, batch), schema
    )


def _encode(bpe: ByteBpe, texts: pa.Array) -> Columns:
    encoded = [bpe.encode(text) for text in texts.to_pylist()]
    return [
        list_column(
            np.concatenate(encoded), offsets_from_lengths([len(ids) for ids in encoded])
        )
    ]


def _decode(bpe: ByteBpe, id_lists: pa.Array) -> Columns:
    def iter_chunks(ids: pa.Array) -> Iterator[pa.Array]:
        return (
            ids.slice(start, _IDS_PER_FEED)
            for start in range(0, len(ids), _IDS_PER_FEED)
        )

    return [["".join(bpe.decode_stream(iter_chunks(ids.values))) for ids in id_lists]]
