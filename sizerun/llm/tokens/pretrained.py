"""Tokenization with a pretrained Hugging Face `tokenizers` file."""

import re
import string
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sizerun.llm.tasks import Columns, map_values
from sizerun.llm.text import text_or_empty

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 23
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 40

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]*)")
_PROBE_TEXT = f"The cat,  the DOG\nand {_LETTERS} too{string.punctuation} it's 42."


def tokenize(
    docs_df: DataFrame, tokenizer_file: str | Path, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, packed as little-endian uint32 values.

    Args:
        docs_df: Documents to tokenize. Null or empty text produces only the EOS id.
        tokenizer_file: Path to the tokenizer JSON file, which is read on the driver and broadcast.
        eos_id: Token id appended to each document. No other special tokens are added.
        by_word: Encode each distinct word once and cache its ids, which is several times faster.
            Requires a tokenizer that drops whitespace and splits letters from punctuation.
    """
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    probe = pa.array([_PROBE_TEXT])
    if by_word and encoder.by_word(probe) != encoder.whole(probe):
        raise ValueError(f"{tokenizer_file} cannot be applied word by word")
    broadcast = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def encode(texts: pa.Array) -> Columns:
        ids = (
            broadcast.value.by_word(texts) if by_word else broadcast.value.whole(texts)
        )
        return [pc.binary_join_element_wise(ids, _pack_ids([eos_id]), b"")]

    return map_values(
        docs_df, ["doc_id"], text_or_empty(), encode, "ids binary", _SLICE_BYTES
    )


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def whole(self, texts: pa.Array) -> pa.Array:
        ids = [_encode_to_bytes(self._tokenizer, text) for text in texts.to_pylist()]
        return pa.array(ids, pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self._word_ids.__getitem__, distinct_words)), pa.binary()
        )
        ids_per_doc = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_per_doc, b"")

    def __reduce__(self) -> tuple:
        """Pickle only the tokenizer definition, excluding the word cache."""
        return type(self), (self._definition,)

    @cached_property
    def _word_ids(self) -> dict[str, bytes]:
        return _WordIdCache(self._tokenizer)


class _WordIdCache(dict[str, bytes]):
    """Bounded cache of packed token ids per word, computed on a cache miss.

    Normalization and pre-tokenization dominate the runtime of `tokenizers`. For Latin letters they
    reduce to a fixed per-character mapping, which is precomputed as a translation table.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(char): pre_tokenize(normalize(char))[0][0] for char in _LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(word)
        if not word_match:
            ids = _encode_to_bytes(self._tokenizer, word)
        elif word_match[2]:
            ids = self[word_match[1]] + self[word_match[2]]
        else:
            tokens = self._model.tokenize(word.translate(self._spellings))
            ids = _pack_ids([token.id for token in tokens])
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
