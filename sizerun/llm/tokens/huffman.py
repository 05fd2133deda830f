"""Length-limited canonical Huffman coding for token ids."""

from functools import cached_property
from typing import Self

import numpy as np

from sizerun.llm.tasks import run_bounds, offsets_from_lengths

# A code must fit in a four-byte window, regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


class HuffmanCode:
    """Canonical Huffman code built from code `lengths` indexed by id (0 marks an unused id).

    Codes are assigned in (length, id) order, so the lengths fully determine them.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint8)
        self._width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ranked = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        padding_bits = self._width - self.lengths[self._ranked].astype(np.int64)
        self._table_cells = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._ranked] = (
            offsets_from_lengths(self._table_cells)[:-1] >> padding_bits
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build an optimal code limited to `max_bits` from per-id counts using package-merge."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
            raise ValueError(
                f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
            )
        sorted_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaves = counts[sorted_ids].astype(np.int64)
        items, levels = leaves[:0], []
        for _ in range(max_bits):
            packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
            merged = np.concatenate([leaves, packages])
            order = np.argsort(merged, kind="stable")
            items = merged[order]
            levels.append(order < len(leaves))
        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(leaves) - 2, 1)
        for is_leaf in reversed(levels):
            n_leaves = int(is_leaf[:n_selected].sum())
            lengths[sorted_ids[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths)

    def encode(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Encode consecutive id sequences of lengths `counts`, byte-aligning each sequence.

        Returns the encoded bytes, the sequences' byte boundaries, and the bit offset of every id.
        """
        code_lengths = self.lengths[ids]
        unpadded_offsets = offsets_from_lengths(code_lengths)
        bit_bounds = unpadded_offsets[offsets_from_lengths(counts)]
        byte_bounds = offsets_from_lengths((np.diff(bit_bounds) + 7) >> 3)
        offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_bounds - bit_bounds)[:-1], counts
        )
        # Shift each code into a 64-bit window starting at the 32-bit word that holds its first bit.
        shifted_codes = self.codes[ids] << (64 - (offsets & 31) - code_lengths).view(
            np.uint64
        )
        starts = run_bounds(offsets >> 5)[:-1]
        windows = np.bitwise_or.reduceat(shifted_codes, starts)
        word_indices = offsets[starts] >> 5
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        words[word_indices] = windows >> np.uint64(32)
        words[word_indices + 1] |= windows.astype(np.uint32)
        return words.astype(">u4").tobytes()[: byte_bounds[-1]], byte_bounds, offsets

    def decode(
        self, data: bytes, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode `counts[i]` ids starting at each bit offset `offsets[i]`, concatenated in order.

        Decoding is vectorized across runs, sorted longest first, with one table lookup per id.
        """
        windows = np.ndarray(len(data), ">u4", data + bytes(3), strides=(1,)).astype(
            np.int64
        )
        ids = np.empty(int(counts.sum()), np.uint32)
        order = np.argsort(-counts, kind="stable")
        cursors = offsets[order].astype(np.int64)
        out_offsets = offsets_from_lengths(counts)[order]
        active_run_counts = np.searchsorted(
            -counts[order], -np.arange(counts.max(initial=0))
        )
        for step, n_active in enumerate(active_run_counts):
            active_cursors = cursors[:n_active]
            lookahead = windows[active_cursors >> 3] >> (
                32 - self._width - (active_cursors & 7)
            )
            entries = self._table[lookahead & (len(self._table) - 1)]
            ids[out_offsets[:n_active] + step] = entries >> 8
            active_cursors += entries & 0xFF
        return ids

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps lookahead bits to the matching token id and its code length."""
        entries = (self._ranked << 8 | self.lengths[self._ranked]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._table_cells), 1 << self._width)
