"""Vectorized canonical length-limited Huffman coding."""

from __future__ import annotations

import numpy as np

from tallybank.llm.batches import lengths_to_offsets

# The decoder's lookup table has 2**length entries, and each code must fit in a four-byte window.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_length``, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_length:
        raise ValueError(
            f"cannot give {len(used_symbols)} symbols codes of up to {max_length} bits"
        )
    sorted_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights = counts[sorted_symbols]

    levels, merged = [], weights[:0]
    for _ in range(max_length):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        merged = items[order]
        levels.append(order < len(weights))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[sorted_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from ``lengths``, assigning codes by length, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = max(int(lengths.max(initial=0)), 1)
        used_symbols = np.flatnonzero(lengths)
        symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        padding_bits = self.longest - lengths[symbols].astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = lengths_to_offsets(1 << padding_bits)[:-1] >> padding_bits
        # Lookup table from each sequence of `longest` bits to the first symbol it encodes.
        self.table = np.resize(
            np.repeat(symbols.astype("<u4"), 1 << padding_bits), 1 << self.longest
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a ragged array, most significant bit first, with each row byte-aligned.

        Returns the encoded bytes, the byte offset of each row, and the bit offset of each symbol.
        """
        lengths = self.lengths[symbols]
        unpadded_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) >> 3)
        padding = 8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]]
        bit_offsets = unpadded_offsets[:-1] + np.repeat(padding, np.diff(offsets))

        # A code spans at most two consecutive 32-bit words.
        word_indices = bit_offsets >> 5
        shifted_codes = self.codes[symbols] << (64 - (bit_offsets & 31) - lengths).view(
            np.uint64
        )
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(shifted_codes, group_starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[group_starts]] = word_pairs >> np.uint64(32)
        words[word_indices[group_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` symbols starting at each bit offset ``checkpoints[i]``.

        The blocks are independent, so each step decodes one symbol from every block.
        """
        n_steps = int(counts.max(initial=0))
        padded = bytes(data) + bytes(n_steps * self.longest // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        symbols = np.empty((n_steps, len(counts)), "<u4")
        for row in symbols:
            lookahead = windows[bit_offsets >> 3] >> (
                32 - self.longest - (bit_offsets & 7)
            )
            row[:] = self.table[lookahead & (len(self.table) - 1)]
            bit_offsets += self.lengths[row]
        return symbols.T[np.arange(n_steps) < counts[:, None]]
