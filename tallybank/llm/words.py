"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybank.llm.batches import lengths_to_offsets, concat_ranges, select

# An odd constant near 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of word hashes per text, lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    return select(
        hashes[encoded.indices.to_numpy()], word_lists.offsets.to_numpy(), is_word
    )


def ngram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Return a hash for each n-gram of ``k`` consecutive words."""
    n_ngrams = max(len(words) - k + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(k):
        hashes += words[offset : offset + n_ngrams]
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of distinct ``k``-word shingle hashes per text.

    A text with at least one but fewer than ``k`` words yields a single shingle.
    """
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text so that short texts still form a full shingle.
    starts = lengths_to_offsets(n_words + k - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words
    n_shingles = np.maximum(n_words - k + 1, n_words > 0)
    shingles = ngram_hashes(padded, k)[concat_ranges(starts[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for row in np.split(shingles, offsets[1:-1]):
        row.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return select(shingles, offsets, is_first_occurrence)
