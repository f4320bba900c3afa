"""Join the excerpts of two documents around a matching region.

``words`` has one row of packed word hashes per document. It is bucketed, so it is never shuffled;
source excerpts are shuffled to the documents that may duplicate them instead. A *region* identifies
a document, a source, and the word ranges ``start`` to ``end`` and ``source_start`` to
``source_end``. Its excerpts extend ``margin`` words past both ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallybank.llm.batches import chunks, from_binary, lengths_to_offsets, to_binary
from tallybank.llm.chaining import max_allowed_edits
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import repartition_into_buckets

# Excerpt bounds are aligned to multiples of this many words, so that the task holding a heavily
# copied source extracts only a few distinct excerpts for its many regions.
EXCERPT_BLOCK_WORDS = 16
# A sketch is a bitmap of an excerpt's words. At this density the worst-case false positive rate is
# about one in five.
WORDS_PER_SKETCH_BYTE = 2
SKETCH_CHUNK_BYTES = 256 << 10

_DOCUMENT_KEY = ["doc_id", "version"]
_SOURCE_KEY = ["source_doc_id", "source_version"]
_EXCERPT_KEY = [*_SOURCE_KEY, "cut_start", "cut_end"]


def with_excerpts(regions: DataFrame, words: DataFrame, margin: int) -> DataFrame:
    """Add both excerpts as ``words`` and ``source``. The result is partitioned by document."""
    regions = _with_excerpt_bounds(regions, margin)
    source_excerpt = _slice_words(
        "source",
        f"greatest(source_start - {margin}, 0) - cut_start",
        f"source_end + {margin} - cut_start",
    )
    with_source = skew_join(
        regions, _extract_source_excerpts(regions, words), _EXCERPT_KEY
    ).withColumn("source", source_excerpt)
    return _with_document_excerpt(with_source, words, margin)


def filter_candidate_regions(
    regions: DataFrame,
    words: DataFrame,
    margin: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Keep the regions whose source may share enough words with the document to form a passage.

    Most regions share only common phrases. A sketch one eighth the size of the source filters them
    out with no false negatives.
    """
    columns = regions.columns

    def sketch_batches(batches):
        for chunk in chunks(batches, "source", SKETCH_CHUNK_BYTES):
            sketches = build_sketches(*from_binary(chunk["source"], np.uint32))
            yield chunk.select(_EXCERPT_KEY).append_column(
                "sketch", to_binary(*sketches)
            )

    def filter_batches(batches):
        for chunk in chunks(batches, "words", SKETCH_CHUNK_BYTES):
            doc_words, offsets = from_binary(chunk["words"], np.uint32)
            in_sketch = probe_sketches(
                doc_words, offsets, *from_binary(chunk["sketch"])
            )
            is_candidate = has_alignable_span(
                in_sketch, offsets, min_words, min_identity
            )
            yield chunk.select(columns).filter(pa.array(is_candidate))

    with_bounds = _with_excerpt_bounds(regions, margin)
    schema = (
        f"{with_bounds.select(_EXCERPT_KEY).schema.toNullable().toDDL()}, sketch binary"
    )
    with_sketch = skew_join(
        with_bounds,
        _extract_source_excerpts(with_bounds, words).mapInArrow(sketch_batches, schema),
        _EXCERPT_KEY,
    )
    return _with_document_excerpt(with_sketch, words, margin).mapInArrow(
        filter_batches, regions.schema
    )


def build_sketches(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a bitmap for each row of a ragged array, setting one bit per word."""
    sketch_offsets = lengths_to_offsets(np.diff(offsets) // WORDS_PER_SKETCH_BYTE + 1)
    bits = np.zeros(8 * sketch_offsets[-1], bool)
    bits[_bit_positions(words, offsets, sketch_offsets)] = True
    return np.packbits(bits), sketch_offsets


def probe_sketches(
    words: np.ndarray,
    offsets: np.ndarray,
    sketches: np.ndarray,
    sketch_offsets: np.ndarray,
) -> np.ndarray:
    """Test each word of a ragged array against its row's sketch. False means definitely absent."""
    return np.unpackbits(sketches).view(bool)[
        _bit_positions(words, offsets, sketch_offsets)
    ]


def has_alignable_span(
    is_match: np.ndarray, offsets: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return whether each row has a span of at least ``min_words`` words within the edit budget.

    Each unmatched word costs one edit.
    """
    row_starts = np.repeat(offsets[:-1], np.diff(offsets))
    scores = max_allowed_edits(1, min_identity) - ~is_match
    # Shift each row below all previous rows so that the running minimum resets per row.
    prefix_sums = scores.cumsum() - row_starts
    end_sums = prefix_sums[min_words - 1 :]
    running_min = np.minimum.accumulate(prefix_sums - scores)[: len(end_sums)]
    window_starts = np.flatnonzero(end_sums >= running_min - 1e-3)
    window_starts = window_starts[
        row_starts[window_starts] == row_starts[window_starts + min_words - 1]
    ]
    return np.diff(np.searchsorted(window_starts, offsets)) > 0


def _bit_positions(
    words: np.ndarray, offsets: np.ndarray, sketch_offsets: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    bit_offsets = 8 * sketch_offsets
    return bit_offsets[:-1].repeat(lengths) + (
        words * np.diff(bit_offsets).repeat(lengths) >> 32
    )


def _slice_words(column: str, start: str, end: str) -> Column:
    return expr(f"substring({column}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))")


def _with_excerpt_bounds(regions: DataFrame, margin: int) -> DataFrame:
    return regions.selectExpr(
        "*",
        f"int(greatest(source_start - {margin}, 0) DIV {EXCERPT_BLOCK_WORDS} * {EXCERPT_BLOCK_WORDS}) AS cut_start",
        f"int(ceil((source_end + {margin}) / {EXCERPT_BLOCK_WORDS}) * {EXCERPT_BLOCK_WORDS}) AS cut_end",
    )


def _extract_source_excerpts(regions: DataFrame, words: DataFrame) -> DataFrame:
    sources = words.withColumnsRenamed(dict(zip(_DOCUMENT_KEY, _SOURCE_KEY)))
    excerpts = regions.select(_EXCERPT_KEY).distinct().join(sources, _SOURCE_KEY)
    return excerpts.select(
        *_EXCERPT_KEY, _slice_words("words", "cut_start", "cut_end").alias("source")
    )


def _with_document_excerpt(
    regions: DataFrame, words: DataFrame, margin: int
) -> DataFrame:
    bucketed = repartition_into_buckets(
        regions.drop("cut_start", "cut_end"), _DOCUMENT_KEY
    )
    excerpt = _slice_words("words", f"greatest(start - {margin}, 0)", f"end + {margin}")
    return bucketed.join(words, _DOCUMENT_KEY).withColumn("words", excerpt)
