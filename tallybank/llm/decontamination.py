"""Detect benchmark text in training documents using spaced seeds and only built-in functions.

A document is contaminated if a window of its words matches a window of a benchmark item with
at most a few substitutions. A seed hashes only the words where its mask is 1 (Ma, Tromp
and Li, "PatternHunter", 2002), so it tolerates changes where the mask is 0. The two sides are
joined on their seeds, and each hit is verified by comparing the surrounding words.

Words are lowercased runs of letters and digits, so case, punctuation and layout are ignored.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallybank.llm.expressions import find_all, let, text_or_empty
from tallybank.llm.selection import with_candidate_flag, exclude_keys
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.sources.scratch import materialize, materialize_result


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and the seed masks that guarantee full recall for them.

    For any three substitutions in a thirteen-word window, at least one default mask avoids them
    all. The first mask is contiguous, to match items that are shorter than the window.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11001111",
        "111010101",
        "1101001011",
        "110100010011",
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return one row for each overlapping pair of distinct text and benchmark item.

    Columns: ``text_key`` (the ``xxhash64`` of the text), ``item_id`` and ``similarity``, the
    fraction of matching words in the best window. An item shorter than the window must match
    exactly and in full; one shorter than the contiguous mask is too short to indicate contamination
    and never matches. Items with the same words are deduplicated, keeping the lowest ``item_id``.

    The corpus is scanned once, regardless of benchmark size, and is never shuffled. Only the words
    around seeds that pass a Bloom filter of benchmark seeds are kept. Excerpts are deduplicated
    before verification, so a passage quoted by a million texts costs one comparison per item.
    """

    def compute_overlaps() -> DataFrame:
        seeds = materialize(_build_benchmark_seeds(benchmark, tolerance))
        excerpts = materialize(_find_candidate_excerpts(documents, seeds, tolerance))
        hits = skew_join(excerpts.drop("text_key").distinct(), seeds, "seed")
        text_excerpts = excerpts.select("text_key", "excerpt_key").distinct()
        matches = skew_join(
            text_excerpts,
            _aggregate_max_similarity(_verify_hits(hits, tolerance), "excerpt_key"),
            "excerpt_key",
        )
        return _aggregate_max_similarity(matches, "text_key").drop("item_key")

    return materialize_result(documents.sparkSession, compute_overlaps)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the max ``similarity`` (or 0) per row.

    Null and empty texts on either side never match. IDs may be null or duplicated, since each row
    is evaluated on its own full text. An empty benchmark flags nothing, and an empty documents
    table returns no rows. Other columns are ignored.
    """
    overlap_stats = (
        find_overlaps(documents, benchmark, **kwargs)
        .groupBy("text_key")
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    keyed_docs = documents.select("doc_id", xxhash64("text").alias("text_key"))
    return skew_join(keyed_docs, overlap_stats, "text_key", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    overlaps = find_overlaps(documents, benchmark, **kwargs)
    return exclude_keys(documents, xxhash64("text"), overlaps.select("text_key"))


def _word_hashes() -> Column:
    words = find_all(lower(text_or_empty()), r"[\p{L}\p{N}\p{M}]+")
    return transform(words, lambda word: xxhash64(word))


def _with_seeds(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode ``words`` to one row per position ``at`` and mask; out-of-bounds seeds are null."""
    seed_exprs = (
        f"if(at NOT BETWEEN 0 AND size(words) - {len(mask)}, NULL, xxhash64({mask_idx}, "
        + ", ".join(f"words[at + {i}]" for i, bit in enumerate(mask) if bit == "1")
        + "))"
        for mask_idx, mask in enumerate(masks)
    )
    # posexplode_outer keeps Spark from tokenizing the text again just to check for an empty array.
    positions = df.selectExpr("*", "posexplode_outer(words) AS (at, word)").where(
        "word IS NOT NULL"
    )
    return positions.selectExpr(
        "*", f"stack({len(masks)}, {', '.join(seed_exprs)}) AS seed"
    )


def _with_context_words(positions: DataFrame, window: int) -> DataFrame:
    """Add ``around``, the words of all windows covering a position, and its offset ``lead``."""
    return positions.withColumn("lead", least("at", lit(window - 1))).withColumn(
        "around", expr(f"slice(words, at - lead + 1, lead + {window})")
    )


def _build_benchmark_seeds(benchmark: DataFrame, tolerance: OverlapConfig) -> DataFrame:
    items = benchmark.groupBy(_word_hashes().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    positions = _with_seeds(
        items.withColumn("item_key", xxhash64("words")), tolerance.masks
    )
    seeds = _with_context_words(positions.where("seed IS NOT NULL"), tolerance.window)
    return seeds.select("seed", "item_id", "item_key", "lead", "around")


def _find_candidate_excerpts(
    documents: DataFrame, seeds: DataFrame, tolerance: OverlapConfig
) -> DataFrame:
    """Return each ``seed`` that may match an item, with its context ``words`` and offset ``at``."""
    texts = documents.select(
        xxhash64("text").alias("text_key"), _word_hashes().alias("words")
    )
    positions = with_candidate_flag(
        _with_seeds(texts, tolerance.masks), seeds.select("seed")
    )
    excerpts = _with_context_words(positions.where("suspect"), tolerance.window)
    return excerpts.selectExpr(
        "text_key",
        "seed",
        "lead AS at",
        "around AS words",
        "xxhash64(lead, around) AS excerpt_key",
    )


def _verify_hits(hits: DataFrame, tolerance: OverlapConfig) -> DataFrame:
    """Keep hits whose excerpt and item match within ``tolerance``, and add ``similarity``."""
    window = least(size("around"), lit(tolerance.window))
    max_mismatches = when(
        window == tolerance.window, tolerance.substitutions
    ).otherwise(0)
    # Null where the item extends beyond the text, so any window that does also sums to null.
    match_flags = expr(
        "transform(around, (theirs, i) -> int(theirs = get(words, at - lead + i)))"
    )

    def max_window_matches(flags: Column) -> Column:
        def count_matches(start: Column) -> Column:
            return aggregate(F.slice(flags, start, window), lit(0), operator.add)

        return array_max(
            transform(sequence(lit(1), size(flags) - window + 1), count_matches)
        )

    scored_hits = hits.select(
        "*", explode(array(let(match_flags, max_window_matches))).alias("equal")
    )
    verified_hits = scored_hits.where(col("equal") >= window - max_mismatches)
    return verified_hits.withColumn("similarity", col("equal") / window)


def _aggregate_max_similarity(overlaps: DataFrame, key: str) -> DataFrame:
    pairs = overlaps.groupBy(key, "item_id", "item_key")
    return pairs.agg(F.max("similarity").alias("similarity"))
