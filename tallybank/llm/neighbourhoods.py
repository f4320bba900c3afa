"""Partition a corpus's shingle sets so that similar sets always share a neighbourhood.

The prefilter and the prefix filter are both exact: they prune only candidates that cannot reach the
similarity threshold. Identical sets are deduplicated by content hash, so exact duplicates are
compared once. Shingles are only counted or looked up, which can be split across tasks no matter how
frequent a shingle is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from tallybank.llm.batches import chunks, select, to_lists
from tallybank.llm.selection import with_candidate_flag
from tallybank.llm.words import shingle_sets
from tallybank.operators.common.components import build_star_forest
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import materialize, materialize_result

# The prefilter samples this multiple of the fraction of shingles that a similar set may be missing.
PREFILTER_MARGIN = 1.3


def row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def shingle_documents(documents: DataFrame, k: int, fraction: float = 1.0) -> DataFrame:
    """Compute each row's ``set_id``, ``size`` and ``shingles``.

    ``shingles`` contains only the hashes in the lowest ``fraction`` of the hash range.
    """
    max_hash = min(int(fraction * 2**64), 2**64 - 1)

    def shingle_batches(batches):
        for chunk in chunks(batches, "text"):
            hashes, offsets = shingle_sets(chunk["text"], k)
            prefix_sums = np.cumsum(np.insert(hashes, 0, 0))
            sampled = select(
                hashes.view(np.int64), offsets, hashes <= np.uint64(max_hash)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "set_id": np.diff(prefix_sums[offsets]).view(np.int64),
                    "size": np.diff(offsets),
                    "shingles": to_lists(*sampled),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), row_key(), "text")
    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, row_key long, set_id long, size long, shingles array<long>",
    )


def _write_numbered_rows(df: DataFrame) -> DataFrame:
    """Materialize rows with a surrogate key, ``number``.

    Stored next to each shingle, this key takes far less space than a hash.
    """
    return materialize(df.withColumn("number", monotonically_increasing_id()))


def prefilter_documents(documents: DataFrame, k: int, percent: int) -> DataFrame:
    """Return each row's ``set_id``, ``size`` and ``may_link`` candidate flag.

    A row is ruled out if more shingles are unique to it than a similar set could be missing.
    Counting all occurrences of the shingles in about a third of the hash range (at a 75% threshold)
    rules out most of a corpus. Any row that is not ruled out remains a candidate.
    """

    def flag_candidates() -> DataFrame:
        sketches = _write_numbered_rows(
            shingle_documents(documents, k, PREFILTER_MARGIN * (100 - percent) / 100)
        )
        unique_counts = (
            sketches.selectExpr("number", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(F.min("number").alias("number"), count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("number")
            .agg(count("*").alias("n_private"))
        )
        may_link = (
            f"size > 0 AND 100 * (size - coalesce(n_private, 0)) >= {percent} * size"
        )
        return sketches.join(unique_counts, "number", "left").selectExpr(
            "doc_id", "row_key", "set_id", "size", f"{may_link} AS may_link"
        )

    return materialize_result(documents.sparkSession, flag_candidates)


def build_candidate_sets(
    documents: DataFrame, prefiltered: DataFrame, k: int
) -> DataFrame:
    """Return the distinct sets that passed the prefilter, each with all its ``shingles``."""
    representatives = (
        prefiltered.where("may_link")
        .groupBy("set_id")
        .agg(F.min("row_key").alias("row_key"))
    )
    candidates = materialize(representatives)
    texts = with_candidate_flag(
        documents.select("doc_id", "text", row_key()), candidates.select("row_key")
    )
    sets = shingle_documents(texts.where("suspect"), k).select(
        "set_id", "size", "shingles"
    )
    return _write_numbered_rows(
        sets.join(candidates, "set_id", "left_semi").dropDuplicates(["set_id"])
    )


def assign_neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``set_id``, ``size`` and neighbourhood ID ``hood`` for each set with a neighbour.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). With shingles in ascending frequency order, the first shingle shared by two similar sets
    falls within a prefix of both, and within a shorter prefix of the smaller set. Sets whose
    prefixes overlap in this way are neighbours. Boilerplate sorts last, so it does not group
    unrelated sets.
    """
    postings = sets.selectExpr("number", "explode(shingles) AS shingle")
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("number").alias("first_holder"))
        .where("holders > 1")
    )
    # Shingles that tie on both sort keys are adjacent in the ordering and are handled as one group.
    sort_keys = ["holders", "first_holder"]
    suffix_window = Window.partitionBy("number").orderBy(*map(desc, sort_keys))
    prefixes = materialize(
        postings.join(shared_shingles, "shingle")
        .groupBy("number", *sort_keys)
        .count()
        .join(sets.drop("shingles"), "number")
        .withColumn("remaining", F.sum("count").over(suffix_window))
        .where(f"100 * remaining >= {percent} * size")
    )
    in_short_prefix = expr(f"{100 + percent} * remaining >= {2 * percent} * size")
    prefix_groups = (
        prefixes.groupBy(*sort_keys)
        .agg(F.min("set_id").alias("lower"), bool_or(in_short_prefix).alias("possible"))
        .where("possible")
    )
    links = skew_join(prefixes, prefix_groups, sort_keys).selectExpr(
        "set_id AS higher", "lower"
    )
    components = build_star_forest(links.where("higher > lower").distinct())
    members = components.selectExpr(
        "explode(array(higher, lower)) AS set_id", "lower AS hood"
    )
    return materialize(members.distinct().join(sets.select("set_id", "size"), "set_id"))
