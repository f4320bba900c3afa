"""Find passages that are exact or near duplicates of text in an earlier document.

1. Compute each document's *seeds* (minimizers): the lowest hash in each window of word k-grams.
2. Join each seed only to its first occurrence in the corpus. A passage in a million documents
   then produces a million matches instead of one per document pair.
3. Chain the matches for each document pair; see ``chaining``.
4. Fetch the words around each candidate chain from both documents and align them.

This finds most duplicates cheaply, but misses those whose edits change all the sparse seeds, or
whose seeds first occur in a partial copy. A second search runs on the text still uncovered:

5. Align its keys, which every passage has (see ``dense_seeds``), with their first occurrence.
6. Align keys that remain uncovered and are of passage length with every earlier occurrence.

Words are split on whitespace, compared ignoring ASCII case, and indexed from 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    flatten,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallybank.llm.batches import chunks, from_binary, concat_ranges, to_binary
from tallybank.llm.chaining import (
    Passage,
    align_chain,
    align_uncovered,
    build_anchors,
    extract_chains,
    alignable_word_mask,
    max_allowed_edits,
)
from tallybank.llm.dense_seeds import (
    find_long_keys,
    find_shared_keys,
    find_shared_seeds,
    join_earlier_occurrences,
    with_first_holder,
)
from tallybank.llm.excerpts import filter_candidate_regions, with_excerpts
from tallybank.llm.expressions import WORD_PATTERN, find_all, gaps_between, let
from tallybank.llm.recurrence import build_records, max_later_need, sifted
from tallybank.llm.words import ngram_hashes, word_hashes
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import (
    repartition_into_buckets,
    materialize,
    materialize_buckets,
    materialize_result,
)

# The version is a checksum of the text, used to distinguish rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_PAIR_KEY = [*_DOCUMENT_KEY, "source_doc_id", "source_version"]
_PASSAGE_SCHEMA = (
    "doc_id long, version int, source_doc_id long, source_version int, "
    + ", ".join(f"{name} int" for name in Passage._fields)
)
_MINIMIZER_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "i4"), ("at", "i4"), ("seed", "i8")]
)


@dataclass(frozen=True)
class PassageConfig:
    """Passage matching thresholds and the seed density of the first search.

    Any ``k + window - 1`` consecutive matching words share a seed. A chain is aligned if it spans
    at least ``min_chain_words``, and its passage may extend ``min_words`` beyond either end.
    """

    min_words: int = 50
    min_identity: float = 0.8
    k: int = 8
    window: int = 10
    min_chain_words: int = 16

    @property
    def margin(self) -> int:
        return self.min_words + self.k

    @property
    def shortest_source(self) -> int:
        return self.min_words - int(
            max_allowed_edits(self.min_words, self.min_identity)
        )

    @property
    def dense_k(self) -> int:
        """The largest n, up to ``k``, for which every passage has an unedited n-gram."""
        return max(
            (k for k in range(1, self.k + 1) if self._intact_runs(k) > 0), default=1
        )

    @property
    def fewest_seeds(self) -> int:
        return max(self._intact_runs(self.dense_k), 1)

    def _intact_runs(self, k: int) -> int:
        """Return the minimum unedited k-gram count per passage. An edit affects at most ``k``."""
        if k * max_allowed_edits(1, self.min_identity) >= 1:
            return 0
        lengths = range(self.min_words, 2 * self.min_words)
        return min(
            n - k + 1 - k * int(max_allowed_edits(n, self.min_identity))
            for n in lengths
        )


def find_repeated_passages(
    documents: DataFrame, sensitivity: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that aligns with text in a document with a lower id.

    Columns: ``doc_id``, ``source_doc_id``, the word ranges ``start`` to ``end`` (exclusive) and
    ``source_start`` to ``source_end``, ``n_edits`` between them, and both text versions.

    Each duplicate is reported once: an additional source is included only if it covers at least
    ``dense_k`` consecutive new words.

    Texts are searched in full. Null, empty and short texts produce no passages. Rows with a null
    ``doc_id`` cannot be ordered and are skipped. Rows with the same id are not matched against each
    other, and duplicate rows are reported once. Empty input returns no rows. Other columns are
    ignored.
    """
    if not 0 < sensitivity.min_identity < 1:
        raise ValueError("min_identity must lie between 0 and 1")
    texts = documents.where("doc_id IS NOT NULL").select(*_document_key(), "text")
    spark = documents.sparkSession
    margin = sensitivity.margin

    def compute_passages() -> DataFrame:
        words = materialize_buckets(
            spark, lambda: _hash_document_words(texts), _DOCUMENT_KEY
        )
        n_words = words.agg(F.sum("n_words")).first()[0] or 0
        words = words.drop("n_words")
        chains = materialize_result(
            spark,
            lambda: _build_chains(
                _match_first_occurrences(
                    _find_shared_minimizers(texts, sensitivity, n_words)
                ),
                sensitivity,
            ),
        )
        chains = with_excerpts(_with_chain_bounds(chains), words, margin)
        passages = materialize(_align_chains(chains, sensitivity).distinct())
        shared_seeds = materialize_buckets(
            spark,
            lambda: find_shared_seeds(
                _with_spans(words, passages), sensitivity, n_words
            ),
            _DOCUMENT_KEY,
        )
        seeds_with_spans = _with_spans(
            _with_spans(shared_seeds, passages.where("n_edits = 0"), "copies"), passages
        )
        keys = find_shared_keys(seeds_with_spans, sensitivity, n_words)
        passages = _extend_passages(
            passages, with_first_holder(keys), words, sensitivity
        )
        keys = find_long_keys(_with_spans(shared_seeds, passages), sensitivity, keys)
        return _extend_passages(
            passages, join_earlier_occurrences(keys, sensitivity), words, sensitivity
        )

    return materialize_result(spark, compute_passages)


def drop_repeated_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping first occurrences."""

    def remove_spans(words: Column) -> Column:
        gaps = F.filter(
            gaps_between(col("spans"), size(words)), lambda g: g["start"] < g["end"]
        )
        segments = transform(
            gaps, lambda g: F.slice(words, g["start"] + 1, g["end"] - g["start"])
        )
        return array_join(flatten(segments), "")

    text = col("row.text")
    deduplicated = when(
        col("spans").isNotNull(),
        let(find_all(text, rf"{WORD_PATTERN}\s*"), remove_spans),
    )
    keyed = documents.select(struct("*").alias("row"), *_document_key())
    updated_row = (
        col("row").withField("text", deduplicated.otherwise(text)).alias("row")
    )
    return (
        skew_join(keyed, _collect_spans(passages), _DOCUMENT_KEY, "left")
        .select(updated_row)
        .select("row.*")
    )


def _collect_spans(passages: DataFrame, output_col: str = "spans") -> DataFrame:
    return passages.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias(output_col)
    )


def _with_spans(
    df: DataFrame, passages: DataFrame, output_col: str = "spans"
) -> DataFrame:
    return df.join(_collect_spans(passages, output_col), _DOCUMENT_KEY, "left")


def _document_key() -> tuple[Column, Column]:
    return col("doc_id").cast("long"), F.hash("text").alias("version")


def _find_shared_minimizers(
    texts: DataFrame, sensitivity: PassageConfig, n_words: int
) -> DataFrame:
    """Return the minimizer seeds that occur under more than one document id."""
    k, window = sensitivity.k, sensitivity.window

    def compute_minimizers(batches, current_pass):
        for chunk in chunks(batches, "text"):
            words, offsets = word_hashes(chunk["text"])
            windows = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - k - window + 2, 0)
            )
            if not len(windows):
                continue
            ngrams = ngram_hashes(words, k).view(np.int64)
            indices = (
                windows + sliding_window_view(ngrams, window).argmin(axis=1)[windows]
            )
            indices = indices[np.diff(indices, prepend=-1) > 0]
            seeds = ngrams[indices]
            rows = np.searchsorted(offsets, indices, "right") - 1
            # Repetitive text produces runs of identical seeds. Number them so that the nth seed
            # matches the nth in the source, instead of all of them matching the first.
            run_starts = np.flatnonzero(
                (np.diff(rows, prepend=-1) > 0) | (seeds != np.roll(seeds, 1))
            )
            seeds += concat_ranges(
                np.zeros_like(run_starts), np.diff(run_starts, append=len(seeds))
            )
            in_pass = current_pass.places(seeds)
            rows, positions, seeds = (
                rows[in_pass],
                (indices - offsets[rows])[in_pass],
                seeds[in_pass],
            )
            yield seeds.view(np.uint64), build_records(
                _MINIMIZER_DTYPE, chunk, rows, at=positions, seed=seeds
            )

    def filter_shared(seeds):
        return seeds.compress(max_later_need(seeds["seed"], seeds["doc_id"], True))

    return sifted(
        texts,
        compute_minimizers,
        filter_shared,
        _MINIMIZER_DTYPE,
        2 * n_words / (window + 1),
        n_words,
    )


def _match_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Join each seed to its first occurrence, keeping only matches to an earlier document."""
    first_occurrences = materialize(
        seeds.groupBy("seed")
        .agg(
            F.min(struct(*_DOCUMENT_KEY, "at")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .where("last_id > first.doc_id")
        .selectExpr(
            "seed",
            *(f"first.{name} AS source_{name}" for name in (*_DOCUMENT_KEY, "at")),
        )
    )
    return skew_join(seeds, first_occurrences, "seed").where("doc_id > source_doc_id")


def _build_chains(matches: DataFrame, sensitivity: PassageConfig) -> DataFrame:
    """Return one row per chain that is long enough to align.

    The number of matches per document pair is bounded by the document's seed count.
    """
    k = sensitivity.k
    min_chain_words = sensitivity.min_chain_words

    def chain_matches(batches):
        for batch in batches:
            positions, source_positions = (
                field.to_numpy() for field in batch["matches"].values.flatten()
            )
            rows, chains = [], []
            for row, (start, end) in enumerate(
                pairwise(batch["matches"].offsets.to_pylist())
            ):
                for anchors in extract_chains(
                    build_anchors(positions[start:end], source_positions[start:end]), k
                ):
                    if (
                        anchors[-1][0] + anchors[-1][2] + k - 1 - anchors[0][0]
                        >= min_chain_words
                    ):
                        rows.append(row)
                        chains.append(anchors)
            pairs = batch.select(_PAIR_KEY).take(pa.array(rows, pa.int64()))
            yield pairs.append_column(
                "anchors", pa.array(chains, pa.list_(pa.list_(pa.int32())))
            )

    pairs = (
        matches.groupBy(*_PAIR_KEY)
        .agg(collect_set(struct("at", "source_at")).alias("matches"))
        .where(
            f"array_max(matches.at) - array_min(matches.at) + {k} >= {min_chain_words}"
        )
    )
    return pairs.mapInArrow(
        chain_matches,
        f"{pairs.select(_PAIR_KEY).schema.toDDL()}, anchors array<array<int>>",
    )


def _hash_document_words(texts: DataFrame) -> DataFrame:
    """Return packed word hashes per distinct document. ``n_words`` includes duplicate rows."""

    def hash_batches(batches):
        for chunk in chunks(batches, "text"):
            words, offsets = word_hashes(chunk["text"])
            packed = to_binary(words.astype(np.uint32), offsets)
            word_counts = chunk.select(_DOCUMENT_KEY).append_column(
                "n_words", pa.array(np.diff(offsets))
            )
            yield word_counts.append_column("words", packed)

    hashed_documents = texts.mapInArrow(
        hash_batches, "doc_id long, version int, n_words long, words binary"
    )
    return (
        repartition_into_buckets(hashed_documents, _DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sum("n_words").alias("n_words"), first("words").alias("words"))
    )


def _with_chain_bounds(chains: DataFrame) -> DataFrame:
    last_anchor = "element_at(anchors, -1)"
    return chains.selectExpr(
        "*",
        "anchors[0][0] AS start",
        f"{last_anchor}[0] + {last_anchor}[2] AS end",
        "anchors[0][1] AS source_start",
        f"{last_anchor}[1] + {last_anchor}[2] AS source_end",
    )


def _align_chains(chains: DataFrame, sensitivity: PassageConfig) -> DataFrame:
    def align_batches(batches):
        for chunk in chunks(batches, "words"):
            words, offsets = from_binary(chunk["words"], np.uint32)
            source_words, source_offsets = from_binary(chunk["source"], np.uint32)
            rows, passages = [], []
            for row, anchors in enumerate(chunk["anchors"].to_pylist()):
                start, source_start = (
                    max(pos - sensitivity.margin, 0) for pos in anchors[0][:2]
                )
                for passage in align_chain(
                    words[offsets[row] : offsets[row + 1]].tolist(),
                    source_words[
                        source_offsets[row] : source_offsets[row + 1]
                    ].tolist(),
                    [
                        (pos - start, source_pos - source_start, n)
                        for pos, source_pos, n in anchors
                    ],
                    sensitivity.min_identity,
                ):
                    if passage.end - passage.start >= sensitivity.min_words:
                        rows.append(row)
                        passages.append(
                            np.add(
                                passage, (start, start, source_start, source_start, 0)
                            )
                        )
            if passages:
                yield _build_passage_batch(chunk, rows, passages)

    return chains.mapInArrow(align_batches, _PASSAGE_SCHEMA)


def _extend_passages(
    passages: DataFrame,
    matches: DataFrame,
    words: DataFrame,
    sensitivity: PassageConfig,
) -> DataFrame:
    """Align the regions around the key ``matches`` and merge the results into ``passages``."""
    margin = sensitivity.margin
    thresholds = (sensitivity.min_words, sensitivity.min_identity)
    regions = materialize(_build_match_regions(matches, passages, margin))
    regions = materialize(filter_candidate_regions(regions, words, margin, *thresholds))
    regions = with_excerpts(_with_spans(regions, passages), words, margin)
    return materialize(
        _merge_passages(passages, materialize(_realigned(regions, sensitivity)))
    )


def _build_match_regions(
    matches: DataFrame, passages: DataFrame, margin: int
) -> DataFrame:
    """Merge each document pair's nearby matches and any adjacent passages into regions."""
    bounds = [
        expr(f"{agg_func}({prefix}{name}) AS {prefix}{name}")
        for prefix in ("", "source_")
        for agg_func, name in (("min", "start"), ("max", "end"))
    ]
    blocks = matches.groupBy(*_PAIR_KEY, expr(f"start DIV {margin} AS block")).agg(
        *bounds
    )
    pair_window = Window.partitionBy(*_PAIR_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.unionByName(passages, allowMissingColumns=True)
        .withColumn("apart", col("start") > prev_max_end + margin)
        .withColumn("region", count_if("apart").over(pair_window))
        .groupBy(*_PAIR_KEY, "region")
        .agg(*bounds, count("block").alias("n_blocks"))
        .where("n_blocks > 0")
        .drop("region", "n_blocks")
    )


def _realigned(regions: DataFrame, sensitivity: PassageConfig) -> DataFrame:
    """Find passages covering words outside a document's ``spans``, using the earliest source."""
    k = sensitivity.dense_k
    margin = sensitivity.margin
    thresholds = sensitivity.min_words, sensitivity.min_identity

    def align_batches(batches):
        current_key, spans = None, []
        for chunk in chunks(batches, "words"):
            words, offsets = from_binary(chunk["words"], np.uint32)
            source_words, source_offsets = from_binary(chunk["source"], np.uint32)
            rows, passages = [], []
            for row in range(len(chunk)):
                target = words[offsets[row] : offsets[row + 1]]
                source = source_words[source_offsets[row] : source_offsets[row + 1]]
                if not (
                    alignable := alignable_word_mask(target, source, *thresholds)
                ).any():
                    continue
                if (
                    doc_key := [chunk[name][row].as_py() for name in _DOCUMENT_KEY]
                ) != current_key:
                    current_key = doc_key
                    spans = chunk["spans"][row].as_py() or []
                start, source_start = (
                    max(chunk[name][row].as_py() - margin, 0)
                    for name in ("start", "source_start")
                )
                skip_mask = ~alignable
                for span in spans:
                    skip_mask[
                        max(span["start"] - start, 0) : max(span["end"] - start, 0)
                    ] = True
                if skip_mask.all():
                    continue
                for passage in align_uncovered(
                    target.tolist(), source.tolist(), skip_mask, k, *thresholds
                ):
                    spans.append(
                        {"start": passage.start + start, "end": passage.end + start}
                    )
                    rows.append(row)
                    passages.append(
                        np.add(passage, (start, start, source_start, source_start, 0))
                    )
            if passages:
                yield _build_passage_batch(chunk, rows, passages)

    return regions.sortWithinPartitions(*_PAIR_KEY, "start").mapInArrow(
        align_batches, _PASSAGE_SCHEMA
    )


def _build_passage_batch(
    pairs: pa.RecordBatch, rows: list[int], passages: list
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pairs[name].take(rows) for name in _PAIR_KEY}
        | dict(zip(Passage._fields, np.array(passages, np.int32).T.copy()))
    )


def _merge_passages(passages: DataFrame, new_passages: DataFrame) -> DataFrame:
    """Union both inputs, dropping existing passages contained in a new one for the same pair."""
    new_spans = new_passages.selectExpr(
        *_PAIR_KEY, "start AS new_start", "end AS new_end"
    )
    is_contained = expr("new_start <= start AND end <= new_end")
    return skew_join(
        passages, new_spans, _PAIR_KEY, "left_anti", is_contained
    ).unionByName(new_passages)
