"""Find candidate matches between text not yet covered by a passage and earlier documents.

Every n-gram of ``dense_k`` words is a seed, so every passage contains several. N-grams this short
match by chance, so documents are joined on *keys*: either two nearby seeds, or all the seeds in
``min_words`` words. This also splits the documents that share a frequent seed by its context.

Chance matches become more frequent as the corpus grows, and the number of seed pairs is quadratic
in them. Each seed therefore carries bitmasks of the other documents that contain it, and two seeds
form a key only if their masks intersect.

``texts`` holds each document's packed ``words`` and the ``spans`` already covered by passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    greatest,
    least,
    listagg,
    struct,
    xxhash64,
)

from tallybank.llm.batches import (
    chunks,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    chunk_ranges,
)
from tallybank.llm.chaining import MAX_SEED_DISTANCE
from tallybank.llm.expressions import gaps_between
from tallybank.llm.recurrence import (
    HashPartition,
    build_records,
    as_rows,
    max_later_need,
    other_document_masks,
    dtype_to_schema,
    sifted,
)
from tallybank.llm.selection import with_candidate_flag
from tallybank.llm.words import ngram_hashes
from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import repartition_into_buckets, materialize

if TYPE_CHECKING:
    from tallybank.llm.passages import PassageConfig

KEYS_PER_BATCH = 200_000
# Number of covered keys a task buffers for each map-side combine before the shuffle.
KEYS_PER_COMBINE = 500_000

_DOCUMENT_KEY = ["doc_id", "version"]
_SEED_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "i4"), ("need", "i1"), ("at", "i4"), ("seed", "i4")]
)
_SHARED_SEED_DTYPE = np.dtype(
    [("at", "i4"), ("seed", "u4"), ("wanted", "?")]
    + [("earlier", "u4"), ("later", "u4"), ("repeated", "?")]
)
_DOCUMENT_SEED_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "i4"), ("shared", _SHARED_SEED_DTYPE)]
)
_KEY_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "i4"), ("key", "i8"), ("open", "?")]
    + [(name, "i4") for name in ("start", "end", "length")]
)
# Values of `need`: open if all the seed's words are uncovered, near if an open seed is in key range.
_NEAR, _OPEN = 1, 2


class _SeedBatch(NamedTuple):
    """Sorted shared seeds for a batch of documents. ``places`` has the row in its upper 32 bits."""

    rows: np.ndarray
    at: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    wanted: np.ndarray
    earlier: np.ndarray
    later: np.ndarray
    repeated: np.ndarray


def _unpack_seeds(column: pa.Array) -> _SeedBatch:
    packed, offsets = from_binary(column, _SHARED_SEED_DTYPE)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    positions = (rows << 32) + packed["at"]
    order = positions.argsort()
    word_indices, hashes, *other_fields = (
        packed[name][order] for name in _SHARED_SEED_DTYPE.names
    )
    return _SeedBatch(
        rows, word_indices, positions[order], hashes.astype(np.uint64), *other_fields
    )


def _coverage_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a ragged array that are covered by a span in their row."""
    covered = np.zeros(offsets[-1], bool)
    for offset, row_spans in zip(offsets, spans.to_pylist()):
        for span in row_spans or ():
            covered[offset + span["start"] : offset + span["end"]] = True
    return covered


def find_shared_seeds(
    texts: DataFrame, config: PassageConfig, n_words: int
) -> DataFrame:
    """Return each document's ``seeds`` that are needed to match it with earlier or later documents.

    The seeds are packed and unordered. Rows are bucketed by document with
    ``repartition_into_buckets``.
    """
    k = config.dense_k
    max_key_length = _max_key_length(config)

    def generate_seeds(batches, partition):
        for chunk in chunks(batches, "words"):
            words, offsets = from_binary(chunk["words"], np.uint32)
            uncovered = lengths_to_offsets(~_coverage_mask(chunk["spans"], offsets))
            is_open = uncovered[k:] - uncovered[:-k] == k
            n_open = lengths_to_offsets(is_open)
            hashes = ngram_hashes(words, k)
            positions = partition.places(hashes)
            rows = np.repeat(
                np.arange(len(chunk)), np.diff(np.searchsorted(positions, offsets))
            )
            in_bounds = positions + k <= offsets[rows + 1]
            positions = positions[in_bounds]
            rows = rows[in_bounds]
            n_open_before = n_open[
                np.maximum(positions - max_key_length, offsets[rows])
            ]
            is_near = (
                n_open_before
                < n_open[
                    np.minimum(positions + max_key_length, offsets[rows + 1] - k + 1)
                ]
            )
            need = np.where(is_open[positions], _OPEN, is_near)
            hashes = hashes[positions]
            word_indices = positions - offsets[rows]
            yield hashes, build_records(
                _SEED_DTYPE, chunk, rows, need=need, at=word_indices, seed=hashes
            )

    def filter_seeds(seeds):
        need = max_later_need(seeds["seed"], seeds["doc_id"], seeds["need"])
        seeds = seeds.compress(need >= _NEAR)
        need = need[need >= _NEAR]
        needs_match = seeds["need"] >= _NEAR
        earlier, later, repeated = other_document_masks(
            seeds["seed"], seeds["doc_id"], needs_match
        )
        records = np.empty(len(seeds), _DOCUMENT_SEED_DTYPE)
        records["doc_id"], records["version"] = seeds["doc_id"], seeds["version"]
        fields = seeds["at"], seeds["seed"], need == _OPEN, earlier, later, repeated
        for name, values in zip(_SHARED_SEED_DTYPE.names, fields):
            records["shared"][name] = values
        return records.compress((earlier * needs_match | later) != 0)

    seeds = sifted(
        texts,
        generate_seeds,
        filter_seeds,
        _SEED_DTYPE,
        n_words,
        n_words,
        _DOCUMENT_SEED_DTYPE,
    )
    return (
        repartition_into_buckets(seeds, _DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(listagg("shared").alias("seeds"))
    )


def find_shared_keys(
    seeded_docs: DataFrame, config: PassageConfig, n_words: int
) -> DataFrame:
    """Build keys from ``seeds`` and return those that are open in any document after their first.

    A key is ``open`` if it spans an open seed. Only open keys and each key's first document are
    kept, so no keys are generated within ``copies``, the spans found verbatim in an earlier
    document.
    """

    def estimate_key_count(batches):
        """Estimate the key count for partition sizing only. Repeated seeds mostly add duplicates."""
        for chunk in chunks(batches, "seeds"):
            seeds = _unpack_seeds(chunk["seeds"])
            _, first_indices = np.unique(
                (seeds.rows << 32) + seeds.hashes.view("i8"), return_index=True
            )
            key_batches = _generate_seed_pair_keys(
                chunk, seeds, np.sort(first_indices), config, every_holder=False
            )
            yield pa.record_batch(
                {"n_keys": [sum(len(keys) for *_, keys in key_batches)]}
            )

    def generate_keys(batches, partition):
        for keys in _combine_key_batches(
            _generate_key_batches(batches, partition, config, every_holder=False)
        ):
            yield keys["key"].astype(np.uint64), keys

    def filter_keys(keys):
        keys = keys.compress(max_later_need(keys["key"], keys["doc_id"], keys["open"]))
        return keys.compress(keys["open"] | _is_first_document(keys))

    n_keys = (
        seeded_docs.mapInArrow(estimate_key_count, "n_keys long")
        .agg(F.sum("n_keys"))
        .first()[0]
        or 0
    )
    return sifted(
        seeded_docs,
        generate_keys,
        filter_keys,
        _KEY_DTYPE,
        n_keys,
        n_words,
        in_planes=True,
    )


def find_long_keys(
    seeded_docs: DataFrame, config: PassageConfig, shared_keys: DataFrame
) -> DataFrame:
    """Return all occurrences of the ``shared_keys`` still open at full length in a later document.

    Spans only grow, so no other key can be needed. The few Bloom filter false positives drop out in
    the later join. Keys shorter than the minimum source length of a passage are excluded.
    """

    def generate_keys(batches):
        return map(
            as_rows,
            _generate_key_batches(
                batches, HashPartition(0, 1), config, every_holder=True
            ),
        )

    def contains_seed(gap):
        overlap = least(gap["end"], "end") - greatest(gap["start"], "start")
        return overlap >= config.dense_k

    spans = seeded_docs.select(*_DOCUMENT_KEY, "spans").where("spans IS NOT NULL")
    is_open = exists(gaps_between(col("spans"), col("end")), contains_seed)
    query_keys = (
        shared_keys.where(col("open") & (col("length") >= config.min_words))
        .join(spans, _DOCUMENT_KEY, "left")
        .where(col("spans").isNull() | is_open)
        .selectExpr("key", "doc_id AS asker")
        .unionByName(shared_keys.select("key", "doc_id"), allowMissingColumns=True)
        .groupBy("key")
        .agg((F.max("asker") > F.min("doc_id")).alias("is_asked"))
        .where("is_asked")
    )
    key_hash = xxhash64("key").alias("hashed")
    keys = seeded_docs.mapInArrow(generate_keys, dtype_to_schema(_KEY_DTYPE)).select(
        "*", key_hash
    )
    keys = with_candidate_flag(keys, materialize(query_keys.select(key_hash)))
    return materialize(keys.where("suspect").select(*_KEY_DTYPE.names))


def with_first_holder(keys: DataFrame) -> DataFrame:
    """Join each open key that also occurs in an earlier document to its first occurrence."""
    location_cols = (*_DOCUMENT_KEY, "start", "end")
    first_occurrences = materialize(
        keys.groupBy("key")
        .agg(
            F.min(struct(*location_cols)).alias("first"),
            expr("max(if(open, doc_id, NULL)) last_id"),
        )
        .where("last_id > first.doc_id")
        .selectExpr(
            "key", *(f"first.{name} AS source_{name}" for name in location_cols)
        )
    )
    return skew_join(keys.where("open"), first_occurrences, "key").where(
        "doc_id > source_doc_id"
    )


def join_earlier_occurrences(keys: DataFrame, config: PassageConfig) -> DataFrame:
    """Join each open key of at least ``min_words`` words to its occurrences in earlier documents."""
    length = col("length")
    source_keys = keys.where(length >= config.shortest_source).selectExpr(
        "key",
        *(f"{name} AS source_{name}" for name in (*_DOCUMENT_KEY, "start", "end")),
    )
    query_keys = keys.where(col("open") & (length >= config.min_words))
    return skew_join(query_keys, source_keys, "key").where("doc_id > source_doc_id")


def _generate_key_batches(
    batches: Iterable[pa.RecordBatch],
    partition: HashPartition,
    config: PassageConfig,
    every_holder: bool,
) -> Iterator[np.ndarray]:
    """Yield batches of keys. Each key is generated only in the hash partition of its first seed."""
    for chunk in chunks(batches, "seeds"):
        seeds = _unpack_seeds(chunk["seeds"])
        first_indices = partition.places(seeds.hashes)
        for first, last, is_open, keys in _generate_seed_pair_keys(
            chunk, seeds, first_indices, config, every_holder
        ):
            start = seeds.at[first]
            end = seeds.at[last] + config.dense_k
            fields = {
                "row": seeds.rows[first],
                "key": keys.view(np.int64),
                "open": is_open,
            }
            fields |= {"start": start, "end": end, "length": end - start}
            records = _deduplicate_document_keys(
                chunk, fields, seeds.repeated[first] | seeds.repeated[last]
            )
            if every_holder:
                records = records.compress(records["length"] >= config.shortest_source)
            yield records


def _generate_seed_pair_keys(
    documents: pa.RecordBatch,
    seeds: _SeedBatch,
    first_indices: np.ndarray,
    config: PassageConfig,
    every_holder: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (first seed, last seed, is_open, key) for candidate keys starting at ``first_indices``."""
    k = config.dense_k
    positions = seeds.places
    wanted = seeds.wanted
    max_key_length = _max_key_length(config)
    seeds_per_window = config.min_words - k + 1
    next_open = _next_uncovered_position(documents["spans"], positions, k)
    # For each first seed, the earliest allowed position of the key's last seed.
    min_last_positions = positions + config.fewest_seeds - 1
    if not every_holder:
        min_last_positions = np.maximum(
            min_last_positions, _max_span_end(documents["copies"], positions) - k + 1
        )

    def filter_candidate_pairs(first, last):
        if every_holder:
            # A short occurrence still extends the merged span of a key repeated in its document.
            is_long = positions[last] + k - positions[first] >= config.shortest_source
            selected = np.flatnonzero(
                is_long | seeds.repeated[first] | seeds.repeated[last]
            )
            first, last = first[selected], last[selected]
        is_open = next_open[first] <= positions[last]
        earlier, later = (
            masks[first] & masks[last] != 0 for masks in (seeds.earlier, seeds.later)
        )
        selected = np.flatnonzero(earlier & is_open | later)
        return first[selected], last[selected], is_open[selected]

    first = first_indices[first_indices + seeds_per_window <= len(positions)]
    last_positions = positions[first + seeds_per_window - 1]
    first = first[
        (last_positions == positions[first] + seeds_per_window - 1)
        & (last_positions >= min_last_positions[first])
    ]
    first, last, is_open = filter_candidate_pairs(first, first + seeds_per_window - 1)
    yield first, last, is_open, ngram_hashes(seeds.hashes, seeds_per_window)[first]
    # A `wanted` seed pairs with every seed in range; other seeds pair only with `wanted` ones.
    for left, right in (wanted, np.ones_like(wanted)), (~wanted, wanted):
        left = first_indices[left[first_indices]]
        right = np.flatnonzero(right)
        lower = np.searchsorted(positions[right], min_last_positions[left])
        upper = np.searchsorted(
            positions[right], positions[left] + max_key_length - k, "right"
        )
        counts = np.maximum(upper - lower, 0)
        for start, end in _seed_batch_ranges(seeds.rows[left], counts):
            first, last, is_open = filter_candidate_pairs(
                np.repeat(left[start:end], counts[start:end]),
                right[concat_ranges(lower[start:end], counts[start:end])],
            )
            yield first, last, is_open, seeds.hashes[first] << np.uint64(
                32
            ) | seeds.hashes[last]


def _combine_key_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine map-side: yield all open keys, and each covered key's first document per buffer."""

    def keep_first_documents(key_batches):
        keys = np.concatenate([batch.view(np.uint8) for batch in key_batches]).view(
            _KEY_DTYPE
        )
        return keys.compress(_is_first_document(keys))

    covered_batches = []
    for keys in batches:
        yield keys.compress(keys["open"])
        covered_batches.append(keys.compress(~keys["open"]))
        if sum(map(len, covered_batches)) >= KEYS_PER_COMBINE:
            yield keep_first_documents(covered_batches)
            covered_batches = []
    if covered_batches:
        yield keep_first_documents(covered_batches)


def _is_first_document(keys: np.ndarray) -> np.ndarray:
    encoded = pa.array(keys["key"].copy()).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids := keys["doc_id"].copy())
    return doc_ids == min_doc_ids[group_ids]


def _seed_batch_ranges(
    rows: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield one seed range per key batch. A document's split points do not depend on other rows."""
    key_offsets = lengths_to_offsets(counts)
    batch_ids = (
        key_offsets[:-1] - key_offsets[np.searchsorted(rows, rows)]
    ) // KEYS_PER_BATCH
    boundaries = np.flatnonzero(
        np.diff((rows << 32) + batch_ids, prepend=-1, append=-1)
    )
    for start, end in chunk_ranges(np.diff(key_offsets[boundaries]), KEYS_PER_BATCH):
        yield boundaries[start], boundaries[end]


def _deduplicate_document_keys(
    documents: pa.RecordBatch, keys: dict[str, np.ndarray], may_repeat: np.ndarray
) -> np.ndarray:
    """Merge a key's duplicates within a document into one record spanning all occurrences."""
    unique_indices = np.flatnonzero(~may_repeat)
    repeated_indices = np.flatnonzero(may_repeat)
    aggregations = {"start": "min", "end": "max", "length": "max"}
    merged = (
        pa.table({name: values[repeated_indices] for name, values in keys.items()})
        .group_by(["row", "key", "open"], use_threads=False)
        .aggregate(list(aggregations.items()))
    )
    agg_columns = {name: f"{name}_{agg}" for name, agg in aggregations.items()}
    fields = {
        name: np.append(
            values[unique_indices], merged[agg_columns.get(name, name)].to_numpy()
        )
        for name, values in keys.items()
    }
    return build_records(_KEY_DTYPE, documents, fields.pop("row"), **fields)


def _max_key_length(config: PassageConfig) -> int:
    return config.min_words + MAX_SEED_DISTANCE + config.dense_k


def _max_span_end(spans: pa.Array, positions: np.ndarray) -> np.ndarray:
    """Return the maximum end of the spans that start at or before each position, or -1 if none."""
    row_offsets = spans.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        row_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    return np.maximum.accumulate(np.append(-1, ends))[
        np.searchsorted(starts, positions, "right")
    ]


def _next_uncovered_position(
    spans: pa.Array, positions: np.ndarray, k: int
) -> np.ndarray:
    """Return the start of the next ``k`` uncovered words. A position's upper 32 bits are its row."""
    starts, ends = [-1], [-1]
    for row, row_spans in enumerate(spans.to_pylist()):
        for span in row_spans or ():
            start = (row << 32) + span["start"] - k + 1
            end = (row << 32) + span["end"]
            if start > ends[-1]:
                starts.append(start)
                ends.append(end)
            ends[-1] = max(ends[-1], end)
    return np.maximum(
        positions, np.array(ends)[np.searchsorted(starts, positions, "right") - 1]
    )
