"""Filter out seeds and keys that occur in only one document, before expanding them into rows.

Most are unique, and there are about as many as there are words. They are therefore shuffled as
packed binary records, bucketed by hash. Buckets are processed in multiple passes, one per hash
partition, so that each pass's shuffle files can be freed in turn.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybank.llm.batches import from_binary, lengths_to_offsets, to_binary
from tallybank.llm.words import ngram_hashes
from tallybank.operators.common.frames import union_all
from tallybank.sources.scratch import materialize

# Each bucket is sorted in memory by one task, so the bucket count scales with the record count.
RECORDS_PER_BUCKET = 250_000
# Byte budget per pass for each word in the corpus. The minimum lets a small corpus run in one pass.
WAVE_BYTES_PER_WORD = 7
SMALLEST_WAVE_BYTES = 128 << 20

_SQL_TYPES = {"bool": "boolean", "int8": "tinyint", "int32": "int", "int64": "long"}


class HashPartition(NamedTuple):
    number: int
    n_waves: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that belong to this partition."""
        return np.flatnonzero(
            hashes.astype(np.uint32) % np.uint32(self.n_waves) == self.number
        )


def build_records(
    record: np.dtype, documents: pa.RecordBatch, row_indices: np.ndarray, **fields
):
    """Build records from ``fields``, taking missing fields from ``documents`` at ``row_indices``."""
    records = np.empty(len(row_indices), record)
    for name in record.names:
        records[name] = (
            fields[name] if name in fields else documents[name].to_numpy()[row_indices]
        )
    return records


def max_later_need(
    keys: np.ndarray, doc_ids: np.ndarray, need: np.ndarray | bool
) -> np.ndarray:
    """Return the maximum ``need`` for each record's key, excluding the key's first document."""
    order = keys.argsort()
    keys, doc_ids, need = (
        keys[order],
        doc_ids[order],
        np.broadcast_to(need, len(keys))[order],
    )
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(starts, append=len(keys))
    is_later = doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(sizes)
    max_need = np.empty_like(need)
    max_need[order] = np.maximum.reduceat(need * is_later, starts).repeat(sizes)
    return max_need


def other_document_masks(
    keys: np.ndarray, doc_ids: np.ndarray, is_probe: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each record, return the earlier documents with its key and the later ones that probe it.

    Both are bitmasks in which each document sets one of 32 bits, so disjoint masks imply disjoint
    sets of documents. The third array flags keys that repeat within the record's own document.
    """
    order = np.lexsort((doc_ids, keys))
    keys, doc_ids = keys[order], doc_ids[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = (keys[1:] != keys[:-1]) | (doc_ids[1:] != doc_ids[:-1])
    starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    group_ids[order] = is_group_start.cumsum() - 1
    hashes = ngram_hashes(doc_ids[starts].view(np.uint64), 1)
    bits = np.uint32(1) << (hashes >> np.uint64(59)).astype(np.uint32)
    keys = keys[starts]
    probe_bits = bits * np.logical_or.reduceat(is_probe[order], starts)
    earlier = _exclusive_prefix_or(keys, bits)
    later = _exclusive_prefix_or(keys[::-1], probe_bits[::-1])[::-1]
    return (
        earlier[group_ids],
        later[group_ids],
        (np.diff(starts, append=len(order)) > 1)[group_ids],
    )


def _exclusive_prefix_or(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the bitwise OR of all preceding ``bits`` with the same key. ``keys`` must be sorted."""
    prefix_or, step = np.zeros_like(bits), 1
    prefix_or[1:] = bits[:-1] * (keys[1:] == keys[:-1])
    while (same_key := keys[step:] == keys[:-step]).any():
        prefix_or[step:] |= prefix_or[:-step] * same_key
        step *= 2
    return prefix_or


def dtype_to_schema(record: np.dtype) -> str:
    """Return the DDL schema of the ``as_rows`` output. Nested records map to binary columns."""
    return ", ".join(
        f"{name} {'binary' if field.names else _SQL_TYPES[field.name]}"
        for name, (field, _) in record.fields.items()
    )


def as_rows(records: np.ndarray) -> pa.RecordBatch:
    def to_column(field):
        if field.dtype.names:
            return to_binary(
                field.view(np.uint8), np.arange(len(field) + 1) * field.itemsize
            )
        return field

    return pa.record_batch(
        {name: to_column(records[name].copy()) for name in records.dtype.names}
    )


def _pack_records(
    records: np.ndarray, offsets: np.ndarray, in_planes: bool
) -> pa.Array:
    if not in_planes:
        return to_binary(records.view(np.uint8), offsets * records.itemsize)
    raw = records.view(np.uint8).reshape(-1, records.itemsize)
    ranges = pairwise(offsets.tolist())
    return pa.array([raw[start:end].tobytes("F") for start, end in ranges], pa.binary())


def _unpack_records(
    packed: pa.ChunkedArray, record: np.dtype, in_planes: bool
) -> np.ndarray:
    if not in_planes:
        return np.concatenate([from_binary(chunk)[0] for chunk in packed.chunks]).view(
            record
        )
    planes = [
        np.frombuffer(blob, np.uint8).reshape(record.itemsize, -1)
        for blob in packed.to_numpy()
    ]
    return np.concatenate(planes, axis=1).T.ravel().view(record)


def sifted(
    documents: DataFrame,
    records_of: Callable[
        [Iterator[pa.RecordBatch], HashPartition],
        Iterator[tuple[np.ndarray, np.ndarray]],
    ],
    keep: Callable[[np.ndarray], np.ndarray],
    record: np.dtype,
    n_records: float,
    n_words: int,
    kept_record: np.dtype | None = None,
    in_planes: bool = False,
) -> DataFrame:
    """Bucket records by hash, filter each bucket with ``keep`` and materialize the result.

    ``records_of`` yields the hashes and records of one hash partition; ``n_records`` estimates the
    total across all partitions. ``keep`` may convert records to the ``kept_record`` dtype.
    ``in_planes`` serializes by byte plane (every record's first byte, then every second byte, and
    so on), which compresses better but adds Python overhead for each packed value.
    """
    bytes_per_pass = max(n_words * WAVE_BYTES_PER_WORD, SMALLEST_WAVE_BYTES)
    n_passes = max(math.ceil(n_records * record.itemsize / bytes_per_pass), 1)
    n_buckets = max(
        math.ceil(n_records / n_passes / RECORDS_PER_BUCKET),
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = dtype_to_schema(record if kept_record is None else kept_record)

    def filter_bucket(bucket):
        return pa.table(
            as_rows(keep(_unpack_records(bucket["records"], record, in_planes)))
        )

    def run_pass(partition: HashPartition) -> DataFrame:
        def bucket_records(batches):
            for hashes, records in records_of(batches, partition):
                rehashed = ngram_hashes(hashes, 1).astype(np.uint32)
                buckets = (rehashed % np.uint32(n_buckets)).astype(
                    np.min_scalar_type(n_buckets)
                )
                sizes = np.bincount(buckets)
                nonempty_buckets = np.flatnonzero(sizes)
                sorted_records = records.take(buckets.argsort(kind="stable"))
                packed = _pack_records(
                    sorted_records,
                    lengths_to_offsets(sizes[nonempty_buckets]),
                    in_planes,
                )
                yield pa.record_batch({"bucket": nonempty_buckets, "records": packed})

        bucketed = documents.mapInArrow(bucket_records, "bucket long, records binary")
        return materialize(
            bucketed.groupBy("bucket").applyInArrow(filter_bucket, schema)
        )

    return union_all(
        run_pass(HashPartition(index, n_passes)) for index in range(n_passes)
    )
