"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Pieces are hash-partitioned into independent streams, whose number scales with the corpus size. Each
stream's packer tracks only the free space of its open bins, not their contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallybank.llm.batches import chunks, from_binary, to_binary
from tallybank.llm.tokenizing import Vocabulary, tokenize

_PLACEMENT_SCHEMA = """doc_id long, piece int, start long, length long,
             sequence_id long, offset long, ids binary"""


class OpenBins:
    """A pool of at most ``max_open`` open bins, indexed by free space.

    Bit ``f`` of the ``in_use`` bitmask is set if some bin has exactly ``f`` free slots, so finding
    either the best fit or the fullest bin is a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self.in_use = self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting open bin or a new one; return the bin ID and offset."""
        if fit_mask := self.in_use >> length << length:
            bin_id, free = self._take_fullest(fit_mask)
        else:
            bin_id, free = self.n_bins, self.capacity
            self.n_bins += 1
        if free > length:
            if self.n_open == self.max_open:
                self._take_fullest(self.in_use)
            self.by_free_space[free - length].append(bin_id)
            self.in_use |= 1 << (free - length)
            self.n_open += 1
        return bin_id, self.capacity - free

    def _take_fullest(self, mask: int) -> tuple[int, int]:
        free = (mask & -mask).bit_length() - 1
        bin_id = self.by_free_space[free].pop()
        if not self.by_free_space[free]:
            self.in_use ^= 1 << free
        self.n_open -= 1
        return bin_id, free


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    end_id: int = 2,
    open_bins: int = 8192,
    stream_bytes: int = 48 << 20,
) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. Returns one row per piece, with ``doc_id``, ``piece``, ``start`` (within
    the document), ``length``, ``sequence_id``, ``offset`` (within the sequence) and ``ids``
    (little-endian uint32).

    Each stream is a partition covering about ``stream_bytes`` of text. It is processed in groups of
    about ``open_bins`` documents, longest piece first, so that short pieces arrive while the bins
    they fit are still open. Ties are broken by content hash, so the output is deterministic across
    task retries and input partitionings.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text
    is encoded as just ``end_id``. Empty input returns no rows. Other columns are ignored.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be positive")
    n_documents, n_bytes = documents.select(
        count("*"), F.sum(octet_length("text"))
    ).first()
    n_streams = (n_documents + (n_bytes or 0)) // stream_bytes + 1
    n_groups = n_documents // (n_streams * open_bins) + 1
    dtype = vocabulary.dtype

    def pack_partition(batches):
        bins = OpenBins(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << 32
        for chunk in chunks(batches, "ids"):
            placements = np.array(
                [bins.place(n) for n in chunk["length"].to_pylist()], np.int64
            )
            ids, offsets = from_binary(chunk["ids"], dtype)
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "piece", "start", "length")}
                | {
                    "sequence_id": base_sequence_id + placements[:, 0],
                    "offset": placements[:, 1].copy(),
                    "ids": to_binary(ids.astype("<u4"), offsets),
                }
            )

    pieces = _split_into_pieces(
        tokenize(documents, vocabulary, end_id), capacity, dtype.itemsize
    )
    return (
        pieces.withColumn("lot", xxhash64("doc_id", "piece", "ids"))
        .repartition(n_streams, "lot")
        .sortWithinPartitions(pmod("lot", lit(n_groups)), desc("length"), "lot")
        .mapInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def _split_into_pieces(tokens: DataFrame, capacity: int, id_bytes: int) -> DataFrame:
    return (
        tokens.selectExpr("*", f"octet_length(ids) DIV {id_bytes} AS n")
        .selectExpr("*", f"(n - 1) % {capacity} + 1 AS head")
        .selectExpr("*", f"explode(sequence(0, int((n - 1) DIV {capacity}))) AS piece")
        .selectExpr(
            "doc_id",
            "piece",
            f"if(piece = 0, 0, head + (piece - 1L) * {capacity}) AS start",
            f"if(piece = 0, head, {capacity}) AS length",
            "ids",
        )
        .withColumn(
            "ids", expr(f"substring(ids, start * {id_bytes} + 1, length * {id_bytes})")
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
