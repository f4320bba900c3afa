"""Read and write token ids as Huffman-encoded binary shards, sorted by ascending ``doc_id``.

All shards share one Huffman code, built from corpus-wide token counts. Each shard is little-endian
and has the following layout:

1. the encoded documents, each starting on a byte boundary;
2. an index with one ``_DOCUMENT_DTYPE`` record per document;
3. the checkpoints: the 64-bit offset of each block's first bit. A block holds up to
   ``block_tokens`` ids from one document and can be decoded independently;
4. the code lengths, one byte per vocabulary id;
5. the trailer (``_TRAILER_FORMAT``), which stores the sizes of the sections above.

A ``manifest`` table in the same directory lists the shards. Each task attempt writes its own file
and Spark commits the manifest last, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, percentile_approx

from tallybank.llm.batches import (
    CHUNK_BYTES,
    chunks,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    chunk_ranges,
    to_binary,
)
from tallybank.llm.huffman import CanonicalCode, code_lengths
from tallybank.llm.tokenizing import (
    Vocabulary,
    select_id_and_text,
    make_batch_tokenizer,
)
from tallybank.sources import filesystem
from tallybank.sources.scratch import materialize, scratch_scope

_MAGIC = b"HUFFTOK1"
# Encoded data size in bytes; document, block and vocabulary counts; tokens per block; magic bytes.
_TRAILER_FORMAT = "<5q8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_MIN_DOC_ID = -(2**63)
_ENCODED_SCHEMA = """doc_id long, first_shard long, last_shard long, n_tokens long,
            bits binary, checkpoints binary"""
_MANIFEST_SCHEMA = "shard int, file string, n_documents long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    max_code_bits: int = 20,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize ``documents`` and write shards of about ``shard_tokens`` ids to a new ``output_dir``.

    Documents are encoded before sorting, so only compressed bytes are shuffled.

    All rows are written, including duplicates. Null or empty text is encoded as just ``end_id``,
    and long text is never truncated. Rows with a null ``doc_id`` sort first; ties on ``doc_id`` are
    ordered by content. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    with scratch_scope(spark):
        tokens, counts = _tokenize_and_count(documents, vocabulary, end_id)
        lengths = code_lengths(counts, max_code_bits)

        def write_partition(batches):
            if (first_batch := next(batches, None)) is not None:
                shard_id = TaskContext.get().partitionId()
                yield _write_shard(
                    chain([first_batch], batches),
                    output_dir,
                    shard_id,
                    lengths,
                    block_tokens,
                )

        bounds = _compute_shard_bounds(tokens, int(counts.sum()) // shard_tokens + 1)
        # Rows whose id matches multiple bounds are distributed across all shards in that range.
        shard_expr = expr(
            "int(first_shard + crc32(bits) % (last_shard - first_shard + 1))"
        )
        manifest = (
            _encode_documents(tokens, vocabulary.dtype, lengths, block_tokens, bounds)
            .repartitionById(len(bounds) + 1, shard_expr)
            .sortWithinPartitions("doc_id", crc32("bits"), "bits")
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        manifest.withColumn("start", start_offset).write.parquet(
            f"{output_dir}/manifest"
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read documents from the shards in ``input_dir``, using one task per shard.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    input_dir = filesystem.qualify_path(spark, input_dir)

    def read_shards(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(f"{input_dir}/{entry['file']}")
            with fs.open_input_file(path) as file:
                reader = ShardReader(file)
                starts = entry["start"] + lengths_to_offsets(reader.index["n_tokens"])
                for start, end in chunk_ranges(reader.index["n_tokens"], CHUNK_BYTES):
                    index = reader.index[start:end]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                index["doc_id"].copy(), mask=~index["has_id"]
                            ),
                            "start": starts[start:end],
                            "n_tokens": index["n_tokens"].copy(),
                            "ids": to_binary(
                                reader.read(start, end),
                                lengths_to_offsets(index["n_tokens"]),
                            ),
                        }
                    )

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    repartitioned = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for the documents in an open shard. Data loaders can use it without Spark."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(trailer_bytes, max(file.size() - trailer_bytes, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        data_size, n_documents, n_blocks, vocab_size, self.block_tokens, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        file.seek(data_size)
        self.index = np.frombuffer(
            file.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        self.checkpoints = np.append(
            np.frombuffer(file.read(n_blocks * 8), "<i8"), data_size * 8
        )
        self.code = CanonicalCode(np.frombuffer(file.read(vocab_size), np.uint8))
        self.first_blocks = lengths_to_offsets(
            -(-self.index["n_tokens"] // self.block_tokens)
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at index positions ``[start, end)``."""
        bit_offsets = self.checkpoints[
            self.first_blocks[start] : self.first_blocks[end] + 1
        ]
        data = self.file.read_at(
            int(bit_offsets[-1] - bit_offsets[0]) // 8, int(bit_offsets[0]) // 8
        )
        offsets = lengths_to_offsets(self.index["n_tokens"][start:end])
        block_starts, _ = _compute_block_layout(offsets, self.block_tokens)
        return self.code.decode(
            data,
            bit_offsets[:-1] - bit_offsets[0],
            np.diff([*block_starts, offsets[-1]]),
        )


def _compute_block_layout(
    offsets: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's starting token offset and the number of blocks per document."""
    n_blocks = -(-np.diff(offsets) // block_tokens)
    return concat_ranges(offsets[:-1], n_blocks, block_tokens), n_blocks


def _tokenize_and_count(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized table of ``ids`` per document and the frequency of each token id.

    Each task appends its counts as a final row, which avoids a second scan of the ids.
    At most one row per vocabulary id is collected to the driver.
    """
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype
    tokenize_batches = make_batch_tokenizer(documents.sparkSession, vocabulary, end_id)

    def tokenize_and_count_batches(batches):
        counts = np.zeros(vocab_size, np.int64)
        schema = None
        for batch in tokenize_batches(batches):
            counts += np.bincount(
                from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
            batch = batch.append_column(
                "counts", pa.nulls(len(batch), pa.list_(pa.int64()))
            )
            schema = batch.schema
            yield batch
        if schema is not None:
            yield pa.RecordBatch.from_pylist([{"counts": counts}], schema)

    output_schema = "doc_id long, ids binary, counts array<long>"
    tokenized = materialize(
        select_id_and_text(documents).mapInArrow(
            tokenize_and_count_batches, output_schema
        )
    )
    partial_counts = tokenized.selectExpr("posexplode(counts) AS (id, n)").where(
        "n > 0"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, total in partial_counts.groupBy("id").sum("n").collect():
        counts[token_id] = total
    return tokenized.where("counts IS NULL").drop("counts"), counts


def _compute_shard_bounds(tokens: DataFrame, n_shards: int) -> np.ndarray:
    """Return the ``doc_id`` boundaries between shards.

    This avoids Spark's range partitioner, which would encode every row just to sample them.
    """
    quantiles = expr(
        f"array({', '.join(f'{(n + 1) / n_shards}D' for n in range(n_shards))})"
    )
    doc_id = coalesce("doc_id", lit(_MIN_DOC_ID))
    bounds = tokens.agg(percentile_approx(doc_id, quantiles, 10 * n_shards)).first()[
        0
    ] or [0]
    return np.array(bounds[:-1], np.int64)


def _encode_documents(
    tokens: DataFrame,
    dtype: np.dtype,
    lengths: np.ndarray,
    block_tokens: int,
    bounds: np.ndarray,
) -> DataFrame:
    """Huffman-encode each document into ``bits``, with its ``checkpoints`` and eligible shard range."""

    def encode_batches(batches):
        code = CanonicalCode(lengths)
        for chunk in chunks(batches, "ids"):
            ids, offsets = from_binary(chunk["ids"], dtype)
            data, byte_offsets, bit_starts = code.encode(ids, offsets)
            block_starts, n_blocks = _compute_block_layout(offsets, block_tokens)
            checkpoints = bit_starts[block_starts] - np.repeat(
                8 * byte_offsets[:-1], n_blocks
            )
            doc_ids = chunk["doc_id"].fill_null(_MIN_DOC_ID).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "first_shard": np.searchsorted(bounds, doc_ids, "left"),
                    "last_shard": np.searchsorted(bounds, doc_ids, "right"),
                    "n_tokens": np.diff(offsets),
                    "bits": to_binary(data, byte_offsets),
                    "checkpoints": to_binary(checkpoints, lengths_to_offsets(n_blocks)),
                }
            )

    return tokens.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    shard_id: int,
    lengths: np.ndarray,
    block_tokens: int,
) -> pa.RecordBatch:
    """Stream encoded documents to a new shard file and return its manifest row."""
    filename = f"shard-{shard_id:06}-{uuid.uuid4().hex}.huff"
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    records, checkpoints, data_size = [], [], 0
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for batch in batches:
            data, byte_offsets = from_binary(batch["bits"])
            relative_checkpoints, block_offsets = from_binary(
                batch["checkpoints"], "<i8"
            )
            doc_bit_offsets = 8 * (data_size + byte_offsets[:-1])
            checkpoints.append(
                relative_checkpoints
                + np.repeat(doc_bit_offsets, np.diff(block_offsets))
            )
            fields = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                batch["n_tokens"],
            )
            records.append(
                np.rec.fromarrays(list(map(np.asarray, fields)), dtype=_DOCUMENT_DTYPE)
            )
            data_size += file.write(data)
        index = np.concatenate(records)
        bit_offsets = np.concatenate(checkpoints).astype("<i8")
        sizes = data_size, len(index), len(bit_offsets), len(lengths), block_tokens
        file.write(index.tobytes() + bit_offsets.tobytes() + lengths.tobytes())
        file.write(struct.pack(_TRAILER_FORMAT, *sizes, _MAGIC))
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [filename],
            "n_documents": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
        }
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )
