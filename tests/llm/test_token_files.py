"""Test tokenization, Huffman coding and the shard write/read round trip."""

import heapq
import os
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybank.llm import jobs, tokenizing
from tallybank.llm.batches import lengths_to_offsets
from tallybank.llm.huffman import CanonicalCode, code_lengths
from tallybank.llm.token_files import ShardReader, read_token_files, write_token_files
from tallybank.llm.tokenizing import Vocabulary, WordEncoder, tokenize
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "a",
    "The",
    "é",
    "'s",
    "'",
    "7",
    ".",
    "😀",
    "<|endoftext|>",
]


def _pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def word_encoder(vocabulary):
    return WordEncoder(Tokenizer.from_str(vocabulary.definition))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, plain_ids, texts):
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_word_cache_eviction_does_not_change_encoding(
    word_encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100)
    for text in (generate_text(200, seed) for seed in range(3)):
        assert word_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "Some  WORDS, é"
    expected = (
        Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    row = tokenize(create_documents_df(spark, [(1, text)]), vocabulary, 7).first()
    assert np.frombuffer(row.ids, vocabulary.dtype).tolist() == [*expected, 7]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    codes = product(range(1, max_length + 1), repeat=len(counts))
    min_cost = min(
        np.dot(c, counts) for c in codes if sum(2.0**-bits for bits in c) <= 1
    )
    lengths = code_lengths(np.array(counts), max_length)
    assert lengths.max() <= max_length and np.dot(lengths, counts) == min_cost


def test_large_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert np.dot(code_lengths(counts, 24), counts) == cost


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1), st.integers(6, 16)
)
def test_symbol_range_decodes_independently_from_checkpoint(rows, max_length):
    symbols = np.concatenate(rows)
    skewed_counts = (np.bincount(symbols, minlength=40) > 0) * 2 ** np.arange(40)
    code = CanonicalCode(code_lengths(skewed_counts, max_length))
    offsets = lengths_to_offsets([len(row) for row in rows])
    data, _, starts = code.encode(symbols, offsets)
    midpoints = (offsets[:-1] + offsets[1:]) // 2
    decoded = code.decode(data, starts[midpoints], offsets[1:] - midpoints)
    assert decoded.tolist() == [
        symbol for row in rows for symbol in row[len(row) // 2 :]
    ]


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = make_edge_case_rows() + [(n, generate_text(300, n)) for n in range(10, 60)]
    shard_dir = tmp_path / "a folder"
    write_token_files(
        create_documents_df(spark, rows),
        shard_dir,
        vocabulary,
        block_tokens=50,
        shard_tokens=30_000,
    )
    (shard_dir / "shard-000000-of-a-lost-task.huff").write_bytes(b"made-up debris")
    stored_rows = sorted(
        read_token_files(spark, shard_dir).collect(), key=lambda row: row.start
    )

    assert len(list(shard_dir.glob("*.huff"))) > 3
    expected = Counter(
        (doc_id, _pack_token_ids([*plain_ids(text), 0])) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


def test_shard_reader_reads_single_document_without_spark(
    spark, vocabulary, plain_ids, output_dir
):
    rows = [(n, generate_text(500, n)) for n in range(5)]
    write_token_files(create_documents_df(spark, rows), output_dir, vocabulary)
    content = next(Path(output_dir).glob("*.huff")).read_bytes()
    assert ShardReader(pa.BufferReader(content)).read(3, 4).tolist() == [
        *plain_ids(rows[3][1]),
        0,
    ]
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(content[:-1]))


def test_empty_input_yields_no_shards(spark, vocabulary, output_dir):
    write_token_files(create_documents_df(spark, []), output_dir, vocabulary)
    assert read_token_files(spark, output_dir).isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample_dir, plain_ids, output_dir):
    expected, token_offset = Counter(), 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*plain_ids(text), 0]
        expected[doc_id, token_offset, len(ids), zlib.crc32(_pack_token_ids(ids))] += 1
        token_offset += len(ids)
    assert (
        collect_row_counts(jobs.token_shards(spark, sample_dir, output_dir)) == expected
    )
    assert (
        sum(path.stat().st_size for path in Path(output_dir).glob("*.huff"))
        < 1.4 * token_offset
    )
