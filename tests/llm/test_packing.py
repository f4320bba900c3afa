"""Tests for best-fit packing, using a linear-search reference and document round trips."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallybank.llm import jobs
from tallybank.llm.packing import OpenBins, assemble_sequences, pack_documents
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    bins = OpenBins(12, max_open)
    open_loads = []
    load_by_bin = Counter()
    for length in lengths:
        expected_offset = max(
            (load for load in open_loads if load + length <= 12), default=0
        )
        if expected_offset:
            open_loads.remove(expected_offset)
        if expected_offset + length < 12:
            if len(open_loads) == max_open:
                open_loads.remove(max(open_loads))
            open_loads.append(expected_offset + length)
        bin_id, actual_offset = bins.place(length)
        assert actual_offset == expected_offset == load_by_bin[bin_id]
        assert bins.n_open == len(open_loads)
        load_by_bin[bin_id] += length


def _assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_splits_and_packs_edge_case_rows_without_losing_tokens(
    spark, vocabulary, plain_ids
):
    rows = [
        *make_edge_case_rows(),
        (20, "a" + " a" * 62),
        (21, "a" + " a" * 63),
        (22, "a" + " a" * 126),
    ]
    packed = pack_documents(
        create_documents_df(spark, rows),
        vocabulary,
        64,
        open_bins=2,
        stream_bytes=99_999,
    )
    pieces, expected = packed.collect(), Counter()
    for doc_id, text in rows:
        token_ids = [*plain_ids(text), 2]
        ends = range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, np.array(token_ids[start:end], "<u4").tobytes()
            ] += 1
    assert (
        Counter((p.doc_id, p.piece, p.start, bytes(p.ids)) for p in pieces) == expected
    )
    _assert_gapless(pieces, 64)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :][: 4 * p.length] == p.ids
        for p in pieces
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark, vocabulary):
    rows = [(n, generate_text(n % 40, n)) for n in range(200)]
    dfs = create_documents_df(spark, rows, 1), create_documents_df(spark, rows[::-1], 4)
    first, second = (
        collect_row_counts(pack_documents(df, vocabulary, 64, open_bins=16))
        for df in dfs
    )
    assert first == second


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).isEmpty()


def test_job_padding_overhead_is_under_one_percent_on_sample_data(spark, sample_dir):
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    assert (
        _assert_gapless(pieces, 1024)
        < 1.01 * sum(piece.length for piece in pieces) / 1024
    )
