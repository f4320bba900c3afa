"""Tests for sketches against a brute-force span search, and for excerpts against text slices."""

import random

import numpy as np
import pytest

from tallybank.llm.batches import lengths_to_offsets
from tallybank.llm.excerpts import (
    has_alignable_span,
    probe_sketches,
    build_sketches,
    with_excerpts,
)
from tallybank.sources.scratch import repartition_into_buckets, materialize_buckets
from tests.llm.support import collect_row_counts

DOCUMENT_KEY = ["doc_id", "version"]


def make_ragged_array(rows, dtype):
    return np.array(sum(rows, []), dtype), lengths_to_offsets(
        [len(row) for row in rows]
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(1)
    texts, unrelated_texts = (
        make_ragged_array(
            [[rng.getrandbits(32) for _ in range(n)] for n in (0, 1, 50, 900)],
            np.uint32,
        )
        for _ in range(2)
    )
    sketches = build_sketches(*texts)
    assert (
        probe_sketches(*texts, *sketches).all()
        and probe_sketches(*unrelated_texts, *sketches).mean() < 0.3
    )


@pytest.mark.parametrize("seed", range(20))
def test_has_alignable_span_matches_brute_force(seed):
    rng = random.Random(seed)
    rows = [
        [rng.random() < 0.6 for _ in range(rng.randrange(30))] for _ in range(seed + 1)
    ]
    expected = [
        any(
            5 * row[start:end].count(False) <= end - start
            for start in range(len(row))
            for end in range(start + 10, len(row) + 1)
        )
        for row in rows
    ]
    assert (
        has_alignable_span(*make_ragged_array(rows, bool), 10, 0.8).tolist() == expected
    )


def test_slices_excerpts_by_word_offset_without_shuffling_texts(spark, configure):
    def pack_range(start, end):
        return np.arange(start, end, dtype=np.uint32).tobytes()

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = spark.createDataFrame(
        [(1, 0, pack_range(0, 100)), (2, 0, pack_range(500, 600))],
        "doc_id long, version int, words binary",
    )
    words = materialize_buckets(
        spark, lambda: repartition_into_buckets(texts, DOCUMENT_KEY), DOCUMENT_KEY
    )
    regions = spark.createDataFrame(
        [(2, 0, 1, 0, 2, 20, 42, 60), (2, 0, 1, 0, 70, 98, 1, 99)],
        "doc_id long, version int, source_doc_id long, source_version int, "
        "start int, end int, source_start int, source_end int",
    )
    excerpts = with_excerpts(regions, words, 5)
    assert (
        excerpts._jdf.queryExecution().executedPlan().toString().count("Bucketed: true")
        == 2
    )
    assert collect_row_counts(excerpts, "words", "source") == {
        (pack_range(500, 525), pack_range(37, 65)): 1,
        (pack_range(565, 600), pack_range(0, 100)): 1,
    }
    assert spark.sql("SHOW TABLES LIKE 'scratch_*'").isEmpty()
