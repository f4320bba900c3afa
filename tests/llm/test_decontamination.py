"""Tests for spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallybank.llm import jobs, selection
from tallybank.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
    add_conflicting_columns,
)


def _create_benchmark_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)
    )


def reference_similarity(text, item):
    doc_words, item_words = (
        np.array(re.findall(r"\w+", (t or "").lower())) for t in (text, item)
    )
    window = min(len(item_words), 13)
    if window < 6 or len(doc_words) < window:
        return 0
    matches = sliding_window_view(doc_words, window)[:, None] == sliding_window_view(
        item_words, window
    )
    max_matches = matches.sum(axis=2).max()
    return max_matches / window if max_matches >= window - 3 * (window == 13) else 0


def test_seed_masks_tolerate_every_substitution_pattern():
    config = OverlapConfig()
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in config.masks
        for start in range(config.window - len(mask) + 1)
    ]
    for substituted_positions in combinations(
        range(config.window), config.substitutions
    ):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize("oversized", [False, True])
def test_contamination_flags_match_brute_force(
    spark, configure, monkeypatch, oversized
):
    if oversized:
        # Simulate a benchmark that is too large to broadcast and saturates the Bloom filter.
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(selection, "MAX_PAGES", 1)
        monkeypatch.setattr(selection, "PAGE_WORDS", 2)
    rng = random.Random(2)
    items = [generate_text(n, f"item {n}") for n in (4, 7, 13, 14, 30, 50)]
    texts = []
    for n in range(300):
        words = rng.choice(items).split()[rng.choice([0, 0, 1, 9]) :]
        edit_rate = rng.choice([0, 0.1, 0.25, 0.5])
        leaked_text = " ".join(
            "other" if rng.random() < edit_rate else word for word in words
        )
        padding = (
            generate_text(rng.choice([0, 0, 2, 20]), f"{n} {side}") for side in range(2)
        )
        texts.append(f" {leaked_text.upper().replace(' ', ', ', 3)}!\n".join(padding))
    benchmark = _create_benchmark_df(spark, enumerate(items))
    flags = flag_contaminated(create_documents_df(spark, enumerate(texts)), benchmark)
    scores = [[reference_similarity(text, item) for item in items] for text in texts]
    expected = [
        (n, any(row), np.count_nonzero(row), max(row)) for n, row in enumerate(scores)
    ]
    assert collect_row_counts(flags) == Counter(expected)
    assert len({max(row) for row in scores}) == 5


def test_scans_corpus_once_for_large_benchmark(spark):
    items = [generate_text(60, f"item {n}") for n in range(1200)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents = create_documents_df(
        spark, [(1, generate_text(90, "clean")), (2, items[7]), (3, f"See {items[-1]}")]
    )
    overlaps = find_overlaps(
        documents.mapInArrow(count_rows, documents.schema),
        _create_benchmark_df(spark, enumerate(items)),
    )
    assert (
        collect_row_counts(overlaps, "item_id") == {(7,): 1, (1199,): 1}
        and rows_read.value == 3
    )


def test_drops_edge_case_rows_by_text_not_doc_id(spark):
    rows = make_edge_case_rows()
    tail = " ".join(rows[-1][1].split()[-15:])
    second_text = generate_text(60, "second")
    benchmark = _create_benchmark_df(
        spark, [(None, tail), (1, second_text), (1, second_text), (2, None), (3, "")]
    )
    expected_rows = [row for row in rows[:-1] if row[1] != second_text]
    assert collect_row_counts(
        drop_contaminated(create_documents_df(spark, rows), benchmark)
    ) == collect_row_counts(create_documents_df(spark, expected_rows))


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(20, 1))]
    assert flag_contaminated(
        create_documents_df(spark, []), _create_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), _create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_job_flags_only_sample_documents_that_overlap_benchmark(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        n: normalize(text)
        for n, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    flags = jobs.benchmark_contamination(spark, sample_dir).where("contaminated")
    flagged_ids = {row.doc_id for row in flags.collect()}
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(reference_similarity(texts[n], item) for item in items)
        for n in flagged_ids - exact_match_ids
    )
