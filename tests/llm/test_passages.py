"""Test chaining and alignment against quadratic references, and search on injected passages."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallybank.llm import chaining, dense_seeds, jobs, passages, recurrence
from tallybank.llm.chaining import GAP_COST, score_chains, extend
from tallybank.llm.passages import drop_repeated_passages, find_repeated_passages
from tallybank.llm.recurrence import build_records, max_later_need
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

PASSAGE_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "n_edits",
)


def compute_edit_distances(words, source_words):
    """Return the matrix of edit distances between all prefixes of the two sequences."""
    distances = [list(range(len(source_words) + 1))]
    for i, word in enumerate(words, 1):
        row = [i]
        for j, source_word in enumerate(source_words):
            row.append(
                min(
                    distances[-1][j] + (word != source_word),
                    distances[-1][j + 1] + 1,
                    row[-1] + 1,
                )
            )
        distances.append(row)
    return distances


@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 300), st.integers(1, 20))
    ).map(sorted)
)
def test_fenwick_chaining_matches_brute_force(anchors):
    scores = []
    for pos, source_pos, length in anchors:
        predecessor_scores = [
            score - GAP_COST * (pos - a - n + source_pos - s - n)
            for score, (a, s, n) in zip(scores, anchors)
            if a + n <= pos and s + n <= source_pos
        ]
        scores.append(length + 7 + max([0, *predecessor_scores]))
    assert score_chains(anchors, 8)[0] == pytest.approx(scores)


@given(*[st.lists(st.integers(0, 2), max_size=8)] * 2)
def test_extend_finds_highest_scoring_prefix_pair(words, source):
    distances = compute_edit_distances(words, source)
    i, j, edits = extend(words, source, range(len(words)), range(len(source)), 2)
    scores = [
        (a + b) / 2 - 2 * d
        for a, row in enumerate(distances)
        for b, d in enumerate(row)
    ]
    assert edits == distances[i][j] and (i + j) / 2 - 2 * edits == max(scores)


def test_finds_word_offsets_of_exact_passages_and_drops_them(spark):
    long = generate_text(50, "long")
    short = generate_text(49, "short")
    other = generate_text(70, "other")
    rows = [
        (
            1,
            f"{generate_text(30, 1)} {long} {generate_text(30, 'x')} {short} {generate_text(30, 'y')} {other}",
        ),
        (2, f"{generate_text(10, 2)}\n{long.upper()} {generate_text(25, 3)}"),
        (3, f"{generate_text(20, 4)} {short}"),
        (4, f"{other} {generate_text(20, 5)} {long} {generate_text(20, 6)} {long}"),
    ]
    docs_df = create_documents_df(spark, rows)
    passages_df = find_repeated_passages(docs_df)
    assert set(collect_row_counts(passages_df, *PASSAGE_COLUMNS)) == {
        (2, 1, 10, 60, 30, 80, 0),
        (4, 1, 0, 70, 189, 259, 0),
        (4, 1, 90, 140, 30, 80, 0),
        (4, 1, 160, 210, 30, 80, 0),
    }
    rows[1] = 2, f"{generate_text(10, 2)}\n{generate_text(25, 3)}"
    rows[3] = 4, f"{generate_text(20, 5)} {generate_text(20, 6)} "
    assert collect_row_counts(
        drop_repeated_passages(docs_df, passages_df)
    ) == collect_row_counts(create_documents_df(spark, rows))


def test_finds_edited_passages_with_correct_edit_distance(spark):
    texts = [generate_text(400, n) for n in range(60)]
    for n in range(60):
        edited_copy = apply_random_edits(" ".join(texts[n].split()[100:220]), 6, n)
        texts.append(
            f"{generate_text(50, f'before {n}')} {edited_copy} {generate_text(50, f'after {n}')}"
        )
    actual = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, enumerate(texts))),
        *PASSAGE_COLUMNS,
    )
    assert sorted(row[:2] for row in actual) == [(n + 60, n) for n in range(60)]
    for doc_id, source_doc_id, start, end, source_start, source_end, edits in actual:
        pair = (
            texts[doc_id].split()[start:end],
            texts[source_doc_id].split()[source_start:source_end],
        )
        assert end - start >= 100 and edits == compute_edit_distances(*pair)[-1][-1]


def test_frequent_passage_yields_one_row_per_duplicate(spark):
    rows = [
        (n, f"{generate_text(30, n)} {generate_text(60, 'licence')}")
        for n in range(300)
    ]
    actual = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
    )
    assert actual == {(n, 0): 1 for n in range(1, 300)}


def test_finds_passage_despite_partial_matches_in_earlier_documents(spark):
    words = generate_text(55, "quoted").split()
    rows = [(0, " ".join(words[:49])), (1, " ".join(words[-49:]))]
    rows += [(n, f"{generate_text(30, n)} {' '.join(words)}") for n in range(2, 8)]
    actual = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, rows)), *PASSAGE_COLUMNS
    )
    assert actual == {(n, 2, 30, 85, 30, 85, 0): 1 for n in range(3, 8)}


def replace_words(text, positions, prefix="changed"):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"{prefix}{pos}" if pos in positions else w
        for pos, w in enumerate(text.split())
    )


def test_finds_passages_with_up_to_20_percent_of_words_replaced(spark):
    rng = random.Random(1)
    cases = [(60, rng.sample(range(2, 58), n)) for n in (6, 9, 12) for _ in range(20)]
    cases += [
        (n, range(step - 1, n, step)) for n in (60, 100, 700) for step in (5, 8, 10)
    ]
    cases += [(50, range(3, 40, 4)), (50, range(20, 30)), (100, range(40, 60))]
    over_limit_cases = [(50, range(3, 44, 4)), (50, range(20, 31))]
    texts = []
    for n, (length, positions) in enumerate(cases + over_limit_cases):
        edited_copy = replace_words(generate_text(length, n), positions)
        texts.append(
            f"{generate_text(40, f'above {n}')} {generate_text(length, n)} {generate_text(40, f'below {n}')}"
        )
        texts.append(
            f"{generate_text(30, f'before {n}')} {edited_copy} {generate_text(30, f'after {n}')}"
        )
    actual = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, enumerate(texts))),
        *PASSAGE_COLUMNS,
    )
    assert sorted(row[:2] for row in actual) == [
        (2 * n + 1, 2 * n) for n in range(len(cases))
    ]
    for doc_id, source_doc_id, start, end, source_start, source_end, edits in actual:
        pair = (
            texts[doc_id].split()[start:end],
            texts[source_doc_id].split()[source_start:source_end],
        )
        assert (
            end - start >= 50
            and compute_edit_distances(*pair)[-1][-1] == edits <= (end - start) / 5
        )


def test_finds_edited_passage_when_earlier_documents_share_only_its_seeds(spark):
    passage = generate_text(50, "passage")
    positions = range(6, 44, 4)
    rows = [(n, replace_words(passage, range(6, 43), f"other{n}-")) for n in range(4)]
    rows += [(4, passage), (5, replace_words(passage, positions))]
    actual = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, rows)), *PASSAGE_COLUMNS
    )
    assert actual == {(5, 4, 0, 50, 0, 50, 10): 1}


def test_multi_pass_shuffle_keeps_all_recurring_records(spark, monkeypatch):
    pass_dfs = []
    original_materialize = recurrence.materialize
    monkeypatch.setattr(
        recurrence,
        "materialize",
        lambda df: pass_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(recurrence, "SMALLEST_WAVE_BYTES", 1600)
    record_dtype = np.dtype([("doc_id", "i8"), ("key", "i8")])

    def extract_records(batches, shuffle_pass):
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            yield keys[shuffle_pass.places(keys)], build_records(
                record_dtype, batch, shuffle_pass.places(keys)
            )

    def filter_recurring(records):
        return records[max_later_need(records["key"], records["doc_id"], True)]

    input_df = spark.range(300).selectExpr("id AS doc_id", "id % 250 AS key")
    recurring_df = recurrence.sifted(
        input_df,
        extract_records,
        filter_recurring,
        record_dtype,
        n_records=300,
        n_words=0,
    )
    assert collect_row_counts(recurring_df) == {
        (n, n % 250): 1 for n in range(300) if n % 250 < 50
    }
    assert len(pass_dfs) == 3


def find_uncovered_passages(words, source):
    return list(
        chaining.align_uncovered(words, source, [False] * len(words), 4, 50, 0.8)
    )


def test_repeated_word_runs_avoid_all_pairs_alignment(monkeypatch):
    calls = []
    original_extensions = chaining._extensions
    monkeypatch.setattr(
        chaining,
        "_extensions",
        lambda *args: calls.append(args) or original_extensions(*args),
    )
    assert not find_uncovered_passages([1] * 19 + [2] * 18 + [1] * 19, [1] * 200)
    assert len(calls) < 10


@pytest.mark.parametrize("seed", range(40))
def test_pruning_start_positions_preserves_passages(monkeypatch, seed):
    rng = random.Random(seed)
    words, source = (
        [word for _ in range(8) for word in [rng.randrange(3)] * rng.randrange(1, 20)]
        for _ in range(2)
    )
    actual = find_uncovered_passages(words, source)
    monkeypatch.setattr(chaining, "MAX_TABLE_CELLS", 0)
    assert actual == find_uncovered_passages(words, source)


def test_dissimilar_periodic_texts_avoid_all_pairs_alignment(monkeypatch):
    calls = []
    original_extensions = chaining._extensions

    def spy_extensions(*args):
        calls.append(args)
        assert len(calls) < 800
        return original_extensions(*args)

    monkeypatch.setattr(chaining, "_extensions", spy_extensions)
    pattern = list(range(30))
    variant = [-word if word > 5 and word % 3 == 0 else word for word in pattern]
    assert not find_uncovered_passages(pattern * 40, variant * 40)


@pytest.mark.parametrize("seed", range(20))
def test_failed_start_cache_preserves_passages(monkeypatch, seed):
    rng = random.Random(seed)
    pattern = [rng.randrange(20) for _ in range(rng.randrange(15, 30))]
    variant = pattern[:4] + [word if rng.random() < 0.7 else -1 for word in pattern[4:]]
    words = pattern * 12
    source = variant * 8 + pattern * rng.randrange(3) + variant * 3
    actual = find_uncovered_passages(words, source)
    monkeypatch.setattr(chaining, "STEPS_PER_ROW", np.inf)
    monkeypatch.setattr(chaining._FailedStartCache, "add", lambda *args: None)
    assert actual == find_uncovered_passages(words, source)


@pytest.mark.parametrize("seed", range(40))
def test_pruning_unalignable_words_preserves_passages(seed):
    rng = random.Random(seed)
    words, source = (
        [word for _ in range(n) for word in [rng.randrange(4)] * rng.randrange(1, 45)]
        for n in (10, 4)
    )
    unalignable_mask = ~chaining.alignable_word_mask(
        np.array(words), np.array(source), 50, 0.8
    )
    actual = list(chaining.align_uncovered(words, source, unalignable_mask, 4, 50, 0.8))
    assert actual == find_uncovered_passages(words, source)


def test_first_occurrence_lookup_skips_keys_of_covered_duplicates(spark, monkeypatch):
    doc_ids = set()
    original_lookup = passages.with_first_holder

    def spy_lookup(keys_df):
        doc_ids.update(
            row.doc_id for row in keys_df.select("doc_id").distinct().collect()
        )
        return original_lookup(keys_df)

    monkeypatch.setattr(passages, "with_first_holder", spy_lookup)
    licence = generate_text(60, "licence")
    rows = [(n, licence) for n in range(5)]
    rows += [(5, replace_words(licence, [30])), (6, " ".join(licence.split()[:20]))]
    actual = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
    )
    assert actual == {(n, 0): 1 for n in range(1, 6)} and doc_ids == {0, 6}


def find_pairs_and_count_shuffled_keys(spark, monkeypatch, rows):
    """Return the document pairs that share a passage and the number of keys shuffled."""
    n_keys = spark.sparkContext.accumulator(0)
    original_sifted = dense_seeds.sifted

    def spy_sifted(df, extract_records, filter_records, record_dtype, *args, **kwargs):
        def count_and_filter(records):
            n_keys.add(len(records) * ("key" in record_dtype.names))
            return filter_records(records)

        return original_sifted(
            df, extract_records, count_and_filter, record_dtype, *args, **kwargs
        )

    monkeypatch.setattr(dense_seeds, "sifted", spy_sifted)
    pairs = collect_row_counts(
        find_repeated_passages(create_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
    )
    return pairs, n_keys.value


def test_seeds_scattered_across_documents_produce_few_keys(spark, monkeypatch):
    phrases = [generate_text(4, n) for n in range(400)]
    rows = enumerate([*phrases, " ".join(phrases)])
    pairs, n_keys = find_pairs_and_count_shuffled_keys(spark, monkeypatch, rows)
    assert not pairs and n_keys < 2 * len(phrases)


def test_documents_sharing_only_boilerplate_fetch_no_excerpts(spark, monkeypatch):
    region_counts = []
    original_realign = passages._realigned

    def spy_realign(regions_df, sensitivity):
        region_counts.append(regions_df.count())
        return original_realign(regions_df, sensitivity)

    monkeypatch.setattr(passages, "_realigned", spy_realign)
    rows = [
        (
            n,
            f"{generate_text(10, 'head')} {generate_text(55, n)} {generate_text(10, 'foot')}",
        )
        for n in range(40)
    ]
    assert find_repeated_passages(
        create_documents_df(spark, rows)
    ).isEmpty() and region_counts == [0, 0]


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-20, 20), st.booleans())))
def test_masks_include_earlier_documents_and_later_query_documents(records):
    def compute_masks(rows):
        array = np.array(rows, [("key", "i4"), ("doc_id", "i8"), ("asks", "?")])
        return list(
            zip(
                *recurrence.other_document_masks(
                    array["key"], array["doc_id"], array["asks"]
                )
            )
        )

    bit_by_doc = {
        doc_id: compute_masks([(0, doc_id, True), (0, 99, True)])[1][0]
        for _, doc_id, _ in records
    }
    for (key, doc_id, _), actual in zip(records, compute_masks(records), strict=True):
        occurrences = [
            (other_id, is_query)
            for other_key, other_id, is_query in records
            if other_key == key
        ]
        assert actual == (
            sum(
                {
                    bit_by_doc[other_id]
                    for other_id, _ in occurrences
                    if other_id < doc_id
                }
            ),
            sum(
                {
                    bit_by_doc[other_id]
                    for other_id, is_query in occurrences
                    if other_id > doc_id and is_query
                }
            ),
            sum(other_id == doc_id for other_id, _ in occurrences) > 1,
        )


def test_map_side_combine_keeps_covered_key_only_for_first_document():
    keys = np.zeros(6, dense_seeds._KEY_DTYPE)
    keys["doc_id"], keys["key"], keys["open"][1] = (
        [5, 9, 7, 3, 4, 8],
        [1, 1, 2, 1, 1, 2],
        True,
    )
    combined = np.concatenate(
        list(dense_seeds._combine_key_batches([keys[:3], keys[:0], keys[3:]]))
    )
    assert sorted(combined["doc_id"]) == [3, 7, 9]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows += [
        (10, rows[-1][1]),
        *[(11, generate_text(60, "second"))] * 2,
        (12, "ha " * 500),
        (13, "ha " * 90),
    ]
    assert collect_row_counts(
        find_repeated_passages(create_documents_df(spark, rows)), *PASSAGE_COLUMNS
    ) == {
        (6, 5, 0, 80, 0, 80, 0): 1,
        (10, 9, 0, 60_000, 0, 60_000, 0): 1,
        (11, 7, 0, 60, 0, 60, 0): 1,
        (13, 12, 0, 90, 0, 90, 0): 1,
    }


def test_empty_input_yields_no_passages(spark):
    docs_df = create_documents_df(spark, [])
    assert drop_repeated_passages(docs_df, find_repeated_passages(docs_df)).isEmpty()


def test_job_finds_all_sample_documents_repeating_a_fifty_word_ngram(spark, sample_dir):
    seen_hashes, expected_ids = set(), set()
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        words = text.split()
        ngram_hashes = {
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        }
        if ngram_hashes & seen_hashes:
            expected_ids.add(doc_id)
        seen_hashes |= ngram_hashes
    actual_ids = {
        row.doc_id for row in jobs.copied_passages(spark, sample_dir).collect()
    }
    assert expected_ids <= actual_ids and len(actual_ids) < 1.2 * len(expected_ids)
