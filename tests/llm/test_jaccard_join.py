"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallybank.llm import jobs
from tallybank.llm.count_tree import CountRTree
from tallybank.llm.jaccard_join import (
    TileJoin,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

COLUMNS = "doc_id", "n_shingles", "component_id"


def brute_force_jaccard_join(rows, k=5, threshold_pct=75):
    """Return the ``doc_id``, shingle count, component ID and link count of each row."""
    shingles = []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - k + 1, bool(words)))
        shingles.append({hash(tuple(words[start : start + k])) for start in starts})
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_corpus():
    """Build borderline near-duplicates, a transitive chain, boilerplate and a threshold tie."""
    rng, texts = random.Random(0), []
    for seed, n_words in enumerate([30, 60, 60, 120, 400]):
        texts += [
            apply_random_edits(
                generate_text(n_words, seed), rng.randrange(n_words // 15), n
            )
            for n in range(40)
        ]
    chain_words = generate_text(400, "drift").split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 8)]
    texts += [" ".join(chain_words[:end]) for end in range(20, 400, 12)]
    texts += [
        f"{generate_text(rng.randrange(40), f'own {n}')} {generate_text(60, 'footer')}"
        for n in range(60)
    ]
    texts += [generate_text(n, "tie") for n in (7, 8)] + [
        generate_text(50, f"single {n}") for n in range(20)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_rtree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = rng.poisson(2, (12, 32)).repeat(50, axis=0) + rng.poisson(0.4, (600, 32))
    tree = CountRTree(points)
    for point in points[::7]:
        is_match = 100 * np.minimum(points, point).sum(1) >= 75 * np.maximum(
            points, point
        ).sum(1)
        assert sorted(tree.search(point, 75)) == np.flatnonzero(is_match).tolist()


@pytest.mark.parametrize(
    "settings", [{}, {"tile_shingles": 4096}, {"k": 2, "percent": 50}], ids=str
)
def test_components_match_brute_force(spark, settings):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    expected = brute_force_jaccard_join(
        rows, settings.get("k", 5), settings.get("percent", 75)
    )
    actual = cluster_similar_documents(create_documents_df(spark, rows), **settings)
    assert collect_row_counts(actual, *COLUMNS) == Counter(row[:3] for row in expected)


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    actual = cluster_similar_documents(
        create_documents_df(spark, rows), count_links=True, tile_shingles=4096
    )
    assert collect_row_counts(actual, *COLUMNS, "n_links") == Counter(
        brute_force_jaccard_join(rows)
    )


def test_skips_tile_pairs_within_one_large_component(spark, monkeypatch):
    join_row_counts = []
    original_join = TileJoin._join
    monkeypatch.setattr(
        TileJoin,
        "_join",
        lambda self, df: join_row_counts.append(df.count()) or original_join(self, df),
    )
    rows = [
        (n, apply_random_edits(generate_text(200, "hot"), 1, n)) for n in range(600)
    ]
    actual = cluster_similar_documents(
        create_documents_df(spark, rows), tile_shingles=16 * 512
    )
    assert collect_row_counts(actual, "component_id") == {(0,): 600}
    assert sum(join_row_counts) < 700


def test_deduplication_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows()
    duplicates = [rows[5], rows[6], rows[9]]
    expected = Counter(rows) - Counter(duplicates)
    assert collect_row_counts(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == collect_row_counts(create_documents_df(spark, expected.elements()))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_jaccard_join(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(jobs.near_duplicate_groups(spark, sample_dir)) == Counter(
        r[:3] for r in expected
    )
