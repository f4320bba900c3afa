"""Test text statistics against pure Python, and outlier detection against NumPy and labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallybank.llm import jobs
from tallybank.llm.outliers import fit_mcd
from tallybank.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_statistics(doc_id, text):
    word_pattern, text = r"[^ \t-\r]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "b ",
        "😀#\n",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    exactly_thirty_percent = (
        f"{generate_text(9, 1)} {generate_text(42, 2)} {generate_text(9, 1)}"
    )
    rows = [
        *enumerate([*texts, "a " * 8, "a " * 9, exactly_thirty_percent], 100),
        *make_edge_case_rows(),
    ]
    verdicts_df = evaluate_quality(create_documents_df(spark, rows))
    assert collect_row_counts(verdicts_df, *BASE_COLUMNS) == Counter(
        reference_statistics(*row) for row in rows
    )
    assert verdicts_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_mcd_is_robust_to_one_third_outliers_and_matches_exact_c_steps(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal(
        [1, 2, 3], [[1, 0.8, 0], [0.8, 1, 0], [0, 0, 2]], 2000
    )
    points = np.vstack([inliers, rng.normal([9, -6, 3], 1, (1000, 3))])
    rows = [(1, x) for x in points.tolist()] + [(2, [5.0, 5.0, 5.0])] * 40
    features_df = (
        spark.createDataFrame(rows, "cohort long, x array<double>").coalesce(2).cache()
    )
    contaminated_fit, constant_fit = sorted(
        fit_mcd(features_df, [0.01] * 3, support=0.6).collect()
    )

    support_points = inliers
    for _ in range(30):
        centered = points - support_points.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(np.cov(support_points.T)), centered
        )
        support_points = points[np.argsort(distances)[:1800]]
    covariance = np.linalg.inv(np.reshape(contaminated_fit.precision, (3, 3)))
    expected_cov = np.cov(support_points.T)
    assert contaminated_fit.centre == pytest.approx(
        support_points.mean(axis=0), abs=0.02
    )
    assert covariance / covariance.trace() == pytest.approx(
        expected_cov / expected_cov.trace(), abs=0.02
    )
    assert contaminated_fit.log_det == pytest.approx(np.linalg.slogdet(covariance)[1])
    assert constant_fit.centre == pytest.approx([5] * 3) and constant_fit.precision[
        0
    ] == pytest.approx(1e4)


def test_outlier_detection_depends_on_source(spark):
    def generate_tabular_text(seed):
        return generate_text(100, seed).replace(" ", " | ")

    rows = [(n, generate_text(100, n), "en", "news") for n in range(120)]
    rows += [(n, generate_tabular_text(n), "en", None) for n in range(120, 160)]
    rows += [
        (200, generate_text(100, 200), "en", "rare"),
        (201, generate_text(100, 201), None, "rare"),
    ]
    outliers = [
        (None, generate_tabular_text(300), "en", "news"),
        (301, generate_text(100, 301), "en", None),
        (0, generate_text(100, 302).upper(), "en", "rare"),
        (303, generate_tabular_text(303), None, "rare"),
        (304, None, "en", "news"),
    ]
    filtered_df = drop_low_quality(
        create_documents_df(spark, rows + rows[:2] + outliers * 2)
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        create_documents_df(spark, rows + rows[:2])
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_falls_back_to_fixed_rules_with_too_few_rows_to_fit(spark, n_rows):
    verdicts_df = evaluate_quality(
        create_documents_df(spark, [(n, generate_text(30, n)) for n in range(n_rows)])
    )
    assert (
        list(collect_row_counts(verdicts_df, "kept", "distance").elements())
        == [(True, None)] * n_rows
    )


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(verdicts_df, *BASE_COLUMNS) == Counter(
        reference_statistics(*row) for row in rows
    )
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        labelled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
