"""Test the Bloom filter that lets most rows skip a shuffle."""

from pyspark.sql.functions import col, xxhash64

from tallybank.llm import selection
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    collect_row_counts,
)


def _create_hashed_df(spark, n_rows):
    return spark.range(n_rows).select("id", xxhash64("id").alias("key"))


def test_no_false_negatives_and_few_false_positives(spark):
    keys_df = _create_hashed_df(spark, 50_000).select("key")
    candidates_df = selection.with_candidate_flag(
        _create_hashed_df(spark, 1_050_000), keys_df
    ).where("suspect")
    counts = dict(candidates_df.groupBy(col("id") < 50_000).count().collect())
    assert counts[True] == 50_000 and counts.get(False, 0) < 150


def test_null_key_is_not_a_candidate(spark):
    keys_df = spark.createDataFrame(
        [(None,), (-(2**63),), (0,), (2**63 - 1,)], "key long"
    )
    rows = selection.with_candidate_flag(keys_df, keys_df).collect()
    assert len(rows) == 4 and all(
        is_candidate == (key is not None) for key, is_candidate in rows
    )


def test_saturated_filter_keeps_all_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_PAGES", 1)
    keys_df = _create_hashed_df(spark, 20_000).where("id > 5").select("key")
    filtered_df = selection.exclude_keys(
        create_documents_df(spark, make_edge_case_rows()), xxhash64("doc_id"), keys_df
    )
    expected = [row for row in make_edge_case_rows() if (row[0] or 0) <= 5]
    assert collect_row_counts(filtered_df) == collect_row_counts(
        create_documents_df(spark, expected)
    )
