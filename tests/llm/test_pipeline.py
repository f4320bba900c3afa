"""Test the corpus pipeline on documents with one injected defect each. The email is synthetic."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    write_table,
)

CORPUS_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, n_chars long, row string, row_key string, kept string"
)


def _write_corpus(corpus_dir, rows, benchmark_items):
    write_table(corpus_dir, "documents", CORPUS_SCHEMA, rows)
    write_table(
        corpus_dir, "benchmark", "item_id long, text string", enumerate(benchmark_items)
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, plain_ids
):
    benchmark_item = generate_text(30, "item")
    pii_text = f"{generate_text(150, 'contact')} someone@example.org"
    clean_docs = {n: generate_text(150, n) for n in range(60)} | {
        60: generate_text(30_000, 60),
        None: generate_text(99, "no id"),
    }
    defective_docs = [
        (61, None),
        (62, ""),
        (63, generate_text(150, 63).replace(" ", "### ")),
        (64, clean_docs[1]),
        (2, clean_docs[2]),
        (65, apply_random_edits(clean_docs[3], 2, 0)),
        (66, f"{generate_text(100, 66)} {benchmark_item}"),
        (67, pii_text),
    ]
    rows = [
        (*row, "en", None, None, "a", "b", "c")
        for row in [*clean_docs.items(), *defective_docs]
    ]
    chunks = (
        corpus_pipeline.run(spark, _write_corpus(tmp_path, rows, [benchmark_item]))
        .orderBy("piece")
        .collect()
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in chunks:
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    expected_docs = clean_docs | {
        67: pii_text.replace("someone@example.org", "[EMAIL]")
    }
    assert token_ids_by_doc == {
        doc_id: [*plain_ids(text), 2] for doc_id, text in expected_docs.items()
    }


def test_empty_corpus_preserves_schema_until_packing(spark, tmp_path):
    corpus_dir = _write_corpus(tmp_path, [], [])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [
        stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.dtypes for df in stage_dfs[:-1]] == [docs_df.dtypes] * 4
    assert all(df.isEmpty() for df in stage_dfs)
