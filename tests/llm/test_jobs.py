"""Tests common to the corpus jobs: query plans, recovery from task failures and the CLI."""

import re
import runpy
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from tallybank.llm import jobs
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    collect_row_counts,
    write_table,
)
from tests.support.plans import assert_plan_is_scalable


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    texts = [
        apply_random_edits(generate_text(200, n % 20), n % 3, n) for n in range(40)
    ]
    write_table(directory, "documents", DOCUMENTS_SCHEMA, enumerate(texts))
    write_table(
        directory, "benchmark", "item_id long, text string", [(1, generate_text(20, 3))]
    )
    # Synthetic chat turns.
    turns = [(1, turn, "user", "hello") for turn in range(3)]
    write_table(
        directory,
        "conversations",
        "conv_id long, turn long, role string, text string",
        turns,
    )
    return str(directory)


@pytest.mark.parametrize(
    "job",
    [
        jobs.personal_data,
        jobs.quality_verdicts,
        jobs.benchmark_contamination,
        jobs.formatted_chats,
    ],
)
def test_native_jobs_avoid_python_udfs_and_cartesian_products(
    spark, corpus, monkeypatch, job
):
    dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, path: dfs.append(w._df) or original_parquet(w, path),
    )
    dfs.append(job(spark, corpus))
    for plan in (df._jdf.queryExecution().executedPlan().toString() for df in dfs):
        assert_plan_is_scalable(plan)
        assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)


@pytest.mark.parametrize(
    "job", [jobs.token_shards, jobs.packed_sequences, jobs.copied_passages]
)
def test_results_are_unchanged_when_python_tasks_are_retried(
    spark, corpus, monkeypatch, job
):
    expected = collect_row_counts(job(spark, corpus))
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up failure")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    assert expected and collect_row_counts(job(spark, corpus)) == expected


def test_cli_writes_job_output(spark, corpus, output_dir, monkeypatch):
    arguments = ["packed_sequences", "--input-dir", corpus, "--result-dir", output_dir]
    monkeypatch.setattr(sys, "argv", ["tallybank.llm", *arguments])
    runpy.run_module("tallybank.llm", run_name="__main__")
    assert pq.read_table(output_dir).num_rows == 40
