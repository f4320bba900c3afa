"""Check that each job with a plain SQL equivalent returns the same columns, types and rows."""

from pathlib import Path

import pytest

from tallybank import operators
from tallybank.cli import discover_jobs
from tallybank.plain_sql import plain_sql
from tests.support.banks import to_multiset, run_sql

STATEMENTS = {
    path.stem: path.parts[-3]
    for path in sorted(Path(operators.__file__).parent.glob("*/sql/*.sql"))
}
JOBS = {name: name for name in STATEMENTS if name in discover_jobs()} | {
    "transaction_history_stream": "transaction_history",
    "monthly_customer_activity_stream": "monthly_customer_activity",
}


@pytest.fixture(scope="module")
def results(spark, background, sample_dir, messy_dir):
    def run_job(job, input_dir):
        return discover_jobs()[job](spark, input_dir).toArrow()

    cases = [(job, input_dir) for input_dir in (sample_dir, messy_dir) for job in JOBS]
    return {case: background.submit(run_job, *case) for case in cases}


def test_every_sql_statement_has_a_job():
    assert set(JOBS.values()) == set(STATEMENTS)


@pytest.mark.parametrize("job", JOBS)
def test_job_output_matches_sql(results, bank_dir, job):
    statement_name = JOBS[job]
    expected = run_sql(bank_dir, plain_sql(STATEMENTS[statement_name], statement_name))
    actual = results[job, bank_dir].result()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
