"""Check behaviour common to all jobs and the command-line interface."""

import inspect

import pyarrow.parquet as pq
import pytest

from tallybank import cli, open_bank
from tests.support.banks import collect_tuples
from tests.support.commands import CREDIT, TRANSACTION_TYPES, post_transaction_command

STANDALONE_JOBS = [
    name
    for name, job in cli.discover_jobs().items()
    if sum(p.default is p.empty for p in inspect.signature(job).parameters.values())
    == 2
]
EMPTY_INPUT_ROW_COUNTS = {
    "run_report_pack": 20,
    "scan_tables": 67,
    "reload_bank_files": 134,
    "register_views": 14,
    "compact_bank": 12,
}


@pytest.fixture(scope="module")
def on_empty_bank(spark, background, empty_dir):
    def run_job(name):
        return cli.discover_jobs()[name](spark, empty_dir).collect()

    return {name: background.submit(run_job, name) for name in STANDALONE_JOBS}


@pytest.mark.parametrize("name", STANDALONE_JOBS)
def test_job_handles_empty_input(on_empty_bank, name):
    assert len(on_empty_bank[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_writes_report_for_given_date(spark, messy_dir, output_dir):
    cli.main(
        [
            "recent_transactions",
            "--input-dir",
            messy_dir,
            "--today",
            "2024-02-01",
            "--result-dir",
            output_dir,
        ]
    )
    assert {str(day) for day in pq.read_table(output_dir)["transaction_date"]} == {
        "2024-01-03"
    }


def test_cli_publishes_changes(spark, make_bank, output_dir, capsys):
    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        accounts=[{}],
        bank_cards=[{}],
        bank_commands=[post_transaction_command(CREDIT, 5)],
    )
    cli.main(
        ["post_transactions", "--input-dir", input_dir, "--output-dir", output_dir]
    )
    assert "15.00" in capsys.readouterr().out
    assert collect_tuples(open_bank(spark, output_dir).accounts, "balance") == [(15,)]


def test_cli_requires_output_dir_for_change_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["post_transactions", "--input-dir", "anywhere"])
    assert "--output-dir" in capsys.readouterr().err
