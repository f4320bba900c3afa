"""Check each change job's results and published tables against a sequential reference model."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallybank import open_snapshot
from tallybank.cli import discover_jobs
from tallybank.operators.changes import replay
from tallybank.plans import changes
from tallybank.schema import TABLES
from tests.support.banks import to_multiset, read_rows
from tests.support.one_by_one import ReferenceModel
from tests.support.outcomes import assert_same_outcomes, assert_same_tables

# (job, command kinds, generated ID column)
PER_COMMAND_JOBS = [
    (changes.post_transactions, ["post_transaction"], None),
    (changes.issue_cards, ["issue_card"], "card_id"),
    (changes.assign_employee_to_service_request, ["assign_request"], None),
    (changes.close_service_requests, ["update_request"], None),
    (changes.add_client_feedback, ["add_feedback"], "feedback_id"),
    (changes.delete_customers, ["delete_customer"], None),
    (changes.delete_branches, ["delete_branch"], None),
]


@pytest.fixture
def model(bank_dir):
    return ReferenceModel(bank_dir)


@pytest.fixture(scope="module")
def runs(spark, background, sample_dir, messy_dir, tmp_path_factory):
    """Submit every change job on both datasets, starting with the slow replay job.

    Return a mapping of (job, input directory) to (future, output directory).
    """
    submitted = {}
    for job in reversed(
        [job for job in discover_jobs().values() if job.__module__ == changes.__name__]
    ):
        for input_dir in (sample_dir, messy_dir):
            output_dir = tmp_path_factory.mktemp("output")
            submitted[job, input_dir] = (
                background.submit(job, spark, input_dir, output_dir),
                output_dir,
            )
    return submitted


@pytest.fixture
def run(spark, runs, bank_dir, model):
    """Return a helper that runs a job's commands on the model and compares the final tables."""

    def run_and_compare(job, commands):
        future, output_dir = runs[job, bank_dir]
        result = future.result()
        expected = model.run(commands)
        assert_same_tables(open_snapshot(spark, output_dir), model, bank_dir)
        return result, expected

    return run_and_compare


@pytest.mark.parametrize(
    ("job", "kinds", "id_column"),
    PER_COMMAND_JOBS,
    ids=[job.__name__ for job, _, _ in PER_COMMAND_JOBS],
)
def test_command_outcomes_match_model(run, model, job, kinds, id_column):
    result, expected = run(job, model.commands(*kinds))
    assert_same_outcomes(result.drop(id_column) if id_column else result, expected)
    assert len({outcome["reason"] for outcome in expected}) >= 3
    if id_column:
        assert result.where(f"NOT accepted AND {id_column} IS NOT NULL").isEmpty()


def test_replay_outcomes_and_generated_ids_match_model(run, model):
    model.real_ids = True
    assert_same_outcomes(
        *run(changes.apply_command_journal, model.commands(*replay.KINDS))
    )


def test_load_processes_tables_in_schema_order(run, model):
    table_order = defaultdict(
        int, {name: position for position, name in enumerate(TABLES)}
    )
    commands = sorted(
        model.commands("load_row"),
        key=lambda command: table_order[command["target_table"]],
    )
    result, expected = run(changes.load_bank, commands)
    assert_same_outcomes(result, expected)
    assert len({outcome["reason"] for outcome in expected}) == 7


def test_append_service_requests_matches_model(run, model):
    result, expected = run(
        changes.append_service_requests, model.commands("open_request")
    )
    expected_with_dates = [
        outcome | {"date_requested": outcome["value_date"]} for outcome in expected
    ]
    assert_same_outcomes(result.drop("request_id"), expected_with_dates)
    assert result.where("accepted = (request_id IS NULL)").isEmpty()


def test_service_desk_returns_ids_only_for_accepted_commands(run, model):
    commands = model.commands("assign_request", "update_request", "add_feedback")
    result, expected = run(changes.service_desk_day, commands)
    null_ids = {"request_id": None, "employee_id": None}
    assert_same_outcomes(
        result, [row if row["accepted"] else row | null_ids for row in expected]
    )


def test_ledger_day_reconciles_every_account(run, model, bank_dir):
    result, outcomes = run(
        changes.close_ledger_day, model.commands("post_transaction", "update_account")
    )
    account_totals = defaultdict(lambda: [Decimal(0), Decimal(0), 0, 0])
    for posting in (row for row in outcomes if row["kind"] == "post_transaction"):
        totals = account_totals[posting["account_id"]]
        totals[2 if posting["accepted"] else 3] += 1
        if posting["accepted"]:
            is_credit = model.tables["transaction_types"][
                posting["transaction_type_id"]
            ]["is_positive"]
            totals[0 if is_credit else 1] += posting["amount"]
    opening_balances = {
        row["account_id"]: row["balance"] for row in read_rows(bank_dir, "accounts")
    }
    assert to_multiset(result.collect()) == to_multiset(
        (
            key,
            opening_balances[key],
            row["balance"],
            row["account_status"],
            *account_totals[key],
        )
        for key, row in model.tables["accounts"].items()
    )


def test_sync_card_validity_matches_model(run, model):
    result, _ = run(changes.sync_card_validity, model.commands("update_account"))
    expected = []
    for card in model.rows("bank_cards"):
        account = model.tables["accounts"].get(card["account_id"], {})
        account_state = account.get("account_status"), account.get("balance")
        expected.append(
            (card["card_id"], card["account_id"], *account_state, card["validity"])
        )
    assert to_multiset(result.collect()) == to_multiset(expected)


def test_update_customer_contacts_matches_model(run, model):
    result, outcomes = run(
        changes.update_customer_contacts, model.commands("update_customer")
    )
    update_counts = Counter(row["customer_id"] for row in outcomes if row["accepted"])
    assert to_multiset(result.collect()) == to_multiset(
        (key, row["email"], row["address"], update_counts[key])
        for key, row in model.tables["customers"].items()
    )
