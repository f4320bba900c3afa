"""Replayed commands see rows created by earlier commands, however the journal is split."""

import random

import pytest

from tallybank import open_snapshot
from tallybank.operators.changes import replay
from tallybank.plans import changes
from tests.support.banks import collect_tuples, write_bank, write_rows
from tests.support.commands import (
    CREDIT,
    TRANSACTION_TYPES,
    make_command,
    issue_card_command,
    load,
    post_transaction_command,
)
from tests.support.one_by_one import ReferenceModel
from tests.support.outcomes import assert_same_outcomes, assert_same_tables

TWO_BRANCHES = {
    "cities": [{}],
    "branches": [{}, {}],
    "employees": [{}],
    "customers": [{}],
    "accounts": [{}],
    "transaction_types": TRANSACTION_TYPES,
}


def open_request_command(branch_id, customer_id=1):
    return make_command(
        "open_request",
        customer_id=customer_id,
        branch_id=branch_id,
        value_date="2023-12-20",
    )


def update(request_id, employee_id, status="Closed"):
    arguments = {
        "employee_id": employee_id,
        "new_status": status,
        "value_date": "2023-12-21",
    }
    return make_command("update_request", request_id=request_id, **arguments)


# Each entry is (command, expected rejection reason, expected ID of the inserted row).
REPLAY_SCENARIO = [
    (issue_card_command(1, "n"), None, 1),
    (open_request_command(1), None, 1),
    (open_request_command(2), None, 2),
    (make_command("delete_branch", branch_id=2), None, None),
    (post_transaction_command(CREDIT, 5), None, 1),
    (make_command("assign_request", request_id=1, employee_id=1), None, None),
    (open_request_command(1), None, 3),
    (update(2, 1), "request_not_found", None),
    (update(4, 1), "request_not_found", None),
    (update(3, 1), None, None),
    (make_command("add_feedback", document_number="i1", rating=5), None, 1),
    (load("feedback"), "duplicate_key", None),
    (load("card_transactions", counterpart_id=None), "duplicate_key", None),
    (load("card_transactions", transaction_id=7, counterpart_id=None), None, 7),
    (load("service_requests", request_id=3), "duplicate_key", None),
    (load("bank_cards"), "duplicate_key", None),
    (post_transaction_command(CREDIT, 5), None, 8),
]


def generate_high_churn_bank():
    """Generate a bank whose journal repeatedly creates, uses, deletes and recreates a few keys."""
    rng = random.Random(11)

    def random_id(max_id):
        return rng.randint(1, max_id)

    def random_command(n):
        request_id = max(n // 5 - rng.randrange(-1, 4), 1)
        person_ids = {"customer_id": random_id(8), "employee_id": random_id(8)}
        return rng.choice(
            [
                *[open_request_command(random_id(6), random_id(8))] * 3,
                update(
                    request_id, random_id(8), rng.choice(["Open", "Closed", "Closed"])
                ),
                make_command(
                    "assign_request", request_id=request_id, employee_id=random_id(8)
                ),
                *[
                    make_command(
                        "add_feedback", document_number=f"i{random_id(8)}", rating=3
                    )
                ]
                * 2,
                make_command("delete_branch", branch_id=random_id(6)),
                make_command("delete_customer", customer_id=random_id(8)),
                load(
                    "customers",
                    customer_id=random_id(8),
                    identification_code_number=f"i{random_id(8)}",
                ),
                load("branches", branch_id=random_id(6)),
                load("employees", employee_id=random_id(8), branch_id=random_id(6)),
                load(
                    "service_requests",
                    request_id=request_id,
                    branch_id=random_id(6),
                    **person_ids,
                ),
                load("feedback", feedback_id=random_id(n // 6 + 1), **person_ids),
            ]
        )

    return {
        "cities": [{}],
        "branches": [{}] * 6,
        "employees": [{"branch_id": n} for n in range(1, 7)],
        "customers": [{}] * 6,
        "bank_commands": [random_command(n) for n in range(120)],
    }


@pytest.fixture(scope="module")
def replays(spark, background, tmp_path_factory):
    """Replay cases concurrently, each in one or more runs, as futures of (outcomes, bank, output)."""

    def run_replay(base_dir, tables, end_offsets):
        bank = write_bank(base_dir / "bank", **tables)
        for end in end_offsets:
            journal = base_dir / f"{end}.parquet"
            write_rows(journal, "bank_commands", tables["bank_commands"][:end])
            outcomes = changes.apply_command_journal(
                spark, bank, base_dir / "output", journal
            )
        return outcomes, bank, base_dir / "output"

    scenario = TWO_BRANCHES | {
        "bank_commands": [command for command, *_ in REPLAY_SCENARIO]
    }
    cases = {
        "whole": (scenario, [None]),
        "cut": (scenario, [4, None]),
        "tangled": (generate_high_churn_bank(), [None]),
    }
    return {
        name: background.submit(run_replay, tmp_path_factory.mktemp(name), *case)
        for name, case in cases.items()
    }


@pytest.mark.parametrize("case", ["whole", "cut"])
def test_inserted_rows_are_immediately_visible_and_ids_are_not_reused(replays, case):
    outcomes, _, _ = replays[case].result()
    assert collect_tuples(outcomes.orderBy("seq"), "reason", "row_id") == [
        step[1:] for step in REPLAY_SCENARIO
    ]


@pytest.mark.parametrize("case", ["whole", "cut", "tangled"])
def test_outcomes_ids_and_tables_match_reference_model(spark, replays, case):
    outcomes, bank, output_dir = replays[case].result()
    model = ReferenceModel(bank, real_ids=True)
    assert_same_outcomes(outcomes, model.run(model.commands(*replay.KINDS)))
    assert_same_tables(open_snapshot(spark, output_dir), model, bank)


def test_request_ids_are_not_reused_after_branch_deletion(spark, make_bank, output_dir):
    commands = [make_command("delete_branch", branch_id=2), open_request_command(1)]
    requests = [{"branch_id": 2, "employee_id": None}]
    bank = make_bank(**TWO_BRANCHES, service_requests=requests, bank_commands=commands)
    changes.delete_branches(spark, bank, output_dir)
    assert collect_tuples(
        changes.append_service_requests(spark, bank, output_dir), "request_id"
    ) == [(2,)]


def test_later_passes_reevaluate_only_commands_affected_by_deletion(
    spark, make_bank, monkeypatch
):
    commands = [
        *[open_request_command(1)] * 20,
        make_command("delete_branch", branch_id=2),
        open_request_command(2),
        update(21, 1),
    ]
    reevaluated = []
    original_affected = replay.affected_commands

    def spy_affected_commands(*args):
        reevaluated.append(sorted(collect_tuples(affected := original_affected(*args))))
        return affected

    monkeypatch.setattr(replay, "affected_commands", spy_affected_commands)
    outcomes = changes.apply_command_journal(
        spark, make_bank(**TWO_BRANCHES, bank_commands=commands)
    )
    assert (
        reevaluated
        == [[(22,), (23,)]]
        == [sorted(collect_tuples(outcomes.where("NOT accepted"), "seq"))]
    )


def test_passes_reuse_dependency_table_and_exclude_ledger_commands(
    spark, make_bank, monkeypatch
):
    commands = [
        make_command("delete_branch", branch_id=2),
        load("branches", branch_id=2),
        make_command("delete_branch", branch_id=2),
        open_request_command(2),
        open_request_command(1),
        issue_card_command(1, "n"),
        post_transaction_command(CREDIT, 5),
    ]
    dependency_dfs = []
    dependent_seqs = set()
    context_kinds = set()
    original_affected = replay.affected_commands
    original_decide = replay._ReplayContext.decide_deletions

    def spy_affected_commands(dependency_df, *args):
        dependency_dfs.append(dependency_df)
        dependent_seqs.update(collect_tuples(dependency_df.dropna(subset="seq"), "seq"))
        return original_affected(dependency_df, *args)

    def spy_decide_deletions(self, *args):
        context_kinds.update(collect_tuples(self.commands, "kind"))
        assert context_kinds == {("delete_branch",)}
        return original_decide(self, *args)

    monkeypatch.setattr(replay, "affected_commands", spy_affected_commands)
    monkeypatch.setattr(replay._ReplayContext, "decide_deletions", spy_decide_deletions)
    outcomes = changes.apply_command_journal(
        spark, make_bank(**TWO_BRANCHES, bank_commands=commands)
    )
    assert collect_tuples(outcomes.where("NOT accepted"), "seq", "reason") == [
        (4, "branch_not_found")
    ]
    assert (
        len(dependency_dfs) == 2
        and dependency_dfs[0] is dependency_dfs[1]
        and dependent_seqs == {(2,), (4,)}
    )
