"""Example-based tests for order-dependent change rules."""

from tallybank import open_bank
from tallybank.operators.changes.ledger import POST_TRANSACTIONS
from tallybank.plans import changes
from tallybank.sources.journal import read_journal
from tests.support.banks import collect_rejection_reasons, collect_tuples
from tests.support.commands import (
    CREDIT,
    DEBIT,
    TRANSACTION_TYPES,
    make_command,
    issue_card_command,
    load,
    post_transaction_command,
)

CLOSE_REQUEST_ARGS = {
    "new_status": "Closed",
    "employee_id": 1,
    "value_date": "2023-12-30",
}
FEEDBACK_COMMAND = make_command("add_feedback", document_number="i1", rating=5)


def test_rejected_debit_does_not_block_later_smaller_debit(spark, make_bank):
    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        accounts=[{"balance": 100}],
        bank_cards=[{}],
        bank_commands=[
            post_transaction_command(DEBIT, amount) for amount in (80, 50, 20)
        ],
    )
    updated_bank, outcomes_df = POST_TRANSACTIONS.apply(
        open_bank(spark, input_dir), read_journal(spark, input_dir)
    )
    assert collect_rejection_reasons(outcomes_df) == [None, "insufficient_funds", None]
    assert collect_tuples(updated_bank.accounts, "balance") == [(0,)]
    assert sorted(
        collect_tuples(updated_bank.card_transactions, "transaction_id", "amount")
    ) == [(1, 80), (3, 20)]


def test_card_on_frozen_account_is_invalidated_after_first_posting(spark, make_bank):
    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        accounts=[{"account_status": "Frozen"}],
        bank_cards=[{"validity": None}],
        bank_commands=[post_transaction_command(CREDIT, 1)] * 2,
    )
    assert collect_rejection_reasons(changes.post_transactions(spark, input_dir)) == [
        None,
        "card_invalid",
    ]


def test_ignores_arguments_of_other_command_kinds(spark, make_bank):
    unrelated_args = {"account_id": 2, "balance": 999, "new_status": "Frozen"}
    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        accounts=[{}, {}],
        bank_cards=[{}],
        bank_commands=[
            post_transaction_command(CREDIT, 1) | unrelated_args,
            post_transaction_command(CREDIT, 5)
            | make_command("update_account", account_id=2),
        ],
    )
    closing_df = changes.close_ledger_day(spark, input_dir)
    assert sorted(
        collect_tuples(closing_df, "account_id", "closing_balance", "account_status")
    ) == [
        (1, 11, "Open"),
        (2, 10, "Open"),
    ]


def test_rejected_card_does_not_reserve_account_or_card_number(spark, make_bank):
    card_requests = [(1, "a"), (2, "a"), (2, "b"), (1, "c"), (3, "c"), (4, "d")]
    input_dir = make_bank(
        accounts=[{}] * 4,
        bank_cards=[{"account_id": 4, "validity": False}],
        bank_commands=[issue_card_command(*pair) for pair in card_requests],
    )
    expected = [None, "constraint_violation", None, "card_exists", None, "card_exists"]
    assert collect_rejection_reasons(changes.issue_cards(spark, input_dir)) == expected


def test_branch_deletion_unblocks_only_later_deletions(spark, make_bank):
    input_dir = make_bank(
        branches=[{}] * 3,
        employees=[{"branch_id": 1}, {"branch_id": 2}],
        service_requests=[
            {"branch_id": 2, "employee_id": 1},
            {"branch_id": 3, "employee_id": 2},
        ],
        bank_commands=[
            make_command("delete_branch", branch_id=branch_id)
            for branch_id in (2, 3, 1, 2, 1, 1)
        ],
    )
    expected = [
        "blocked_by_request",
        None,
        "blocked_by_request",
        None,
        None,
        "branch_not_found",
    ]
    assert (
        collect_rejection_reasons(changes.delete_branches(spark, input_dir)) == expected
    )


def test_feedback_window_is_exactly_one_month(spark, make_bank):
    input_dir = make_bank(
        customers=[{}, {}],
        employees=[{}],
        service_requests=[
            {
                "customer_id": 1,
                "request_status": "Closed",
                "date_requested": "2023-11-30",
            },
            {
                "customer_id": 2,
                "request_status": "Closed",
                "date_requested": "2023-11-29",
            },
        ],
        bank_commands=[
            FEEDBACK_COMMAND | {"document_number": number}
            for number in ("i1", "i2", "p1")
        ],
    )
    assert collect_rejection_reasons(changes.add_client_feedback(spark, input_dir)) == [
        None,
        "request_outdated",
        "customer_not_found",
    ]


def test_service_desk_tracks_request_status_across_close_and_reopen(spark, make_bank):
    assign_command = make_command("assign_request", request_id=1, employee_id=1)
    scenario = [
        (FEEDBACK_COMMAND, "no_closed_request"),
        (make_command("update_request", request_id=1, **CLOSE_REQUEST_ARGS), None),
        (assign_command, "request_not_open"),
        (FEEDBACK_COMMAND, None),
        (make_command("update_request", request_id=1, new_status="Open"), None),
        (FEEDBACK_COMMAND, "no_closed_request"),
        (assign_command, None),
    ]
    input_dir = make_bank(
        customers=[{}],
        employees=[{}],
        service_requests=[{"date_requested": "2023-12-20"}],
        bank_commands=[cmd for cmd, _ in scenario],
    )
    assert collect_rejection_reasons(changes.service_desk_day(spark, input_dir)) == [
        reason for _, reason in scenario
    ]


def test_load_accepts_child_row_before_its_parent(spark, make_bank):
    input_dir = make_bank(
        bank_commands=[load("branches", city_id=5), load("cities", city_id=5)]
    )
    assert collect_rejection_reasons(changes.load_bank(spark, input_dir)) == [
        None,
        None,
    ]


def test_replay_rows_are_visible_only_between_insert_and_delete(
    spark, make_bank, output_dir
):
    delete_command = make_command("delete_customer", customer_id=1)
    scenario = [
        (load("branches", branch_id=2, city_id=5), "missing_parent"),
        (load("cities", city_id=5), None),
        (load("customers", email="too early"), "duplicate_key"),
        (
            make_command(
                "open_request", customer_id=1, branch_id=1, value_date="2023-12-01"
            ),
            None,
        ),
        (delete_command, "still_referenced"),
        (make_command("delete_branch", branch_id=1), None),
        (make_command("update_customer", customer_id=1, address="lost"), None),
        (delete_command, None),
        (load("accounts"), "missing_parent"),
        (load("customers", email="second life"), None),
        (load("accounts"), None),
        (issue_card_command(1, "n"), None),
        (make_command("update_account", account_id=1, new_status="Frozen"), None),
        (load("bank_cards", card_id=9), None),
        (delete_command, "still_referenced"),
    ]
    input_dir = make_bank(
        cities=[{}],
        branches=[{}],
        customers=[{}],
        bank_commands=[cmd for cmd, _ in scenario],
    )
    assert collect_rejection_reasons(
        changes.apply_command_journal(spark, input_dir, output_dir)
    ) == [reason for _, reason in scenario]
    updated_bank = open_bank(spark, output_dir)
    assert collect_tuples(updated_bank.customers, "email", "address") == [
        ("second life", "x")
    ]
    assert sorted(collect_tuples(updated_bank.bank_cards, "card_id", "validity")) == [
        (1, False),
        (9, True),
    ]
    assert updated_bank.service_requests.isEmpty()
