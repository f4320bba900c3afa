"""Tests for report edge cases and sort order."""

from datetime import date
from decimal import Decimal

import pytest

from tallybank.plans import reports
from tests.support.banks import collect_tuples

ONE_CUSTOMER = {
    "customers": [{}],
    "accounts": [{}],
    "bank_cards": [{}],
    "transaction_types": [{}],
}
THREE_CUSTOMERS = {
    "customers": [{}] * 3,
    "accounts": [{"customer_id": n} for n in (1, 2, 3)],
    "bank_cards": [{"account_id": n} for n in (1, 2, 3)],
}


def test_past_month_clamps_to_month_end_and_has_no_upper_bound(spark, make_bank):
    days = ["2023-02-27", "2023-02-28", "2023-04-15"]
    bank = make_bank(
        **ONE_CUSTOMER, card_transactions=[{"transaction_date": day} for day in days]
    )
    recent = reports.recent_transactions(spark, bank, today=date(2023, 3, 31))
    assert sorted(collect_tuples(recent, "transaction_id")) == [(2,), (3,)]


def test_largest_withdrawal_is_per_transaction_keeps_ties_and_ignores_orphans(
    spark, make_bank
):
    withdrawals = [(1, 60), (1, 60), (2, 100), (3, 100), (99, 500)]
    bank = make_bank(
        **THREE_CUSTOMERS,
        transaction_types=[{"type_name": "Withdrawal"}],
        card_transactions=[
            {"bank_card_id": card_id, "amount": amount}
            for card_id, amount in withdrawals
        ],
    )
    assert collect_tuples(
        reports.largest_monthly_withdrawal(spark, bank), "customer_id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize(
    ("balances", "kept"),
    [(["10", "20", "30"], ["20", "30"]), (["0.01", "0.01", "0.02"], ["0.02"])],
)
def test_balances_are_compared_with_the_exact_mean(spark, make_bank, balances, kept):
    bank = make_bank(
        customers=[{}], accounts=[{"balance": balance} for balance in balances]
    )
    actual = sorted(
        collect_tuples(reports.above_average_balances(spark, bank), "balance")
    )
    assert actual == [(Decimal(balance),) for balance in kept]


def test_same_name_customers_merge_only_when_grouped_by_name(spark, make_bank):
    bank = make_bank(
        customers=[{}, {}],
        accounts=[{"customer_id": 1}, {"customer_id": 2}],
        service_requests=[{"customer_id": customer_id} for customer_id in (1, 2, 8, 9)],
    )
    assert collect_tuples(reports.requests_per_customer(spark, bank)) == [
        (None, None, 2),
        ("x", "x", 1),
        ("x", "x", 1),
    ]
    assert reports.longest_standing_customers(spark, bank).count() == 1


def test_least_active_accounts_excludes_accounts_without_transactions(spark, make_bank):
    bank = make_bank(
        **THREE_CUSTOMERS,
        card_transactions=[{"bank_card_id": 2, "transaction_date": "2023-09-30"}],
    )
    assert collect_tuples(reports.least_active_accounts(spark, bank), "account_id") == [
        (2,)
    ]


def test_branch_balance_equals_city_total_and_sorts_nulls_first(spark, make_bank):
    bank = make_bank(
        branches=[
            {"branch_name": "A"},
            {"branch_name": "B"},
            {"branch_name": "C", "city_id": 2},
        ],
        customers=[{}],
        accounts=[{"balance": 100}],
    )
    assert collect_tuples(reports.branch_total_balance(spark, bank)) == [
        ("C", None),
        ("A", 100),
        ("B", 100),
    ]


def test_low_rating_threshold_is_applied_before_rounding(spark, make_bank):
    ratings = [(1, 3), (1, 4)] + [(2, 3)] * 23 + [(2, 4)] * 27
    bank = make_bank(
        employees=[{"last_name": "At"}, {"last_name": "Above"}],
        feedback=[
            {"employee_id": employee_id, "rating": rating}
            for employee_id, rating in ratings
        ],
    )
    assert collect_tuples(
        reports.low_rated_employees(spark, bank), "last_name", "avg_rating"
    ) == [("At", 3.5)]


def test_branch_rating_is_weighted_by_review_count(spark, make_bank):
    feedback = [{"rating": 5}] * 3 + [{"employee_id": 2, "rating": 2}]
    bank = make_bank(branches=[{}], employees=[{}, {}], feedback=feedback)
    assert collect_tuples(
        reports.find_best_branches(spark, bank), "average_rating"
    ) == [(Decimal("4.3"),)]


@pytest.mark.parametrize(("closer", "idle"), [(1, [(2,)]), (None, [])])
def test_idle_employees_is_empty_if_closed_request_has_null_employee(
    spark, make_bank, closer, idle
):
    closed_request = {
        "request_status": "Closed",
        "date_resolved": "2023-06-30",
        "employee_id": closer,
    }
    bank = make_bank(
        employees=[{}, {}, {"speciality": None}], service_requests=[closed_request]
    )
    assert collect_tuples(reports.idle_employees(spark, bank), "employee_id") == idle


def test_slow_request_threshold_is_exclusive(spark, make_bank):
    requests = [
        {"request_status": "Closed", "date_resolved": day}
        for day in ("2023-06-21", "2023-06-22")
    ]
    bank = make_bank(employees=[{}], service_requests=requests)
    assert collect_tuples(reports.slow_requests(spark, bank), "time_to_resolve") == [
        (21,)
    ]


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (reports.top_customers, lambda row: -row.total_transaction_amount),
        (reports.largest_monthly_withdrawal, lambda row: row.transaction_month),
        (reports.requests_per_customer, lambda row: -row.request_count),
        (
            reports.least_active_accounts,
            lambda row: (row.transaction_count, row.account_id),
        ),
        (reports.most_active_customers, lambda row: -row.transaction_count),
        (reports.counterpart_activity, lambda row: -row.total_transactions),
        (reports.transactions_by_card_type, lambda row: -row.total_transactions),
        (reports.balance_by_currency, lambda row: (row.currency is None, row.currency)),
        (reports.open_requests_by_branch, lambda row: row.branch_name),
        (reports.low_rated_employees, lambda row: row.avg_rating),
        (reports.internal_transactions, lambda row: (row.type_name, row.amount)),
        (
            reports.longest_standing_customers,
            lambda row: (row.oldest_opened_date, row.last_name),
        ),
        (reports.employee_feedback_summary, lambda row: -row.average_rating),
        (reports.find_best_branches, lambda row: (-row.average_rating, row.branch_id)),
        (
            reports.closed_requests_latest_first,
            lambda row: -row.date_requested.toordinal(),
        ),
    ],
)
def test_reports_are_sorted_by_expected_key(spark, sample_dir, report, key):
    keys = [key(row) for row in report(spark, sample_dir).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)
