"""Tests for single-query lookups through the Python and SQL APIs."""

import pytest

from tallybank import catalog, open_bank
from tallybank.operators.lookups import customers, staff, transactions
from tallybank.sources.journal import create_lookup_query
from tests.support.banks import collect_tuples, write_bank


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    bank_path = write_bank(
        tmp_path_factory.mktemp("desk"),
        cities=[{"city_name": "Ash"}],
        branches=[{}],
        employees=[{}, {"branch_id": 9}],
        feedback=[{"rating": 4}],
        customers=[{"passport_number": "i2"}, {}],
        accounts=[{}],
        bank_cards=[{}],
        transaction_types=[{}],
        transaction_counterparts=[{}],
        card_transactions=[
            {"transaction_date": f"2023-05-0{day}", "amount": day}
            for day in range(1, 8)
        ]
        + [{"transaction_date": "2023-06-01", "counterpart_id": None}],
        service_requests=[
            {},
            {"request_status": "Closed", "date_resolved": "2023-06-05"},
        ],
    )
    loaded_bank = open_bank(spark, bank_path)
    catalog.register_functions(loaded_bank)
    return loaded_bank


@pytest.mark.parametrize(
    ("lookup", "arguments", "answer"),
    [
        (
            staff.count_completed_service_requests,
            {"employee_id": 1, "date_from": "2023-06-05"},
            1,
        ),
        (
            staff.count_completed_service_requests,
            {"employee_id": 1, "date_from": "2023-06-06"},
            0,
        ),
        *(
            (
                transactions.count_transactions_by_month_and_year,
                {"customer_id": 1, "target_month": month, "target_year": 2023},
                count,
            )
            for month, count in [(5, 7), (13, 0)]
        ),
        *(
            (
                transactions.calculate_transaction_sum,
                {"customer_id": 1, "date_from": start, "date_to": end},
                total,
            )
            for start, end, total in [
                ("2023-05-02", "2023-05-04", 9),
                ("2023-05-04", "2023-05-02", None),
                ("0001-01-01", "9999-12-31", 38),
            ]
        ),
    ],
)
def test_scalar_lookups(spark, bank, lookup, arguments, answer):
    assert [
        row[-1]
        for row in lookup(bank, create_lookup_query(spark, **arguments)).collect()
    ] == [answer]
    sql_call = f"{lookup.__name__}({', '.join(map(repr, arguments.values()))})"
    assert collect_tuples(spark.sql(f"SELECT {sql_call}")) == [(answer,)]


@pytest.mark.parametrize(
    ("lookup", "argument", "value", "column", "answers"),
    [
        (
            transactions.get_recent_transactions,
            "customer_id",
            1,
            "amount",
            [3, 4, 5, 6, 7],
        ),
        (transactions.get_recent_transactions, "customer_id", 2, "amount", []),
        (staff.get_active_service_requests, "employee_id", 1, "request_id", [1]),
        (staff.get_employees_by_town, "town_name", "Ash", "employee_id", [1]),
        (
            customers.check_customer_registration,
            "document_number",
            "i2",
            "customer_id",
            [1],
        ),
    ],
)
def test_table_lookups(spark, bank, lookup, argument, value, column, answers):
    expected = [(answer,) for answer in answers]
    assert (
        sorted(
            collect_tuples(
                lookup(bank, create_lookup_query(spark, **{argument: value})), column
            )
        )
        == expected
    )
    assert (
        sorted(
            collect_tuples(
                spark.sql(f"SELECT * FROM {lookup.__name__}({value!r})"), column
            )
        )
        == expected
    )


def test_best_branches_from_sql(spark, bank):
    assert collect_tuples(spark.sql("SELECT * FROM find_best_branches()")) == [
        (1, "x", 4)
    ]


def test_single_key_predicate_is_pushed_down_to_scan(spark, bank, capsys):
    customers.customers_by_id(bank, create_lookup_query(spark, customer_id=2)).explain(
        "formatted"
    )
    assert "EqualTo(customer_id,2)" in capsys.readouterr().out
