"""The bank for SQL users: its tables and views by name, and its lookups as functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybank.bank import Bank
from tallybank.functions.dates import FIRST_OF_MONTH
from tallybank.operators.common.ownership import join_card_owners
from tallybank.operators.lookups.customers import document_holders
from tallybank.operators.lookups.staff import (
    get_active_service_requests,
    join_employee_locations,
)
from tallybank.operators.reports.branches import (
    employee_feedback_summary,
    find_best_branches,
)
from tallybank.operators.reports.requests import filter_requests_by_status
from tallybank.operators.reports.transactions import top_customers, transaction_history
from tallybank.schema import CLOSED, TABLES

VIEWS = {
    "transaction_history": transaction_history,
    "top_customers": top_customers,
    "employee_feedback_summary": employee_feedback_summary,
}

# One customer's cards are broadcast if no customer has more than this many.
MAX_BROADCAST_CARDS = 1_000_000

_CUSTOMER_TRANSACTIONS_SQL = """FROM transactions_by_month
    JOIN (SELECT * FROM card_owners WHERE customer_id = customer) own_cards USING (bank_card_id)"""
_PERIOD_FILTER_SQL = """WHERE month_start BETWEEN trunc({0}, 'month') AND {1}
    AND transaction_date BETWEEN {0} AND {1}"""
_MONTH_START_SQL = FIRST_OF_MONTH.format(year="y", month="m")

# Each function filters one of the views that ``register_functions`` defines.
_SQL_FUNCTIONS = (
    """count_completed_service_requests(employee BIGINT, since DATE) RETURNS BIGINT
       RETURN SELECT count(*) FROM closed_requests
       WHERE employee_id = employee AND date_resolved >= since""",
    f"""count_transactions_by_month_and_year(customer BIGINT, m INT, y INT) RETURNS BIGINT
       RETURN SELECT {{hint}} count(*)
       {_CUSTOMER_TRANSACTIONS_SQL} {_PERIOD_FILTER_SQL.format(_MONTH_START_SQL, f"last_day({_MONTH_START_SQL})")}""",
    f"""calculate_transaction_sum(customer BIGINT, date_from DATE, date_to DATE)
       RETURNS DECIMAL(38, 2)
       RETURN SELECT {{hint}} sum(amount::DECIMAL(28, 2))
       {_CUSTOMER_TRANSACTIONS_SQL} {_PERIOD_FILTER_SQL.format("date_from", "date_to")}""",
    """find_best_branches() RETURNS TABLE RETURN SELECT * FROM best_branches""",
    f"""get_recent_transactions(customer BIGINT) RETURNS TABLE
       RETURN SELECT * FROM (
           SELECT {{hint}} row_number() OVER latest_first AS recency_rank,
                  type_name AS transaction_type, card_number AS bank_card_number,
                  transaction_date, amount, counterpart_card_number
           {_CUSTOMER_TRANSACTIONS_SQL}
           JOIN types_of_transaction USING (transaction_type_id)
           JOIN counterparts USING (counterpart_id)
           WINDOW latest_first AS (ORDER BY transaction_date DESC, transaction_id DESC)
       ) WHERE recency_rank <= 5""",
    """get_active_service_requests(employee BIGINT) RETURNS TABLE
       RETURN SELECT * EXCEPT (employee_id) FROM work_queues WHERE employee_id = employee""",
    """get_employees_by_town(town STRING) RETURNS TABLE
       RETURN SELECT * EXCEPT (town_name) FROM town_staff WHERE town_name = town""",
    """check_customer_registration(document STRING) RETURNS TABLE
       RETURN SELECT customer_id, full_name FROM document_holders
       WHERE document_number = document""",
)


def _create_temp_views(views: dict[str, DataFrame]) -> list[str]:
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)


def register_views(bank: Bank) -> list[str]:
    """Define, or redefine, a temporary view for each table and view, and return their names."""
    return _create_temp_views(
        {name: bank[name] for name in TABLES}
        | {name: view(bank) for name, view in VIEWS.items()}
    )


def register_functions(bank: Bank) -> None:
    """Define, or redefine, the lookups as temporary SQL functions, meant for single calls.

    For example: ``SELECT calculate_transaction_sum(7, DATE '2023-01-01', DATE '2023-03-31')``.
    """
    _create_temp_views(
        {
            "closed_requests": filter_requests_by_status(bank, CLOSED),
            "transactions_by_month": bank.transactions_by_month(),
            "card_owners": join_card_owners(bank),
            "types_of_transaction": bank.transaction_types,
            "counterparts": bank.transaction_counterparts,
            "best_branches": find_best_branches(bank),
            "work_queues": get_active_service_requests(bank),
            "town_staff": join_employee_locations(bank),
            "document_holders": document_holders(bank),
        }
    )
    n_cards = join_card_owners(bank).groupBy("customer_id").count()
    are_few = n_cards.where(col("count") > MAX_BROADCAST_CARDS).isEmpty()
    hint = "/*+ BROADCAST(own_cards) */" if are_few else ""
    for definition in _SQL_FUNCTIONS:
        statement = (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {definition.format(hint=hint)}"
        )
        n_cards.sparkSession.sql(statement)
