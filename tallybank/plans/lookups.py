"""Lookup jobs that answer journal queries, returning one or more rows per query ``seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybank.operators.lookups import customers, staff, transactions
from tallybank.sources.journal import select_commands, read_journal
from tallybank.sources.snapshots import open_bank


def _read_queries(
    spark: SparkSession, input_dir: str, journal: str | None, kind: str
) -> DataFrame:
    return select_commands(read_journal(spark, input_dir, journal), kind).drop("kind")


def count_transactions_by_month_and_year(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Count a customer's transactions in a calendar month."""
    queries = _read_queries(spark, input_dir, journal, "ask_count")
    return transactions.count_transactions_by_month_and_year(
        open_bank(spark, input_dir), queries
    )


def calculate_transaction_sum(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Calculate a customer's gross turnover between two dates."""
    queries = _read_queries(spark, input_dir, journal, "ask_sum")
    return transactions.calculate_transaction_sum(open_bank(spark, input_dir), queries)


def card_statement(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Return a card's transactions between two dates."""
    queries = _read_queries(spark, input_dir, journal, "ask_statement")
    statements = transactions.card_statement(open_bank(spark, input_dir), queries)
    return statements.drop("card_id", "date_from", "date_to")


def customers_by_id(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Look up a customer's full record by ID."""
    queries = _read_queries(spark, input_dir, journal, "ask_customer")
    return customers.customers_by_id(open_bank(spark, input_dir), queries)


def check_customer_registration(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Check whether a document number is registered and return the matching customer."""
    queries = _read_queries(spark, input_dir, journal, "ask_document")
    return customers.check_customer_registration(open_bank(spark, input_dir), queries)


def card_balance(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Return the balance of the account linked to a card."""
    queries = _read_queries(spark, input_dir, journal, "ask_balance")
    return customers.card_balance(open_bank(spark, input_dir), queries)


def account_card_status(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Return an account's status and the validity of each of its cards."""
    queries = _read_queries(spark, input_dir, journal, "ask_card_status")
    return customers.account_card_status(open_bank(spark, input_dir), queries)


def count_completed_service_requests(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Count the requests an employee has closed since a given date."""
    queries = _read_queries(spark, input_dir, journal, "ask_completed")
    return staff.count_completed_service_requests(open_bank(spark, input_dir), queries)


def get_employees_by_town(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Return the employees of all branches in a town."""
    queries = _read_queries(spark, input_dir, journal, "ask_town")
    return staff.get_employees_by_town(open_bank(spark, input_dir), queries)


def branch_employees(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Return the full records of a branch's employees."""
    queries = _read_queries(spark, input_dir, journal, "ask_staff")
    return staff.branch_employees(open_bank(spark, input_dir), queries)


def get_recent_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's five latest transactions that have a counterparty."""
    return transactions.get_recent_transactions(open_bank(spark, input_dir))


def get_active_service_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's work queue: the open requests at their branch."""
    return staff.get_active_service_requests(open_bank(spark, input_dir))
