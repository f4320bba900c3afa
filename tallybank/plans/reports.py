"""Jobs for the twenty standard reports, three views and two service request listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybank.operators.reports import accounts, branches, requests, transactions
from tallybank.policy import BUSINESS_DATE, REPORTING_YEAR
from tallybank.schema import CLOSED, OPEN
from tallybank.sources.snapshots import open_bank


def recent_transactions(
    spark: SparkSession, input_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the past month's transactions with their customer, card and type."""
    return transactions.recent_transactions(open_bank(spark, input_dir), today)


def largest_monthly_withdrawal(
    spark: SparkSession, input_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the customers with the largest single withdrawal in each month of the year."""
    return transactions.largest_monthly_withdrawal(open_bank(spark, input_dir), year)


def least_active_accounts(
    spark: SparkSession, input_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the ten accounts with the lowest nonzero transaction counts in the past 3 months."""
    return transactions.least_active_accounts(open_bank(spark, input_dir), today)


def most_active_customers(
    spark: SparkSession, input_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return the five customers with the most transactions in the past month."""
    return transactions.most_active_customers(open_bank(spark, input_dir), today)


def counterpart_activity(
    spark: SparkSession, input_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Rank counterparty names by transaction count for the year."""
    return transactions.counterpart_activity(open_bank(spark, input_dir), year)


def transactions_by_card_type(
    spark: SparkSession, input_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Count transactions per card type in the past six months."""
    return transactions.transactions_by_card_type(open_bank(spark, input_dir), today)


def internal_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all transactions within the bank, such as top-ups and withdrawals."""
    return transactions.internal_transactions(open_bank(spark, input_dir))


def transaction_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every transaction with its customer, account, type and counterparty."""
    return transactions.transaction_history(open_bank(spark, input_dir))


def top_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers with transactions by their all-time gross turnover."""
    return transactions.top_customers(open_bank(spark, input_dir))


def above_average_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return accounts whose balance is at or above the average, with their owners."""
    return accounts.above_average_balances(open_bank(spark, input_dir))


def accounts_without_card(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return accounts that have no card, with their owners."""
    return accounts.accounts_without_card(open_bank(spark, input_dir))


def balance_by_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average and maximum balance per currency."""
    return accounts.balance_by_currency(open_bank(spark, input_dir))


def frozen_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return frozen accounts with their owners."""
    return accounts.frozen_accounts(open_bank(spark, input_dir))


def longest_standing_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten customer names with the oldest accounts that are still open."""
    return accounts.longest_standing_customers(open_bank(spark, input_dir))


def customer_local_branches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each customer to every branch in their city."""
    return branches.customer_local_branches(open_bank(spark, input_dir))


def branch_total_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total balance of the customers in each branch's city."""
    return branches.branch_total_balance(open_bank(spark, input_dir))


def branches_with_specialist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return branches that have card specialists, with the specialists' names."""
    return branches.branches_with_specialist(open_bank(spark, input_dir))


def find_best_branches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the seven branches with the highest employee ratings."""
    return branches.find_best_branches(open_bank(spark, input_dir))


def employee_feedback_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average rating and review count for each reviewed employee."""
    return branches.employee_feedback_summary(open_bank(spark, input_dir))


def low_rated_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees whose average rating is 3.5 or lower."""
    return branches.low_rated_employees(open_bank(spark, input_dir))


def idle_employees(
    spark: SparkSession, input_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return front-office employees who closed no requests in the past six months."""
    return branches.idle_employees(open_bank(spark, input_dir), today)


def requests_per_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count service requests per customer, omitting customers with none."""
    return requests.requests_per_customer(open_bank(spark, input_dir))


def open_requests_by_branch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all open service requests by branch."""
    return requests.open_requests_by_branch(open_bank(spark, input_dir))


def slow_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return requests that took more than 20 days to close, with the assigned employee."""
    return requests.slow_requests(open_bank(spark, input_dir))


def open_requests_latest_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all open service requests, newest first."""
    return requests.requests_latest_first(open_bank(spark, input_dir), OPEN)


def closed_requests_latest_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all closed service requests, newest first."""
    return requests.requests_latest_first(open_bank(spark, input_dir), CLOSED)
