"""Summary tables with one row per customer, account or branch.

Each source is aggregated to the output grain before joining, to avoid double counting and join
fan-out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallybank.bank import Bank
from tallybank.functions.dates import days_to_resolve, within_months
from tallybank.functions.money import money_sum, rounded_mean
from tallybank.functions.names import full_name_first_last
from tallybank.operators.common.ownership import activity_per_card, cards
from tallybank.operators.reports.accounts import balance_per_city
from tallybank.operators.reports.branches import pooled_rating, rated_staff
from tallybank.policy import SERVICE_STANDARD_DAYS
from tallybank.schema import CLOSED, OPEN


def _accounts_with_activity(bank: Bank) -> DataFrame:
    """Add the card count and card activity to each account, with nulls if it has no cards."""
    activity = (
        cards(bank)
        .join(activity_per_card(bank.card_transactions), "bank_card_id", "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("card_count"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("turnover").alias("turnover"),
            F.max("last_transaction_date").alias("last_transaction_date"),
        )
    )
    return bank.accounts.join(activity, "account_id", "left")


def customer_overview(bank: Bank) -> DataFrame:
    """Summarize each customer's accounts, cards, transactions, requests and submitted ratings."""
    account_stats = (
        _accounts_with_activity(bank)
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            money_sum("balance").alias("total_balance"),
            F.sum("card_count").alias("card_count"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("turnover").alias("turnover"),
            F.max("last_transaction_date").alias("last_transaction_date"),
        )
    )
    request_stats = bank.service_requests.groupBy("customer_id").agg(
        count("*").alias("request_count"),
        count_if(col("request_status") == OPEN).alias("open_request_count"),
    )
    rating_stats = bank.feedback.groupBy("customer_id").agg(
        rounded_mean(F.sum("rating"), count("rating"), 12, 2).alias("average_rating")
    )
    overview = (
        bank.customers.select(
            "customer_id", full_name_first_last().alias("customer_name")
        )
        .join(account_stats, "customer_id", "left")
        .join(request_stats, "customer_id", "left")
        .join(rating_stats, "customer_id", "left")
    )
    return _fill_null_counts(overview)


def dormant_accounts(bank: Bank, today: date, months: int = 3) -> DataFrame:
    """Return open accounts with no transactions in the last ``months``, including cardless ones."""
    recently_used = within_months("last_transaction_date", today, months).eqNullSafe(
        True
    )
    return _fill_null_counts(
        _accounts_with_activity(bank)
        .where((col("account_status") == OPEN) & ~recently_used)
        .select(
            "account_id",
            "customer_id",
            "balance",
            "card_count",
            "last_transaction_date",
        )
    )


def branch_scorecard(
    bank: Bank, standard_days: int = SERVICE_STANDARD_DAYS
) -> DataFrame:
    """Summarize each branch's staff, workload, resolution time, rating and city-wide balance."""
    staff_stats = (
        rated_staff(bank, "left")
        .groupBy("branch_id")
        .agg(count("*").alias("staff_count"), pooled_rating().alias("average_rating"))
    )
    status = col("request_status")
    resolution_days = when(status == CLOSED, days_to_resolve())
    request_stats = bank.service_requests.groupBy("branch_id").agg(
        count_if(status == OPEN).alias("open_count"),
        count_if(status == CLOSED).alias("closed_count"),
        count_if(resolution_days > standard_days).alias("slow_count"),
        rounded_mean(F.sum(resolution_days), count(resolution_days), 12, 2).alias(
            "mean_days"
        ),
    )
    return _fill_null_counts(
        bank.branches.join(balance_per_city(bank), "city_id", "left")
        .join(staff_stats, "branch_id", "left")
        .join(request_stats, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            "staff_count",
            "open_count",
            "closed_count",
            "slow_count",
            "mean_days",
            "average_rating",
            "local_balance",
        )
    )


def branch_sizes(bank: Bank) -> DataFrame:
    """Count employees and service requests per branch."""
    employee_counts = bank.employees.groupBy("branch_id").agg(
        count("*").alias("employee_count")
    )
    request_counts = bank.service_requests.groupBy("branch_id").agg(
        count("*").alias("request_count")
    )
    return _fill_null_counts(
        bank.branches.select("branch_id", "branch_name")
        .join(employee_counts, "branch_id", "left")
        .join(request_counts, "branch_id", "left")
    )


def _fill_null_counts(summary: DataFrame) -> DataFrame:
    """Replace nulls with 0 in ``*_count`` columns, leaving sums and means null."""
    return summary.fillna(
        0, [name for name in summary.columns if name.endswith("_count")]
    )
