"""Reports on customers' service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallybank.bank import Bank
from tallybank.functions.dates import days_to_resolve
from tallybank.functions.names import full_name_last_first
from tallybank.policy import SERVICE_STANDARD_DAYS
from tallybank.schema import CLOSED, OPEN


def filter_requests_by_status(bank: Bank, status: str) -> DataFrame:
    return bank.service_requests.where(col("request_status") == status)


def requests_latest_first(bank: Bank, status: str) -> DataFrame:
    """Return requests with the given status, sorted by request date descending."""
    requests = filter_requests_by_status(bank, status)
    return requests.orderBy(desc("date_requested"), desc("request_id"))


def requests_per_customer(bank: Bank) -> DataFrame:
    """Count requests per customer, omitting customers with none.

    Requests with no matching customer are grouped into one row with null names, so the counts sum
    to the table's row count.
    """
    customers = bank.customers.withColumn("known_id", col("customer_id"))
    return (
        bank.service_requests.groupBy("customer_id")
        .count()
        .join(customers, "customer_id", "left")
        .groupBy("known_id", "first_name", "last_name")
        .agg(F.sum("count").alias("request_count"))
        .orderBy(desc("request_count"), "known_id")
        .drop("known_id")
    )


def open_requests_by_branch(bank: Bank) -> DataFrame:
    """Return open requests sorted by branch name."""
    return (
        filter_requests_by_status(bank, OPEN)
        .join(bank.branches, "branch_id")
        .select("request_id", "request_type", "date_requested", "branch_name")
        .orderBy("branch_name", "request_id")
    )


def slow_requests(bank: Bank, standard_days: int = SERVICE_STANDARD_DAYS) -> DataFrame:
    """Return closed requests that took longer than ``standard_days``, with their employee."""
    return (
        filter_requests_by_status(bank, CLOSED)
        .where(days_to_resolve() > standard_days)
        .join(bank.employees, "employee_id")
        .select(
            "request_id",
            "request_type",
            full_name_last_first().alias("employee_name"),
            days_to_resolve().alias("time_to_resolve"),
        )
    )
