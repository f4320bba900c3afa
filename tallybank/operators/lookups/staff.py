"""Employee and service request lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallybank.bank import Bank
from tallybank.operators.common.frames import skew_join
from tallybank.operators.lookups.periods import compute_reverse_running_totals
from tallybank.operators.reports.requests import filter_requests_by_status
from tallybank.schema import CLOSED, OPEN


def count_completed_service_requests(bank: Bank, questions: DataFrame) -> DataFrame:
    """Count the requests each ``employee_id`` closed on or after ``date_from`` (0 if none)."""
    closures = filter_requests_by_status(bank, CLOSED).select(
        "employee_id",
        col("date_resolved").alias("day"),
        lit(1).alias("completed_count"),
    )
    queries = questions.withColumn("day", col("date_from"))
    query_keys = queries.select("employee_id", "day")
    counts = compute_reverse_running_totals(
        closures, query_keys, "employee_id", ["completed_count"]
    )
    return (
        skew_join(queries, counts, query_keys.columns, "left")
        .drop("day")
        .fillna(0, "completed_count")
    )


def get_active_service_requests(
    bank: Bank, questions: DataFrame | None = None
) -> DataFrame:
    """Return the open requests at each requested employee's branch (all employees by default)."""
    staff = bank.employees.join(bank.branches, "branch_id").select(
        "employee_id", "branch_id"
    )
    if questions is not None:
        staff = skew_join(questions, staff, "employee_id")
    open_requests = filter_requests_by_status(bank, OPEN).select(
        "branch_id", "request_id", "customer_id", "request_type", "date_requested"
    )
    return skew_join(staff, open_requests, "branch_id").drop("branch_id")


def join_employee_locations(bank: Bank) -> DataFrame:
    """Return each employee with their branch and city names."""
    return bank.employees.join(
        bank.branches.join(bank.cities, "city_id"), "branch_id"
    ).select(
        col("city_name").alias("town_name"),
        "employee_id",
        "last_name",
        "first_name",
        "employee_email",
        "speciality",
        "branch_name",
    )


def get_employees_by_town(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the employees of branches in every city matching ``town_name``."""
    return skew_join(questions, join_employee_locations(bank), "town_name")


def branch_employees(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the full employee records for each ``branch_id``."""
    passthrough_cols = questions.drop("branch_id").columns
    results = skew_join(questions, bank.employees, "branch_id")
    return results.select(*passthrough_cols, *bank.employees.columns)
