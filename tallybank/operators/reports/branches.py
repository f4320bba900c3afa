"""Reports on branches and their staff. A customer belongs to every branch in their city."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, lit

from tallybank.bank import Bank
from tallybank.functions.dates import within_months
from tallybank.functions.money import rounded_mean
from tallybank.functions.names import full_name_first_last, full_name_last_first
from tallybank.operators.reports.accounts import balance_per_city
from tallybank.operators.reports.requests import filter_requests_by_status
from tallybank.schema import CLOSED

CARD_SPECIALIST = "Card Services Specialist"
LOW_RATING = Decimal("3.5")

# Employees with these specialities are not expected to close requests.
BACK_OFFICE_SPECIALITIES = ("Branch Manager", "General Analyst")


def rated_staff(bank: Bank, how: str = "inner") -> DataFrame:
    """Join employees to their rating sum and count; ``how="left"`` keeps unrated employees."""
    ratings = bank.feedback.groupBy("employee_id").agg(
        F.sum("rating").alias("rating_total"), count("*").alias("rating_count")
    )
    return bank.employees.join(ratings, "employee_id", how)


def pooled_rating() -> Column:
    """Return a ``rated_staff`` group's mean rating, weighted by review count, to one decimal."""
    return rounded_mean(F.sum("rating_total"), F.sum("rating_count"), 11, 1)


def customer_local_branches(bank: Bank) -> DataFrame:
    """Join each customer to every branch in their city, sorted by last and first name."""
    return (
        bank.customers.join(bank.branches.select("city_id", "branch_name"), "city_id")
        .orderBy("last_name", "first_name", "customer_id")
        .select(
            full_name_last_first().alias("customer_name"),
            col("branch_name").alias("available_branch"),
        )
    )


def branch_total_balance(bank: Bank) -> DataFrame:
    """Sum the balances in each branch's city by branch name; null if there are no accounts."""
    return (
        bank.branches.join(balance_per_city(bank), "city_id", "left")
        .groupBy("branch_name")
        .agg(F.sum("local_balance").alias("total_balance"))
        .orderBy(desc_nulls_first("total_balance"), "branch_name")
    )


def branches_with_specialist(
    bank: Bank, speciality: str = CARD_SPECIALIST
) -> DataFrame:
    """Return branches with staff of the given speciality, one row per distinct specialist name."""
    return (
        bank.employees.where(col("speciality") == speciality)
        .select("branch_id", full_name_last_first().alias("specialist_name"))
        .distinct()
        .join(bank.branches, "branch_id")
        .select("branch_id", "branch_name", "specialist_name")
    )


def find_best_branches(bank: Bank, top: int = 7) -> DataFrame:
    """Return the top branches by rounded mean staff rating."""
    return (
        rated_staff(bank)
        .groupBy("branch_id")
        .agg(pooled_rating().alias("average_rating"))
        .join(bank.branches, "branch_id")
        .select("branch_id", "branch_name", "average_rating")
        .orderBy(desc("average_rating"), "branch_id")
        .limit(top)
    )


def employee_feedback_summary(bank: Bank) -> DataFrame:
    """Return each reviewed employee's mean rating and review count, highest rating first."""
    mean_rating = rounded_mean(col("rating_total"), col("rating_count"), 12, 2)
    return (
        rated_staff(bank)
        .select(
            "employee_id",
            full_name_first_last().alias("employee_name"),
            mean_rating.alias("average_rating"),
            col("rating_count").alias("feedback_count"),
        )
        .orderBy(desc("average_rating"), "employee_id")
    )


def low_rated_employees(bank: Bank, threshold: Decimal = LOW_RATING) -> DataFrame:
    """Return employees whose unrounded mean rating is at most ``threshold``.

    Employees with the same name and speciality are grouped.
    """
    return (
        rated_staff(bank)
        .groupBy("last_name", "first_name", "speciality")
        .agg(
            pooled_rating().alias("avg_rating"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_total").alias("rating_total"),
        )
        .where(col("rating_total") <= col("rating_count") * lit(threshold))
        .drop("rating_total")
        .orderBy("avg_rating", "last_name", "first_name", "speciality")
    )


def idle_employees(
    bank: Bank,
    today: date,
    months: int = 6,
    exempt: Sequence[str] = BACK_OFFICE_SPECIALITIES,
) -> DataFrame:
    """Return employees who closed no requests in the last ``months`` months.

    Employees with a null or exempt speciality are excluded. If any recently closed request has a
    null ``employee_id``, the result is empty because any employee could have closed it.
    """
    is_recent = within_months("date_resolved", today, months)
    closed_requests = filter_requests_by_status(bank, CLOSED).where(is_recent)
    unassigned_count = (
        closed_requests.where(col("employee_id").isNull()).agg(count("*")).scalar()
    )
    speciality = col("speciality")
    return (
        bank.employees.where(
            speciality.isNotNull() & ~speciality.isin(*exempt) & (unassigned_count == 0)
        )
        .join(
            closed_requests.select("employee_id").distinct(), "employee_id", "left_anti"
        )
        .select("employee_id", "last_name", "first_name")
    )
