"""Record reviews, attributing each to the employee on the customer's latest closed request."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.dates import within_months
from tallybank.functions.rules import first_failure_reason, violates_constraints
from tallybank.operators.changes.rule import (
    Rule,
    to_outcomes,
    build_insert_edit,
    new_id,
    build_new_rows,
    filter_by_kind,
    with_decision,
)
from tallybank.operators.common.lifetimes import (
    get_lifetime_columns,
    look_up,
    look_up_max,
)
from tallybank.operators.reports.requests import filter_requests_by_status
from tallybank.schema import CLOSED, FEEDBACK
from tallybank.sources.journal import select_commands
from tallybank.sources.scratch import materialize

KIND = "add_feedback"
TABLES = ("customers", "employees", "feedback", "service_requests")

# Number of months after the request date during which a request can be reviewed.
REVIEW_MONTHS = 1


def decide_reviews(bank: Bank, journal: DataFrame, today: date) -> DataFrame:
    # Find the lowest customer id for each code by taking the max of its bitwise complement.
    customer_codes = bank.customers.withColumns(
        {
            "document_number": col("identification_code_number"),
            "complement": bitwise_not("customer_id"),
        }
    )
    reviews = look_up_max(
        select_commands(journal, KIND), customer_codes, "document_number", "complement"
    )
    reviews = reviews.withColumn("customer_id", bitwise_not("complement"))

    closed_requests = filter_requests_by_status(bank, CLOSED).withColumn(
        "latest", struct("date_requested", "request_id", "employee_id")
    )
    if get_lifetime_columns(closed_requests):
        reviews = materialize(reviews)
    reviews = look_up_max(reviews, closed_requests, "customer_id", "latest").select(
        "*", "latest.*"
    )
    reviews = look_up(reviews, bank.employees, "employee_id", "true AS employee_found")

    reason = first_failure_reason(
        customer_not_found=col("customer_id").isNull(),
        no_closed_request=col("request_id").isNull(),
        request_outdated=~within_months("date_requested", today, REVIEW_MONTHS),
        constraint_violation=violates_constraints(FEEDBACK["rating"], "rating")
        | col("employee_found").isNull(),
    )
    return to_outcomes(
        with_decision(reviews, reason),
        value_date=lit(today),
        new_id=new_id(bank, FEEDBACK, journal, KIND),
    )


def review_rows(accepted: DataFrame) -> DataFrame:
    return build_new_rows(
        filter_by_kind(accepted, KIND), FEEDBACK, date_submitted="value_date"
    )


def review_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    return {"feedback": build_insert_edit(review_rows(accepted))}


def add_reviews(today: date) -> Rule:
    """Build the rule for reviews submitted on ``today``."""
    return Rule((KIND,), TABLES, partial(decide_reviews, today=today), review_edits)
