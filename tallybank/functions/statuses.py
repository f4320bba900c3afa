"""Consistency rules between account or service request statuses and related columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tallybank.schema import ACCOUNT_STATUSES, CLOSED, OPEN


def card_validity_for_status(status_col: str) -> Column:
    """Return the expected card validity for an account status, or null for an unknown status."""
    status = col(status_col)
    return when(status.isin(*ACCOUNT_STATUSES), status == OPEN)


def incomplete_closure(status_col: str, date_resolved_col: str) -> Column:
    """Check whether a request is closed but missing its employee or resolution date."""
    has_missing_fields = col("employee_id").isNull() | col(date_resolved_col).isNull()
    return (col(status_col) == CLOSED) & has_missing_fields
