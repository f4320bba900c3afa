"""Date expressions. Predicates compare against literals to allow Parquet predicate pushdown."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, datediff, lit, trunc

# SQL template for the first day of a month; null if the year or month is out of range.
FIRST_OF_MONTH = (
    "if({month} BETWEEN 1 AND 12 AND {year} BETWEEN -99999 AND 99999, "
    "make_date({year}, {month}, 1), NULL)"
)


def within_months(column: str, today: date, months: int) -> Column:
    """Check whether a date is on or after ``today`` minus ``months``. Future dates also match."""
    return col(column) >= add_months(lit(today), -months)


def in_year(column: str, year: int) -> Column:
    return col(column).between(date(year, 1, 1), date(year, 12, 31))


def month_start(column: str) -> Column:
    return trunc(column, "month").alias("month_start")


def days_to_resolve() -> Column:
    """Return the number of days taken to resolve a service request, or null if unresolved."""
    return datediff("date_resolved", "date_requested")
