"""Full name formats used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit


def full_name_first_last() -> Column:
    return concat("first_name", lit(" "), "last_name")


def full_name_last_first() -> Column:
    return concat("last_name", lit(" "), "first_name")
