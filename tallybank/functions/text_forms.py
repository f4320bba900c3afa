"""Strict parsing of raw strings into column types.

Spark's casts also accept ``1e3``, ``2023-7-4`` or ``yes``. To avoid silent coercion during
ingestion, a string must match its type's canonical format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Regex for each type's accepted format, excluding optional leading and trailing spaces.
_TYPE_PATTERNS = {
    LongType: r"-?[0-9]+",
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType: r"(?i:true|false)",
}


def parse_typed_value(raw_value: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is null, malformed or out of range."""
    if isinstance(data_type, StringType):
        return raw_value
    matches_format = raw_value.rlike(rf"\A *{_TYPE_PATTERNS[type(data_type)]} *\z")
    return when(matches_format, trim(raw_value).try_cast(data_type))
