"""Validation checks for raw records whose target table varies by row.

Each record has a ``target_table`` and ``raw_values``, its column values as strings. The table
schemas are embedded in the query plan as one literal, so a single scan covers all eleven tables.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col, from_json, lit, try_element_at

from tallybank.functions.rules import RULES, any_of
from tallybank.functions.text_forms import parse_typed_value
from tallybank.schema import TABLES, TEXT

_FIELD_TYPE = """struct<
    name: string, type: string, required: boolean, width: int, unique: boolean, parent: string,
    listed: array<string>, prefix: string, length: int, bounds: array<int>
>"""
_SCHEMA_CATALOG_JSON = json.dumps(
    {
        name: [
            vars(field)
            | {"type": field.type.simpleString(), "listed": field.listed or None}
            for field in table.fields
        ]
        for name, table in TABLES.items()
    }
)
_CONVERTED_TYPES = list(
    dict.fromkeys(
        field.type
        for table in TABLES.values()
        for field in table.fields
        if field.type != TEXT
    )
)


def declared_columns() -> Column:
    """Return the target table's fields as an array of structs, or null for an unknown table."""
    fields_by_table = from_json(
        lit(_SCHEMA_CATALOG_JSON), f"map<string, array<{_FIELD_TYPE}>>"
    )
    return try_element_at(fields_by_table, col("target_table"))


def is_well_formed() -> Column:
    """Check whether the record targets a known table and has one value per column. Never null."""
    return (array_size("raw_values") == array_size(declared_columns())).eqNullSafe(True)


def violates_rule(rule: str, value: Column, field_spec: Column) -> Column:
    """Check whether ``value`` violates ``rule`` as configured in ``field_spec``."""
    attribute, predicate = RULES[rule]
    return predicate(value, field_spec[attribute])


def has_type_mismatch(raw_value: Column, field_spec: Column) -> Column:
    """Check whether a non-null ``raw_value`` fails to parse as the type in ``field_spec``."""
    return raw_value.isNotNull() & any_of(
        (field_spec["type"] == data_type.simpleString())
        & parse_typed_value(raw_value, data_type).isNull()
        for data_type in _CONVERTED_TYPES
    )
