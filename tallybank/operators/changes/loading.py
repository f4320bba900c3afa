"""Bulk loading: parse raw text rows and validate them against every schema constraint.

A load restores records without applying business rules, so it leaves balances unchanged and allows
multiple cards per account.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    when,
    zip_with,
)

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.records import (
    violates_rule,
    declared_columns,
    has_type_mismatch,
    is_well_formed,
)
from tallybank.functions.rules import any_of, first_failure_reason
from tallybank.functions.text_forms import parse_typed_value
from tallybank.operators.changes.inserts import (
    ID_COLUMN,
    id_claim,
    text_claim,
    with_key_conflicts,
)
from tallybank.operators.changes.rule import (
    Rule,
    to_outcomes,
    filter_by_kind,
    with_decision,
)
from tallybank.operators.common.claims import NEEDS, TAKES
from tallybank.schema import ID, INTEGER, TABLES, Table
from tallybank.sources.journal import select_commands
from tallybank.sources.scratch import materialize

KIND = "load_row"

# Record-level validation errors, most severe first.
VALIDATION_ERRORS = ("bad_shape", "bad_type", "null_value", "bad_value")


def _most_severe_error_index(text: Column, declared: Column) -> Column:
    """Return the ``VALIDATION_ERRORS`` index of a value's most severe error, or null if valid."""
    violates_text_rule = any_of(
        violates_rule(rule, text, declared) for rule in ("domain", "pattern", "length")
    )
    number = when(declared["bounds"].isNotNull(), parse_typed_value(text, INTEGER))
    return (
        when(
            has_type_mismatch(text, declared) | violates_rule("width", text, declared),
            1,
        )
        .when(violates_rule("not_null", text, declared), 2)
        .when(violates_text_rule | violates_rule("range", number, declared), 3)
    )


def _build_field_claim(text: Column, declared: Column) -> Column:
    unique_claim = text_claim(col("target_table"), declared["name"], text, TAKES)
    foreign_key_claim = id_claim(
        declared["parent"], ID_COLUMN, parse_typed_value(text, ID), NEEDS
    )
    return when(declared["unique"], unique_claim).when(
        declared["parent"].isNotNull(), foreign_key_claim
    )


def parse_raw_id(position: int = 0) -> Column:
    return parse_typed_value(get("raw_values", position), ID)


def as_inserts(records: DataFrame) -> DataFrame:
    """Add the validation error (``fault``) and ``claims`` on primary, unique and foreign keys."""
    error_index = array_min(
        zip_with("raw_values", declared_columns(), _most_severe_error_index)
    )
    primary_key_claim = id_claim(col("target_table"), ID_COLUMN, parse_raw_id(), TAKES)
    field_claims = array_compact(
        zip_with("raw_values", declared_columns(), _build_field_claim)
    )
    validation_error = get(
        lit(list(VALIDATION_ERRORS)), when(is_well_formed(), error_index).otherwise(0)
    )
    claims = when(col("fault").isNull(), array_append(field_claims, primary_key_claim))
    return records.withColumn("fault", validation_error).withColumn("claims", claims)


def get_keyed_columns(table_names: Iterable[str]) -> dict[str, list[str]]:
    """Return these tables' primary and unique key columns, plus the parent keys they reference."""
    tables = [TABLES[name] for name in table_names]
    parent_keys = {
        field.parent: [TABLES[field.parent].key]
        for t in tables
        for field in t.foreign_keys
    }
    return parent_keys | {
        table.name: [table.key, *table.unique_columns] for table in tables
    }


def reason() -> Column:
    """Return the rejection reason for a record processed by ``with_key_conflicts``."""
    conflict_reason = first_failure_reason(
        duplicate_key=array_size("taken") > 0, missing_parent=array_size("lacking") > 0
    )
    return coalesce("fault", conflict_reason)


def build_loaded_rows(
    accepted: DataFrame, table: Table, *extra_columns: Column
) -> DataFrame:
    """Parse the accepted records for ``table`` into typed rows."""
    typed_columns = [
        parse_typed_value(get("raw_values", position), field.type).alias(field.name)
        for position, field in enumerate(table.fields)
    ]
    return (
        filter_by_kind(accepted, KIND)
        .where(col("target_table") == table.name)
        .select(*typed_columns, *extra_columns)
    )


def _decide(bank: Bank, journal: DataFrame) -> DataFrame:
    # Build a single sort key that orders by table (parents first), then by seq.
    table_rank = array_position(lit(list(TABLES)), col("target_table")).cast("tinyint")
    ordering_columns = {
        "turn": table_rank * lit(Decimal(2**64)) + col("seq"),
        "until": lit(None).cast(ID),
    }
    inserts = materialize(
        as_inserts(select_commands(journal, KIND)).withColumns(ordering_columns)
    )
    decisions = with_decision(
        with_key_conflicts(bank, inserts, get_keyed_columns(TABLES)), reason()
    )
    return to_outcomes(decisions, new_id=when(col("accepted"), parse_raw_id()))


def _build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    return {
        name: TableEdit(inserted=build_loaded_rows(accepted, table))
        for name, table in TABLES.items()
    }


LOAD_ROWS = Rule((KIND,), tuple(TABLES), _decide, _build_edits)
