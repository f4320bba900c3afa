"""Data quality checks for incoming records before they are loaded.

A batch has one row per new record: ``seq``, ``target_table`` and ``raw_values``, which holds the
column values as strings in schema order. These checks skip malformed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, get, posexplode

from tallybank.bank import Bank
from tallybank.functions.bitmaps import is_bit_set
from tallybank.functions.records import (
    violates_rule,
    declared_columns,
    has_type_mismatch,
    is_well_formed,
)
from tallybank.functions.rules import first_failure_reason
from tallybank.functions.text_forms import parse_typed_value
from tallybank.operators.common.frames import skew_join
from tallybank.operators.quality.stored import build_id_bitmaps, id_word_sql
from tallybank.schema import ID, TABLES


def _explode_cells(records: DataFrame) -> DataFrame:
    """Explode records into one row per column, with its ``declared`` metadata and raw ``value``."""
    return (
        records.where(is_well_formed())
        .select(
            "seq", "target_table", posexplode("raw_values").alias("position", "value")
        )
        .withColumn("declared", declared_columns()[col("position")])
        .withColumns(
            {"table_name": col("target_table"), "column_name": col("declared.name")}
        )
    )


def find_missing_values(records: DataFrame) -> DataFrame:
    """Find missing values in required columns, excluding the id column."""
    is_missing = violates_rule("not_null", col("value"), col("declared")) & (
        col("position") > 0
    )
    return (
        _explode_cells(records)
        .where(is_missing)
        .select("seq", "table_name", "column_name")
    )


def find_type_and_width_violations(records: DataFrame) -> DataFrame:
    """Find raw values that exceed their column's ``width`` or do not match its ``type``."""
    value = col("value")
    column_spec = col("declared")
    rule = first_failure_reason(
        width=violates_rule("width", value, column_spec),
        type=has_type_mismatch(value, column_spec),
    )
    return (
        _explode_cells(records)
        .select("seq", "table_name", "column_name", rule.alias("rule"), "value")
        .where("rule IS NOT NULL")
    )


def find_invalid_ids(bank: Bank, records: DataFrame) -> DataFrame:
    """Find records whose id is ``missing``, already ``stored`` or ``repeated`` in the batch."""
    key_columns = ["table_name", "row_id"]
    incoming_ids = records.where(is_well_formed()).select(
        "seq",
        col("target_table").alias("table_name"),
        parse_typed_value(get("raw_values", 0), ID).alias("row_id"),
    )
    word_cases = " ".join(
        f"WHEN '{name}' THEN {id_word_sql(name, 'row_id')}" for name in TABLES
    )
    conflicting_ids = (
        incoming_ids.groupBy(*key_columns)
        .agg(count("*").alias("claims"))
        .withColumn("word", expr(f"CASE table_name {word_cases} END"))
        .join(build_id_bitmaps(bank), "word", "left")
        .selectExpr(*key_columns, "claims", f"{is_bit_set('bits', 'row_id')} AS stored")
        .where("stored OR claims > 1")
    )
    problem = first_failure_reason(
        missing=col("row_id").isNull(), stored=col("stored"), repeated=col("claims") > 1
    )
    return (
        skew_join(incoming_ids, conflicting_ids, key_columns, "left")
        .select("seq", *key_columns, problem.alias("problem"))
        .where("problem IS NOT NULL")
    )
