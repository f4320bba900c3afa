"""Validate stored rows and flag those to quarantine so the rest satisfy all schema constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tallybank.bank import Bank
from tallybank.functions.rules import (
    VALUE_RULES,
    any_of,
    rule_violations,
    first_failure_reason,
)
from tallybank.operators.common import claims
from tallybank.operators.common.frames import skew_join
from tallybank.schema import TABLES, Table
from tallybank.session import map_concurrently
from tallybank.sources.scratch import materialize

_HOLDS_SCHEMA = "key string, held_from bigint, held_until bigint"


def validate_rows(
    bank: Bank,
    write: Callable[[str, DataFrame], DataFrame] = lambda name, df: materialize(df),
) -> dict[str, DataFrame]:
    """Return each table with a rejection ``reason`` column, which is null for valid rows.

    The reasons, in order of precedence, are ``bad_value``, ``duplicate_key`` (a valid row with a
    lower id has the same value in a unique column) and ``missing_parent`` (a foreign key matches no
    valid row). ``write`` persists a validated table and returns the persisted DataFrame, which is
    then used to validate its child tables.
    """
    validated: dict[str, DataFrame] = {}

    def validate_and_write(name: str) -> DataFrame:
        return write(name, _validate_table(bank[name], TABLES[name], validated))

    for names in _group_tables_by_dependency():
        validated |= map_concurrently(
            bank.cities.sparkSession, validate_and_write, names
        )
    return validated


def _group_tables_by_dependency() -> Iterator[list[str]]:
    """Yield groups of table names in topological order, parents before children."""
    pending = dict(TABLES)
    while pending:
        ready = [
            n
            for n, t in pending.items()
            if all(f.parent not in pending for f in t.foreign_keys)
        ]
        yield [pending.pop(name).name for name in ready]


def _validate_table(
    df: DataFrame, table: Table, validated: dict[str, DataFrame]
) -> DataFrame:
    orphan_checks = [lit(False)]
    for field in table.foreign_keys:
        valid_parents = validated[field.parent].where("reason IS NULL")
        parent_keys = valid_parents.selectExpr(
            f"{TABLES[field.parent].key} {field.name}", f"true has_{field.name}"
        )
        df = skew_join(df, parent_keys, field.name, "left")
        orphan_checks.append(
            expr(f"{field.name} IS NOT NULL AND has_{field.name} IS NULL")
        )
    checks = (
        c
        for f in table.fields
        for c in rule_violations(f, f.name, VALUE_RULES).values()
    )
    reason = first_failure_reason(
        bad_value=any_of(checks), missing_parent=any_of(orphan_checks)
    )
    df = df.select(*table.columns, reason.alias("reason"))
    if not table.unique_columns:
        return df
    df = materialize(df)
    flagged = df.join(materialize(_find_duplicates(df, table)), table.key, "left")
    return flagged.select(*table.columns, coalesce("clash", "reason").alias("reason"))


def _find_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Return the ids of rows that duplicate a unique value of a valid row with a lower id.

    Rows flagged ``bad_value`` are skipped. A rejected row never reserves a unique value.
    """
    keys_sql = ", ".join(f"'{name}=' || {name}" for name in table.unique_columns)
    key_claims = df.where("reason IS DISTINCT FROM 'bad_value'").selectExpr(
        f"{table.key} AS turn",
        f"explode(array_compact(array({keys_sql}))) AS key",
        f"'{claims.TAKES}' AS role",
        "bigint(NULL) AS until",
        "reason",
    )
    duplicate_keys = key_claims.groupBy("key").count().where("count > 1")
    conflicting_claims = materialize(
        skew_join(key_claims, duplicate_keys, "key", "left_semi")
    )
    empty_holds = df.sparkSession.createDataFrame([], _HOLDS_SCHEMA).limit(0)
    holds = claims.grant_claims(conflicting_claims.where("reason IS NULL"), empty_holds)
    duplicates = claims.with_held_flag(conflicting_claims, holds).where("held")
    return duplicates.selectExpr(
        f"turn AS {table.key}", "'duplicate_key' AS clash"
    ).distinct()
