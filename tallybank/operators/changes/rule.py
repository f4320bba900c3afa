"""The ``Rule`` abstraction and helpers shared by all change rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.schema import Table
from tallybank.sources.journal import OUTCOME_SCHEMA
from tallybank.sources.scratch import materialize

# Semi-joins the named table to the given DataFrame on all of that DataFrame's columns.
Fetch = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Rule:
    """Defines how commands of the given ``kinds`` apply to the ``tables`` they read or modify.

    ``decide`` maps the bank and a journal to one outcome per command. ``edits`` maps the bank and
    the accepted outcomes to table edits. Outcomes are materialized between the two steps, so every
    table is derived from the same decisions even if tasks are retried.

    ``named_rows`` fetches, per table, all rows that the given commands can read or update, so a
    streaming micro-batch need not shuffle the rest. ``last_ids`` maps the bank and all outcomes to
    id high-water marks, which prevent reuse of ids even if the tables do not contain them.
    """

    kinds: tuple[str, ...]
    tables: tuple[str, ...]
    decide: Callable[[Bank, DataFrame], DataFrame]
    edits: Callable[[Bank, DataFrame], Mapping[str, TableEdit]]
    named_rows: Callable[[Fetch, DataFrame], Mapping[str, DataFrame]] = (
        lambda fetch, commands: {}
    )
    last_ids: Callable[[Bank, DataFrame], Mapping[str, int]] = lambda bank, outcomes: {}

    def apply(self, bank: Bank, journal: DataFrame) -> tuple[Bank, DataFrame]:
        """Apply the journal and return the updated bank and the outcomes, without publishing."""
        decided = materialize(self.decide(bank, filter_by_kind(journal, *self.kinds)))
        missing_fields = [
            field for field in OUTCOME_SCHEMA if field.name not in decided.columns
        ]
        outcomes = decided.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )
        edits = self.edits(bank, outcomes.where("accepted"))
        updated_tables = {name: edit.apply(bank[name]) for name, edit in edits.items()}
        return bank.with_tables(**updated_tables), outcomes


def filter_by_kind(commands: DataFrame, *kinds: str) -> DataFrame:
    return commands.where(col("kind").isin(*kinds))


def with_decision(commands: DataFrame, reason: Column) -> DataFrame:
    """Add the rejection ``reason`` and an ``accepted`` flag that is true when the reason is null."""
    return commands.withColumn("reason", reason).withColumn(
        "accepted", expr("reason IS NULL")
    )


def to_outcomes(decided: DataFrame, **result_columns: Column) -> DataFrame:
    """Add the result columns and drop any columns that are not in ``OUTCOME_SCHEMA``."""
    decided = decided.withColumns(result_columns)
    existing_columns = set(decided.columns)
    return decided.selectExpr(
        *(name for name in OUTCOME_SCHEMA.names if name in existing_columns)
    )


def new_id(bank: Bank, table: Table, journal: DataFrame, kind: str) -> Column:
    """Generate an id above the table's last id for each accepted command of ``kind``.

    Ids increase with the offset from the batch's first ``seq`` of that kind. This leaves gaps, but
    avoids a global sort and is deterministic across task retries.
    """
    first_seq = filter_by_kind(journal, kind).agg(F.min("seq")).scalar()
    needs_id = col("accepted") & (col("kind") == kind)
    return when(needs_id, bank.last_id(table.name) + (col("seq") - first_seq) + 1)


def build_new_rows(accepted: DataFrame, table: Table, **columns: str) -> DataFrame:
    """Build one ``table`` row per outcome, keyed by ``new_id`` and including its ``seq``.

    ``columns`` maps column names to SQL expressions. Other columns are selected by name.
    """
    columns = {table.key: "new_id", **columns}
    select_exprs = [
        f"CAST({columns.get(name, name)} AS {table[name].type.simpleString()}) AS {name}"
        for name in table.columns
    ]
    return accepted.selectExpr(*select_exprs, "seq")


def build_insert_edit(new_rows: DataFrame) -> TableEdit:
    """Build the edit that inserts the output of ``build_new_rows`` into its table."""
    return TableEdit(inserted=new_rows.drop("seq"), fresh_ids=True)


def last_non_null(column: str) -> Column:
    """Return an aggregate expression for the last non-null value of ``column`` in ``seq`` order."""
    return expr(f"max_by({column}, if({column} IS NULL, NULL, seq))")
