"""Update customer contact details and delete unreferenced customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallybank.bank import Bank
from tallybank.edits import TableEdit, delete_rows
from tallybank.functions.rules import any_of, first_failure_reason, violates_constraints
from tallybank.operators.changes.deletions import with_deletion_decision
from tallybank.operators.changes.rule import (
    Rule,
    to_outcomes,
    last_non_null,
    filter_by_kind,
    with_decision,
)
from tallybank.operators.common.frames import union_all
from tallybank.operators.common.lifetimes import (
    get_lifetime_columns,
    look_up,
    look_up_max,
)
from tallybank.schema import CUSTOMERS
from tallybank.sources.journal import select_commands

UPDATE = "update_customer"
DELETION = "delete_customer"

CONTACT_COLUMNS = ("email", "address")
DEPENDENT_TABLES = ("accounts", "service_requests", "feedback")


def _decide_updates(bank: Bank, journal: DataFrame) -> DataFrame:
    commands = look_up(
        select_commands(journal, UPDATE), bank.customers, "customer_id", "true AS found"
    )
    reason = first_failure_reason(
        customer_not_found=col("found").isNull(),
        constraint_violation=any_of(
            violates_constraints(CUSTOMERS[name], name) for name in CONTACT_COLUMNS
        ),
    )
    return to_outcomes(with_decision(commands, reason))


def _build_update_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    agg_exprs = [last_non_null(name).alias(f"new_{name}") for name in CONTACT_COLUMNS]
    latest_updates = (
        filter_by_kind(accepted, UPDATE).groupBy("customer_id").agg(*agg_exprs)
    )
    contact_exprs = {name: coalesce(f"new_{name}", name) for name in CONTACT_COLUMNS}
    revised = bank.customers.join(latest_updates, "customer_id", "left").withColumns(
        contact_exprs
    )
    is_changed = any_of(col(f"new_{name}").isNotNull() for name in CONTACT_COLUMNS)
    return {"customers": TableEdit(revised=revised, changed=is_changed)}


def _decide_deletions(bank: Bank, journal: DataFrame) -> DataFrame:
    referencing_rows = union_all(
        bank[name].selectExpr(
            "customer_id", "true AS in_use", *get_lifetime_columns(bank[name])
        )
        for name in DEPENDENT_TABLES
    )
    commands = look_up_max(
        select_commands(journal, DELETION), referencing_rows, "customer_id", "in_use"
    )
    blocking_reason = first_failure_reason(still_referenced=col("in_use"))
    return to_outcomes(
        with_deletion_decision(
            commands,
            bank.customers,
            "customer_id",
            blocking_reason,
            "customer_not_found",
        )
    )


def _build_deletion_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    return {
        "customers": TableEdit(
            revised=delete_rows(bank.customers, accepted.select("customer_id"))
        )
    }


UPDATE_CONTACTS = Rule((UPDATE,), ("customers",), _decide_updates, _build_update_edits)
DELETE_CUSTOMERS = Rule(
    (DELETION,),
    ("customers", *DEPENDENT_TABLES),
    _decide_deletions,
    _build_deletion_edits,
)
