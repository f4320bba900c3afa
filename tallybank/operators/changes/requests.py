"""Rules for the service request lifecycle: open, assign to an employee, update and close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    datediff,
    expr,
    isnull,
    when,
)

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.rules import first_failure_reason, violates_constraints
from tallybank.functions.statuses import incomplete_closure
from tallybank.operators.changes.inserts import ID_COLUMN, id_claim
from tallybank.operators.changes.rule import (
    Fetch,
    Rule,
    to_outcomes,
    build_insert_edit,
    new_id,
    build_new_rows,
    filter_by_kind,
    with_decision,
)
from tallybank.operators.common.claims import MARKS, NEEDS
from tallybank.operators.common.frames import union_all
from tallybank.operators.common.lifetimes import look_up, with_lifetime
from tallybank.operators.common.neighbours import with_next, with_previous
from tallybank.schema import CLOSED, OPEN, SERVICE_REQUESTS
from tallybank.sources.journal import select_commands

OPENING = "open_request"
ASSIGNMENT = "assign_request"
UPDATE = "update_request"

# Composite key that distinguishes requests that used the same id at different times.
_REQUEST_KEYS = ["request_id", "request_since"]


def _opening_rejection_reason(
    customer_missing: Column, branch_missing: Column
) -> Column:
    invalid_type = violates_constraints(
        SERVICE_REQUESTS["request_type"], "request_type"
    )
    return first_failure_reason(
        customer_not_found=customer_missing,
        branch_not_found=branch_missing,
        constraint_violation=col("value_date").isNull() | invalid_type,
    )


def _decide_openings(bank: Bank, journal: DataFrame) -> DataFrame:
    commands = look_up(
        select_commands(journal, OPENING),
        bank.customers,
        "customer_id",
        "true AS customer_found",
    )
    commands = look_up(commands, bank.branches, "branch_id", "true AS branch_found")
    reason = _opening_rejection_reason(isnull("customer_found"), isnull("branch_found"))
    return to_outcomes(
        with_decision(commands, reason),
        new_id=new_id(bank, SERVICE_REQUESTS, journal, OPENING),
    )


def as_inserts(openings: DataFrame) -> DataFrame:
    """Add the row-level error (``fault``), and ``claims`` on the foreign keys and ``drawn_id``."""
    claims = array(
        id_claim("customers", ID_COLUMN, col("customer_id"), NEEDS),
        id_claim("branches", ID_COLUMN, col("branch_id"), NEEDS),
        id_claim("service_requests", ID_COLUMN, col("drawn_id"), MARKS),
    )
    validation_error = _opening_rejection_reason(
        isnull("customer_id"), isnull("branch_id")
    )
    return openings.withColumns({"fault": validation_error, "claims": claims})


def insert_rejection_reason() -> Column:
    """Return the rejection reason for an opening processed by ``with_key_conflicts``."""
    return _opening_rejection_reason(
        isnull("customer_id") | array_contains("lacking", f"customers.{ID_COLUMN}"),
        isnull("branch_id") | array_contains("lacking", f"branches.{ID_COLUMN}"),
    )


def opened_rows(accepted: DataFrame) -> DataFrame:
    return build_new_rows(
        filter_by_kind(accepted, OPENING),
        SERVICE_REQUESTS,
        request_status=f"'{OPEN}'",
        date_requested="value_date",
        date_resolved="NULL",
        employee_id="NULL",
    )


def _build_opening_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    return {"service_requests": build_insert_edit(opened_rows(accepted))}


def _with_request(bank: Bank, commands: DataFrame) -> DataFrame:
    """Add the ``request`` as it was before the batch changed it, and the employee's branch."""
    requests = with_lifetime(bank.service_requests)
    enriched = look_up(
        commands,
        requests,
        "request_id",
        "inserted_at AS request_since",
        "struct(*) AS request",
    )
    return look_up(
        enriched, bank.employees, "employee_id", "branch_id AS employee_branch_id"
    )


def _update_rejection_reason() -> Column:
    """Validate an update. It overwrites status, employee and resolution date, so old values are ignored."""
    invalid_status = violates_constraints(
        SERVICE_REQUESTS["request_status"], "new_status"
    )
    unknown_employee = expr("employee_id IS NOT NULL AND employee_branch_id IS NULL")
    return first_failure_reason(
        request_not_found=col("request_since").isNull(),
        constraint_violation=invalid_status | unknown_employee,
        incomplete_closure=incomplete_closure("new_status", "value_date"),
    )


def _assignment_rejection_reason(is_open: Column) -> Column:
    return first_failure_reason(
        request_not_open=~is_open.eqNullSafe(True),
        wrong_branch=expr("(employee_branch_id = request.branch_id) IS NOT TRUE"),
    )


def _duration_days() -> Column:
    is_closed = col("accepted") & (col("new_status") == CLOSED)
    return when(is_closed, datediff("value_date", "request.date_requested"))


def _decide_updates(bank: Bank, journal: DataFrame) -> DataFrame:
    decided = with_decision(
        _with_request(bank, select_commands(journal, UPDATE)),
        _update_rejection_reason(),
    )
    return to_outcomes(decided, duration_days=_duration_days())


def _decide_assignments(bank: Bank, journal: DataFrame) -> DataFrame:
    commands = _with_request(bank, select_commands(journal, ASSIGNMENT))
    decided = with_decision(
        commands, _assignment_rejection_reason(col("request.request_status") == OPEN)
    )
    assignee_id = when(col("accepted"), col("employee_id"))
    return to_outcomes(
        with_previous(decided, ["request_id"], "assigned_before", assignee_id),
        assignee_after=coalesce(assignee_id, "assigned_before", "request.employee_id"),
    )


def decide_assignments_and_updates(bank: Bank, journal: DataFrame) -> DataFrame:
    """Decide interleaved assignments and updates in ``seq`` order, keeping intermediate columns.

    Updates are decided independently. An assignment depends only on the last accepted update
    before it.
    """
    commands = _with_request(bank, select_commands(journal, ASSIGNMENT, UPDATE))
    is_update = col("kind") == UPDATE
    update_reason = _update_rejection_reason()
    reopens = when(
        is_update & update_reason.isNull(), col("new_status").eqNullSafe(OPEN)
    )
    is_open = coalesce("reopened", col("request.request_status") == OPEN)
    reason = when(is_update, update_reason).otherwise(
        _assignment_rejection_reason(is_open)
    )
    decided = with_decision(
        with_previous(commands, _REQUEST_KEYS, "reopened", reopens), reason
    )
    return decided.withColumn("duration_days", _duration_days())


def build_request_history(bank: Bank, decided: DataFrame) -> DataFrame:
    """Build every version of each request, with its lifetime, from ``decide_assignments_and_updates``."""
    changes = decided.where("accepted")
    first_changes = changes.groupBy(*_REQUEST_KEYS).agg(
        F.min("seq").alias("changed_at")
    )
    initial_versions = (
        with_lifetime(bank.service_requests)
        .withColumn("request_since", col("inserted_at"))
        .join(first_changes, _REQUEST_KEYS, "left")
    )
    later_versions = with_next(
        changes, _REQUEST_KEYS, "changed_at", col("seq")
    ).selectExpr(
        "request_id",
        "request.customer_id",
        "request.branch_id",
        "request.date_requested",
        f"if(kind = '{UPDATE}', new_status, '{OPEN}') AS request_status",
        "employee_id",
        "seq AS inserted_at",
        "request.deleted_at",
        "changed_at",
    )
    versions = union_all(
        [initial_versions.select(*later_versions.columns), later_versions]
    )
    superseded_at = coalesce("changed_at", "deleted_at")
    return versions.withColumn("deleted_at", superseded_at).drop("changed_at")


def request_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    """Build the edit that applies accepted assignments and updates to the service requests."""
    last_update = (
        f"max_by(struct(new_status, value_date), if(kind = '{UPDATE}', seq, NULL))"
    )
    latest_changes = (
        filter_by_kind(accepted, ASSIGNMENT, UPDATE)
        .groupBy("request_id")
        .agg(
            expr("max_by(struct(employee_id), seq) AS staffed"),
            expr(f"{last_update} AS updated"),
        )
    )
    revised = bank.service_requests.join(
        latest_changes, "request_id", "left"
    ).withColumns(
        {
            "employee_id": expr(
                "if(staffed IS NULL, employee_id, staffed.employee_id)"
            ),
            "request_status": expr(
                "if(updated IS NULL, request_status, updated.new_status)"
            ),
            "date_resolved": expr(
                "if(updated IS NULL, date_resolved, updated.value_date)"
            ),
        }
    )
    return {
        "service_requests": TableEdit(
            revised=revised, changed=col("staffed").isNotNull()
        )
    }


def _fetch_referenced_rows(fetch: Fetch, commands: DataFrame) -> dict[str, DataFrame]:
    return {
        "service_requests": fetch("service_requests", commands.select("request_id")),
        "employees": fetch("employees", commands.select("employee_id")),
    }


_REQUEST_CHANGE_TABLES = ("service_requests", "employees")

OPEN_REQUESTS = Rule(
    (OPENING,),
    ("service_requests", "customers", "branches"),
    _decide_openings,
    _build_opening_edits,
)
ASSIGN_REQUESTS = Rule(
    (ASSIGNMENT,),
    _REQUEST_CHANGE_TABLES,
    _decide_assignments,
    request_edits,
    _fetch_referenced_rows,
)
UPDATE_REQUESTS = Rule(
    (UPDATE,),
    _REQUEST_CHANGE_TABLES,
    _decide_updates,
    request_edits,
    _fetch_referenced_rows,
)
