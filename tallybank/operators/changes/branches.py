"""Branch closures. Deleting a branch cascades atomically to its requests and employees.

The delete is blocked while feedback or another branch's request references one of its employees.
Closing that other branch removes its requests, so one closure can unblock a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit

from tallybank.bank import Bank
from tallybank.edits import TableEdit, delete_rows
from tallybank.functions.rules import first_failure_reason
from tallybank.operators.changes.deletions import with_deletion_decision
from tallybank.operators.changes.rule import Rule, to_outcomes, with_decision
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.lifetimes import (
    END,
    LIFETIME_COLUMNS,
    look_up,
    look_up_max,
)
from tallybank.session import run_concurrently
from tallybank.sources.journal import select_commands
from tallybank.sources.scratch import materialize

KIND = "delete_branch"

# Tables whose rows are deleted by ``branch_id`` when a branch closes.
CASCADE_TABLES = ("branches", "employees", "service_requests")


def _summarize_deletion_impact(bank: Bank) -> DataFrame:
    """Return existence and staff feedback flags and cascade row counts per ``branch_id``."""
    reviewed = bank.feedback.selectExpr("employee_id", "true AS reviewed").distinct()
    staff = bank.employees.select("branch_id", "employee_id").join(
        reviewed, "employee_id", "left"
    )
    requests = bank.service_requests.select("branch_id", "request_id")
    combined = union_all(
        [bank.branches.selectExpr("branch_id", "true AS found"), staff, requests]
    )
    return combined.groupBy("branch_id").agg(
        F.max("found").alias("found"),
        F.max("reviewed").alias("reviewed"),
        count("request_id").alias("requests"),
        count("employee_id").alias("employees"),
    )


def _find_dependent_branches(bank: Bank) -> DataFrame:
    """Pair each ``branch_id`` with every other branch whose requests reference its employees."""
    return (
        bank.service_requests.selectExpr("employee_id", "branch_id AS borrower_id")
        .distinct()
        .join(bank.employees, "employee_id")
        .where("borrower_id <> branch_id")
        .select("branch_id", "borrower_id")
        .distinct()
    )


def _resolve_closure_times(attempts: DataFrame, dependents: DataFrame) -> DataFrame:
    """Find each branch's closure seq: its first attempt after all dependent branches have closed.

    Iterates to a fixed point, with each pass adding the branches unblocked by the previous one.
    """
    dependent_closures = dependents.withColumn("closed_at", lit(END))
    closure_count = 0
    while True:
        unblock_times = dependent_closures.groupBy("branch_id").agg(
            F.max("closed_at").alias("free_after")
        )
        closures = materialize(
            skew_join(attempts, unblock_times, "branch_id", "left")
            .where("free_after IS NULL OR seq > free_after")
            .groupBy("branch_id")
            .agg(F.min("seq").alias("closed_at"))
        )
        previous_count = closure_count
        closure_count = closures.count()
        if closure_count == previous_count:
            return closures
        dependent_closures = dependents.join(
            closures.toDF("borrower_id", "closed_at"), "borrower_id", "left"
        )
        dependent_closures = dependent_closures.withColumn(
            "closed_at", coalesce("closed_at", lit(END))
        )


def _evaluate_commands(bank: Bank, journal: DataFrame) -> DataFrame:
    commands = select_commands(journal, KIND)
    impact = _summarize_deletion_impact(bank)
    attempts, dependents = run_concurrently(
        journal.sparkSession,
        lambda: materialize(
            look_up(commands, impact, "branch_id", *impact.columns[1:])
        ),
        lambda: materialize(_find_dependent_branches(bank)),
    )
    closures = _resolve_closure_times(
        attempts.where("found AND reviewed IS NULL"), dependents
    )
    reason = first_failure_reason(
        branch_not_found=expr("found IS NULL OR seq > closed_at"),
        blocked_by_feedback=col("reviewed"),
        blocked_by_request=expr("seq IS DISTINCT FROM closed_at"),
    )
    return to_outcomes(
        with_decision(look_up(attempts, closures, "branch_id", "closed_at"), reason),
        deleted_requests=expr("if(accepted, requests, 0)"),
        deleted_employees=expr("if(accepted, employees, 0)"),
    )


def _find_blocking_references(history: Bank) -> DataFrame:
    """Return the intervals during which references to a branch's employees block its closure.

    A reference comes from feedback (``by_review``) or another branch's request (``borrower_id``).
    """
    reviews = history.feedback.selectExpr(
        "employee_id", "true AS by_review", *LIFETIME_COLUMNS
    )
    requests = history.service_requests.selectExpr(
        "employee_id",
        "false AS by_review",
        "branch_id AS borrower_id",
        *LIFETIME_COLUMNS,
    )
    staff = history.employees.selectExpr(
        "employee_id", "branch_id", "inserted_at AS hired_at", "deleted_at AS left_at"
    )
    return (
        skew_join(union_all([reviews, requests]).distinct(), staff, "employee_id")
        .where("by_review OR borrower_id <> branch_id")
        .selectExpr(
            "branch_id",
            "borrower_id",
            "by_review",
            "greatest(inserted_at, hired_at) AS inserted_at",
            "least(deleted_at, left_at) AS deleted_at",
        )
    )


def truncate_lifetimes_at_closure(
    closures: DataFrame, df: DataFrame, branch_column: str
) -> DataFrame:
    """Cap each row's ``deleted_at`` at the closure of the branch in ``branch_column``."""
    joined = skew_join(
        df, closures.toDF(branch_column, "closed_at"), branch_column, "left"
    )
    return joined.withColumn("deleted_at", least("deleted_at", "closed_at")).drop(
        "closed_at"
    )


def decide_from_history(
    history: Bank, journal: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate closure commands using point-in-time lookups on the row lifetimes in ``history``.

    A closure not reflected in the history deletes requests early and may unblock further closures.
    These are resolved iteratively and returned with the outcomes, for use with
    ``truncate_lifetimes_at_closure``.
    """
    commands = select_commands(journal, KIND)
    current_blockers = initial_blockers = materialize(
        _find_blocking_references(history)
    )
    by_review = col("by_review")
    blocked_reason = first_failure_reason(
        blocked_by_feedback=by_review, blocked_by_request=~by_review
    )
    closure_count = 0
    while True:
        attempts = look_up_max(commands, current_blockers, "branch_id", "by_review")
        decisions = with_deletion_decision(
            attempts, history.branches, "branch_id", blocked_reason, "branch_not_found"
        )
        new_closures = (
            decisions.where("accepted AND seq < row_until")
            .groupBy("branch_id")
            .agg(F.min("seq").alias("closed_at"))
        )
        previous_count = closure_count
        closure_count = new_closures.count()
        if closure_count == previous_count:
            return to_outcomes(decisions), new_closures
        current_blockers = truncate_lifetimes_at_closure(
            new_closures, initial_blockers, "borrower_id"
        )


def _build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    closed_ids = accepted.select("branch_id")
    return {
        name: TableEdit(revised=delete_rows(bank[name], closed_ids))
        for name in CASCADE_TABLES
    }


def _last_ids(bank: Bank, outcomes: DataFrame) -> dict[str, int]:
    """Return the request ID high-water mark so IDs deleted with a branch are not reused."""
    last_id_df = outcomes.sparkSession.range(1).select(bank.last_id("service_requests"))
    return {"service_requests": last_id_df.first()[0]}


DELETE_BRANCHES = Rule(
    (KIND,),
    (*CASCADE_TABLES, "feedback"),
    _evaluate_commands,
    _build_edits,
    last_ids=_last_ids,
)
