"""Jobs that apply journal commands and publish the updated bank snapshot to ``output_dir``.

Each job publishes its tables and command outcomes atomically. Jobs are idempotent and incremental:
a restart never applies a command twice, and later runs can process new commands. The result covers
all commands applied in ``output_dir`` on top of ``input_dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallybank.bookkeeping import Run, apply_commands
from tallybank.operators.analytics.reconciliation import reconcile_accounts
from tallybank.operators.changes.accounts import UPDATE_ACCOUNTS
from tallybank.operators.changes.branches import DELETE_BRANCHES
from tallybank.operators.changes.cards import ISSUE_CARDS
from tallybank.operators.changes.customers import DELETE_CUSTOMERS, UPDATE_CONTACTS
from tallybank.operators.changes.ledger import POST_TRANSACTIONS, RUN_LEDGER
from tallybank.operators.changes.loading import LOAD_ROWS
from tallybank.operators.changes.replacements import REPLACE_CARDS, with_old_numbers
from tallybank.operators.changes.replay import replay_journal
from tallybank.operators.changes.requests import (
    ASSIGN_REQUESTS,
    OPEN_REQUESTS,
    UPDATE_REQUESTS,
)
from tallybank.operators.changes.reviews import add_reviews
from tallybank.operators.changes.rule import Rule
from tallybank.operators.changes.service_desk import run_service_desk
from tallybank.policy import BUSINESS_DATE
from tallybank.sources.journal import read_journal
from tallybank.sources.scratch import resolve_output_folder
from tallybank.sources.snapshots import SnapshotWriter, open_snapshot


def _apply_rule(
    rule: Rule,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    journal: str | None,
) -> Run:
    base_snapshot = open_snapshot(spark, input_dir)
    writer = SnapshotWriter(
        spark, resolve_output_folder(spark, output_dir), base_snapshot
    )
    return Run(
        rule,
        base_snapshot,
        apply_commands(writer, read_journal(spark, input_dir, journal), rule),
    )


def load_bank(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Load raw text rows into all tables, quarantining rows that violate a declared constraint."""
    outcomes = _apply_rule(LOAD_ROWS, spark, input_dir, output_dir, journal).outcomes
    return outcomes.selectExpr(
        "seq", "target_table", "accepted", "reason", "new_id AS row_id"
    )


def post_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Post card transactions in order, rejecting invalid cards and overdrafts."""
    outcomes = _apply_rule(
        POST_TRANSACTIONS, spark, input_dir, output_dir, journal
    ).outcomes
    return outcomes.select("seq", "account_id", "accepted", "reason", "balance_after")


def close_ledger_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Apply postings and account updates in journal order, then reconcile every account."""
    run = _apply_rule(RUN_LEDGER, spark, input_dir, output_dir, journal)
    return reconcile_accounts(run.before.bank, run.after.bank, run.outcomes)


def sync_card_validity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Apply account updates, propagate each account's status to its cards, and return all cards."""
    bank = _apply_rule(
        UPDATE_ACCOUNTS, spark, input_dir, output_dir, journal
    ).after.bank
    cards = bank.bank_cards.join(bank.accounts, "account_id", "left")
    return cards.select(
        "card_id", "account_id", "account_status", "balance", "validity"
    )


def issue_cards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Issue new cards, enforcing one card per account and unique card numbers."""
    outcomes = _apply_rule(ISSUE_CARDS, spark, input_dir, output_dir, journal).outcomes
    return outcomes.selectExpr(
        "seq", "account_id", "accepted", "reason", "new_id AS card_id"
    )


def replace_cards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Process card orders as replacements, each overwriting its account's latest card."""
    run = _apply_rule(REPLACE_CARDS, spark, input_dir, output_dir, journal)
    outcomes = with_old_numbers(run.outcomes, run.before.bank)
    return outcomes.select(
        "seq", "account_id", "card_id", "old_card_number", "accepted", "reason"
    )


def append_service_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Append new service requests with auto-incrementing IDs."""
    return _apply_rule(
        OPEN_REQUESTS, spark, input_dir, output_dir, journal
    ).outcomes.selectExpr(
        "seq",
        "accepted",
        "new_id AS request_id",
        "customer_id",
        "branch_id",
        "request_type",
        "value_date AS date_requested",
    )


def assign_employee_to_service_request(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Assign open service requests to employees of the same branch."""
    outcomes = _apply_rule(
        ASSIGN_REQUESTS, spark, input_dir, output_dir, journal
    ).outcomes
    return outcomes.select("seq", "request_id", "accepted", "reason", "assignee_after")


def close_service_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Update service requests, rejecting closures without an employee or a resolution date."""
    outcomes = _apply_rule(
        UPDATE_REQUESTS, spark, input_dir, output_dir, journal
    ).outcomes
    return outcomes.select("seq", "request_id", "accepted", "reason", "duration_days")


def add_client_feedback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Record reviews, attributing each to the employee on the customer's latest closed request."""
    return _apply_rule(
        add_reviews(today), spark, input_dir, output_dir, journal
    ).outcomes.selectExpr(
        "seq",
        "accepted",
        "reason",
        "customer_id",
        "request_id",
        "employee_id",
        "new_id AS feedback_id",
    )


def service_desk_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply assignments, request updates and reviews in journal order."""
    return _apply_rule(
        run_service_desk(today), spark, input_dir, output_dir, journal
    ).outcomes.selectExpr(
        "seq",
        "kind",
        "accepted",
        "reason",
        "if(accepted, request_id, NULL) AS request_id",
        "if(accepted, employee_id, NULL) AS employee_id",
    )


def update_customer_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Apply email and address updates, and return every customer's contact details."""
    run = _apply_rule(UPDATE_CONTACTS, spark, input_dir, output_dir, journal)
    update_counts = run.outcomes.where("accepted").groupBy("customer_id").count()
    return run.after.bank.customers.join(update_counts, "customer_id", "left").select(
        "customer_id",
        "email",
        "address",
        coalesce("count", lit(0)).alias("update_count"),
    )


def delete_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Delete customers unless they are still referenced by accounts, requests or reviews."""
    outcomes = _apply_rule(
        DELETE_CUSTOMERS, spark, input_dir, output_dir, journal
    ).outcomes
    return outcomes.select("seq", "customer_id", "accepted", "reason")


def delete_branches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Delete branches, cascading to requests and staff, unless other rows reference the staff."""
    return _apply_rule(
        DELETE_BRANCHES, spark, input_dir, output_dir, journal
    ).outcomes.select(
        "seq",
        "branch_id",
        "accepted",
        "reason",
        "deleted_requests",
        "deleted_employees",
    )


def apply_command_journal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Replay every insert, update and delete in journal order, enforcing all rules."""
    outcomes = _apply_rule(
        replay_journal(today), spark, input_dir, output_dir, journal
    ).outcomes
    return outcomes.selectExpr("seq", "kind", "accepted", "reason", "new_id AS row_id")
