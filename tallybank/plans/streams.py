"""Streaming jobs that process all available input, stop, and return the table they maintain.

When rerun with the same ``output_dir``, each job processes only new files, either in one batch or
``files_per_batch`` at a time, oldest first. A command that arrives after a later one has been
applied is rejected as ``out_of_order``. To keep a stream running instead, use
``tallybank.streaming`` with an ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybank.bookkeeping import Run
from tallybank.operators.analytics.overviews import branch_sizes
from tallybank.operators.changes.branches import DELETE_BRANCHES
from tallybank.operators.changes.cards import ISSUE_CARDS
from tallybank.operators.changes.ledger import RUN_LEDGER
from tallybank.operators.changes.requests import UPDATE_REQUESTS
from tallybank.operators.changes.rule import Rule
from tallybank.schema import CARD_TRANSACTIONS
from tallybank.sources.journal import JOURNAL_SCHEMA, resolve_journal_path
from tallybank.sources.scratch import resolve_output_folder
from tallybank.sources.snapshots import SnapshotWriter, open_snapshot
from tallybank.streaming.commands import apply_command_stream
from tallybank.streaming.files import read_file_stream
from tallybank.streaming.transactions import (
    HISTORY,
    MONTHLY_ACTIVITY,
    LiveTableWriter,
    LiveTable,
)


def _run_command_stream(
    rule: Rule,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    journal: str | None,
    files_per_batch: int | None,
) -> Run:
    base_snapshot = open_snapshot(spark, input_dir)
    writer = SnapshotWriter(
        spark, resolve_output_folder(spark, output_dir), base_snapshot
    )
    path = resolve_journal_path(input_dir, journal)
    commands = read_file_stream(spark, path, JOURNAL_SCHEMA, files_per_batch)
    apply_command_stream(commands, rule, writer).awaitTermination()
    return Run(rule, base_snapshot, writer.latest)


def _refresh_live_table(
    table: LiveTable,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    arrivals: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    snapshot = open_snapshot(spark, input_dir)
    writer = LiveTableWriter(spark, table, resolve_output_folder(spark, output_dir))
    if snapshot.version and not arrivals:
        writer.follow_bank(input_dir).awaitTermination()
    else:
        path = str(arrivals or snapshot.tables[CARD_TRANSACTIONS.name].folders[0])
        transaction_stream = read_file_stream(
            spark, path, CARD_TRANSACTIONS.schema, files_per_batch
        )
        writer.follow_files(transaction_stream, path, snapshot).awaitTermination()
    return writer.read()


def post_transactions_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream postings and account updates into the ledger and return one outcome per command."""
    run = _run_command_stream(
        RUN_LEDGER, spark, input_dir, output_dir, journal, files_per_batch
    )
    return run.outcomes.select(
        "seq", "kind", "account_id", "accepted", "reason", "balance_after"
    )


def issue_cards_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Issue cards from a command stream and return one row per issued card."""
    run = _run_command_stream(
        ISSUE_CARDS, spark, input_dir, output_dir, journal, files_per_batch
    )
    issued_cards = run.outcomes.where("accepted").withColumn("card_id", col("new_id"))
    return issued_cards.select("seq", "card_id", "account_id", "new_card.*").drop(
        "cvv_code"
    )


def close_service_requests_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply a stream of service request updates and return the full updated table."""
    run = _run_command_stream(
        UPDATE_REQUESTS, spark, input_dir, output_dir, journal, files_per_batch
    )
    return run.after.bank.service_requests


def delete_branches_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply a stream of branch deletions and return one row per remaining branch."""
    run = _run_command_stream(
        DELETE_BRANCHES, spark, input_dir, output_dir, journal, files_per_batch
    )
    return branch_sizes(run.after.bank)


def transaction_history_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new transactions from the bank, or from ``arrivals``, to the enriched history."""
    return _refresh_live_table(
        HISTORY, spark, input_dir, output_dir, arrivals, files_per_batch
    )


def monthly_customer_activity_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's monthly transaction count and turnover."""
    return _refresh_live_table(
        MONTHLY_ACTIVITY, spark, input_dir, output_dir, arrivals, files_per_batch
    )
