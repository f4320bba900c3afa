"""Point-in-time ledger queries interleaved with postings in the journal."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallybank.bookkeeping import Run, apply_commands
from tallybank.edits import TableEdit
from tallybank.operators.changes.ledger import RUN_LEDGER
from tallybank.operators.lookups.enquiries import KINDS, Ledger
from tallybank.schema import CARD_TRANSACTIONS
from tallybank.session import without_broadcasts
from tallybank.sources import layout
from tallybank.sources.journal import select_commands, read_journal
from tallybank.sources.scratch import materialize, resolve_output_folder, scratch_scope
from tallybank.sources.snapshots import (
    SnapshotWriter,
    StoredTable,
    to_ddl,
    open_snapshot,
)

ANSWERS = "enquiry_answers"
STATEMENT_LINES = "statement_lines"

_EMPTY_TABLES = {
    ANSWERS: StoredTable("""seq bigint, kind string, balance decimal(10,2),
           transaction_count bigint, total_amount decimal(38,2)"""),
    STATEMENT_LINES: StoredTable(f"seq bigint, {to_ddl(CARD_TRANSACTIONS.schema)}"),
}


def answer_ledger_enquiries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Apply ledger commands and answer each query as of its position in the journal.

    The postings, the clustered copy and the answers are published sequentially, so an interrupted
    run resumes from the first incomplete step.
    """
    base_snapshot = open_snapshot(spark, input_dir)
    base_snapshot = replace(
        base_snapshot, tables=_EMPTY_TABLES | dict(base_snapshot.tables)
    )
    writer = SnapshotWriter(
        spark, resolve_output_folder(spark, output_dir), base_snapshot
    )
    commands = read_journal(spark, input_dir, journal)
    apply_commands(writer, commands, RUN_LEDGER)
    if not layout.is_clustered_copy_current(writer.latest):
        layout.write_clustered(writer.latest, writer)

    run = Run(RUN_LEDGER, base_snapshot, writer.latest)
    ledger = Ledger(run.before.bank, run.after.bank, run.outcomes)
    # Disable broadcast joins: both sides of every join below scale with the bank or the journal.
    with scratch_scope(spark), without_broadcasts(spark):
        queries = select_commands(commands, *KINDS)
        pending_queries = materialize(
            queries.join(run.after.read(ANSWERS), "seq", "left_anti")
        )
        if not pending_queries.isEmpty():
            ledger = ledger.narrowed_to(pending_queries)
            staged_lines = writer.stage_edit(
                STATEMENT_LINES,
                TableEdit(inserted=ledger.statement_lines(pending_queries)),
            )
            answers = ledger.answers(
                pending_queries,
                staged_lines.read_folders(spark, staged_lines.folders[-1:]),
            )
            staged_answers = writer.stage_edit(ANSWERS, TableEdit(inserted=answers))
            writer.publish({STATEMENT_LINES: staged_lines, ANSWERS: staged_answers})
    return writer.latest.added_since(base_snapshot, ANSWERS)
