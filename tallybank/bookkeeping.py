"""Apply command batches to the published snapshot with exactly-once semantics."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallybank.edits import TableEdit
from tallybank.operators.changes.rule import Rule, filter_by_kind, with_decision
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.session import map_concurrently, run_concurrently
from tallybank.sources.journal import select_commands
from tallybank.sources.scratch import materialize, scratch_scope
from tallybank.sources.snapshots import OUTCOMES, Snapshot, SnapshotWriter, StoredTable


@dataclass(frozen=True)
class Run:
    """The snapshots before and after applying a rule to one or more batches."""

    rule: Rule
    before: Snapshot
    after: Snapshot

    @property
    def outcomes(self) -> DataFrame:
        return filter_by_kind(self.after.outcomes(since=self.before), *self.rule.kinds)


def apply_commands(
    writer: SnapshotWriter, journal: DataFrame, rule: Rule, streamed: bool = False
) -> Snapshot:
    """Apply the journal commands that match the rule's kinds and publish the next snapshot.

    The outcome log is published together with the tables, and commands already in it are skipped.
    This makes a batch idempotent: it can be retried after a failure at any point, or redelivered
    as part of a later batch.

    A ``streamed`` batch processes only the rows it references and writes updates as patches. New
    commands that precede an already applied command are rejected as ``out_of_order``.
    """
    snapshot, spark = writer.latest, writer.spark
    if not snapshot.version:
        snapshot.verify_schemas(rule.tables)

    with scratch_scope(spark):
        commands, table_subsets, late_outcomes = (
            filter_by_kind(journal, *rule.kinds),
            {},
            [],
        )
        if has_log := bool(snapshot.tables[OUTCOMES].folders):
            commands = _filter_unapplied_commands(materialize(commands), snapshot)
        if streamed or has_log:
            # Materialize so the planner knows whether the commands are small enough to broadcast.
            commands = materialize(commands)
            if snapshot.version and commands.isEmpty():
                return snapshot
        if streamed:
            commands, *late_outcomes = _split_late_commands(commands, snapshot, rule)
            referenced = rule.named_rows(snapshot.read, commands)
            table_subsets = map_concurrently(
                spark, lambda name: materialize(referenced[name]), referenced
            )

        bank = snapshot.bank.narrowed_to(**table_subsets)
        outcome_log = _stage_outcome_log(
            writer, union_all([rule.decide(bank, commands), *late_outcomes]), rule
        )
        outcomes = outcome_log.read_folders(spark, outcome_log.folders[-1:])
        accepted = outcomes.where("accepted")
        edits = {} if accepted.isEmpty() else rule.edits(bank, accepted)

        def stage_table(name: str) -> StoredTable:
            edit = edits[name]
            if streamed and edit.changed is not None:
                return writer.stage_patch(
                    name, materialize(edit.revised.where(edit.changed))
                )
            return writer.stage_edit(name, edit)

        staged, last_ids = run_concurrently(
            spark,
            lambda: map_concurrently(spark, stage_table, edits),
            lambda: rule.last_ids(bank, outcomes),
        )
        for name, last_id in last_ids.items():
            staged[name] = replace(
                staged.get(name, snapshot.tables[name]), last_id=last_id
            )
    return writer.publish({OUTCOMES: outcome_log, **staged})


def _filter_unapplied_commands(commands: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Drop commands that are already in the outcome log.

    The ``seq`` predicate lets Parquet skip most of a large log. Of the remaining log rows, only
    those matching redelivered commands are shuffled.
    """
    min_seq = commands.agg(F.min("seq")).first()[0]
    logged = snapshot.read(OUTCOMES, commands.select("seq")).where(
        col("seq") >= lit(min_seq)
    )
    return skew_join(commands, logged.select("seq"), "seq", "left_anti")


def _split_late_commands(
    commands: DataFrame, snapshot: Snapshot, rule: Rule
) -> list[DataFrame]:
    """Return in-order commands, plus rejections for late ones if a ``seq`` watermark exists."""
    last_seqs = snapshot.tables[OUTCOMES].last_seqs
    watermarks = [last_seqs[kind] for kind in rule.kinds if kind in last_seqs]
    if not watermarks:
        return [commands]
    is_in_order = col("seq") > max(watermarks)
    late_commands = select_commands(commands.where(~is_in_order), *rule.kinds)
    return [
        commands.where(is_in_order),
        with_decision(late_commands, lit("out_of_order")),
    ]


def _stage_outcome_log(
    writer: SnapshotWriter, outcomes: DataFrame, rule: Rule
) -> StoredTable:
    observation = Observation()
    max_seq_exprs = (
        F.max(when(col("kind") == k, col("seq"))).alias(k) for k in rule.kinds
    )
    outcome_log = writer.stage_edit(
        OUTCOMES, TableEdit(inserted=outcomes.observe(observation, *max_seq_exprs))
    )
    watermarks = {
        kind: max(seq, outcome_log.last_seqs.get(kind, seq))
        for kind, seq in observation.get.items()
        if seq is not None
    }
    return replace(outcome_log, last_seqs={**outcome_log.last_seqs, **watermarks})
