"""Apply any change rule to a stream of commands.

Each micro-batch runs the same code as a batch job, including hot key handling. The published
snapshot holds the state between micro-batches, so it can be queried while the stream is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallybank.bookkeeping import apply_commands
from tallybank.operators.changes.rule import Rule, filter_by_kind
from tallybank.sources.journal import ARGUMENTS, JOURNAL_SCHEMA
from tallybank.sources.snapshots import SnapshotWriter
from tallybank.streaming.files import start


def apply_command_stream(
    commands_df: DataFrame,
    rule: Rule,
    writer: SnapshotWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies ``rule``.

    Duplicate deliveries may arrive at any time; other out-of-order commands are rejected.
    """

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        apply_commands(writer, batch_df, rule, streamed=True)

    sink = _select_rule_commands(commands_df, rule).writeStream.foreachBatch(
        apply_batch
    )
    return start(sink, writer.folder, "+".join(rule.kinds), interval)


def _select_rule_commands(commands_df: DataFrame, rule: Rule) -> DataFrame:
    """Filter to the rule's command kinds and set unused columns to null.

    Filters and projections inside ``foreachBatch`` are not pushed down to the file scan.
    """
    used_columns = {"seq", "kind"}.union(*(ARGUMENTS[kind] for kind in rule.kinds))
    unused_fields = [
        field for field in JOURNAL_SCHEMA if field.name not in used_columns
    ]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in unused_fields
    }
    return filter_by_kind(commands_df, *rule.kinds).withColumns(null_columns)
