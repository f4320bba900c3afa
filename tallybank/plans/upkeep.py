"""Maintenance jobs that atomically move rows from bank tables to archive or quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallybank.edits import TableEdit
from tallybank.operators.changes.archiving import (
    ARCHIVE_TABLES,
    closed_accounts,
    split_archivable_rows,
)
from tallybank.operators.common.frames import union_all
from tallybank.operators.quality.cleaning import validate_rows
from tallybank.schema import TABLES
from tallybank.session import map_concurrently
from tallybank.sources.drafts import drafts_for
from tallybank.sources.scratch import resolve_output_folder, scratch_scope
from tallybank.sources.snapshots import (
    Snapshot,
    SnapshotWriter,
    StoredTable,
    open_snapshot,
)

QUARANTINE_TABLES = {name: f"set_aside_{name}" for name in TABLES}


def _with_side_tables(
    snapshot: Snapshot, side_names: dict[str, str], extra_ddl: str = ""
) -> Snapshot:
    """Return the snapshot with any missing side tables added as empty tables."""
    empty_tables = {
        side_name: StoredTable(snapshot.tables[name].schema + extra_ddl)
        for name, side_name in side_names.items()
    }
    return replace(snapshot, tables=empty_tables | dict(snapshot.tables))


def _publish_split(
    writer: SnapshotWriter,
    retained: Mapping[str, DataFrame | StoredTable],
    removed: Mapping[str, DataFrame],
) -> None:
    """Overwrite source tables with ``retained`` rows and append ``removed`` rows to side tables.

    IDs of removed rows are not reused. Already staged tables in ``retained`` are published as is.
    """
    revised_names = [
        name for name, table in retained.items() if isinstance(table, DataFrame)
    ]
    edits = {name: TableEdit(revised=retained[name]) for name in revised_names}
    edits |= {name: TableEdit(inserted=df) for name, df in removed.items()}
    staged = map_concurrently(
        writer.spark, lambda name: writer.stage_edit(name, edits[name]), edits
    )
    last_ids = (
        writer.spark.range(1)
        .select(*map(writer.latest.bank.last_id, revised_names))
        .first()
    )
    staged |= {
        name: replace(staged[name], last_id=last_id)
        for name, last_id in zip(revised_names, last_ids)
    }
    writer.publish({**retained, **staged})


def archive_closed_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move closed, zero-balance accounts, their cards and transactions to ``archived_`` tables."""
    base_snapshot = _with_side_tables(open_snapshot(spark, input_dir), ARCHIVE_TABLES)
    writer = SnapshotWriter(
        spark, resolve_output_folder(spark, output_dir), base_snapshot
    )
    with scratch_scope(spark):
        retained, archivable = split_archivable_rows(writer.latest.bank)
        if not writer.latest.version or not archivable["accounts"].isEmpty():
            _publish_split(
                writer,
                retained,
                {ARCHIVE_TABLES[name]: archivable[name] for name in archivable},
            )
    return closed_accounts(base_snapshot.bank)


def clean_bank(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and their dependent rows in ``set_aside_`` tables, and list them."""
    base_snapshot = _with_side_tables(
        open_snapshot(spark, input_dir), QUARANTINE_TABLES, ", reason string"
    )
    writer = SnapshotWriter(
        spark, resolve_output_folder(spark, output_dir), base_snapshot
    )
    with scratch_scope(spark), drafts_for(writer) as drafts:
        validation_results = validate_rows(writer.latest.bank, drafts.write).items()
        valid_tables = map_concurrently(spark, drafts.stage_kept, TABLES)
        invalid_dfs = {
            QUARANTINE_TABLES[name]: df.where("reason IS NOT NULL")
            for name, df in validation_results
        }
        _publish_split(writer, valid_tables, invalid_dfs)
    return union_all(
        writer.latest.added_since(base_snapshot, QUARANTINE_TABLES[name]).selectExpr(
            f"'{name}' AS table_name", f"{table.key} AS row_id", "reason"
        )
        for name, table in TABLES.items()
    )
