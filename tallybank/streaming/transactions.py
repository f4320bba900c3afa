"""Tables updated incrementally from new transaction files or newly published bank versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.operators.analytics.time_series import monthly_customer_activity
from tallybank.operators.reports.transactions import transaction_history
from tallybank.schema import CARD_TRANSACTIONS
from tallybank.sources.scratch import materialize, scratch_scope
from tallybank.sources.snapshots import (
    Snapshot,
    SnapshotWriter,
    StoredTable,
    open_snapshot,
)
from tallybank.streaming.files import start


@dataclass(frozen=True)
class LiveTable:
    """A live table's name, initial empty state, and ``stage`` function that applies a batch."""

    name: str
    empty: StoredTable
    stage: Callable[[SnapshotWriter, Snapshot, DataFrame], StoredTable]


def _prune_bank_to_batch(transactions: DataFrame, source: Snapshot) -> Bank:
    """Prune the bank to these transactions and their related rows to avoid full-table shuffles."""
    card_ids = transactions.selectExpr("bank_card_id AS card_id")
    cards = materialize(source.read("bank_cards", card_ids))
    accounts = materialize(source.read("accounts", cards.select("account_id")))
    return source.bank.with_tables(
        card_transactions=transactions,
        bank_cards=cards,
        accounts=accounts,
        customers=source.read("customers", accounts.select("customer_id")),
        transaction_counterparts=source.read(
            "transaction_counterparts", transactions.select("counterpart_id")
        ),
    )


def _append_history(
    writer: SnapshotWriter, source: Snapshot, batch: DataFrame
) -> StoredTable:
    return writer.stage_edit(
        HISTORY.name,
        TableEdit(inserted=transaction_history(_prune_bank_to_batch(batch, source))),
    )


def _upsert_monthly_activity(
    writer: SnapshotWriter, source: Snapshot, batch: DataFrame
) -> StoredTable:
    """Add the batch's totals to the stored totals, upserting by customer and month.

    Late data can update any month, so a streaming aggregation would have to keep a second copy of
    the whole table in state indefinitely.
    """
    name = MONTHLY_ACTIVITY.name
    key = MONTHLY_ACTIVITY.empty.key
    batch_totals = materialize(
        monthly_customer_activity(_prune_bank_to_batch(batch, source))
    )
    existing_totals = writer.latest.read(name, batch_totals.select(*key))
    sums = (
        F.sum(measure).alias(measure) for measure in ("transaction_count", "turnover")
    )
    return writer.stage_patch(
        name,
        materialize(existing_totals.unionByName(batch_totals).groupBy(*key).agg(*sums)),
    )


HISTORY = LiveTable(
    "transaction_history",
    StoredTable("""transaction_id bigint, customer_name string, account_number string,
           transaction_type string, amount decimal(7,2), transaction_date date,
           counterpart_name string, counterpart_card_number string"""),
    _append_history,
)
MONTHLY_ACTIVITY = LiveTable(
    "monthly_customer_activity",
    StoredTable(
        "customer_id bigint, month_start date, transaction_count bigint, turnover decimal(38,2)",
        key=["customer_id", "month_start"],
    ),
    _upsert_monthly_activity,
)


class LiveTableWriter:
    """Maintains a live table in ``output_dir``, processing each transaction exactly once."""

    def __init__(self, spark: SparkSession, table: LiveTable, output_dir: str):
        self.spark = spark
        self.table = table
        self.output_dir = output_dir
        initial_snapshot = Snapshot(spark, {table.name: table.empty})
        self.writer = SnapshotWriter(
            spark, f"{output_dir}/{table.name}", initial_snapshot
        )

    def read(self) -> DataFrame:
        return self.writer.latest.read(self.table.name)

    def follow_files(
        self,
        transactions: DataFrame,
        path: str,
        source: Snapshot,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting the file stream from ``path``, treating the other tables as static."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if (
                self.writer.latest.batch_id is None
                or batch_id > self.writer.latest.batch_id
            ):
                with scratch_scope(self.spark):
                    self._add(materialize(batch), source, [path], batch_id)

        sink = transactions.writeStream.foreachBatch(process_batch)
        return start(sink, self.output_dir, self.table.name, interval)

    def follow_bank(self, bank_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start ingesting only the committed transactions listed in the manifests in ``bank_dir``.

        Each batch reads the bank snapshot of its latest manifest. If the transactions have been
        rewritten, for example by compaction, the table is rebuilt from scratch.
        """

        def process_manifests(manifests: DataFrame, _: int) -> None:
            version = manifests.agg(F.max("version")).first()[0]
            source = open_snapshot(self.spark, bank_dir, version)
            stored = source.tables[CARD_TRANSACTIONS.name]
            processed = set(self.writer.latest.tables[self.table.name].covers)
            if not processed <= set(stored.folders):
                empty_state = {self.table.name: self.table.empty}
                self.writer.latest, processed = (
                    replace(self.writer.latest, tables=empty_state),
                    set(),
                )
            if new_folders := [
                folder for folder in stored.folders if folder not in processed
            ]:
                with scratch_scope(self.spark):
                    self._add(
                        stored.read_folders(self.spark, new_folders),
                        source,
                        stored.folders,
                    )

        manifests = self.spark.readStream.text(
            f"{bank_dir}/_versions/*.json", wholetext=True
        )
        versions = manifests.selectExpr(
            "int(split_part(_metadata.file_name, '.', 1)) AS version"
        )
        sink = versions.writeStream.foreachBatch(process_manifests)
        return start(sink, self.output_dir, f"{self.table.name}_versions", interval)

    def _add(
        self,
        batch: DataFrame,
        source: Snapshot,
        source_paths: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        staged = self.table.stage(self.writer, source, batch)
        self.writer.publish(
            {self.table.name: replace(staged, covers=source_paths)}, batch_id
        )
