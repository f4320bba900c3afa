"""A clustered copy of the transactions for lookups by card and date, as Parquet has no such index.

The copy is partitioned by month and sorted by card and date within each partition. Lookups prune
partitions by month and use column statistics to skip the files and row groups of other cards.
"""

from __future__ import annotations

from dataclasses import replace

from tallybank.functions.dates import month_start
from tallybank.schema import CARD_TRANSACTIONS
from tallybank.sources.snapshots import CLUSTERED, Snapshot, SnapshotWriter


def is_clustered_copy_current(snapshot: Snapshot) -> bool:
    """Return whether a clustered copy exists and contains all transactions."""
    clustered = snapshot.tables.get(CLUSTERED)
    base = snapshot.tables[CARD_TRANSACTIONS.name]
    return clustered is not None and set(clustered.covers) == set(base.folders)


def write_clustered(source: Snapshot, writer: SnapshotWriter) -> Snapshot:
    """Publish the bank's tables with a clustered copy, replacing any previous copy.

    The result is valid input for any job. Lookups keep using the copy after new transactions post.
    """
    # The trailing id lets the range partitioner split a skewed (card, date) key across partitions.
    sort_keys = ["month_start", "bank_card_id", "transaction_date", "transaction_id"]
    transactions_df = source.bank.card_transactions.select(
        "*", month_start("transaction_date")
    )
    clustered_df = transactions_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    clustered = writer.stage_table(CLUSTERED, clustered_df, ["month_start"])
    source_folders = source.tables[CARD_TRANSACTIONS.name].folders
    return writer.publish(
        {**source.tables, CLUSTERED: replace(clustered, covers=source_folders)}
    )
