"""Archive closed, zero-balance accounts along with their cards and transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallybank.bank import Bank
from tallybank.functions.money import TOTAL_TYPE
from tallybank.operators.common.frames import skew_join
from tallybank.operators.common.ownership import activity_per_card, cards
from tallybank.schema import CLOSED
from tallybank.sources.scratch import materialize

ARCHIVE_TABLES = {
    name: f"archived_{name}" for name in ("accounts", "bank_cards", "card_transactions")
}


def _is_archivable() -> Column:
    return (col("account_status") == CLOSED) & (col("balance") == 0)


def split_archivable_rows(
    bank: Bank,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into rows to retain and rows to archive. Orphan rows are retained."""
    account_ids = materialize(
        bank.accounts.where(_is_archivable()).select("account_id")
    )
    card_ids = materialize(
        cards(bank).join(account_ids, "account_id").select("bank_card_id")
    )
    archive_ids = dict(zip(ARCHIVE_TABLES, (account_ids, account_ids, card_ids)))

    def filter_tables(how: str) -> dict[str, DataFrame]:
        return {
            name: skew_join(bank[name], ids, ids.columns, how)
            for name, ids in archive_ids.items()
        }

    return filter_tables("left_anti"), filter_tables("left_semi")


def closed_accounts(bank: Bank) -> DataFrame:
    """Return each closed account with its archive eligibility and totals for the rows to archive."""
    closed = bank.accounts.where(col("account_status") == CLOSED)
    closed = closed.withColumn("archived", _is_archivable())
    archive_totals = (
        cards(bank)
        .join(closed.where("archived"), "account_id", "left_semi")
        .join(activity_per_card(bank.card_transactions), "bank_card_id", "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("card_count"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("turnover").alias("turnover"),
        )
    )
    return closed.join(archive_totals, "account_id", "left").select(
        "account_id",
        "customer_id",
        "balance",
        "archived",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("card_count", "transaction_count")
        ),
        coalesce("turnover", lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
    )
