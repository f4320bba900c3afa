"""Detect suspicious transactions that pass validation but need review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallybank.bank import Bank
from tallybank.functions.money import card_sum
from tallybank.operators.common.frames import skew_join
from tallybank.operators.common.ownership import cards
from tallybank.schema import CARD_TRANSACTIONS


def find_duplicate_transactions(bank: Bank) -> DataFrame:
    """Find groups of transactions that differ only by id, such as a payment submitted twice."""
    return (
        bank.card_transactions.groupBy(*CARD_TRANSACTIONS.columns[1:])
        .agg(
            count("*").alias("copies"),
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
        )
        .where("copies > 1")
    )


def find_expired_card_use(bank: Bank) -> DataFrame:
    """Find cards used after their expiration date, which is not checked during posting."""
    card_expirations = cards(bank).select(
        "bank_card_id", "account_id", "expiration_date"
    )
    return (
        skew_join(bank.card_transactions, card_expirations, "bank_card_id")
        .where("transaction_date > expiration_date")
        .groupBy(*card_expirations.columns)
        .agg(
            count("*").alias("transaction_count"),
            card_sum("amount").alias("turnover"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )
