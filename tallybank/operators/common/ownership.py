"""Joins from a transaction to its owner through the card, account and customer tables.

These tables are joined to each other first, so the much larger transaction table is shuffled once
rather than once per join. The inner joins drop orphaned cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallybank.bank import Bank
from tallybank.functions.money import card_sum


def cards(bank: Bank) -> DataFrame:
    """Return the cards with ``card_id`` renamed to the transaction join key, ``bank_card_id``."""
    return bank.bank_cards.withColumnRenamed("card_id", "bank_card_id")


def join_card_accounts(bank: Bank) -> DataFrame:
    return cards(bank).join(bank.accounts, "account_id")


def join_card_owners(bank: Bank) -> DataFrame:
    return join_card_accounts(bank).join(bank.customers, "customer_id")


def activity_per_card(transactions: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate the transaction count, gross turnover and latest transaction date per card.

    Aggregating before any join lets each task reduce even a hot card to a few rows before the
    shuffle.
    """
    return transactions.groupBy("bank_card_id", *extra_keys).agg(
        count("*").alias("transaction_count"),
        card_sum("amount").alias("turnover"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def roll_up_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Roll up the ``activity_per_card`` measures to a coarser grain."""
    return activity.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("turnover").alias("turnover"),
        F.max("last_transaction_date").alias("last_transaction_date"),
    )


def activity_per_customer(bank: Bank, transactions: DataFrame) -> DataFrame:
    """Aggregate activity by the account's ``customer_id``, whether or not the customer exists."""
    activity = activity_per_card(transactions).join(
        join_card_accounts(bank), "bank_card_id"
    )
    return roll_up_activity(activity, "customer_id")
