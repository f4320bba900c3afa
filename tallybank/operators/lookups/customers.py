"""Customer, account and card lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, min_by

from tallybank.bank import Bank
from tallybank.functions.names import full_name_first_last
from tallybank.operators.common.frames import skew_join


def customers_by_id(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the full record for each requested ``customer_id`` that exists."""
    return skew_join(questions, bank.customers, "customer_id")


def document_holders(bank: Bank) -> DataFrame:
    """Map each identification code or passport number to its customer (the lowest id if shared)."""
    documents = array("identification_code_number", "passport_number")
    return (
        bank.customers.withColumn("document_number", explode(documents))
        .groupBy("document_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            min_by(full_name_first_last(), "customer_id").alias("full_name"),
        )
    )


def check_customer_registration(bank: Bank, questions: DataFrame) -> DataFrame:
    """Find the customer, if any, whose identification code or passport is ``document_number``."""
    return skew_join(
        questions, document_holders(bank), "document_number", "left"
    ).select(
        *questions.columns,
        col("customer_id").isNotNull().alias("found"),
        "customer_id",
        "full_name",
    )


def card_balance(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the balance of the account linked to each ``card_id``."""
    balances = bank.bank_cards.join(bank.accounts, "account_id").select(
        "card_id", "balance"
    )
    return skew_join(questions, balances, "card_id")


def account_card_status(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the status of each ``account_id`` and the validity of each of its cards."""
    statuses = bank.accounts.join(bank.bank_cards, "account_id").select(
        "account_id",
        "card_id",
        "account_status",
        col("validity").alias("associated_card_validity"),
    )
    return skew_join(questions, statuses, "account_id")
