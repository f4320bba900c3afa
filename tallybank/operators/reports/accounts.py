"""Reports on accounts, their balances and their owners. Currencies are never converted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct

from tallybank.bank import Bank
from tallybank.functions.money import money_sum, rounded_mean
from tallybank.schema import FROZEN, OPEN


def above_average_balances(bank: Bank) -> DataFrame:
    """Return accounts with a balance at or above the overall mean, with their owners."""
    totals = bank.accounts.agg(
        struct(money_sum("balance").alias("total"), count("*").alias("accounts"))
    ).scalar()
    # Multiply by the count instead of dividing the total to avoid rounding the mean.
    return (
        bank.accounts.where(col("balance") * totals["accounts"] >= totals["total"])
        .join(bank.customers, "customer_id")
        .select("customer_id", "first_name", "last_name", "account_number", "balance")
    )


def accounts_without_card(bank: Bank) -> DataFrame:
    """Return accounts of any status that have no card, with their owners."""
    accounts_with_cards = bank.bank_cards.select("account_id").distinct()
    return (
        bank.accounts.join(accounts_with_cards, "account_id", "left_anti")
        .join(bank.customers, "customer_id")
        .select("customer_id", "first_name", "last_name", "account_number")
    )


def balance_by_currency(bank: Bank) -> DataFrame:
    """Return the mean and maximum balance per currency."""
    return (
        bank.accounts.groupBy("currency")
        .agg(
            rounded_mean(money_sum("balance"), count("*"), 10, 2).alias("avg_balance"),
            F.max("balance").alias("max_balance"),
        )
        .orderBy(asc_nulls_last("currency"))
    )


def frozen_accounts(bank: Bank) -> DataFrame:
    """Return frozen accounts with their owners."""
    return (
        bank.accounts.where(col("account_status") == FROZEN)
        .join(bank.customers, "customer_id")
        .select(
            "customer_id", "last_name", "first_name", "account_id", "account_number"
        )
    )


def longest_standing_customers(bank: Bank, top: int = 10) -> DataFrame:
    """Return customers with the oldest open accounts. Customers with the same name are grouped."""
    return (
        bank.accounts.where(col("account_status") == OPEN)
        .groupBy("customer_id")
        .agg(F.min("date_opened").alias("date_opened"))
        .join(bank.customers, "customer_id")
        .groupBy("first_name", "last_name")
        .agg(F.min("date_opened").alias("oldest_opened_date"))
        .orderBy("oldest_opened_date", "last_name", "first_name")
        .limit(top)
    )


def balance_per_city(bank: Bank) -> DataFrame:
    """Sum all account balances by the customer's ``city_id`` as ``local_balance``."""
    return (
        bank.accounts.groupBy("customer_id")
        .agg(money_sum("balance").alias("balance"))
        .join(bank.customers, "customer_id")
        .groupBy("city_id")
        .agg(F.sum("balance").alias("local_balance"))
    )
