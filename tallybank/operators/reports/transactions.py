"""Reports on card transactions. Totals are gross: credits plus debits, regardless of currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, month

from tallybank.bank import Bank
from tallybank.functions.dates import in_year, within_months
from tallybank.functions.money import TOTAL_TYPE
from tallybank.functions.names import full_name_first_last, full_name_last_first
from tallybank.operators.common.ownership import (
    activity_per_card,
    activity_per_customer,
    join_card_owners,
    cards,
    roll_up_activity,
)

WITHDRAWAL = "Withdrawal"
NO_COUNTERPART = "N/A"


def _filter_recent_transactions(bank: Bank, today: date, months: int) -> DataFrame:
    return bank.card_transactions.where(
        within_months("transaction_date", today, months)
    )


def transaction_history(bank: Bank) -> DataFrame:
    """Return every transaction with its customer, account, type and counterpart.

    The widest columns are joined last to avoid shuffling them. ``bank.card_transactions`` may be a
    streaming DataFrame.
    """
    counterparts = bank.transaction_counterparts.withColumnRenamed(
        "counterpart_id", "known_id"
    )
    # Salt null join keys with the transaction id so they do not all shuffle to one partition.
    join_condition = expr(
        "nvl(counterpart_id, transaction_id) = known_id AND counterpart_id IS NOT NULL"
    )
    return (
        bank.card_transactions.join(counterparts, join_condition, "left")
        .join(join_card_owners(bank), "bank_card_id")
        .join(bank.transaction_types, "transaction_type_id")
        .select(
            "transaction_id",
            full_name_first_last().alias("customer_name"),
            "account_number",
            col("type_name").alias("transaction_type"),
            "amount",
            "transaction_date",
            coalesce("counterpart_name", lit(NO_COUNTERPART)).alias("counterpart_name"),
            "counterpart_card_number",
        )
    )


def recent_transactions(bank: Bank, today: date, months: int = 1) -> DataFrame:
    """Return transactions from the last ``months`` months with their customer, card and type."""
    return (
        _filter_recent_transactions(bank, today, months)
        .join(join_card_owners(bank), "bank_card_id")
        .join(bank.transaction_types, "transaction_type_id")
        .select(
            "transaction_id",
            full_name_first_last().alias("customer_name"),
            "card_number",
            col("type_name").alias("transaction_type"),
            "transaction_date",
        )
    )


def internal_transactions(bank: Bank) -> DataFrame:
    """Return transactions internal to the bank, sorted by type and then amount."""
    return (
        bank.card_transactions.join(
            bank.transaction_types.where("is_internal"), "transaction_type_id"
        )
        .select("transaction_id", "transaction_date", "amount", "type_name")
        .orderBy("type_name", "amount", "transaction_id")
    )


def largest_monthly_withdrawal(bank: Bank, year: int) -> DataFrame:
    """Return each month's largest withdrawal and its customer, including ties."""
    withdrawal_types = bank.transaction_types.where(col("type_name") == WITHDRAWAL)
    withdrawals = (
        bank.card_transactions.where(in_year("transaction_date", year))
        .join(withdrawal_types, "transaction_type_id", "left_semi")
        .withColumn("transaction_month", month("transaction_date"))
    )
    owners = join_card_owners(bank)
    # At most 12 rows to broadcast. A window rank would put all of a month's ties in one task.
    monthly_max_amounts = (
        withdrawals.groupBy("bank_card_id", "transaction_month")
        .agg(F.max("amount").alias("amount"))
        .join(owners, "bank_card_id")
        .groupBy("transaction_month")
        .agg(F.max("amount").alias("amount"))
    )
    return (
        withdrawals.join(
            broadcast(monthly_max_amounts), ["transaction_month", "amount"]
        )
        .join(owners, "bank_card_id")
        .select(
            "customer_id",
            full_name_first_last().alias("full_name"),
            "transaction_id",
            "transaction_month",
            col("amount").cast(TOTAL_TYPE).alias("total_withdrawal_amount"),
        )
        .orderBy("transaction_month", "transaction_id")
    )


def least_active_accounts(
    bank: Bank, today: date, months: int = 3, top: int = 10
) -> DataFrame:
    """Return the accounts with the fewest recent transactions, excluding those with none."""
    activity = activity_per_card(_filter_recent_transactions(bank, today, months)).join(
        cards(bank), "bank_card_id"
    )
    return (
        roll_up_activity(activity, "account_id")
        .join(bank.accounts, "account_id")
        .join(bank.customers, "customer_id")
        .select(
            "customer_id",
            full_name_last_first().alias("customer_name"),
            "account_id",
            "account_number",
            "transaction_count",
        )
        .orderBy("transaction_count", "account_id")
        .limit(top)
    )


def most_active_customers(
    bank: Bank, today: date, months: int = 1, top: int = 5
) -> DataFrame:
    """Return the top customers by recent transaction count across all their cards."""
    return (
        activity_per_customer(bank, _filter_recent_transactions(bank, today, months))
        .join(bank.customers, "customer_id")
        .orderBy(desc("transaction_count"), "customer_id")
        .limit(top)
        .select("first_name", "last_name", "transaction_count")
    )


def top_customers(bank: Bank) -> DataFrame:
    """Return all customers with transactions, sorted by all-time turnover descending."""
    return (
        activity_per_customer(bank, bank.card_transactions)
        .join(bank.customers, "customer_id")
        .select(
            "customer_id",
            full_name_first_last().alias("customer_name"),
            col("turnover").alias("total_transaction_amount"),
        )
        .orderBy(desc("total_transaction_amount"), "customer_id")
    )


def counterpart_activity(bank: Bank, year: int) -> DataFrame:
    """Count the year's transactions per counterpart name.

    Counterparts with the same name are grouped, as are those with a null name.
    """
    return (
        bank.card_transactions.where(in_year("transaction_date", year))
        .groupBy("counterpart_id")
        .count()
        .join(bank.transaction_counterparts, "counterpart_id")
        .groupBy("counterpart_name")
        .agg(F.sum("count").alias("total_transactions"))
        .orderBy(desc("total_transactions"), "counterpart_name")
    )


def transactions_by_card_type(bank: Bank, today: date, months: int = 6) -> DataFrame:
    """Count recent transactions per card type."""
    return (
        activity_per_card(_filter_recent_transactions(bank, today, months))
        .join(cards(bank), "bank_card_id")
        .groupBy("card_type")
        .agg(F.sum("transaction_count").alias("total_transactions"))
        .orderBy(desc("total_transactions"), "card_type")
    )
