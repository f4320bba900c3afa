"""Reconcile account balances between two ledger snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tallybank.bank import Bank
from tallybank.functions.money import is_credit, money_sum
from tallybank.operators.changes.ledger import POSTING
from tallybank.operators.changes.rule import filter_by_kind


def reconcile_accounts(before: Bank, after: Bank, outcomes: DataFrame) -> DataFrame:
    """Return each account's opening and closing balances with totals of the postings in between."""
    accepted = col("accepted")
    amount = col("amount")
    measures = {
        "credited": money_sum(when(accepted & is_credit(), amount)),
        "debited": money_sum(when(accepted & ~is_credit(), amount)),
        "accepted_count": count_if(accepted),
        "refused_count": count_if(~accepted),
    }
    posting_totals = (
        filter_by_kind(outcomes, POSTING)
        .join(after.transaction_types, "transaction_type_id", "left")
        .groupBy("account_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    closing_balances = after.accounts.selectExpr(
        "account_id", "balance AS closing_balance", "account_status"
    )
    return (
        before.accounts.selectExpr("account_id", "balance AS opening_balance")
        .join(closing_balances, "account_id")
        .join(posting_totals, "account_id", "left")
        .fillna(0, list(measures))
    )
