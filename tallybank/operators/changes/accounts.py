"""Account updates. Any accepted change resets card validity based on the account status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.rules import first_failure_reason
from tallybank.functions.statuses import card_validity_for_status
from tallybank.operators.changes.rule import (
    Rule,
    to_outcomes,
    last_non_null,
    with_decision,
)
from tallybank.operators.common.frames import skew_join
from tallybank.operators.common.lifetimes import look_up, with_lifetime
from tallybank.schema import ACCOUNT_STATUSES
from tallybank.sources.journal import select_commands

KIND = "update_account"


def is_unknown_status() -> Column:
    return ~col("new_status").isin(*ACCOUNT_STATUSES)


def _evaluate_commands(bank: Bank, journal: DataFrame) -> DataFrame:
    commands = look_up(
        select_commands(journal, KIND), bank.accounts, "account_id", "true AS found"
    )
    reason = first_failure_reason(
        account_not_found=col("found").isNull(),
        constraint_violation=is_unknown_status(),
    )
    return to_outcomes(with_decision(commands, reason))


def account_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    """Build the account and card validity edits for accepted updates and postings."""
    latest_changes = accepted.groupBy("account_id").agg(
        last_non_null("coalesce(balance_after, balance)").alias("new_balance"),
        last_non_null("new_status").alias("new_status"),
        F.max("seq").alias("synced_at"),
    )
    accounts = bank.accounts.join(latest_changes, "account_id", "left").withColumns(
        {
            "balance": coalesce("new_balance", "balance"),
            "account_status": coalesce("new_status", "account_status"),
        }
    )
    is_updated = col("synced_at").isNotNull()
    target_validity = accounts.where(is_updated).select(
        "account_id",
        "synced_at",
        card_validity_for_status("account_status").alias("due"),
    )
    outdated_condition = (
        "due IS NOT NULL AND due IS DISTINCT FROM validity AND synced_at >= inserted_at"
    )
    cards = (
        skew_join(with_lifetime(bank.bank_cards), target_validity, "account_id", "left")
        .withColumn("outdated", expr(outdated_condition))
        .withColumn("validity", expr("if(outdated, due, validity)"))
    )
    return {
        "accounts": TableEdit(revised=accounts, changed=is_updated),
        "bank_cards": TableEdit(revised=cards, changed=col("outdated")),
    }


UPDATE_ACCOUNTS = Rule(
    (KIND,), ("accounts", "bank_cards"), _evaluate_commands, account_edits
)
