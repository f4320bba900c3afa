"""Process card postings and account updates together, in sequence order.

A posting is rejected if its card is invalid, if it is a debit larger than the balance, or if it is
incomplete, has an unknown reference or would overflow the balance. Like any account change, an
accepted posting resets the validity of the account's cards, so a card still marked valid on a
frozen account allows exactly one posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.money import balance_from_cents, is_credit, to_cents
from tallybank.functions.rules import first_failure_reason
from tallybank.functions.statuses import card_validity_for_status
from tallybank.operators.changes import accounts
from tallybank.operators.changes.balance_fold import REJECTION_REASONS, UNSET
from tallybank.operators.changes.rule import (
    Fetch,
    Rule,
    to_outcomes,
    build_insert_edit,
    new_id,
    build_new_rows,
    filter_by_kind,
    with_decision,
)
from tallybank.operators.changes.running_balance import compute_running_balances
from tallybank.operators.common.frames import union_all
from tallybank.operators.common.lifetimes import look_up, with_lifetime
from tallybank.schema import CARD_TRANSACTIONS
from tallybank.sources.journal import select_commands
from tallybank.sources.scratch import materialize

POSTING = "post_transaction"
KINDS = (POSTING, accounts.KIND)

_TABLES = (
    "accounts",
    "bank_cards",
    "card_transactions",
    "transaction_counterparts",
    "transaction_types",
)


def _coalesce_unset(value: Column) -> Column:
    return coalesce(value.cast("bigint"), lit(UNSET))


def _build_entries(bank: Bank, commands: DataFrame) -> DataFrame:
    """Build the input to ``compute_running_balances``. An unknown ``account_id`` becomes null."""
    card_columns = (
        "account_id AS card_account_id",
        "validity IS NOT FALSE AS card_valid",
        "inserted_at AS card_since",
    )
    account_columns = ("account_id AS known_id", "balance AS stored", "account_status")
    type_columns = ("is_positive", "true AS type_found")
    counterparts = bank.transaction_counterparts
    enriched = look_up(
        commands, counterparts, "counterpart_id", "true AS counterpart_found"
    )
    enriched = look_up(
        enriched, with_lifetime(bank.bank_cards), "card_id", *card_columns
    )
    enriched = enriched.withColumn(
        "account_id", coalesce("account_id", "card_account_id")
    )
    enriched = look_up(enriched, bank.accounts, "account_id", *account_columns)
    enriched = look_up(
        enriched, bank.transaction_types, "transaction_type_id", *type_columns
    )

    is_incomplete = expr("""amount IS NULL OR value_date IS NULL OR type_found IS NULL
           OR (counterpart_id IS NOT NULL AND counterpart_found IS NULL)""")
    is_malformed = when(col("kind") == POSTING, is_incomplete).otherwise(
        accounts.is_unknown_status()
    )
    cents, credit = to_cents("amount"), is_credit()
    entry_columns = {
        "account_id": col("known_id"),
        "cents": _coalesce_unset(to_cents("stored")),
        "validity": _coalesce_unset(card_validity_for_status("account_status")),
        "synced_at": lit(UNSET),
        "card_validity": _coalesce_unset(col("card_valid")),
        "card_since": _coalesce_unset(col("card_since")),
        "needs_cents": _coalesce_unset(when(~credit, cents)),
        "adds_cents": coalesce(when(credit, cents).otherwise(-cents), lit(0)),
        "sets_cents": _coalesce_unset(to_cents("balance")),
        "sets_validity": _coalesce_unset(card_validity_for_status("new_status")),
        "malformed": is_malformed.eqNullSafe(True).cast("int"),
    }
    return enriched.withColumns(entry_columns).selectExpr(
        *dict.fromkeys([*commands.columns, *entry_columns])
    )


def _decide(bank: Bank, journal: DataFrame) -> DataFrame:
    entries = materialize(_build_entries(bank, select_commands(journal, *KINDS)))
    matched = with_decision(
        compute_running_balances(entries.where("account_id IS NOT NULL")),
        get(lit(list(REJECTION_REASONS)), col("verdict").cast("int")),
    )
    unmatched = with_decision(
        entries.where("account_id IS NULL"),
        first_failure_reason(
            account_not_found=col("kind") != POSTING,
            card_invalid=col("card_validity") == 0,
            constraint_violation=lit(True),
        ),
    )
    return to_outcomes(
        union_all([matched, unmatched]),
        balance_after=balance_from_cents("cents_after"),
        new_id=new_id(bank, CARD_TRANSACTIONS, journal, POSTING),
    )


def posted_rows(accepted: DataFrame) -> DataFrame:
    column_mapping = {"bank_card_id": "card_id", "transaction_date": "value_date"}
    return build_new_rows(
        filter_by_kind(accepted, POSTING), CARD_TRANSACTIONS, **column_mapping
    )


def _build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    return {
        "card_transactions": build_insert_edit(posted_rows(accepted)),
        **accounts.account_edits(bank, filter_by_kind(accepted, *KINDS)),
    }


def _fetch_referenced_rows(fetch: Fetch, commands: DataFrame) -> dict[str, DataFrame]:
    """Fetch the referenced cards, accounts and counterparts, plus those accounts' other cards."""
    referenced_cards = fetch("bank_cards", commands.select("card_id"))
    account_ids = materialize(
        referenced_cards.select("account_id")
        .union(commands.select("account_id"))
        .distinct()
    )
    return {
        "accounts": fetch("accounts", account_ids),
        "bank_cards": fetch("bank_cards", account_ids),
        "transaction_counterparts": fetch(
            "transaction_counterparts", commands.select("counterpart_id")
        ),
    }


POST_TRANSACTIONS = Rule(
    (POSTING,), _TABLES, _decide, _build_edits, _fetch_referenced_rows
)
RUN_LEDGER = Rule(KINDS, _TABLES, _decide, _build_edits, _fetch_referenced_rows)
