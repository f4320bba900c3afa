"""Card issuance, enforcing one card per account and unique card numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, expr, lit

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.rules import any_of, first_failure_reason, violates_constraints
from tallybank.operators.changes.inserts import (
    ID_COLUMN,
    id_claim,
    text_claim,
    with_key_conflicts,
)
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
from tallybank.operators.common.claims import NEEDS, TAKES
from tallybank.schema import BANK_CARDS, ID
from tallybank.sources.journal import NEW_CARD_SCHEMA, select_commands
from tallybank.sources.scratch import materialize

KIND = "issue_card"

KEYED_COLUMNS = {
    "accounts": ["account_id"],
    "bank_cards": ["card_number", "account_id"],
}


def with_insert_claims(commands: DataFrame) -> DataFrame:
    """Add each new card's validation error (``fault``) and ``claims`` on its account and number."""
    account_id = col("account_id")
    violations = [
        account_id.isNull(),
        *(
            violates_constraints(BANK_CARDS[name], f"new_card.{name}")
            for name in NEW_CARD_SCHEMA.names
        ),
    ]
    claims = array(
        id_claim("accounts", ID_COLUMN, account_id, NEEDS),
        id_claim("bank_cards", "account_id", account_id, TAKES),
        text_claim("bank_cards", "card_number", col("new_card.card_number"), TAKES),
    )
    return commands.withColumns(
        {
            "fault": first_failure_reason(constraint_violation=any_of(violations)),
            "claims": claims,
        }
    )


def reason() -> Column:
    """Return the rejection reason for a new card. Requires ``with_key_conflicts`` to run first."""
    return first_failure_reason(
        card_exists=array_contains("taken", "bank_cards.account_id"),
        constraint_violation=expr(
            "fault IS NOT NULL OR array_size(taken || lacking) > 0"
        ),
    )


def _decide(bank: Bank, journal: DataFrame) -> DataFrame:
    ordering_columns = {"turn": col("seq"), "until": lit(None).cast(ID)}
    inserts = materialize(
        with_insert_claims(select_commands(journal, KIND)).withColumns(ordering_columns)
    )
    decisions = with_decision(
        with_key_conflicts(bank, inserts, KEYED_COLUMNS), reason()
    )
    return to_outcomes(decisions, new_id=new_id(bank, BANK_CARDS, journal, KIND))


def issued_rows(accepted: DataFrame) -> DataFrame:
    column_mapping = {name: f"new_card.{name}" for name in NEW_CARD_SCHEMA.names}
    return build_new_rows(filter_by_kind(accepted, KIND), BANK_CARDS, **column_mapping)


def _build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    return {"bank_cards": build_insert_edit(issued_rows(accepted))}


def _fetch_referenced_rows(fetch: Fetch, commands: DataFrame) -> dict[str, DataFrame]:
    account_ids = commands.select("account_id")
    card_numbers = commands.select("new_card.card_number")
    conflicting_cards = fetch("bank_cards", account_ids).union(
        fetch("bank_cards", card_numbers)
    )
    return {
        "accounts": fetch("accounts", account_ids),
        "bank_cards": conflicting_cards.distinct(),
    }


ISSUE_CARDS = Rule(
    (KIND,), tuple(KEYED_COLUMNS), _decide, _build_edits, _fetch_referenced_rows
)
