"""Detect stored rows that violate the change rules, which a bulk load can bypass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybank.bank import Bank
from tallybank.functions.statuses import incomplete_closure, card_validity_for_status
from tallybank.operators.common.frames import skew_join, union_all


def find_business_rule_violations(bank: Bank) -> DataFrame:
    """Return one row per violation, with the rule, table name and row id."""
    cards = bank.bank_cards
    requests = bank.service_requests
    first_cards = cards.groupBy("account_id").agg(
        F.min("card_id").alias("first_card_id")
    )
    expected_validity = card_validity_for_status("account_status")
    home_branches = bank.employees.select(
        "employee_id", col("branch_id").alias("home_branch_id")
    )

    def tag_violations(
        rule: str, table: str, key: str, invalid_rows: DataFrame
    ) -> DataFrame:
        return invalid_rows.selectExpr(
            f"'{rule}' AS rule", f"'{table}' AS table_name", f"{key} AS row_id"
        )

    extra_cards = skew_join(cards, first_cards, "account_id").where(
        "card_id > first_card_id"
    )
    is_mismatch = expected_validity.isNotNull() & ~col("validity").eqNullSafe(
        expected_validity
    )
    mismatched_cards = cards.join(bank.accounts, "account_id").where(is_mismatch)
    incomplete_closures = requests.where(
        incomplete_closure("request_status", "date_resolved")
    )
    wrong_branch_requests = requests.join(home_branches, "employee_id").where(
        "branch_id <> home_branch_id"
    )
    return union_all(
        [
            tag_violations("second_card", "bank_cards", "card_id", extra_cards),
            tag_violations(
                "validity_mismatch", "bank_cards", "card_id", mismatched_cards
            ),
            tag_violations(
                "negative_balance",
                "accounts",
                "account_id",
                bank.accounts.where("balance < 0"),
            ),
            tag_violations(
                "incomplete_closure",
                "service_requests",
                "request_id",
                incomplete_closures,
            ),
            tag_violations(
                "wrong_branch", "service_requests", "request_id", wrong_branch_requests
            ),
        ]
    )
