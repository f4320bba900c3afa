"""Process a day's interleaved service desk assignments, updates and reviews in ``seq`` order.

Closing a request blocks assignments and makes it eligible for a review; reopening it does the
reverse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.operators.changes import requests, reviews
from tallybank.operators.changes.rule import Rule, to_outcomes
from tallybank.operators.common.frames import union_all
from tallybank.sources.scratch import materialize

KINDS = (requests.ASSIGNMENT, requests.UPDATE, reviews.KIND)


def run_service_desk(today: date) -> Rule:
    """Build the rule for service desk commands processed on ``today``."""

    def decide(bank: Bank, journal: DataFrame) -> DataFrame:
        changes = materialize(requests.decide_assignments_and_updates(bank, journal))
        history = bank.with_tables(
            service_requests=requests.build_request_history(bank, changes)
        )
        return union_all(
            [to_outcomes(changes), reviews.decide_reviews(history, journal, today)]
        )

    def build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
        return requests.request_edits(bank, accepted) | reviews.review_edits(
            bank, accepted
        )

    return Rule(KINDS, reviews.TABLES, decide, build_edits)
