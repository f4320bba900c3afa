"""Point-in-time ledger enquiries, each evaluated as of its ``seq`` within a batch of postings."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, last_day, lit, when

from tallybank.bank import Bank
from tallybank.functions.dates import FIRST_OF_MONTH
from tallybank.functions.money import TOTAL_TYPE
from tallybank.operators.changes.ledger import POSTING
from tallybank.operators.changes.rule import filter_by_kind
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.lifetimes import (
    BEGINNING,
    explode_enclosing_intervals,
    split_into_dyadic_intervals,
)
from tallybank.operators.common.neighbours import with_previous, with_preceding_totals
from tallybank.operators.lookups.transactions import (
    with_period_activity,
    card_statement,
    cards_of,
)
from tallybank.sources.scratch import materialize

KINDS = ("ask_balance", "ask_statement", "ask_sum", "ask_count")

_MEASURES = ("transaction_count", "turnover")


@dataclass(frozen=True)
class Ledger:
    """Bank snapshots ``before`` and ``after`` postings and account updates, with their outcomes.

    ``cards`` holds the queried customers' cards and is set by ``narrowed_to``.
    """

    before: Bank
    after: Bank
    outcomes: DataFrame
    cards: DataFrame | None = None

    def narrowed_to(self, enquiries: DataFrame) -> Ledger:
        """Return a ledger with only the transactions these enquiries may need, prefetched together.

        One statement per card, from the earliest to the latest requested date, serves all of them.
        """
        periods = _extract_periods(enquiries)
        cards = materialize(
            cards_of(self.after, periods).select("bank_card_id", "customer_id")
        )
        activity_ranges = skew_join(
            cards, _span_periods(periods, "customer_id"), "customer_id"
        )
        statement_ranges = filter_by_kind(enquiries, "ask_statement").where(
            "date_from <= date_to"
        )
        ranges = union_all(
            [
                statement_ranges,
                activity_ranges.withColumnRenamed("bank_card_id", "card_id"),
            ]
        )
        lines = card_statement(
            self.after, materialize(_span_periods(ranges, "card_id"))
        )
        transactions = materialize(lines.select(*self.after.card_transactions.columns))
        after = self.after.with_tables(card_transactions=transactions)
        return replace(self, after=after, cards=cards)

    def statement_lines(self, enquiries: DataFrame) -> DataFrame:
        """Return each statement enquiry's ``seq`` with the transactions visible at that point."""
        queries = filter_by_kind(enquiries, "ask_statement").select(
            "seq", "card_id", "date_from", "date_to"
        )
        lines = skew_join(
            card_statement(self.after, queries),
            self._posted(),
            "transaction_id",
            "left",
        )
        visible = lines.where("posted_at IS NULL OR posted_at < seq")
        return visible.select("seq", *self.after.card_transactions.columns)

    def answers(self, enquiries: DataFrame, statement_lines: DataFrame) -> DataFrame:
        """Return each enquiry's ``balance``, or its ``transaction_count`` and ``total_amount``."""
        lines = statement_lines.selectExpr(
            "seq", "1L AS transaction_count", "amount AS turnover"
        )
        totals = (
            union_all([lines, self._activity(_extract_periods(enquiries))])
            .groupBy("seq")
            .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        )
        balances = self._balances(filter_by_kind(enquiries, "ask_balance"))
        count = coalesce("transaction_count", lit(0))
        results = enquiries.join(totals, "seq", "left").join(balances, "seq", "left")
        return results.select(
            "seq",
            "kind",
            "balance",
            when(col("kind") != "ask_balance", count).alias("transaction_count"),
            when(count > 0, col("turnover")).cast(TOTAL_TYPE).alias("total_amount"),
        )

    def _posted(self) -> DataFrame:
        accepted = filter_by_kind(self.outcomes, POSTING).where("accepted")
        return accepted.selectExpr("new_id AS transaction_id", "seq AS posted_at")

    def _balances(self, enquiries: DataFrame) -> DataFrame:
        opening_balances = self.before.bank_cards.join(
            self.before.accounts, "account_id"
        )
        queries = enquiries.join(opening_balances, "card_id").select(
            "seq", "account_id", "balance"
        )
        queries = materialize(queries)
        updates = self.outcomes.where("accepted").select(
            "seq", "account_id", "balance_after"
        )
        updates = skew_join(
            updates, queries.select("account_id").distinct(), "account_id", "left_semi"
        )
        latest = with_previous(
            union_all([queries, materialize(updates)]),
            ["account_id"],
            "moved",
            col("balance_after"),
        )
        return latest.where("balance IS NOT NULL").selectExpr(
            "seq", "nvl(moved, balance) balance"
        )

    def _activity(self, periods: DataFrame) -> DataFrame:
        """Return partial aggregates that sum, per ``seq``, to the customer's period activity."""
        cards = self.cards or cards_of(self.after, periods)
        first_new_id = self._posted().agg(F.min("transaction_id")).first()[0]
        is_new = (
            lit(False)
            if first_new_id is None
            else col("transaction_id") >= first_new_id
        )
        stored_activity = with_period_activity(self.after, periods, ~is_new, cards)
        postings = materialize(
            skew_join(
                self.after.transactions_by_month().where(is_new), cards, "bank_card_id"
            )
            .join(self._posted(), "transaction_id", "left")
            .fillna({"posted_at": BEGINNING})
            .selectExpr(
                "posted_at seq",
                "customer_id",
                "unix_date(transaction_date) day",
                "amount",
            )
        )
        return union_all(
            [stored_activity, _sum_prior_postings(postings, periods)]
        ).select("seq", *_MEASURES)


def _extract_periods(enquiries: DataFrame) -> DataFrame:
    """Return the customer and date range of each sum or count enquiry, dropping empty ranges."""
    month_start = expr(FIRST_OF_MONTH.format(year="target_year", month="target_month"))
    return (
        filter_by_kind(enquiries, "ask_sum", "ask_count")
        .select(
            "seq",
            "customer_id",
            coalesce("date_from", month_start).alias("date_from"),
            coalesce("date_to", last_day(month_start)).alias("date_to"),
        )
        .where("date_from <= date_to")
    )


def _span_periods(periods: DataFrame, key: str) -> DataFrame:
    """Return the smallest date range covering all periods for each ``key``."""
    return periods.groupBy(key).agg(
        F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to")
    )


def _sum_prior_postings(postings: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate the postings in each period that precede its ``seq``, avoiding a range join.

    Each period is split into a few dyadic day intervals and reads the running total of each one.
    """
    bounds = postings.groupBy("customer_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    clipped = skew_join(periods, bounds, "customer_id").selectExpr(
        "seq",
        "customer_id",
        "greatest(unix_date(date_from), first) AS first",
        "least(unix_date(date_to), last) AS last",
    )
    events = union_all(
        [
            split_into_dyadic_intervals(clipped),
            explode_enclosing_intervals(
                skew_join(postings, bounds, "customer_id"), "day"
            ),
        ]
    )
    measures = dict(zip(_MEASURES, (isnotnull("amount").cast("long"), col("amount"))))
    totals = with_preceding_totals(events, ["customer_id", "bits", "tile"], measures)
    return totals.where("amount IS NULL")
