"""Transaction lookups.

Each lookup first collects the card ids and date range of its queries, then pushes them down to the
transaction scan as literal predicates. A single query therefore reads little data, especially from
the read-optimized copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from tallybank.bank import Bank
from tallybank.functions.dates import FIRST_OF_MONTH
from tallybank.functions.money import TOTAL_TYPE
from tallybank.operators.common.frames import skew_join
from tallybank.operators.common.ownership import activity_per_card, join_card_owners
from tallybank.operators.lookups.periods import compute_reverse_running_totals
from tallybank.session import run_concurrently
from tallybank.sources.scratch import materialize

# A longer IN list would touch every file anyway, so filtering is left to the downstream join.
MAX_LISTED_CARDS = 1000

# Statement queries are joined to transactions on the month index modulo this value.
MONTH_CYCLE = 60


def cards_of(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the cards of the requested customers."""
    ids = questions.select("customer_id").distinct()
    filtered_tables = {
        name: skew_join(bank[name], ids, "customer_id", "left_semi")
        for name in ("customers", "accounts")
    }
    return join_card_owners(bank.with_tables(**filtered_tables)).select(
        "bank_card_id", "card_number", "customer_id"
    )


def _build_card_filter(cards: DataFrame) -> Column:
    """Build a predicate for transactions on ``cards``; always true above ``MAX_LISTED_CARDS``."""
    ids = (
        cards.select("bank_card_id")
        .dropna()
        .distinct()
        .limit(MAX_LISTED_CARDS + 1)
        .collect()
    )
    if len(ids) > MAX_LISTED_CARDS or not ids:
        return lit(bool(ids))
    return expr(f"bank_card_id IN ({', '.join(f'{card_id}L' for (card_id,) in ids)})")


def _build_period_filter(
    questions: DataFrame, first_day: Column, last_day: Column
) -> Column:
    """Build a month and date predicate from ``min(first_day)`` to ``max(last_day)``."""
    bounds = questions.agg(
        unix_date(F.min(first_day)), unix_date(F.max(last_day))
    ).first()
    min_date, max_date = (date_from_unix_date(lit(day)) for day in bounds)
    month_filter = col("month_start").between(trunc(min_date, "month"), max_date)
    return month_filter & col("transaction_date").between(min_date, max_date)


def _scan_requested_transactions(
    bank: Bank,
    cards: DataFrame,
    questions: DataFrame,
    first_day: Column,
    last_day: Column,
) -> DataFrame:
    card_filter, period_filter = run_concurrently(
        questions.sparkSession,
        lambda: _build_card_filter(cards),
        lambda: _build_period_filter(questions, first_day, last_day),
    )
    return bank.transactions_by_month().where(card_filter & period_filter)


def _aggregate_requested_activity(
    bank: Bank,
    questions: DataFrame,
    first_day: Column,
    last_day: Column,
    *extra_keys: Column,
    counted: Column | str = "true",
    cards: DataFrame | None = None,
) -> DataFrame:
    """Return ``activity_per_card`` with ``customer_id`` for the requested customers and dates."""
    cards = cards or cards_of(bank, questions)
    transactions = _scan_requested_transactions(
        bank, cards, questions, first_day, last_day
    )
    return activity_per_card(transactions.where(counted), *extra_keys).join(
        cards, "bank_card_id"
    )


def count_transactions_by_month_and_year(bank: Bank, questions: DataFrame) -> DataFrame:
    """Count transactions per ``customer_id`` in ``target_month`` of ``target_year`` (0 if none)."""
    keys = ["customer_id", "target_year", "target_month"]
    year = F.year("transaction_date").alias("target_year")
    month = F.month("transaction_date").alias("target_month")
    first_day = expr(FIRST_OF_MONTH.format(year="target_year", month="target_month"))
    counts = (
        _aggregate_requested_activity(
            bank, questions, first_day, F.last_day(first_day), year, month
        )
        .groupBy(*keys)
        .agg(F.sum("transaction_count").alias("transaction_count"))
    )
    return skew_join(questions, counts, keys, "left").fillna(0, "transaction_count")


def calculate_transaction_sum(bank: Bank, questions: DataFrame) -> DataFrame:
    """Sum gross turnover per ``customer_id`` from ``date_from`` to ``date_to`` (null if none)."""
    total = when(col("transaction_count") > 0, col("turnover")).cast(TOTAL_TYPE)
    results = with_period_activity(bank, questions)
    return results.select(*questions.columns, total.alias("total_amount"))


def with_period_activity(
    bank: Bank,
    questions: DataFrame,
    counted: Column | str = "true",
    cards: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's ``transaction_count`` and ``turnover`` over rows matching ``counted``.

    Each measure is the reverse running total at ``date_from`` minus the one at the day after
    ``date_to``. Pass ``cards`` to reuse an existing ``cards_of`` result for these queries.
    """
    measures = ("transaction_count", "turnover")
    period = col("date_from"), col("date_to")
    day_key = col("transaction_date").alias("day")
    daily = _aggregate_requested_activity(
        bank, questions, *period, day_key, counted=counted, cards=cards
    )
    keys = ["customer_id", "date_from", "date_to"]
    bounds_sql = (
        "stack(2, date_from, true, date_add(date_to, 1), false) AS (day, is_start)"
    )
    bounds = questions.select(*keys).dropna().distinct().selectExpr("*", bounds_sql)
    running_totals = compute_reverse_running_totals(
        daily, bounds.select("customer_id", "day"), "customer_id", measures
    )
    period_totals = (
        skew_join(bounds, running_totals, ["customer_id", "day"])
        .groupBy(*keys)
        .agg(
            *(
                expr(f"sum(if(is_start, {name}, -{name})) AS {name}")
                for name in measures
            )
        )
    )
    return skew_join(questions, period_totals, keys, "left")


def card_statement(bank: Bank, questions: DataFrame) -> DataFrame:
    """Return the transactions for each ``card_id`` from ``date_from`` to ``date_to``.

    The join key is card *and* month, which spreads a hot card across tasks and compares each query
    only with the months it covers. Taking the month index modulo ``MONTH_CYCLE`` limits the fan-out
    for very long date ranges.
    """
    first_day = col("date_from")
    last_day = col("date_to")
    queries = questions.where(first_day <= last_day).withColumn(
        "bank_card_id", col("card_id")
    )
    transactions = _scan_requested_transactions(
        bank, queries, queries, first_day, last_day
    )

    def to_month_index(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    months = sequence(
        to_month_index(first_day),
        least(to_month_index(last_day), to_month_index(first_day) + MONTH_CYCLE - 1),
    )
    monthly_queries = queries.withColumn("month", explode(months))
    day = col("transaction_date")
    return (
        monthly_queries.withColumn("month", pmod("month", MONTH_CYCLE))
        .join(
            transactions.withColumn("month", pmod(to_month_index(day), MONTH_CYCLE)),
            ["bank_card_id", "month"],
        )
        .where(day.between(first_day, last_day))
        .select(*questions.columns, *bank.card_transactions.columns)
    )


def _get_latest_per_key(transactions: DataFrame, key: str, top: int) -> DataFrame:
    """Return the latest ``top`` transactions per ``key``.

    Spark applies the limit within each task before the shuffle, which avoids skew from a hot key.
    """
    recency_window = Window.partitionBy(key).orderBy(
        desc("transaction_date"), desc("transaction_id")
    )
    ranked = transactions.withColumn("recency_rank", row_number().over(recency_window))
    return ranked.where(col("recency_rank") <= top)


def _filter_existing_counterparts(bank: Bank, transactions: DataFrame) -> DataFrame:
    """Keep only the transactions whose counterpart exists.

    Unmatched counterpart ids are materialized first. Unless there are too many to broadcast, Spark
    then applies the anti join during the scan, so a hot counterpart is not shuffled to one task.
    """
    payments = transactions.where("counterpart_id IS NOT NULL")
    referenced_ids = payments.select("counterpart_id").distinct()
    counterparts = bank.transaction_counterparts.hint("merge")
    unmatched_ids = materialize(
        referenced_ids.join(counterparts, "counterpart_id", "left_anti")
    )
    return payments.join(unmatched_ids, "counterpart_id", "left_anti")


def get_recent_transactions(
    bank: Bank, questions: DataFrame | None = None, top: int = 5
) -> DataFrame:
    """Return the latest transactions with a counterpart per requested customer (all by default).

    Counterpart card numbers are joined only after the top-N filter.
    """
    owners = join_card_owners(bank)
    types = bank.transaction_types
    transactions = bank.transactions_by_month()
    if questions is not None:
        owners = cards_of(bank, questions)
        transactions = transactions.where(_build_card_filter(owners)).join(
            owners, "bank_card_id", "left_semi"
        )
    payments = _filter_existing_counterparts(bank, transactions)
    valid_payments = payments.join(types, "transaction_type_id", "left_semi")
    candidates = _get_latest_per_key(valid_payments, "bank_card_id", top).join(
        owners, "bank_card_id"
    )
    latest = _get_latest_per_key(candidates, "customer_id", top)
    enriched = latest.join(bank.transaction_counterparts, "counterpart_id")
    return enriched.join(types, "transaction_type_id").select(
        "customer_id",
        "recency_rank",
        col("type_name").alias("transaction_type"),
        col("card_number").alias("bank_card_number"),
        "transaction_date",
        "amount",
        "counterpart_card_number",
    )
