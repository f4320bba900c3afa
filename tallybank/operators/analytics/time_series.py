"""Daily, monthly and yearly metrics. Windows run over per-period aggregates, never raw rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    grouping,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tallybank.bank import Bank
from tallybank.functions.dates import month_start
from tallybank.functions.money import TOTAL_TYPE, is_credit
from tallybank.operators.common.ownership import (
    activity_per_card,
    join_card_accounts,
    join_card_owners,
    roll_up_activity,
)
from tallybank.policy import SERVICE_STANDARD_DAYS
from tallybank.schema import CLOSED, OPEN


def monthly_customer_activity(bank: Bank) -> DataFrame:
    """Return each customer's transaction count and gross turnover per month."""
    card_activity = activity_per_card(
        bank.card_transactions, month_start("transaction_date")
    )
    activity_with_owner = card_activity.join(join_card_owners(bank), "bank_card_id")
    return roll_up_activity(activity_with_owner, "customer_id", "month_start").drop(
        "last_transaction_date"
    )


def monthly_account_statements(bank: Bank) -> DataFrame:
    """Return each account's monthly credits, debits and balances, derived from its current balance."""
    transactions = bank.card_transactions.join(
        bank.transaction_types, "transaction_type_id", "left"
    )
    credit = col("is_credit")
    turnover = col("turnover")
    monthly_totals = (
        activity_per_card(
            transactions,
            month_start("transaction_date"),
            is_credit().alias("is_credit"),
        )
        .join(join_card_accounts(bank), "bank_card_id")
        .groupBy("account_id", "balance", "month_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum(when(credit, turnover).otherwise(0)).alias("credited"),
            F.sum(when(~credit, turnover).otherwise(0)).alias("debited"),
        )
    )
    net_change = col("credited") - col("debited")
    latest_first_window = Window.partitionBy("account_id").orderBy(desc("month_start"))
    opening_balance = col("balance") - F.sum(net_change).over(latest_first_window)
    return (
        monthly_totals.withColumn("opening_balance", opening_balance.cast(TOTAL_TYPE))
        .withColumn(
            "closing_balance", (col("opening_balance") + net_change).cast(TOTAL_TYPE)
        )
        .drop("balance")
    )


def turnover_by_region(bank: Bank) -> DataFrame:
    """Roll up yearly turnover and active customers per currency at city, region and bank level.

    Each customer belongs to one city, so after aggregating to one row per customer, a row count
    gives the distinct customer count at every level.
    """
    group_keys = ["transaction_year", "currency"]
    card_activity = activity_per_card(
        bank.card_transactions, F.year("transaction_date").alias(group_keys[0])
    )
    activity_with_city = card_activity.join(
        join_card_owners(bank).join(bank.cities, "city_id"), "bank_card_id"
    )
    level = when(grouping("region") == 1, "bank").when(
        grouping("city_id") == 1, "region"
    )
    return (
        roll_up_activity(
            activity_with_city, *group_keys, "region", "city_id", "customer_id"
        )
        .groupingSets(
            [[*group_keys, "region", "city_id"], [*group_keys, "region"], group_keys],
            *group_keys,
            "region",
            "city_id",
        )
        .agg(
            level.otherwise("city").alias("area_level"),
            F.sum("transaction_count").alias("transaction_count"),
            count("*").alias("customer_count"),
            F.sum("turnover").alias("turnover"),
        )
        .select(
            "area_level",
            *group_keys,
            "region",
            "city_id",
            "transaction_count",
            "customer_count",
            "turnover",
        )
    )


def request_backlog_by_day(
    bank: Bank, year: int, standard_days: int = SERVICE_STANDARD_DAYS
) -> DataFrame:
    """Count opened, resolved, pending and overdue requests per branch for each day of a year.

    Each request emits at most three events: opened, overdue and resolved. The backlog is a running
    sum of these events, so the cost per request does not depend on how long it stays open.
    """
    first_day = lit(date(year, 1, 1))
    last_day = lit(date(year, 12, 31))
    status = col("request_status")
    requested_date = col("date_requested")
    resolved_date = when(status == CLOSED, col("date_resolved"))
    day_after_deadline = date_add(requested_date, standard_days + 1)
    overdue_date = when(
        resolved_date.isNull() | (resolved_date > day_after_deadline),
        day_after_deadline,
    )

    def build_event(
        day: Column, waiting_delta: int, overdue_delta: Column | int
    ) -> Column:
        return struct(
            day.alias("day"),
            lit(waiting_delta).alias("waiting"),
            lit(overdue_delta).alias("overdue"),
        )

    events = array(
        build_event(requested_date, 1, 0),
        build_event(overdue_date, 0, 1),
        build_event(resolved_date, -1, -overdue_date.isNotNull().cast("int")),
    )
    day = col("day")
    waiting_delta = col("waiting")
    # Events from earlier years are clamped to the first day and only affect the running totals.
    daily_changes = (
        bank.service_requests.where(
            (status == OPEN) | (resolved_date >= requested_date)
        )
        .select("branch_id", inline(events))
        .where(day <= last_day)
        .groupBy("branch_id", greatest(day, first_day).alias("report_date"))
        .agg(
            count_if((day >= first_day) & (waiting_delta > 0)).alias("opened_count"),
            count_if((day >= first_day) & (waiting_delta < 0)).alias("resolved_count"),
            F.sum("waiting").alias("waiting"),
            F.sum("overdue").alias("overdue"),
        )
    )
    cumulative_window = Window.partitionBy("branch_id").orderBy("report_date")
    return (
        bank.branches.select(
            "branch_id", explode(sequence(first_day, last_day)).alias("report_date")
        )
        .join(daily_changes, ["branch_id", "report_date"], "left")
        .fillna(0, ["opened_count", "resolved_count", "waiting", "overdue"])
        .select(
            "branch_id",
            "report_date",
            "opened_count",
            "resolved_count",
            F.sum("waiting").over(cumulative_window).alias("backlog_count"),
            F.sum("overdue").over(cumulative_window).alias("overdue_count"),
        )
    )
