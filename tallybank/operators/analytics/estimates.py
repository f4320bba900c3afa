"""Approximate dashboard metrics that trade a small, known error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tallybank.bank import Bank
from tallybank.functions.dates import month_start
from tallybank.operators.common.ownership import (
    activity_per_card,
    join_card_accounts,
    join_card_owners,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MIN_FREQUENT_SHARE = 0.0015


def active_customers(bank: Bank) -> DataFrame:
    """Estimate distinct transacting customers per month and over a rolling three-month window.

    The rolling count merges the monthly sketches, so transactions are scanned only once.
    """
    monthly_sketches = (
        activity_per_card(bank.card_transactions, month_start("transaction_date"))
        .join(join_card_owners(bank), "bank_card_id")
        .groupBy("month_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    is_same_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(lit([0, 1, 2])))
        .groupBy(add_months("month_start", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_same_month, col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.max(when(is_same_month, hll_sketch_estimate("customers"))).alias(
                "active_customers"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias(
                "active_customers_3m"
            ),
        )
        .where("transaction_count IS NOT NULL")
        .orderBy("month_start")
    )


def amount_quantiles(bank: Bank) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per transaction type and currency."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        bank.card_transactions.join(join_card_accounts(bank), "bank_card_id")
        .join(bank.transaction_types, "transaction_type_id")
        .groupBy("type_name", "currency")
        .agg(
            count("*").alias("transaction_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_counterparts(
    bank: Bank, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return counterparts that receive at least ``min_share`` of payments to known counterparts.

    The counts are exact. Excluding unknown counterparts from the total already requires a count
    per counterpart, so a sketch would save nothing.
    """
    counts = (
        bank.card_transactions.groupBy("counterpart_id")
        .agg(count("*").alias("estimated_count"))
        .join(bank.transaction_counterparts, "counterpart_id")
    )
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.where(col("estimated_count") >= total * min_share).select(
        "counterpart_id", "counterpart_name", "estimated_count"
    )
