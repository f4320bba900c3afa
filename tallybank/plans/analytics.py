"""Analytics jobs: overviews, time series, approximate aggregates, graph analysis and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybank.operators.analytics import (
    customer_links,
    estimates,
    money_trails,
    overviews,
    segments,
    slow_request_model,
    time_series,
)
from tallybank.policy import BUSINESS_DATE, REPORTING_YEAR
from tallybank.sources.scratch import (
    materialize_result,
    resolve_output_folder,
    scratch_scope,
)
from tallybank.sources.snapshots import SnapshotWriter, open_bank, open_snapshot

MODEL = "slow_request_model"


def customer_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize accounts, cards, transactions, requests and reviews in one row per customer."""
    return overviews.customer_overview(open_bank(spark, input_dir))


def dormant_accounts(
    spark: SparkSession, input_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return open accounts with no transactions in the last three months."""
    return overviews.dormant_accounts(open_bank(spark, input_dir), today)


def branch_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each branch's staff, workload, resolution time, rating and local balances."""
    return overviews.branch_scorecard(open_bank(spark, input_dir))


def monthly_account_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's monthly credits, debits, and opening and closing balances."""
    return time_series.monthly_account_statements(open_bank(spark, input_dir))


def request_backlog_by_day(
    spark: SparkSession, input_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count pending and overdue requests per branch for each day of the year."""
    return time_series.request_backlog_by_day(open_bank(spark, input_dir), year)


def turnover_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up yearly turnover and active customers per currency to city, region and bank level."""
    return time_series.turnover_by_region(open_bank(spark, input_dir))


def active_customers_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of active customers per month and per three-month window."""
    return estimates.active_customers(open_bank(spark, input_dir))


def amount_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction amounts per type and currency."""
    return estimates.amount_quantiles(open_bank(spark, input_dir))


def frequent_counterparts_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find counterparts that account for a significant share of all payments (heavy hitters)."""
    return estimates.frequent_counterparts(open_bank(spark, input_dir))


def linked_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group customer records that share a phone number or document number."""
    bank = open_bank(spark, input_dir)
    return materialize_result(spark, lambda: customer_links.linked_customers(bank))


def frozen_account_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts that may have received funds originating from frozen accounts."""
    bank = open_bank(spark, input_dir)
    return materialize_result(spark, lambda: money_trails.frozen_account_reach(bank))


def segment_customers(
    spark: SparkSession, input_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Assign the year's active customers to five segments based on card usage."""
    return segments.segment_customers(open_bank(spark, input_dir), year)


def predict_slow_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Train the slow-request model on requests before ``year``, save it and score later ones."""
    in_training_period = col("date_requested") < date(year, 1, 1)
    requests = open_bank(spark, input_dir).service_requests
    writer = SnapshotWriter(spark, resolve_output_folder(spark, output_dir))
    with scratch_scope(spark):
        model = writer.stage_table(
            MODEL, slow_request_model.train(requests.where(in_training_period))
        )
    writer.publish({MODEL: model})
    return score_slow_requests(spark, input_dir, writer.folder, year)


def score_slow_requests(
    spark: SparkSession, input_dir: str, model_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Score requests made in or after ``year`` with a saved model, without retraining."""
    requests = open_bank(spark, input_dir).service_requests
    recent_requests = requests.where(col("date_requested") >= date(year, 1, 1))
    return slow_request_model.score(
        recent_requests, open_snapshot(spark, model_dir).read(MODEL)
    )
