"""Job that writes the twenty standard reports as a single report pack."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from tallybank.bank import Bank
from tallybank.operators.common.frames import union_all
from tallybank.operators.reports import accounts, branches, requests, transactions
from tallybank.policy import BUSINESS_DATE, REPORTING_YEAR
from tallybank.session import map_concurrently
from tallybank.sources import filesystem
from tallybank.sources.scratch import resolve_output_folder
from tallybank.sources.snapshots import open_snapshot

MANIFEST = "manifest"


def _get_report_builders(
    today: date, year: int
) -> dict[str, Callable[[Bank], DataFrame]]:
    return {
        "recent_transactions": partial(transactions.recent_transactions, today=today),
        "largest_monthly_withdrawal": partial(
            transactions.largest_monthly_withdrawal, year=year
        ),
        "least_active_accounts": partial(
            transactions.least_active_accounts, today=today
        ),
        "most_active_customers": partial(
            transactions.most_active_customers, today=today
        ),
        "counterpart_activity": partial(transactions.counterpart_activity, year=year),
        "transactions_by_card_type": partial(
            transactions.transactions_by_card_type, today=today
        ),
        "internal_transactions": transactions.internal_transactions,
        "above_average_balances": accounts.above_average_balances,
        "accounts_without_card": accounts.accounts_without_card,
        "balance_by_currency": accounts.balance_by_currency,
        "frozen_accounts": accounts.frozen_accounts,
        "longest_standing_customers": accounts.longest_standing_customers,
        "customer_local_branches": branches.customer_local_branches,
        "branch_total_balance": branches.branch_total_balance,
        "branches_with_specialist": branches.branches_with_specialist,
        "low_rated_employees": branches.low_rated_employees,
        "idle_employees": partial(branches.idle_employees, today=today),
        "requests_per_customer": requests.requests_per_customer,
        "open_requests_by_branch": requests.open_requests_by_branch,
        "slow_requests": requests.slow_requests,
    }


def _open_pinned_bank(
    spark: SparkSession, input_dir: str, folder: str, today: date, year: int
) -> Bank:
    """Open the bank at the version pinned by the first run, so restarts never mix snapshots."""
    path = f"{folder}/_settings.json"
    requested_settings = {
        "input_dir": filesystem.qualify_path(spark, input_dir),
        "today": str(today),
        "year": year,
    }
    if not filesystem.exists(spark, path):
        latest_snapshot = open_snapshot(spark, input_dir)
        filesystem.write_json(
            spark, path, requested_settings | {"version": latest_snapshot.version}
        )
    settings = filesystem.read_json(spark, path)
    version = settings.pop("version")
    if settings != requested_settings:
        raise ValueError(f"{folder} holds a pack made with other settings: {settings}")
    return open_snapshot(spark, input_dir, version).bank


def run_report_pack(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: date = BUSINESS_DATE,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Write each standard report to its own folder, then a manifest of their row counts.

    Each report is written to a staging path and renamed when complete, so a restart builds only
    the missing reports. The manifest is written last and serves as the pack's completion marker.
    """
    folder = resolve_output_folder(spark, output_dir)
    bank = _open_pinned_bank(spark, input_dir, folder, today, year)
    builders = _get_report_builders(today, year)

    def write_if_missing(name: str, build: Callable[[], DataFrame]) -> None:
        if not filesystem.exists(spark, f"{folder}/{name}"):
            staging_path = filesystem.make_unique_path(f"{folder}/_drafts", name)
            build().write.parquet(staging_path)
            filesystem.move_into_place(spark, staging_path, f"{folder}/{name}")

    def build_manifest() -> DataFrame:
        # Read a nonexistent column so that row counts come from the Parquet footers alone.
        report_dfs = [
            spark.read.schema("nothing int")
            .parquet(f"{folder}/{name}")
            .selectExpr(f"'{name}' AS report_name", "1 AS rows")
            for name in builders
        ]
        names_df = spark.range(1).select(
            explode(lit(list(builders))).alias("report_name")
        )
        return (
            union_all([names_df, *report_dfs])
            .groupBy("report_name")
            .agg(count("rows").alias("row_count"))
        )

    map_concurrently(
        spark,
        lambda name: write_if_missing(name, partial(builders[name], bank)),
        builders,
    )
    write_if_missing(MANIFEST, build_manifest)
    return spark.read.schema("report_name string, row_count bigint").parquet(
        f"{folder}/{MANIFEST}"
    )
