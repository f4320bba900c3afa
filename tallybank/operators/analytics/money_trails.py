"""Trace possible money flows through the graph of payments between the bank's own cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallybank.bank import Bank
from tallybank.functions.money import is_credit
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.ownership import join_card_accounts
from tallybank.schema import FROZEN
from tallybank.sources.scratch import materialize, make_scratch_path

# Prune visited accounts from the graph each time the search advances this many levels.
LEVELS_PER_PRUNING = 4

_CHANNEL_KEY = ["card_number", "is_credit"]


def _channel_endpoints(bank: Bank) -> DataFrame:
    """Return the payer and payee accounts of each *channel*.

    A channel is a card number and a direction. Debits to a number flow from the accounts that made
    them to those that hold the number; credits flow the other way. Keeping the channel as an
    intermediate node avoids a many-to-many join of payers and holders on heavily repeated numbers.
    """
    cards = join_card_accounts(bank)
    holders = cards.select("account_id", "card_number").where("card_number IS NOT NULL")
    counterpart_numbers = bank.transaction_counterparts.selectExpr(
        "counterpart_id", "counterpart_card_number AS card_number"
    )
    internal_numbers = bank.bank_cards.select("card_number").distinct()
    internal_counterparts = skew_join(
        counterpart_numbers, internal_numbers, "card_number", "left_semi"
    )
    initiator_endpoints = (
        bank.card_transactions.join(bank.transaction_types, "transaction_type_id")
        .select("bank_card_id", "counterpart_id", is_credit().alias("is_credit"))
        .distinct()
        .join(internal_counterparts, "counterpart_id")
        .join(cards.select("bank_card_id", "account_id"), "bank_card_id")
        .selectExpr("account_id", *_CHANNEL_KEY, "NOT is_credit AS pays")
    )
    holder_endpoints = holders.withColumn("is_credit", explode(lit([True, False])))
    return union_all(
        [initiator_endpoints, holder_endpoints.withColumn("pays", col("is_credit"))]
    ).distinct()


def reachable_accounts(bank: Bank, sources: DataFrame) -> DataFrame:
    """Return all accounts reachable through payments from an ``account_id`` in ``sources``.

    ``hops`` is the shortest path length and ``source_account_id`` is the lowest source ID at that
    distance. Uses breadth-first search; each level is written once and never copied.
    """
    spark = sources.sparkSession
    endpoints = materialize(_channel_endpoints(bank))
    level = sources.selectExpr(
        "account_id", "0 AS hops", "account_id AS source_account_id"
    )
    reader = spark.read.schema(level.schema)
    level_paths = []
    unpruned_paths = []
    while True:
        path = make_scratch_path(spark)
        level.write.parquet(path)
        level_paths.append(path)
        frontier = reader.parquet(path)
        if frontier.isEmpty():
            return reader.parquet(*level_paths)
        if len(unpruned_paths) == LEVELS_PER_PRUNING:
            endpoints = materialize(
                endpoints.join(
                    reader.parquet(*unpruned_paths), "account_id", "left_anti"
                )
            )
            unpruned_paths = []
        unpruned_paths.append(path)
        visited = reader.parquet(*unpruned_paths)
        level = _expand_frontier(frontier, endpoints).join(
            visited, "account_id", "left_anti"
        )


def _expand_frontier(frontier: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the accounts paid by the frontier, each with the lowest source ID that reaches it."""
    min_source_id = F.min("source_account_id").alias("source_account_id")
    payers = endpoints.where("pays").join(frontier, "account_id")
    channels = payers.groupBy(*_CHANNEL_KEY, "hops").agg(min_source_id)
    payees = skew_join(endpoints.where("NOT pays"), channels, _CHANNEL_KEY)
    return payees.groupBy("account_id", expr("hops + 1 AS hops")).agg(min_source_id)


def frozen_account_reach(bank: Bank) -> DataFrame:
    """Return all accounts reachable through payments from a frozen account."""
    return reachable_accounts(
        bank, bank.accounts.where(col("account_status") == FROZEN)
    )
