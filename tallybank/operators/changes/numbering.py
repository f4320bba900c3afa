"""Allocate auto-increment ids for a replay before any command is accepted or rejected.

Each table has a counter that starts at its highest id. A command that would insert a row consumes
the next id, even if it is later rejected, and a well-formed load advances the counter to its
explicit id. An id therefore depends only on earlier commands, is never reused, and is the same
however the journal is split into runs. As in ``neighbours``, window functions run within blocks of
``seq`` and then over one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from tallybank.bank import Bank
from tallybank.operators.changes import cards, ledger, loading, requests, reviews
from tallybank.operators.changes.rule import filter_by_kind, with_decision
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.neighbours import seq_block_id

AUTO_ID_TABLES = {
    cards.KIND: "bank_cards",
    ledger.POSTING: "card_transactions",
    requests.OPENING: "service_requests",
    reviews.KIND: "feedback",
}

# Counters never reach this limit, so larger loaded ids are ignored to avoid exhausting the range.
_ID_LIMIT = 2**62


def allocate_ids(bank: Bank, commands: DataFrame, tables: list[str]) -> DataFrame:
    """Return ``seq`` and ``drawn_id`` for each command that needs a generated id in ``tables``.

    ``commands`` must be deduplicated, and loads must already have their ``fault`` computed.
    """
    events = _accumulate_within_blocks(commands, tables)
    allocations = events.where("draws").join(
        _accumulate_across_blocks(events).drop("drawn", "lead"), ["table", "block"]
    )
    return allocations.select("seq", _id_counter(bank, tables).alias("drawn_id"))


def last_ids(bank: Bank, outcomes: DataFrame) -> dict[str, int]:
    """Return each table's id counter value after the commands in ``outcomes``."""
    validation_error = when(
        col("reason").isin(*loading.VALIDATION_ERRORS), col("reason")
    )
    tables = list(AUTO_ID_TABLES.values())
    blocks = _accumulate_across_blocks(
        _accumulate_within_blocks(
            outcomes.withColumn("fault", validation_error), tables
        )
    )
    agg_exprs = (
        F.max(when(col("table") == name, col("counter"))).alias(name) for name in tables
    )
    max_counters = blocks.withColumn("counter", _id_counter(bank, tables)).agg(
        *agg_exprs
    )
    last_id_exprs = (
        coalesce(name, bank.last_id(name)).alias(name) for name in max_counters.columns
    )
    return max_counters.select(*last_id_exprs).first().asDict()


def reject_ids_in_use(outcomes: DataFrame, kind: str) -> DataFrame:
    """Reject loads whose id was already allocated to an accepted review or posting.

    These rows are never deleted or referenced, so no other insert is affected. ``own_reason``
    preserves the result of the load's own key checks, in case a later pass finds the id available.
    """
    targets_same_table = col("target_table") == AUTO_ID_TABLES[kind]
    original_reason = struct("reason")
    original_reason = (
        coalesce("own_reason", original_reason)
        if "own_reason" in outcomes.columns
        else original_reason
    )
    is_valid = (
        ~col("own_reason.reason").isin(*loading.VALIDATION_ERRORS).eqNullSafe(True)
    )
    loads = outcomes.where(targets_same_table).withColumn("own_reason", original_reason)
    used_ids = (
        filter_by_kind(outcomes, kind)
        .where("accepted")
        .selectExpr("new_id AS id", "true AS in_use")
    )
    joined = skew_join(
        loads.withColumn("id", loading.parse_raw_id()), used_ids, "id", "left"
    )
    reason = when(col("in_use") & is_valid, "duplicate_key").otherwise(
        col("own_reason.reason")
    )
    decisions = with_decision(joined, reason).withColumn(
        "new_id", expr("if(accepted, id, NULL)")
    )
    return union_all(
        [
            outcomes.where(~targets_same_table.eqNullSafe(True)),
            decisions.drop("id", "in_use"),
        ]
    )


def _id_counter(bank: Bank, tables: list[str]) -> Column:
    """Return the running allocation count plus the largest offset from a stored or loaded id."""
    initial_id = coalesce(
        *(when(col("table") == name, bank.last_id(name)) for name in tables)
    )
    max_offset = greatest(initial_id, "lead_before", col("lead") - col("drawn_before"))
    return max_offset + col("drawn_before") + col("drawn")


def _accumulate_within_blocks(commands: DataFrame, tables: list[str]) -> DataFrame:
    """Compute per-block running aggregates for the commands that affect an id counter.

    ``drawn`` is the allocation count, and ``lead`` is the largest offset of a loaded id from it.
    """
    table_by_kind = create_map(
        *(lit(name) for pair in AUTO_ID_TABLES.items() for name in pair)
    )
    explicit_id = when(
        col("fault").isNull() & (col("kind") == loading.KIND), loading.parse_raw_id()
    )
    block_window = Window.partitionBy("table", "block").orderBy("seq")
    return (
        commands.select(
            "seq",
            seq_block_id(col("seq")).alias("block"),
            coalesce(table_by_kind[col("kind")], "target_table").alias("table"),
            col("kind").isin(*AUTO_ID_TABLES).alias("draws"),
            explicit_id.alias("given"),
        )
        .where(col("table").isin(*tables))
        .where(col("draws") | col("given").between(-_ID_LIMIT, _ID_LIMIT))
        .withColumn("drawn", count_if("draws").over(block_window))
        .withColumn("lead", F.max(col("given") - col("drawn")).over(block_window))
    )


def _accumulate_across_blocks(events: DataFrame) -> DataFrame:
    """Aggregate ``drawn`` and ``lead`` for each block and over all preceding blocks."""
    preceding_window = (
        Window.partitionBy("table")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy("table", "block")
        .agg(F.max("drawn").alias("drawn"), F.max("lead").alias("lead"))
        .withColumn(
            "drawn_before", coalesce(F.sum("drawn").over(preceding_window), lit(0))
        )
        .withColumn(
            "lead_before",
            F.max(col("lead") - col("drawn_before")).over(preceding_window),
        )
    )
