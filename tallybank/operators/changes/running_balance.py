"""Compute running balances by applying each account's ledger entries in order.

This is not a plain prefix sum. A rejected debit leaves the balance unchanged, so from 100, debits
of 80, 50 and 20 are accepted, rejected and accepted. A prefix sum is correct up to the first entry
that hits a limit, though, so window functions resolve every account that far, and most accounts
completely. Skewed accounts are range-partitioned into blocks, with totals carried between blocks.

Only the remaining entries are folded sequentially, each once. A skewed account is folded to the end
of that block and then switches back to window functions. Each time it hits a limit again, a larger
chunk is folded, so even an account that repeatedly has insufficient funds needs few passes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
)

from tallybank.operators.changes import balance_fold
from tallybank.operators.changes.balance_fold import (
    ACCEPTED,
    CARD_INVALID,
    CONSTRAINT_VIOLATION,
    INSUFFICIENT_FUNDS,
    BALANCE_LIMIT_CENTS,
    STATE_COLUMNS,
    UNSET,
)
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.sources.scratch import materialize

BLOCK_ENTRIES = 500_000
CHUNK_GROWTH_FACTOR = 4

_BLOCK_KEYS = ["account_id", "block"]


def compute_running_balances(entries: DataFrame) -> DataFrame:
    """Add each entry's ``verdict`` and the resulting account balance, ``cents_after``.

    ``entries`` must be materialized and have the columns described in ``balance_fold``, with
    ``STATE_COLUMNS`` holding the account's stored state. Other columns are passed through.
    """
    skewed_accounts = (
        entries.groupBy("account_id").count().where(col("count") > BLOCK_ENTRIES)
    )
    unsplit_entries, results = entries, []
    if skewed_entry_count := skewed_accounts.agg(F.sum("count")).first()[0]:
        skewed_accounts = materialize(skewed_accounts.select("account_id"))
        unsplit_entries = skew_join(entries, skewed_accounts, "account_id", "left_anti")
        blocks = materialize(
            skew_join(entries, skewed_accounts, "account_id", "left_semi")
            .repartitionByRange(
                math.ceil(skewed_entry_count / BLOCK_ENTRIES), "account_id", "seq"
            )
            .withColumn("block", spark_partition_id())
        )
        results = _compute_block_balances(blocks)
    prefix_sums = materialize(_decide_by_prefix_sum(unsplit_entries))
    unresolved = prefix_sums.where("unsettled").drop("verdict", "cents_after")
    results += [
        prefix_sums.where("NOT unsettled"),
        unresolved.join(balance_fold.fold(unresolved), "seq"),
    ]
    return union_all(
        df.select(*entries.columns, "verdict", "cents_after") for df in results
    )


def _compute_block_balances(blocks: DataFrame) -> list[DataFrame]:
    """Resolve skewed accounts by alternately prefix-summing all remaining entries and folding a chunk."""
    results = []
    blocks_per_chunk = 1
    columns = blocks.columns
    while not blocks.isEmpty():
        prefix_sums = materialize(_decide_by_prefix_sum(blocks))
        unresolved = prefix_sums.where("unsettled").select(*columns)
        chunk_ends = unresolved.groupBy("account_id").agg(
            (F.min("block") + blocks_per_chunk).alias("end_block")
        )
        unresolved = skew_join(unresolved, materialize(chunk_ends), "account_id")
        chunk = unresolved.where("block < end_block")
        folded = materialize(chunk.join(balance_fold.fold(chunk), "seq"))
        results += [prefix_sums.where("NOT unsettled"), folded]

        final_state_exprs = [
            max_by(f"{name}_after", "seq").alias(name) for name in STATE_COLUMNS
        ]
        states = materialize(folded.groupBy("account_id").agg(*final_state_exprs))
        remaining = unresolved.where("block >= end_block").drop(*STATE_COLUMNS)
        blocks = skew_join(remaining, states, "account_id").select(*columns)
        blocks_per_chunk *= CHUNK_GROWTH_FACTOR
    return results


def _decide_by_prefix_sum(entries: DataFrame) -> DataFrame:
    """Decide entries assuming none hits a limit, marking them ``unsettled`` from the first that does.

    Up to and including that entry, ``STATE_COLUMNS`` are set to the exact state before each entry.
    """
    unset = f"({UNSET}L)"
    # The first entry that would be accepted with its card as stored syncs the status to the cards.
    df = _with_preceding_aggregates(
        entries,
        set_validity=(
            "last",
            f"if(malformed = 0, nullif(sets_validity, {unset}), NULL)",
        ),
        woken=("last", "if(malformed = 0 AND card_validity <> 0, true, NULL)"),
    ).withColumn("validity", coalesce("set_validity", "validity"))
    validity_differs = f"card_validity <> {unset} AND validity <> {unset} AND card_validity <> validity"
    is_synced = f"{validity_differs} AND (woken IS NOT NULL OR synced_at > card_since)"
    df = df.selectExpr(
        "*",
        f"if({is_synced}, validity, card_validity) <> 0 AS usable",
        "usable AND malformed = 0 AS admitted",
        # Whether a card created in this batch has been synced depends on all verdicts since then.
        f"{validity_differs} AND card_since <> {unset} AND synced_at <= card_since AS in_doubt",
    )
    df = _with_preceding_aggregates(
        df,
        net=("sum", "if(admitted, adds_cents, 0)"),
        last_seq=("last", "if(admitted, seq, NULL)"),
    )
    df = _with_preceding_aggregates(
        df, base=("last", f"if(admitted, nullif(sets_cents, {unset}) - net, NULL)")
    )
    df = df.withColumns(
        {
            "cents": expr("coalesce(base, cents) + net"),
            "synced_at": coalesce("last_seq", "synced_at"),
        }
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT usable THEN {CARD_INVALID}
                 WHEN cents < needs_cents THEN {INSUFFICIENT_FUNDS}
                 WHEN malformed = 1 THEN {CONSTRAINT_VIOLATION}
                 WHEN abs(cents + adds_cents) >= {BALANCE_LIMIT_CENTS} THEN {CONSTRAINT_VIOLATION}
                 ELSE {ACCEPTED} END AS verdict""",
        f"in_doubt OR admitted AND verdict <> {ACCEPTED} AS stops",
    )
    return _with_preceding_aggregates(
        df, stopped=("last", "if(stops, true, NULL)")
    ).selectExpr(
        *entries.columns,
        "verdict",
        f"""if(admitted, coalesce(nullif(sets_cents, {unset}), cents + adds_cents), cents)
            AS cents_after""",
        "stops OR stopped IS NOT NULL AS unsettled",
    )


def _with_preceding_aggregates(
    df: DataFrame, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add the ``sum`` or ``last`` non-null of SQL expressions over the account's preceding entries.

    If the rows are split into blocks, one window runs within each block and one over block totals.
    """

    def aggregate_preceding(
        agg_func: str, value_sql: str, partition_by: list[str], order_by: str
    ):
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        if agg_func == "sum":
            return coalesce(F.sum(expr(value_sql)).over(frame), lit(0))
        return last(expr(value_sql), ignorenulls=True).over(frame)

    if "block" not in df.columns:
        return df.withColumns(
            {
                name: aggregate_preceding(*spec, ["account_id"], "seq")
                for name, spec in aggregates.items()
            }
        )

    agg_templates = {
        "sum": "sum({0})",
        "last": "max_by({0}, if(({0}) IS NULL, NULL, seq))",
    }
    block_totals = df.groupBy(*_BLOCK_KEYS).agg(
        *(
            expr(agg_templates[agg_func].format(value_sql)).alias(name)
            for name, (agg_func, value_sql) in aggregates.items()
        )
    )
    carry_exprs = [
        aggregate_preceding(agg_func, name, ["account_id"], "block").alias(name)
        for name, (agg_func, _) in aggregates.items()
    ]
    combined = {}
    for name, (agg_func, value_sql) in aggregates.items():
        within_block = aggregate_preceding(agg_func, value_sql, _BLOCK_KEYS, "seq")
        combined[name] = (
            within_block + col(name)
            if agg_func == "sum"
            else coalesce(within_block, name)
        )
    return df.join(
        materialize(block_totals.select(*_BLOCK_KEYS, *carry_exprs)), _BLOCK_KEYS
    ).withColumns(combined)
