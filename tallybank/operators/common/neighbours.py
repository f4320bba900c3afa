"""Skew-resistant lag, lead and running totals over the commands for each key.

To avoid a single window partition per key, commands are bucketed into blocks by the square root of
``seq``. One window runs within each block and a second over one row per block. Because ``seq`` is
unique, neither window partition exceeds about ``2 * sqrt(seq)`` rows: two million for a key with a
trillion commands.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    last,
    lit,
    signum,
    sqrt,
)


def seq_block_id(seq: Column) -> Column:
    return (signum(seq) * sqrt(F.abs(seq.cast("double")))).cast("bigint")


def with_previous(
    commands: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the key's earlier commands."""
    return _with_nearest(commands, keys, name, value, col("seq"))


def with_next(
    commands: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the first non-null ``value`` from the key's later commands."""
    return _with_nearest(commands, keys, name, value, bitwise_not("seq"))


def with_preceding_totals(
    commands: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add per-key running totals of ``values``, excluding the current row and defaulting to 0."""
    blocks = commands.withColumns({**values, "_block": seq_block_id(col("seq"))})

    def sum_preceding(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        return coalesce(
            F.sum(name).over(_preceding_window(partition_cols, order_col)), lit(0)
        )

    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            *keys,
            "_block",
            *(sum_preceding(n, keys, "_block").alias(f"_{n}") for n in values),
        )
    )
    totals = {
        n: col(f"_{n}") + sum_preceding(n, [*keys, "_block"], "seq") for n in values
    }
    joined = blocks.join(block_offsets, [*keys, "_block"])
    return joined.withColumns(totals).select(*commands.columns, *values)


def _preceding_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_nearest(
    commands: DataFrame, keys: Sequence[str], name: str, value: Column, order: Column
) -> DataFrame:
    blocks = commands.withColumns(
        {"_value": value, "_order": order, "_block": seq_block_id(order)}
    )

    def get_previous(partition_cols: Sequence[str], order_col: str) -> Column:
        return last("_value", ignorenulls=True).over(
            _preceding_window(partition_cols, order_col)
        )

    previous_block_values = (
        blocks.groupBy(*keys, "_block")
        .agg(expr("max_by(_value, if(_value IS NULL, NULL, _order)) AS _value"))
        .select(*keys, "_block", get_previous(keys, "_block").alias("_carried"))
        .where("_carried IS NOT NULL")
    )
    return (
        blocks.join(previous_block_values, [*keys, "_block"], "left")
        .withColumn(
            name, coalesce(get_previous([*keys, "_block"], "_order"), "_carried")
        )
        .selectExpr(*commands.columns, name)
    )
