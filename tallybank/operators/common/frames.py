"""DataFrame helpers for unions across different schemas and joins on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``df``.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. The common "group by a key, then join back" and
    "join, then group" patterns violate this, leaving the hot key in one task. Joining on the key
    *and* its hash returns the same rows but gives the join a distinct partitioning. ``where`` is an
    additional join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal numbers of different types hash differently, so cast both sides to the lookup's types.
    types = dict(lookup.dtypes)
    key_hash = expr(
        f"hash({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"
    )
    aliases = {name: f"_lookup_{name}" for name in (*keys, "_key_hash")}
    keys_match = expr(
        " AND ".join(f"{name} = {alias}" for name, alias in aliases.items())
    )
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash).withColumnsRenamed(aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop("_key_hash", *aliases.values())
