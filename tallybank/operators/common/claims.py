"""Resolve key conflicts between inserts as if they ran sequentially.

An insert is accepted if all its ``TAKES`` keys are free and all its ``NEEDS`` keys are held. It
then holds its ``TAKES`` keys and its unchecked ``MARKS`` keys. A rejected insert holds nothing, so
its keys stay available to later inserts and keeping the first claim per key would be incorrect.

``claims`` has one row per insert and key: ``turn`` (the insert's unique sequence number), ``key``,
``role`` and ``until`` (the turn after which its keys are released, or null if they never are).
``holds`` has one row per interval in which a key is held: ``key``, ``held_from`` and
``held_until``, where null means unbounded.
"""

from __future__ import annotations

from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, xxhash64

from tallybank.operators.common.components import build_star_forest, with_component
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.sources.scratch import materialize

TAKES, MARKS, NEEDS = "takes", "marks", "needs"

# Enough passes for a foreign key chain through all tables, plus one or two conflicts.
PARALLEL_PASSES = 6

_CLAIM_COLUMNS = ("turn", "key", "role", "until")


def with_held_flag(claims: DataFrame, holds: DataFrame) -> DataFrame:
    """Add a ``held`` flag indicating whether another row held the key at the claim's ``turn``."""
    in_interval = expr(
        "(held_from < turn) IS NOT FALSE AND (turn <= held_until) IS NOT FALSE"
    )
    joined = skew_join(
        claims, holds.withColumn("held", lit(True)), "key", "left", in_interval
    )
    return joined.selectExpr(*claims.columns, "held IS NOT NULL AS held")


def grant_claims(claims: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the new holds acquired by accepted inserts, given the existing ``holds``.

    Each pass resolves, in parallel, all inserts that depend on no earlier pending insert, and drops
    those that conflict with them. A key with millions of claims therefore takes one pass. Only a
    long conflict chain exceeds ``PARALLEL_PASSES``. The blocking inserts are then resolved
    sequentially within each connected component, and one more pass resolves their dependents.
    """
    granted = []
    while True:
        candidates = materialize(_standing(claims.select(*_CLAIM_COLUMNS), holds))
        accepted = candidates.where("NOT waiting")
        claims = candidates.where("waiting")
        if claims.isEmpty():
            return _to_holds(union_all([*granted, accepted]))
        if len(granted) == PARALLEL_PASSES:
            resolved = materialize(
                _one_by_one(_with_conflict_group(candidates.where("awaited")))
            )
            accepted = union_all([accepted.where("NOT awaited"), resolved])
            claims = claims.where("NOT awaited")
        granted.append(accepted)
        holds = _to_holds(accepted)


def _to_holds(accepted: DataFrame) -> DataFrame:
    acquired = accepted.where(col("role") != NEEDS)
    intervals = acquired.groupBy("key", col("until").alias("held_until"))
    return intervals.agg(F.min("turn").alias("held_from"))


def _standing(claims: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the pending claims of inserts that are not rejected given ``holds``.

    An insert is ``waiting`` if an earlier, unresolved insert may still acquire a key that it takes
    or needs, and ``awaited`` if a later insert claims a key that it would hold.
    """
    contended_keys = (
        claims.groupBy("key")
        .agg(
            expr(f"min(if(role = '{NEEDS}', NULL, turn)) AS first_turn"),
            expr("max(turn) AS last_turn"),
            expr("count(*) AS claims"),
        )
        .where("claims > 1")
    )
    reject_sql = f"CASE role WHEN '{TAKES}' THEN held WHEN '{NEEDS}' THEN NOT behind ELSE false END"
    return (
        skew_join(with_held_flag(claims, holds), contended_keys, "key", "left")
        .where(f"NOT (held AND role = '{NEEDS}')")
        .selectExpr(
            "*",
            "(first_turn < turn) IS TRUE behind",
            "(turn < last_turn) IS TRUE ahead",
        )
        .selectExpr(
            *_CLAIM_COLUMNS,
            f"bool_or({reject_sql}) OVER (PARTITION BY turn) AS refused",
            f"bool_or(behind AND role <> '{MARKS}') OVER (PARTITION BY turn) AS waiting",
            f"bool_or(ahead AND role <> '{NEEDS}') OVER (PARTITION BY turn) AS awaited",
        )
        .where("NOT refused")
    )


def _with_conflict_group(claims: DataFrame) -> DataFrame:
    """Add ``group``, the connected component id of inserts linked by shared keys."""
    nodes = claims.select(*_CLAIM_COLUMNS, xxhash64("turn").alias("node"))
    endpoints = "node", xxhash64("key")
    edges = nodes.select(
        greatest(*endpoints).alias("higher"), least(*endpoints).alias("lower")
    )
    return with_component(nodes, "node", build_star_forest(edges), "group").drop("node")


def _one_by_one(claims: DataFrame) -> DataFrame:
    """Resolve each group sequentially and return the claims of the accepted inserts.

    A task keeps only the keys of its current group in memory.
    """

    def iter_accepted_claims(rows):
        for _, group in groupby(rows, itemgetter("group")):
            held_until = {}
            for turn, turn_claims in groupby(group, itemgetter("turn")):
                turn_claims = list(turn_claims)
                expiries = [
                    held_until.get(claim["key"], turn - 1) for claim in turn_claims
                ]
                if all(
                    claim["role"] == MARKS
                    or (expiry is None or turn <= expiry) == (claim["role"] == NEEDS)
                    for claim, expiry in zip(turn_claims, expiries)
                ):
                    held_until.update(
                        (c["key"], c["until"])
                        for c in turn_claims
                        if c["role"] != NEEDS
                    )
                    yield from turn_claims

    def resolve_partition(batches):
        if (first := next(batches, None)) is not None:
            rows = iter_accepted_claims(
                row for batch in chain([first], batches) for row in batch.to_pylist()
            )
            while chunk := list(islice(rows, first.num_rows)):
                yield pa.RecordBatch.from_pylist(chunk, first.schema)

    sorted_claims = claims.repartition("group").sortWithinPartitions("group", "turn")
    return sorted_claims.mapInArrow(resolve_partition, sorted_claims.schema)
