"""Shared deletion logic: only the first unblocked attempt to delete a row is accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallybank.operators.changes.rule import with_decision
from tallybank.operators.common.frames import skew_join
from tallybank.operators.common.lifetimes import look_up, with_lifetime
from tallybank.sources.scratch import materialize


def with_deletion_decision(
    commands: DataFrame,
    target_rows: DataFrame,
    key: str,
    blocking_reason: Column,
    not_found_reason: str,
) -> DataFrame:
    """Accept or reject commands that delete ``target_rows`` by ``key``.

    ``blocking_reason`` is why the row cannot be deleted at the time of the attempt, or null.
    If the row does not exist or is already deleted, the reason is ``not_found_reason``.
    """
    attempts = look_up(
        commands,
        with_lifetime(target_rows),
        key,
        "inserted_at AS row_since",
        "deleted_at AS row_until",
    )
    attempts = materialize(attempts.withColumn("obstacle", blocking_reason))
    join_keys = [key, "row_since"]
    first_deletions = (
        attempts.where("obstacle IS NULL")
        .groupBy(*join_keys)
        .agg(F.min("seq").alias("gone_at"))
    )
    is_missing = expr("row_since IS NULL OR seq > gone_at")
    reason = when(is_missing, not_found_reason).otherwise(col("obstacle"))
    return with_decision(
        skew_join(attempts, first_deletions, join_keys, "left"), reason
    )
