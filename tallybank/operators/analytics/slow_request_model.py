"""Predict which requests will miss the service standard, using features known at creation time.

The log-odds of a slow resolution are the request type's log-odds plus a branch offset. Offsets are
shrunk towards 0 by empirical Bayes: branches with less data are shrunk more, and if branches differ
by no more than sampling noise, the prediction depends on the type alone. Training aggregates the
requests once, and the model is a small table that can be read and queried like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    try_divide,
)

from tallybank.functions.dates import days_to_resolve
from tallybank.operators.common.frames import union_all
from tallybank.policy import SERVICE_STANDARD_DAYS
from tallybank.schema import CLOSED
from tallybank.sources.scratch import materialize

# Pseudo-count used to smooth each request type's slow rate towards the overall rate.
PRIOR_REQUESTS = 1.0


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability)).alias("log_odds")


def _matches_request_type() -> Column:
    return col("request_type").eqNullSafe(col("known_type"))


def train(requests: DataFrame, standard_days: int = SERVICE_STANDARD_DAYS) -> DataFrame:
    """Fit the model on the resolved rows of ``requests``.

    Returns one ``log_odds`` row per request type, one fallback for unseen types and one per branch,
    with ``factor`` set to ``type``, ``unseen_type`` and ``branch`` respectively.
    """
    counts = materialize(
        requests.where(
            (col("request_status") == CLOSED) & col("date_resolved").isNotNull()
        )
        .groupBy("request_type", "branch_id")
        .agg(
            count("*").alias("resolved"),
            count_if(days_to_resolve() > standard_days).alias("slow"),
        )
    )
    slow_count, resolved_count = (
        coalesce(F.sum(name), lit(0)) for name in ("slow", "resolved")
    )
    overall_rate = counts.agg(((slow_count + 1) / (resolved_count + 2)).alias("share"))
    type_stats = counts.groupBy(col("request_type").alias("known_type")).agg(
        slow_count.alias("slow"), resolved_count.alias("resolved")
    )
    prior_slow_count = PRIOR_REQUESTS * overall_rate.scalar()
    smoothed_rate = (col("slow") + prior_slow_count) / (
        col("resolved") + PRIOR_REQUESTS
    )
    type_stats = type_stats.select("known_type", smoothed_rate.alias("share"))

    share = col("share")
    excess = col("excess")
    information = col("information")
    branch_stats = (
        counts.join(type_stats, _matches_request_type())
        .groupBy("branch_id")
        .agg(
            F.sum(col("slow") - col("resolved") * share).alias("excess"),
            F.sum(col("resolved") * share * (1 - share)).alias("information"),
        )
    )
    # With no branch effect, a branch's expected squared excess equals its Fisher information.
    raw_variance = try_divide(F.sum(excess**2 - information), F.sum(information**2))
    variance = branch_stats.agg(greatest(raw_variance, lit(0.0))).scalar()
    offset = excess * variance / (1 + information * variance)

    return union_all(
        [
            type_stats.select(
                lit("type").alias("factor"), "known_type", _log_odds(share)
            ),
            overall_rate.select(lit("unseen_type").alias("factor"), _log_odds(share)),
            branch_stats.select(
                lit("branch").alias("factor"), "branch_id", offset.alias("log_odds")
            ),
        ]
    )


def score(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each request's ``slow_probability`` using only its type and branch."""
    type_effects = model.where("factor = 'type'").selectExpr(
        "known_type", "log_odds AS of_type"
    )
    branch_effects = model.where("factor = 'branch'").selectExpr(
        "branch_id", "log_odds AS of_branch"
    )
    fallback_log_odds = (
        model.where("factor = 'unseen_type'").select("log_odds").scalar()
    )
    log_odds = coalesce("of_type", fallback_log_odds) + coalesce("of_branch", lit(0.0))
    return (
        requests.join(type_effects, _matches_request_type(), "left")
        .join(branch_effects, "branch_id", "left")
        .select("request_id", (1 / (1 + exp(-log_odds))).alias("slow_probability"))
    )
