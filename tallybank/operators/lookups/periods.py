"""Date range totals computed without a range join between queries and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tallybank.operators.common.frames import union_all


def compute_reverse_running_totals(
    facts: DataFrame, queries: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """For each distinct ``(key, day)`` in ``queries``, sum the ``facts`` on or after that day.

    Both inputs are first aggregated to one row per key and day, so each window partition is bounded
    by the number of days, however many facts or queries the key has.
    """
    window = Window.partitionBy(key).orderBy(desc("day"))
    return (
        union_all([facts, queries.withColumn("asked", lit(True))])
        .where(col(key).isNotNull() & col("day").isNotNull())
        .groupBy(key, "day")
        .agg(
            F.max("asked").alias("asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumns(
            {name: coalesce(F.sum(name).over(window), lit(0)) for name in measures}
        )
        .where("asked")
        .drop("asked")
    )
