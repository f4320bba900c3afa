"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in Spark SQL.

The MCD estimate is the mean and covariance of the most concentrated subset of points, which makes
it robust to the outliers it is meant to detect. It is initialised at the medians, refined with the
concentration steps of Rousseeuw and Van Driessen (1999), and regularised as in Boudt et al. (2020).

``points`` has a ``cohort`` column and a feature vector ``x``. A model has one row per cohort, with
``centre``, ``precision`` (the inverse covariance in row-major order) and ``log_det``. Models are
kept as DataFrames because there may be as many cohorts as there are websites.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log1p,
    percentile_approx,
)

from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import materialize

# Points are ranked by log-distance bucket (shell); 64 per factor of e makes each about 1.5% wide.
SHELLS_PER_FACTOR = 64
LOG_DET_TOLERANCE = 0.01
MAX_STEPS = 30

_NORMAL = NormalDist()


def squared_mahalanobis(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return expr(f"abs({' + '.join(terms)})")


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit an MCD model per cohort on the most concentrated ``support`` fraction of its points.

    The square of each value in ``min_stddevs`` is added to the corresponding variance. This keeps
    the covariance invertible when most points are identical, as with duplicates. Each iteration
    scans the points once, until every cohort's determinant converges or ``MAX_STEPS`` is reached.
    """
    model = materialize(_init_from_medians(points, min_stddevs))
    for _ in range(MAX_STEPS):
        model = materialize(
            _run_concentration_step(points, model, min_stddevs, support)
        )
        if model.where(
            F.abs(col("log_det") - col("before")) > LOG_DET_TOLERANCE
        ).isEmpty():
            break
    return model.drop("before")


def _init_from_medians(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    axes = range(len(min_stddevs))
    quartiles = points.groupBy("cohort").agg(
        *(
            percentile_approx(col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in axes
        )
    )
    # Use the quartile closer to the median, because one-sided outliers may distort the other.
    stddev_sql = "least(q{0}[1] - q{0}[0], q{0}[2] - q{0}[1]) / " + str(
        _NORMAL.inv_cdf(0.75)
    )
    covariance = (
        f"pow({stddev_sql.format(i)}, 2) + {min_stddevs[i] ** 2}D" if i == j else "0D"
        for i, j in product(axes, axes)
    )
    return _build_model(quartiles, (f"q{i}[1]" for i in axes), covariance, len(axes))


def _run_concentration_step(
    points: DataFrame, model: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Re-estimate the mean and covariance from the closest points under ``model``.

    To avoid sorting a cohort's points, moments are pre-aggregated per distance bucket. Buckets are
    then accumulated, nearest first, until they cover the ``support`` fraction; the last bucket gets
    a partial weight.
    """
    axes = range(len(min_stddevs))
    moments = {f"m{i}": f"x[{i}]" for i in axes} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    bucket = floor(log1p(squared_mahalanobis(len(axes))) * SHELLS_PER_FACTOR)
    bucket_sums = (
        skew_join(points, model, "cohort")
        .groupBy("cohort", col("log_det").alias("before"), bucket.alias("shell"))
        .agg(
            count("*").alias("n"),
            *(expr(f"sum({e}) AS {m}") for m, e in moments.items()),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    n_closer = F.sum("n").over(cohort_window.orderBy("shell")) - col("n")
    weight = least(
        (support * F.sum("n").over(cohort_window) - n_closer) / col("n"), lit(1.0)
    )
    means = (
        bucket_sums.withColumn("share", weight)
        .where("share > 0")
        .groupBy("cohort", "before")
        .agg(*(expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments))
    )
    correction = _consistency_factor(support, len(axes))
    covariance = (
        f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        f" + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(axes, axes)
    )
    return _build_model(means, (f"m{i}" for i in axes), covariance, len(axes), "before")


def _build_model(
    df: DataFrame, centre, covariance, d: int, *extra_columns: str
) -> DataFrame:
    """Build a model by inverting the covariance with the sweep operator.

    The determinant is the product of the pivots.
    """
    pivot = f"s.cells[k * {d + 1}]"
    sweep_sql = f"""
        aggregate(
            sequence(0, {d - 1}),
            named_struct('cells', array({", ".join(covariance)}), 'log_det', ln(1D)),
            (s, k) -> named_struct(
                'cells', transform(s.cells, (cell, at) -> CASE
                    WHEN at = k * {d + 1} THEN -1 / cell
                    WHEN at DIV {d} = k OR at % {d} = k THEN cell / {pivot}
                    ELSE cell - s.cells[at - at % {d} + k] * s.cells[k * {d} + at % {d}] / {pivot}
                END),
                'log_det', s.log_det + ln({pivot})))
    """
    return df.withColumn("swept", expr(sweep_sql)).selectExpr(
        "cohort",
        f"array({', '.join(centre)}) AS centre",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_det",
        *extra_columns,
    )


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the factor that corrects the underestimated covariance of a trimmed normal sample.

    Chi-squared values come from the cube-root approximation of Wilson and Hilferty (1931).
    """

    def chi2_cube_root_dist(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof))) * dof ** (1 / 3)

    return support / chi2_cube_root_dist(n_dims + 2).cdf(
        chi2_cube_root_dist(n_dims).inv_cdf(support)
    )
