"""Segment active customers by card usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from tallybank.bank import Bank
from tallybank.functions.dates import in_year
from tallybank.functions.money import card_sum
from tallybank.operators.common.ownership import join_card_owners
from tallybank.sources.scratch import materialize

# K-means can produce an empty cluster, in which case the fit is retried with the next seed.
SEEDS = (1, 2, 3)


def usage_per_customer(bank: Bank, year: int) -> DataFrame:
    """Return each customer's gross amount and total and internal transaction counts for a year."""
    measures = {
        "transaction_count": count("*"),
        "gross_amount": card_sum(F.abs("amount")),
        "internal_count": count_if("is_internal"),
    }
    return (
        bank.card_transactions.where(in_year("transaction_date", year))
        .join(bank.transaction_types, "transaction_type_id")
        .groupBy("bank_card_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(join_card_owners(bank), "bank_card_id")
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def segment_customers(bank: Bank, year: int, num_segments: int = 5) -> DataFrame:
    """Return each active customer's usage and k-means ``segment``, numbered least active first."""
    usage = materialize(usage_per_customer(bank, year))
    features = [
        log1p("transaction_count"),
        log1p("gross_amount"),
        col("internal_count") / col("transaction_count"),
    ]
    feature_stats = usage.agg(*(array(avg(x), stddev_pop(x)) for x in features)).first()
    if not any(stddev for _, stddev in feature_stats):
        return usage.withColumn("segment", lit(1))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = usage.withColumn("features", array_to_vector(array(*scaled_features)))
    model = _fit_kmeans(features_df, num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*usage.columns, segment)


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    for seed in SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=3, maxIter=100, tol=1e-3
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
