"""Group customer records that share a phone or document number, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallybank.bank import Bank
from tallybank.operators.common.components import build_star_forest
from tallybank.operators.common.frames import skew_join, union_all


def linked_customers(bank: Bank) -> DataFrame:
    """Return each customer's group ID (the lowest customer ID in the group) and group size."""
    members = build_star_forest(_shared_number_links(bank.customers)).toDF(
        "customer_id", "group_id"
    )
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked = union_all(
        [
            skew_join(members, sizes, "group_id"),
            sizes.withColumn("customer_id", col("group_id")),
        ]
    )
    return bank.customers.join(linked, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _shared_number_links(customers: DataFrame) -> DataFrame:
    """Link customers sharing a number to the lowest ID only, giving n - 1 edges for n customers."""
    identifiers = customers.selectExpr(
        "customer_id AS higher",
        """stack(3, 'phone', phone_number,
                    'document', identification_code_number,
                    'document', passport_number) AS (kind, number)""",
    ).where("number <> ''")
    shared_identifiers = (
        identifiers.groupBy("kind", "number")
        .agg(F.min("higher").alias("lower"), count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        skew_join(identifiers, shared_identifiers, ["kind", "number"])
        .where("higher > lower")
        .select("higher", "lower")
    )
