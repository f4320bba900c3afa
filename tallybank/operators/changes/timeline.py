"""Row history across a journal: every row that ever existed in the bank, with its lifetime.

A row's deletion key (the ``fate`` column) identifies the delete command that would remove it. It
concatenates the command kind and the id that the command matches on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, expr, lag, lit, when

from tallybank.bank import Bank
from tallybank.operators.changes import (
    branches,
    cards,
    customers,
    ledger,
    loading,
    requests,
    reviews,
)
from tallybank.operators.changes.rule import filter_by_kind
from tallybank.operators.common.frames import union_all
from tallybank.operators.common.lifetimes import BEGINNING, END, look_up
from tallybank.schema import TABLES

# Tables that support deletes, mapped to (delete command kind, key column).
DELETED_BY = {
    "customers": (customers.DELETION, "customer_id"),
    **dict.fromkeys(branches.CASCADE_TABLES, (branches.KIND, "branch_id")),
}

# Row builders for tables that also receive inserts from commands other than loads.
_ROW_BUILDERS = {
    "bank_cards": cards.issued_rows,
    "card_transactions": ledger.posted_rows,
    "service_requests": requests.opened_rows,
    "feedback": reviews.review_rows,
}


def extract_deletions(accepted: DataFrame) -> DataFrame:
    """Return each accepted deletion as its deletion key (``fate``) and the lifetime it ends."""
    key_window = Window.partitionBy("fate").orderBy("deleted_at")
    return (
        filter_by_kind(accepted, customers.DELETION, branches.KIND)
        .selectExpr(
            "kind || string(coalesce(customer_id, branch_id)) AS fate",
            "seq AS deleted_at",
        )
        .withColumn(
            "inserted_at", lag("deleted_at", default=BEGINNING).over(key_window)
        )
    )


def insert_deletion_key() -> Column:
    """Return the deletion key of a loaded row or opened request, or null if it is not deletable."""
    load_keys = [
        when(
            col("target_table") == name,
            concat(lit(kind), loading.parse_raw_id(TABLES[name].columns.index(column))),
        )
        for name, (kind, column) in DELETED_BY.items()
    ]
    request_key = when(
        col("kind") == requests.OPENING, concat(lit(branches.KIND), "branch_id")
    )
    return coalesce(*load_keys, request_key)


def with_lifetime_from_seq(
    df: DataFrame, table: str, deletions: DataFrame
) -> DataFrame:
    """Add a lifetime to each row of ``table``, from its ``seq`` to the next matching deletion."""
    deleted_at = lit(END)
    if table in DELETED_BY:
        kind, column = DELETED_BY[table]
        keyed = df.withColumn("fate", expr(f"'{kind}' || string({column})"))
        df = look_up(keyed, deletions, "fate", "deleted_at").drop("fate")
        deleted_at = coalesce("deleted_at", deleted_at)
    return df.withColumn("deleted_at", deleted_at).withColumnRenamed(
        "seq", "inserted_at"
    )


def build_timeline(
    bank: Bank, deletions: DataFrame, outcomes: DataFrame | None = None
) -> Bank:
    """Return the stored rows and those inserted by accepted ``outcomes``, with their lifetimes."""

    def build_table(name: str) -> DataFrame:
        dfs = [bank[name].withColumn("seq", lit(BEGINNING))]
        if outcomes is not None:
            accepted = outcomes.where("accepted")
            dfs.append(loading.build_loaded_rows(accepted, TABLES[name], col("seq")))
            if name in _ROW_BUILDERS:
                dfs.append(_ROW_BUILDERS[name](accepted))
        return with_lifetime_from_seq(union_all(dfs), name, deletions)

    return Bank(build_table)
