"""The command journal: pending change commands and lookup queries, ordered by ``seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StructType

from tallybank.schema import AMOUNT, BALANCE, BANK_CARDS, DATE, FLAG, ID, INTEGER, TEXT

JOURNAL_NAME = "bank_commands.parquet"

# The bank_cards schema without card_id and account_id.
NEW_CARD_SCHEMA = StructType(BANK_CARDS.schema.fields[1:-1])

JOURNAL_SCHEMA = (
    StructType()
    .add("seq", ID)
    .add("kind", TEXT)
    .add("customer_id", ID)
    .add("account_id", ID)
    .add("card_id", ID)
    .add("transaction_type_id", ID)
    .add("counterpart_id", ID)
    .add("request_id", ID)
    .add("employee_id", ID)
    .add("branch_id", ID)
    .add("amount", AMOUNT)
    .add("balance", BALANCE)
    .add("new_status", TEXT)
    .add("value_date", DATE)
    .add("request_type", TEXT)
    .add("new_card", NEW_CARD_SCHEMA)
    .add("document_number", TEXT)
    .add("rating", INTEGER)
    .add("comments", TEXT)
    .add("email", TEXT)
    .add("address", TEXT)
    .add("date_from", DATE)
    .add("date_to", DATE)
    .add("target_month", INTEGER)
    .add("target_year", INTEGER)
    .add("town_name", TEXT)
    .add("target_table", TEXT)
    .add("raw_values", ArrayType(TEXT))
)

# The original command, plus its accepted flag, rejection reason and result columns.
OUTCOME_SCHEMA = (
    StructType(list(JOURNAL_SCHEMA.fields))
    .add("accepted", FLAG)
    .add("reason", TEXT)
    .add("new_id", ID)
    .add("balance_after", BALANCE)
    .add("assignee_after", ID)
    .add("duration_days", INTEGER)
    .add("deleted_requests", ID)
    .add("deleted_employees", ID)
)

ARGUMENTS = {
    "load_row": ("target_table", "raw_values"),
    "post_transaction": (
        "card_id",
        "transaction_type_id",
        "counterpart_id",
        "amount",
        "value_date",
    ),
    "update_account": ("account_id", "new_status", "balance"),
    "issue_card": ("account_id", "new_card"),
    "open_request": ("customer_id", "branch_id", "request_type", "value_date"),
    "assign_request": ("request_id", "employee_id"),
    "update_request": ("request_id", "new_status", "employee_id", "value_date"),
    "add_feedback": ("document_number", "rating", "comments"),
    "update_customer": ("customer_id", "email", "address"),
    "delete_customer": ("customer_id",),
    "delete_branch": ("branch_id",),
    "ask_statement": ("card_id", "date_from", "date_to"),
    "ask_balance": ("card_id",),
    "ask_card_status": ("account_id",),
    "ask_customer": ("customer_id",),
    "ask_sum": ("customer_id", "date_from", "date_to"),
    "ask_count": ("customer_id", "target_month", "target_year"),
    "ask_completed": ("employee_id", "date_from"),
    "ask_document": ("document_number",),
    "ask_town": ("town_name",),
    "ask_staff": ("branch_id",),
}


def resolve_journal_path(input_dir: str, journal_path: str | None = None) -> str:
    """Return ``journal_path`` if given, otherwise the default journal path in ``input_dir``."""
    return str(journal_path) if journal_path else f"{input_dir}/{JOURNAL_NAME}"


def read_journal(
    spark: SparkSession, input_dir: str, journal_path: str | None = None
) -> DataFrame:
    return spark.read.schema(JOURNAL_SCHEMA).parquet(
        resolve_journal_path(input_dir, journal_path)
    )


def create_lookup_query(spark: SparkSession, **arguments: object) -> DataFrame:
    """Build a single-row lookup query, such as ``create_lookup_query(spark, card_id=40)``."""
    typed_columns = [
        lit(value).cast(JOURNAL_SCHEMA[name].dataType).alias(name)
        for name, value in arguments.items()
    ]
    return spark.range(1).select(*typed_columns)


def select_commands(journal_df: DataFrame, *kinds: str) -> DataFrame:
    """Select commands of the given kinds with their arguments, deduplicating redeliveries.

    An argument column is null for command kinds that do not use it.
    """
    kinds_by_arg: dict[str, list[str]] = {}
    for kind in kinds:
        for argument in ARGUMENTS[kind]:
            kinds_by_arg.setdefault(argument, []).append(f"'{kind}'")
    arg_exprs = [
        (
            name
            if len(kinds_by_arg[name]) == len(kinds)
            else f"if(kind IN ({', '.join(kinds_by_arg[name])}), {name}, NULL) AS {name}"
        )
        for name in kinds_by_arg
    ]
    return (
        journal_df.where(col("kind").isin(*kinds))
        .selectExpr("seq", "kind", *arg_exprs)
        .distinct()
    )
