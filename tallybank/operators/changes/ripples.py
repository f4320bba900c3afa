"""Track dependencies to find the commands to re-evaluate when deletions change during a replay.

Each command and stored row has a read set (``reads``) and a write set (``touches``), regardless of
outcome. A deletion writes its deletion key (``fate``). Anything that reads a written key is
affected, and propagates the change through its own write set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from tallybank.bank import Bank
from tallybank.operators.changes import requests, reviews
from tallybank.operators.changes.inserts import ID_COLUMN, CLAIM_KEY_TEMPLATE
from tallybank.operators.changes.rule import filter_by_kind
from tallybank.operators.changes.timeline import DELETED_BY, extract_deletions
from tallybank.operators.common.claims import NEEDS
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.schema import TABLES
from tallybank.sources.scratch import materialize

_CUSTOMER, _EMPLOYEE, _REQUEST = (
    f"{table}.{ID_COLUMN}" for table in ("customers", "employees", "service_requests")
)
_CUSTOMER_CODE_COLUMN = "customers.identification_code_number"


def readers_of(bank: Bank, inserts: DataFrame, commands: DataFrame) -> DataFrame:
    """Materialize the readers of each ``key`` that a deletion or another command or row can write.

    The result is independent of outcomes, so all passes reuse it. Keys are hashed; a collision
    only causes a command to be re-evaluated unnecessarily.
    """
    fates = extract_deletions(commands).select("fate").distinct()
    dependencies = union_all(
        [
            _stored_row_dependencies(bank, fates, commands),
            _insert_dependencies(inserts),
            _service_desk_dependencies(commands),
        ]
    )
    hash_template = "transform(array_compact({0}), key -> xxhash64(key)) AS {0}"
    dependencies = materialize(
        dependencies.selectExpr("seq", *map(hash_template.format, ("reads", "touches")))
    )
    written_keys = (
        union_all([dependencies, _deletion_dependencies(fates)])
        .selectExpr("seq", "explode(touches) AS key")
        .groupBy("key")
        .agg(expr("if(count(*) = 1, max(seq), NULL) AS only_by"))
    )
    readers = dependencies.selectExpr("seq", "explode(reads) AS key", "touches")
    has_other_writer = expr("(only_by = seq) IS NOT TRUE")
    return materialize(
        skew_join(readers, written_keys, "key", "left_semi", has_other_writer)
    )


def affected_commands(readers: DataFrame, fates: DataFrame) -> DataFrame:
    """Return the ``seq`` of inserts and service desk commands that transitively depend on ``fates``."""
    visited_keys = []
    frontiers = [_deletion_dependencies(fates)]
    while not frontiers[-1].isEmpty():
        keys = frontiers[-1].selectExpr("explode(touches) AS key").distinct()
        new_keys = (
            keys.join(union_all(visited_keys), "key", "left_anti")
            if visited_keys
            else keys
        )
        visited_keys.append(keys)
        frontiers.append(materialize(skew_join(readers, new_keys, "key", "left_semi")))
    return materialize(union_all(frontiers).select("seq").dropna().distinct())


def _deletion_dependencies(fates: DataFrame) -> DataFrame:
    return fates.selectExpr("bigint(NULL) AS seq", "array(xxhash64(fate)) AS touches")


def _key_sql(namespace: str, value_sql: str) -> str:
    return f"'{namespace}=' || string({value_sql})"


def _select_dependencies(
    df: DataFrame, read_keys: list[str], write_keys: list[str], seq: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"bigint({seq}) AS seq",
        f"array({', '.join(read_keys)}) AS reads",
        f"CAST(array({', '.join(write_keys)}) AS array<string>) AS touches",
    )


def _stored_row_dependencies(
    bank: Bank, fates: DataFrame, commands: DataFrame
) -> DataFrame:
    """Link each row's deletion to its keys, and each request change to its customer's reviews."""
    dependencies = []
    for name, (kind, column) in DELETED_BY.items():
        table, keyed_rows = TABLES[name], bank[name].selectExpr(
            "*", f"'{kind}' || string({column}) AS fate"
        )
        keys = [_key_sql(f"{name}.{ID_COLUMN}", table.key)]
        keys += [
            _key_sql(f"{name}.{unique_column}", unique_column)
            for unique_column in table.unique_columns
        ]
        dependencies.append(
            _select_dependencies(
                skew_join(keyed_rows, fates, "fate", "left_semi"), ["fate"], keys
            )
        )

    review_codes = (
        filter_by_kind(commands, reviews.KIND)
        .selectExpr("document_number AS code")
        .distinct()
    )
    customer_codes = bank.customers.selectExpr(
        "customer_id", "identification_code_number AS code"
    )
    reviewers = skew_join(customer_codes, review_codes, "code", "left_semi")
    reviewable_requests = skew_join(
        bank.service_requests, reviewers, "customer_id", "left_semi"
    )
    return union_all(
        [
            *dependencies,
            _request_dependencies(reviewable_requests),
            _customer_dependencies(reviewers),
        ]
    )


def _request_dependencies(df: DataFrame) -> DataFrame:
    read_keys = [_key_sql(_REQUEST, "request_id"), _key_sql(_EMPLOYEE, "employee_id")]
    return _select_dependencies(df, read_keys, [_key_sql("requests of", "customer_id")])


def _customer_dependencies(df: DataFrame) -> DataFrame:
    return _select_dependencies(
        df, [_key_sql("requests of", "customer_id")], [_key_sql("reviews by", "code")]
    )


def _insert_dependencies(inserts: DataFrame) -> DataFrame:
    def get_claim_value(namespace: str, field: str = "number") -> Column:
        return get(F.filter("claims", lambda claim: claim["place"] == namespace), 0)[
            field
        ]

    def build_keys_sql(claims_sql: str) -> str:
        return (
            f"transform({claims_sql}, claim -> {CLAIM_KEY_TEMPLATE.format('claim.')})"
        )

    claim_dependencies = inserts.selectExpr(
        "seq",
        f"array_append({build_keys_sql('claims')}, fate) AS reads",
        build_keys_sql(f"filter(claims, claim -> claim.role <> '{NEEDS}')")
        + " AS touches",
    )
    claim_values = inserts.select(
        get_claim_value(_REQUEST).alias("request_id"),
        get_claim_value(_EMPLOYEE).alias("employee_id"),
        get_claim_value(_CUSTOMER).alias("customer_id"),
        get_claim_value(_CUSTOMER_CODE_COLUMN, "text").alias("code"),
    )
    new_requests = claim_values.dropna(subset="request_id")
    new_customers = claim_values.dropna(subset="code")
    return union_all(
        [
            claim_dependencies,
            _request_dependencies(new_requests),
            _customer_dependencies(new_customers),
        ]
    )


def _service_desk_dependencies(commands: DataFrame) -> DataFrame:
    request_key = _key_sql(_REQUEST, "request_id")
    employee_key = _key_sql(_EMPLOYEE, "employee_id")
    changes = filter_by_kind(commands, requests.ASSIGNMENT, requests.UPDATE)
    reviewer_keys = [
        _key_sql(_CUSTOMER_CODE_COLUMN, "document_number"),
        _key_sql("reviews by", "document_number"),
    ]
    return union_all(
        [
            _select_dependencies(
                changes, [request_key, employee_key], [request_key], "seq"
            ),
            _select_dependencies(
                filter_by_kind(commands, reviews.KIND), reviewer_keys, [], "seq"
            ),
        ]
    )
