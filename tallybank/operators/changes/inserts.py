"""Detect key conflicts for inserts on ids, unique values and card slots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, inline, lit, struct
from pyspark.sql.types import DataType

from tallybank.bank import Bank
from tallybank.functions.bitmaps import bit_mask, is_bit_set, word_index
from tallybank.operators.common import claims
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.lifetimes import get_lifetime_columns
from tallybank.schema import ID, TABLES, TEXT
from tallybank.sources.scratch import materialize

# Placeholder for a table's id column in a key, so a foreign key only needs the table name.
ID_COLUMN = "id"

# SQL template for a claim's key. The format argument is the prefix for its field names.
CLAIM_KEY_TEMPLATE = "{0}place || '=' || coalesce({0}text, string({0}number))"


def id_claim(table: Column | str, column: str, value: Column, role: str) -> Column:
    """Build a claim on an integer in ``table.column``. Claims on null are ignored."""
    return _build_claim(table, column, value, lit(None).cast(TEXT), role)


def text_claim(
    table: Column | str, column: Column | str, value: Column, role: str
) -> Column:
    """Build a claim on a string in ``table.column``. Claims on null are ignored."""
    return _build_claim(table, column, lit(None).cast(ID), value, role)


def _build_claim(
    table: Column | str, column: Column | str, number: Column, text: Column, role: str
) -> Column:
    qualified_name = concat(lit(table), lit("."), lit(column))
    return struct(
        qualified_name.alias("place"),
        number.alias("number"),
        text.alias("text"),
        lit(role).alias("role"),
    )


def _select_stored_values(bank: Bank, table: str, column: str) -> DataFrame:
    rows = bank[table]
    held_from, held_until = get_lifetime_columns(rows) or (
        "bigint(NULL)",
        "bigint(NULL)",
    )
    return rows.selectExpr(
        f"'{table}.{ID_COLUMN if column == TABLES[table].key else column}' AS place",
        f"{column} AS value",
        f"{held_from} AS held_from",
        f"{held_until} AS held_until",
    )


def _find_stored_holds(
    bank: Bank, key_columns: Mapping[str, Iterable[str]], key_claims: DataFrame
) -> DataFrame:
    """Return the intervals in which stored rows hold the claimed keys. Ids are joined as bitmaps."""

    def select_values_by_type(data_type: DataType) -> DataFrame:
        columns = [
            (table, column) for table in key_columns for column in key_columns[table]
        ]
        return union_all(
            _select_stored_values(bank, t, c)
            for t, c in columns
            if TABLES[t][c].type == data_type
        )

    keys = key_claims.select("key", "place", "number", "text").distinct()
    bitmaps = (
        select_values_by_type(ID)
        .groupBy(
            "place", expr(f"{word_index('value')} AS word"), "held_from", "held_until"
        )
        .agg(expr(f"bit_or({bit_mask('value')}) AS bits"))
    )
    id_candidates = keys.withColumn("word", expr(word_index("number"))).join(
        bitmaps, ["place", "word"]
    )
    text_matches = skew_join(
        select_values_by_type(TEXT).withColumnRenamed("value", "text"),
        keys,
        ["place", "text"],
    )
    return (
        union_all([id_candidates.where(is_bit_set("bits", "number")), text_matches])
        .groupBy("key", "held_from")
        .agg(F.max("held_until").alias("held_until"))
    )


def with_key_conflicts(
    bank: Bank, inserts: DataFrame, key_columns: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Add the ``table.column`` of each duplicate key (``taken``) and missing key (``lacking``).

    ``inserts`` must be materialized, with ``seq``, ``turn``, ``until``, a ``claims`` array and
    ``fault``. An insert with a ``fault`` has its conflicts reported but acquires no keys.
    ``key_columns`` maps each table to the columns whose stored values count as existing keys.
    """
    key_claims = (
        inserts.select("seq", "turn", "until", "fault", inline("claims"))
        .withColumn("key", expr(CLAIM_KEY_TEMPLATE.format("")))
        .where("key IS NOT NULL")
    )
    stored_holds = materialize(_find_stored_holds(bank, key_columns, key_claims))
    all_holds = union_all(
        [
            stored_holds,
            claims.grant_claims(key_claims.where("fault IS NULL"), stored_holds),
        ]
    )
    conflicts = (
        claims.with_held_flag(key_claims, all_holds)
        .where(f"role = if(held, '{claims.TAKES}', '{claims.NEEDS}')")
        .groupBy("seq")
        .agg(
            expr("collect_set(if(held, place, NULL)) AS taken"),
            expr("collect_set(if(held, NULL, place)) AS lacking"),
        )
    )
    return inserts.join(conflicts, "seq", "left")
