"""Find stored rows that violate schema constraints.

Each check returns one row per violation, identified by ``table_name``, ``column_name`` and
``row_id``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, count, expr, inline, when

from tallybank.bank import Bank
from tallybank.functions.bitmaps import bit_mask, is_bit_set, word_index
from tallybank.functions.rules import VALUE_RULES, any_of, rule_violations
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.schema import TABLES, Table
from tallybank.sources.scratch import materialize

_FOREIGN_KEYS = [
    (table, field) for table in TABLES.values() for field in table.foreign_keys
]
_PARENTS = list(dict.fromkeys(field.parent for _, field in _FOREIGN_KEYS))


def _cell_select_sql(table: Table, column: str, value_sql: str) -> str:
    """Build the SQL select list for a cell's table name, column name, row id and value."""
    return (
        f"'{table.name}' AS table_name, '{column}' AS column_name, "
        f"{table.key} AS row_id, {value_sql} AS value"
    )


def _build_value_checks(
    table: Table, rules: Collection[str]
) -> Iterable[tuple[Column, Column]]:
    """Yield pairs of a condition and the violation struct to report when it is true."""
    for field in table.fields:
        for rule, condition in rule_violations(field, field.name, rules).items():
            rule = "primary_key" if field.name == table.key else rule
            cell_sql = _cell_select_sql(table, field.name, f"string({field.name})")
            yield condition, expr(f"struct({cell_sql}, '{rule}' AS rule)")


def find_invalid_values(bank: Bank, rules: Collection[str] = VALUE_RULES) -> DataFrame:
    """Find violations of the value-level ``rules``, scanning each table at most once."""
    violation_dfs = []
    for table in TABLES.values():
        if checks := list(_build_value_checks(table, rules)):
            violations = array_compact(array(*(when(*check) for check in checks)))
            invalid_rows = bank[table.name].where(
                any_of(condition for condition, _ in checks)
            )
            violation_dfs.append(invalid_rows.select(inline(violations)))
    return union_all(violation_dfs)


def find_duplicate_values(bank: Bank) -> DataFrame:
    """Find all rows with a duplicate value in a unique column, with its ``occurrences`` count."""

    def unpivot_unique_columns(table: Table) -> DataFrame:
        cells_sql = ", ".join(
            f"struct({_cell_select_sql(table, name, name)})"
            for name in table.unique_columns
        )
        return bank[table.name].selectExpr(f"inline(array({cells_sql}))")

    cells = union_all(
        unpivot_unique_columns(table)
        for table in TABLES.values()
        if table.unique_columns
    )
    key_columns = ["table_name", "column_name", "value"]
    value_counts = cells.groupBy(*key_columns).agg(count("value").alias("occurrences"))
    return skew_join(cells, value_counts.where("occurrences > 1"), key_columns)


def id_word_sql(table_name: str, column: str) -> str:
    """Return SQL for the bitmap word index of ``column``, treated as an id of ``table_name``."""
    return word_index(column, list(TABLES).index(table_name))


def _select_ids(bank: Bank, table_names: Iterable[str] = TABLES) -> DataFrame:
    return union_all(
        bank[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.key}' AS column_name",
            f"{table.key} AS row_id",
            f"{id_word_sql(table.name, table.key)} AS word",
        )
        for table in map(TABLES.get, table_names)
    )


def build_id_bitmaps(bank: Bank, table_names: Iterable[str] = TABLES) -> DataFrame:
    """Aggregate ids into a bitmap (``bits``) and a non-null id count (``rows``) per ``word``."""
    ids_by_word = _select_ids(bank, table_names).groupBy("word")
    return ids_by_word.agg(
        expr(f"bit_or({bit_mask('row_id')}) AS bits"), expr("count(row_id) AS rows")
    )


def find_duplicate_ids(bank: Bank) -> DataFrame:
    """Find all rows whose id is duplicated within their table."""
    # A bitmap word with more rows than set bits contains a duplicate id. Duplicates are rare, so
    # further scans can usually be skipped.
    words_with_duplicates = materialize(
        build_id_bitmaps(bank).where("rows > bit_count(bits)")
    )
    if words_with_duplicates.isEmpty():
        return _select_ids(bank).limit(0)
    candidates = skew_join(
        _select_ids(bank), words_with_duplicates, "word", "left_semi"
    )
    duplicate_ids = candidates.groupBy("word", "row_id").count().where("count > 1")
    return skew_join(candidates, duplicate_ids, ["word", "row_id"], "left_semi")


def _select_foreign_key_values(bank: Bank) -> DataFrame:
    """Select each non-null foreign key value as ``id``, with the key's index in ``_FOREIGN_KEYS``.

    Each table is scanned once for all its foreign keys.
    """

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        cells_sql = ", ".join(
            f"{key_index}, {field.name}, {id_word_sql(field.parent, field.name)}"
            for key_index, (child, field) in enumerate(_FOREIGN_KEYS)
            if child is table
        )
        stack_sql = (
            f"stack({len(table.foreign_keys)}, {cells_sql}) AS (foreign_key, id, word)"
        )
        return bank[table.name].selectExpr(f"{table.key} AS row_id", stack_sql)

    child_tables = (table for table in TABLES.values() if table.foreign_keys)
    return union_all(map(unpivot_foreign_keys, child_tables)).where("id IS NOT NULL")


def _with_foreign_key_names(df: DataFrame) -> DataFrame:
    """Add each ``foreign_key``'s ``child_table``, ``column_name`` and ``parent_table``."""
    names_sql = ", ".join(
        f"struct('{table.name}' AS child_table, '{field.name}' AS column_name, "
        f"'{field.parent}' AS parent_table)"
        for table, field in _FOREIGN_KEYS
    )
    return df.selectExpr("*", f"array({names_sql})[foreign_key] AS names").select(
        "*", "names.*"
    )


def find_missing_parents(bank: Bank) -> DataFrame:
    """Find orphaned foreign keys, with the ``parent_table`` and ``missing_id`` they reference.

    The missing parent ids are computed as bitmaps first. These are usually small enough to
    broadcast, so orphaned rows are selected without shuffling any child table.
    """
    references = _select_foreign_key_values(bank)
    missing_bitmaps = materialize(
        references.groupBy("word")
        .agg(expr(f"bit_or({bit_mask('id')}) AS wanted"))
        .join(build_id_bitmaps(bank, _PARENTS), "word", "left")
        .selectExpr("word", "wanted & ~coalesce(bits, 0) AS absent")
        .where("absent <> 0")
    )
    return _with_foreign_key_names(
        references.join(missing_bitmaps, "word").where(is_bit_set("absent", "id"))
    ).selectExpr(
        "child_table AS table_name",
        "column_name",
        "row_id",
        "parent_table",
        "id AS missing_id",
    )


def find_referenced_rows(bank: Bank) -> DataFrame:
    """Find rows that foreign keys protect from deletion, with a reference count per child table."""
    reference_counts = (
        _select_foreign_key_values(bank).groupBy("foreign_key", "word", "id").count()
    )
    matched_counts = reference_counts.join(
        build_id_bitmaps(bank, _PARENTS), "word"
    ).where(is_bit_set("bits", "id"))
    return _with_foreign_key_names(matched_counts).selectExpr(
        "parent_table AS table_name",
        "id AS row_id",
        "child_table",
        "count AS child_count",
    )


def find_all_violations(bank: Bank) -> DataFrame:
    """Find all schema constraint violations, with the offending value as a string."""

    def label_violations(
        rule: str, violations: DataFrame, value_column: str = "value"
    ) -> DataFrame:
        return violations.selectExpr(
            "table_name",
            "column_name",
            f"'{rule}' AS rule",
            "row_id",
            f"string({value_column}) AS value",
        )

    return union_all(
        [
            label_violations("primary_key", find_duplicate_ids(bank), "row_id"),
            label_violations("unique", find_duplicate_values(bank)),
            label_violations("foreign_key", find_missing_parents(bank), "missing_id"),
            find_invalid_values(bank),
        ]
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    group_columns = ["table_name", "column_name", "rule"]
    return violations.groupBy(*group_columns).agg(count("*").alias("violation_count"))
