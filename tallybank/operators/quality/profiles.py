"""Column profiling for the bank's tables and reconciliation of a copy against its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, pmod, xxhash64
from pyspark.sql.types import DateType, DecimalType, StringType

from tallybank.bank import Bank
from tallybank.functions.bitmaps import bit_mask, word_index
from tallybank.operators.common.frames import union_all
from tallybank.schema import TABLES, TEXT, Table

_COLUMNS = [(table, field) for table in TABLES.values() for field in table.fields]

# SQL templates that map non-string values one-to-one to integers.
_TO_NUMBER_SQL = {
    DateType: "unix_date({})",
    DecimalType: "{} * 100",
    StringType: "NULL",
}

# Number of buckets used to compare a table with its copy. Rows are bucketed by the hash of the id.
CHECKSUM_BUCKETS = 1024


def _unpivot_cells(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot each value to ``number`` or ``text``, with its ``column`` index in ``_COLUMNS``."""
    cells_sql = ", ".join(f"""struct(
            {_COLUMNS.index((table, field))} AS column,
            bigint({_TO_NUMBER_SQL.get(type(field.type), "{}").format(field.name)}) AS number,
            string({field.name if field.type == TEXT else "NULL"}) AS text
        )""" for field in table.fields)
    return df.selectExpr(f"inline(array({cells_sql}))")


def profile_columns(bank: Bank) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every column.

    All tables share one aggregation, which uses bitmaps to count distinct non-string values.
    """
    stats = (
        union_all(_unpivot_cells(bank[name], table) for name, table in TABLES.items())
        .groupBy("column", expr(f"{word_index('number')} AS word"), "text")
        .agg(expr("count(*) AS rows"), expr(f"bit_or({bit_mask('number')}) AS bits"))
        .groupBy("column")
        .agg(
            expr("sum(rows) AS row_count"),
            expr(
                "sum(rows) FILTER (WHERE word IS NULL AND text IS NULL) AS null_count"
            ),
            expr("count(text) + coalesce(sum(bit_count(bits)), 0) AS distinct_count"),
        )
    )
    metadata_sql = ", ".join(
        f"({column_index}, '{table.name}', '{field.name}', {table.fields.index(field) + 1})"
        for column_index, (table, field) in enumerate(_COLUMNS)
    )
    column_metadata = stats.sparkSession.sql(
        f"VALUES {metadata_sql} AS t(column, table_name, column_name, column_position)"
    )
    return column_metadata.join(stats, "column", "left").drop("column").fillna(0)


def _checksum_bucket(table: Table) -> Column:
    return pmod(F.hash(table.key), CHECKSUM_BUCKETS)


def collect_bucket_totals(
    df: DataFrame, table: Table, *extra_aggs: Column
) -> dict[int, Row]:
    """Collect each bucket's row count, null-id flag, checksum and any ``extra_aggs``."""
    # xxhash64 skips nulls, so hash the null flags too to detect a value moving into a null column.
    checksum = xxhash64(*table.columns, *map(isnull, table.columns))
    totals = (
        df.withColumn("checksum", checksum)
        .groupBy(_checksum_bucket(table).alias("part"))
        .agg(
            expr("count(*) AS rows"),
            expr(f"bool_or({table.key} IS NULL) AS unnamed"),
            # Sum the high and low 32 bits separately to avoid overflow.
            expr("sum(shiftright(checksum, 32)) AS high"),
            expr("sum(shiftright(shiftleft(checksum, 32), 32)) AS low"),
            *extra_aggs,
        )
    )
    return {row.part: row for row in totals.collect()}


def _build_changed_bucket_filter(
    source_totals: dict[int, Row], copy_totals: dict[int, Row], table: Table
) -> Column | None:
    """Build a filter for buckets with mismatched totals or null ids, or None if there are none."""

    def totals_match(source: Row | None, copy: Row | None) -> bool:
        if source is None or copy is None or source.unnamed or copy.unnamed:
            return False
        return (source.rows, source.high, source.low) == (
            copy.rows,
            copy.high,
            copy.low,
        )

    buckets = [
        b
        for b in source_totals | copy_totals
        if not totals_match(source_totals.get(b), copy_totals.get(b))
    ]
    return _checksum_bucket(table).isin(buckets) if buckets else None


def _count_changed_values(
    source_df: DataFrame, copy_df: DataFrame, table: Table
) -> dict[str, int]:
    """Count, per column, the source rows that are missing or have a different value in the copy."""
    flagged_copy = copy_df.selectExpr("*", "true AS present").alias("copy")
    joined = source_df.alias("original").join(
        flagged_copy, expr(f"original.{table.key} = copy.{table.key}"), "left"
    )
    count_template = "count_if(present IS NULL OR NOT copy.{0} <=> original.{0}) AS {0}"
    return (
        joined.selectExpr(*map(count_template.format, table.columns)).first().asDict()
    )


def compare_copy(
    source_df: DataFrame,
    copy_df: DataFrame,
    table: Table,
    source_totals: dict[int, Row] | None = None,
) -> DataFrame:
    """Return a copy's row count, null count, text length and missing or changed rows per column.

    A single scan profiles the copy and adds each row's 64-bit checksum to its bucket's totals. Only
    rows in mismatched buckets are read again and joined by id. Pass the source's
    ``collect_bucket_totals`` result as ``source_totals`` to reuse one scan across multiple copies.
    """
    text_columns = [field.name for field in table.fields if field.type == TEXT]
    null_aggs = [
        expr(f"count_if({name} IS NULL) AS nulls_{name}") for name in table.columns
    ]
    length_aggs = [
        expr(f"coalesce(sum(length({name})), 0) AS length_{name}")
        for name in text_columns
    ]
    copy_totals = collect_bucket_totals(copy_df, table, *null_aggs, *length_aggs)
    source_totals = (
        collect_bucket_totals(source_df, table)
        if source_totals is None
        else source_totals
    )

    changed_counts = dict.fromkeys(table.columns, 0)
    if (
        bucket_filter := _build_changed_bucket_filter(source_totals, copy_totals, table)
    ) is not None:
        changed_counts = _count_changed_values(
            source_df.where(bucket_filter), copy_df.where(bucket_filter), table
        )

    def total_sql(metric: str) -> str:
        return f"{sum(bucket[metric] for bucket in copy_totals.values())}L"

    def column_stats_sql(name: str) -> str:
        length = total_sql(f"length_{name}") if name in text_columns else "bigint(NULL)"
        counts = f"{total_sql('rows')}, {total_sql(f'nulls_{name}')}, {length}, {changed_counts[name]}L"
        return f"('{table.name}', '{name}', {counts})"

    return copy_df.sparkSession.sql(
        f"""VALUES {", ".join(map(column_stats_sql, table.columns))}
            AS t(table_name, column_name, row_count, null_count, total_length, changed_count)"""
    )
