"""Helpers for small Parquet bank datasets. All test names, numbers and cards are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import BooleanType, DateType, DecimalType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallybank.schema import TABLES
from tallybank.sources.journal import JOURNAL_SCHEMA

SCHEMAS = {name: table.schema for name, table in TABLES.items()} | {
    "bank_commands": JOURNAL_SCHEMA
}


def _default_value(field, row_id):
    """Return a value that satisfies the field's constraints. Foreign keys reference row 1."""
    if field.listed:
        return field.listed[0]
    if field.unique:
        return f"{field.prefix or field.name[0]}{row_id}"
    if field.length:
        return "0" * field.length
    defaults_by_type = {
        StringType: "x",
        DateType: "2023-06-01",
        BooleanType: True,
        DecimalType: 10,
    }
    return defaults_by_type.get(type(field.type), 1)


def _coerce_value(value, data_type):
    """Coerce to ``data_type``, accepting strings for dates and strings or integers for amounts."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        assert set(value) <= set(data_type.names), f"unknown columns in {value}"
        return {
            field.name: _coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, DecimalType):
        return Decimal(value).quantize(Decimal("0.01"))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def fill_defaults(table_name, rows):
    """Fill missing columns with defaults. Generated IDs and ``seq`` start at 1."""
    filled_rows = []
    for position, row in enumerate(rows, start=1):
        if table_name in TABLES:
            table = TABLES[table_name]
            row_id = row.get(table.key, position)
            defaults = {f.name: _default_value(f, row_id) for f in table.fields} | {
                table.key: row_id
            }
        else:
            defaults = {"seq": position}
        filled_rows.append(_coerce_value(defaults | row, SCHEMAS[table_name]))
    return filled_rows


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            fill_defaults(table_name, rows), to_arrow_schema(SCHEMAS[table_name])
        ),
        path,
    )


def write_bank(bank_dir, **tables):
    """Write all tables and the journal as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        write_rows(
            f"{bank_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(bank_dir)


def read_rows(bank_dir, table_name):
    return pq.read_table(f"{bank_dir}/{table_name}.parquet").to_pylist()


def run_sql(bank_dir, query):
    """Run a DuckDB query against the bank's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{bank_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_multiset(rows):
    """Convert dicts or Spark rows to a multiset for order-insensitive comparison."""
    return Counter(
        tuple(row.values() if isinstance(row, dict) else row) for row in rows
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def collect_rejection_reasons(outcomes_df):
    """Return each command's rejection reason, ordered by ``seq``."""
    return [
        row.reason for row in sorted(outcomes_df.collect(), key=lambda row: row.seq)
    ]
