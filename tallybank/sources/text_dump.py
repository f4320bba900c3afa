"""Lossless export and import of tables as CSV or JSON Lines files.

The CSV format follows RFC 4180. Null is an empty field and the empty string is ``""``, so no string
is reserved as a null marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField, StructType

from tallybank.bank import Bank
from tallybank.schema import TABLES, TEXT, Table
from tallybank.session import map_concurrently
from tallybank.sources.snapshots import (
    Snapshot,
    SnapshotWriter,
    StoredTable,
    to_ddl,
    create_empty_snapshot,
)

FORMATS = ("csv", "json")
UNPARSED = "unparsed_record"

# Limit file size because gzip and multiline CSV files are not splittable.
MAX_RECORDS_PER_FILE = 2_000_000

_COMMON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "lineSep": "\n"}
_FORMAT_OPTIONS = {
    "json": _COMMON_OPTIONS,
    "csv": {
        **_COMMON_OPTIONS,
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table for a table's malformed records."""
    return f"{table_name}_unparsed"


def write_dump(bank: Bank, folder: str, file_format: str, gzip: bool = False) -> None:
    """Write each table to ``folder/NAME``, which must not exist yet, as plain or gzip files."""
    options = _FORMAT_OPTIONS[file_format] | (_GZIP_OPTIONS if gzip else {})

    def write_table(name: str) -> None:
        writer = (
            bank[name]
            .write.format(file_format)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        )
        writer.options(**options).save(f"{folder}/{name}")

    map_concurrently(bank.cities.sparkSession, write_table, TABLES)


def read_records(
    spark: SparkSession, path: str, table: Table, file_format: str
) -> DataFrame:
    """Read a table's files with its declared schema, keeping the raw text of malformed records."""
    options = {
        **_FORMAT_OPTIONS[file_format],
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": UNPARSED,
    }
    if file_format == "csv":
        options |= {
            "multiLine": any(field.type == TEXT for field in table.fields),
            "enforceSchema": False,
            # Defaults to the NUL character, which would then be dropped from quoted values.
            "charToEscapeQuoteEscaping": '"',
            # An empty field is always null. A random sentinel prevents "" from being read as null.
            "nullValue": uuid.uuid4().hex,
        }
    schema = StructType([*table.schema, StructField(UNPARSED, TEXT)])
    return spark.read.format(file_format).schema(schema).options(**options).load(path)


def load_dump(
    spark: SparkSession, folder: str, file_format: str, output_dir: str
) -> Snapshot:
    """Publish a dump as typed tables, each with a quarantine table for malformed records."""
    writer = SnapshotWriter(spark, output_dir, create_empty_snapshot(spark))

    def stage_with_quarantine(name: str) -> dict[str, StoredTable]:
        df = read_records(spark, f"{folder}/{name}", TABLES[name], file_format)
        is_parsed = col(UNPARSED).isNull()
        observation = Observation()
        observed_df = df.observe(observation, count(UNPARSED).alias("unparsed"))
        parsed_table = writer.stage_table(
            name, observed_df.where(is_parsed).drop(UNPARSED)
        )
        # Parsing text is expensive, so rescan only if there are malformed records.
        if observation.get["unparsed"]:
            quarantine_table = writer.stage_table(
                quarantine_name(name), df.where(~is_parsed)
            )
        else:
            quarantine_table = StoredTable(to_ddl(df.schema))
        return {name: parsed_table, quarantine_name(name): quarantine_table}

    staged = map_concurrently(spark, stage_with_quarantine, TABLES).values()
    return writer.publish(
        {name: table for tables in staged for name, table in tables.items()}
    )
