"""Storage jobs: CSV/JSON export and import, compaction, clustering by card and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallybank import catalog
from tallybank.bank import Bank
from tallybank.functions.money import card_sum
from tallybank.operators.common.frames import union_all
from tallybank.operators.quality.profiles import compare_copy, collect_bucket_totals
from tallybank.schema import TABLES
from tallybank.session import map_concurrently
from tallybank.sources import filesystem, layout, text_dump
from tallybank.sources.scratch import resolve_output_folder
from tallybank.sources.snapshots import (
    Snapshot,
    SnapshotWriter,
    open_bank,
    open_snapshot,
)

# The column whose sum serves as each view's control total.
_CONTROL_COLUMNS = {
    "transaction_history": "amount",
    "top_customers": "total_transaction_amount",
    "employee_feedback_summary": "feedback_count",
}


def _count_rows(snapshot: Snapshot) -> DataFrame:
    return union_all(
        snapshot.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in snapshot.tables
    )


def dump_bank(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Export the bank as CSV or JSON files, one folder per table, and return row counts."""
    snapshot = open_snapshot(spark, input_dir)
    text_dump.write_dump(snapshot.bank, output_dir, file_format)
    return _count_rows(snapshot).where(col("table_name").isin(*TABLES))


def import_dump(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Publish the CSV or JSON dump in ``input_dir`` as a bank snapshot and return row counts."""
    return _count_rows(text_dump.load_dump(spark, input_dir, file_format, output_dir))


def compact_bank(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact each table into a single folder, removing its dependency on earlier folders."""
    snapshot = open_snapshot(spark, input_dir)
    writer = SnapshotWriter(spark, resolve_output_folder(spark, output_dir))
    names = [name for name in snapshot.tables if name != layout.CLUSTERED]
    staged = map_concurrently(
        spark, lambda name: writer.stage_copy(name, snapshot.tables[name]), names
    )
    return _count_rows(writer.publish(staged, snapshot.batch_id))


def reload_bank_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the bank through CSV and JSON, and compare each column with the original."""
    bank = open_bank(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    dump_root = filesystem.make_unique_path(folder, "dump")

    def dump_and_reload(file_format: str) -> Bank:
        dump_dir = f"{dump_root}/{file_format}"
        text_dump.write_dump(bank, dump_dir, file_format, gzip=True)
        return text_dump.load_dump(
            spark, dump_dir, file_format, f"{folder}/from_{file_format}"
        ).bank

    banks_by_format = map_concurrently(spark, dump_and_reload, text_dump.FORMATS)

    def compare_table(name: str) -> DataFrame:
        totals = collect_bucket_totals(bank[name], TABLES[name])
        return union_all(
            compare_copy(bank[name], reloaded_bank[name], TABLES[name], totals).select(
                lit(file_format).alias("file_format"), "*"
            )
            for file_format, reloaded_bank in banks_by_format.items()
        )

    # The results are literals, one row per format and column. Coalesce to avoid many tiny tasks.
    return union_all(map_concurrently(spark, compare_table, TABLES).values()).coalesce(
        1
    )


def cluster_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transactions clustered by card and date, and return per-card totals from that copy."""
    writer = SnapshotWriter(spark, resolve_output_folder(spark, output_dir))
    clustered_snapshot = layout.write_clustered(open_snapshot(spark, input_dir), writer)
    return (
        clustered_snapshot.read(layout.CLUSTERED)
        .groupBy("bank_card_id")
        .agg(
            count("*").alias("transaction_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            card_sum("amount").alias("total_amount"),
        )
    )


def register_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the tables and views in Spark SQL, and query each by name for control totals."""
    names = catalog.register_views(open_bank(spark, input_dir))
    control_queries = [f"""SELECT '{name}' AS relation_name,
                   count(*) AS row_count,
                   CAST(sum({_CONTROL_COLUMNS.get(name, "NULL")}) AS decimal(38,2)) AS control_total
            FROM {name}""" for name in names]
    return spark.sql(" UNION ALL ".join(control_queries))
