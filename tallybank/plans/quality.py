"""Data quality jobs that profile and audit stored tables and validate incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybank.operators.quality import (
    business_rules,
    incoming,
    profiles,
    stored,
    suspects,
)
from tallybank.sources.journal import select_commands, read_journal
from tallybank.sources.scratch import resolve_output_folder, scratch_scope
from tallybank.sources.snapshots import SnapshotWriter, open_bank, open_snapshot

VIOLATIONS = "violations"
VIOLATION_SUMMARY = "violation_summary"


def _find_invalid_values(spark: SparkSession, input_dir: str, rule: str) -> DataFrame:
    return stored.find_invalid_values(open_bank(spark, input_dir), [rule]).drop("rule")


def _read_incoming_records(
    spark: SparkSession, input_dir: str, journal: str | None
) -> DataFrame:
    return select_commands(read_journal(spark, input_dir, journal), "load_row")


def scan_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate all tables against their declared schemas and profile every column."""
    snapshot = open_snapshot(spark, input_dir)
    snapshot.verify_schemas()
    return profiles.profile_columns(snapshot.bank)


def audit_bank(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all constraint violations with a summary, and return the summary."""
    snapshot = open_snapshot(spark, input_dir)
    snapshot.verify_schemas()
    writer = SnapshotWriter(spark, resolve_output_folder(spark, output_dir))
    with scratch_scope(spark):
        violations = writer.stage_table(
            VIOLATIONS, stored.find_all_violations(snapshot.bank)
        )
    summary = writer.stage_table(
        VIOLATION_SUMMARY, stored.summarize_violations(violations.read(spark))
    )
    published = writer.publish({VIOLATIONS: violations, VIOLATION_SUMMARY: summary})
    return published.read(VIOLATION_SUMMARY)


def audit_business_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored rows that violate business rules, which can happen after a bulk load."""
    return business_rules.find_business_rule_violations(open_bank(spark, input_dir))


def resent_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of potential duplicate transactions that differ only by ID."""
    return suspects.find_duplicate_transactions(open_bank(spark, input_dir))


def expired_card_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cards used after their expiration date, with transaction counts and total amounts."""
    return suspects.find_expired_card_use(open_bank(spark, input_dir))


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored rows with a duplicate phone, document, account or card number."""
    return stored.find_duplicate_values(open_bank(spark, input_dir))


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored rows whose foreign key references a missing parent row."""
    return stored.find_missing_parents(open_bank(spark, input_dir))


def check_delete_restrict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored rows whose deletion is blocked by a foreign key, with the referencing tables."""
    return stored.find_referenced_rows(open_bank(spark, input_dir))


def check_domain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored values that are not among their column's allowed values."""
    return _find_invalid_values(spark, input_dir, "domain")


def check_pattern(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find phone and account numbers that lack the required prefix."""
    return _find_invalid_values(spark, input_dir, "pattern")


def check_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find postal codes that are not five characters long."""
    return _find_invalid_values(spark, input_dir, "length")


def check_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find reviews with a rating outside the range 1 to 5."""
    return _find_invalid_values(spark, input_dir, "range").withColumn(
        "value", col("value").cast("int")
    )


def check_not_null(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Find missing required values in incoming records."""
    return incoming.find_missing_values(
        _read_incoming_records(spark, input_dir, journal)
    )


def check_type_bounds(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Find incoming values that are malformed, out of range or too long."""
    return incoming.find_type_and_width_violations(
        _read_incoming_records(spark, input_dir, journal)
    )


def check_primary_key(
    spark: SparkSession, input_dir: str, journal: str | None = None
) -> DataFrame:
    """Find incoming records whose primary key is missing, already stored or duplicated."""
    return incoming.find_invalid_ids(
        open_bank(spark, input_dir), _read_incoming_records(spark, input_dir, journal)
    )
