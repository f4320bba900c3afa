"""Check profiling, audits and raw record validation against pure-Python implementations."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallybank import open_snapshot
from tallybank.plans import changes, quality
from tallybank.schema import ID, TABLES
from tallybank.sources.snapshots import SchemaMismatch
from tests.support.banks import to_multiset, read_rows, collect_tuples
from tests.support.one_by_one import ReferenceModel, parse_value, find_violated_rules


def _find_expected_violations(input_dir):
    tables = {name: read_rows(input_dir, name) for name in TABLES}
    for name, table in TABLES.items():
        for field in table.fields:
            value_counts = Counter(row[field.name] for row in tables[name])
            parent_keys = field.parent and {
                row[TABLES[field.parent].key] for row in tables[field.parent]
            }
            for row in tables[name]:
                value = row[field.name]
                violated_rules = find_violated_rules(field, value)
                if field.name == table.key:
                    violated_rules = (
                        {"primary_key"}
                        if violated_rules or value_counts[value] > 1
                        else set()
                    )
                if value is not None and field.unique and value_counts[value] > 1:
                    violated_rules.add("unique")
                if value is not None and field.parent and value not in parent_keys:
                    violated_rules.add("foreign_key")
                text = None if value is None else str(value)
                yield from (
                    (name, field.name, rule, row[table.key], text)
                    for rule in violated_rules
                )


def _assert_audit_matches_expected(spark, input_dir, output_dir):
    summary_df = quality.audit_bank(spark, input_dir, output_dir)
    expected = list(_find_expected_violations(input_dir))
    assert to_multiset(
        open_snapshot(spark, output_dir).read(quality.VIOLATIONS).collect()
    ) == to_multiset(expected)
    assert {row[:3]: row[3] for row in collect_tuples(summary_df)} == Counter(
        row[:3] for row in expected
    )


def _iter_raw_cells(input_dir):
    for record in ReferenceModel(input_dir).commands("load_row"):
        table, raw_values = TABLES.get(record["target_table"]), record["raw_values"]
        if table and raw_values is not None and len(raw_values) == len(table.fields):
            yield from (
                (record["seq"], table, field, text)
                for field, text in zip(table.fields, raw_values)
            )


def _is_parseable(text, data_type):
    try:
        parse_value(text, data_type)
    except ValueError:
        return False
    return True


def test_audit_finds_every_violation(spark, bank_dir, output_dir):
    _assert_audit_matches_expected(spark, bank_dir, output_dir)


def test_audit_handles_null_and_duplicate_ids(spark, make_bank, output_dir):
    ids = [None, None, 5, 5, 5, 6, -1, -1, 2**63 - 1, -(2**63)]
    input_dir = make_bank(
        cities=[{"city_id": city_id} for city_id in ids]
        + [{"city_id": 7, "region": None}],
        branches=[
            {"branch_id": 6 + i, "city_id": city_id}
            for i, city_id in enumerate([*ids, 69, -2])
        ],
    )
    _assert_audit_matches_expected(spark, input_dir, output_dir)


def test_profile_reports_row_null_and_distinct_counts(spark, bank_dir):
    expected = []
    for name, table in TABLES.items():
        rows = read_rows(bank_dir, name)
        for position, column in enumerate(table.columns, start=1):
            values = [row[column] for row in rows]
            expected.append(
                (
                    name,
                    column,
                    position,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert to_multiset(quality.scan_tables(spark, bank_dir).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "job", [quality.scan_tables, quality.audit_bank, changes.sync_card_validity]
)
def test_missing_column_or_changed_type_raises_schema_mismatch(spark, make_bank, job):
    input_dir = make_bank(accounts=[{}])
    accounts = pq.read_table(f"{input_dir}/accounts.parquet")
    invalid_accounts = accounts.drop(["currency", "balance"]).append_column(
        "balance", [[1.5]]
    )
    pq.write_table(invalid_accounts, f"{input_dir}/accounts.parquet")
    with pytest.raises(
        SchemaMismatch,
        match=r"balance is declared as decimal\(10,2\) but is double.*currency",
    ):
        job(spark, input_dir)


def test_check_not_null_reports_missing_required_values(spark, bank_dir):
    assert to_multiset(
        quality.check_not_null(spark, bank_dir).collect()
    ) == to_multiset(
        (seq, table.name, field.name)
        for seq, table, field, text in _iter_raw_cells(bank_dir)
        if text is None and field.required and field.name != table.key
    )


def test_check_type_bounds_reports_type_and_width_violations(spark, bank_dir):
    assert to_multiset(
        quality.check_type_bounds(spark, bank_dir).collect()
    ) == to_multiset(
        (seq, table.name, field.name, "width" if field.width else "type", text)
        for seq, table, field, text in _iter_raw_cells(bank_dir)
        if not _is_parseable(text, field.type)
        or (field.width and len(text or "") > field.width)
    )


def test_check_primary_key_reports_missing_existing_and_duplicate_ids(spark, bank_dir):
    existing_tables = ReferenceModel(bank_dir).tables
    incoming_keys = [
        (seq, table.name, parse_value(text, ID) if _is_parseable(text, ID) else None)
        for seq, table, field, text in _iter_raw_cells(bank_dir)
        if field.name == table.key
    ]
    key_counts = Counter(row[1:] for row in incoming_keys)
    expected = []
    for seq, name, row_id in incoming_keys:
        violations = {
            "missing": row_id is None,
            "stored": row_id in existing_tables[name],
            "repeated": key_counts[name, row_id] > 1,
        }
        expected += [
            (seq, name, row_id, reason)
            for reason, is_violated in violations.items()
            if is_violated
        ][:1]
    assert to_multiset(
        quality.check_primary_key(spark, bank_dir).collect()
    ) == to_multiset(expected)
    assert len({row[-1] for row in expected}) == 3
