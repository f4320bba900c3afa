"""Tests for text dumps, transactions clustered by card, the report pack and SQL views."""

import gzip
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybank import open_snapshot
from tallybank.plain_sql import plain_sql
from tallybank.operators.lookups.transactions import card_statement
from tallybank.operators.quality.profiles import compare_copy
from tallybank.plans import report_pack, storage
from tallybank.schema import TABLES, TEXT
from tallybank.sources import filesystem, layout, text_dump
from tallybank.sources.journal import create_lookup_query
from tests.support.banks import to_multiset, read_rows, run_sql, collect_tuples
from tests.support.faults import InjectedFailure, stop_at
from tests.support.plans import get_plan_text

# Synthetic comments, including all short combinations of characters special to text formats.
EDGE_CASE_TEXTS = [
    None,
    "null",
    "\\N",
    "007",
    "#x",
    "\t",
    "\ufeff",
    "\u2028",
    "\x85",
    "ї\U0001f642",
    "x" * 20_000,
]
EDGE_CASE_TEXTS += [
    "".join(chars)
    for size in range(4)
    for chars in product('"\0\\\r\n, a', repeat=size)
]


def _compute_expected_statistics(bank_dir):
    for file_format, (name, table) in product(text_dump.FORMATS, TABLES.items()):
        rows = read_rows(bank_dir, name)
        for field in table.fields:
            values = [row[field.name] for row in rows]
            text_length = (
                sum(len(value or "") for value in values)
                if field.type == TEXT
                else None
            )
            yield file_format, name, field.name, len(values), values.count(
                None
            ), text_length, 0


def test_sample_bank_round_trips_through_csv_and_json(spark, sample_dir):
    assert to_multiset(
        storage.reload_bank_files(spark, sample_dir).collect()
    ) == to_multiset(_compute_expected_statistics(sample_dir))


def test_edge_case_values_round_trip_through_csv_and_json(spark, make_bank):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    bank = make_bank(
        feedback=[{"comments": text} for text in EDGE_CASE_TEXTS],
        customers=[{"email": text, "address": text} for text in EDGE_CASE_TEXTS],
        accounts=[{"date_opened": day, "balance": "-99999999.99"} for day in days],
    )
    assert to_multiset(storage.reload_bank_files(spark, bank).collect()) == to_multiset(
        _compute_expected_statistics(bank)
    )


def test_round_trip_writes_gzip_files(spark, make_bank, output_dir):
    storage.reload_bank_files(spark, make_bank(cities=[{}]), output_dir)
    for file_format, prefix in ("csv", b"city_id,"), ("json", b'{"city_id":1,'):
        (file,) = Path(output_dir).glob(f"dump-*/{file_format}/cities/part-*")
        assert gzip.decompress(file.read_bytes()).startswith(prefix)


def test_compare_copy_joins_only_changed_data(spark):
    table = TABLES["transaction_counterparts"]
    # Synthetic counterparts. The copy drops one row, adds two, and changes or swaps values in two.
    unchanged_rows = [(n, str(n), "name") for n in range(10, 60)]
    original_df, copy_df = (
        spark.createDataFrame(unchanged_rows + rows, table.schema)
        for rows in (
            [(1, "1", "lost"), (2, "2", None), (3, "3", None)],
            [(2, None, "2"), (3, "3", ""), (4, "4", "new"), (5, "5", "new")],
        )
    )
    assert "Join" not in get_plan_text(compare_copy(original_df, original_df, table))
    assert [
        row[1:] for row in collect_tuples(compare_copy(original_df, copy_df, table))
    ] == [
        ("counterpart_id", 54, 0, None, 1),
        ("counterpart_card_number", 54, 1, 103, 2),
        ("counterpart_name", 54, 0, 207, 3),
    ]


def test_reload_validates_each_source_and_copy_in_one_scan(
    spark, messy_dir, output_dir, scans
):
    storage.reload_bank_files(spark, messy_dir, output_dir).collect()
    for name in TABLES:
        expected_source_scans = len(text_dump.FORMATS) + 1
        assert (
            sum(path.endswith(f"/{name}.parquet") for path in scans)
            == expected_source_scans
        )
        for file_format in text_dump.FORMATS:
            assert sum(f"/from_{file_format}/{name}/" in path for path in scans) == 1


@pytest.mark.parametrize(
    # Synthetic counterparts and the copy's per-column stats: rows, nulls, text length, changed rows.
    ("original", "copy", "expected"),
    [
        ([], [], [(0, 0, None, 0), (0, 0, 0, 0), (0, 0, 0, 0)]),
        ([(1, "1", None)], [], [(0, 0, None, 1), (0, 0, 0, 1), (0, 0, 0, 1)]),
        ([], [(1, "1", None)], [(1, 0, None, 0), (1, 0, 1, 0), (1, 1, 0, 0)]),
        (
            [(None, "1", "")],
            [(None, "1", "")],
            [(1, 1, None, 1), (1, 0, 1, 1), (1, 0, 0, 1)],
        ),
        (
            [(1, "1", "a"), (1, "2", "a")],
            [(1, "2", "a"), (1, "1", "a")],
            [(2, 0, None, 0), (2, 0, 2, 0), (2, 0, 2, 0)],
        ),
        (
            [(1, "1", "a"), (1, "2", "a")],
            [(1, "1", "a")],
            [(1, 0, None, 0), (1, 0, 1, 1), (1, 0, 1, 0)],
        ),
    ],
)
def test_compare_copy_handles_empty_tables_and_null_or_duplicate_ids(
    spark, original, copy, expected
):
    table = TABLES["transaction_counterparts"]
    dfs = (spark.createDataFrame(rows, table.schema) for rows in (original, copy))
    stats_df = compare_copy(*dfs, table)
    assert [row[2:] for row in collect_tuples(stats_df)] == expected
    assert [dtype for _, dtype in stats_df.dtypes] == ["string"] * 2 + ["bigint"] * 4


@pytest.mark.parametrize(
    # Synthetic records that are deliberately malformed.
    ("file_format", "header", "damaged"),
    [
        (
            "csv",
            ["city_id,city_name,region,postal_code"],
            ["one,Ash,Sumska,00000", "9,Ash"],
        ),
        ("json", [], ['{"city_id": "one"}', '{"city_id": 9']),
    ],
)
def test_unparsable_records_are_quarantined(
    spark, make_bank, tmp_path, output_dir, file_format, header, damaged
):
    storage.dump_bank(
        spark, make_bank(cities=[{}]), str(tmp_path / "dump"), file_format
    )
    (tmp_path / "dump" / "cities" / f"late.{file_format}").write_text(
        "\n".join(header + damaged) + "\n"
    )
    counts = dict(
        collect_tuples(
            storage.import_dump(spark, str(tmp_path / "dump"), output_dir, file_format)
        )
    )
    assert (
        counts["cities"],
        counts["cities_unparsed"],
        counts["branches_unparsed"],
    ) == (1, 2, 0)
    quarantine_df = open_snapshot(spark, output_dir).read(
        text_dump.quarantine_name("cities")
    )
    assert sorted(
        text.strip() for (text,) in collect_tuples(quarantine_df, text_dump.UNPARSED)
    ) == sorted(damaged)


def test_clustering_preserves_rows_and_is_idempotent(spark, bank_dir, output_dir):
    for _ in range(2):
        totals_df = storage.cluster_transactions(spark, bank_dir, output_dir)
    assert to_multiset(totals_df.collect()) == to_multiset(
        run_sql(
            bank_dir,
            """SELECT bank_card_id, count(*), min(transaction_date), max(transaction_date),
                      sum(amount)
               FROM card_transactions GROUP BY ALL""",
        ).to_pylist()
    )
    clustered_df = (
        open_snapshot(spark, output_dir).read(layout.CLUSTERED).drop("month_start")
    )
    assert to_multiset(clustered_df.toArrow().to_pylist()) == to_multiset(
        read_rows(bank_dir, "card_transactions")
    )


def test_card_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, sample_dir, output_dir, capsys
):
    storage.cluster_transactions(spark, sample_dir, output_dir)
    snapshot = open_snapshot(spark, output_dir)
    start, end = date(2023, 1, 15), date(2023, 3, 1)
    query = create_lookup_query(spark, card_id=1, date_from=start, date_to=end)
    statement_df = card_statement(snapshot.bank, query).drop(*query.columns)
    statement_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert "EqualTo(bank_card_id,1)" in plan and plan.count("ReadSchema") == 1
    rows = read_rows(sample_dir, "card_transactions")
    assert to_multiset(statement_df.collect()) == to_multiset(
        row
        for row in rows
        if row["bank_card_id"] == 1 and start <= row["transaction_date"] <= end
    )
    for file in Path(output_dir).rglob("*.parquet"):
        card_ids = pq.ParquetFile(file).read()["bank_card_id"].to_pylist()
        assert card_ids == sorted(card_ids)


def test_report_pack_resumes_after_failure(spark, messy_dir, output_dir):
    with stop_at(filesystem, "move_into_place", call=5), pytest.raises(InjectedFailure):
        report_pack.run_report_pack(spark, messy_dir, output_dir)
    assert not (Path(output_dir) / report_pack.MANIFEST).exists()
    committed_files = set(Path(output_dir).glob("[a-z]*/*.parquet"))

    manifest = dict(
        collect_tuples(report_pack.run_report_pack(spark, messy_dir, output_dir))
    )
    assert committed_files < set(Path(output_dir).glob("[a-z]*/*.parquet"))
    assert len(manifest) == 20
    for name, row_count in manifest.items():
        expected = run_sql(messy_dir, plain_sql("reports", name)).to_pylist()
        assert to_multiset(
            pq.read_table(f"{output_dir}/{name}").to_pylist()
        ) == to_multiset(expected)
        assert row_count == len(expected)

    with pytest.raises(ValueError, match="other settings"):
        report_pack.run_report_pack(spark, messy_dir, output_dir, year=2022)


def test_register_views_replaces_existing_views(spark, empty_dir, messy_dir):
    assert {
        row[1:] for row in collect_tuples(storage.register_views(spark, empty_dir))
    } == {(0, None)}
    expected = [(name, len(read_rows(messy_dir, name)), None) for name in TABLES]
    for view, column in [
        ("transaction_history", "amount"),
        ("top_customers", "total_transaction_amount"),
        ("employee_feedback_summary", "feedback_count"),
    ]:
        values = run_sql(messy_dir, plain_sql("reports", view))[column].to_pylist()
        expected.append((view, len(values), sum(values)))
    assert to_multiset(
        storage.register_views(spark, messy_dir).collect()
    ) == to_multiset(expected)
