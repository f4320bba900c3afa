"""Test card replacement, account archiving and data cleaning against row-by-row references."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybank import open_snapshot
from tallybank.operators.changes import replacements
from tallybank.plans import changes, quality, upkeep
from tallybank.schema import TABLES
from tallybank.sources.snapshots import SnapshotWriter
from tests.support.banks import to_multiset, read_rows, collect_tuples, write_rows
from tests.support.commands import issue_card_command
from tests.support.faults import InjectedFailure, stop_at
from tests.support.one_by_one import ReferenceModel, find_violated_rules
from tests.support.outcomes import assert_same_outcomes


def reference_card_replacements(bank_dir):
    model, outcomes = ReferenceModel(bank_dir), []
    number_counts = Counter(card["card_number"] for card in model.rows("bank_cards"))
    for command in model.commands("issue_card"):
        card = max(
            model.cards_of[command["account_id"]],
            key=lambda c: c["card_id"],
            default={},
        )
        new_card, old_number, reason = (
            command["new_card"],
            card.get("card_number"),
            None,
        )
        if not card:
            reason = "card_not_found"
        elif not new_card or any(
            find_violated_rules(TABLES["bank_cards"][n], v) for n, v in new_card.items()
        ):
            reason = "constraint_violation"
        elif (new_number := new_card["card_number"]) is not None and number_counts[
            new_number
        ] > (new_number == old_number):
            reason = "constraint_violation"
        else:
            number_counts[old_number] -= 1
            number_counts[new_number] += 1
            card.update(new_card)
        status = {"accepted": reason is None, "reason": reason}
        outcomes.append(
            command
            | status
            | {"card_id": card.get("card_id"), "old_card_number": old_number}
        )
    return outcomes, model.rows("bank_cards")


def test_card_replacements_match_reference(spark, bank_dir, output_dir):
    outcomes, cards = reference_card_replacements(bank_dir)
    assert_same_outcomes(changes.replace_cards(spark, bank_dir, output_dir), outcomes)
    assert to_multiset(
        open_snapshot(spark, output_dir).bank.bank_cards.collect()
    ) == to_multiset(cards)


def test_released_card_numbers_can_be_reused_across_runs(
    spark, make_bank, output_dir, tmp_path
):
    rng = random.Random(2)
    commands = [
        issue_card_command(rng.randint(1, 12), str(rng.randint(1, 25)))
        for _ in range(300)
    ]
    cards = [{"account_id": n % 11 + 1, "card_number": str(n // 2)} for n in range(14)]
    bank = make_bank(bank_cards=cards, bank_commands=commands)
    write_rows(tmp_path / "first.parquet", "bank_commands", commands[:100])
    changes.replace_cards(spark, bank, output_dir, tmp_path / "first.parquet")
    assert_same_outcomes(
        changes.replace_cards(spark, bank, output_dir),
        reference_card_replacements(bank)[0],
    )


def test_highly_contended_card_number_is_resolved_without_sequential_loop(
    spark, make_bank, output_dir, monkeypatch
):
    loop_row_counts = []
    original_loop = replacements._clashes_in_order
    monkeypatch.setattr(
        replacements,
        "_clashes_in_order",
        lambda df: loop_row_counts.append(df.count()) or original_loop(df),
    )
    cards = [{"account_id": n, "card_number": str(n)} for n in range(1, 101)]
    conflicts = [(n, "1") for n in range(2, 101)]
    requests = [
        *conflicts,
        (1, "1"),
        (1, "200"),
        *conflicts,
        *conflicts,
        (2, "201"),
        *conflicts[::-1],
    ]
    bank = make_bank(
        bank_cards=cards,
        bank_commands=[issue_card_command(*request) for request in requests],
    )
    assert_same_outcomes(
        changes.replace_cards(spark, bank, output_dir),
        reference_card_replacements(bank)[0],
    )
    assert sum(loop_row_counts) == 0


def test_archiving_moves_rows_exactly_once_after_failure(spark, sample_dir, output_dir):
    with stop_at(SnapshotWriter, "publish"), pytest.raises(InjectedFailure):
        upkeep.archive_closed_accounts(spark, sample_dir, output_dir)
    for _ in range(2):
        result = upkeep.archive_closed_accounts(spark, sample_dir, output_dir)

    model = ReferenceModel(sample_dir)
    snapshot = open_snapshot(spark, output_dir)
    archived_rows = {"accounts": [], "bank_cards": [], "card_transactions": []}
    expected = []
    for account in model.rows("accounts", account_status="Closed"):
        is_archived = account["balance"] == 0
        cards = model.cards_of[account["account_id"]] * is_archived
        transactions = [
            t
            for c in cards
            for t in model.rows("card_transactions", bank_card_id=c["card_id"])
        ]
        for rows, new_rows in zip(
            archived_rows.values(), ([account] * is_archived, cards, transactions)
        ):
            rows += new_rows
        account_values = (
            account[name] for name in ("account_id", "customer_id", "balance")
        )
        expected.append(
            (
                *account_values,
                is_archived,
                len(cards),
                len(transactions),
                sum(t["amount"] for t in transactions),
            )
        )
    assert to_multiset(result.collect()) == to_multiset(expected)
    for name, rows in archived_rows.items():
        assert rows and to_multiset(
            snapshot.read(f"archived_{name}").collect()
        ) == to_multiset(rows)
        assert to_multiset(snapshot.read(name).collect()) == to_multiset(
            model.rows(name)
        ) - to_multiset(rows)


def test_cleaning_quarantines_invalid_rows_and_their_dependents(
    spark, bank_dir, output_dir
):
    valid_keys, expected = set(), []
    for name, table in TABLES.items():
        for row in sorted(read_rows(bank_dir, name), key=lambda row: row[table.key]):
            unique_keys = {
                (name, c, row[c]) for c in table.unique_columns if row[c] is not None
            }
            parent_keys = {
                (f.parent, row[f.name])
                for f in table.foreign_keys
                if row[f.name] is not None
            }
            violations = {
                "bad_value": any(
                    find_violated_rules(field, row[field.name])
                    for field in table.fields
                ),
                "duplicate_key": unique_keys & valid_keys,
                "missing_parent": parent_keys - valid_keys,
            }
            if reason := next(filter(violations.get, violations), None):
                expected.append((name, row[table.key], reason))
            else:
                valid_keys |= unique_keys | {(name, row[table.key])}
    assert to_multiset(
        upkeep.clean_bank(spark, bank_dir, output_dir).collect()
    ) == to_multiset(expected)
    assert quality.audit_bank(spark, output_dir).isEmpty()


def test_cleaning_scans_each_source_table_once(spark, messy_dir, output_dir, scans):
    upkeep.clean_bank(spark, messy_dir, output_dir)
    scanned_tables = [Path(path).stem for path in scans if messy_dir in path]
    assert sorted(scanned_tables) == sorted(TABLES)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_cleaning_handles_null_and_duplicate_ids_and_empty_tables(
    spark, make_bank, output_dir
):
    bank = make_bank(
        cities=[
            {},
            {"city_id": 1},
            {"city_id": None},
            {"city_id": 9, "region": "Nowhere"},
        ],
        branches=[{}, {"city_id": None}, {"city_id": 9}],
        customers=[{"city_id": 9}],
        transaction_types=[{"transaction_type_id": -5}],
    )
    with stop_at(SnapshotWriter, "publish"), pytest.raises(InjectedFailure):
        upkeep.clean_bank(spark, bank, output_dir)
    assert not open_snapshot(spark, output_dir).version
    assert to_multiset(
        upkeep.clean_bank(spark, bank, output_dir).collect()
    ) == to_multiset(
        [
            ("cities", None, "bad_value"),
            ("cities", 9, "bad_value"),
            ("branches", 2, "bad_value"),
            ("branches", 3, "missing_parent"),
            ("customers", 1, "missing_parent"),
        ]
    )

    snapshot = open_snapshot(spark, output_dir)
    snapshot.verify_schemas()
    expected_ids = {"cities": [1, 1], "branches": [1, 1], "transaction_types": [-5]}
    last_ids = {"cities": 9, "branches": 3, "customers": 1, "transaction_types": -5}
    for name, table in TABLES.items():
        (table_dir,) = snapshot.tables[name].folders
        arrow_table = pq.read_table(table_dir.removeprefix("file:"))
        assert arrow_table.column_names == table.columns
        assert arrow_table[table.key].to_pylist() == expected_ids.get(name, [])
        assert snapshot.tables[name].last_id == last_ids.get(name, 0)
    assert collect_tuples(
        snapshot.read("set_aside_customers"), "city_id", "reason"
    ) == [(9, "missing_parent")]
    output_entries = {path.name for path in Path(output_dir).iterdir()}
    assert output_entries == {"_versions", *TABLES, *upkeep.QUARANTINE_TABLES.values()}
