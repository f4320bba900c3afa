"""Check that enquiries interleaved with postings match sequential execution."""

from collections import defaultdict

from pyspark.sql import DataFrameWriter

from tallybank import open_snapshot
from tallybank.operators.changes import ledger
from tallybank.operators.lookups.enquiries import KINDS
from tallybank.plans.enquiries import ANSWERS, STATEMENT_LINES, answer_ledger_enquiries
from tallybank.session import BROADCAST_SETTING
from tallybank.sources.snapshots import CLUSTERED
from tests.support.banks import to_multiset, collect_tuples
from tests.support.commands import (
    CREDIT,
    TRANSACTION_TYPES,
    make_command,
    post_transaction_command,
)
from tests.support.one_by_one import ReferenceModel
from tests.support.plans import get_plan_text


def reference_enquiry_results(input_dir):
    model = ReferenceModel(input_dir)
    entries_by_card = defaultdict(list)
    entries_by_customer = defaultdict(list)

    def get_account(card_id):
        card = model.tables["bank_cards"].get(card_id, {})
        return model.tables["accounts"].get(card.get("account_id"), {})

    def record_transaction(card_id, day, amount):
        entries_by_card[card_id].append((day, amount))
        if (customer_id := get_account(card_id).get("customer_id")) in model.tables[
            "customers"
        ]:
            entries_by_customer[customer_id].append((day, amount))

    def is_in_period(cmd, day):
        if cmd["kind"] == "ask_count":
            return (day.year, day.month) == (cmd["target_year"], cmd["target_month"])
        return (
            cmd["date_from"]
            and cmd["date_to"]
            and cmd["date_from"] <= day <= cmd["date_to"]
        )

    for row in model.rows("card_transactions"):
        record_transaction(row["bank_card_id"], row["transaction_date"], row["amount"])
    for cmd in model.commands(*ledger.KINDS, *KINDS):
        if cmd["kind"] == "ask_balance":
            yield cmd["seq"], cmd["kind"], get_account(cmd["card_id"]).get(
                "balance"
            ), None, None
        elif cmd["kind"] in KINDS:
            is_statement = cmd["kind"] == "ask_statement"
            entries = (
                entries_by_card[cmd["card_id"]]
                if is_statement
                else entries_by_customer[cmd["customer_id"]]
            )
            amounts = [amount for day, amount in entries if is_in_period(cmd, day)]
            yield cmd["seq"], cmd["kind"], None, len(amounts), (
                sum(amounts) if amounts else None
            )
        elif model.run([cmd])[0]["accepted"] and cmd["kind"] == ledger.POSTING:
            record_transaction(cmd["card_id"], cmd["value_date"], cmd["amount"])


def test_enquiries_match_model_and_are_idempotent(spark, bank_dir, output_dir):
    expected = list(reference_enquiry_results(bank_dir))
    for _ in range(2):
        assert to_multiset(
            answer_ledger_enquiries(spark, bank_dir, output_dir).collect()
        ) == to_multiset(expected)
    line_counts_df = (
        open_snapshot(spark, output_dir).read(STATEMENT_LINES).groupBy("seq").count()
    )
    expected_line_counts = {
        seq: count
        for seq, kind, _, count, _ in expected
        if kind == "ask_statement" and count
    }
    assert dict(line_counts_df.collect()) == expected_line_counts


def test_postings_and_enquiries_are_not_broadcast(
    spark, messy_dir, configure, monkeypatch
):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path.split("/")[-2]] = get_plan_text(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    configure({BROADCAST_SETTING: "20m"})
    answer_ledger_enquiries(spark, messy_dir)
    assert "BroadcastExchange" not in plans[STATEMENT_LINES] + plans[ANSWERS]
    assert spark.conf.get(BROADCAST_SETTING) == "20m"


def test_enquiries_share_one_scan_of_clustered_transactions(spark, messy_dir, scans):
    answer_ledger_enquiries(spark, messy_dir)
    assert sum(f"/{CLUSTERED}/" in path for path in scans) == 1
    assert sum(path.endswith("/customers.parquet") for path in scans) == 1


def test_handles_null_keys_duplicate_ids_and_distant_date_ranges(spark, make_bank):
    def date_range_enquiry(kind, date_from, date_to, **lookup_keys):
        return make_command(kind, date_from=date_from, date_to=date_to, **lookup_keys)

    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        customers=[{}, {}, {"customer_id": 2}],
        accounts=[{}, {"customer_id": 2}, {"customer_id": None}],
        bank_cards=[{}, {"account_id": 2}, {"account_id": 3}],
        card_transactions=[
            {"transaction_date": "2013-06-01", "amount": 1},
            {"transaction_date": "2018-06-01", "amount": 2},
            *[{"transaction_id": 3, "amount": 4}] * 2,
            {"transaction_id": 5, "amount": None},
            {"transaction_id": 6, "transaction_date": None},
            {"transaction_id": 7, "bank_card_id": None},
            {"transaction_id": 8, "bank_card_id": 2, "amount": 8},
            {"transaction_id": 9, "bank_card_id": 3, "amount": 16},
        ],
        bank_commands=[
            date_range_enquiry("ask_statement", "2013-06-01", "2013-06-01", card_id=1),
            make_command("ask_count", customer_id=1, target_year=2023, target_month=6),
            post_transaction_command(CREDIT, 32),
            post_transaction_command(CREDIT, 64, card_id=2),
            date_range_enquiry("ask_sum", "2023-06-02", "9999-12-31", customer_id=1),
            date_range_enquiry("ask_sum", "0001-01-01", "9999-12-31", customer_id=2),
            date_range_enquiry("ask_sum", "2023-01-01", "2023-12-31", customer_id=None),
            date_range_enquiry("ask_statement", "2023-01-01", "2023-12-31", card_id=3),
            date_range_enquiry(
                "ask_statement", "2023-01-01", "2023-12-31", card_id=None
            ),
            date_range_enquiry("ask_statement", None, "2023-12-31", card_id=1),
            make_command("ask_count", customer_id=1, target_year=2023, target_month=13),
            make_command("ask_balance", card_id=1),
            make_command("ask_balance", card_id=None),
        ],
    )
    answers_df = answer_ledger_enquiries(spark, input_dir).orderBy("seq")
    assert collect_tuples(
        answers_df, "seq", "balance", "transaction_count", "total_amount"
    ) == [
        (1, None, 1, 1),
        (2, None, 3, 8),
        (5, None, 1, 32),
        (6, None, 4, 144),
        (7, None, 0, None),
        (8, None, 1, 16),
        (9, None, 0, None),
        (10, None, 0, None),
        (11, None, 0, None),
        (12, 42, None, None),
        (13, None, None, None),
    ]
