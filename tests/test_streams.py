"""Streaming output is unaffected by micro-batch boundaries, duplicates and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallybank import open_snapshot
from tallybank.operators.changes.requests import UPDATE_REQUESTS
from tallybank.plain_sql import plain_sql
from tallybank.plans import changes, storage, streams
from tallybank.sources.journal import JOURNAL_SCHEMA
from tallybank.sources.snapshots import SnapshotWriter
from tallybank.streaming.commands import apply_command_stream
from tallybank.streaming.files import read_file_stream
from tests.support.banks import (
    to_multiset,
    read_rows,
    collect_rejection_reasons,
    run_sql,
    collect_tuples,
    write_rows,
)
from tests.support.commands import CREDIT, TRANSACTION_TYPES, post_transaction_command
from tests.support.faults import InjectedFailure, stop_at
from tests.support.one_by_one import ReferenceModel
from tests.support.outcomes import assert_same_outcomes, assert_same_tables


def _run_stream_with_failures(job, batches, input_dir, table):
    """Stream three files, failing the first batch before it publishes and the second after."""
    for batch_index, rows in enumerate(batches):
        write_rows(input_dir / f"{batch_index}.parquet", table, rows)
        if batch_index < 2:
            with stop_at(
                SnapshotWriter, "publish", after=bool(batch_index)
            ), pytest.raises(StreamingQueryException):
                job()
        result = job()
    return result


@pytest.fixture
def stream(spark, messy_dir, output_dir, tmp_path):
    """Run a job over the journal in three shuffled batches with duplicates of earlier rows."""

    def run_and_verify(job, *kinds):
        model = ReferenceModel(messy_dir)
        rng = random.Random(0)
        journal = [model.journal[seq] for seq in sorted(model.journal)]
        batch_size = len(journal) // 3
        batches = [
            journal[i : i + batch_size] + journal[:i:5]
            for i in range(0, len(journal), batch_size)
        ]
        batches = [rng.sample(rows, len(rows)) for rows in batches]
        input_dir = tmp_path / "inbox"
        result = _run_stream_with_failures(
            lambda: job(spark, messy_dir, output_dir, input_dir),
            batches,
            input_dir,
            "bank_commands",
        )
        outcomes = model.run(model.commands(*kinds))
        assert_same_tables(open_snapshot(spark, output_dir), model, messy_dir)
        assert_same_outcomes(
            open_snapshot(spark, output_dir).outcomes().select("seq", "reason"),
            outcomes,
        )
        return result, outcomes, model

    return run_and_verify


def test_ledger_stream(stream):
    result, outcomes, _ = stream(
        streams.post_transactions_stream, "post_transaction", "update_account"
    )
    assert_same_outcomes(result, outcomes)


def test_card_stream(stream):
    result, outcomes, _ = stream(streams.issue_cards_stream, "issue_card")
    assert_same_outcomes(
        result.drop("card_id"),
        [row | row["new_card"] for row in outcomes if row["accepted"]],
    )


def test_request_stream(stream):
    result, _, model = stream(streams.close_service_requests_stream, "update_request")
    assert to_multiset(result.collect()) == to_multiset(model.rows("service_requests"))


def test_branch_stream(stream):
    result, _, model = stream(streams.delete_branches_stream, "delete_branch")
    assert to_multiset(result.collect()) == to_multiset(
        (
            branch_id,
            row["branch_name"],
            *(
                len(model.rows(t, branch_id=branch_id))
                for t in ("employees", "service_requests")
            ),
        )
        for branch_id, row in model.tables["branches"].items()
    )


def test_monthly_activity_counts_late_rows_exactly_once(
    spark, messy_dir, output_dir, tmp_path
):
    rows = read_rows(messy_dir, "card_transactions")
    input_dir = tmp_path / "inbox"
    result = _run_stream_with_failures(
        lambda: streams.monthly_customer_activity_stream(
            spark, messy_dir, output_dir, input_dir
        ),
        [rows[start::3] for start in range(3)],
        input_dir,
        "card_transactions",
    )
    expected = run_sql(messy_dir, plain_sql("analytics", "monthly_customer_activity"))
    assert to_multiset(result.collect()) == to_multiset(expected.to_pylist())


def test_history_stream_resumes_without_duplicates(
    spark, messy_dir, output_dir, tmp_path
):
    rows = read_rows(messy_dir, "card_transactions")
    input_dir = tmp_path / "inbox"
    for start in range(3):
        write_rows(input_dir / f"{start}.parquet", "card_transactions", rows[start::3])
        result = streams.transaction_history_stream(
            spark, messy_dir, output_dir, input_dir
        )
    expected = run_sql(messy_dir, plain_sql("reports", "transaction_history"))
    assert to_multiset(result.collect()) == to_multiset(expected.to_pylist())


def test_out_of_order_commands_are_rejected(spark, make_bank, output_dir, tmp_path):
    bank = make_bank(
        transaction_types=TRANSACTION_TYPES, accounts=[{}], bank_cards=[{}]
    )
    input_dir = tmp_path / "inbox"
    for batch_index, seqs in enumerate([(1, 5), (1, 3, 6), (3, 4)]):
        commands = [
            post_transaction_command(CREDIT, seq) | {"seq": seq} for seq in seqs
        ]
        write_rows(input_dir / f"{batch_index}.parquet", "bank_commands", commands)
        outcomes = streams.post_transactions_stream(spark, bank, output_dir, input_dir)
    assert collect_rejection_reasons(outcomes) == [
        None,
        "out_of_order",
        "out_of_order",
        None,
        None,
    ]
    assert collect_tuples(
        open_snapshot(spark, output_dir).bank.accounts, "balance"
    ) == [(10 + 1 + 5 + 6,)]


def test_transaction_streams_track_published_snapshots(spark, make_bank, tmp_path):
    tables = {
        name: [{}]
        for name in ("customers", "accounts", "bank_cards", "card_transactions")
    }
    source_dir = make_bank(transaction_types=TRANSACTION_TYPES, **tables)
    posted_dir = tmp_path / "posted"

    def post_credit(seq, amount):
        journal = tmp_path / f"{seq}.parquet"
        write_rows(
            journal,
            "bank_commands",
            [post_transaction_command(CREDIT, amount) | {"seq": seq}],
        )
        changes.post_transactions(spark, source_dir, posted_dir, journal)

    def assert_stream_amounts(bank, *amounts):
        history = streams.transaction_history_stream(spark, bank, tmp_path / "live")
        totals = streams.monthly_customer_activity_stream(
            spark, bank, tmp_path / "live"
        ).collect()
        assert sorted(row.amount for row in history.collect()) == list(amounts)
        assert sum(row.turnover for row in totals) == sum(amounts)

    assert_stream_amounts(source_dir, 10)
    post_credit(1, 20)
    assert_stream_amounts(posted_dir, 10, 20)
    post_credit(2, 40)
    with stop_at(SnapshotWriter, "publish", after=False), pytest.raises(
        InjectedFailure
    ):
        post_credit(3, 80)
    assert_stream_amounts(posted_dir, 10, 20, 40)
    storage.compact_bank(spark, posted_dir, tmp_path / "compacted")
    assert_stream_amounts(tmp_path / "compacted", 10, 20, 40)


def test_backlog_can_be_processed_one_file_per_batch(
    spark, messy_dir, output_dir, tmp_path
):
    model = ReferenceModel(messy_dir)
    input_dir = tmp_path / "inbox"
    commands = model.commands("update_request")
    for minute, batch in enumerate([commands[:40], commands[30:]]):
        write_rows(input_dir / f"{minute}.parquet", "bank_commands", batch)
        os.utime(input_dir / f"{minute}.parquet", (60 * minute, 60 * minute))
    result = streams.close_service_requests_stream(
        spark, messy_dir, output_dir, input_dir, 1
    )
    model.run(commands)
    assert to_multiset(result.collect()) == to_multiset(model.rows("service_requests"))
    assert open_snapshot(spark, output_dir).version == 2


def test_running_stream_publishes_after_every_batch(
    spark, messy_dir, output_dir, tmp_path
):
    model = ReferenceModel(messy_dir)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    commands = model.commands("update_request")
    writer = SnapshotWriter(spark, output_dir, open_snapshot(spark, messy_dir))
    source = read_file_stream(spark, input_dir, JOURNAL_SCHEMA, files_per_batch=1)
    query = apply_command_stream(
        source, UPDATE_REQUESTS, writer, interval="100 milliseconds"
    )
    try:
        for batch_index, batch in enumerate([commands[:30], commands[30:]]):
            write_rows(tmp_path / "upload", "bank_commands", batch)
            (tmp_path / "upload").rename(input_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
            model.run(batch)
            assert_same_tables(open_snapshot(spark, output_dir), model, messy_dir)
    finally:
        query.stop()
