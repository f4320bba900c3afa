"""Check that table changes are published atomically and commands are applied exactly once."""

import dataclasses
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, when

from tallybank import open_bank, open_snapshot
from tallybank.bookkeeping import apply_commands
from tallybank.operators.changes.ledger import POST_TRANSACTIONS
from tallybank.plans import analytics, changes, storage
from tallybank.schema import AMOUNT
from tallybank.sources import scratch
from tallybank.sources.journal import read_journal
from tallybank.sources.snapshots import SnapshotWriter
from tests.support.banks import to_multiset, collect_tuples, write_rows
from tests.support.commands import make_command
from tests.support.faults import InjectedFailure, stop_at
from tests.support.one_by_one import ReferenceModel
from tests.support.outcomes import assert_same_outcomes, assert_same_tables

SERVICE_DESK_KINDS = ("assign_request", "update_request", "add_feedback")
OPEN_REQUEST_COMMAND = make_command(
    "open_request", customer_id=1, branch_id=1, value_date="2023-12-31"
)


@pytest.mark.parametrize(("step", "call"), [("stage_edit", 3), ("publish", 1)])
def test_failed_job_publishes_nothing_and_reruns_are_idempotent(
    spark, messy_dir, output_dir, step, call
):
    with stop_at(SnapshotWriter, step, call), pytest.raises(InjectedFailure):
        changes.post_transactions(spark, messy_dir, output_dir)
    assert SnapshotWriter(spark, output_dir).latest.version == 0

    model = ReferenceModel(messy_dir)
    expected = model.run(model.commands("post_transaction"))
    for _ in range(2):
        assert_same_outcomes(
            changes.post_transactions(spark, messy_dir, output_dir), expected
        )
    assert open_snapshot(spark, output_dir).version == 1
    assert_same_tables(open_snapshot(spark, output_dir), model, messy_dir)


def test_task_retries_do_not_affect_output(spark, messy_dir, output_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def flaky_decide(bank, journal):
        outcomes_df = POST_TRANSACTIONS.decide(bank, journal)
        return outcomes_df.mapInArrow(fail_first_attempt, outcomes_df.schema)

    writer = SnapshotWriter(spark, output_dir, open_snapshot(spark, messy_dir))
    flaky_handler = dataclasses.replace(POST_TRANSACTIONS, decide=flaky_decide)
    snapshot = apply_commands(writer, read_journal(spark, messy_dir), flaky_handler)
    model = ReferenceModel(messy_dir)
    expected = model.run(model.commands("post_transaction"))
    assert_same_outcomes(
        snapshot.outcomes().select("seq", "reason", "balance_after"), expected
    )
    assert_same_tables(snapshot, model, messy_dir)


def test_fully_rejected_batch_rewrites_no_tables(spark, make_bank, output_dir):
    input_dir = make_bank(
        branches=[{}], bank_commands=[make_command("delete_branch", branch_id=9)]
    )
    assert collect_tuples(
        changes.delete_branches(spark, input_dir, output_dir), "accepted"
    ) == [(False,)]
    assert {path.name for path in Path(output_dir).iterdir()} == {
        "_versions",
        "command_outcomes",
    }


def test_overlapping_journal_batches_are_deduplicated(
    spark, messy_dir, output_dir, tmp_path
):
    model = ReferenceModel(messy_dir)
    commands = model.commands(*SERVICE_DESK_KINDS)
    for name, batch in (("morning", commands[:150]), ("afternoon", commands[100:])):
        write_rows(tmp_path / name, "bank_commands", batch)
        result = changes.service_desk_day(
            spark, messy_dir, output_dir, journal=tmp_path / name
        )
    assert_same_outcomes(result.select("seq", "reason"), model.run(commands))
    assert_same_tables(open_snapshot(spark, output_dir), model, messy_dir)


def test_job_output_can_be_used_as_downstream_input(spark, messy_dir, tmp_path):
    model = ReferenceModel(messy_dir)
    journal_path = f"{messy_dir}/bank_commands.parquet"
    model.run(model.commands("update_account"))
    changes.sync_card_validity(spark, messy_dir, tmp_path / "first")
    outcomes_df = changes.post_transactions(
        spark, tmp_path / "first", tmp_path / "second", journal_path
    )
    assert_same_outcomes(outcomes_df, model.run(model.commands("post_transaction")))

    storage.compact_bank(spark, tmp_path / "second", tmp_path / "compact")
    compacted = open_snapshot(spark, tmp_path / "compact")
    assert_same_tables(compacted, model, messy_dir)
    assert all(
        "/compact/" in folder
        for table in compacted.tables.values()
        for folder in table.folders
    )


def test_generated_ids_increase_across_batches_regardless_of_seq(
    spark, make_bank, output_dir, tmp_path
):
    input_dir = make_bank(
        customers=[{}], branches=[{}], service_requests=[{"request_id": 50}]
    )
    for batch_id, seqs in enumerate([(900, 903), (7,), (2**62,)]):
        write_rows(
            tmp_path / str(batch_id),
            "bank_commands",
            [OPEN_REQUEST_COMMAND | {"seq": seq} for seq in seqs],
        )
        outcomes_df = changes.append_service_requests(
            spark, input_dir, output_dir, tmp_path / str(batch_id)
        )
    assert dict(collect_tuples(outcomes_df, "seq", "request_id")) == {
        900: 51,
        903: 54,
        7: 55,
        2**62: 56,
    }
    assert (
        open_snapshot(spark, output_dir, version=1).bank.service_requests.count() == 3
    )


def test_rejected_records_are_quarantined_with_raw_values(spark, messy_dir, output_dir):
    rejected_df = changes.load_bank(spark, messy_dir, output_dir).where("NOT accepted")
    quarantine = open_snapshot(spark, output_dir).refused_commands().collect()
    journal = ReferenceModel(messy_dir).journal
    assert to_multiset((row.seq, row.reason) for row in quarantine) == to_multiset(
        collect_tuples(rejected_df, "seq", "reason")
    )
    assert all(row.raw_values == journal[row.seq]["raw_values"] for row in quarantine)


def test_concurrent_writer_fails_on_version_conflict(spark, output_dir):
    first_writer = SnapshotWriter(spark, output_dir)
    second_writer = SnapshotWriter(spark, output_dir)
    first_writer.publish({})
    with pytest.raises(FileExistsError):
        second_writer.publish({})


def test_updates_use_patch_until_compaction_threshold(spark, sample_dir, output_dir):
    name = "card_transactions"
    writer = SnapshotWriter(spark, output_dir, open_snapshot(spark, sample_dir))
    original_df = open_bank(spark, sample_dir)[name]
    has_patch = []
    for amount, max_id in enumerate([10, 5, 30_000, 1]):
        is_updated = col("transaction_id") <= max_id
        new_amount = when(is_updated, lit(amount).cast(AMOUNT)).otherwise(col("amount"))
        expected_df = writer.latest.read(name).withColumn("amount", new_amount)
        snapshot = writer.publish(
            {name: writer.stage_patch(name, expected_df.where(is_updated))}
        )
        has_patch.append(snapshot.tables[name].patch is not None)
        assert snapshot.read(name).exceptAll(expected_df).isEmpty()
        assert snapshot.read(name).count() == original_df.count()
    assert has_patch == [True, True, True, False]


def test_job_cleans_up_only_its_own_scratch_tables(spark, messy_dir, output_dir):
    scratch_dir = Path(scratch.get_shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    changes.issue_cards(spark, messy_dir, output_dir).collect()
    assert set(scratch_dir.iterdir()) == paths_before


def test_graph_search_retains_only_its_result_table(spark, messy_dir):
    scratch_dir = Path(scratch.get_shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    assert analytics.frozen_account_reach(spark, messy_dir).collect()
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_and_reuses_default_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    scratch_dir = scratch.get_shared_folder(session)
    assert Path(scratch_dir).parent == tmp_path
    assert scratch.get_shared_folder(session) == scratch_dir
