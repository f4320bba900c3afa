"""Exercise the hot-key code paths on small datasets by lowering their thresholds."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybank import open_bank, open_snapshot
from tallybank.operators.changes import balance_fold, running_balance
from tallybank.operators.common import claims
from tallybank.operators.common.frames import skew_join
from tallybank.operators.common.lifetimes import BEGINNING, END, look_up_max
from tallybank.operators.common.neighbours import with_next, with_previous
from tallybank.operators.reports.transactions import transaction_history
from tallybank.plans import changes
from tallybank.schema import TABLES
from tests.support.banks import to_multiset, collect_tuples
from tests.support.commands import (
    CREDIT,
    DEBIT,
    TRANSACTION_TYPES,
    make_command,
    issue_card_command,
    post_transaction_command,
)
from tests.support.one_by_one import ReferenceModel
from tests.support.outcomes import assert_same_outcomes, assert_same_tables

LEDGER_COLUMNS = ("seq", "account_id", "reason", "balance_after")


@pytest.fixture
def count_calls(monkeypatch):
    """Return a helper that records calls to a module's function, to count loop iterations."""

    def spy(module, name):
        calls, original = [], getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy


def _assert_ledger_matches_model(spark, input_dir, output_dir):
    changes.close_ledger_day(spark, input_dir, output_dir)
    model = ReferenceModel(input_dir)
    snapshot = open_snapshot(spark, output_dir)
    expected = model.run(model.commands("post_transaction", "update_account"))
    assert_same_outcomes(snapshot.outcomes().select(*LEDGER_COLUMNS), expected)
    assert_same_tables(snapshot, model, input_dir)


def test_blockwise_balances_match_model_with_limits_and_status_changes(
    spark, messy_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(running_balance, "BLOCK_ENTRIES", 8)
    _assert_ledger_matches_model(spark, messy_dir, output_dir)


def _make_single_account_bank(make_bank, balance, commands):
    tables = {
        "transaction_types": TRANSACTION_TYPES,
        "accounts": [{"balance": balance}],
        "bank_cards": [{}],
    }
    return make_bank(bank_commands=commands, **tables)


@pytest.fixture
def folded_rows(monkeypatch):
    """Record the input row count of each call to the ordered fold."""
    row_counts, original_fold = [], balance_fold.fold
    monkeypatch.setattr(
        balance_fold,
        "fold",
        lambda df: row_counts.append(df.count()) or original_fold(df),
    )
    return row_counts


@pytest.mark.parametrize("block_entries", [30, running_balance.BLOCK_ENTRIES])
def test_fold_work_is_bounded_with_repeated_insufficient_funds(
    spark, make_bank, output_dir, monkeypatch, folded_rows, block_entries
):
    rng = random.Random(3)
    type_ids = (
        rng.choices([CREDIT, DEBIT, DEBIT], k=300) + [CREDIT] * 400 + [DEBIT] * 500
    )
    postings = [
        post_transaction_command(type_id, Decimal(rng.randint(1, 9999)) / 100)
        for type_id in type_ids
    ]
    monkeypatch.setattr(running_balance, "BLOCK_ENTRIES", block_entries)
    _assert_ledger_matches_model(
        spark, _make_single_account_bank(make_bank, 2000, postings), output_dir
    )
    assert 0 < sum(folded_rows) < len(postings) and len(folded_rows) <= 5


@pytest.mark.parametrize("block_entries", [40, running_balance.BLOCK_ENTRIES])
def test_account_within_balance_limits_skips_fold(
    spark, make_bank, output_dir, monkeypatch, folded_rows, block_entries
):
    commands = [
        post_transaction_command(CREDIT, 30),
        post_transaction_command(DEBIT, 25),
        post_transaction_command(99, 500),
        make_command("update_account", account_id=1, new_status="Frozen", balance=7),
        post_transaction_command(DEBIT, 25),
        make_command("update_account", account_id=1, new_status="Open"),
        post_transaction_command(DEBIT, 7),
    ] * 150
    monkeypatch.setattr(running_balance, "BLOCK_ENTRIES", block_entries)
    _assert_ledger_matches_model(
        spark, _make_single_account_bank(make_bank, 0, commands), output_dir
    )
    assert sum(folded_rows) == 0


def test_long_card_conflict_chains_resolve_in_bounded_passes(
    spark, make_bank, count_calls
):
    conflicting_commands = [
        issue_card_command(start_id + (step + 1) // 2, f"{start_id} {step // 2}")
        for step in range(120)
        for start_id in (1, 62)
    ]
    input_dir = make_bank(accounts=[{}] * 122, bank_commands=conflicting_commands)
    passes = count_calls(claims, "_standing")
    model = ReferenceModel(input_dir)
    assert_same_outcomes(
        changes.issue_cards(spark, input_dir).drop("card_id"),
        model.run(model.commands("issue_card")),
    )
    assert len(passes) == claims.PARALLEL_PASSES + 2


def test_hot_account_conflicts_resolve_without_sequential_fallback(
    spark, make_bank, count_calls
):
    input_dir = make_bank(
        accounts=[{}],
        bank_commands=[issue_card_command(1, str(number)) for number in range(200)],
    )
    fallback_calls = count_calls(claims, "_one_by_one")
    assert collect_tuples(
        changes.issue_cards(spark, input_dir).where("accepted"), "seq"
    ) == [(1,)]
    assert not fallback_calls


def test_load_matches_model_with_sequential_fallback(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(claims, "PARALLEL_PASSES", 0)
    model = ReferenceModel(messy_dir)
    table_order = {name: position for position, name in enumerate(TABLES)}
    records = sorted(
        model.commands("load_row"),
        key=lambda record: table_order.get(record["target_table"], 0),
    )
    assert_same_outcomes(changes.load_bank(spark, messy_dir), model.run(records))


@pytest.mark.parametrize("passes", [0, claims.PARALLEL_PASSES])
def test_key_can_be_reclaimed_after_release(spark, monkeypatch, passes):
    requests = [
        (1, "takes", 4),
        (2, "takes", 4),
        (3, "needs", None),
        (5, "needs", None),
        (6, "takes", None),
    ]
    rows = [(turn, "k", role, until) for turn, role, until in requests]
    rows += [(turn, f"own {turn}", "takes", None) for turn in (3, 5)]
    monkeypatch.setattr(claims, "PARALLEL_PASSES", passes)
    granted_df = claims.grant_claims(
        spark.createDataFrame(rows, "turn long, key string, role string, until long"),
        spark.createDataFrame([], "key string, held_from long, held_until long"),
    )
    assert sorted(collect_tuples(granted_df, "key", "held_from")) == [
        ("k", 1),
        ("k", 6),
        ("own 3", 3),
    ]


def test_previous_and_next_values_cross_block_boundaries(spark):
    rng = random.Random(5)
    seqs = sorted([BEGINNING, END, *rng.sample(range(-3000, 3000), 600)])
    rows = [
        (seq, rng.choice([1, 1, 2]), rng.choice([None] * 9 + [seq])) for seq in seqs
    ]
    commands_df = spark.createDataFrame(rows, "seq long, key long, value long")
    result = with_next(
        with_previous(commands_df, ["key"], "before", col("value")),
        ["key"],
        "after",
        col("value"),
    )

    def find_first_non_null(key, candidates):
        return next(
            (
                value
                for _, row_key, value in candidates
                if row_key == key and value is not None
            ),
            None,
        )

    assert to_multiset(result.collect()) == to_multiset(
        (
            *row,
            find_first_non_null(row[1], reversed(rows[:i])),
            find_first_non_null(row[1], rows[i + 1 :]),
        )
        for i, row in enumerate(rows)
    )


def test_look_up_max_respects_validity_intervals(spark):
    rng = random.Random(7)
    queries = [(seq, rng.choice([1, 1, 1, 2, None])) for seq in range(-200, 200)] + [
        (500, 3),
        (501, 4),
    ]
    starts = [rng.randint(-250, 250) for _ in range(120)]
    rows = [
        (
            rng.randint(1, 2),
            rng.randint(0, 999),
            start,
            start + rng.choice([-1, 0, 1, 7, 33]),
        )
        for start in starts
    ]
    rows += [(2, 5, BEGINNING, END), (3, 1, 500, 500), (3, 2, 501, END)]
    result = look_up_max(
        spark.createDataFrame(queries, "seq long, key long"),
        spark.createDataFrame(
            rows, "key long, value long, inserted_at long, deleted_at long"
        ),
        "key",
        "value",
    )
    assert dict(collect_tuples(result, "seq", "value")) == {
        seq: max(
            (
                value
                for row_key, value, start, end in rows
                if row_key == key and start <= seq <= end
            ),
            default=None,
        )
        for seq, key in queries
    }


def test_skew_join_matches_int_and_long_keys(spark):
    int_keys_df = spark.range(5).selectExpr("int(id) AS id")
    assert skew_join(int_keys_df, spark.range(3), "id").count() == 3
    assert skew_join(spark.range(0, 2**40, 2**38), int_keys_df, "id").count() == 1


def test_skew_join_with_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    joined_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert len(joined_df.collect()) == 5001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_null_counterpart_keys_do_not_skew_shuffle_partitions(
    spark, make_bank, configure
):
    def iter_shuffle_stages(node):
        if node.nodeName().endswith("QueryStage"):
            if node.nodeName() == "ShuffleQueryStage":
                yield node
            yield from iter_shuffle_stages(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_stages(node.children().apply(i))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = dict.fromkeys(TABLES, [{}]) | {
        "card_transactions": [{"counterpart_id": None}] * 2000
    }
    history_df = transaction_history(open_bank(spark, make_bank(**tables)))
    assert to_multiset(collect_tuples(history_df, "counterpart_name")) == {
        ("N/A",): 2000
    }
    (partition_sizes,) = (
        list(stage.mapStats().get().bytesByPartitionId())
        for stage in iter_shuffle_stages(
            history_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        if "counterpart_id" in stage.outputPartitioning().toString()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4
