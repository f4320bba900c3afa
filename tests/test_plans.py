"""Check the physical plan properties that jobs need to scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallybank import catalog, open_bank
from tallybank.cli import discover_jobs
from tallybank.operators.lookups import transactions
from tallybank.plans import lookups, reports, storage, streams
from tallybank.sources.journal import create_lookup_query
from tests.support.banks import read_rows, write_rows
from tests.support.plans import (
    assert_plan_is_scalable,
    get_plan_text,
    find_shuffled_scans,
)

READ_ONLY_JOBS = [
    name
    for name, job in discover_jobs().items()
    if not {"output_dir", "model_dir"} & set(job.__annotations__)
]


@pytest.fixture
def plan_of(spark, messy_dir, configure, capsys):
    """Return a helper that captures a job's plan with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(job, mode="simple"):
        job(spark, messy_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_python_udf_forced_broadcast_or_global_window(
    plan_of, name
):
    plan = plan_of(discover_jobs()[name])
    assert_plan_is_scalable(plan)
    assert "EvalPython" not in plan
    # The only forced broadcast contains just twelve monthly records.
    assert plan.count("BroadcastExchange") == (name == "largest_monthly_withdrawal")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            reports.recent_transactions,
            "GreaterThanOrEqual(transaction_date,2023-11-30)",
        ),
        (
            reports.least_active_accounts,
            "GreaterThanOrEqual(transaction_date,2023-09-30)",
        ),
        (reports.counterpart_activity, "LessThanOrEqual(transaction_date,2023-12-31)"),
        (reports.frozen_accounts, "EqualTo(account_status,Frozen)"),
        (lookups.card_balance, "EqualTo(kind,ask_balance)"),
        (
            reports.top_customers,
            "ReadSchema: struct<bank_card_id:bigint,amount:decimal(7,2)>",
        ),
    ],
)
def test_filters_and_projections_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job, "formatted")


def test_turnover_is_partially_aggregated_per_card_before_shuffle(plan_of):
    partial_agg_pattern = (
        r"partial_sum.*\n(.*(Project|Filter) .*\n)*.*FileScan parquet \[bank_card_id"
    )
    assert re.search(partial_agg_pattern, plan_of(reports.top_customers))


def test_recent_transactions_apply_group_limit_before_each_shuffle(plan_of):
    plan = plan_of(lookups.get_recent_transactions)
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2


def test_recent_transactions_apply_group_limit_in_scan_stage(
    spark, sample_dir, large_tables
):
    def iter_scan_ancestors(node, ancestors=()):
        if (
            node.nodeName().startswith("Scan parquet")
            and "amount" in node.schema().fieldNames()
        ):
            yield ancestors
        for i in range(node.children().size()):
            yield from iter_scan_ancestors(
                node.children().apply(i), (node.nodeName(), *ancestors)
            )

    recent_df = lookups.get_recent_transactions(spark, sample_dir)
    (operators,) = iter_scan_ancestors(
        recent_df._jdf.queryExecution().executedPlan().executedPlan()
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [
        lookups.calculate_transaction_sum,
        lookups.count_transactions_by_month_and_year,
        lookups.card_statement,
    ],
)
def test_lookup_scans_transactions_once(plan_of, job):
    assert (
        len(re.findall(r"Location: .*card_transactions", plan_of(job, "formatted")))
        == 1
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "apply_command_journal",
        "delete_branches",
        "linked_customers",
        "frozen_account_reach",
    ],
)
def test_iterative_and_change_jobs_scale_without_broadcast(
    spark, messy_dir, configure, written_plans, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    discover_jobs()[name](spark, messy_dir)
    assert len(written_plans) > 2
    for plan in written_plans:
        assert_plan_is_scalable(plan.toString())
        assert "BroadcastExchange" not in plan.toString()


@pytest.fixture
def large_tables(configure):
    """Set the broadcast threshold below the size of every sample table that grows with the bank."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "6k"})


@pytest.mark.parametrize(
    ("job", "table", "kind"),
    [
        (streams.post_transactions_stream, "bank_commands", "post_transaction"),
        (streams.close_service_requests_stream, "bank_commands", "update_request"),
        (streams.monthly_customer_activity_stream, "card_transactions", None),
    ],
)
def test_small_micro_batch_does_not_shuffle_existing_tables(
    spark,
    sample_dir,
    output_dir,
    tmp_path,
    large_tables,
    written_plans,
    job,
    table,
    kind,
):
    rows = [row for row in read_rows(sample_dir, table) if row.get("kind") == kind]
    rows.sort(key=lambda row: row.get("seq", 0))
    for batch_id, batch in enumerate([rows[:-9], rows[:1] + rows[-9:]]):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", table, batch)
        written_plans.clear()
        job(spark, sample_dir, output_dir, tmp_path / "inbox")
    shuffled_paths = [
        path for plan in written_plans for path in find_shuffled_scans(plan)
    ]
    assert written_plans and not [
        path for path in shuffled_paths if re.search("sf0.01|/v1-", path)
    ]


@pytest.fixture(scope="module")
def arranged_bank(spark, sample_dir, tmp_path_factory):
    storage.cluster_transactions(
        spark, sample_dir, clustered_dir := tmp_path_factory.mktemp("arranged")
    )
    return open_bank(spark, clustered_dir)


@pytest.mark.parametrize(
    ("lookup", "call", "period"),
    [
        (transactions.get_recent_transactions, "* FROM {}(1)", {}),
        (
            transactions.count_transactions_by_month_and_year,
            "{}(1, 5, 2023)",
            {"target_month": 5, "target_year": 2023},
        ),
        (
            transactions.calculate_transaction_sum,
            "{}(1, DATE '2023-05-01', DATE '2023-05-31')",
            {"date_from": date(2023, 5, 1), "date_to": date(2023, 5, 31)},
        ),
    ],
)
def test_point_lookup_filters_transactions_before_shuffle(
    spark, arranged_bank, large_tables, lookup, call, period
):
    catalog.register_functions(arranged_bank)
    python_api_df = lookup(
        arranged_bank, create_lookup_query(spark, customer_id=1, **period)
    )
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(bank_card_id", get_plan_text(python_api_df)
    )
    for result in (python_api_df, spark.sql(f"SELECT {call.format(lookup.__name__)}")):
        shuffled_paths = find_shuffled_scans(
            result._jdf.queryExecution().executedPlan(), "bank_card_id"
        )
        assert not [path for path in shuffled_paths if "transactions_by_card" in path]
        if period:
            assert re.search(
                "PartitionFilters: .*month_start.* >= 2023-05-01", get_plan_text(result)
            )
            assert "LessThanOrEqual(transaction_date,2023-05-31)" in get_plan_text(
                result
            )
