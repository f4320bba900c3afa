"""Tests for the analytics jobs.

Approximate aggregates are checked against error bounds, graph algorithms against reference
implementations, and models on held-out data.
"""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallybank.operators.common.components import build_star_forest
from tallybank.plans import analytics
from tests.support.banks import to_multiset, read_rows, run_sql, collect_tuples
from tests.support.commands import CREDIT, DEBIT, TRANSACTION_TYPES

TRANSACTIONS_WITH_ACCOUNTS = "card_transactions JOIN bank_cards ON card_id = bank_card_id JOIN accounts USING (account_id)"
TRANSACTIONS_WITH_CUSTOMERS = (
    f"{TRANSACTIONS_WITH_ACCOUNTS} JOIN customers USING (customer_id)"
)
TRANSACTION_TYPES_JOIN = "JOIN transaction_types USING (transaction_type_id)"


def _query_rows(input_dir, query):
    return [tuple(row.values()) for row in run_sql(input_dir, query).to_pylist()]


def test_active_customer_estimates_are_within_five_percent(spark, bank_dir):
    customers_by_month = defaultdict(list)
    for day, customer in _query_rows(
        bank_dir,
        f"SELECT transaction_date, customer_id FROM {TRANSACTIONS_WITH_CUSTOMERS}",
    ):
        customers_by_month[day.year * 12 + day.month].append(customer)
    estimates = analytics.active_customers_approx(spark, bank_dir).collect()
    assert len(estimates) == len(customers_by_month)
    for month_start, count, active_1m, active_3m in estimates:
        month = month_start.year * 12 + month_start.month
        assert count == len(customers_by_month[month])
        assert active_1m == pytest.approx(
            len(set(customers_by_month[month])), rel=0.05, abs=2
        )
        customers_3m = {
            customer for lag in range(3) for customer in customers_by_month[month - lag]
        }
        assert active_3m == pytest.approx(len(customers_3m), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, bank_dir):
    query = (
        "SELECT type_name, currency, list(amount ORDER BY amount) "
        f"FROM {TRANSACTIONS_WITH_ACCOUNTS} {TRANSACTION_TYPES_JOIN} GROUP BY ALL"
    )
    groups = {row[:2]: row[2] for row in _query_rows(bank_dir, query)}
    estimates = collect_tuples(analytics.amount_quantiles_approx(spark, bank_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in estimates:
        amounts, tolerance = groups[row[:2]], 0.002 * row[2] + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= tolerance for rank in ranks
            )


def test_finds_frequent_counterparts_and_excludes_rare_ones(spark, sample_dir):
    query = (
        "SELECT counterpart_id FROM card_transactions "
        "JOIN transaction_counterparts USING (counterpart_id)"
    )
    counts = Counter(counterpart for (counterpart,) in _query_rows(sample_dir, query))
    estimates = dict(
        collect_tuples(
            analytics.frequent_counterparts_approx(spark, sample_dir),
            "counterpart_id",
            "estimated_count",
        )
    )
    assert {
        key for key, count in counts.items() if count >= 0.002 * counts.total()
    } <= set(estimates)
    assert estimates and all(
        count == counts[key] >= 0.001 * counts.total()
        for key, count in estimates.items()
    )


def test_linked_customers_match_reference_connected_components(spark, bank_dir):
    groups = {
        row["customer_id"]: {row["customer_id"]}
        for row in read_rows(bank_dir, "customers")
    }
    for first, second in _query_rows(
        bank_dir,
        """SELECT a.customer_id AS first, b.customer_id AS second FROM customers a, customers b
           WHERE nullif(a.phone_number, '') = b.phone_number
              OR nullif(a.passport_number, '') IN (b.passport_number, b.identification_code_number)
              OR nullif(a.identification_code_number, '') = b.identification_code_number""",
    ):
        merged = groups[first] | groups[second]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (customer, min(group), len(group)) for customer, group in groups.items()
    ]
    assert to_multiset(
        analytics.linked_customers(spark, bank_dir).collect()
    ) == to_multiset(expected)


def test_linking_ignores_empty_identifiers_and_phone_to_document_matches(
    spark, make_bank
):
    customers = [
        {"phone_number": ""},
        {"phone_number": ""},
        {"phone_number": "7"},
        {"passport_number": "7"},
    ]
    assert (
        collect_tuples(
            analytics.linked_customers(spark, make_bank(customers=customers)),
            "group_size",
        )
        == [(1,)] * 4
    )


def test_star_forest_collapses_long_chains_and_hubs_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled = random.Random(1).sample(range(-500, 1000), 1500)
    ordered = range(2000, 3000)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(ordered, ordered[1:]),
        *((5000, n) for n in range(5001, 6000)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "higher long, lower long"
    )
    expected = [
        (n, component[0])
        for component in (range(-500, 1000), ordered, range(5000, 6000))
        for n in component[1:]
    ]
    assert to_multiset(
        build_star_forest(edges_df, links_per_task=450).collect()
    ) == to_multiset(expected)


def test_reach_matches_reference_breadth_first_search(spark, bank_dir):
    payments = _query_rows(
        bank_dir,
        f"""SELECT DISTINCT accounts.account_id AS own, other.account_id AS other, is_positive
            FROM {TRANSACTIONS_WITH_ACCOUNTS} {TRANSACTION_TYPES_JOIN}
            JOIN transaction_counterparts USING (counterpart_id)
            JOIN (FROM bank_cards SEMI JOIN accounts USING (account_id)) other
              ON other.card_number = counterpart_card_number""",
    )
    edges = [
        (counterpart, account) if is_credit else (account, counterpart)
        for account, counterpart, is_credit in payments
    ]
    frozen_accounts = _query_rows(
        bank_dir, "SELECT account_id FROM accounts WHERE account_status = 'Frozen'"
    )
    frontier, visited, hops = (
        {account: account for (account,) in frozen_accounts},
        {},
        0,
    )
    while frontier:
        visited |= {
            account: (account, hops, source) for account, source in frontier.items()
        }
        candidates = [
            (frontier[start], end)
            for start, end in edges
            if start in frontier and end not in visited
        ]
        frontier, hops = {
            end: source for source, end in sorted(candidates, reverse=True)
        }, hops + 1
    assert to_multiset(
        analytics.frozen_account_reach(spark, bank_dir).collect()
    ) == to_multiset(visited.values())


def test_reach_follows_payment_direction(spark, make_bank):
    payments = [(1, DEBIT, 2), (3, CREDIT, 2), (4, DEBIT, 2), (3, DEBIT, 1)]
    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        accounts=[{"account_status": "Frozen"}, {}, {}, {}],
        bank_cards=[{"account_id": n, "card_number": str(n)} for n in (1, 2, 3, 4)],
        transaction_counterparts=[{"counterpart_card_number": str(n)} for n in (1, 2)],
        card_transactions=[
            {
                "bank_card_id": card_id,
                "transaction_type_id": type_id,
                "counterpart_id": counterpart_id,
            }
            for card_id, type_id, counterpart_id in payments
        ],
    )
    assert sorted(collect_tuples(analytics.frozen_account_reach(spark, input_dir))) == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_reach_breaks_ties_by_lowest_source_id_on_long_paths(spark, make_bank):
    # Odd and even accounts form two paths from accounts 1 and 2 that merge at 15 and continue to 17.
    edges = [(n, n + 2) for n in range(1, 14)] + [
        (14, 15),
        (15, 16),
        (16, 17),
        (17, 3),
        (17, 11),
        (14, 18),
    ]
    account_ids = range(1, 20)
    input_dir = make_bank(
        transaction_types=TRANSACTION_TYPES,
        accounts=[
            {"account_status": "Frozen" if n <= 2 else "Open"} for n in account_ids
        ],
        bank_cards=[{"account_id": n, "card_number": str(n)} for n in account_ids],
        transaction_counterparts=[
            {"counterpart_card_number": str(n)} for n in account_ids
        ],
        card_transactions=[
            {
                "bank_card_id": payer,
                "transaction_type_id": DEBIT,
                "counterpart_id": payee,
            }
            for payer, payee in reversed(edges)
        ],
    )
    expected_until_merge = [(n, (n - 1) // 2, 2 - n % 2) for n in range(1, 16)]
    expected = [*expected_until_merge, (16, 8, 1), (17, 9, 1), (18, 7, 2)]
    assert (
        sorted(collect_tuples(analytics.frozen_account_reach(spark, input_dir)))
        == expected
    )


def _area_under_curve(scores_and_labels):
    positive_scores = np.array(
        [score for score, is_slow in scores_and_labels if is_slow]
    )[:, None]
    negative_scores = np.array(
        [score for score, is_slow in scores_and_labels if not is_slow]
    )
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def test_holdout_auc_is_no_worse_than_request_type_baseline(
    spark, sample_dir, output_dir
):
    scores = dict(
        collect_tuples(analytics.predict_slow_requests(spark, sample_dir, output_dir))
    )
    requests = read_rows(sample_dir, "service_requests")
    train_labels_by_type = defaultdict(list)
    holdout = []
    assert set(scores) == {
        row["request_id"]
        for row in requests
        if row["date_requested"] >= date(2023, 1, 1)
    }
    for row in requests:
        if row["request_status"] == "Closed" and row["date_resolved"]:
            is_slow = (row["date_resolved"] - row["date_requested"]).days > 20
            if row["request_id"] in scores:
                holdout.append((row, is_slow))
            else:
                train_labels_by_type[row["request_type"]].append(is_slow)
    train_labels = [
        is_slow for labels in train_labels_by_type.values() for is_slow in labels
    ]
    baseline_auc = _area_under_curve(
        [
            (np.mean(train_labels_by_type.get(r["request_type"], train_labels)), label)
            for r, label in holdout
        ]
    )
    assert (
        _area_under_curve([(scores[r["request_id"]], label) for r, label in holdout])
        >= baseline_auc - 0.01
    )
    assert (
        dict(
            collect_tuples(analytics.score_slow_requests(spark, sample_dir, output_dir))
        )
        == scores
    )


def test_scores_have_no_target_leakage(spark, messy_dir, make_bank):
    null_outcome = {"request_status": None, "date_resolved": None, "employee_id": None}
    requests = read_rows(messy_dir, "service_requests")
    masked_dir = make_bank(
        service_requests=[
            row | null_outcome if row["date_requested"].year > 2022 else row
            for row in requests
        ]
    )
    scores = dict(collect_tuples(analytics.predict_slow_requests(spark, messy_dir)))
    assert dict(
        collect_tuples(analytics.predict_slow_requests(spark, masked_dir))
    ) == pytest.approx(scores)
    assert all(0 <= score <= 1 for score in scores.values())


def test_score_defaults_to_one_half_without_training_data(spark, make_bank):
    assert collect_tuples(
        analytics.predict_slow_requests(spark, make_bank(service_requests=[{}]))
    ) == [(1, 0.5)]


def test_segments_are_compact_and_ordered_by_activity(spark, sample_dir):
    rows = collect_tuples(analytics.segment_customers(spark, sample_dir))
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        _query_rows(
            sample_dir,
            f"""SELECT customer_id, count(*), sum(abs(amount)), count(*) FILTER (is_internal)
                FROM {TRANSACTIONS_WITH_CUSTOMERS} {TRANSACTION_TYPES_JOIN} WHERE year(transaction_date) = 2023 GROUP BY ALL""",
        )
    )
    _, count, gross_amount, internal_count, segment = np.array(rows, dtype=float).T
    features = np.column_stack(
        [np.log1p(count), np.log1p(gross_amount), internal_count / count]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(1, 6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segment.astype(int) - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * (features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("amounts", "segments"), [([5, 5, 5], [1, 1, 1]), ([5, 5, 900], [1, 1, 2])]
)
def test_customers_with_identical_features_share_a_segment(
    spark, make_bank, amounts, segments
):
    input_dir = make_bank(
        transaction_types=[{}],
        customers=[{}] * 3,
        accounts=[{"customer_id": n} for n in (1, 2, 3)],
        bank_cards=[{"account_id": n} for n in (1, 2, 3)],
        card_transactions=[
            {"bank_card_id": n, "amount": amount}
            for n, amount in enumerate(amounts, start=1)
        ],
    )
    assert [
        row[-1]
        for row in sorted(collect_tuples(analytics.segment_customers(spark, input_dir)))
    ] == segments
