"""Tests for ML models and approximate aggregates, using brute-force references or holdout data."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from branchledger.models import closure, deposits, recommendation, segments, unusual
from branchledger.reports.transactions import (
    estimate_active_customers,
    estimate_amount_quantiles,
)
from branchledger.sources.bank import read_typed
from branchledger.tables import (
    ACCOUNTS,
    FEEDBACK,
    RATING_TOPICS,
    ROW_ID,
    STATEMENTS,
    TRANSACTIONS,
)
from tests.builders import records, make_typed_df, write_bronze_layer
from tests.compare import assert_rows_equal, collect_rows


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, larger_sample_bank, tmp_path
):
    result = segments.customer_segments(spark, larger_sample_bank, str(tmp_path))
    age, income, segment = np.array(collect_rows(result, "age", "income", "segment")).T
    features = np.column_stack([age, np.log(np.maximum(income, 1000))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segment).mean() > 0.98
    assert squared_distances.min(axis=1).sum() < 0.33 * (features**2).sum()
    loaded_model = segments.SegmentModel.load(spark, str(tmp_path))
    assert_rows_equal(loaded_model.assign(result.drop("segment")), collect_rows(result))


@pytest.mark.parametrize(
    "people, segment_count",
    [
        ([("30", "0"), ("30", "999"), ("30", "-5")], 1),
        ([("30", "5000"), ("31", "5000"), ("31", "5000")], 2),
        (
            [("20", "1001")] * 300
            + [("20", f"100{n}") for n in (2, 3, 4)]
            + [("99", "9000000")],
            5,
        ),
    ],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, people, segment_count
):
    rows = [(f"C_{i}", *person) for i, person in enumerate(people)] + [(None, "1", "1")]
    bronze_path = write_bronze_layer(
        tmp_path, {ACCOUNTS: records("customer_id age income", *rows)}
    )
    assignments = collect_rows(
        segments.customer_segments(spark, bronze_path), "segment"
    )
    assert len(assignments) == len(people)
    assert len(set(assignments)) == segment_count


def test_closure_model_ranks_holdout_set_and_scores_unseen_accounts(
    spark, larger_sample_bank, tmp_path
):
    result = closure.account_closure_model(
        spark, larger_sample_bank, str(tmp_path)
    ).toPandas()
    holdout = result[result.held_out]
    closed_scores = holdout.closure_score[holdout.is_closed].to_numpy()
    open_scores = holdout.closure_score[~holdout.is_closed].to_numpy()
    auc = (np.sign(closed_scores[:, None] - open_scores).mean() + 1) / 2

    assert len(holdout) > 500 and auc > 0.7
    assert result.closure_score.mean() == pytest.approx(
        result.is_closed.mean(), abs=0.02
    )
    metrics = json.loads((tmp_path / closure.METRICS_FILE).read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    unseen_df = make_typed_df(
        spark, ACCOUNTS, "occupation account_type", (None, None), ("Pilot", "Gold")
    )
    scored_df = closure.score_accounts(
        closure.load_closure_model(str(tmp_path)), unseen_df
    )
    assert all(0 < score < 1 for score, in collect_rows(scored_df, "closure_score"))


@pytest.mark.parametrize(
    "row_ids", [(1, 2), (5, 10)], ids=["none closed", "all held out"]
)
def test_accounts_are_scored_when_training_set_is_single_class_or_empty(
    spark, tmp_path, row_ids
):
    rows = records(
        "src_row_id account_id", *((row_id, f"A_{row_id}") for row_id in row_ids)
    )
    result = closure.account_closure_model(
        spark, write_bronze_layer(tmp_path, {ACCOUNTS: rows})
    )
    [(first_score,), (second_score,)] = collect_rows(result, "closure_score")
    assert 0 <= first_score == second_score <= 1


def test_rating_effects_match_numpy_least_squares(spark, awkward_bank):
    responses = np.array(
        collect_rows(read_typed(spark, awkward_bank, FEEDBACK), *RATING_TOPICS, "nps")
    )
    ratings, nps = responses[:, :-1], responses[:, -1]
    is_valid = ((ratings >= 1) & (ratings <= 5)).all(axis=1) & (nps >= 0) & (nps <= 10)
    design_matrix = np.insert(ratings[is_valid], 0, 1, axis=1)
    nps = nps[is_valid]
    coefficients, [squared_error], *_ = np.linalg.lstsq(design_matrix, nps)

    fit_stats = (len(nps), float(1 - squared_error / nps.var() / len(nps)))
    terms = zip(["intercept", *RATING_TOPICS], coefficients.tolist())
    expected = [(*term, *fit_stats) for term in terms]
    assert_rows_equal(recommendation.rating_effects(spark, awkward_bank), expected)


def test_rating_effects_handle_rank_deficient_input(spark):
    columns = "atm_services digital_banking nps"
    collinear_df = make_typed_df(spark, FEEDBACK, columns, "113", "225", "449")
    rows_by_term = {
        row.term: row
        for row in recommendation.fit_rating_effects(collinear_df).collect()
    }
    assert rows_by_term["intercept"].r_squared == pytest.approx(1)
    assert sum(row.coefficient for row in rows_by_term.values()) == pytest.approx(3)

    constant_nps_fit = recommendation.fit_rating_effects(
        make_typed_df(spark, FEEDBACK, columns, "127", "347")
    )
    assert_rows_equal(
        constant_nps_fit.where("coefficient <> 0"), [("intercept", 7.0, 2, None)]
    )
    assert recommendation.fit_rating_effects(
        make_typed_df(spark, FEEDBACK, columns, "907")
    ).isEmpty()


def test_forecast_extrapolates_linear_trend_across_gaps_and_year_boundaries(spark):
    months = [month for month in range(24) if month % 5]
    trend_rows = [
        ("B_1", f"28-{m % 12 + 1}-{22 + m // 12}", str(100 - 5 * m)) for m in months
    ]
    ignored_rows = [
        ("B_1", "1-12-23", "9"),
        ("B_1", "31-12-23", None),
        ("B_1", "31-12-68", "9"),
    ]
    short_history = [("B_2", f"28-{month}-23", "1") for month in range(1, 12)]
    statements = make_typed_df(
        spark,
        STATEMENTS,
        "branch_id date deposits",
        *trend_rows,
        *ignored_rows,
        *short_history,
    )
    assert_rows_equal(
        deposits.forecast_deposits(statements, 2019, 2023, months_ahead=13),
        [
            ("B_1", 2022 + m // 12, m % 12 + 1, 19, -5.0, 100.0 - 5 * m)
            for m in range(24, 37)
        ],
    )


def test_injected_anomalies_rank_above_large_but_typical_amounts(spark, tmp_path):
    rng = random.Random(0)
    typical_amounts = {f"{i}": 20 if i < 20 else 20_000 for i in range(40)}
    rows = [
        (
            f"A_{customer}",
            f"C_{customer}",
            f"{-amount * rng.uniform(0.8, 1.2):.2f}",
            "ATM",
            "usual",
        )
        for customer, amount in typical_amounts.items()
        for _ in range(25)
    ]
    rows += [
        ("A_1", "C_1", "-20000", "ATM", "large for its account"),
        ("A_new", "C_2", "-20000", "ATM", "large for its peers"),
        ("A_30", "C_30", "-20000", "Phone", "new channel"),
        ("A_also_new", "C_31", "-20000", "ATM", "usual"),
    ]
    account_rows = [
        (f"C_{customer}", f"level {amount}")
        for customer, amount in typical_amounts.items()
    ]
    tables = {
        TRANSACTIONS: records(
            "account_id customer_id amount channel transaction_id", *rows
        ),
        ACCOUNTS: records("customer_id income_level", *account_rows),
    }
    ranked_df = unusual.unusual_transaction_scores(
        spark, write_bronze_layer(tmp_path, tables)
    )
    assert_rows_equal(
        ranked_df.where("unusual_rank <= 3").select("transaction_id"),
        [["large for its account"], ["large for its peers"], ["new channel"]],
    )


def test_equally_rare_channels_get_equal_scores(spark, tmp_path, fine_grained):
    channels = ["ATM"] * 2000 + [f"kiosk {i}" for i in range(3000)]
    bronze_path = write_bronze_layer(
        tmp_path, {TRANSACTIONS: records("channel", *zip(channels))}
    )
    scores = dict(
        collect_rows(
            unusual.unusual_transaction_scores(spark, bronze_path), "channel", "score"
        )
    )
    baseline_score = scores.pop("ATM")
    assert (
        baseline_score + 5 < min(scores.values()) == pytest.approx(max(scores.values()))
    )


def test_every_transaction_is_scored_and_ranked_once(spark, awkward_bank, fine_grained):
    result = unusual.unusual_transaction_scores(spark, awkward_bank)
    ranks, scores, row_ids = zip(
        *sorted(collect_rows(result, "unusual_rank", "score", ROW_ID))
    )
    assert_rows_equal(
        read_typed(spark, awkward_bank, TRANSACTIONS).select(ROW_ID), zip(row_ids)
    )
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert np.isfinite(scores).all() and (np.diff(scores) < 1e-8).all()


def test_active_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    transactions = spark.range(90_000).selectExpr(
        "if(id < 80000, 'ATM', NULL) AS channel",
        "nullif(concat('C_', pmod(hash(id), 30000)), 'C_0') AS customer_id",
        "nullif(date_add(DATE '2022-10-01', int(sqrt(id))), DATE '2023-01-05') AS transaction_date",
    )
    customers_by_group = defaultdict(list)
    for channel, customer, day in collect_rows(
        transactions.dropna(subset=transactions.columns[1:])
    ):
        for month in (day.month, None):
            customers_by_group[channel, day.year, month].append(customer)

    estimates = collect_rows(estimate_active_customers(transactions))
    assert {row[:3] for row in estimates} == set(customers_by_group)
    for *group, count, estimate in estimates:
        assert count == len(customers_by_group[tuple(group)])
        assert estimate == pytest.approx(
            len(set(customers_by_group[tuple(group)])), rel=0.05
        )
    doubled_df = estimate_active_customers(
        transactions.union(transactions).repartition(5)
    )
    assert_rows_equal(
        doubled_df,
        [(*group, 2 * count, estimate) for *group, count, estimate in estimates],
    )


def test_approximate_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    transactions = spark.range(60_000).selectExpr(
        "if(id < 900, string(int(sqrt(id))), NULL) AS branch_id",
        "if(id IN (0, 5, 1000), NULL, hash(id) / 100) AS amount",
    )
    amounts_by_branch = defaultdict(list)
    for branch, amount in collect_rows(transactions.dropna(subset="amount")):
        amounts_by_branch[branch].append(abs(amount))

    estimates = collect_rows(estimate_amount_quantiles(transactions))
    assert {row[0] for row in estimates} == set(amounts_by_branch)
    for branch, count, *quantiles, max_amount in estimates:
        sorted_amounts = sorted(amounts_by_branch[branch])
        assert (count, max_amount) == (len(sorted_amounts), sorted_amounts[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
