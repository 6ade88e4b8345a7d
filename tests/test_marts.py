"""Tests for the published mart metrics, using small hand-computed cases."""

from __future__ import annotations

from collections import defaultdict
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from branchledger.plans import marts
from branchledger.plans.accounts import account_totals
from branchledger.plans.risk import with_risk_scores
from branchledger.plans.statements import (
    with_period_metrics,
    with_ratios,
    with_statement_kpis,
)
from branchledger.reports.periods import branch_month_totals
from branchledger.sources.bank import read_all_typed, read_typed
from branchledger.sql_checks import get_check_sql
from branchledger.tables import ACCOUNTS, INVESTMENTS, ROW_ID, STAFF, STATEMENTS
from branchledger.trace.assembly import paired_rows
from tests.builders import (
    records,
    small_tables_as_large,
    make_typed_df,
    write_bronze_layer,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.fixture
def statements(spark):
    return make_typed_df(
        spark,
        STATEMENTS,
        "branch_id date deposits loans interest_income interest_expense net_profit asset "
        "cash_balance",
        "B_1 31-01-23 100  50 10 4 5 220 20".split(),
        "B_1 15-02-23 200 100 20 5 7 150 30".split(),
        "B_1 28-02-23  50 100  8 2 3  40 40".split(),
        "B_2 31-01-23  80  20  6 1 2  60 10".split(),
    )


@pytest.fixture
def investments(spark):
    return make_typed_df(
        spark,
        INVESTMENTS,
        "investment_date investment_amount risk_weight_percent",
        ("10-01-23", "1000", "50"),
        ("20-01-23", "500", "30"),
        ("05-02-23", "400", "25"),
    )


@pytest.fixture
def accounts(spark):
    rows = [("C_1", "B_1"), ("C_1", "B_2"), *[("C_2", "B_2")] * 3, ("C_3", "B_10")]
    return make_typed_df(spark, ACCOUNTS, "customer_id branch_id", *rows)


def test_period_metrics_are_row_based_and_lag_across_branches(statements):
    deposit_columns = [
        "current_month_deposits",
        "current_year_deposits",
        "pre_month_deposits",
    ]
    assert_rows_equal(
        with_period_metrics(statements).select(ROW_ID, *deposit_columns, "net_profit"),
        [
            (1, 100.0, 100.0, None, 5.0),
            (2, 250.0, 350.0, 100.0, 15.0),
            (3, 250.0, 600.0, 200.0, 25.0),
            (4, 80.0, 80.0, 50.0, 2.0),
        ],
    )


@pytest.mark.parametrize("add_ratios", [with_ratios, with_statement_kpis])
def test_ratios(statements, add_ratios):
    ratio_columns = ["net_income", "net_interest_margin", "loan_to_deposit_ratio"]
    assert_rows_equal(
        add_ratios(statements).select(ROW_ID, *ratio_columns),
        [
            (1, 6.0, 0.03, 0.5),
            (2, 15.0, 0.12, 0.8),
            (3, 6.0, None, 0.8),
            (4, 5.0, 0.1, 0.25),
        ],
    )


def test_net_interest_margin_uses_floating_point_half_even_rounding(spark):
    rows = [(income, "0", "0") for income in ("0.125", "0.375", "0.575", "-0.125")]
    statements = make_typed_df(
        spark, STATEMENTS, "interest_income interest_expense cash_balance", *rows
    )
    margins_df = with_ratios(statements).select("net_interest_margin")
    assert_rows_equal(margins_df, [[0.12], [0.38], [0.57], [-0.12]])


def test_previous_year_metrics_use_twelve_row_lag(spark):
    branch_years = [("B_1", 22, "10"), ("B_1", 23, "20"), ("B_2", 22, "1")]
    rows = [
        (b, f"28-{m}-{year}", amount)
        for b, year, amount in branch_years
        for m in range(1, 13)
    ]
    metrics_df = with_period_metrics(
        make_typed_df(spark, STATEMENTS, "branch_id date deposits", *rows)
    )
    assert_rows_equal(
        metrics_df.where("fin_month = 12").select(
            ROW_ID, "pre_year_deposits", "total_deposit"
        ),
        [(12, 0.0, 120.0), (24, 120.0, 360.0), (36, 240.0, 252.0)],
    )


def test_risk_weighted_asset_is_product_of_sums(investments):
    assert_rows_equal(
        with_risk_scores(investments).select(
            ROW_ID, "risk_weighted_asset", "risk_classification"
        ),
        [(1, 1200.0, "High Risk"), (2, 1200.0, "Medium Risk"), (3, 100.0, "Low Risk")],
    )


def test_account_totals_use_home_branch_and_accumulate_across_branches(accounts):
    assert_rows_equal(
        account_totals(accounts),
        [("B_1", 2, 2, 0), ("B_10", 1, 3, 2), ("B_2", 3, 6, 3)],
    )


def test_mart_joins_statements_to_investments_many_to_many(
    statements, investments, accounts
):
    pairs_df = marts.build_performance_pairs(statements, investments, accounts)
    assert len(marts.PERFORMANCE_COLUMNS) == 40
    assert_rows_equal(
        pairs_df.select(
            "statement_row_id", "investment_row_id", "capital_adequate_ratio"
        ),
        [(1, 1, 50 / 2400), (1, 2, 50 / 2400), (2, 3, 110 / 200), (3, 3, 110 / 200)],
    )


@pytest.mark.parametrize("slicing", [nullcontext, small_tables_as_large])
def test_row_numbers_are_contiguous_when_unmatched_rows_are_dropped(spark, slicing):
    branch_dates = [
        (None, "1-1-23"),
        ("", "1-1-23"),
        ("A no accounts", "1-1-23"),
        ("B_1", None),
        ("B_1", "1-1-24"),
        ("B_1", "1-12-23"),
        ("B_1", "1-12-23"),
        ("B_3", "1-1-23"),
    ]
    statements = make_typed_df(
        spark, STATEMENTS, "branch_id date", *branch_dates, ("B_1", "1-5-23")
    )
    investments = make_typed_df(
        spark,
        INVESTMENTS,
        "branch_id investment_date",
        *branch_dates,
        ("B_2", "1-6-23"),
    )
    account_rows = [
        (branch, branch) for branch in (None, "", "B_1", "B_1", "B_2", "B_3")
    ]
    accounts = make_typed_df(spark, ACCOUNTS, "customer_id branch_id", *account_rows)
    with slicing():
        mart_df = marts.numbered_performance(statements, investments, accounts)
    assert_rows_equal(
        mart_df.select(
            marts.ROW_NUMBER, "branch_id", "fin_month", "current_total_accounts"
        ),
        [
            (0, "", 1, 1),
            *[(row_number, "B_1", 12, 3) for row_number in (1, 2, 3, 4)],
            (5, "B_1", 1, 3),
            (6, "B_1", None, 3),
            (7, "B_3", 1, 5),
        ],
    )


@pytest.mark.parametrize("empty", range(3))
def test_numbered_mart_is_empty_when_any_input_is_empty(
    statements, investments, accounts, empty
):
    tables = [statements, investments, accounts]
    tables[empty] = tables[empty].limit(0)
    assert marts.numbered_performance(*tables).collect() == []


def test_row_numbering_supports_integer_branch_ids(spark):
    tables = [
        make_typed_df(spark, spec, "", (), ())
        .withColumn("customer_id", col(ROW_ID))
        .withColumn("branch_id", 11 - col(ROW_ID))
        for spec in marts.PERFORMANCE_INPUTS
    ]
    mart_df = marts.numbered_performance(*tables)
    assert_rows_equal(mart_df.select(marts.ROW_NUMBER, "branch_id"), [(0, 9), (1, 10)])


def test_comparison_mart_uses_first_matched_month(
    spark, statements, investments, accounts
):
    staff = make_typed_df(
        spark, STAFF, "src_row_id branch_name", (2, "Renamed"), (1, "Head Office")
    )
    assert_rows_equal(
        marts.build_comparison_mart(statements, investments, accounts, staff),
        [("B_1", "Head Office", 2023, 100.0, 50.0, 50 / 2400)],
    )


def test_comparison_mart_in_load_order_uses_first_loaded_row(
    spark, investments, accounts
):
    statements = make_typed_df(
        spark, STATEMENTS, "date deposits", ("28-2-23", "7"), ("31-1-23", "5")
    )
    tables = statements, investments, accounts, make_typed_df(spark, STAFF, "")
    mart_df = marts.build_comparison_mart(*tables, row_order=[ROW_ID])
    assert_rows_equal(mart_df, [("B_1", None, 2023, 7.0, 1.0, 2 / 100)])


def test_rows_with_null_dates_join_but_have_null_aggregates(spark, accounts):
    statements = make_typed_df(
        spark, STATEMENTS, "date deposits", ("n/a", "5"), ("31-01-23", None)
    )
    investments = make_typed_df(
        spark, INVESTMENTS, "investment_date", ["31-02-23"], ["1-1-23"]
    )
    mart_df = marts.performance_mart(statements, investments, accounts)
    assert_rows_equal(
        mart_df.select(
            "fin_year", "total_deposit", "risk_weighted_asset", "capital_adequate_ratio"
        ),
        [(None, None, None, None), (2023, 0.0, 50.0, 2 / 50)],
    )


def test_load_order_metrics_match_sequential_reference(
    spark, awkward_bank, fine_grained
):
    columns = (ROW_ID, "branch_id", "date", "deposits")
    rows = sorted(collect_rows(read_typed(spark, awkward_bank, STATEMENTS), *columns))
    periods = [
        (b, day.year, day.month) if b is not None and day else None
        for _, b, day, _ in rows
    ]
    period_totals = defaultdict(float)
    running_totals = defaultdict(float)
    expected_by_id = {}
    for period, (*_, deposits) in zip(periods, rows):
        if period:
            period_totals[period] += deposits or 0
            period_totals[period[:2]] += deposits or 0
    for i, (period, (row_id, branch, day, _)) in enumerate(zip(periods, rows)):
        lagged_period = periods[i - 12] if i >= 12 else None
        total = None
        if period:
            running_totals[period[:2]] += period_totals[period]
            total = running_totals[period[:2]] + (
                period_totals[lagged_period[:2]] if lagged_period else 0
            )
        expected_by_id[row_id] = (branch, day, rows[i - 1][-1] if i else None, total)

    mart_df = marts.branch_performance_in_load_order(spark, awkward_bank)
    tables = read_all_typed(spark, awkward_bank, *marts.PERFORMANCE_INPUTS)
    matched_ids = collect_rows(
        marts.build_performance_pairs(*tables), "statement_row_id"
    )
    assert_rows_equal(
        mart_df.select("branch_id", "date", "pre_month_deposits", "total_deposit"),
        [expected_by_id[row_id] for row_id, in matched_ids],
    )


def test_paired_rows_keeps_null_branches_and_branches_without_accounts(spark, tmp_path):
    branches = records("branch_id", ["B_1"], [None], ["no accounts"])
    bronze_path = write_bronze_layer(
        tmp_path, {STATEMENTS: branches, INVESTMENTS: [*branches, {"branch_id": None}]}
    )
    assert_rows_equal(
        paired_rows(spark, bronze_path).select("branch_id", *marts.PAIR_ID_COLUMNS),
        [("B_1", 1, 1), (None, 2, 2), (None, 2, 4), ("no accounts", 3, 3)],
    )


def test_tables_without_row_ids_use_file_order(spark, sample_bank, tmp_path):
    for spec in marts.PERFORMANCE_INPUTS:
        source_table = pq.read_table(f"{sample_bank}/{spec.name}.parquet")
        sorted_table = source_table.sort_by(ROW_ID).drop_columns(ROW_ID)
        (tmp_path / f"{spec.name}.parquet").mkdir()
        # The second file is larger, so Spark reads it first.
        for name, part in (("a", sorted_table[:100]), ("b", sorted_table[100:])):
            pq.write_table(part, tmp_path / f"{spec.name}.parquet" / f"{name}.parquet")
    mart_df = marts.branch_performance(spark, tmp_path)
    assert_matches_sql(mart_df, get_check_sql("branch_performance"), sample_bank)


def test_report_ignores_invalid_numbers_only_in_filtered_out_rows(spark, tmp_path):
    # The malformed values are synthetic test data.
    def collect_totals(statement):
        return branch_month_totals(
            spark, write_bronze_layer(tmp_path, {STATEMENTS: [{}, statement]})
        ).collect()

    assert len(collect_totals({"date": "n/a", "deposits": "1,200"})) == 1
    with pytest.raises(Exception, match="bad number"):
        collect_totals({"deposits": "1,200"})
