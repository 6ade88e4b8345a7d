"""Edge case tests for the reports, using small hand-computed cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from branchledger.operators.conform import MissingColumnsError, conform
from branchledger.plans.statements import DEPOSITS
from branchledger.reports import (
    accounts,
    audits,
    branches,
    customers,
    drift,
    periods,
    service,
)
from branchledger.tables import (
    ACCOUNTS,
    CALENDAR,
    COMPLAINTS,
    FEEDBACK,
    STAFF,
    STATEMENTS,
    TRANSACTIONS,
)
from tests.builders import make_raw_df, make_typed_df, write_bronze_layer
from tests.compare import assert_rows_equal


def test_calendar_metrics_cross_year_boundaries_but_not_gaps_or_branches(spark):
    rows = [("B_1", "1-1-22", "1"), ("B_1", "1-12-22", "2"), ("B_1", "1-1-23", "4")]
    rows += [("B_1", "1-3-23", "8"), ("B_1", "2-3-23", None), ("B_2", "1-4-23", "16")]
    statements = make_typed_df(spark, STATEMENTS, "branch_id date loans", *rows)
    assert_rows_equal(
        periods.compute_calendar_metrics(statements, ["loans"]).where(
            "fin_year = 2023"
        ),
        [
            ("B_1", 2023, 1, "loans", 4.0, 4.0, 2.0, 1.0, 3.0),
            ("B_1", 2023, 3, "loans", 8.0, 12.0, None, None, 3.0),
            ("B_2", 2023, 4, "loans", 16.0, 16.0, None, None, None),
        ],
    )
    assert_rows_equal(
        periods.find_gaps(statements).drop("branch_id"),
        [
            (date(2022, 2, 1), date(2022, 11, 1), 10),
            (date(2023, 2, 1), date(2023, 2, 1), 1),
        ],
    )


def test_published_metrics_drift_from_calendar_only_after_missing_month(spark):
    months = [(month, year) for year in (21, 22, 23) for month in range(1, 13)]
    rows = [(f"1-{month}-{year}", str(month * year)) for month, year in months]
    statements = make_typed_df(
        spark, STATEMENTS, "date deposits", *rows[:29], *rows[30:]
    )
    assert_rows_equal(
        drift.compare_with_calendar(statements, DEPOSITS).drop("branch_id"),
        [(2021, 12, 0, 0, 0), (2022, 12, 0, 0, 0), (2023, 11, 0, 1, 0)],
    )


def test_rolling_nps_aggregates_responses_over_three_calendar_months(spark):
    rows = [
        ("1-11-22", "10"),
        ("1-1-23", "6"),
        ("2-1-23", "7"),
        ("3-1-23", "9"),
        ("1-2-23", "0"),
    ]
    feedback = make_typed_df(
        spark, FEEDBACK, "response_date nps", *rows, ("1-3-23", "99")
    )
    assert_rows_equal(
        service.compute_monthly_nps(feedback).select(
            "fin_month", "nps_score", "rolling_score"
        ),
        [(11, 100.0, 100.0), (1, 0.0, 25.0), (2, -100.0, -25.0)],
    )


def test_scorecard_includes_year_present_in_only_one_table(spark, tmp_path):
    bronze_path = write_bronze_layer(
        tmp_path, {FEEDBACK: [{"response_date": "1-1-22", "nps": "99"}]}
    )
    assert_rows_equal(
        branches.branch_scorecard(spark, bronze_path).drop("branch_id"),
        [(2022, 0.0, None, 0, 0.0, 0, None, 0), (2023, 1.0, 1.0, 1, 0.0, 0, None, 1)],
    )


def test_backlog_includes_complaints_opened_before_calendar_start(spark):
    days = [date(2023, 1, day) for day in (1, 2, 3)]
    rows = [
        ("30-12-22", "3"),
        ("1-1-69", str(2**62)),
        ("3-1-23", "0"),
        ("1-1-23", "-1"),
    ]
    backlog_df = service.compute_daily_backlog(
        make_typed_df(spark, COMPLAINTS, "complaint_date resolution_time", *rows),
        make_typed_df(spark, CALENDAR, "date", *zip(days)),
    )
    assert_rows_equal(
        backlog_df.drop("category"), zip(days, [0, 0, 1], [0, 1, 1], [2, 1, 1])
    )


def test_dormancy_lookback_window_is_exactly_twelve_months(spark):
    transaction_dates = {
        "before": "31-1-23",
        "first": "1-2-23",
        "last": "31-1-24",
        "after": "1-2-24",
    }
    account_rows = [(account_id, "31-1-23") for account_id in transaction_dates] + [
        ("too young", "1-2-23")
    ]
    dormant_df = accounts.find_dormant_accounts(
        make_typed_df(spark, ACCOUNTS, "account_id account_open_date", *account_rows),
        make_typed_df(
            spark,
            TRANSACTIONS,
            "account_id transaction_date",
            *transaction_dates.items(),
        ),
        as_of=date(2024, 2, 1),
    )
    assert_rows_equal(
        dormant_df.select("account_id", "last_transaction_date"),
        [("before", date(2023, 1, 31)), ("after", None)],
    )


def test_account_history_creates_version_only_when_values_change(spark):
    days = [datetime(2023, 1, day) for day in (1, 2, 3, 3, 4, 5)]
    balances = ["100", "1e2", "7", None, "NaN", "100"]
    accounts_df = make_typed_df(
        spark, ACCOUNTS, "record_modifed_datetime balance", *zip(days, balances)
    )
    assert_rows_equal(
        accounts.build_account_versions(accounts_df).drop(
            "account_id", "account_type", "status"
        ),
        [
            (1, 100.0, days[0], days[2], False),
            (2, None, days[2], days[5], False),
            (3, 100.0, days[5], None, True),
        ],
    )


def test_bronze_only_report_raises_missing_columns_on_silver_input(spark):
    silver_df = conform(
        make_raw_df(spark, ACCOUNTS, ""), ACCOUNTS, datetime(2024, 2, 1)
    )
    with pytest.raises(
        MissingColumnsError, match="in this layer lacks .*record_modifed_datetime"
    ):
        accounts.build_account_versions(silver_df)


def test_employees_with_equal_customer_counts_share_rank(spark):
    staff = make_typed_df(spark, STAFF, "employee_id", *"abcd")
    account_rows = [
        ("a", "A_1", "C_1"),
        ("a", "A_2", "C_2"),
        ("b", "A_3", "C_1"),
        ("c", "A_4", "C_3"),
    ]
    accounts_df = make_typed_df(
        spark, ACCOUNTS, "employee_id account_id customer_id", *account_rows
    )
    assert_rows_equal(
        accounts.summarize_employee_portfolios(staff, accounts_df).select(
            "employee_id", "total_balance", "branch_rank"
        ),
        [("a", 200.0, 1), ("b", 100.0, 2), ("c", 100.0, 2), ("d", 0.0, 4)],
    )


def test_households_link_transitively_but_not_through_null_accounts(spark):
    rows = ["c1", "b1", "b2", "d2", "d3", "a3", ("x", None), ("y", None), (None, "1")]
    assert_rows_equal(
        customers.find_households(
            make_typed_df(spark, ACCOUNTS, "customer_id account_id", *rows)
        ),
        [
            *((customer_id, "a", 4) for customer_id in "abcd"),
            ("x", "x", 1),
            ("y", "y", 1),
        ],
    )


def test_audits_include_rows_for_empty_table(spark, tmp_path):
    bronze_path = write_bronze_layer(tmp_path, {COMPLAINTS: []})
    assert audits.cast_audit(spark, bronze_path).count() == 41
    assert_rows_equal(
        audits.orphan_key_audit(spark, bronze_path).where("row_count = 0"),
        [
            ("tb_complaint", column, 0, 0, 0, 0)
            for column in ("branch_id", "customer_id")
        ],
    )
