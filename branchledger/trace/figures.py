"""Lineage views showing each published metric alongside its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from branchledger.functions.banking import net_interest_income, net_interest_margin
from branchledger.plans.risk import (
    aggregate_investments,
    with_risk_class,
    with_risk_weighted_asset,
)
from branchledger.plans.statements import (
    DEPOSITS,
    ROWS_PER_YEAR,
    Measure,
    with_period_metrics,
    with_statement_kpis,
)
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.tables import INVESTMENTS, ROW_ID, STATEMENTS

_STATEMENT_KEYS = ("branch_id", "date", ROW_ID)


def month_sums(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Return each statement's value and its branch-month total."""
    return _select_period_metrics(
        spark, source, measure, "own_value", measure.current_month
    )


def year_to_date(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Return the monthly total and the year-to-date total, which adds it once per statement."""
    return _select_period_metrics(
        spark, source, measure, measure.current_month, measure.current_year
    )


def previous_rows(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Return the previous-month metric with the branch and date of its source statement."""
    return _with_lag_source(spark, source, measure, measure.pre_month, rows_back=1)


def previous_years(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Return the previous-year metric with the branch and date of the statement whose year it sums."""
    return _with_lag_source(spark, source, measure, measure.pre_year, ROWS_PER_YEAR)


def filled_years(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Flag previous-year metrics that were missing and filled with 0."""
    is_filled = expr("from_branch_id IS NULL OR from_date IS NULL AS is_filled")
    return previous_years(spark, source, measure).select(
        *_STATEMENT_KEYS, measure.pre_year, is_filled
    )


def period_totals(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Return the published total with its current-year and previous-year components."""
    return _select_period_metrics(
        spark, source, measure, measure.current_year, measure.pre_year, measure.total
    )


def _select_period_metrics(
    spark: SparkSession, source: Location, measure: Measure, *columns: str
) -> DataFrame:
    statements_df = read_typed(spark, source, STATEMENTS).withColumn(
        "own_value", col(measure.column)
    )
    return with_period_metrics(statements_df, [measure]).select(
        *_STATEMENT_KEYS, *columns
    )


def _with_lag_source(
    spark: SparkSession, source: Location, measure: Measure, figure: str, rows_back: int
) -> DataFrame:
    lags = {
        "from_branch_id": ("branch_id", rows_back),
        "from_date": ("date", rows_back),
    }
    metrics_df = with_period_metrics(
        read_typed(spark, source, STATEMENTS), [measure], lags=lags
    )
    return metrics_df.select(*_STATEMENT_KEYS, figure, *lags)


def interest_balances(spark: SparkSession, source: Location) -> DataFrame:
    """Return interest income, interest expense and `net_income`, which covers interest only."""
    return read_typed(spark, source, STATEMENTS).select(
        *_STATEMENT_KEYS,
        "interest_income",
        "interest_expense",
        net_interest_income().alias("net_income"),
    )


def interest_margins(spark: SparkSession, source: Location) -> DataFrame:
    """Return the net interest margin with its numerator and both terms of its denominator."""
    return read_typed(spark, source, STATEMENTS).select(
        *_STATEMENT_KEYS,
        net_interest_income().alias("net_income"),
        "asset",
        "cash_balance",
        net_interest_margin().alias("net_interest_margin"),
    )


def margin_rounding(spark: SparkSession, source: Location) -> DataFrame:
    """Return the net interest margin before and after rounding.

    The margin is a fraction, so rounding to two decimal places loses significant precision.
    """
    exact_margin = expr("try_divide(net_income, asset - cash_balance) AS exact_margin")
    return interest_margins(spark, source).select(
        *_STATEMENT_KEYS, exact_margin, "net_interest_margin"
    )


def lending_ratios(spark: SparkSession, source: Location) -> DataFrame:
    """Return the loan-to-deposit ratio with the statement-level and monthly amounts."""
    return with_statement_kpis(read_typed(spark, source, STATEMENTS)).select(
        *_STATEMENT_KEYS,
        "loans",
        "deposits",
        "current_month_loan",
        "current_month_deposits",
        "loan_to_deposit_ratio",
    )


def risk_factors(spark: SparkSession, source: Location) -> DataFrame:
    """Return each branch-month's risk-weighted asset and the two sums multiplied to compute it."""
    return with_risk_weighted_asset(
        aggregate_investments(read_typed(spark, source, INVESTMENTS))
    )


def risk_classes(spark: SparkSession, source: Location) -> DataFrame:
    """Return each investment's asset class, risk weight and the risk class derived from the weight."""
    return with_risk_class(read_typed(spark, source, INVESTMENTS)).select(
        ROW_ID,
        "investment_id",
        "asset_class",
        "risk_weight_percent",
        "risk_classification",
    )
