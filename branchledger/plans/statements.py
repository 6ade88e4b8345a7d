"""Period metrics and ratios for branch statements.

The period metrics follow the bank's established published definitions, which are row-based rather
than calendar-based. Their names are accurate only for a branch with one statement every month:

* `current_month_*` is the sum over the branch-month.
* `current_year_*` is the running total of `current_month_*` over rows, so a month with two
  statements is counted twice.
* `pre_month_*` is the previous row's value, even if that row belongs to another branch.
* `pre_year_*` is the full branch-year sum lagged by twelve rows, regardless of branch, or 0.
* The total is `current_year_*` plus `pre_year_*`.

Sums treat null amounts as 0, and are null for a statement without a branch or a date.
See `reports.periods` for the calendar-based equivalents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide, when

from branchledger.functions.amounts import coalesce_zero
from branchledger.functions.banking import (
    capital,
    net_interest_income,
    net_interest_margin,
)
from branchledger.functions.periods import BRANCH_MONTH, BRANCH_YEAR, financial_period
from branchledger.operators.joins import all_not_null
from branchledger.operators.slices import SlicedTable, with_group_totals
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize
from branchledger.tables import ROW_ID, STATEMENTS

ROWS_PER_YEAR = 12
STATEMENT_KEY_COLUMNS = (ROW_ID, "branch_id", "date", "fin_year", "fin_month")


@dataclass(frozen=True)
class Measure:
    """A statement column and the output column names of its five period metrics."""

    column: str
    suffix: str
    total: str

    def __str__(self) -> str:
        return self.column

    @property
    def current_month(self) -> str:
        return f"current_month_{self.suffix}"

    @property
    def current_year(self) -> str:
        return f"current_year_{self.suffix}"

    @property
    def pre_month(self) -> str:
        return f"pre_month_{self.suffix}"

    @property
    def pre_year(self) -> str:
        return f"pre_year_{self.suffix}"

    @property
    def figures(self) -> tuple[str, ...]:
        return (
            self.current_month,
            self.current_year,
            self.pre_month,
            self.pre_year,
            self.total,
        )


# The published measures. The profit total overwrites its input column, `net_profit`.
DEPOSITS = Measure("deposits", "deposits", "total_deposit")
PROFIT = Measure("net_profit", "profit", "net_profit")
ASSETS = Measure("asset", "asset", "total_asset")
INCOME = Measure("interest_income", "income", "total_income")
LOANS = Measure("loans", "loan", "total_loan")
MEASURES = (DEPOSITS, PROFIT, ASSETS, INCOME, LOANS)


def measure_named(column: str) -> Measure:
    for measure in MEASURES:
        if measure.column == column:
            return measure
    raise ValueError(
        f"{column} is none of the measures {', '.join(map(str, MEASURES))}"
    )


def with_period_metrics(
    statements: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    row_order: Sequence[str] | None = None,
    lags: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Add `fin_year`, `fin_month` and the five period metrics of each measure.

    Rows are ordered by branch, date and row id. Pass `row_order`, for example the row id alone, to
    reproduce metrics that were computed from a table stored in a different order. `lags` adds
    extra lag columns, with offsets of up to twelve rows, in the same pass.
    """
    table = _period_metrics(statements, measures, row_order)
    return (table.with_lags(lags) if lags else table).rows()


def with_statement_kpis(
    statements: DataFrame, row_order: Sequence[str] | None = None
) -> DataFrame:
    """Add all statement KPIs required by the marts.

    These are the period metrics, the ratios, and the branch-month's `statement_count` and
    `month_capital`. Capital uses the published profit total rather than the month's own profit.
    """
    table = _period_metrics(statements, MEASURES, row_order)
    if row_order is None:
        df = table.with_totals(_month_sums(), per=["fin_month"]).rows()
    else:
        df = with_group_totals(
            materialize(table.rows()), BRANCH_MONTH, ROW_ID, _month_sums()
        )
    return df.withColumns(_ratios(LOANS.current_month, DEPOSITS.current_month))


def with_ranked_statement_kpis(statements: DataFrame) -> DataFrame:
    """Add the `with_statement_kpis` columns and `statement_rank` within each branch-month."""
    return (
        _period_metrics(statements, MEASURES, None)
        .with_totals(_month_sums(), per=["fin_month"])
        .with_running_totals({"statement_rank": lit(1)}, per=["fin_month"])
        .rows()
        .withColumns(_ratios(LOANS.current_month, DEPOSITS.current_month))
    )


def _month_sums() -> dict[str, Column]:
    return {"statement_count": lit(1), "month_capital": capital()}


def with_ratios(statements: DataFrame) -> DataFrame:
    """Add the period, net interest income and margin, and the month's loan-to-deposit ratio."""
    sums = {"_month_loans": col("loans"), "_month_deposits": col("deposits")}
    with_period = statements.withColumns(financial_period("date"))
    df = with_group_totals(with_period, BRANCH_MONTH, ROW_ID, sums)
    return df.withColumns(_ratios(*sums)).drop(*sums)


def _ratios(month_loans_col: str, month_deposits_col: str) -> dict[str, Column]:
    return {
        "net_income": net_interest_income(),
        "net_interest_margin": net_interest_margin(),
        "loan_to_deposit_ratio": try_divide(month_loans_col, month_deposits_col),
    }


def _period_metrics(
    statements: DataFrame, measures: Sequence[Measure], row_order: Sequence[str] | None
) -> SlicedTable:
    df = statements.withColumns(financial_period("date"))
    if row_order is None:
        # This sort order keeps each branch-year contiguous, so sums and lags share one shuffle.
        table = SlicedTable.cut(
            df, BRANCH_YEAR, ["fin_month", "date", ROW_ID], ROWS_PER_YEAR
        )
        table = _with_current_period_metrics(table, measures)
    else:
        summed = _with_current_period_metrics(
            SlicedTable.cut(df, BRANCH_YEAR, row_order), measures
        )
        table = SlicedTable.cut(
            materialize(summed.rows()), [], row_order, ROWS_PER_YEAR
        )
    return _with_prior_period_metrics(table, measures)


def _with_current_period_metrics(
    table: SlicedTable, measures: Sequence[Measure]
) -> SlicedTable:
    """Add monthly and year-to-date sums, and stage the full-year sum in `pre_year_*` for lagging."""
    monthly = {m.current_month: col(m.column) for m in measures}
    yearly = {m.pre_year: col(m.column) for m in measures}
    ytd = {m.current_year: col(m.current_month) for m in measures}
    has_period = all_not_null(BRANCH_YEAR)
    return (
        table.with_totals(monthly, per=["fin_month"])
        .with_totals(yearly)
        .with_running_totals(ytd)
        .with_columns(
            {name: when(has_period, col(name)) for name in monthly | yearly | ytd}
        )
    )


def _with_prior_period_metrics(
    table: SlicedTable, measures: Sequence[Measure]
) -> SlicedTable:
    pre_month_lags = {m.pre_month: (m.column, 1) for m in measures}
    pre_year_lags = {m.pre_year: (m.pre_year, ROWS_PER_YEAR) for m in measures}
    return (
        table.with_lags(pre_month_lags | pre_year_lags)
        .with_columns({name: coalesce_zero(name) for name in pre_year_lags})
        .with_columns(
            {m.total: expr(f"{m.current_year} + {m.pre_year}") for m in measures}
        )
    )


def period_metrics(spark: SparkSession, source: Location) -> DataFrame:
    """Return every statement with the published period metrics of all five measures."""
    metric_columns = [name for measure in MEASURES for name in measure.figures]
    df = with_period_metrics(read_typed(spark, source, STATEMENTS))
    return df.select(*STATEMENT_KEY_COLUMNS, *metric_columns)


def statement_ratios(spark: SparkSession, source: Location) -> DataFrame:
    """Return each statement's net interest income, margin and loan-to-deposit ratio."""
    return with_ratios(read_typed(spark, source, STATEMENTS)).select(
        *STATEMENT_KEY_COLUMNS,
        "net_income",
        "net_interest_margin",
        "loan_to_deposit_ratio",
    )


def statement_kpis(spark: SparkSession, source: Location) -> DataFrame:
    """Return full statements with period metrics and ratios, including months the mart drops."""
    df = with_statement_kpis(read_typed(spark, source, STATEMENTS))
    return df.drop("statement_count", "month_capital")
