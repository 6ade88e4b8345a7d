"""The two branch data marts: monthly performance and yearly comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    try_divide,
)

from branchledger.functions.amounts import alias_columns, total
from branchledger.functions.periods import (
    BRANCH_MONTH,
    BRANCH_YEAR,
    YEAR_MONTH,
    financial_period,
)
from branchledger.operators.dedup import first_per_key
from branchledger.operators.joins import (
    count_rows_per_key,
    lookup_join,
    null_safe_join,
    plan_salting,
    union_by_name,
    salted_join,
)
from branchledger.operators.slices import SlicedTable
from branchledger.parallel import run_concurrently
from branchledger.plans.accounts import (
    ACCOUNT_COUNT_COLUMNS,
    account_totals,
    count_by_branch,
    customer_homes,
)
from branchledger.plans.entities import with_branch_details
from branchledger.plans.risk import (
    RISK_SUMS,
    monthly_risk,
    with_risk_class,
    with_risk_weighted_asset,
)
from branchledger.plans.statements import (
    with_ranked_statement_kpis,
    with_statement_kpis,
)
from branchledger.sources.bank import read_all_typed
from branchledger.sources.layers import Location, open_target_layer
from branchledger.sources.workspace import materialize
from branchledger.tables import ACCOUNTS, INVESTMENTS, ROW_ID, STAFF, STATEMENTS

PERFORMANCE_TABLE = "tb_branch_performance"
COMPARISON_TABLE = "tb_branch_comparison"
PERFORMANCE_INPUTS = (STATEMENTS, INVESTMENTS, ACCOUNTS)
COMPARISON_INPUTS = (*PERFORMANCE_INPUTS, STAFF)
PAIR_ID_COLUMNS = ("statement_row_id", "investment_row_id")
ROW_NUMBER = "row_no"
COMPARISON_METRICS = ("total_deposit", "total_loan", "capital_adequate_ratio")

# Published schema of the performance mart. Consumers of the CSV export rely on this column order.
PERFORMANCE_COLUMNS = (
    "date",
    "cash_balance",
    "interest_expense",
    "liabilites",
    "branch_id",
    "current_month_deposits",
    "pre_month_deposits",
    "current_year_deposits",
    "current_month_profit",
    "pre_month_profit",
    "pre_year_deposits",
    "total_deposit",
    "current_month_asset",
    "pre_month_asset",
    "pre_month_loan",
    "current_month_loan",
    "current_year_profit",
    "pre_month_income",
    "pre_year_profit",
    "net_profit",
    "current_year_asset",
    "pre_year_asset",
    "total_asset",
    "current_year_loan",
    "pre_year_loan",
    "total_loan",
    "current_month_income",
    "current_year_income",
    "pre_year_income",
    "net_income",
    "loan_to_deposit_ratio",
    "net_interest_margin",
    "risk_weighted_asset",
    "fin_month",
    "fin_year",
    "risk_classification",
    "capital_adequate_ratio",
    *ACCOUNT_COUNT_COLUMNS,
)


def capital_adequacy() -> Column:
    """Return the published ratio of capital to risk-weighted assets.

    Both are defined as sums over a month's statement-investment pairs. The join repeats each
    statement once per investment, and the month's risk-weighted assets once per pair. The
    investment count cancels out, so the joined rows never need to be aggregated.
    """
    return try_divide("month_capital", expr("statement_count * risk_weighted_asset"))


def summarize_branch_months(statements: DataFrame, investments: DataFrame) -> DataFrame:
    """Aggregate what the join needs for every branch-month in either table, using one shuffle.

    The result has `risk_weighted_asset`, the statement count (`left_rows`) and the investment count
    (`right_rows`).
    """
    input_dfs = [
        statements.withColumns(financial_period("date")).selectExpr(
            *BRANCH_MONTH, "1 AS is_left"
        ),
        with_risk_class(investments).select(*BRANCH_MONTH, *RISK_SUMS.values()),
    ]
    counts = {"left_rows": count("is_left"), "right_rows": count_if(isnull("is_left"))}
    sums = {name: total(column) for name, column in RISK_SUMS.items()}
    months_df = (
        union_by_name(input_dfs)
        .groupBy(*BRANCH_MONTH)
        .agg(*alias_columns(counts | sums))
    )
    return with_risk_weighted_asset(months_df).drop(*RISK_SUMS)


def get_mart_months(summary_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Filter `summarize_branch_months` to the mart's months; add `mart_rows` and account totals."""
    return lookup_join(
        _filter_matched_months(summary_df), totals_df, ["branch_id"], "inner"
    )


def _filter_matched_months(summary_df: DataFrame) -> DataFrame:
    return summary_df.withColumn("mart_rows", expr("left_rows * right_rows")).where(
        "mart_rows > 0"
    )


def join_by_branch_month(
    statements: DataFrame, investments: DataFrame, salt_plan: DataFrame | None = None
) -> DataFrame:
    """Join each statement to every investment in its branch-month. Null keys match each other.

    Skewed months are salted. If no `salt_plan` from `plan_salting` is given, both sides are counted
    first to build one.
    """
    if salt_plan is None:
        salt_plan = plan_salting(
            count_rows_per_key(statements, investments, BRANCH_MONTH), BRANCH_MONTH
        )
    left = statements.withColumnRenamed(ROW_ID, PAIR_ID_COLUMNS[0])
    right = investments.withColumnRenamed(ROW_ID, PAIR_ID_COLUMNS[1])
    return salted_join(left, right, BRANCH_MONTH, salt_plan, *PAIR_ID_COLUMNS)


def build_performance_pairs(
    statements: DataFrame,
    investments: DataFrame,
    accounts: DataFrame,
    row_order: Sequence[str] | None = None,
) -> DataFrame:
    """Build the performance mart with leading `statement_row_id` and `investment_row_id` columns.

    The grain is one row per statement and investment in the same branch-month, for branches that
    have accounts. Undated statements join to undated investments. See `with_period_metrics` for
    `row_order`.
    """
    # Both calls trigger Spark jobs while building their plans, so run them concurrently.
    kpis_df, (salt_plan, months_df) = run_concurrently(
        statements.sparkSession,
        lambda: with_statement_kpis(statements, row_order),
        lambda: _plan_mart_months(statements, investments, accounts),
    )
    pairs_df = _build_mart_rows(
        kpis_df, months_df, _select_risk_classes(investments), salt_plan
    )
    return pairs_df.select(*PAIR_ID_COLUMNS, *PERFORMANCE_COLUMNS)


def numbered_performance(
    statements: DataFrame, investments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the performance mart with a leading, zero-based `row_no` column.

    Rows are numbered by branch, date, statement and investment. Each number is derived from the row
    counts of preceding branches and months and from the statement and investment ranks. These are
    all known before the join, so the joined rows never need to be sorted.
    """

    def plan_months_with_offsets() -> tuple[DataFrame, DataFrame]:
        salt_plan, months_df = _plan_mart_months(
            statements, investments, accounts, counted=True
        )
        offset_sql = "current_branch_rows - branch_rows + rows_through - mart_rows"
        return salt_plan, months_df.withColumn("rows_before", expr(offset_sql))

    def rank_investments() -> DataFrame:
        by_month = SlicedTable.cut(
            _select_risk_classes(investments), BRANCH_MONTH, [ROW_ID]
        )
        return by_month.with_running_totals({"investment_rank": lit(1)}).rows()

    kpis_df, (salt_plan, months_df), risk_classes_df = run_concurrently(
        statements.sparkSession,
        lambda: with_ranked_statement_kpis(statements),
        plan_months_with_offsets,
        rank_investments,
    )
    row_number_sql = (
        "rows_before + (statement_rank - 1) * right_rows + investment_rank - 1"
    )
    pairs_df = _build_mart_rows(kpis_df, months_df, risk_classes_df, salt_plan)
    return pairs_df.select(expr(row_number_sql).alias(ROW_NUMBER), *PERFORMANCE_COLUMNS)


def _plan_mart_months(
    statements: DataFrame,
    investments: DataFrame,
    accounts: DataFrame,
    counted: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the salt plan for skewed months and the result of `get_mart_months`.

    `counted` adds three mart row counts: the branch's running total by month (`rows_through`), the
    branch total (`branch_rows`), and the running total across branches (`current_branch_rows`).
    """

    def build_summary_and_salt_plan() -> tuple[DataFrame, DataFrame]:
        summary_df = materialize(summarize_branch_months(statements, investments))
        return summary_df, plan_salting(summary_df, BRANCH_MONTH)

    if not counted:
        spark = statements.sparkSession
        (summary_df, salt_plan), totals_df = run_concurrently(
            spark, build_summary_and_salt_plan, lambda: account_totals(accounts)
        )
        return salt_plan, get_mart_months(summary_df, totals_df)

    summary_df, salt_plan = build_summary_and_salt_plan()
    matched_df = _filter_matched_months(summary_df)
    totals_df = account_totals(
        accounts, matched_df.selectExpr("branch_id", "mart_rows AS branch_rows")
    )
    # Each branch has only one row per month here, so this window stays small even under skew.
    branch_window = Window.partitionBy("branch_id").orderBy(
        *map(asc_nulls_last, YEAR_MONTH)
    )
    months_df = matched_df.withColumn(
        "rows_through", F.sum("mart_rows").over(branch_window)
    )
    return salt_plan, get_mart_months(months_df, totals_df)


def _select_risk_classes(investments: DataFrame) -> DataFrame:
    return with_risk_class(investments).select(
        ROW_ID, *BRANCH_MONTH, "risk_classification"
    )


def _build_mart_rows(
    kpis_df: DataFrame,
    months_df: DataFrame,
    risk_classes_df: DataFrame,
    salt_plan: DataFrame,
) -> DataFrame:
    """Join monthly metrics to statements first, so investments only need to add their risk class."""
    enriched_df = null_safe_join(kpis_df, months_df, BRANCH_MONTH)
    enriched_df = enriched_df.withColumn("capital_adequate_ratio", capital_adequacy())
    return join_by_branch_month(enriched_df, risk_classes_df, salt_plan)


def performance_mart(
    statements: DataFrame,
    investments: DataFrame,
    accounts: DataFrame,
    row_order: Sequence[str] | None = None,
) -> DataFrame:
    """Build the mart with its published schema. Row ids are omitted, so duplicates are expected."""
    pairs_df = build_performance_pairs(statements, investments, accounts, row_order)
    return pairs_df.select(*PERFORMANCE_COLUMNS)


def get_first_statements_per_year(
    statements: DataFrame,
    investments: DataFrame,
    accounts: DataFrame,
    row_order: Sequence[str] | None = None,
) -> DataFrame:
    """Return each branch-year's first statement in the performance mart, with comparison metrics.

    All mart rows for a statement share these metrics, so the many-to-many join is skipped.
    """
    order_by = row_order or ["date", ROW_ID]
    kpis_df = with_statement_kpis(statements, row_order)
    matched_df = (
        null_safe_join(kpis_df, monthly_risk(investments), BRANCH_MONTH)
        .withColumn("capital_adequate_ratio", capital_adequacy())
        .select(*BRANCH_YEAR, *order_by, *COMPARISON_METRICS)
    )
    branches_df = count_by_branch(customer_homes(accounts))
    return first_per_key(matched_df, BRANCH_YEAR, order_by).join(
        branches_df, "branch_id", "left_semi"
    )


def build_comparison_mart(
    statements: DataFrame,
    investments: DataFrame,
    accounts: DataFrame,
    staff: DataFrame,
    row_order: Sequence[str] | None = None,
) -> DataFrame:
    """Return each branch's metrics as of its first matched statement of the year, not year-end."""
    return _select_comparison_columns(
        get_first_statements_per_year(statements, investments, accounts, row_order),
        staff,
    )


def build_comparison_from_performance(
    performance_df: DataFrame, staff: DataFrame
) -> DataFrame:
    """Build the comparison mart from an already stored `numbered_performance` result."""
    metrics_df = performance_df.select(*BRANCH_YEAR, ROW_NUMBER, *COMPARISON_METRICS)
    return _select_comparison_columns(
        first_per_key(metrics_df, BRANCH_YEAR, [ROW_NUMBER]), staff
    )


def _select_comparison_columns(
    first_statements: DataFrame, staff: DataFrame
) -> DataFrame:
    return with_branch_details(first_statements, staff, "branch_name").select(
        "branch_id", "branch_name", "fin_year", *COMPARISON_METRICS
    )


def monthly_capital_adequacy(
    statements: DataFrame, investments: DataFrame
) -> DataFrame:
    """Return the capital adequacy ratio of each branch-month with statements and investments."""
    by_month = with_statement_kpis(statements).groupBy(*BRANCH_MONTH)
    return (
        by_month.agg(
            *(first(name).alias(name) for name in ("statement_count", "month_capital"))
        )
        .join(monthly_risk(investments), BRANCH_MONTH)
        .withColumn("capital_adequate_ratio", capital_adequacy())
        .drop("month_capital")
    )


def branch_performance(
    spark: SparkSession, source: Location, gold: Location | None = None
) -> DataFrame:
    """Rebuild the gold table `tb_branch_performance` and return it."""
    mart_df = performance_mart(*read_all_typed(spark, source, *PERFORMANCE_INPUTS))
    return open_target_layer(spark, gold, "gold").store(PERFORMANCE_TABLE, mart_df)


def branch_performance_in_load_order(
    spark: SparkSession, source: Location
) -> DataFrame:
    """Build the performance mart with statements in load order, to reconcile older exports."""
    tables = read_all_typed(spark, source, *PERFORMANCE_INPUTS)
    return performance_mart(*tables, row_order=[ROW_ID])


def branch_comparison(
    spark: SparkSession, source: Location, gold: Location | None = None
) -> DataFrame:
    """Rebuild the gold table `tb_branch_comparison` and return it."""
    mart_df = build_comparison_mart(*read_all_typed(spark, source, *COMPARISON_INPUTS))
    return open_target_layer(spark, gold, "gold").store(COMPARISON_TABLE, mart_df)


def capital_adequacy_ratio(spark: SparkSession, source: Location) -> DataFrame:
    """Return the performance mart's capital adequacy ratio, with one row per branch and month."""
    return monthly_capital_adequacy(
        *read_all_typed(spark, source, STATEMENTS, INVESTMENTS)
    )
