"""Yearly comparisons of branches, divisions and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    grouping,
    row_number,
    try_divide,
    when,
)

from branchledger.functions.amounts import alias_columns, round_to_cents, total
from branchledger.functions.banking import net_promoter_score, nps_counts
from branchledger.functions.periods import BRANCH_YEAR
from branchledger.operators.dedup import last_per_key
from branchledger.operators.joins import union_by_name
from branchledger.plans.branch_months import with_branch_month
from branchledger.plans.entities import with_branch_details
from branchledger.sources.bank import read_all_typed
from branchledger.sources.layers import Location
from branchledger.tables import (
    COMPLAINTS,
    FEEDBACK,
    ROW_ID,
    STAFF,
    STATEMENTS,
    TRANSACTIONS,
)


def compare_year_end_metrics(statements: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the latest deposits and loans per branch-year, with year-over-year growth."""
    df = with_branch_month(statements, "date")
    df = df.select(*BRANCH_YEAR, "date", ROW_ID, "deposits", "loans")
    prior_year_window = (
        Window.partitionBy("branch_id").orderBy("fin_year").rangeBetween(-1, -1)
    )

    def yoy_growth(column: str) -> Column:
        return try_divide(column, first(column).over(prior_year_window)) - 1

    growth_rates = {
        "deposit_growth": yoy_growth("deposits"),
        "loan_growth": yoy_growth("loans"),
    }
    year_ends = last_per_key(df, BRANCH_YEAR, ["date", ROW_ID]).withColumns(
        growth_rates
    )
    return with_branch_details(year_ends, staff, "branch_name").select(
        "branch_id",
        "branch_name",
        "fin_year",
        "date",
        "deposits",
        "loans",
        *growth_rates,
    )


def branch_comparison_year_end(spark: SparkSession, source: Location) -> DataFrame:
    """Compare branches at year end, unlike the comparison mart, which uses the year's start."""
    return compare_year_end_metrics(*read_all_typed(spark, source, STATEMENTS, STAFF))


def roll_up_regions(statements: DataFrame, staff: DataFrame) -> DataFrame:
    """Roll up yearly metrics at each `level`: branch, division, region and bank."""
    amount_columns = (
        "net_profit",
        "interest_income",
        "interest_expense",
        "loans",
        "deposits",
    )
    sums = [total(name).alias(name) for name in amount_columns]
    branch_years = (
        with_branch_month(statements, "date").groupBy(*BRANCH_YEAR).agg(*sums)
    )

    hierarchy = ["fin_year", "region", "division", "branch_id"]
    level = (
        when(grouping("region") == 1, "bank")
        .when(grouping("division") == 1, "region")
        .when(grouping("branch_id") == 1, "division")
        .otherwise("branch")
    )
    rollup = (
        with_branch_details(branch_years, staff, "region", "division")
        .groupingSets(
            [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
        )
        .agg(level.alias("level"), count("*").alias("branch_count"), *sums)
    )
    return rollup.select(
        "fin_year",
        "level",
        "region",
        "division",
        "branch_id",
        "branch_count",
        "net_profit",
        "interest_income",
        "interest_expense",
        try_divide("loans", "deposits").alias("loan_to_deposit_ratio"),
    )


def region_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Report yearly profit and lending per branch, division and region, and for the whole bank."""
    return roll_up_regions(*read_all_typed(spark, source, STATEMENTS, STAFF))


def find_top_branches(
    statements: DataFrame, staff: DataFrame, places: int
) -> DataFrame:
    """Return the top `places` branches by profit per region and year; the lower id wins ties.

    Spark also applies the `position` limit before the shuffle, so no task sorts a whole region.
    """
    branch_years = with_branch_month(statements, "date").groupBy(*BRANCH_YEAR)
    profits = branch_years.agg(round_to_cents(total("net_profit")).alias("net_profit"))
    rank_window = Window.partitionBy("region", "fin_year").orderBy(
        desc("net_profit"), "branch_id"
    )
    return (
        with_branch_details(profits, staff, "branch_name", "region")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= places)
        .select(
            "region", "fin_year", "position", "branch_id", "branch_name", "net_profit"
        )
    )


def best_branches_by_region(
    spark: SparkSession, source: Location, places: int = 3
) -> DataFrame:
    """Report the most profitable branches per region and year (the top three by default)."""
    return find_top_branches(*read_all_typed(spark, source, STATEMENTS, STAFF), places)


def build_branch_scorecard(
    statements: DataFrame,
    transactions: DataFrame,
    feedback: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """Build one row per branch-year present in any input, using a single shuffle and no joins."""

    def select_facts(df: DataFrame, date_col: str, *columns: str) -> DataFrame:
        return with_branch_month(df, date_col).selectExpr(*BRANCH_YEAR, *columns)

    facts = union_by_name(
        [
            select_facts(statements, "date", "net_profit", "loans", "deposits"),
            select_facts(
                transactions, "transaction_date", "charges", "true AS is_transaction"
            ),
            select_facts(feedback, "response_date", "nps"),
            select_facts(complaints, "complaint_date", "true AS is_complaint"),
        ]
    )
    response_counts = nps_counts()
    metrics = {
        "net_profit": total("net_profit"),
        "loan_to_deposit_ratio": try_divide(total("loans"), total("deposits")),
        "transaction_count": count("is_transaction"),
        "charges": total("charges"),
        "response_count": response_counts["response_count"],
        "nps_score": net_promoter_score(**response_counts),
        "complaint_count": count("is_complaint"),
    }
    return facts.groupBy(*BRANCH_YEAR).agg(*alias_columns(metrics))


def branch_scorecard(spark: SparkSession, source: Location) -> DataFrame:
    """Report yearly financial, transaction, feedback and complaint metrics per branch."""
    return build_branch_scorecard(
        *read_all_typed(spark, source, STATEMENTS, TRANSACTIONS, FEEDBACK, COMPLAINTS)
    )
