"""Calendar-based statement metrics, computed within each branch.

These are the counterparts of the row-based published metrics in `plans.statements`. Every window
partition holds at most one branch's months, so two-digit years limit it to 1,200 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lead, lit, struct, trunc

from branchledger.functions.amounts import total
from branchledger.functions.periods import BRANCH_MONTH, month_number
from branchledger.operators.joins import all_not_null
from branchledger.plans.branch_months import with_branch_month
from branchledger.plans.statements import MEASURES
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.tables import STATEMENTS


def aggregate_by_month(
    statements: DataFrame, columns: Sequence[str] = STATEMENTS.money
) -> DataFrame:
    """Compute `statement_count` and the sum of each given column per branch-month."""
    grouped = with_branch_month(statements, "date").groupBy(*BRANCH_MONTH)
    sums = (total(name).alias(name) for name in columns)
    return grouped.agg(count("*").alias("statement_count"), *sums)


def branch_month_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Report statement totals per branch and month."""
    return aggregate_by_month(read_typed(spark, source, STATEMENTS))


def compute_calendar_metrics(
    statements: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute monthly, year-to-date and three prior-period totals per branch-month and measure.

    A prior-period total is null if the branch has no statement in that period.
    """
    month_window = Window.partitionBy("branch_id").orderBy("month_number")
    prior_month_window = month_window.rangeBetween(-1, -1)
    same_month_last_year_window = month_window.rangeBetween(-12, -12)
    ytd_window = Window.partitionBy("branch_id", "fin_year").orderBy("fin_month")
    prior_year_window = (
        Window.partitionBy("branch_id").orderBy("fin_year").rangeBetween(-1, -1)
    )
    # Explode measures into rows only after the shuffle, so each month is shuffled as a single row.
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("month_total"),
            F.sum(name).over(ytd_window).alias("year_to_date"),
            F.sum(name).over(prior_month_window).alias("previous_month"),
            F.sum(name).over(same_month_last_year_window).alias("same_month_last_year"),
            F.sum(name).over(prior_year_window).alias("previous_year"),
        )
        for name in columns
    ]
    return (
        aggregate_by_month(statements, columns)
        .withColumn("month_number", month_number())
        .withColumn("measures", array(*measure_structs))
        .select(*BRANCH_MONTH, inline("measures"))
    )


def calendar_period_metrics(spark: SparkSession, source: Location) -> DataFrame:
    """Report calendar month, year-to-date and prior-period totals for all published measures."""
    columns = [measure.column for measure in MEASURES]
    return compute_calendar_metrics(read_typed(spark, source, STATEMENTS), columns)


def find_gaps(statements: DataFrame) -> DataFrame:
    """Find each range of consecutive missing months between a branch's reported months."""
    reported_months = (
        statements.where(all_not_null(["branch_id", "date"]))
        .select("branch_id", trunc("date", "month").alias("month"))
        .distinct()
    )
    next_reported_month = lead("month").over(
        Window.partitionBy("branch_id").orderBy("month")
    )
    gaps = reported_months.withColumn("following", next_reported_month).selectExpr(
        "branch_id",
        "add_months(month, 1) AS first_missing",
        "add_months(following, -1) AS last_missing",
        "cast(months_between(following, month) AS int) - 1 AS months_missing",
    )
    return gaps.where("months_missing > 0")


def statement_gaps(spark: SparkSession, source: Location) -> DataFrame:
    """Report each branch's missing months, which misalign the mart's prior-period metrics."""
    return find_gaps(read_typed(spark, source, STATEMENTS))
