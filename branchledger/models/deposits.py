"""Forecast deposits with a linear trend fitted per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
)

from branchledger.functions.periods import BRANCH_MONTH, month_number
from branchledger.operators.dedup import last_per_key
from branchledger.plans.branch_months import with_branch_month
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.tables import ROW_ID, STATEMENTS

MIN_MONTHS = 12


def forecast_deposits(
    statements_df: DataFrame, first_year: int, last_year: int, months_ahead: int
) -> DataFrame:
    """Fit a least-squares trend per branch over the given years and extrapolate `months_ahead`.

    Each month uses its latest statement with non-null deposits. Missing months are skipped, and
    branches with fewer than `MIN_MONTHS` months of history get no forecast.
    """
    history_df = (
        with_branch_month(statements_df, "date")
        .where(isnotnull("deposits") & col("fin_year").between(first_year, last_year))
        .select(*BRANCH_MONTH, "date", ROW_ID, "deposits")
    )
    # The first forecast month has offset 0, so the intercept is that month's forecast.
    month_offset = month_number() - (last_year + 1) * 12
    trends_df = (
        last_per_key(history_df, BRANCH_MONTH, ["date", ROW_ID])
        .groupBy("branch_id")
        .agg(
            count("*").cast("int").alias("months_used"),
            regr_slope("deposits", month_offset).alias("monthly_trend"),
            regr_intercept("deposits", month_offset).alias("intercept"),
        )
        .where(col("months_used") >= MIN_MONTHS)
    )
    return trends_df.withColumn(
        "ahead", explode(lit(list(range(months_ahead))))
    ).selectExpr(
        "branch_id",
        f"int({last_year + 1} + ahead DIV 12) AS fin_year",
        "ahead % 12 + 1 AS fin_month",
        "months_used",
        "monthly_trend",
        "intercept + monthly_trend * ahead AS forecast_deposits",
    )


def deposit_forecast(
    spark: SparkSession,
    source: Location,
    first_year: int = 2019,
    last_year: int = 2023,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast each branch's monthly deposits, by default for the quarter after `last_year`.

    The year range excludes placeholder dates from the history.
    """
    statements_df = read_typed(spark, source, STATEMENTS)
    return forecast_deposits(statements_df, first_year, last_year, months_ahead)
