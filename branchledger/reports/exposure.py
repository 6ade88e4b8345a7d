"""Risk and capital reports that weight each investment individually, unlike published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from branchledger.functions.amounts import coalesce_zero, total
from branchledger.functions.banking import capital, risk_class, weighted_exposure
from branchledger.functions.periods import BRANCH_MONTH
from branchledger.plans.branch_months import with_branch_month
from branchledger.sources.bank import read_all_typed, read_typed
from branchledger.sources.layers import Location
from branchledger.tables import INVESTMENTS, STATEMENTS


def compute_exposure_by_class(investments: DataFrame) -> DataFrame:
    """Compute exposure, weighted exposure and weighted share per branch-month and risk class."""
    exposures = (
        with_branch_month(investments, "investment_date")
        .groupBy(*BRANCH_MONTH, risk_class().alias("risk_classification"))
        .agg(
            count("*").alias("investment_count"),
            total("investment_amount").alias("exposure"),
            weighted_exposure().alias("weighted_exposure"),
        )
    )
    month_total = F.sum("weighted_exposure").over(Window.partitionBy(*BRANCH_MONTH))
    return exposures.withColumn(
        "weighted_share", try_divide("weighted_exposure", month_total)
    )


def risk_exposure_by_class(spark: SparkSession, source: Location) -> DataFrame:
    """Report each branch's monthly exposure by risk class."""
    return compute_exposure_by_class(read_typed(spark, source, INVESTMENTS))


def compute_monthly_capital_ratio(
    statements: DataFrame, investments: DataFrame
) -> DataFrame:
    """Compute capital, weighted exposure and their ratio for each branch-month with a statement."""
    statement_groups = with_branch_month(statements, "date").groupBy(*BRANCH_MONTH)
    investment_groups = with_branch_month(investments, "investment_date").groupBy(
        *BRANCH_MONTH
    )
    return (
        statement_groups.agg(F.sum(capital()).alias("capital"))
        .join(
            investment_groups.agg(weighted_exposure().alias("weighted_exposure")),
            BRANCH_MONTH,
            "left",
        )
        .withColumn("weighted_exposure", coalesce_zero("weighted_exposure"))
        .withColumn("capital_ratio", try_divide("capital", "weighted_exposure"))
    )


def capital_adequacy_own_month(spark: SparkSession, source: Location) -> DataFrame:
    """Report capital adequacy from each month's own profit and cash, counting each row once."""
    return compute_monthly_capital_ratio(
        *read_all_typed(spark, source, STATEMENTS, INVESTMENTS)
    )
