"""Investment risk classification and monthly risk-weighted assets per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from branchledger.functions.amounts import alias_columns, total
from branchledger.functions.banking import risk_class, risk_weighted_asset
from branchledger.functions.periods import BRANCH_MONTH, financial_period
from branchledger.operators.joins import all_not_null
from branchledger.operators.slices import with_group_totals
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.tables import INVESTMENTS, ROW_ID

# Branch-month sums used to compute the risk-weighted asset, mapped to their source columns.
RISK_SUMS = {"amount_total": "investment_amount", "weight_total": "risk_weight_percent"}


def with_risk_class(investments: DataFrame) -> DataFrame:
    """Add each investment's financial period and `risk_classification`."""
    period = financial_period("investment_date")
    return investments.withColumns(period | {"risk_classification": risk_class()})


def aggregate_investments(investments: DataFrame) -> DataFrame:
    """Compute aggregates per branch-month that are additive across loads. Null keys are kept."""
    grouped = investments.withColumns(financial_period("investment_date")).groupBy(
        *BRANCH_MONTH
    )
    sums = {name: total(column) for name, column in RISK_SUMS.items()}
    return grouped.agg(count("*").alias("investment_count"), *alias_columns(sums))


def with_risk_weighted_asset(sums: DataFrame) -> DataFrame:
    """Add `risk_weighted_asset` from the `RISK_SUMS` columns, or null if branch or date is null."""
    rwa = risk_weighted_asset(col("amount_total"), col("weight_total"))
    return sums.withColumn("risk_weighted_asset", when(all_not_null(BRANCH_MONTH), rwa))


def monthly_risk(investments: DataFrame) -> DataFrame:
    """Return `investment_count` and `risk_weighted_asset` per branch-month. Null keys are kept."""
    return with_risk_weighted_asset(aggregate_investments(investments)).drop(*RISK_SUMS)


def with_risk_scores(investments: DataFrame) -> DataFrame:
    """Add each investment's period, risk class and branch-month risk-weighted asset."""
    sums = {name: col(column) for name, column in RISK_SUMS.items()}
    summed = with_group_totals(with_risk_class(investments), BRANCH_MONTH, ROW_ID, sums)
    return with_risk_weighted_asset(summed).drop(*RISK_SUMS)


def risk_scored(spark: SparkSession, source: Location) -> DataFrame:
    """Return every investment with its risk class and branch-month risk-weighted asset."""
    return with_risk_scores(read_typed(spark, source, INVESTMENTS)).select(
        ROW_ID,
        "branch_id",
        "investment_date",
        "investment_amount",
        "risk_weight_percent",
        "fin_year",
        "fin_month",
        "risk_weighted_asset",
        "risk_classification",
    )
