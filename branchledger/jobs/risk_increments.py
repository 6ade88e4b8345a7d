"""Incrementally update the monthly risk-weighted asset table from newly loaded investments.

The metric is a product of two sums, so it is not additive across loads. The table therefore also
stores the sums, and the metric is recomputed for the months affected by each load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from branchledger.functions.periods import BRANCH_MONTH, YEAR_MONTH, to_timestamp_ntz
from branchledger.plans.branch_months import with_branch_month
from branchledger.plans.risk import (
    RISK_SUMS,
    aggregate_investments,
    with_risk_weighted_asset,
)
from branchledger.sources.bank import read_typed
from branchledger.sources.keyed_table import KeyedTable
from branchledger.sources.layers import Location
from branchledger.sources.workspace import new_scratch_path
from branchledger.tables import INVESTMENTS, LOADED_AT


def open_monthly_risk(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, BRANCH_MONTH, periods=YEAR_MONTH)


def load_new_investments(
    table: KeyedTable, investments_df: DataFrame, loaded_before: datetime | None = None
) -> None:
    """Merge in the investments loaded after the table's watermark, regardless of their month.

    The watermark (the latest `loaded_at`) is committed together with the rows, so a load is
    idempotent and safe to interrupt. Rows that share a `loaded_at` must become visible in the
    source atomically.
    """
    new_df = investments_df
    if loaded_before is not None:
        new_df = new_df.where(col(LOADED_AT) < to_timestamp_ntz(loaded_before))
    if watermark := table.progress().get("loaded_through"):
        new_df = new_df.where(
            col(LOADED_AT) > to_timestamp_ntz(datetime.fromisoformat(watermark))
        )

    new_watermark = new_df.agg(F.max(LOADED_AT).cast("string")).first()[0]
    if new_watermark is None and table.version():
        return
    # Cap the batch at the new watermark, so rows arriving mid-run are left for the next load.
    new_df = new_df.where(col(LOADED_AT) <= lit(new_watermark).cast("timestamp_ntz"))
    sums_df = aggregate_investments(with_branch_month(new_df, "investment_date"))
    table.add(
        sums_df, {"loaded_through": new_watermark}, derive=with_risk_weighted_asset
    )


def risk_incremental_refresh(
    spark: SparkSession,
    source: Location,
    root: str | None = None,
    initial_load_cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Refresh the table incrementally and return it with the action applied to each branch-month.

    A missing table is first initialized with the rows loaded before `initial_load_cutoff`.
    """
    table = open_monthly_risk(spark, root or new_scratch_path(spark, "monthly-risk"))
    investments_df = read_typed(spark, source, INVESTMENTS)
    if not table.version():
        load_new_investments(table, investments_df, initial_load_cutoff)
    previous_version = table.version()
    load_new_investments(table, investments_df)
    return table.read_with_actions(since=previous_version).drop(*RISK_SUMS)
