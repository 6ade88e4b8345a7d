"""Statement and performance CSV exports. Rows start with `row_no`, zero-based across all files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchledger.operators.conform import conform
from branchledger.operators.slices import with_row_number
from branchledger.plans.marts import (
    PERFORMANCE_INPUTS,
    ROW_NUMBER,
    numbered_performance,
)
from branchledger.sources.bank import read_all_typed, read_raw
from branchledger.sources.csv_folder import CsvLayer, open_export_layer
from branchledger.sources.layers import Location
from branchledger.tables import DEFAULT_RUN_TIME, ROW_ID, STATEMENTS

STATEMENTS_CSV = "statements_csv"
PERFORMANCE_CSV = "performance_csv"


def export_statements(exports: CsvLayer, statements_df: DataFrame) -> None:
    """Export the full silver statements table, numbered in source row order."""
    numbered_df = with_row_number(statements_df, [ROW_ID], ROW_NUMBER, start=0)
    exports.replace(
        STATEMENTS_CSV, numbered_df.select(ROW_NUMBER, *statements_df.columns)
    )


def export_statements_csv(
    spark: SparkSession,
    bronze: Location,
    exports: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the typed statements and return them as read back from the CSV files."""
    export_layer = open_export_layer(spark, exports)
    raw_df = read_raw(spark, bronze, STATEMENTS)
    export_statements(export_layer, conform(raw_df, STATEMENTS, run_time))
    return export_layer.read(STATEMENTS_CSV)


def export_performance_csv(
    spark: SparkSession, source: Location, exports: str | None = None
) -> DataFrame:
    """Export the full performance mart and return its key metrics as read back from the CSV files.

    Row order is defined by `row_no`, not by position in the files.
    """
    export_layer = open_export_layer(spark, exports)
    input_dfs = read_all_typed(spark, source, *PERFORMANCE_INPUTS)
    export_layer.replace(PERFORMANCE_CSV, numbered_performance(*input_dfs))
    return export_layer.read(PERFORMANCE_CSV).select(
        ROW_NUMBER,
        "branch_id",
        "date",
        "total_deposit",
        "total_loan",
        "net_interest_margin",
        "risk_weighted_asset",
        "risk_classification",
        "capital_adequate_ratio",
        "total_accounts",
    )
