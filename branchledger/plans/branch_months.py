"""Assign the rows of a dated table to a branch and financial period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchledger.functions.periods import financial_period
from branchledger.operators.joins import all_not_null


def with_branch_month(df: DataFrame, date_col: str) -> DataFrame:
    """Drop rows with a null branch or date, and add `fin_year` and `fin_month`."""
    return df.where(all_not_null(["branch_id", date_col])).withColumns(
        financial_period(date_col)
    )
