"""Exact percentiles for groups of any size.

Spark's built-in exact percentile holds a group's distinct values in the memory of one task. This
module uses a histogram instead and distributes the cumulative count across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from branchledger.operators.slices import SlicedTable
from branchledger.sources.workspace import materialize


def with_cumulative_counts(
    histogram: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the counts `exact_percentile` needs to a table with one `count` per group and value."""
    non_null_count = when(isnotnull(value_col), col("count"))
    return (
        SlicedTable.cut(materialize(histogram), group_by, [value_col])
        .with_totals({"_in_group": non_null_count})
        .with_running_totals({"_at_most": non_null_count})
        .rows()
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least `percent`% of non-null values at or below it."""
    return F.min(when(expr(f"_at_most * 100 >= _in_group * {percent}"), col(value_col)))
