"""Aggregation and rounding helpers for monetary amounts. Sums treat nulls as zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint


def coalesce_zero(value: str | Column) -> Column:
    return coalesce(value, lit(0))


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def round_to_cents(amount: str | Column) -> Column:
    """Round to two decimal places to remove floating-point error from summing doubles."""
    return F.round(amount, 2)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double, round to the nearest integer with ties to even, and scale back.

    This matches the rounding of the published ratios. `bround` uses the decimal representation
    instead, so it rounds 0.575 to 0.58 whereas this returns 0.57.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Convert a name-to-expression mapping into aliased columns for `agg` or `select`."""
    return [column.alias(name) for name, column in columns.items()]
