"""Financial periods. The bank's financial year is the calendar year."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, month, year

YEAR_MONTH = ["fin_year", "fin_month"]
BRANCH_YEAR = ["branch_id", "fin_year"]
BRANCH_MONTH = ["branch_id", "fin_year", "fin_month"]


def financial_period(date: str | Column) -> dict[str, Column]:
    """Derive the `fin_year` and `fin_month` columns from a date."""
    return {"fin_year": year(date), "fin_month": month(date)}


def month_number() -> Column:
    """Combine `fin_year` and `fin_month` into a month index that is consecutive across years."""
    return expr("fin_year * 12 + fin_month - 1")


def to_timestamp_ntz(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the system and session time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
