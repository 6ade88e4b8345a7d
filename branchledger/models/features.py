"""Feature expressions shared across models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

INCOME_FLOOR = 1_000


def log_income() -> Column:
    """Return log annual income, floored so that zero income is neither undefined nor an outlier."""
    return expr(f"ln(greatest(income, {INCOME_FLOOR}))")
