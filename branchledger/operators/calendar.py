"""Fill date gaps in sparse daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from branchledger.functions.amounts import total
from branchledger.operators.joins import union_by_name
from branchledger.sources.workspace import materialize


def get_calendar_bounds(calendar_df: DataFrame) -> tuple[Column, Column]:
    """Return the calendar's minimum and maximum `date` as literals, both null if it is empty."""
    start_date, end_date = calendar_df.agg(F.min("date"), F.max("date")).first()
    return lit(start_date).cast("date"), lit(end_date).cast("date")


def fill_missing_dates(
    daily_df: DataFrame,
    series_keys: Sequence[str],
    start_date: Column,
    end_date: Column,
) -> DataFrame:
    """Ensure that each series has a row for every `date` from `start_date` to `end_date`.

    All columns other than `series_keys` and `date` are measures, which are 0 on the added dates.
    """
    daily_df = materialize(daily_df)
    measures = [name for name in daily_df.columns if name not in (*series_keys, "date")]
    date_spine_df = (
        daily_df.select(*series_keys)
        .distinct()
        .withColumn("date", explode(sequence(start_date, end_date)))
    )
    grouped = union_by_name([daily_df, date_spine_df]).groupBy(*series_keys, "date")
    return grouped.agg(*(total(name).alias(name) for name in measures))
