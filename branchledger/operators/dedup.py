"""Deduplicate a DataFrame to one complete row per key.

These functions use aggregations, so each task pre-aggregates its own rows. Even a skewed key that
holds a third of the table shuffles only one row per task. Null is treated as a regular key value.
Select the columns you need beforehand, because every column of the retained row is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from branchledger.tables import ROW_ID


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, keys, order_by, max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_row")
    )
    return deduped_df.select(*keys, "_row.*").select(*df.columns)
