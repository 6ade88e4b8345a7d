"""Column profiling metrics for stored tables, used to reconcile a run against its source."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from branchledger.functions.parsing import quoted, text_literal


def profile_columns(
    table_name: str,
    df: DataFrame,
    metrics: Sequence[str],
    amounts: Collection[str] = (),
) -> DataFrame:
    """Profile a table in a single scan, returning one row per column.

    Each row has `table_name`, `column_name` and the requested `metrics`: any of `data_type`,
    `row_count`, `null_count`, `control_total` (the sum of absolute values, for the columns in
    `amounts`) and `text_length` (the total character count of a string column).
    """

    def build_profile_sql(name: str, data_type: str) -> str:
        column = quoted(name)
        control_total = f"coalesce(sum(abs(cast({column} AS double))), 0)"
        text_length = f"coalesce(sum(char_length({column})), 0)"
        metric_sql = {
            "column_name": text_literal(name),
            "data_type": text_literal(data_type),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "control_total": (
                control_total if name in amounts else "cast(NULL AS double)"
            ),
            "text_length": (
                text_length if data_type == "string" else "cast(NULL AS bigint)"
            ),
        }
        return f"struct({', '.join(f'{metric_sql[key]} AS {key}' for key in ('column_name', *metrics))})"

    profiles = expr(
        f"array({', '.join(build_profile_sql(*column) for column in df.dtypes)})"
    )
    return df.agg(profiles.alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )
