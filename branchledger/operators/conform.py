"""Validate and cast raw tables and add audit columns, without shuffling rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    localtimestamp,
    monotonically_increasing_id,
    when,
)

from branchledger.functions.parsing import (
    ColumnParser,
    quoted,
    read_date,
    read_integer,
    read_money,
)
from branchledger.functions.periods import to_timestamp_ntz
from branchledger.sources.workspace import materialize
from branchledger.tables import ROW_ID, AUDIT_TIMESTAMP, TableSpec


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a job needs to cast or drop."""


@dataclass(frozen=True)
class NumericValidationResult:
    """Result of validating the numeric columns of one table."""

    table: str
    row_count: int
    bad_rows: int = 0
    first_bad_row_id: int | None = None
    bad_values: dict[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        columns = ", ".join(
            f"{name}: {count}" for name, count in self.bad_values.items()
        )
        return (
            f"{self.table} has bad numbers in {self.bad_rows} rows ({columns}), "
            f"first in row {self.first_bad_row_id}"
        )


class InvalidNumbersError(ValueError):
    """Raised when tables fail numeric validation. `checks` also includes the tables that passed."""

    def __init__(self, checks: Iterable[NumericValidationResult]):
        self.checks = list(checks)
        super().__init__(
            "; ".join(str(check) for check in self.checks if check.bad_rows)
        )


def require_columns(df: DataFrame, table: str, required_columns: Iterable[str]) -> None:
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")


def get_column_parsers(raw_df: DataFrame, spec: TableSpec) -> dict[str, ColumnParser]:
    """Return a parser for each typed column in `spec`. Names are case-insensitive, as in Spark."""
    require_columns(raw_df, spec.name, spec.dates + spec.numbers)
    fields = {column.name.lower(): column for column in raw_df.schema}
    parser_factories = (
        (spec.dates, read_date),
        (spec.money, read_money),
        (spec.integers, read_integer),
    )
    return {
        name: factory(fields[name.lower()])
        for names, factory in parser_factories
        for name in names
    }


def cast_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns in `spec`. Invalid dates become null and invalid numbers fail the query."""
    cast_exprs = {
        name: expr(parser.strict(spec.name))
        for name, parser in get_column_parsers(raw_df, spec).items()
    }
    return raw_df.withColumns(cast_exprs) if cast_exprs else raw_df


def has_row_id(df: DataFrame) -> bool:
    return ROW_ID in (name.lower() for name in df.columns)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a monotonically increasing row id in read order, unless the table already has one."""
    return (
        df if has_row_id(df) else df.withColumn(ROW_ID, monotonically_increasing_id())
    )


def with_audit_timestamp(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Add the audit timestamp: `run_time` if given, else the query or micro-batch start time."""
    return df.withColumn(
        AUDIT_TIMESTAMP, to_timestamp_ntz(run_time) if run_time else localtimestamp()
    )


def drop_excluded_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop the columns excluded from silver. Raise if any are missing, as that is schema drift."""
    require_columns(df, spec.name, spec.dropped)
    return df.drop(*spec.dropped)


def conform(raw_df: DataFrame, spec: TableSpec, run_time: datetime | None) -> DataFrame:
    """Conform a batch or streaming bronze DataFrame to its silver schema."""
    typed_df = drop_excluded_columns(cast_columns(raw_df, spec), spec)
    return (
        with_audit_timestamp(with_row_id(typed_df), run_time)
        if spec.stamped
        else typed_df
    )


def has_invalid_number(raw_df: DataFrame, spec: TableSpec) -> Column:
    parsers = get_column_parsers(raw_df, spec)
    return expr(_any_of(parsers[name].is_rejected for name in spec.numbers))


def invalid_number_columns(raw_df: DataFrame, spec: TableSpec) -> Column:
    """Return an array column naming each row's columns that contain an invalid number."""
    parsers = get_column_parsers(raw_df, spec)
    names = (when(expr(parsers[name].is_rejected), name) for name in spec.numbers)
    return array_compact(array(*names))


def validate_numbers(raw_df: DataFrame, spec: TableSpec) -> NumericValidationResult:
    """Count a table's invalid numbers in a single scan of its numeric columns."""
    flagged_df, metric_exprs = _flag_invalid_numbers(raw_df, spec)
    [metrics] = flagged_df.select(*metric_exprs).collect()
    return _build_validation_result(spec, metrics)


def conform_and_validate(
    raw_df: DataFrame, spec: TableSpec, run_time: datetime
) -> tuple[DataFrame, NumericValidationResult]:
    """Conform a table, materialise it to shared storage and validate its numbers in one scan.

    Invalid numbers are counted instead of failing the scan, so the returned DataFrame is only
    correct if the validation result reports none.
    """
    parsers = get_column_parsers(raw_df, spec)
    flagged_df, metric_exprs = _flag_invalid_numbers(raw_df, spec)
    # Observe by name, because a session that has used an `Observation` cannot be serialised,
    # which MLlib models require.
    observed_df = flagged_df.observe(spec.name, *metric_exprs).select(
        *map(quoted, raw_df.columns)
    )
    parsed_df = observed_df.withColumns(
        {name: expr(parsers[name].value) for name in spec.numbers}
    )
    conformed_df = conform(parsed_df, replace(spec, money=(), integers=()), run_time)
    materialized_df = materialize(conformed_df)
    metrics = conformed_df._jdf.queryExecution().observedMetrics().apply(spec.name)
    return materialized_df, _build_validation_result(
        spec, [metrics.get(i) for i in range(len(metric_exprs))]
    )


def _flag_invalid_numbers(
    raw_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, list[Column]]:
    """Return the rows flagged per numeric column, and aggregates for `_build_validation_result`."""
    parsers = get_column_parsers(raw_df, spec)
    flags = {f"_bad_{name}": expr(parsers[name].is_rejected) for name in spec.numbers}
    is_invalid = _any_of(map(quoted, flags))
    metric_exprs = [
        "count(*)",
        f"count_if({is_invalid})",
        f"min(if({is_invalid}, {ROW_ID}, NULL))",
        *(f"count_if({quoted(flag)})" for flag in flags),
    ]
    return with_row_id(raw_df).withColumns(flags), list(map(expr, metric_exprs))


def _build_validation_result(
    spec: TableSpec, metrics: Sequence
) -> NumericValidationResult:
    row_count, bad_rows, first_bad_row_id, *counts = metrics
    bad_values = {name: count for name, count in zip(spec.numbers, counts) if count}
    return NumericValidationResult(
        spec.name, row_count, bad_rows, first_bad_row_id, bad_values
    )


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"
