"""First daily stage: validate, cast and timestamp the bronze tables, then overwrite silver."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchledger.jobs.exports import export_statements
from branchledger.jobs.warehouse import Warehouse
from branchledger.operators.conform import (
    InvalidNumbersError,
    NumericValidationResult,
    validate_numbers,
    conform,
    conform_and_validate,
)
from branchledger.operators.joins import union_by_name
from branchledger.operators.profile import profile_columns
from branchledger.parallel import map_concurrently
from branchledger.sources.bank import read_all_raw
from branchledger.sources.layers import Layer, Location
from branchledger.tables import (
    ACCOUNTS,
    COMPLAINTS,
    DAILY_TABLES,
    DEFAULT_RUN_TIME,
    FEEDBACK,
    INVESTMENTS,
    STAFF,
    STATEMENTS,
    TRANSACTIONS,
    TableSpec,
)

log = logging.getLogger(__name__)


def load_silver(
    raw_tables: Mapping[TableSpec, DataFrame],
    silver: Layer,
    run_time: datetime,
    on_written: Callable[[str], None] = lambda table: None,
    expect_sound: bool = False,
) -> list[NumericValidationResult]:
    """Overwrite all of the given tables in silver, or none of them if any fails validation.

    Spark would only detect an invalid number mid-write, after other tables had been overwritten.
    All columns and numeric values are therefore validated up front, raising `MissingColumnsError`
    or `InvalidNumbersError`. `on_written` is called after each table is written, while other
    writes may still be running. Returns the validation results, which include the row counts.

    Rows that overwrite an existing table are always materialized first. With `expect_sound`, they
    are validated in that same scan, which avoids a second read but makes a validation failure more
    expensive.
    """
    conformed_dfs = {
        spec.name: conform(raw_df, spec, run_time)
        for spec, raw_df in raw_tables.items()
    }
    materialized_dfs: dict[str, DataFrame] = {}

    def validate_table(spec: TableSpec) -> NumericValidationResult:
        if expect_sound and silver.has_finished_files(spec.name):
            materialized_dfs[spec.name], result = conform_and_validate(
                raw_tables[spec], spec, run_time
            )
            return result
        return validate_numbers(raw_tables[spec], spec)

    results = list(map_concurrently(silver.spark, validate_table, raw_tables).values())
    if any(result.bad_rows for result in results):
        raise InvalidNumbersError(results)

    def write_table(table: str) -> None:
        if table in materialized_dfs:
            silver.copy_over(table, materialized_dfs.pop(table))
        else:
            silver.replace(table, conformed_dfs[table])
        on_written(table)

    map_concurrently(silver.spark, write_table, conformed_dfs)
    for result in results:
        log.info("silver %s: %d rows", result.table, result.row_count)
    return results


def refresh_silver_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec], run_time: datetime
) -> None:
    """Load the given tables from bronze into silver."""
    raw_tables = read_all_raw(warehouse.spark, warehouse.bronze, *specs)
    load_silver(raw_tables, warehouse.silver, run_time, expect_sound=True)


def bronze_to_silver(warehouse: Warehouse, run_time: datetime) -> None:
    """Overwrite all eight silver tables and the CSV export of the statements."""

    def export_if_statements(table: str) -> None:
        if table == STATEMENTS.name:
            export_statements(warehouse.exports, warehouse.silver.read(table))

    raw_tables = read_all_raw(warehouse.spark, warehouse.bronze, *DAILY_TABLES)
    load_silver(
        raw_tables,
        warehouse.silver,
        run_time,
        on_written=export_if_statements,
        expect_sound=True,
    )


def profile_silver(warehouse: Warehouse) -> DataFrame:
    """Return the data type, row count, null count and control total of every silver column."""
    metrics = ["data_type", "row_count", "null_count", "control_total"]
    return union_by_name(
        profile_columns(
            warehouse.silver.stored_name(spec.name), df, metrics, spec.numbers
        )
        for spec, df in read_all_raw(
            warehouse.spark, warehouse.silver, *DAILY_TABLES
        ).items()
    )


def run_silver_stage(
    spark: SparkSession,
    bronze: Location,
    run_time: datetime = DEFAULT_RUN_TIME,
    **locations,
) -> DataFrame:
    """Run the silver stage and profile its output. `locations` are passed to `Warehouse.open`."""
    warehouse = Warehouse.open(spark, bronze, **locations)
    bronze_to_silver(warehouse, run_time)
    return profile_silver(warehouse)


def refresh_one_table(
    spark: SparkSession,
    bronze: Location,
    spec: TableSpec,
    silver: Location | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load one table from bronze into silver and return the stored table."""
    warehouse = Warehouse.open(spark, bronze, silver)
    refresh_silver_tables(warehouse, [spec], run_time)
    return warehouse.silver.read(spec.name)


def silver_staff(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the employee and branch table, adding only the audit timestamp."""
    return refresh_one_table(spark, bronze, STAFF, **options)


def silver_accounts(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the customer accounts, dropping the source system's audit columns."""
    return refresh_one_table(spark, bronze, ACCOUNTS, **options)


def silver_statements(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the branch statements, casting the date and eight amount columns."""
    return refresh_one_table(spark, bronze, STATEMENTS, **options)


def silver_investments(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the investments, casting the date, amount and risk weight."""
    return refresh_one_table(spark, bronze, INVESTMENTS, **options)


def silver_transactions(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the transactions. Reloaded and corrected rows are not deduplicated."""
    return refresh_one_table(spark, bronze, TRANSACTIONS, **options)


def silver_feedback(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the customer feedback. Sentinel values for skipped questions are preserved."""
    return refresh_one_table(spark, bronze, FEEDBACK, **options)


def silver_complaints(spark: SparkSession, bronze: Location, **options) -> DataFrame:
    """Refresh the complaints. Implausible resolution times are not filtered out."""
    return refresh_one_table(spark, bronze, COMPLAINTS, **options)
