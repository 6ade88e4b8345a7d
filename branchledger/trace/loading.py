"""Lineage views of the bronze-to-silver load: cast results and added or dropped columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from branchledger.functions.parsing import read_date
from branchledger.functions.periods import financial_period
from branchledger.operators.conform import (
    get_column_parsers,
    with_audit_timestamp,
    drop_excluded_columns,
)
from branchledger.operators.joins import union_by_name
from branchledger.sources.bank import read_all_raw, read_raw, read_typed
from branchledger.sources.layers import Location, open_layer
from branchledger.tables import (
    ACCOUNTS,
    DEFAULT_RUN_TIME,
    FACT_TABLES,
    INVESTMENTS,
    LOADED_AT,
    ROW_ID,
    STATEMENTS,
)


def read_stored_table(
    spark: SparkSession, layer: Location, table: str = STATEMENTS.name
) -> DataFrame:
    """Read a table from a layer without applying any transformations."""
    return open_layer(spark, layer).read(table)


def date_cast_results(spark: SparkSession, bronze: Location) -> DataFrame:
    """Return each distinct raw date value with its parsed date, if any, and row count."""
    return _summarize_cast_results(spark, bronze, "date")


def money_cast_results(spark: SparkSession, bronze: Location) -> DataFrame:
    """Return each distinct raw monetary value with its parsed amount and row count."""
    return _summarize_cast_results(spark, bronze, "double")


def integer_cast_results(spark: SparkSession, bronze: Location) -> DataFrame:
    """Return each distinct raw integer value with its parsed number and row count."""
    return _summarize_cast_results(spark, bronze, "bigint")


def _summarize_cast_results(
    spark: SparkSession, bronze: Location, target_type: str
) -> DataFrame:
    unpivoted_dfs = []
    for spec, raw_df in read_all_raw(spark, bronze, ACCOUNTS, *FACT_TABLES).items():
        struct_exprs = [
            f"struct('{name}' AS column_name, string({name}) AS text, "
            f"{parser.strict(spec.name)} AS value)"
            for name, parser in get_column_parsers(raw_df, spec).items()
            if parser.target_type == target_type
        ]
        if struct_exprs:
            unpivot_expr = f"inline(array({', '.join(struct_exprs)}))"
            unpivoted_dfs.append(
                raw_df.selectExpr(f"'{spec.name}' AS table_name", unpivot_expr)
            )
    by_value = union_by_name(unpivoted_dfs).groupBy(
        "table_name", "column_name", "text", "value"
    )
    return by_value.agg(count("*").alias("row_count"))


def rows_per_period(spark: SparkSession, bronze: Location) -> DataFrame:
    """Count rows per date column and financial month. Useful for spotting placeholder dates."""
    dates_df = date_cast_results(spark, bronze).withColumns(financial_period("value"))
    by_month = dates_df.groupBy("table_name", "column_name", "fin_year", "fin_month")
    return by_month.agg(F.sum("row_count").alias("row_count"))


def investment_days(spark: SparkSession, source: Location) -> DataFrame:
    """Return each investment's event date, load date and delay in days, from the typed columns."""
    typed_df = read_typed(spark, source, INVESTMENTS)
    return typed_df.selectExpr(
        ROW_ID,
        f"{read_date(typed_df.schema['investment_date']).value} AS invested_on",
        f"{read_date(typed_df.schema[LOADED_AT]).value} AS loaded_on",
    ).withColumn("days_late", datediff("loaded_on", "invested_on"))


def retained_account_columns(spark: SparkSession, bronze: Location) -> DataFrame:
    """Return the raw values of the account columns that are retained in silver."""
    return drop_excluded_columns(read_raw(spark, bronze, ACCOUNTS), ACCOUNTS)


def load_and_audit_timestamps(spark: SparkSession, bronze: Location) -> DataFrame:
    """Return each statement's load time and audit timestamp, which is set per run, not per row."""
    load_times_df = read_raw(spark, bronze, STATEMENTS).select(
        ROW_ID, "branch_id", LOADED_AT
    )
    return with_audit_timestamp(load_times_df, DEFAULT_RUN_TIME)
