"""Lineage views showing how source rows are deduplicated, joined and counted for gold tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from branchledger.functions.periods import BRANCH_MONTH, financial_period
from branchledger.jobs.raw import RAW_BRANCH, build_raw_entity_table
from branchledger.plans import marts
from branchledger.plans.accounts import (
    ACCOUNT_COUNT_COLUMNS,
    account_totals,
    accounts_enriched,
    branch_account_totals,
    count_by_branch,
    customer_homes,
    with_home_branch,
)
from branchledger.plans.entities import CUSTOMER, EMPLOYEE, build_entity_table
from branchledger.sources.bank import read_all_typed, read_raw
from branchledger.sources.layers import Location
from branchledger.tables import (
    ACCOUNTS,
    INVESTMENTS,
    ROW_ID,
    STAFF,
    AUDIT_TIMESTAMP,
    STATEMENTS,
)


def customer_candidates(spark: SparkSession, source: Location) -> DataFrame:
    """Return the customer columns of every account row, before deduplication into `tb_customer`."""
    columns = [name for name in CUSTOMER.columns if name != AUDIT_TIMESTAMP]
    return read_raw(spark, source, ACCOUNTS).select(ROW_ID, *columns)


def deduplicated_customer_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Return the source row `tb_customer` retains per customer, which sets their home branch."""
    candidates_df = customer_candidates(spark, source).withColumn(
        "kept_row_id", col(ROW_ID)
    )
    trace_spec = replace(CUSTOMER, columns=("customer_id", "branch_id", "kept_row_id"))
    return build_entity_table(trace_spec, candidates_df)


def employees_in_stored_order(spark: SparkSession, source: Location) -> DataFrame:
    """Return the source rows of `tb_employee` in its sort order: ids as strings, nulls last."""
    trace_spec = replace(EMPLOYEE, columns=("employee_id", "branch_id", ROW_ID))
    return build_entity_table(trace_spec, read_raw(spark, source, STAFF))


def untyped_branch_ids(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ids in the raw branch table, whose other columns come from an arbitrary row."""
    return build_raw_entity_table(RAW_BRANCH, read_raw(spark, source, STAFF)).select(
        RAW_BRANCH.key
    )


def account_home_branches(spark: SparkSession, source: Location) -> DataFrame:
    """Return each account row's source branch and the home branch it is attributed to."""
    accounts_df = read_raw(spark, source, ACCOUNTS)
    projected_df = accounts_df.selectExpr(
        ROW_ID, "account_id", "customer_id", "branch_id AS named_branch_id"
    )
    return with_home_branch(projected_df, accounts_df)


def counted_accounts(spark: SparkSession, source: Location) -> DataFrame:
    """Return the rows counted in each branch's `total_accounts`, including historical versions."""
    accounts_df = accounts_enriched(spark, source)
    return accounts_df.select(
        "branch_id", "total_accounts", "account_id", "customer_id", "status"
    )


def home_branch_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Return the account row count and customer count per home branch."""
    return count_by_branch(customer_homes(read_raw(spark, source, ACCOUNTS)))


def running_account_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each branch's account count and its running total, `current_total_accounts`."""
    return branch_account_totals(spark, source).drop("previous_month_accounts")


def lagged_account_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Return the running total and `previous_month_accounts`, which lags it by one branch."""
    return branch_account_totals(spark, source).drop("total_accounts")


def paired_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Join statements to investments by branch-month, including branches without accounts."""
    tables = read_all_typed(spark, source, STATEMENTS, INVESTMENTS)
    join_inputs = [
        df.withColumns(financial_period(date_column)).select(*BRANCH_MONTH, ROW_ID)
        for df, date_column in zip(tables, ("date", "investment_date"))
    ]
    return marts.join_by_branch_month(*join_inputs)


def repeated_account_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Count the mart rows that repeat each branch's account counts, making them non-additive."""
    statements_df, investments_df, accounts_df = read_all_typed(
        spark, source, *marts.PERFORMANCE_INPUTS
    )
    summary_df = marts.summarize_branch_months(statements_df, investments_df)
    monthly_df = marts.get_mart_months(summary_df, account_totals(accounts_df))
    return monthly_df.groupBy("branch_id", *ACCOUNT_COUNT_COLUMNS).agg(
        F.sum("mart_rows").alias("mart_rows")
    )


def compared_statements(spark: SparkSession, source: Location) -> DataFrame:
    """Return the statement that represents each branch-year in the comparison mart."""
    first_statements_df = marts.get_first_statements_per_year(
        *read_all_typed(spark, source, *marts.PERFORMANCE_INPUTS)
    )
    return first_statements_df.select("branch_id", "fin_year", "date", ROW_ID)


def compared_branches(spark: SparkSession, source: Location) -> DataFrame:
    """Return each branch in the comparison mart with its name, if matched, and its year count."""
    mart_df = marts.build_comparison_mart(
        *read_all_typed(spark, source, *marts.COMPARISON_INPUTS)
    )
    return mart_df.groupBy("branch_id", "branch_name").agg(
        count("*").alias("year_count")
    )
