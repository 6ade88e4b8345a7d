"""Account reports. Those based on an account's latest record require the bronze table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    struct,
)

from branchledger.functions.amounts import (
    alias_columns,
    coalesce_zero,
    round_to_cents,
    total,
)
from branchledger.functions.banking import has_status
from branchledger.operators.dedup import first_per_key, last_per_key
from branchledger.operators.joins import all_not_null, null_safe_join
from branchledger.operators.quantiles import exact_percentile, with_cumulative_counts
from branchledger.operators.slices import SlicedTable
from branchledger.plans.accounts import with_home_branch, with_opening_period
from branchledger.plans.entities import get_current_accounts, with_change_time
from branchledger.sources.bank import read_all_typed, read_typed
from branchledger.sources.layers import Location, open_target_layer
from branchledger.sources.workspace import materialize
from branchledger.tables import ACCOUNTS, DEFAULT_RUN_TIME, ROW_ID, STAFF, TRANSACTIONS

HISTORY_TABLE = "tb_account_history"
TRACKED_COLUMNS = ("account_type", "status", "balance")


def compute_account_growth(accounts: DataFrame) -> DataFrame:
    """Count accounts opened per home branch and month, using only each account's first row."""
    df = accounts.where("account_id IS NOT NULL")
    df = df.select(ROW_ID, "account_id", "customer_id", "account_open_date")
    opened = with_home_branch(first_per_key(df, ["account_id"]), accounts)
    cumulative_window = Window.partitionBy("branch_id").orderBy("acc_year", "acc_month")
    return (
        with_opening_period(
            opened.where(all_not_null(["branch_id", "account_open_date"]))
        )
        .groupBy("branch_id", "acc_year", "acc_month")
        .agg(count("*").alias("opened_accounts"))
        .withColumn(
            "accounts_to_date", F.sum("opened_accounts").over(cumulative_window)
        )
        .withColumn("accounts_before", expr("accounts_to_date - opened_accounts"))
    )


def account_growth_by_month(spark: SparkSession, source: Location) -> DataFrame:
    """Report accounts opened per branch and month, with chronological running totals."""
    return compute_account_growth(read_typed(spark, source, ACCOUNTS))


def build_account_versions(accounts: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one version per change of account type, status or balance.

    Records with the same account and change time are deduplicated to the last one loaded.
    """
    keys = ["account_id", "valid_from"]
    records = with_change_time(accounts, "valid_from").where(all_not_null(keys))
    states = last_per_key(
        records.select(*keys, ROW_ID, *TRACKED_COLUMNS), keys, [ROW_ID]
    )
    # Include the id in the state so that an account's first record is always detected as a change.
    state = struct("account_id", *TRACKED_COLUMNS)
    versions = (
        SlicedTable.cut(
            materialize(states.drop(ROW_ID)), ["account_id"], ["valid_from"], 1
        )
        .with_lags({"previous_state": (state, 1)})
        .where(~state.eqNullSafe(col("previous_state")))
        .with_running_totals({"version": lit(1)})
        .with_next({"valid_to": col("valid_from")})
    )
    return versions.rows().selectExpr(
        "account_id",
        "cast(version AS int) AS version",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def account_history(
    spark: SparkSession, bronze: Location, gold: Location | None = None
) -> DataFrame:
    """Rebuild `tb_account_history`, which supports point-in-time lookups of account state."""
    versions = build_account_versions(read_typed(spark, bronze, ACCOUNTS))
    return open_target_layer(spark, gold, "gold").store(HISTORY_TABLE, versions)


def find_dormant_accounts(
    accounts: DataFrame, transactions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Find active accounts with no transactions in the `months` months before `as_of`.

    Only accounts opened before that period are considered.
    """
    cutoff = add_months(lit(as_of), -months)
    output_columns = ("customer_id", "account_type", "balance")
    eligible = get_current_accounts(
        accounts, *output_columns, "status", "account_open_date"
    ).where(has_status("Active") & (col("account_open_date") < cutoff))
    last_activity = (
        transactions.where(col("transaction_date") < as_of)
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_transaction_date"))
    )
    return (
        eligible.join(last_activity, "account_id", "left")
        .where(
            isnull("last_transaction_date") | (col("last_transaction_date") < cutoff)
        )
        .select("account_id", *output_columns, "last_transaction_date")
    )


def dormant_accounts(
    spark: SparkSession, bronze: Location, as_of: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Report active accounts with no transactions in the twelve months before the run date."""
    return find_dormant_accounts(
        *read_all_typed(spark, bronze, ACCOUNTS, TRANSACTIONS), as_of
    )


def _account_aggregates() -> dict[str, Column]:
    return {
        "account_count": count("*"),
        "customer_count": count_distinct("customer_id"),
        "total_balance": round_to_cents(total("balance")),
    }


def summarize_balances_by_level(accounts: DataFrame) -> DataFrame:
    """Aggregate current accounts by age level, income level and type, with exact median balance."""
    keys = ["age_level", "income_level", "account_type"]
    columns = [*keys, "customer_id", "balance"]
    current = materialize(get_current_accounts(accounts, *columns).select(*columns))
    histogram = with_cumulative_counts(
        current.groupBy(*keys, "balance").count(), keys, "balance"
    )
    medians = histogram.groupBy(*keys).agg(
        exact_percentile("balance", 50).alias("median_balance")
    )
    return null_safe_join(
        current.groupBy(*keys).agg(*alias_columns(_account_aggregates())), medians, keys
    )


def balances_by_customer_level(spark: SparkSession, bronze: Location) -> DataFrame:
    """Report customers, accounts and balances by age level, income level and account type."""
    return summarize_balances_by_level(read_typed(spark, bronze, ACCOUNTS))


def summarize_employee_portfolios(staff: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate current accounts per employee and rank each branch's employees by customer count.

    Ranks are derived from the number of employees with each customer count. Even a large branch
    has few distinct counts, so this avoids sorting all head office staff in a single task.
    """
    aggregates = _account_aggregates()
    current = get_current_accounts(accounts, "employee_id", "customer_id", "balance")
    staff_records = staff.select(ROW_ID, "employee_id", "branch_id", "name")
    employees = materialize(
        first_per_key(staff_records.where("employee_id IS NOT NULL"), ["employee_id"])
        .drop(ROW_ID)
        .join(
            current.groupBy("employee_id").agg(*alias_columns(aggregates)),
            "employee_id",
            "left",
        )
        .fillna(0, list(aggregates))
    )
    rank_keys = ["branch_id", "customer_count"]
    rank_window = Window.partitionBy("branch_id").orderBy(desc("customer_count"))
    rank = (
        coalesce_zero(
            F.sum(count("*")).over(
                rank_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        + 1
    )
    ranks = employees.groupBy(*rank_keys).agg(rank.cast("int").alias("branch_rank"))
    return null_safe_join(employees, ranks, rank_keys)


def employee_portfolio(spark: SparkSession, bronze: Location) -> DataFrame:
    """Report the customers, accounts and balances managed by each employee."""
    return summarize_employee_portfolios(
        *read_all_typed(spark, bronze, STAFF, ACCOUNTS)
    )
