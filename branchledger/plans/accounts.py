"""Account counts per branch.

Each account is attributed to its customer's home branch (the branch on that customer's first row),
regardless of the branch on its own row. Rows with a null customer id are treated as one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, month, year

from branchledger.functions.amounts import alias_columns, total
from branchledger.operators.joins import lookup_join, null_safe_join, union_by_name
from branchledger.operators.slices import SlicedTable
from branchledger.plans.entities import get_customer_details
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize
from branchledger.tables import ACCOUNTS, ROW_ID

ACCOUNT_COUNT_COLUMNS = (
    "total_accounts",
    "current_total_accounts",
    "previous_month_accounts",
)


def customer_homes(accounts: DataFrame) -> DataFrame:
    """Return each customer's home `branch_id` and `account_rows` count. Supports streaming input."""
    return accounts.groupBy("customer_id").agg(
        min_by("branch_id", ROW_ID).alias("branch_id"), count("*").alias("account_rows")
    )


def count_by_branch(home_branches: DataFrame) -> DataFrame:
    """Aggregate `customer_homes` output into `total_customers` and `total_accounts` per branch."""
    return (
        home_branches.where("branch_id IS NOT NULL")
        .groupBy("branch_id")
        .agg(
            count("*").alias("total_customers"),
            F.sum("account_rows").alias("total_accounts"),
        )
    )


def account_totals(
    accounts: DataFrame, extra_counts: DataFrame | None = None
) -> DataFrame:
    """Return each branch's account row count and the two published running totals.

    Despite their names, the running totals accumulate over branches in id order, not over time:
    `current_total_accounts` includes the current branch and `previous_month_accounts` excludes it.

    `extra_counts` holds a `branch_id` and additional count columns. For branches with accounts,
    each column is also summed and gets a `current_<name>` running total in the same pass.
    """
    counts_df = count_by_branch(customer_homes(accounts)).drop("total_customers")
    if extra_counts is not None:
        combined_df = union_by_name([counts_df, extra_counts])
        sums = {
            name: total(name) for name in combined_df.columns if name != "branch_id"
        }
        counts_df = (
            combined_df.groupBy("branch_id")
            .agg(*alias_columns(sums))
            .where("total_accounts > 0")
        )
    running_totals = {
        f"current_{name}": col(name)
        for name in counts_df.columns
        if name != "branch_id"
    }
    return (
        SlicedTable.cut(materialize(counts_df), [], ["branch_id"])
        .with_running_totals(running_totals)
        .rows()
        .withColumn(
            "previous_month_accounts", expr("current_total_accounts - total_accounts")
        )
    )


def with_home_branch(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace `branch_id` in `rows`, a subset of `accounts`, with the customer's home branch."""
    home_branches = get_customer_details(accounts, "branch_id")
    return null_safe_join(rows.drop("branch_id"), home_branches, ["customer_id"])


def with_opening_period(accounts: DataFrame) -> DataFrame:
    open_date_col = "account_open_date"
    return accounts.withColumns(
        {"acc_year": year(open_date_col), "acc_month": month(open_date_col)}
    )


def enrich_accounts(accounts: DataFrame) -> DataFrame:
    """Add the home branch, its counts and the opening period. Drops rows with no home branch."""
    # Join the counts to customers first, so the wider account rows are shuffled only once.
    home_branches = get_customer_details(accounts, "branch_id")
    home_branches = lookup_join(
        home_branches, account_totals(accounts), ["branch_id"], "inner"
    )
    enriched_df = null_safe_join(
        with_opening_period(accounts).drop("branch_id"), home_branches, ["customer_id"]
    )
    return enriched_df.select(
        "account_skey",
        "account_id",
        "customer_id",
        "branch_id",
        "account_type",
        "balance",
        "account_open_date",
        "account_end_date",
        "status",
        "acc_year",
        "acc_month",
        *ACCOUNT_COUNT_COLUMNS,
    )


def branch_account_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Return the account row count per home branch, with running totals across branches."""
    return account_totals(read_typed(spark, source, ACCOUNTS))


def accounts_enriched(spark: SparkSession, source: Location) -> DataFrame:
    """Return account rows with their home branch, its account counts and the opening period."""
    return enrich_accounts(read_typed(spark, source, ACCOUNTS))
