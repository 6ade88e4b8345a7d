"""Streaming jobs for account records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from branchledger.operators.conform import cast_columns
from branchledger.operators.joins import union_by_name
from branchledger.plans.accounts import count_by_branch, customer_homes
from branchledger.plans.entities import get_current_accounts
from branchledger.sources.layers import Location
from branchledger.sources.workspace import staging
from branchledger.streaming.backfill import run_with_backfill
from branchledger.streaming.home import StreamWorkspace, apply_increments_once
from branchledger.tables import ACCOUNTS

CURRENT_ACCOUNTS_TABLE = "current_accounts"
CUSTOMER_HOMES_TABLE = "customer_homes"
BRANCH_COUNTS_TABLE = "branch_account_counts"


def start_current_accounts(
    home: StreamWorkspace, records: DataFrame
) -> list[StreamingQuery]:
    """Upsert the latest record per account. Late-arriving older records do not overwrite it."""
    latest_df = get_current_accounts(
        cast_columns(records, ACCOUNTS),
        "customer_id",
        "account_type",
        "balance",
        "account_open_date",
        "account_end_date",
        "status",
    )
    return [home.keep_current(CURRENT_ACCOUNTS_TABLE, ["account_id"], latest_df)]


def read_current_accounts(home: StreamWorkspace) -> DataFrame:
    return home.keyed_table(CURRENT_ACCOUNTS_TABLE, ["account_id"]).read()


def stream_account_upsert(
    spark: SparkSession, bronze: Location, home: StreamWorkspace | None = None
) -> DataFrame:
    """Stream the account records and return the current state of each account."""
    home = home or StreamWorkspace.new(spark)
    run_with_backfill(home, start_current_accounts, bronze, ACCOUNTS)
    return read_current_accounts(home)


def start_branch_counts(
    home: StreamWorkspace, records: DataFrame
) -> list[StreamingQuery]:
    """Incrementally update the customer and account row counts per home branch.

    A late-arriving first row can reassign a customer and all their rows to another branch, so each
    batch retracts the previous counts of changed customers and adds their new counts. Home branch
    assignments are upserted last so that a retried batch still reads the previous assignments.
    """
    home_branch_table = home.keyed_table(CUSTOMER_HOMES_TABLE, ["customer_id"])
    counts_table = home.keyed_table(BRANCH_COUNTS_TABLE, ["branch_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(home.spark) as stage:
            changed_df = stage(batch_df)
            increments_df = count_by_branch(changed_df)
            if home_branch_table.version():
                retractions_df = count_by_branch(
                    home_branch_table.read_matching(changed_df)
                ).selectExpr(
                    "branch_id",
                    "-total_customers AS total_customers",
                    "-total_accounts AS total_accounts",
                )
                increments_df = union_by_name([increments_df, retractions_df])
            apply_increments_once(counts_table, increments_df, batch_id)
            home_branch_table.upsert(changed_df)

    return [
        home.for_each_batch(BRANCH_COUNTS_TABLE, customer_homes(records), process_batch)
    ]


def read_branch_counts(home: StreamWorkspace) -> DataFrame:
    """Return the stored counts, excluding branches with no remaining customers."""
    return (
        home.keyed_table(BRANCH_COUNTS_TABLE, ["branch_id"])
        .read()
        .where("total_customers > 0")
    )


def stream_branch_account_counts(
    spark: SparkSession, source: Location, home: StreamWorkspace | None = None
) -> DataFrame:
    """Stream the account records and return customer and account counts per branch."""
    home = home or StreamWorkspace.new(spark)
    run_with_backfill(home, start_branch_counts, source, ACCOUNTS)
    return read_branch_counts(home)
