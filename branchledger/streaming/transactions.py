"""Streaming jobs for transactions."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from branchledger.functions.amounts import alias_columns, total
from branchledger.functions.banking import cash_flow_aggregates
from branchledger.jobs.deliveries import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    split_delivery,
)
from branchledger.operators.conform import conform, cast_columns
from branchledger.operators.joins import lookup_join, null_safe_join
from branchledger.plans.entities import get_branch_details
from branchledger.sources.bank import read_raw
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize, staging
from branchledger.streaming.backfill import run_with_backfill
from branchledger.streaming.home import (
    StreamWorkspace,
    apply_increments_once,
    is_new_batch,
)
from branchledger.tables import DEFAULT_RUN_TIME, DELIVERY, ROW_ID, STAFF, TRANSACTIONS

SEEN_ROWS_TABLE = "delivered_row_ids"
REGION_TOTALS_TABLE = "region_daily_totals"
REGION_DAY_KEYS = ["region", "transaction_date"]


def start_silver_transactions(
    home: StreamWorkspace, transactions: DataFrame, run_time: datetime | None = None
) -> list[StreamingQuery]:
    """Append conformed transactions to silver. A malformed number fails the batch and the job.

    If `run_time` is None, each batch uses its start time as the audit timestamp.
    """
    return [
        home.append(TRANSACTIONS.name, conform(transactions, TRANSACTIONS, run_time))
    ]


def stream_silver_transactions(
    spark: SparkSession,
    bronze: Location,
    home: StreamWorkspace | None = None,
    run_time: datetime | None = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast the streamed transactions, add the audit timestamp and return the silver table."""
    home = home or StreamWorkspace.new(spark)
    start_queries = partial(start_silver_transactions, run_time=run_time)
    run_with_backfill(home, start_queries, bronze, TRANSACTIONS)
    return home.layer.read(TRANSACTIONS.name)


def start_delivery_intake(
    home: StreamWorkspace, delivery: DataFrame
) -> list[StreamingQuery]:
    """Deduplicate a delivery, appending typed rows to the accepted table or raw rows to quarantine.

    A row can be resent at any time, so every row id is retained in a table. Each batch is
    deduplicated map-side before the shuffle, so a feed that keeps repeating one row cannot overload
    a task. Row ids are committed last so that a retried batch is deduplicated the same way.
    """
    seen_ids_table = home.keyed_table(SEEN_ROWS_TABLE, [ROW_ID])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(home.spark) as stage:
            new_df = stage(batch_df.dropDuplicates([ROW_ID]))
            if is_new_batch(seen_ids_table, batch_id):
                if seen_ids_table.version():
                    duplicate_ids_df = seen_ids_table.read_matching(
                        new_df.select(ROW_ID)
                    )
                    new_df = stage(
                        null_safe_join(new_df, duplicate_ids_df, [ROW_ID], "left_anti")
                    )
                for table_name, df in zip(
                    (ACCEPTED_TABLE, QUARANTINE_TABLE), split_delivery(new_df)
                ):
                    home.layer.append_once(table_name, f"batch={batch_id}", df)
                seen_ids_table.upsert(new_df.select(ROW_ID), {"batch_id": batch_id})

    return [home.for_each_batch(ACCEPTED_TABLE, delivery, process_batch)]


def stream_delivery_dedup(
    spark: SparkSession, source: Location, home: StreamWorkspace | None = None
) -> DataFrame:
    """Ingest the pending delivery as a stream and return the accepted rows."""
    home = home or StreamWorkspace.new(spark)
    run_with_backfill(home, start_delivery_intake, source, DELIVERY)
    return home.layer.read(ACCEPTED_TABLE).drop("batch")


def start_region_totals(
    home: StreamWorkspace, transactions: DataFrame, regions: DataFrame
) -> list[StreamingQuery]:
    """Incrementally update daily cash flows per region. `regions` has one row per `branch_id`.

    Each batch is pre-aggregated by branch before the join to avoid skew from head office rows.
    A stream cannot chain aggregations, so the totals are kept in the table, not the state store.
    """
    totals_table = home.keyed_table(REGION_TOTALS_TABLE, REGION_DAY_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = cash_flow_aggregates()
        branch_totals_df = batch_df.groupBy("branch_id", "transaction_date").agg(
            *alias_columns(aggregates)
        )
        by_region = lookup_join(branch_totals_df, regions, ["branch_id"]).groupBy(
            *REGION_DAY_KEYS
        )
        apply_increments_once(
            totals_table,
            by_region.agg(*(total(name).alias(name) for name in aggregates)),
            batch_id,
        )

    dated_df = cast_columns(transactions, TRANSACTIONS).where(
        isnotnull("transaction_date")
    )
    projected_df = dated_df.select("branch_id", "transaction_date", "amount", "charges")
    return [home.for_each_batch(REGION_TOTALS_TABLE, projected_df, process_batch)]


def read_region_totals(home: StreamWorkspace) -> DataFrame:
    return home.keyed_table(REGION_TOTALS_TABLE, REGION_DAY_KEYS).read()


def stream_region_daily_totals(
    spark: SparkSession, source: Location, home: StreamWorkspace | None = None
) -> DataFrame:
    """Stream the transactions and return daily inflows, outflows and fees per region."""
    home = home or StreamWorkspace.new(spark)
    regions = materialize(get_branch_details(read_raw(spark, source, STAFF), "region"))
    run_with_backfill(
        home, partial(start_region_totals, regions=regions), source, TRANSACTIONS
    )
    return read_region_totals(home)
