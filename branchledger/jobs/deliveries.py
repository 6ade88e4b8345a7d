"""Ingest unvalidated transaction deliveries, quarantining invalid rows instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from branchledger.operators.conform import (
    invalid_number_columns,
    has_invalid_number,
    cast_columns,
)
from branchledger.operators.dedup import last_per_key
from branchledger.operators.joins import union_by_name
from branchledger.parallel import run_concurrently
from branchledger.sources.bank import read_raw
from branchledger.sources.keyed_table import KeyedTable
from branchledger.sources.layers import (
    Layer,
    Location,
    ParquetLayer,
    open_layer,
    open_target_layer,
)
from branchledger.sources.workspace import materialize, new_scratch_path, staging
from branchledger.tables import DELIVERY, LOADED_AT, ROW_ID, TRANSACTIONS

ACCEPTED_TABLE = "accepted_transactions"
QUARANTINE_TABLE = "quarantined_transactions"
TRANSACTION_KEY = ["transaction_id"]
# Ordering columns for rows that share a transaction id. The highest value is the latest row.
RECENCY_COLUMNS = [LOADED_AT, ROW_ID]


def split_delivery(delivery_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch or stream into typed valid rows and raw invalid rows with `bad_columns`."""
    is_invalid = has_invalid_number(delivery_df, DELIVERY)
    bad_columns = concat_ws(",", invalid_number_columns(delivery_df, DELIVERY))
    accepted_df = cast_columns(delivery_df.where(~is_invalid), DELIVERY)
    return accepted_df, delivery_df.where(is_invalid).withColumn(
        "bad_columns", bad_columns
    )


def quarantine_delivery(delivery_df: DataFrame, target: Layer) -> None:
    """Deduplicate rows, counting `copies`, and write each to the accepted or quarantine table."""
    # Resent rows are exact duplicates, so grouping by all columns is the same as grouping by row id.
    deduped_df = materialize(
        delivery_df.groupBy(*delivery_df.columns).agg(count("*").alias("copies"))
    )
    accepted_df, quarantined_df = split_delivery(deduped_df)
    target.replace_all({ACCEPTED_TABLE: accepted_df, QUARANTINE_TABLE: quarantined_df})


def delivery_quarantine(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Validate the pending delivery and return each row's status from the two output tables."""
    layer = open_target_layer(spark, target, "delivery")
    quarantine_delivery(read_raw(spark, source, DELIVERY), layer)
    accepted_df, quarantined_df = layer.read_all(
        [ACCEPTED_TABLE, QUARANTINE_TABLE]
    ).values()
    typed_columns = DELIVERY.dates + DELIVERY.numbers
    return union_by_name(
        [
            accepted_df.withColumn("status", lit("accepted")),
            quarantined_df.drop(*typed_columns).withColumn(
                "status", lit("quarantined")
            ),
        ]
    ).select(
        ROW_ID, "transaction_id", "status", "bad_columns", "copies", *typed_columns
    )


def open_transactions(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table that holds the latest row for each transaction."""
    return KeyedTable(spark, f"{root}/transactions", TRANSACTION_KEY)


def merge_transactions(table: KeyedTable, typed_df: DataFrame) -> None:
    """Upsert the latest row for each transaction, unless the stored row is at least as recent.

    Reads only three columns of the stored table and writes only the inserted or updated rows.
    """
    latest_df = last_per_key(
        typed_df.where("transaction_id IS NOT NULL"), TRANSACTION_KEY, RECENCY_COLUMNS
    )
    with staging(typed_df.sparkSession) as stage:
        table.upsert(
            _filter_newer_than_stored(table, stage(latest_df))
            if table.version()
            else latest_df
        )


def _filter_newer_than_stored(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    recency = struct(*RECENCY_COLUMNS)
    stored_df = table.read_matching(
        incoming_df.select(*TRANSACTION_KEY, *RECENCY_COLUMNS)
    )
    stored_df = stored_df.select(*TRANSACTION_KEY, recency.alias("rival"))
    return (
        incoming_df.join(stored_df, TRANSACTION_KEY, "left")
        .where(isnull("rival") | (recency > col("rival")))
        .select(*incoming_df.columns)
    )


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return raw rows with a null transaction id or an invalid number, adding `bad_columns`."""
    invalid_df = raw_df.where(
        isnull("transaction_id") | has_invalid_number(raw_df, DELIVERY)
    )
    missing_id = when(isnull("transaction_id"), "transaction_id")
    bad_columns = concat_ws(",", missing_id, invalid_number_columns(raw_df, DELIVERY))
    return invalid_df.withColumn("bad_columns", bad_columns)


def set_aside(df: DataFrame, root: str, table_name: str) -> None:
    """Append rows to the quarantine table `table_name` under `<root>/set_aside`.

    The `delivery` partition value is a hash of the rows, so replaying a delivery is idempotent.
    """
    df = materialize(df)
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    digest = df.agg(md5(concat_ws(" ", count("*"), F.sum(row_hash)))).first()[0]
    layer = ParquetLayer(df.sparkSession, f"{root}/set_aside")
    layer.append_once(table_name, f"delivery=md5-{digest}", df)


def load_transactions(raw_df: DataFrame, root: str) -> None:
    """Initialize the table at `root` from the bronze transactions, failing on invalid numbers."""
    spark = raw_df.sparkSession
    missing_id_df = find_invalid_rows(raw_df.where("transaction_id IS NULL"))
    run_concurrently(
        spark,
        lambda: merge_transactions(
            open_transactions(spark, root), cast_columns(raw_df, TRANSACTIONS)
        ),
        lambda: set_aside(missing_id_df, root, TRANSACTIONS.name),
    )


def merge_delivery(
    delivery_df: DataFrame, root: str, name: str = DELIVERY.name
) -> None:
    """Upsert a raw delivery into the table at `root`, quarantining invalid rows under `name`."""
    spark = delivery_df.sparkSession
    accepted_df, _ = split_delivery(delivery_df)
    run_concurrently(
        spark,
        lambda: merge_transactions(open_transactions(spark, root), accepted_df),
        lambda: set_aside(find_invalid_rows(delivery_df), root, name),
    )


def transaction_upsert(
    spark: SparkSession,
    source: Location,
    root: str | None = None,
    delivery: str = DELIVERY.name,
) -> DataFrame:
    """Upsert a delivery into the transactions table, running the initial load first if needed.

    Returns the table with the merge action applied to each row.
    """
    root = root or new_scratch_path(spark, "transactions")
    table = open_transactions(spark, root)
    if not table.version():
        load_transactions(read_raw(spark, source, TRANSACTIONS), root)
    previous_version = table.version()
    merge_delivery(open_layer(spark, source).read(delivery), root, delivery)
    return table.read_with_actions(since=previous_version)
