"""Streaming tests for restarts, late-arriving data and failures. Malformed values are synthetic."""

from __future__ import annotations

import os
import time
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from branchledger.jobs.deliveries import QUARANTINE_TABLE
from branchledger.plans.marts import PAIR_ID_COLUMNS
from branchledger.sources.keyed_table import KeyedTable
from branchledger.streaming import accounts, backfill, statements, transactions
from branchledger.streaming.home import StreamWorkspace, read_landing
from branchledger.tables import (
    ACCOUNTS,
    DELIVERY,
    INVESTMENTS,
    ROW_ID,
    STATEMENTS,
    TRANSACTIONS,
)
from tests.builders import make_arrow_table, make_raw_df, records, write_bronze_layer
from tests.compare import assert_rows_equal


@pytest.fixture
def home(spark, tmp_path):
    return StreamWorkspace(spark, str(tmp_path / "job"))


@pytest.fixture
def history(tmp_path):
    """Write a bronze layer with one default row (row id 1) in each table."""
    return write_bronze_layer(tmp_path / "history")


def write_landing_rows(workspace: StreamWorkspace, spec, columns: str, *rows) -> None:
    write_landing_file(workspace, spec, records(columns, *rows))


def write_landing_file(
    workspace: StreamWorkspace, spec, rows, days_old: int = 0
) -> None:
    landing_dir = Path(str(backfill.landing_folder(workspace, spec)))
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), landing_dir / "_arriving")
    os.utime(landing_dir / "_arriving", (time.time() - days_old * 86_400,) * 2)
    (landing_dir / "_arriving").rename(landing_dir / f"{uuid4()}.parquet")


def test_backfill_reads_history_in_place_once_even_if_overwritten(
    spark, home, tmp_path
):
    writer = make_raw_df(
        spark, TRANSACTIONS, "channel", ["ATM"], ["Web"]
    ).write.partitionBy("channel")
    for _ in range(2):
        writer.mode("overwrite").parquet(
            f"{tmp_path}/bronze/{TRANSACTIONS.name}.parquet"
        )
        silver_df = transactions.stream_silver_transactions(
            spark, tmp_path / "bronze", home
        )
        assert_rows_equal(silver_df.select(ROW_ID, "channel"), [(1, "ATM"), (2, "Web")])
    assert all("tables" in path.parts for path in Path(home.root).rglob("*.parquet"))


def test_backfill_assigns_missing_row_ids(spark, home, history):
    path = f"{history}/{ACCOUNTS.name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(ROW_ID), path)
    assert_rows_equal(
        accounts.stream_branch_account_counts(spark, history, home), [("B_1", 1, 1)]
    )


def test_branch_skewed_in_later_batch_is_distributed_across_tasks(
    spark, home, tmp_path, configure, fine_grained
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    empty_history = write_bronze_layer(
        tmp_path / "history", {STATEMENTS: [], INVESTMENTS: []}
    )
    assert_rows_equal(
        statements.stream_statement_risk_pairs(spark, empty_history, home), []
    )
    write_landing_file(home, STATEMENTS, [{}] * 20)
    write_landing_file(home, INVESTMENTS, [{}] * 200)
    pairs_df = statements.stream_statement_risk_pairs(spark, empty_history, home)
    assert_rows_equal(
        pairs_df.select(*PAIR_ID_COLUMNS),
        [(s + 1, i + 1) for s in range(20) for i in range(200)],
    )
    counts_by_file = pairs_df.groupBy("_metadata.file_name").count().collect()
    assert max(row["count"] for row in counts_by_file) < 4000 / 2


@pytest.mark.parametrize(
    "job, spec",
    [
        (transactions.stream_delivery_dedup, DELIVERY),
        (statements.stream_statement_risk_pairs, INVESTMENTS),
    ],
)
def test_batch_retry_after_append_does_not_duplicate_rows(
    spark, home, history, job, spec
):
    job(spark, history, home)
    write_landing_rows(home, spec, ROW_ID, [2])
    with patch.object(KeyedTable, "upsert", side_effect=OSError("storage went away")):
        with pytest.raises(StreamingQueryException):
            job(spark, history, home)
    assert job(spark, history, home).count() == 2


def test_upsert_ignores_late_arriving_stale_record(spark, home, history):
    accounts.stream_account_upsert(spark, history, home)
    columns = "src_row_id account_id status record_modifed_datetime"
    stale_row = (2, "A_1", "Frozen", datetime(2019, 1, 1))
    null_timestamp_row = (3, "A_2", None, None)
    write_landing_rows(home, ACCOUNTS, columns, stale_row, null_timestamp_row)
    current_df = accounts.stream_account_upsert(spark, history, home)
    assert_rows_equal(
        current_df.select("account_id", "status"), [("A_1", "Active"), ("A_2", None)]
    )


@pytest.mark.parametrize("failing_keys", [["branch_id"], ["customer_id"]])
def test_customer_branch_change_is_applied_exactly_once_after_batch_failure(
    spark, home, history, monkeypatch, failing_keys
):
    assert_rows_equal(
        accounts.stream_branch_account_counts(spark, history, home), [("B_1", 1, 1)]
    )
    write_landing_rows(home, ACCOUNTS, "src_row_id branch_id", (0, "B_2"))
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, *args):
        original_upsert(table, *args)
        if table.keys == failing_keys:
            raise OSError("lost before the batch was acknowledged")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(KeyedTable, "upsert", upsert_and_fail)
        accounts.stream_branch_account_counts(spark, history, home)
    assert_rows_equal(
        accounts.stream_branch_account_counts(spark, history, home), [("B_2", 1, 2)]
    )


def test_deduplicates_rows_redelivered_after_restart(spark, home, history):
    for _ in range(2):
        write_landing_rows(
            home, DELIVERY, "src_row_id amount", (1, "10"), (2, "11"), (3, "1,200")
        )
        accepted_df = transactions.stream_delivery_dedup(spark, history, home)
    assert_rows_equal(accepted_df.select(ROW_ID, "amount"), [(1, 10.0), (2, 11.0)])
    quarantine_df = home.layer.read(QUARANTINE_TABLE)
    assert_rows_equal(
        quarantine_df.select(ROW_ID, "amount", "bad_columns"), [(3, "1,200", "amount")]
    )


def test_invalid_number_fails_silver_stream_without_partial_write(spark, home, history):
    transactions.stream_silver_transactions(spark, history, home)
    write_landing_rows(home, TRANSACTIONS, "src_row_id age", (2, "41"))
    write_landing_rows(home, TRANSACTIONS, "src_row_id age", (3, "3.7"))
    with pytest.raises(StreamingQueryException, match="bad number"):
        transactions.stream_silver_transactions(spark, history, home)
    assert_rows_equal(home.layer.read(TRANSACTIONS.name).select(ROW_ID), [(1,)])


def test_join_emits_pairs_regardless_of_arrival_order(spark, home, history):
    statements.stream_statement_risk_pairs(spark, history, home)
    write_landing_rows(
        home, STATEMENTS, "src_row_id date", (2, "1-1-23"), (3, "1-6-23")
    )
    write_landing_rows(home, INVESTMENTS, "src_row_id", [2])
    pairs_df = statements.stream_statement_risk_pairs(spark, history, home)
    assert_rows_equal(
        pairs_df.select(*PAIR_ID_COLUMNS), [(1, 1), (1, 2), (2, 1), (2, 2)]
    )


def test_job_without_history_starts_with_empty_tables(spark, home, tmp_path):
    empty_history = write_bronze_layer(tmp_path / "history", {ACCOUNTS: []})
    assert_rows_equal(
        accounts.stream_branch_account_counts(spark, empty_history, home), []
    )


def test_running_query_updates_output_after_each_micro_batch(spark, tmp_path):
    workspace = StreamWorkspace(spark, str(tmp_path), interval="50 milliseconds")
    landing_dir = backfill.landing_folder(workspace, STATEMENTS)
    landing_dir.make_folder()
    stream_df = read_landing(
        spark, str(landing_dir), make_raw_df(spark, STATEMENTS, "").schema
    )
    [query] = statements.start_loan_to_deposit(workspace, stream_df)
    try:
        for loans, deposits, expected_ratio in (("5", "0", None), ("1", "8", 0.75)):
            write_landing_rows(
                workspace, STATEMENTS, "loans deposits", (loans, deposits)
            )
            query.processAllAvailable()
            ratios_df = statements.read_loan_to_deposit(workspace)
            assert_rows_equal(
                ratios_df.select("loan_to_deposit_ratio"), [(expected_ratio,)]
            )
    finally:
        query.stop()
