"""Tests for upserts and incremental loads. The malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from branchledger.jobs.deliveries import transaction_upsert
from branchledger.jobs.risk_increments import load_new_investments, open_monthly_risk
from branchledger.operators import joins
from branchledger.sources import keyed_table
from branchledger.sources.keyed_table import KeyedTable
from branchledger.sources.layers import open_layer
from branchledger.tables import DELIVERY, INVESTMENTS, TRANSACTIONS
from tests.builders import records, make_typed_df, write_bronze_layer
from tests.compare import assert_rows_equal
from tests.work import measure_workload

MONDAY, TUESDAY, WEDNESDAY = (
    datetime(2024, 1, day, microsecond=5) for day in (1, 2, 3)
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path, ["key"])


def rows(spark, values: str):
    return spark.sql(
        f"SELECT string(key), int(value) FROM VALUES {values} AS t(key, value)"
    )


@pytest.mark.parametrize(
    "rewrite_share, unused", [(0, 3), (100, 4)], ids=["snapshot", "changes"]
)
def test_upserts_replace_whole_rows_and_survive_compaction(
    spark, table, monkeypatch, rewrite_share, unused
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    table.upsert(rows(spark, "('kept', 1), (NULL, 1), ('a', 1)"))
    for change in ("('a', 2), ('b', 2)", "('a', 3)", "(NULL, NULL)", "('b', 5)"):
        table.upsert(rows(spark, change))

    expected = [
        ("kept", 1, "kept"),
        (None, None, "updated"),
        ("a", 3, "updated"),
        ("b", 5, "inserted"),
    ]
    assert_rows_equal(table.read_with_actions(since=1), expected)
    assert_rows_equal(table.read(), [row[:2] for row in expected])
    assert_rows_equal(table.read(version=1), [("kept", 1), (None, 1), ("a", 1)])
    assert len(table.unused_folders()) == unused


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(rows(spark, "('7', 1)"), {"step": 1})
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id < 7, 2, raise_error('stopped')) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.upsert(failing_df, {"step": 2})
    assert_rows_equal(table.read(), [("7", 1)])
    assert table.progress() == {"step": 1}


def test_raises_on_missing_table_and_schema_mismatch(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(rows(spark, "('a', 1)"))
    with pytest.raises(ValueError, match="cannot merge"):
        table.upsert(rows(spark, "('a', 1)").drop("value"))


def test_upsert_applies_only_newer_rows_and_is_idempotent(spark, tmp_path):
    columns = "src_row_id transaction_id amount loaded_at"
    history = [
        (1, "corrected", "1", TUESDAY),
        (2, "stale", "2", TUESDAY),
        (3, "tied", "3", TUESDAY),
    ]
    delivery = [
        (7, "corrected", None, TUESDAY),
        (8, "stale", "20", MONDAY),
        (3, "tied", "30", TUESDAY),
        (9, "new", "40", MONDAY),
        (10, "new", "4,000", WEDNESDAY),
        (11, None, "50", WEDNESDAY),
    ]
    tables = {
        TRANSACTIONS: records(columns, *history),
        DELIVERY: records(columns, *delivery),
    }
    bronze = write_bronze_layer(tmp_path / "bronze", tables)
    root = str(tmp_path / "stored")

    def run_upsert():
        return transaction_upsert(spark, bronze, root).select(
            "transaction_id", "amount", "action"
        )

    amounts = {"corrected": None, "stale": 2.0, "tied": 3.0, "new": 40.0}
    actions = ["updated", "kept", "kept", "inserted"]
    assert_rows_equal(run_upsert(), zip(amounts, amounts.values(), actions))
    assert_rows_equal(run_upsert(), [(*row, "kept") for row in amounts.items()])
    quarantined_df = open_layer(spark, f"{root}/set_aside").read(DELIVERY.name)
    assert_rows_equal(
        quarantined_df.select("amount", "bad_columns"),
        [("4,000", "amount"), ("50", "transaction_id")],
    )


def test_late_arriving_investment_recomputes_its_month_once(spark, tmp_path):
    investments_df = make_typed_df(
        spark,
        INVESTMENTS,
        "investment_date investment_amount risk_weight_percent loaded_at",
        ("10-01-23", "1000", "50", MONDAY),
        ("05-02-23", "400", "25", MONDAY),
        ("20-01-23", "500", "30", TUESDAY),
    )
    table = open_monthly_risk(spark, tmp_path)
    for loaded_before in (MONDAY, TUESDAY, None, None):
        load_new_investments(table, investments_df, loaded_before)

    assert table.version() == 3
    assert_rows_equal(
        table.read_with_actions(since=2).select(
            "fin_month", "risk_weighted_asset", "action"
        ),
        [(1, 1200.0, "updated"), (2, 100.0, "kept")],
    )


def test_quarantined_rows_are_retained_across_deliveries(spark, tmp_path):
    for amount in ("1,200", "(35)", "10", "1,200"):
        bronze = write_bronze_layer(
            tmp_path / "bronze", {DELIVERY: [{"amount": amount}] * 2}
        )
        transaction_upsert(spark, bronze, str(tmp_path / "stored"))
    quarantined_df = open_layer(spark, tmp_path / "stored/set_aside").read(
        DELIVERY.name
    )
    assert_rows_equal(quarantined_df.select("amount"), [["1,200"], ["(35)"]] * 2)


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_upsert_does_not_shuffle_target_table(
    spark, tmp_path, configure, monkeypatch, most_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    history = [{"transaction_id": f"T_{n}"} for n in range(20_000)]
    root = str(tmp_path / "stored")
    transaction_upsert(
        spark, write_bronze_layer(tmp_path / "first", {TRANSACTIONS: history}), root
    )

    corrections = [row | {"loaded_at": TUESDAY} for row in history[:50]]
    bronze = write_bronze_layer(tmp_path / "second", {DELIVERY: corrections})
    assert (
        measure_workload(
            spark, lambda: transaction_upsert(spark, bronze, root)
        ).rows_shuffled
        < 1000
    )


def test_incremental_risk_load_reads_only_affected_months(spark, tmp_path):
    columns = "branch_id investment_date loaded_at"
    table = open_monthly_risk(spark, tmp_path)
    history = [
        (f"B_{branch}", f"1-{month}-23", MONDAY)
        for branch in range(100)
        for month in range(1, 13)
    ]
    load_new_investments(table, make_typed_df(spark, INVESTMENTS, columns, *history))
    late_df = make_typed_df(spark, INVESTMENTS, columns, ("B_1", "9-3-23", TUESDAY))
    assert (
        measure_workload(spark, lambda: load_new_investments(table, late_df)).rows_read
        < 200
    )
    assert_rows_equal(
        table.read().where("investment_count = 2").select("fin_month"), [[3]]
    )


def test_lookup_of_increasing_keys_skips_older_files(spark, table):
    table.upsert(spark.range(0, 8000, numPartitions=8).toDF("key"))
    recent_keys_df = spark.sql("VALUES 7999L, 8000L AS t(key)")
    assert_rows_equal(table.read_matching(recent_keys_df), [[7999]])
    assert (
        measure_workload(spark, lambda: table.read_matching(recent_keys_df)).rows_read
        <= 1000
    )
