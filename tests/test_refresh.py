"""Tests for failure handling in the daily refresh job. The malformed values are synthetic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from branchledger.jobs.exports import PERFORMANCE_CSV, ROW_NUMBER
from branchledger.jobs.gold import silver_to_gold
from branchledger.jobs.raw import normalize_entities
from branchledger.jobs.refresh import DailyRunCheckpoint, full_refresh
from branchledger.jobs.silver import refresh_silver_tables
from branchledger.jobs.warehouse import GOLD_TABLES, Warehouse
from branchledger.operators.conform import InvalidNumbersError, MissingColumnsError
from branchledger.plans.entities import gold_employee
from branchledger.plans.marts import PERFORMANCE_COLUMNS
from branchledger.sources import layers
from branchledger.sources.journal import Journal
from branchledger.sources.layers import ParquetLayer, open_layer
from branchledger.tables import (
    ACCOUNTS,
    CALENDAR,
    COMPLAINTS,
    FEEDBACK,
    ROW_ID,
    STAFF,
    AUDIT_TIMESTAMP,
)
from tests.builders import make_arrow_table, records, write_bronze_layer
from tests.compare import assert_rows_equal, collect_rows
from tests.work import measure_workload

MIDNIGHT = datetime(2024, 2, 1)
MORNING = datetime(2024, 2, 1, 6)
NEXT_DAY = datetime(2024, 2, 2)


@dataclass(frozen=True)
class FailingLayer(ParquetLayer):
    def replace(self, table, df):
        if table == "tb_customer":
            raise OSError("storage went away")
        super().replace(table, df)


def open_warehouse(spark, base_dir: Path, **overrides) -> Warehouse:
    subdirs = ["bronze", "silver", "gold", "exports", "journal"]
    return Warehouse.open(
        spark, **{name: str(base_dir / name) for name in subdirs} | overrides
    )


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def read_column_values(table_path: Path, column: str) -> list:
    files = sorted(table_path.glob("part-*"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_failed_run_resumes_without_rerunning_completed_steps(spark, tmp_path):
    write_bronze_layer(tmp_path / "bronze")
    failing_layer = FailingLayer(spark, str(tmp_path / "gold"))
    with pytest.raises(OSError, match="storage went away"):
        full_refresh(open_warehouse(spark, tmp_path, gold=failing_layer), MIDNIGHT)
    files_before_retry = list_files(tmp_path)

    warehouse = open_warehouse(spark, tmp_path)
    full_refresh(warehouse, MORNING)

    assert files_before_retry < list_files(tmp_path)
    for table in set(GOLD_TABLES) - {CALENDAR.name}:
        assert collect_rows(warehouse.gold.read(table), AUDIT_TIMESTAMP) == [
            (MIDNIGHT,)
        ]
    headers = {
        file.read_text().splitlines()[0]
        for file in (tmp_path / "exports" / PERFORMANCE_CSV).glob("*.csv")
    }
    assert headers == {",".join([ROW_NUMBER, *PERFORMANCE_COLUMNS])}


def test_checkpoint_resumes_only_unfinished_run_from_same_day(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    today = MIDNIGHT.date()
    tomorrow = NEXT_DAY.date()
    DailyRunCheckpoint(journal, today).record("silver")
    resumed_run = DailyRunCheckpoint(journal, today)
    assert resumed_run.done == ["silver"]

    resumed_run.finish()
    rerun = DailyRunCheckpoint(journal, today)
    assert rerun.done == []

    rerun.record("silver")
    assert DailyRunCheckpoint(journal, tomorrow).done == []
    assert DailyRunCheckpoint(journal, today).done == []


def test_invalid_input_leaves_all_tables_unchanged(spark, tmp_path):
    write_bronze_layer(tmp_path / "bronze")
    warehouse = open_warehouse(spark, tmp_path)
    refresh_silver_tables(warehouse, [STAFF, FEEDBACK], MIDNIGHT)
    files_before = list_files(tmp_path / "silver")

    write_bronze_layer(tmp_path / "bronze", {FEEDBACK: [{}, {"nps": "ten"}]})
    with pytest.raises(
        InvalidNumbersError, match=r"tb_feedback .* \(nps: 1\), first in row 2"
    ):
        full_refresh(warehouse, NEXT_DAY)

    write_bronze_layer(tmp_path / "bronze")
    missing_column_table = make_arrow_table(ACCOUNTS, [{}]).drop_columns(
        "record_created_datetime"
    )
    pq.write_table(
        missing_column_table, tmp_path / "bronze" / f"{ACCOUNTS.name}.parquet"
    )
    with pytest.raises(MissingColumnsError):
        full_refresh(warehouse, NEXT_DAY)

    assert list_files(tmp_path / "silver") == files_before
    assert not (tmp_path / "gold").exists()


def test_subsequent_run_overwrites_tables_and_includes_late_arriving_rows(
    spark, tmp_path
):
    warehouse = open_warehouse(
        spark, tmp_path, gold_names={COMPLAINTS.name: "grievances"}
    )
    for run_time, days in (
        (MIDNIGHT, ["5-1-24", "6-1-24"]),
        (NEXT_DAY, ["5-1-24", "9-10-23"]),
    ):
        write_bronze_layer(
            tmp_path / "bronze", {COMPLAINTS: [{"complaint_date": day} for day in days]}
        )
        refresh_silver_tables(warehouse, [COMPLAINTS], run_time)
        silver_to_gold(warehouse, [COMPLAINTS.name])
    assert_rows_equal(
        open_layer(spark, tmp_path / "gold")
        .read("grievances")
        .select("complaint_date", AUDIT_TIMESTAMP),
        [(date(2024, 1, 5), NEXT_DAY), (date(2023, 10, 9), NEXT_DAY)],
    )


def test_subsequent_run_reads_bronze_once(spark, tmp_path):
    write_bronze_layer(tmp_path / "bronze", {COMPLAINTS: [{}] * 100})
    warehouse = open_warehouse(spark, tmp_path)
    refresh_silver_tables(warehouse, [COMPLAINTS], MIDNIGHT)
    metrics = measure_workload(
        spark, lambda: refresh_silver_tables(warehouse, [COMPLAINTS], NEXT_DAY)
    )
    assert metrics.rows_read == 100
    assert (
        collect_rows(warehouse.silver.read(COMPLAINTS.name), AUDIT_TIMESTAMP)
        == [(NEXT_DAY,)] * 100
    )


@pytest.mark.parametrize("branches", [[], [None, "", "B_1", "B_1"]])
def test_subsequent_run_publishes_silver_without_rematerializing(
    spark, tmp_path, branches
):
    write_bronze_layer(tmp_path / "bronze")
    warehouse = open_warehouse(spark, tmp_path)
    refresh_silver_tables(warehouse, [COMPLAINTS], MIDNIGHT)
    silver_to_gold(warehouse, [COMPLAINTS.name])

    complaints = [{ROW_ID: 1, "branch_id": branch} for branch in branches]
    write_bronze_layer(tmp_path / "bronze", {COMPLAINTS: complaints})
    with patch.object(
        layers, "materialize", wraps=layers.materialize
    ) as materialize_spy:
        full_refresh(warehouse, NEXT_DAY, [COMPLAINTS.name])
    assert_rows_equal(
        warehouse.gold.read(COMPLAINTS.name).select("branch_id", AUDIT_TIMESTAMP),
        [(branch, NEXT_DAY) for branch in branches],
    )
    assert not materialize_spy.called


def test_gold_is_preserved_when_silver_is_corrupted_before_restart(spark, tmp_path):
    write_bronze_layer(tmp_path / "bronze")
    warehouse = open_warehouse(spark, tmp_path)
    refresh_silver_tables(warehouse, [COMPLAINTS], MIDNIGHT)
    silver_to_gold(warehouse, [COMPLAINTS.name])
    DailyRunCheckpoint(warehouse.journal, NEXT_DAY.date()).record("silver")

    wrong_schema_table = make_arrow_table(COMPLAINTS, [{}])
    pq.write_table(
        wrong_schema_table,
        tmp_path / "silver" / f"{COMPLAINTS.name}.parquet" / "part-9.parquet",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        full_refresh(warehouse, NEXT_DAY, [COMPLAINTS.name])
    assert collect_rows(warehouse.gold.read(COMPLAINTS.name), AUDIT_TIMESTAMP) == [
        (MIDNIGHT,)
    ]


def test_source_without_row_ids_uses_file_order(spark, tmp_path):
    write_bronze_layer(tmp_path / "bronze")
    staff = make_arrow_table(
        STAFF, records("branch_name", ["Zenith"], ["Acme"])
    ).drop_columns(ROW_ID)
    pq.write_table(staff, tmp_path / "bronze" / f"{STAFF.name}.parquet")
    warehouse = open_warehouse(spark, tmp_path)
    refresh_silver_tables(warehouse, [STAFF], MIDNIGHT)
    silver_to_gold(warehouse, ["tb_branch"])
    assert collect_rows(warehouse.gold.read("tb_branch"), "branch_name") == [
        ("Zenith",)
    ]


def test_invalid_configuration_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        open_warehouse(spark, tmp_path, silver=f"{tmp_path}/bronze/")
    with pytest.raises(ValueError, match="must differ"):
        open_warehouse(spark, tmp_path, silver=f"file://{tmp_path}/gold/../bronze")
    with pytest.raises(ValueError, match="unknown tables: tb_complaints"):
        open_warehouse(spark, tmp_path, table_names={"tb_complaints": "complaints"})
    with pytest.raises(ValueError, match="under one name"):
        open_warehouse(spark, tmp_path, gold_names={COMPLAINTS.name: "vw_feedback"})
    with pytest.raises(ValueError, match="unknown gold outputs"):
        silver_to_gold(open_warehouse(spark, tmp_path), ["tb_nothing"])


def test_entity_tables_are_written_in_sorted_order(spark, tmp_path):
    staff = records("employee_id", ["E_2"], [None], ["E_10"], ["e_1"])
    bronze_path = write_bronze_layer(tmp_path / "bronze", {STAFF: staff})
    gold_employee(spark, bronze_path, tmp_path / "gold")
    normalize_entities(
        open_layer(spark, bronze_path), open_layer(spark, tmp_path / "raw"), MIDNIGHT
    )

    sorted_ids = ["E_10", "E_2", "e_1"]
    assert read_column_values(tmp_path / "gold/tb_employee.parquet", "employee_id") == [
        *sorted_ids,
        None,
    ]
    assert read_column_values(tmp_path / "raw/employee.parquet", "Employee_ID") == [
        None,
        *sorted_ids,
    ]


def test_normalize_entities_deduplicates_to_one_unmodified_source_row(spark, tmp_path):
    rows = [(None, " 40 ", "Clerk"), ("B_2", "41", None)]
    bronze_path = write_bronze_layer(
        tmp_path, {ACCOUNTS: records("branch_id age occupation", *rows)}
    )
    target = open_layer(spark, tmp_path / "raw")
    normalize_entities(open_layer(spark, bronze_path), target, MIDNIGHT)

    [customer] = collect_rows(target.read("customer"), "Branch_ID", "Age", "Occupation")
    assert customer in rows
    timestamped_tables = [
        table
        for table in target.tables()
        if AUDIT_TIMESTAMP in target.read(table).columns
    ]
    assert timestamped_tables == ["account", "customer"]


def test_standalone_entity_build_uses_run_time_as_audit_timestamp(spark, tmp_path):
    employees = gold_employee(spark, write_bronze_layer(tmp_path), run_time=NEXT_DAY)
    assert collect_rows(employees, AUDIT_TIMESTAMP) == [(NEXT_DAY,)]
