"""Builders for small bronze tables. Columns that a test does not specify get default values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from branchledger import tables
from branchledger.operators import cuts, joins
from branchledger.operators.conform import cast_columns
from branchledger.tables import TableSpec

DEFAULT_LOADED_AT = datetime(2023, 12, 31)

_DEFAULT_TRANSACTION = {
    "transaction_id": "T_1",
    "account_id": "A_1",
    "customer_id": "C_1",
    "branch_id": "B_1",
    "transaction_date": "15-01-23",
    "transaction_type": "Deposit",
    "channel": "ATM",
    "amount": "10",
    "charges": "0",
    "age": "40",
    "income": "50000",
    "loaded_at": DEFAULT_LOADED_AT,
}
# Default row for each table. The table's schema is also inferred from these values.
DEFAULT_ROWS = {
    tables.STAFF: {
        "employee_id": "E_1",
        "branch_id": "B_1",
        "name": "Name",
        "branch_name": "Branch",
        "city": "City",
        "region": "Region",
        "division": "Division",
    },
    tables.ACCOUNTS: {
        "customer_skey": 1,
        "customer_id": "C_1",
        "branch_id": "B_1",
        "employee_id": "E_1",
        "age": "40",
        "age_level": "Adult",
        "occupation": "Clerk",
        "income": "50000",
        "income_level": "Medium",
        "account_skey": 1,
        "account_id": "A_1",
        "account_type": "Savings",
        "balance": "100",
        "account_open_date": "01-01-20",
        "account_end_date": "01-01-30",
        "status": "Active",
        "record_created_datetime": datetime(2020, 1, 1),
        "record_modifed_datetime": datetime(2020, 1, 1),
    },
    tables.STATEMENTS: {
        "branch_id": "B_1",
        "date": "31-01-23",
        **dict.fromkeys(tables.STATEMENTS.money, "1"),
        "loaded_at": DEFAULT_LOADED_AT,
    },
    tables.INVESTMENTS: {
        "investment_id": "I_1",
        "branch_id": "B_1",
        "asset_class": "Mortgage",
        "investment_date": "15-01-23",
        "investment_amount": "100",
        "risk_weight_percent": "50",
        "loaded_at": DEFAULT_LOADED_AT,
    },
    tables.TRANSACTIONS: _DEFAULT_TRANSACTION,
    tables.DELIVERY: _DEFAULT_TRANSACTION,
    tables.FEEDBACK: {
        "feedback_id": "F_1",
        "customer_id": "C_1",
        "branch_id": "B_1",
        "response_date": "15-01-23",
        **dict.fromkeys(tables.RATING_TOPICS, "3"),
        "nps": "7",
        "remarks": "",
        "loaded_at": DEFAULT_LOADED_AT,
    },
    tables.COMPLAINTS: {
        "complaint_id": "K_1",
        "customer_id": "C_1",
        "branch_id": "B_1",
        "complaint_date": "15-01-23",
        "category": "Fees",
        "resolution_time": "3",
        "description": "",
        "loaded_at": DEFAULT_LOADED_AT,
    },
    tables.CALENDAR: {
        "date": date(2023, 1, 1),
        "year": np.int32(2023),
        "quarter": np.int32(1),
        "month": np.int32(1),
        "is_weekend": False,
    },
    tables.ROSTER_FILES: {"file_name": "roster.csv", "content": ""},
}


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows and defaults. Row IDs count from 1 unless given."""
    defaults = DEFAULT_ROWS[spec]
    if spec not in (tables.CALENDAR, tables.ROSTER_FILES):
        defaults = {tables.ROW_ID: 0} | defaults
    full_rows = [
        defaults | {tables.ROW_ID: row_id} | dict(row)
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(full_rows, pa.Table.from_pylist([defaults]).schema)


def records(columns: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, using TIMESTAMP_NTZ to match the bronze tables."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_raw_df(
    spark: SparkSession, spec: TableSpec, columns: str, *rows: Sequence
) -> DataFrame:
    return from_arrow(spark, make_arrow_table(spec, records(columns, *rows)))


def make_typed_df(
    spark: SparkSession, spec: TableSpec, columns: str, *rows: Sequence
) -> DataFrame:
    return cast_columns(make_raw_df(spark, spec, columns, *rows), spec)


def write_bronze_layer(
    output_dir: Path, rows: Mapping[TableSpec, Iterable[Mapping]] | None = None
) -> str:
    """Write every bronze table as Parquet. Tables missing from `rows` get one default row."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in DEFAULT_ROWS:
        table = make_arrow_table(spec, (rows or {}).get(spec, [{}]))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


@contextmanager
def small_tables_as_large() -> Iterator[None]:
    """Lower the size thresholds so that even test tables are split into many slices and salted."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cuts, "MIN_ROWS_PER_SLICE", 1)
        patch.setattr(cuts, "SAMPLED_KEYS_PER_SLICE", 20)
        patch.setattr(joins, "PAIRS_PER_TILE", 100)
        yield
