"""Normalize the two wide source tables into employee, branch, customer and account tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce

from branchledger.operators.conform import conform, require_columns
from branchledger.operators.dedup import first_per_key, last_per_key
from branchledger.operators.joins import lookup_join
from branchledger.sources.bank import read_raw
from branchledger.sources.layers import Location, open_target_layer
from branchledger.tables import (
    ACCOUNTS,
    DEFAULT_RUN_TIME,
    ROW_ID,
    STAFF,
    AUDIT_TIMESTAMP,
    TableSpec,
)


@dataclass(frozen=True)
class Entity:
    """A table projected from a wide source table. `one_per_key` deduplicates it by `key`."""

    table: str
    source: TableSpec
    key: str
    columns: tuple[str, ...]
    one_per_key: bool = False


EMPLOYEE = Entity(
    "tb_employee",
    STAFF,
    "employee_id",
    ("employee_id", "branch_id", "name", AUDIT_TIMESTAMP),
)
BRANCH = Entity(
    "tb_branch",
    STAFF,
    "branch_id",
    ("branch_id", "branch_name", "city", "region", "division", AUDIT_TIMESTAMP),
    one_per_key=True,
)
CUSTOMER = Entity(
    "tb_customer",
    ACCOUNTS,
    "customer_id",
    (
        "customer_skey",
        "customer_id",
        "branch_id",
        "employee_id",
        "age",
        "age_level",
        "occupation",
        "income",
        "income_level",
        AUDIT_TIMESTAMP,
    ),
    one_per_key=True,
)
ACCOUNT = Entity(
    "tb_account",
    ACCOUNTS,
    "account_id",
    (
        "account_skey",
        "account_id",
        "customer_id",
        "account_type",
        "balance",
        "account_open_date",
        "account_end_date",
        "status",
        AUDIT_TIMESTAMP,
    ),
)
ENTITIES = (EMPLOYEE, BRANCH, CUSTOMER, ACCOUNT)


def build_entity_table(entity: Entity, silver_df: DataFrame) -> DataFrame:
    """Build an entity's gold table, sorted by key. Deduplication keeps each key's entire first row.

    The row id is the final sort column, because a sort cannot spread tied rows across tasks.
    """
    df = silver_df
    if entity.one_per_key:
        df = first_per_key(df.select(ROW_ID, *entity.columns), [entity.key])
    return df.orderBy(asc_nulls_last(entity.key), ROW_ID).select(*entity.columns)


def get_branch_details(staff: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the first row of each `branch_id`."""
    branches = first_per_key(staff.select(ROW_ID, "branch_id", *columns), ["branch_id"])
    return branches.drop(ROW_ID)


def with_branch_details(df: DataFrame, staff: DataFrame, *columns: str) -> DataFrame:
    """Add branch attributes to each row. They are null if the branch is null or unknown."""
    return lookup_join(df, get_branch_details(staff, *columns), ["branch_id"])


def get_customer_details(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the first row of each `customer_id`."""
    customers = first_per_key(
        accounts.select(ROW_ID, "customer_id", *columns), ["customer_id"]
    )
    return customers.drop(ROW_ID)


def with_change_time(accounts: DataFrame, output_col: str) -> DataFrame:
    """Add each record's last change time. Requires the audit columns that only bronze has."""
    require_columns(accounts, f"{ACCOUNTS.name} in this layer", ACCOUNTS.dropped)
    changed_at = coalesce("record_modifed_datetime", "record_created_datetime")
    return accounts.withColumn(output_col, changed_at)


def get_current_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` and `changed_at` from the latest record of each `account_id`.

    Supports streaming input.
    """
    records = with_change_time(accounts.where("account_id IS NOT NULL"), "changed_at")
    records = records.select("account_id", ROW_ID, *columns, "changed_at")
    return last_per_key(records, ["account_id"], ["changed_at", ROW_ID])


def gold_employee(
    spark: SparkSession, bronze: Location, gold: Location | None = None, **options
) -> DataFrame:
    """Rebuild only `tb_employee`. Transferred employees appear once per branch."""
    return rebuild_entity(spark, EMPLOYEE, bronze, gold, **options)


def gold_branch(
    spark: SparkSession, bronze: Location, gold: Location | None = None, **options
) -> DataFrame:
    """Rebuild only `tb_branch`, using the first staff row of each branch."""
    return rebuild_entity(spark, BRANCH, bronze, gold, **options)


def gold_customer(
    spark: SparkSession, bronze: Location, gold: Location | None = None, **options
) -> DataFrame:
    """Rebuild only `tb_customer`, using the first account row of each customer."""
    return rebuild_entity(spark, CUSTOMER, bronze, gold, **options)


def gold_account(
    spark: SparkSession, bronze: Location, gold: Location | None = None, **options
) -> DataFrame:
    """Rebuild only `tb_account`. Rows for earlier versions and joint holders are retained."""
    return rebuild_entity(spark, ACCOUNT, bronze, gold, **options)


def rebuild_entity(
    spark: SparkSession,
    entity: Entity,
    bronze: Location,
    gold: Location | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild one gold entity table directly from bronze, with `run_time` as its audit timestamp."""
    conformed_df = conform(
        read_raw(spark, bronze, entity.source), entity.source, run_time
    )
    return open_target_layer(spark, gold, "gold").store(
        entity.table, build_entity_table(entity, conformed_df)
    )
