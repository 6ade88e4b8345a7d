"""Untyped loads for consumers that need the source system's raw strings unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from branchledger.functions.parsing import quoted
from branchledger.operators.conform import (
    require_columns,
    with_row_id,
    with_audit_timestamp,
)
from branchledger.operators.joins import union_by_name
from branchledger.operators.profile import profile_columns
from branchledger.plans.entities import Entity
from branchledger.sources.layers import (
    Layer,
    Location,
    open_layer,
    require_distinct_layers,
    open_target_layer,
)
from branchledger.tables import (
    ACCOUNTS,
    DEFAULT_RUN_TIME,
    FACT_TABLES,
    ROW_ID,
    STAFF,
    AUDIT_TIMESTAMP,
)

# The untyped entity tables. Column names use the casing that downstream consumers expect.
RAW_EMPLOYEE = Entity(
    "employee", STAFF, "Employee_ID", ("Employee_ID", "Branch_ID", "Name")
)
RAW_BRANCH = Entity(
    "branch",
    STAFF,
    "Branch_ID",
    ("Branch_ID", "Branch_Name", "City", "Region", "Division"),
    one_per_key=True,
)
RAW_CUSTOMER = Entity(
    "customer",
    ACCOUNTS,
    "Customer_ID",
    (
        "Customer_Skey",
        "Customer_ID",
        "Branch_ID",
        "Employee_ID",
        "Age",
        "Age_Level",
        "Occupation",
        "Income",
        "Income_Level",
        AUDIT_TIMESTAMP,
    ),
    one_per_key=True,
)
RAW_ACCOUNT = Entity(
    "account",
    ACCOUNTS,
    "Account_ID",
    (
        "Account_SKey",
        "Account_ID",
        "Customer_ID",
        "Account_Type",
        "Balance",
        "Account_open_date",
        "Account_end_date",
        "Status",
        AUDIT_TIMESTAMP,
    ),
)
RAW_ENTITIES = (RAW_EMPLOYEE, RAW_BRANCH, RAW_CUSTOMER, RAW_ACCOUNT)


def copy_tables(
    source: Layer, target: Layer, tables: Sequence[str], run_time: datetime
) -> None:
    """Overwrite the tables in `target` with copies from `source`, adding only an audit timestamp."""
    require_distinct_layers(source, target)
    raw_dfs = source.read_all(tables)
    target.replace_all(
        {table: with_audit_timestamp(df, run_time) for table, df in raw_dfs.items()}
    )


def build_raw_entity_table(entity: Entity, df: DataFrame) -> DataFrame:
    """Select an entity's columns case-insensitively. Deduplication keeps an arbitrary row per key.

    Every entity except accounts is sorted by its key, nulls first.
    """
    require_columns(df, entity.source.name, entity.columns)
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    select_exprs = (
        f"{source_columns[name.lower()]} AS {name}" for name in entity.columns
    )
    df = with_row_id(df).selectExpr(ROW_ID, *select_exprs)
    if entity.one_per_key:
        df = df.dropDuplicates([entity.key]).orderBy(entity.key)
    elif entity is not RAW_ACCOUNT:
        df = df.orderBy(entity.key, ROW_ID)
    return df.drop(ROW_ID)


def normalize_entities(source: Layer, target: Layer, run_time: datetime) -> None:
    """Build and overwrite the four untyped entity tables."""
    raw_dfs = source.read_all(entity.source.name for entity in RAW_ENTITIES)
    target.replace_all(
        {
            entity.table: build_raw_entity_table(
                entity, with_audit_timestamp(raw_dfs[entity.source.name], run_time)
            )
            for entity in RAW_ENTITIES
        }
    )


def run_table_copy(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    tables: Sequence[str] = tuple(spec.name for spec in FACT_TABLES),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Copy raw tables (the five fact tables by default) and profile the copies."""
    layer = open_target_layer(spark, target, "copies")
    copy_tables(open_layer(spark, source), layer, tables, run_time)
    return union_by_name(
        profile_columns(table, df, ["row_count", "null_count", "text_length"])
        for table, df in layer.read_all(tables).items()
    )


def run_entity_split(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the untyped entity tables and return the stored row count per entity and id."""
    layer = open_target_layer(spark, target, "entities")
    normalize_entities(open_layer(spark, source), layer, run_time)
    entity_dfs = layer.read_all(entity.table for entity in RAW_ENTITIES)
    ids_df = union_by_name(
        entity_dfs[entity.table].select(
            lit(entity.table).alias("entity"), col(entity.key).alias("entity_id")
        )
        for entity in RAW_ENTITIES
    )
    return ids_df.groupBy("entity", "entity_id").agg(count("*").alias("row_count"))
