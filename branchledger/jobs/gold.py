"""The second daily stage: build the gold layer using only the persisted silver tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from branchledger.jobs.exports import PERFORMANCE_CSV, ROW_NUMBER
from branchledger.jobs.silver import refresh_silver_tables
from branchledger.jobs.warehouse import (
    GOLD_TABLES,
    MART_TABLES,
    PUBLISHED_NAMES,
    Warehouse,
)
from branchledger.operators.joins import union_by_name
from branchledger.operators.profile import profile_columns
from branchledger.parallel import map_concurrently, run_concurrently
from branchledger.plans import marts
from branchledger.plans.entities import ENTITIES, build_entity_table
from branchledger.sources.bank import read_all_raw
from branchledger.sources.layers import Layer, Location
from branchledger.sources.workspace import staging
from branchledger.tables import (
    CALENDAR,
    DAILY_TABLES,
    DEFAULT_RUN_TIME,
    FACT_TABLES,
    STAFF,
    STATEMENTS,
    TRANSACTIONS,
    TableSpec,
)

log = logging.getLogger(__name__)

DAILY_OUTPUTS = (PERFORMANCE_CSV, *GOLD_TABLES)
ALL_OUTPUTS = (*DAILY_OUTPUTS, *MART_TABLES)
# Shorter aliases that some consumers use for two of the published tables.
SHORT_GOLD_NAMES = {
    STATEMENTS.name: "vw_financial_statement",
    TRANSACTIONS.name: "vw_transaction",
}


def silver_to_gold(
    warehouse: Warehouse,
    outputs: Sequence[str] = DAILY_OUTPUTS,
    on_written: Callable[[str], None] | None = None,
    fresh_silver: bool = False,
) -> None:
    """Overwrite the gold outputs concurrently, calling `on_written` as each one completes.

    The default outputs are the four entity tables, the six published tables and the performance
    export. `ALL_OUTPUTS` adds the two mart tables, which reuse the rows computed for the export.

    Set `fresh_silver` if this run has just written silver. Its files are then copied directly
    over the published tables. Older files could be corrupt, so they are rewritten first.
    """
    unknown = sorted(set(outputs) - set(ALL_OUTPUTS))
    if unknown:
        raise ValueError(f"unknown gold outputs: {', '.join(unknown)}")

    spark, silver = warehouse.spark, warehouse.silver
    mart_outputs = [
        output for output in outputs if output in (PERFORMANCE_CSV, *MART_TABLES)
    ]
    shared_outputs = mart_outputs if len(mart_outputs) > 1 else []
    independent_outputs = [output for output in outputs if output not in shared_outputs]

    def write(output: str, df: DataFrame) -> None:
        layer = warehouse.exports if output == PERFORMANCE_CSV else warehouse.gold
        if (
            fresh_silver
            and output in PUBLISHED_NAMES
            and silver.has_finished_files(output)
        ):
            layer.copy_over(output, df)
        else:
            layer.replace(output, df)
        log.info("gold %s written", warehouse.gold.stored_name(output))
        if on_written:
            on_written(output)

    def write_independent_outputs() -> None:
        map_concurrently(
            spark,
            lambda output: write(output, _build_gold_table(silver, output)),
            independent_outputs,
        )

    def write_shared_outputs() -> None:
        with staging(spark) as stage:
            numbered_df = stage(_build_gold_table(silver, PERFORMANCE_CSV))
            comparison_df = marts.build_comparison_from_performance(
                numbered_df, *_read_tables(silver, [STAFF])
            )
            output_dfs = {
                PERFORMANCE_CSV: numbered_df,
                marts.PERFORMANCE_TABLE: numbered_df.drop(ROW_NUMBER),
                marts.COMPARISON_TABLE: comparison_df,
            }
            map_concurrently(
                spark, lambda output: write(output, output_dfs[output]), shared_outputs
            )

    if shared_outputs:
        run_concurrently(spark, write_shared_outputs, write_independent_outputs)
    else:
        write_independent_outputs()


def _build_gold_table(silver: Layer, table: str) -> DataFrame:
    if table in PUBLISHED_NAMES:
        return silver.read(table)
    if table == PERFORMANCE_CSV:
        return marts.numbered_performance(
            *_read_tables(silver, marts.PERFORMANCE_INPUTS)
        )
    if table == marts.PERFORMANCE_TABLE:
        return marts.performance_mart(*_read_tables(silver, marts.PERFORMANCE_INPUTS))
    if table == marts.COMPARISON_TABLE:
        return marts.build_comparison_mart(
            *_read_tables(silver, marts.COMPARISON_INPUTS)
        )
    entity = next(entity for entity in ENTITIES if entity.table == table)
    return build_entity_table(entity, silver.read(entity.source.name))


def _read_tables(silver: Layer, specs: Sequence[TableSpec]) -> list[DataFrame]:
    return list(read_all_raw(silver.spark, silver, *specs).values())


def profile_gold(warehouse: Warehouse) -> DataFrame:
    """Return per-column counts and control totals for the gold tables and performance export."""
    output_dfs = warehouse.gold.read_all(GOLD_TABLES)
    output_dfs[PERFORMANCE_CSV] = warehouse.exports.read(PERFORMANCE_CSV).drop(
        ROW_NUMBER
    )
    return union_by_name(
        profile_columns(
            warehouse.gold.stored_name(output),
            df,
            ["row_count", "null_count", "control_total"],
            amounts=[name for name, data_type in df.dtypes if data_type == "double"],
        )
        for output, df in output_dfs.items()
    )


def run_gold_stage(
    spark: SparkSession, bronze: Location, **warehouse_kwargs
) -> DataFrame:
    """Run the gold stage and profile its output. `warehouse_kwargs` are passed to `Warehouse.open`.

    If no silver layer is given, one is built from `bronze` first.
    """
    warehouse = Warehouse.open(spark, bronze, **warehouse_kwargs)
    if warehouse_kwargs.get("silver") is None:
        refresh_silver_tables(warehouse, DAILY_TABLES, DEFAULT_RUN_TIME)
    silver_to_gold(warehouse)
    return profile_gold(warehouse)


def publish_calendar(
    spark: SparkSession, bronze: Location, **warehouse_kwargs
) -> DataFrame:
    """Load the date dimension into silver and gold. It is the only table with no audit timestamp."""
    warehouse = Warehouse.open(spark, bronze, **warehouse_kwargs)
    refresh_silver_tables(warehouse, [CALENDAR], DEFAULT_RUN_TIME)
    silver_to_gold(warehouse, [CALENDAR.name])
    return warehouse.gold.read(CALENDAR.name)


def publish_renamed(
    spark: SparkSession,
    bronze: Location,
    gold_names: Mapping[str, str] = SHORT_GOLD_NAMES,
    run_time: datetime = DEFAULT_RUN_TIME,
    **warehouse_kwargs,
) -> DataFrame:
    """Publish the five fact tables under mapped names and return each table's date range."""
    warehouse = Warehouse.open(spark, bronze, gold_names=gold_names, **warehouse_kwargs)
    refresh_silver_tables(warehouse, FACT_TABLES, run_time)
    silver_to_gold(warehouse, [spec.name for spec in FACT_TABLES])
    return union_by_name(
        df.agg(
            lit(warehouse.gold.stored_name(spec.name)).alias("gold_name"),
            lit(warehouse.silver.stored_name(spec.name)).alias("source_name"),
            count("*").alias("row_count"),
            count_if(isnull(*spec.dates)).alias("null_dates"),
            F.min(*spec.dates).alias("first_date"),
            F.max(*spec.dates).alias("last_date"),
        )
        for spec, df in read_all_raw(spark, warehouse.gold, *FACT_TABLES).items()
    )
