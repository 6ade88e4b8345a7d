"""Storage locations and table names for the daily refresh."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from branchledger.plans.entities import ENTITIES
from branchledger.plans.marts import COMPARISON_TABLE, PERFORMANCE_TABLE
from branchledger.sources.csv_folder import CsvLayer, open_export_layer
from branchledger.sources.journal import Journal
from branchledger.sources.layers import (
    Layer,
    Location,
    RenamedLayer,
    open_layer,
    require_distinct_layers,
    open_target_layer,
)
from branchledger.sources.workspace import new_scratch_path
from branchledger.tables import CALENDAR, DAILY_TABLES, FACT_TABLES

ENTITY_TABLES = tuple(entity.table for entity in ENTITIES)
MART_TABLES = (PERFORMANCE_TABLE, COMPARISON_TABLE)
# Silver tables published to gold unchanged, mapped to their default gold names.
PUBLISHED_NAMES = {
    spec.name: "vw_" + spec.name.removeprefix("tb_")
    for spec in (*FACT_TABLES, CALENDAR)
}
GOLD_TABLES = (*ENTITY_TABLES, *PUBLISHED_NAMES)


@dataclass(frozen=True)
class Warehouse:
    """The bronze, silver and gold layers, CSV exports and run journal. Create one with `open`."""

    spark: SparkSession
    bronze: RenamedLayer
    silver: RenamedLayer
    gold: RenamedLayer
    exports: CsvLayer
    journal: Journal

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        bronze: Location,
        silver: Location | None = None,
        gold: Location | None = None,
        exports: str | None = None,
        journal: str | None = None,
        table_names: Mapping[str, str] | None = None,
        gold_names: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Open a warehouse. Omitted locations default to new directories in shared scratch storage.

        `table_names` overrides table names in bronze and silver. `gold_names` overrides them in
        gold; its keys are the entity tables, the marts and the silver names of the published tables.
        """
        bronze = open_layer(spark, bronze)
        silver = open_target_layer(spark, silver, "silver")
        gold = open_target_layer(spark, gold, "gold")
        require_distinct_layers(bronze, silver, gold)
        daily_tables = [spec.name for spec in DAILY_TABLES]
        return cls(
            spark,
            _build_renamed_layer(bronze, table_names or {}, daily_tables),
            _build_renamed_layer(silver, table_names or {}, daily_tables),
            _build_renamed_layer(
                gold,
                {**PUBLISHED_NAMES, **(gold_names or {})},
                GOLD_TABLES + MART_TABLES,
            ),
            open_export_layer(spark, exports),
            Journal(spark, journal or new_scratch_path(spark, "journal")),
        )


def _build_renamed_layer(
    layer: Layer, name_mapping: Mapping[str, str], tables: Collection[str]
) -> RenamedLayer:
    unknown_tables = sorted(set(name_mapping) - set(tables))
    if unknown_tables:
        raise ValueError(f"cannot rename unknown tables: {', '.join(unknown_tables)}")
    renamed_layer = RenamedLayer(layer.spark, layer, name_mapping)
    if len({renamed_layer.stored_name(table) for table in tables}) < len(tables):
        raise ValueError("two tables would be stored under one name")
    return renamed_layer
