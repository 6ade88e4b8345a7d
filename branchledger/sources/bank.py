"""Readers that load the bank's tables for reports, from a bronze or typed silver layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from branchledger.operators.conform import cast_columns
from branchledger.parallel import map_concurrently
from branchledger.sources.layers import Location, open_layer
from branchledger.tables import TableSpec


def read_raw(spark: SparkSession, source: Location, spec: TableSpec) -> DataFrame:
    """Read a table without casting, including row IDs if its row order matters."""
    layer = open_layer(spark, source)
    return layer.read_numbered(spec.name) if spec.stamped else layer.read(spec.name)


def read_typed(spark: SparkSession, source: Location, spec: TableSpec) -> DataFrame:
    """Read a table and cast its date and numeric columns.

    Casts are lazy, so a query only parses, and can only fail on, the columns it uses.
    """
    return cast_columns(read_raw(spark, source, spec), spec)


def read_all_typed(
    spark: SparkSession, source: Location, *specs: TableSpec
) -> list[DataFrame]:
    """Return typed tables in the order of `specs`, listing their files concurrently."""
    return list(
        map_concurrently(spark, partial(read_typed, spark, source), specs).values()
    )


def read_all_raw(
    spark: SparkSession, source: Location, *specs: TableSpec
) -> dict[TableSpec, DataFrame]:
    return map_concurrently(spark, partial(read_raw, spark, source), specs)
