"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each column is quantised, in its own sort order, into cells with roughly equal row counts.
Consecutive cells on the curve are adjacent, and each shard is a contiguous range of the curve. Row
numbers are computed in slices, so neither a shard nor a skewed cell has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    expr,
    get,
    lit,
    struct,
    when,
)

from branchledger.functions.parsing import quoted
from branchledger.operators.slices import SlicedTable, with_row_number
from branchledger.parallel import map_concurrently
from branchledger.sources.workspace import materialize

CELL_BITS = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, replacing any existing columns with these names.

    Rows are ordered by their Hilbert index over `dimensions`, then by `tie_break`, and split into
    `shards` contiguous ranges whose row counts differ by at most one. `slot` is the zero-based row
    number within a shard.

    Null dimensions map to the lowest cell, and null tie-breakers sort last. Rows that tie on every
    sort key, such as duplicates, get consecutive positions. If the input is empty or has fewer rows
    than shards, some shards are empty. The dimensions are scanned several times, so persist inputs
    that are expensive to compute.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "give at least one shard, and from 1 to 63 bits over all dimensions"
        )
    n_rows = max(df.count(), 1)
    cells = map_concurrently(
        df.sparkSession, lambda name: _quantile_cell(df, name, n_rows, bits), dimensions
    )

    @arrow_udf("long")
    def curve_index(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in axes], bits))

    tie_break_cols = {f"tie_{i}": col(quoted(name)) for i, name in enumerate(tie_break)}
    indexed_df = df.select(
        struct("*").alias("row"),
        curve_index(*cells.values()).alias("curve_index"),
        *(column.alias(name) for name, column in tie_break_cols.items()),
    )
    passthrough_cols = df.drop("curve_index", "shard", "slot").columns
    return (
        with_row_number(indexed_df, ["curve_index", *tie_break_cols], "place", start=0)
        .withColumn("shard", expr(f"place * {shards} DIV {n_rows}"))
        .selectExpr(
            *(f"row.{quoted(name)}" for name in passthrough_cols),
            "curve_index",
            "int(shard) AS shard",
            f"place - (shard * {n_rows} + {shards - 1}) DIV {shards} AS slot",
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file is a contiguous curve range."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: `n_rows`, `min_<dimension>` and `max_<dimension>`."""
    bounds = [
        agg_func(quoted(name)).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaving the bits gives the index in Gray code, which is decoded here.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _quantile_cell(df: DataFrame, col_name: str, n_rows: int, bits: int) -> Column:
    """Map each value to a quantile cell by its midrank. Collects one bound per cell to the driver."""
    value = col(quoted(col_name))
    counts_df = materialize(
        df.where(value.isNotNull()).groupBy(value.alias("value")).count()
    )
    ranked = SlicedTable.cut(counts_df, [], ["value"]).with_running_totals(
        {"through": col("count")}
    )
    cell = expr(f"(2 * through - count) * {2**bits} DIV {2 * n_rows}").alias("cell")
    cell_minima = sorted(ranked.rows().groupBy(cell).agg(F.min("value")).collect())
    if not cell_minima:
        return lit(0)

    data_type = counts_df.schema["value"].dataType
    bounds = array(*(lit(bound).cast(data_type) for _, bound in cell_minima))
    insertion_index = aggregate(
        lit([1 << bit for bit in reversed(range(len(cell_minima).bit_length()))]),
        lit(0),
        lambda pos, step: when(
            get(bounds, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
    )
    return lit([0, *(cell for cell, _ in cell_minima)])[insertion_index]
