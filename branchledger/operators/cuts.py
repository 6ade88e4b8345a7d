"""Choose range boundaries for `slices.SlicedTable` and assign rows to slices.

`repartitionByRange` is unsuitable because it resamples its boundaries whenever the plan is
evaluated and does not expose them. These boundaries are literals in the plan, so a row is assigned
to the same slice on every pass over the table and on every task retry.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    rand,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from branchledger.functions.parsing import quoted
from branchledger.parallel import get_shuffle_partitions

MIN_ROWS_PER_SLICE = 5_000
SAMPLED_KEYS_PER_SLICE = 100
# Estimated on-disk size of a row's sort key. Actual sizes up to four times larger are harmless.
STORED_BYTES_PER_KEY = 8
# A boundary may shift by up to this fraction of a slice to avoid splitting a group.
GROUP_BOUNDARY_TOLERANCE = 0.25

# The slice that processes a row, whether the row is a look-back copy, and the slice that owns it.
SLICE_ID = "_slice"
IS_COPY = "_is_copy"
OWNER_SLICE_ID = "_home_slice"

# Keys are serialised as JSON, whose default timestamp formats would lose microseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sort_key(columns: Sequence[str]) -> list[str]:
    """Return the sort columns, each preceded by its null flag.

    This puts nulls last in a plain ascending sort, which all windows can share.
    """
    return [part for name in columns for part in (_null_flag_name(name), name)]


@dataclass(frozen=True, order=True)
class SplitPoint:
    """A position in the sort order just before `key`, preceded by `sampled_before` sampled keys.

    The key is JSON and omitted fields sort first, so a group key alone marks the start of that
    group. A point inside a group also stores the group's hash and the value of its first column.
    """

    sampled_before: int
    key: str = field(compare=False)
    inside_group: int | None = field(default=None, compare=False)
    leading_value: object = field(default=None, compare=False)


@dataclass(frozen=True)
class SliceBoundaries:
    """Start points of each slice after the first and of its look-back overlap (`run_ins`)."""

    group_by: tuple[str, ...]
    order_by: tuple[str, ...]
    look_back: int
    starts: tuple[SplitPoint, ...]
    run_ins: tuple[SplitPoint, ...]

    @property
    def slices(self) -> int:
        return len(self.starts) + 1

    @property
    def key(self) -> list[str]:
        return sort_key(self.group_by + self.order_by)

    @property
    def helper_columns(self) -> list[str]:
        return [
            SLICE_ID,
            IS_COPY,
            OWNER_SLICE_ID,
            *map(_null_flag_name, self.group_by + self.order_by),
        ]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its slice and copy it to every slice whose look-back includes it."""
        points = sorted({*self.starts, *self.run_ins})
        slice_ids_by_range = [[0]] + [
            list(
                range(
                    bisect_right(self.starts, point),
                    bisect_right(self.run_ins, point) + 1,
                )
            )
            for point in points
        ]
        slice_lookup = from_json(
            lit(json.dumps(slice_ids_by_range)), "array<array<int>>"
        )
        flagged_df = _with_null_flags(rows, self.group_by + self.order_by)
        return (
            _with_range_index(flagged_df, self.key, points)
            .select(
                "*", posexplode(get(slice_lookup, "_passed")).alias("_ahead", SLICE_ID)
            )
            .withColumns(
                {
                    IS_COPY: expr("_ahead > 0"),
                    OWNER_SLICE_ID: expr(f"{SLICE_ID} - _ahead"),
                }
            )
            .drop("_passed", "_ahead")
        )

    def rows_of_split_groups(self, sliced_df: DataFrame) -> DataFrame | None:
        """Return the non-copy rows of groups split by a boundary, or None if no group is split."""
        mid_group_points = [
            point
            for point in self.starts + self.run_ins
            if point.inside_group is not None
        ]
        if not mid_group_points:
            return None
        if self.group_by:
            # This filter is implied by the next one, but it enables file skipping.
            leading_col = col(quoted(self.group_by[0]))
            values = {p.leading_value for p in mid_group_points}
            matches_value = leading_col.isin(*values - {None})
            sliced_df = sliced_df.where(
                matches_value | leading_col.isNull()
                if None in values
                else matches_value
            )
        # Unlike the group filter, a slice filter is pushed down through every window to the scan.
        slice_ids = {
            bisect_fn(self.starts, point)
            for point in mid_group_points
            for bisect_fn in (bisect_left, bisect_right)
        }
        # A hash collision treats an unsplit group as split, which gives the same results.
        group_hashes = {point.inside_group for point in mid_group_points}
        is_split = _is_in(_group_hash(self.group_by), group_hashes)
        return sliced_df.where(
            f"NOT {IS_COPY} AND {_is_in(SLICE_ID, slice_ids)} AND {is_split}"
        )


def choose_cuts(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], look_back: int
) -> SliceBoundaries:
    """Choose boundaries for one slice per shuffle partition, or fewer if the table is small.

    Sampled keys come from real rows, so an overlap of `look_back` samples contains at least
    `look_back` rows.
    """
    max_slices = max(2, get_shuffle_partitions(rows.sparkSession))
    sample, row_count = _sample_keys(
        rows, group_by, order_by, max_slices * SAMPLED_KEYS_PER_SLICE
    )
    num_slices = max(1, min(max_slices, math.ceil(row_count / MIN_ROWS_PER_SLICE)))

    positions = sorted({len(sample) * i // num_slices for i in range(num_slices)} - {0})
    tolerance = int(len(sample) / num_slices * GROUP_BOUNDARY_TOLERANCE)
    starts = _choose_split_points(sample, positions, tolerance)
    overlap_starts = _choose_split_points(
        sample, [start.sampled_before - look_back for start in starts], tolerance
    )
    return SliceBoundaries(
        tuple(group_by), tuple(order_by), look_back, starts, overlap_starts
    )


def _sample_keys(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], sample_size: int
) -> tuple[pa.Table, float]:
    """Return a sorted random sample of up to `sample_size` sort keys and an estimated row count.

    The sample holds the keys with the lowest random draws (bottom-k sampling), and the highest of
    those draws gives the row count estimate. For file sources the sampling fraction is derived from
    the data size, so rows are only counted if that yields too few keys.
    """
    keys_df = rows.select(*group_by, *order_by)
    draws_df = _with_null_flags(keys_df, keys_df.columns).withColumn("_draw", rand(0))
    size_in_bytes = keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    row_count_estimators = (
        [lambda: size_in_bytes // STORED_BYTES_PER_KEY]
        if len(keys_df._jdf.inputFiles())
        else []
    )
    for count_rows in [*row_count_estimators, keys_df.count]:
        fraction = min(1.0, 2 * sample_size / max(count_rows(), 1))
        sample = (
            draws_df.where(col("_draw") < fraction)
            .orderBy("_draw")
            .limit(sample_size)
            .sortWithinPartitions(*sort_key(keys_df.columns))
            .select(
                to_json(
                    struct(*sort_key(keys_df.columns)), _LOSSLESS_JSON_OPTIONS
                ).alias("key"),
                to_json(struct(*sort_key(group_by)), _LOSSLESS_JSON_OPTIONS).alias(
                    "group"
                ),
                expr(_group_hash(group_by)).alias("group_hash"),
                col(quoted(keys_df.columns[0])).alias("leading_value"),
                "_draw",
            )
            .toArrow()
        )
        if fraction == 1 or 2 * len(sample) >= sample_size:
            break
    max_draw = (
        pc.max(sample["_draw"]).as_py() if len(sample) == sample_size else fraction
    )
    return sample.drop_columns("_draw"), len(sample) / max_draw


def _choose_split_points(
    sample: pa.Table, positions: Sequence[int], tolerance: int
) -> tuple[SplitPoint, ...]:
    """Return a split point per sample position, snapped to its group start within `tolerance`."""
    groups = sample["group"]
    group_starts = [0, *np.flatnonzero(pc.not_equal(groups[1:], groups[:-1])) + 1]

    def get_split_point(position: int) -> SplitPoint:
        if position < 0:
            return SplitPoint(-1, "{}")
        key, group_key, *group_fields = (
            column[position].as_py() for column in sample.columns
        )
        group_start = int(group_starts[bisect_right(group_starts, position) - 1])
        if position - group_start <= tolerance:
            return SplitPoint(group_start, group_key)
        return SplitPoint(position, key, *group_fields)

    return tuple(map(get_split_point, positions))


def _with_range_index(
    rows: DataFrame, key: Sequence[str], points: Sequence[SplitPoint]
) -> DataFrame:
    """Add `_passed`, the number of split points at or before the row, using binary search.

    Each step determines one bit of the result by comparing the row's key with one pivot.
    """
    key_type = rows.select(*key).schema.toNullable()
    rows = rows.withColumns({"_key": struct(*key).cast(key_type), "_passed": lit(0)})
    for bit in reversed(range(len(points).bit_length())):
        pivots_json = ",".join(
            point.key for point in points[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivots = from_json(
            lit(f"[{pivots_json}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
        )
        bit_value = when(get(pivots, "_passed") <= col("_key"), 1).otherwise(0)
        rows = rows.withColumn("_passed", expr("2 * _passed") + bit_value)
    return rows.drop("_key")


def _null_flag_name(name: str) -> str:
    return f"_no_{name}"


def _with_null_flags(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({_null_flag_name(name): isnull(name) for name in columns})


def _group_hash(group_by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, sort_key(group_by))])})"


def _is_in(expression: str, values: set[int]) -> str:
    return f"{expression} IN ({', '.join(map(str, sorted(values)))})"
