"""Window functions over groups of any size, up to a whole table, in one shuffle.

Spark processes each window partition in a single task. That does not scale to a global row number
or lag, or to a skewed account that holds a third of all transactions.

`SlicedTable` range-partitions the rows into slices of roughly equal size, one per task, and runs
ordinary window functions within each. Dependencies between slices are handled in two ways:

* Slice boundaries fall between groups where possible. When a large group has to be split, its
  partial aggregates (a few rows per slice) are combined separately and broadcast back.
* For lags, each slice is prefixed with overlap rows: copies of the rows immediately before it.

Sampling is only used to choose the boundaries; every row is processed and results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from branchledger.functions.amounts import alias_columns, coalesce_zero
from branchledger.operators.cuts import (
    OWNER_SLICE_ID,
    IS_COPY,
    SLICE_ID,
    SliceBoundaries,
    choose_cuts,
    sort_key,
)
from branchledger.operators.joins import all_not_null, null_safe_join
from branchledger.sources.workspace import materialize


@dataclass(frozen=True)
class SlicedTable:
    """A sorted, range-partitioned table. Create it with `cut`, add columns, then call `rows`."""

    _cuts: SliceBoundaries
    _rows: DataFrame
    # Rows of groups that span slices, with the same columns. They skip the shuffle where possible.
    _split_rows: DataFrame | None

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        look_back: int = 0,
    ) -> SlicedTable:
        """Range-partition and sort `rows` by `group_by`, then `order_by`, ascending with nulls last.

        Together these columns must be unique. `look_back` is the maximum lag offset needed.
        The key columns are scanned several times, so materialize expensive inputs first.
        """
        boundaries = choose_cuts(rows, group_by, order_by, look_back)
        assigned_df = boundaries.deal(rows)
        # Use at least two partitions so that small and large tables get the same kind of plan.
        partitioned_df = assigned_df.repartitionById(
            max(2, boundaries.slices), SLICE_ID
        )
        # All windows reuse this sort, since each needs only a prefix of the sort key.
        partitioned_df = partitioned_df.sortWithinPartitions(SLICE_ID, *boundaries.key)
        return cls(
            boundaries, partitioned_df, boundaries.rows_of_split_groups(assigned_df)
        )

    def with_totals(
        self, sums: Mapping[str, Column], per: Sequence[str] = ()
    ) -> SlicedTable:
        """Add sums over each row's group, or over its subgroup defined by the `per` columns.

        Nulls count as 0. `per` must have low cardinality within a group, like the months of a year.
        """
        keys = [*self._cuts.group_by, *per]
        # If `per` is not among the ordering columns, Spark sorts the slice again.
        subgroup_keys = sort_key(per) if set(per) <= set(self._cuts.order_by) else per
        window = Window.partitionBy(
            SLICE_ID, *sort_key(self._cuts.group_by), *subgroup_keys
        )
        local_sums = {
            name: coalesce_zero(F.sum(value).over(window))
            for name, value in sums.items()
        }
        if self._split_rows is None:
            return self.with_columns(local_sums)

        summary_df = self._summarize(
            keys, sums, lambda value: coalesce_zero(F.sum(value))
        )
        global_sums = {name: col(_carry_column_name(name)) for name in sums}
        totals = {name: coalesce(global_sums[name], local_sums[name]) for name in sums}
        return replace(
            self,
            _rows=_join_summary(self._rows, summary_df, keys, totals),
            _split_rows=_join_summary(self._split_rows, summary_df, keys, global_sums),
        )

    def with_part_totals(
        self, sums: Mapping[str, Column], per: Sequence[str]
    ) -> SlicedTable:
        """Like `with_totals`, for any number of subgroups. `per` must be a prefix of `order_by`.

        Only subgroups that span slices are combined, so the slice count bounds the broadcast size.
        """
        keys = [*self._cuts.group_by, *self._leading(per)]
        window = Window.partitionBy(SLICE_ID, *sort_key(keys))
        local_sums = {
            name: coalesce_zero(F.sum(value).over(window))
            for name, value in sums.items()
        }
        if self._split_rows is None:
            return self.with_columns(local_sums)

        global_sums = {
            _carry_column_name(name): coalesce_zero(F.sum(value))
            for name, value in sums.items()
        }
        spans_slices = expr(f"min({OWNER_SLICE_ID}) < max({OWNER_SLICE_ID}) AS _is_cut")
        subgroups_df = self._split_rows.groupBy(*keys).agg(
            *alias_columns(global_sums), spans_slices
        )
        summary_df = materialize(subgroups_df.where("_is_cut").drop("_is_cut"))
        totals = {
            name: coalesce(_carry_column_name(name), local_sums[name]) for name in sums
        }
        return self._after_window(_join_summary(self._rows, summary_df, keys, totals))

    def with_running_totals(
        self, sums: Mapping[str, Column], per: Sequence[str] = ()
    ) -> SlicedTable:
        """Add cumulative sums within each group, including the current row. Nulls count as 0.

        The sums reset for each value of `per`, which must be a low-cardinality prefix of `order_by`.
        """
        window = self._group_window(per).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_original = ~col(IS_COPY)
        local_sums = {
            name: coalesce_zero(F.sum(when(is_original, value)).over(window))
            for name, value in sums.items()
        }
        if self._split_rows is None:
            return self.with_columns(local_sums)

        keys = [OWNER_SLICE_ID, *self._cuts.group_by, *per]
        preceding_slices = self._slices_of_group(per).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets_df = self._summarize(
            keys, sums, lambda value: F.sum(F.sum(value)).over(preceding_slices)
        )
        columns = {
            name: coalesce_zero(_carry_column_name(name)) + local_sums[name]
            for name in sums
        }
        return self._after_window(_join_summary(self._rows, offsets_df, keys, columns))

    def with_next(self, values: Mapping[str, Column]) -> SlicedTable:
        """Add lead values from the next row in the group, or null for the group's last row."""
        window = self._group_window()
        local_leads = {name: lead(value).over(window) for name, value in values.items()}
        if self._split_rows is None:
            return self.with_columns(local_leads)

        keys = [OWNER_SLICE_ID, *self._cuts.group_by]
        order_key = struct(*self._cuts.key)
        slice_window = self._slices_of_group()
        next_slice_df = self._summarize(
            keys, values, lambda v: lead(min_by(v, order_key)).over(slice_window)
        )
        is_last = lead(SLICE_ID).over(window).isNull()
        columns = {
            name: when(is_last, col(_carry_column_name(name))).otherwise(
                local_leads[name]
            )
            for name in values
        }
        return self._after_window(
            _join_summary(self._rows, next_slice_df, keys, columns)
        )

    def with_lags(self, lags: Mapping[str, tuple[Column | str, int]]) -> SlicedTable:
        """Add a lag column for each `(value, offset)` over the whole table, ignoring groups.

        Values may come from the input or from `with_totals`; overlap rows lack the other results.
        """
        if any(offset > self._cuts.look_back for _, offset in lags.values()):
            raise ValueError(
                f"this table can look back {self._cuts.look_back} rows at most"
            )
        window = Window.partitionBy(SLICE_ID).orderBy(*self._cuts.key)
        columns = {name: F.lag(*lag).over(window) for name, lag in lags.items()}
        return self._after_window(self._rows.withColumns(columns))

    def with_columns(self, columns: Mapping[str, Column]) -> SlicedTable:
        """Add columns that depend only on the current row."""
        return self._row_by_row(lambda rows: rows.withColumns(dict(columns)))

    def where(self, condition: Column) -> SlicedTable:
        """Filter rows. This also filters the overlap rows, so lags cannot be added afterwards."""
        filtered = self._row_by_row(lambda rows: rows.where(condition))
        return replace(filtered, _cuts=replace(self._cuts, look_back=0))

    def rows(self) -> DataFrame:
        """Return the result as a DataFrame, without overlap rows or helper columns."""
        return self._rows.where(f"NOT {IS_COPY}").drop(*self._cuts.helper_columns)

    def _row_by_row(self, step: Callable[[DataFrame], DataFrame]) -> SlicedTable:
        split_rows = None if self._split_rows is None else step(self._split_rows)
        return replace(self, _rows=step(self._rows), _split_rows=split_rows)

    def _after_window(self, rows: DataFrame) -> SlicedTable:
        return replace(
            self, _rows=rows, _split_rows=self._cuts.rows_of_split_groups(rows)
        )

    def _summarize(
        self,
        keys: Sequence[str],
        values: Mapping[str, Column],
        agg_func: Callable[[Column], Column],
    ) -> DataFrame:
        aggregates = {
            _carry_column_name(name): agg_func(value) for name, value in values.items()
        }
        return materialize(
            self._split_rows.groupBy(*keys).agg(*alias_columns(aggregates))
        )

    def _leading(self, per: Sequence[str]) -> tuple[str, ...]:
        if tuple(per) != self._cuts.order_by[: len(per)]:
            raise ValueError(f"this table is not ordered by {', '.join(per)} first")
        return tuple(per)

    def _group_window(self, per: Sequence[str] = ()) -> WindowSpec:
        window = Window.partitionBy(
            SLICE_ID, *sort_key(self._cuts.group_by + self._leading(per))
        )
        return window.orderBy(*sort_key(self._cuts.order_by[len(per) :]))

    def _slices_of_group(self, per: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._cuts.group_by, *per).orderBy(OWNER_SLICE_ID)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], row_id: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Add group-level sums to every row. The sums are null for rows with a null key."""
    totals_df = SlicedTable.cut(rows, keys, [row_id]).with_totals(sums).rows()
    return totals_df.withColumns(
        {name: when(all_not_null(keys), col(name)) for name in sums}
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int
) -> DataFrame:
    """Add a consecutive global row number. Output partitions, and so files, follow that order."""
    numbered_df = (
        SlicedTable.cut(rows, [], order_by).with_running_totals({name: lit(1)}).rows()
    )
    return numbered_df.withColumn(name, col(name) + (start - 1))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    columns: dict[str, Column],
) -> DataFrame:
    # Each boundary splits at most one group, so the slice count bounds the broadcast size.
    joined_df = null_safe_join(rows, broadcast(summary_df), keys, "left")
    return joined_df.withColumns(columns).drop(*map(_carry_column_name, columns))
