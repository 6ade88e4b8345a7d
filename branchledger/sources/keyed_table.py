"""A versioned Parquet table with one row per key and atomic upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from branchledger.functions.amounts import total
from branchledger.operators.dedup import last_per_key
from branchledger.operators.joins import (
    build_period_filter,
    null_safe_join,
    split_by_keys,
    union_by_name,
)
from branchledger.sources.files import SharedPath
from branchledger.sources.journal import Journal
from branchledger.sources.workspace import staging

# Change sets are compacted into one when there are this many. The snapshot can be very large, so
# compaction only rewrites it once the changes reach this fraction of its size.
MAX_PENDING_CHANGES = 16
SNAPSHOT_REWRITE_SHARE = 0.1


@dataclass(frozen=True)
class _TableVersion:
    """A journal entry listing the table's data directories, with changes ordered oldest first."""

    schema: str
    snapshot: str
    changes: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table: a snapshot plus later change sets, since Parquet is immutable.

    An upsert writes only the changed rows to a new directory, then commits that directory to the
    table's journal. A job that fails midway therefore leaves the table unchanged, and previously
    read DataFrames stay valid. The job's `progress` is committed in the same journal entry, so data
    and progress are always consistent. Concurrent writers are not supported.

    Stored rows unaffected by a change are filtered out at the scan rather than shuffled. Keys
    listed in `periods`, such as year and month, are partition columns and allow partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        periods: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._periods = list(periods)
        self._spark = spark
        self._data = SharedPath(spark, str(root)) / "data"
        self._journal = Journal(spark, f"{root}/journal")

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist yet."""
        return self._journal.last_number()

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata from the latest commit."""
        return self._at(version).progress if (version := self.version()) else {}

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at `version`, defaulting to the latest."""
        state = self._at(self.version() if version is None else version)
        snapshot = self._newest(state.schema, [state.snapshot])
        if not state.changes:
            return snapshot
        changed = self._newest(state.schema, state.changes)
        _, unchanged = split_by_keys(snapshot, changed, self.keys)
        return union_by_name([unchanged, changed])

    def read_matching(
        self, rows: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match `rows` on the join keys `on` (default: all keys).

        The result has the same columns as `rows`. Materialize `rows` first, as it is read several
        times.
        """
        state = self._at(self.version())
        history = self._history(state.schema, [state.snapshot, *state.changes])
        if self._periods:
            history = history.where(build_period_filter(rows, self._periods))
        history = history.select(*rows.columns, "_written")
        matched, _ = split_by_keys(history, rows, on or self.keys)
        return (
            self._last_written(matched) if state.changes else matched.drop("_written")
        )

    def read_with_actions(self, since: int) -> DataFrame:
        """Read the table with each row's `action` since a version: inserted, updated or kept."""
        baseline = self.read(since)
        states = [self._at(version) for version in range(since + 1, self.version() + 1)]
        if not states:
            return baseline.withColumn("action", lit("kept"))
        changed = self._newest(
            states[-1].schema, [state.changes[-1] for state in states]
        )
        replaced, unchanged = split_by_keys(baseline, changed, self.keys)
        updated_keys = replaced.select(*self.keys, lit("updated").alias("action"))
        upserted = null_safe_join(changed, updated_keys, self.keys, "left").fillna(
            {"action": "inserted"}
        )
        return union_by_name([unchanged.withColumn("action", lit("kept")), upserted])

    def upsert(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key. The first upsert creates the table."""
        version = self.version()
        schema = rows.schema.toNullable().toDDL()
        if version == 0:
            state = _TableVersion(schema, self._write(rows))
        else:
            state = self._at(version)
            if schema != state.schema:
                raise ValueError(
                    f"cannot merge ({schema}) into a table of ({state.schema})"
                )
            state = self._compacted(state, version)
            state = replace(state, changes=[*state.changes, self._write(rows)])
        if progress is not None:
            state = replace(state, progress=dict(progress))
        self._journal.write(version + 1, asdict(state))

    def add(
        self,
        increments: DataFrame,
        progress: Mapping[str, Any],
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Add `increments` to the stored sums and counts. `derive` adds any derived columns."""
        sums = [
            total(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        with staging(self._spark) as stage:
            if self.version():
                increments = stage(increments)
                increments = union_by_name([increments, self.read_matching(increments)])
            self.upsert(derive(increments.groupBy(*self.keys).agg(*sums)), progress)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes.

        They are safe to delete while no job is running.
        """
        state = self._at(self.version())
        referenced = {state.snapshot, *state.changes}
        return [
            str(self._data / name)
            for name in self._data.names()
            if name not in referenced
        ]

    def _at(self, version: int) -> _TableVersion:
        if version == 0:
            raise FileNotFoundError(f"no table has been written to {self._data}")
        return _TableVersion(**self._journal.read(version))

    def _compacted(self, state: _TableVersion, version: int) -> _TableVersion:
        if len(state.changes) < MAX_PENDING_CHANGES:
            return state
        changed_bytes = sum((self._data / folder).size() for folder in state.changes)
        if (
            changed_bytes
            >= SNAPSHOT_REWRITE_SHARE * (self._data / state.snapshot).size()
        ):
            return replace(state, snapshot=self._write(self.read(version)), changes=[])
        return replace(
            state, changes=[self._write(self._newest(state.schema, state.changes))]
        )

    def _newest(self, schema: str, folders: Sequence[str]) -> DataFrame:
        history = self._history(schema, folders)
        return (
            self._last_written(history)
            if len(folders) > 1
            else history.drop("_written")
        )

    def _last_written(self, history: DataFrame) -> DataFrame:
        return last_per_key(history, self.keys, ["_written"]).drop("_written")

    def _history(self, schema: str, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(schema)
        columns = StructType.fromDDL(schema).names
        return union_by_name(
            reader.parquet(str(self._data / folder)).select(
                *columns, lit(write_order).alias("_written")
            )
            for write_order, folder in enumerate(folders)
        )

    def _write(self, rows: DataFrame) -> str:
        folder = uuid4().hex
        if self._periods:
            rows = rows.hint("rebalance", *self._periods)
        rows.write.partitionBy(self._periods).parquet(str(self._data / folder))
        return folder
