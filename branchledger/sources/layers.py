"""Storage layers: named sets of tables, such as bronze, silver and gold.

Jobs only read or overwrite whole tables, so they run unchanged on Parquet directories, catalog
databases and, through `jdbc.JdbcLayer`, SQL database schemas.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchledger.functions.parsing import quoted
from branchledger.operators.conform import has_row_id, with_row_id
from branchledger.operators.joins import broadcast_if_small
from branchledger.operators.slices import with_row_number
from branchledger.parallel import map_concurrently
from branchledger.sources.files import SharedPath
from branchledger.sources.workspace import materialize, new_scratch_path
from branchledger.tables import ROW_ID


@dataclass(frozen=True)
class Layer(ABC):
    spark: SparkSession

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of a table."""

    @abstractmethod
    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with `rows`.

        An existing table is only modified after the new rows have been materialized to shared
        storage, so a failed computation leaves it intact.
        """

    def has_finished_files(self, table: str) -> bool:
        """Return whether the table is a Parquet directory that Spark has finished writing."""
        return False

    def copy_over(self, table: str, materialized_df: DataFrame) -> None:
        """Like `replace`, for rows that this run has already materialized to shared storage."""
        self.replace(table, materialized_df)

    def read_numbered(self, table: str) -> DataFrame:
        """Read a table with row IDs. Missing IDs are assigned in read order and materialized."""
        rows = self.read(table)
        return rows if has_row_id(rows) else materialize(with_row_id(rows))

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        return map_concurrently(self.spark, self.read, tables)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )


@dataclass(frozen=True)
class ParquetLayer(Layer):
    """A layer that stores each table as a Parquet file or directory named `<table>.parquet`."""

    root: str

    def path(self, table: str) -> str:
        return output_path(self.root, table, ".parquet")

    def tables(self) -> list[str]:
        names = SharedPath(self.spark, self.root).names()
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def read_numbered(self, table: str) -> DataFrame:
        """Read a table with row IDs. Missing IDs are assigned by file path, then row index."""
        rows = self.read(table)
        if has_row_id(rows):
            return rows
        with_metadata = rows.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )
        files = with_row_number(
            materialize(with_metadata.select("_file").distinct()), ["_file"], "_no", 0
        )
        numbered = with_metadata.join(broadcast_if_small(materialize(files)), "_file")
        row_id = expr("shiftleft(_no, 40) + _row")
        return numbered.withColumn(ROW_ID, row_id).drop("_file", "_no", "_row")

    def replace(self, table: str, rows: DataFrame) -> None:
        prepare_overwrite(self.path(table), rows).write.mode("overwrite").parquet(
            self.path(table)
        )

    def has_finished_files(self, table: str) -> bool:
        return (SharedPath(self.spark, self.path(table)) / "_SUCCESS").exists()

    def copy_over(self, table: str, materialized_df: DataFrame) -> None:
        """Overwrite a completed Spark output directly; otherwise use `replace` and its checks."""
        if self.has_finished_files(table):
            materialized_df.write.mode("overwrite").parquet(self.path(table))
        else:
            self.replace(table, materialized_df)

    def append_once(self, table: str, part: str, rows: DataFrame) -> None:
        """Atomically write `rows` as partition `part` (e.g. "batch=7") unless it already exists."""
        target = SharedPath(self.spark, self.path(table)) / part
        if not target.exists():
            with SharedPath(self.spark, self.root).temporary_folder() as temp_dir:
                rows.write.parquet(str(temp_dir))
                temp_dir.move_to(target)


@dataclass(frozen=True)
class CatalogLayer(Layer):
    """A layer backed by a database in the session catalog."""

    database: str

    def identifier(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        if self.spark.catalog.tableExists(self.identifier(table)):
            rows = materialize(rows)
        rows.write.mode("overwrite").saveAsTable(self.identifier(table))


@dataclass(frozen=True)
class RenamedLayer(Layer):
    """A layer wrapper that maps the logical table names used by jobs to physical names."""

    layer: Layer
    names: Mapping[str, str]

    def stored_name(self, table: str) -> str:
        return self.names.get(table, table)

    def read(self, table: str) -> DataFrame:
        return self.layer.read(self.stored_name(table))

    def read_numbered(self, table: str) -> DataFrame:
        return self.layer.read_numbered(self.stored_name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        self.layer.replace(self.stored_name(table), rows)

    def has_finished_files(self, table: str) -> bool:
        return self.layer.has_finished_files(self.stored_name(table))

    def copy_over(self, table: str, materialized_df: DataFrame) -> None:
        self.layer.copy_over(self.stored_name(table), materialized_df)


# A layer, or the path of a Parquet directory to open as one.
Location = Layer | str | os.PathLike


def open_layer(spark: SparkSession, location: Location) -> Layer:
    if isinstance(location, Layer):
        return location
    return ParquetLayer(spark, SharedPath(spark, os.fspath(location)).resolved())


def open_target_layer(
    spark: SparkSession, location: Location | None, label: str
) -> Layer:
    """Open a job's output layer at `location`, or at a new scratch path if it is None."""
    return open_layer(
        spark, new_scratch_path(spark, label) if location is None else location
    )


def require_distinct_layers(*layers: Layer) -> None:
    """Raise ValueError if any layers are equal, so a job cannot overwrite its own input."""
    for index, layer in enumerate(layers):
        if layer in layers[:index]:
            raise ValueError("a job's source and target layers must differ")


def output_path(root: str, name: str, suffix: str = "") -> str:
    """Build an output path under `root`, validating `name` to prevent path traversal."""
    if not re.fullmatch(r"\w[\w .-]*", name):
        raise ValueError(f"{name!r} is not a usable table name")
    return f"{root.rstrip('/')}/{name}{suffix}"


def prepare_overwrite(path: str, rows: DataFrame) -> DataFrame:
    """Return `rows`, materialized first if they will overwrite existing data at `path`.

    Raises FileExistsError if the existing data is not Spark output, in case the path is wrong.
    """
    names = SharedPath(rows.sparkSession, path).names()
    non_spark_files = [
        name for name in names if not name.startswith(("part-", "_", "."))
    ]
    if non_spark_files and "_SUCCESS" not in names:
        raise FileExistsError(
            f"will not replace {path}: Spark did not write {non_spark_files[0]}"
        )
    return materialize(rows) if names else rows
