"""Backfill a streaming job from historical data, then run it on its landing folders.

Streaming state can only be built by the job itself, so each input stream unions two sources: the
historical table, which is read in place until the first run completes, and the landing folder of
the live feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from branchledger.operators.conform import has_row_id, with_row_id
from branchledger.sources.files import SharedPath
from branchledger.sources.layers import Layer, Location, ParquetLayer, open_layer
from branchledger.streaming.home import (
    StreamWorkspace,
    await_all,
    file_stream_reader,
    read_landing,
)
from branchledger.tables import TableSpec


def landing_folder(workspace: StreamWorkspace, spec: TableSpec) -> SharedPath:
    """Return the folder where the live feed writes a table's new raw Parquet files."""
    return SharedPath(workspace.spark, workspace.root) / "landing" / spec.name


def mark_backfill_complete(workspace: StreamWorkspace) -> None:
    """Switch the job to the live feed only. If called before the first run, skips the backfill."""
    _backfill_marker_path(workspace).make_folder()


def run_with_backfill(
    workspace: StreamWorkspace,
    start_queries: Callable[..., Sequence[StreamingQuery]],
    history_location: Location,
    *specs: TableSpec,
) -> None:
    """Run `start_queries(workspace, *streams)` on the tables' unprocessed history and new files.

    An interrupted backfill resumes from its checkpoint, so the historical tables must not change
    until it completes. After that, only their schemas are read.
    """
    layer = open_layer(workspace.spark, history_location)
    session = workspace.stream_session()

    def run_queries(job_workspace: StreamWorkspace) -> None:
        await_all(
            start_queries(
                job_workspace,
                *(_read_stream(session, workspace, layer, spec) for spec in specs),
            )
        )

    needs_backfill = not _backfill_marker_path(workspace).exists()
    if needs_backfill:
        run_queries(replace(workspace, interval=None))
        mark_backfill_complete(workspace)
    if workspace.interval or not needs_backfill:
        run_queries(workspace)


def _backfill_marker_path(workspace: StreamWorkspace) -> SharedPath:
    """Return the path of the empty folder that marks the backfill as complete.

    A source cannot be removed from a checkpointed query, so this folder also replaces the
    historical table as a placeholder source.
    """
    return SharedPath(workspace.spark, workspace.root) / "end-of-history"


def _read_stream(
    session: SparkSession, workspace: StreamWorkspace, layer: Layer, spec: TableSpec
) -> DataFrame:
    source_df = layer.read(spec.name)
    schema = with_row_id(source_df).schema
    landing_folder(workspace, spec).make_folder()
    live_df = read_landing(session, str(landing_folder(workspace, spec)), schema)

    if _backfill_marker_path(workspace).exists():
        history_df = read_landing(
            session, str(_backfill_marker_path(workspace)), schema
        )
    elif isinstance(layer, ParquetLayer) and has_row_id(source_df):
        path = layer.path(spec.name)
        # The streaming file source can only read a single file through a glob pattern.
        pattern = (
            f"{path[:-1]}[{path[-1]}]" if SharedPath(session, path).is_file() else path
        )
        history_df = file_stream_reader(session, schema).parquet(pattern)
    else:
        snapshot_layer = ParquetLayer(workspace.spark, f"{workspace.root}/history")
        snapshot_layer.append_once(spec.name, "copy", layer.read_numbered(spec.name))
        history_df = read_landing(session, snapshot_layer.path(spec.name), schema)
    return live_df.unionByName(history_df)
