"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results live there and not on executors, so losing an executor loses none of them.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from branchledger.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_dir().name


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="branchledger-", ignore_cleanup_errors=True
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return str(SharedPath(spark, shared_folder(spark)) / f"{label}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to avoid recomputation in plans that read them several times."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame as a temporary Parquet table, deleted on exit.

    Unlike a checkpoint, a staged table supports column pruning and has exact size statistics. A
    checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    with SharedPath(spark, shared_folder(spark)).temporary_folder() as staging_dir:

        def stage(rows: DataFrame) -> DataFrame:
            path = str(staging_dir / uuid4().hex)
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield stage
