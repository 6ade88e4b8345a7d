"""Shared streaming utilities: file sources and a workspace for tables and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from branchledger.parallel import SHUFFLE_PARTITIONS
from branchledger.sources.keyed_table import KeyedTable
from branchledger.sources.layers import ParquetLayer
from branchledger.sources.workspace import is_single_process, new_scratch_path

MAX_BYTES_PER_BATCH = 256 * 2**30
# By default, Spark silently skips files more than a week older than the newest file it has seen,
# which can drop late-arriving, restored or moved files.
UNLIMITED_FILE_AGE = "1000000d"


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a stream reader with an explicit schema, bounded batch size and no file age limit."""
    options = {
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options)


def read_landing(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders."""
    return file_stream_reader(spark, schema).parquet(
        str(folder), recursiveFileLookup=True
    )


@dataclass(frozen=True)
class StreamWorkspace:
    """The working directory of a streaming job. Restarting with the same `root` resumes the job.

    With a trigger `interval` such as "1 minute", the job runs until stopped. Without one, it
    processes all available data and exits, which suits scheduled runs. `state_partitions` defaults
    to the session's shuffle partition count and cannot be changed after the first run.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def new(cls, spark: SparkSession) -> StreamWorkspace:
        """Create a scratch workspace on shared storage for a job that will not be resumed."""
        # Each partition writes state files in every batch, so use one per core in a single process.
        num_partitions = (
            spark.sparkContext.defaultParallelism if is_single_process(spark) else None
        )
        return cls(
            spark, new_scratch_path(spark, "stream"), state_partitions=num_partitions
        )

    @property
    def layer(self) -> ParquetLayer:
        """The Parquet layer that holds the job's append-only tables."""
        return ParquetLayer(self.spark, f"{self.root}/tables")

    def keyed_table(
        self, name: str, keys: Sequence[str], periods: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", keys, periods)

    def stream_session(self) -> SparkSession:
        """Return the session used to read the job's streams.

        A query takes its state partition count from the session's shuffle partitions setting, so
        a job that sets `state_partitions` gets a cloned session.
        """
        if self.state_partitions is None:
            return self.spark
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set(SHUFFLE_PARTITIONS, self.state_partitions)
        return session

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to a table in `layer`, using Spark's exactly-once file sink."""
        writer = df.writeStream.format("parquet").option("path", self.layer.path(name))
        return self._start(name, writer)

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` on each batch's new or updated rows. Failures can replay a batch."""
        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def keep_current(
        self, name: str, keys: Sequence[str], agg_df: DataFrame
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a keyed table. Batch writes are idempotent."""
        table = self.keyed_table(name, keys)
        return self.for_each_batch(
            name, agg_df, lambda batch_df, _: table.upsert(batch_df)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.root}/checkpoints/{name}"
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def is_new_batch(table: KeyedTable, batch_id: int) -> bool:
    """Return True if the table has not committed this batch. A retry may find that it has."""
    return batch_id > table.progress().get("batch_id", -1)


def apply_increments_once(
    table: KeyedTable, increments_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's increments to a table, unless an earlier attempt already committed them."""
    if is_new_batch(table, batch_id):
        table.add(increments_df, {"batch_id": batch_id})


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
