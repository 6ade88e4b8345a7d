"""Corpus-wide lookups for every position of every text, shuffling only a few bytes per position.

Exploding to one row per word or byte position would be many times larger than the corpus. Instead,
documents are shuffled once into blocks of a few megabytes. Each block deduplicates the records for
its positions and sends them to hash buckets in the packed row format of `lookups`.

This limits skew: even a hot key that makes up a third of the corpus sends only one record per
block, and the bucket processes those as a stream. All steps are deterministic, so Spark can safely
recompute partitions after an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from branchledger.llm.arrays import unpack_binary
from branchledger.llm.corpus import as_arrow_schema, doc_id, limit_arrow_batches
from branchledger.llm.lookups import MESSAGE_SCHEMA, Bucket, Lookup, ShuffleRoute
from branchledger.operators.joins import broadcast_if_small, union_by_name
from branchledger.parallel import get_shuffle_partitions
from branchledger.sources.workspace import materialize

BLOCK_BYTES = 4 << 20
# A small corpus uses smaller blocks, down to this size, so that no task is idle.
MIN_BLOCK_BYTES = 128 << 10
# Per-row overhead added to the text size, so that blocks of tiny rows are also bounded.
ROW_BYTES = 32
# Replaces null ids so that they sort last.
MAX_DOC_ID = 2**63 - 1


class Block(NamedTuple):
    """A batch of documents sorted by id, with their texts stored as a ragged byte array."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


# A generator that yields lookups, receives their responses, and returns the block's result columns.
BlockJob = Callable[[Block], Generator[Lookup, np.ndarray, list]]


@dataclass(frozen=True)
class BlockedCorpus:
    rows: DataFrame
    blocks: int
    bytes_per_block: int
    route: ShuffleRoute

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        block_bytes: int,
        passthrough_cols: Sequence[Column] = (),
    ) -> BlockedCorpus:
        """Hash-partition documents into blocks by id and text, spreading duplicate texts evenly.

        Rows with the same id and text that would overflow a block are salted by input position.
        """
        limit_arrow_batches(docs_df.sparkSession)
        rows = docs_df.select(
            doc_id(), col("text").cast("string").alias("text"), *passthrough_cols
        )
        keyed_df = rows.withColumn("key", xxhash64("doc_id", "text"))
        bytes_expr = F.sum(expr(f"nvl(octet_length(text), 0) + {ROW_BYTES}")).alias(
            "bytes"
        )
        sizes_df = keyed_df.groupBy("key").agg(bytes_expr, count("*").alias("copies"))
        sizes_df = sizes_df.withColumn(
            "parts", expr(f"least(copies, ceil(bytes / {block_bytes}))")
        )
        total_bytes, max_parts = sizes_df.selectExpr(
            "nvl(sum(bytes), 1)", "nvl(max(parts), 1)"
        ).first()
        if max_parts > 1:
            skewed_keys_df = broadcast_if_small(
                materialize(sizes_df.where("parts > 1"))
            )
            keyed_df = (
                keyed_df.withColumn("place", monotonically_increasing_id())
                .join(skewed_keys_df, "key", "left")
                .withColumn("key", expr("xxhash64(key, place % nvl(parts, 1))"))
            )

        num_partitions = get_shuffle_partitions(docs_df.sparkSession)
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            min(num_partitions, math.ceil(total_bytes / MIN_BLOCK_BYTES)),
        )
        num_partitions = min(num_partitions, num_blocks)
        blocked_df = keyed_df.selectExpr(
            *rows.columns, f"int(pmod(key, {num_blocks})) AS block"
        )
        bytes_per_block = math.ceil(total_bytes / num_blocks)
        route = ShuffleRoute.between(num_blocks, bytes_per_block, num_partitions)
        return cls(
            blocked_df.repartitionById(num_partitions, "block"),
            num_blocks,
            bytes_per_block,
            route,
        )

    def run(
        self,
        job: BlockJob,
        bucket_factories: Sequence[Callable[[], Bucket]],
        result_ddl: str,
    ) -> DataFrame:
        """Run `job` on every block. `bucket_factories` has one factory per lookup the job makes.

        Each lookup is one pass over the blocks, in which the job is replayed from the start with
        the responses received so far. All passes form a single query plan and reuse the same
        shuffle of the texts. The result has `doc_id`, the passthrough columns and the columns in
        `result_ddl`.
        """
        answer_types = [
            bucket_factory().answer_type for bucket_factory in bucket_factories
        ]
        reply_dfs: list[DataFrame] = []
        for step, bucket_factory in enumerate(bucket_factories):
            emit_requests = partial(
                _emit_lookup_requests,
                partial(_replay_job, job, self.route, answer_types[:step]),
            )
            replies = self.route.replies(
                self._each_block(emit_requests, reply_dfs, MESSAGE_SCHEMA),
                bucket_factory,
            )
            reply_dfs.append(replies.withColumn("step", lit(step)))
        passthrough_schema = self.rows.drop("text", "block").schema
        schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
        resume = partial(_replay_job, job, self.route, answer_types)
        return self._each_block(
            partial(_emit_results, resume, as_arrow_schema(schema)), reply_dfs, schema
        )

    def _each_block(
        self, func: Callable, reply_dfs: Sequence[DataFrame], schema: str | StructType
    ) -> DataFrame:
        grouped_docs = self.rows.groupBy("block")
        if not reply_dfs:
            return grouped_docs.applyInArrow(lambda rows: func(rows, None), schema)
        grouped_replies = (
            union_by_name(reply_dfs)
            .repartitionById(self.route.tasks, "block")
            .groupBy("block")
        )
        return grouped_docs.cogroup(grouped_replies).applyInArrow(
            lambda rows, replies: func(rows, replies), schema
        )


def _replay_job(
    job: BlockJob,
    route: ShuffleRoute,
    answer_types: Sequence[np.dtype],
    rows: pa.Table,
    replies: pa.Table | None,
) -> Lookup | list:
    """Replay the job with the available responses and return its next lookup or final result."""
    generator = job(
        Block(
            rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy(),
            *unpack_binary(rows["text"]),
        )
    )
    lookup = route.addressed(next(generator))
    for step, answer_type in enumerate(answer_types):
        responses = lookup.answers(
            replies.filter(pc.equal(replies["step"], step)), answer_type
        )
        try:
            lookup = route.addressed(generator.send(responses))
        except StopIteration as stop:
            return stop.value
    return lookup


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _emit_lookup_requests(
    resume: Callable, rows: pa.Table, replies: pa.Table | None
) -> pa.Table:
    lookup = resume(_sort_documents(rows.select(["doc_id", "text"])), replies)
    return lookup.parcels(rows["block"][0].as_py())


def _emit_results(
    resume: Callable, schema: pa.Schema, rows: pa.Table, replies: pa.Table | None
) -> pa.Table:
    rows = _sort_documents(rows)
    passthrough_cols = rows.drop_columns(["text", "block"]).columns
    return pa.table([*passthrough_cols, *resume(rows, replies)], schema=schema)
