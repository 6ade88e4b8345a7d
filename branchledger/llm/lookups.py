"""Batched lookups from blocks to hash buckets, designed to minimize the number of shuffled rows.

All records from one block to one bucket are packed into a single row, called a message. Responses
preserve record order, so record positions never need to be shuffled.

The numbers of blocks and buckets both grow with the corpus, so beyond a few hundred gigabytes a
message would hold little more than one record. At that scale the shuffle runs in two stages, with
the n blocks and n buckets split into groups of sqrt(n). A block sends one message to each bucket
group, and a relay for each pair of groups repacks the records by bucket. A relay holds about as
much data as one block sends, and at 100 TB a message still covers over a hundred words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from branchledger.llm.arrays import (
    to_arrow_keys,
    factorize,
    pack_binary,
    run_starts,
    unpack_binary,
)

MESSAGE_SCHEMA = "block int, bucket int, payload binary"
# Relays shuffle every record twice, which only pays off when a direct message would cover fewer
# bytes of text than this.
MIN_PARCEL_TEXT_BYTES = 32


class Lookup(NamedTuple):
    """A batch of fixed-width records and the destination bucket of each."""

    buckets: np.ndarray
    records: np.ndarray

    def parcels(self, sender_id: int) -> pa.Table:
        order = self._order()
        buckets = self.buckets[order].astype(np.int32)
        bucket_starts = run_starts(buckets)
        payloads = pack_binary(
            self.records.take(order), np.append(bucket_starts, len(order))
        )
        sender_ids = np.full(len(bucket_starts), sender_id, np.int32)
        return pa.table(
            {"block": sender_ids, "bucket": buckets[bucket_starts], "payload": payloads}
        )

    def answers(self, responses: pa.Table, answer_type: np.dtype) -> np.ndarray:
        """Unpack the responses to `parcels` into one result per record, in the original order."""
        results = np.empty(len(self.records), answer_type)
        results[self._order()] = unpack_binary(responses.sort_by("bucket")["payload"])[
            0
        ].view(answer_type)
        return results

    def _order(self) -> np.ndarray:
        downcast = self.buckets.astype(np.min_scalar_type(self.buckets.max(initial=0)))
        return np.argsort(downcast, kind="stable")


class Bucket(Protocol):
    """A hash bucket that ingests all of its records, then returns a result for each one."""

    record_type: np.dtype
    answer_type: np.dtype

    def add(self, records: np.ndarray) -> None: ...

    def answer(self, records: np.ndarray) -> np.ndarray: ...


class MinIdBucket:
    """A bucket that tracks the minimum id per key and flags the records with a larger id."""

    answer_type = np.dtype(bool)

    def __init__(self, key_type: np.dtype) -> None:
        self.held = self.claims(np.empty(0, key_type), np.empty(0, np.int64))
        self.record_type = self.held.dtype

    @staticmethod
    def claims(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        raw_type = np.dtype((np.void, keys.itemsize))
        records = np.empty(len(keys), [("key", raw_type), ("id", np.int64)])
        records["key"], records["id"] = keys.view(raw_type), ids
        return records

    def add(self, records: np.ndarray) -> None:
        combined = np.concatenate([self.held, records])
        codes, first_indices = factorize(combined["key"])
        min_ids = combined["id"][first_indices]
        np.minimum.at(min_ids, codes, combined["id"].copy())
        self.held = self.claims(combined["key"][first_indices], min_ids)

    def places(self, records: np.ndarray) -> np.ndarray:
        """Return the index of each record's key in `held`."""
        return pc.index_in(
            to_arrow_keys(records["key"]), to_arrow_keys(self.held["key"])
        ).to_numpy()

    def answer(self, records: np.ndarray) -> np.ndarray:
        return self.held["id"][self.places(records)] < records["id"]


class ShuffleRoute(NamedTuple):
    """Routes records from n blocks to n buckets: directly if `group` is 1, otherwise via relays."""

    tasks: int
    group: int

    @classmethod
    def between(cls, num_blocks: int, bytes_per_block: int, tasks: int) -> ShuffleRoute:
        is_direct = bytes_per_block >= MIN_PARCEL_TEXT_BYTES * num_blocks
        return cls(tasks, 1 if is_direct else math.ceil(math.sqrt(num_blocks)))

    def addressed(self, lookup: Lookup) -> Lookup:
        """Prepare a lookup for sending, tagging each record with its final bucket if relayed."""
        if self.group == 1:
            return lookup
        records = np.empty(len(lookup.records), _addressed_dtype(lookup.records.dtype))
        groups, records["place"] = np.divmod(lookup.buckets, self.group)
        records["record"] = lookup.records
        return Lookup(groups, records)

    def replies(
        self, messages: DataFrame, bucket_factory: Callable[[], Bucket]
    ) -> DataFrame:
        """Return the messages of `addressed` lookups with each record replaced by its result."""
        if self.group == 1:
            return _serve_lookups(messages, bucket_factory, self.tasks)
        bucket = bucket_factory()
        build_lookup = partial(_build_relay_lookup, self.group, bucket.record_type)
        answer_type = bucket.answer_type

        def forward_requests(held: pa.Table) -> pa.Table:
            lookup, _ = build_lookup(held.sort_by("block"))
            return lookup.parcels(held["relay"][0].as_py())

        def route_responses(held: pa.Table, responses: pa.Table) -> pa.Table:
            held = held.sort_by("block")
            lookup, offsets = build_lookup(held)
            payloads = pack_binary(lookup.answers(responses, answer_type), offsets)
            return held.select(["block", "bucket"]).append_column("payload", payloads)

        relay_id = expr(f"block - block % {self.group} + bucket")
        relays = messages.withColumn("relay", relay_id).repartitionById(
            self.tasks, "relay"
        )
        forwarded = relays.groupBy("relay").applyInArrow(
            forward_requests, MESSAGE_SCHEMA
        )
        responses = _serve_lookups(
            forwarded, bucket_factory, self.tasks
        ).repartitionById(self.tasks, "block")
        cogrouped = relays.groupBy("relay").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(route_responses, MESSAGE_SCHEMA)


def _addressed_dtype(record_type: np.dtype) -> np.dtype:
    """Return the dtype of a relayed record. `place` is its bucket's index within the group."""
    return np.dtype([("place", np.uint16), ("record", record_type)])


def _build_relay_lookup(
    group: int, record_type: np.dtype, held: pa.Table
) -> tuple[Lookup, np.ndarray]:
    """Merge a relay's messages into one lookup and return it with each message's record offset."""
    data, offsets = unpack_binary(held["payload"])
    records = data.view(_addressed_dtype(record_type))
    buckets = held["bucket"][0].as_py() * group + records["place"].astype(np.int64)
    return Lookup(buckets, records["record"]), offsets // records.itemsize


def _serve_lookups(
    messages: DataFrame, bucket_factory: Callable[[], Bucket], tasks: int
) -> DataFrame:
    """Build each bucket from its messages, then probe it with the same messages.

    Spark's sort delivers the messages once per phase, so no task has to buffer them in memory.
    """
    return (
        messages.repartitionById(tasks, "bucket")
        .withColumn("is_asking", explode(array(lit(0), lit(1))))
        .sortWithinPartitions("bucket", "is_asking")
        .mapInArrow(
            lambda batches: _serve_partition(bucket_factory, batches), MESSAGE_SCHEMA
        )
    )


def _serve_partition(
    bucket_factory: Callable[[], Bucket], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(
        _split_batches(batches), lambda run: run["bucket"][0].as_py()
    ):
        bucket = bucket_factory()
        for run in runs:
            data, offsets = unpack_binary(run["payload"])
            records = data.view(bucket.record_type)
            if run["is_asking"][0].as_py():
                payloads = pack_binary(
                    bucket.answer(records), offsets // records.itemsize
                )
                yield run.select(["block", "bucket"]).append_column("payload", payloads)
            else:
                bucket.add(records)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the bucket or the phase (`is_asking`) changes."""
    for batch in batches:
        keys = (
            2 * batch["bucket"].to_numpy().astype(np.int64)
            + batch["is_asking"].to_numpy()
        )
        for start, end in pairwise([*run_starts(keys), len(keys)]):
            yield batch.slice(start, end - start)
