"""Document fingerprints from content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash of the last few bytes determines chunk boundaries, so an insertion only shifts
nearby boundaries. The cut condition is stricter before a chunk reaches the normal size and looser
after, which narrows the size distribution. A fingerprint is the set of a text's chunks, each stored
as a digest and a length. The total size of the chunks two texts share measures the containment of
one in the other.

All operations are row-wise and require no shuffle.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from branchledger.llm.arrays import mix_hashes, unpack_binary
from branchledger.llm.corpus import (
    doc_id,
    select_id_and_text,
    map_batches,
    text_or_empty,
)

# Width of the gear hash in bits, which is also its rolling window size in bytes.
GEAR_BITS = 16
# Each chunk is packed into 64 bits: a 48-bit digest, with the length in the low 16 bits.
LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Only a text's last chunk can be shorter than `smallest`."""

    smallest: int = 16
    normal: int = 64
    largest: int = 256

    def __post_init__(self) -> None:
        if not GEAR_BITS <= self.smallest <= self.normal <= self.largest <= LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must ascend, between {GEAR_BITS} and {LENGTH_MASK}"
            )

    def split(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the content-defined chunks of each text's UTF-8 bytes."""
        data, offsets = unpack_binary(texts)
        gear_hashes = mix_hashes(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)[
            data
        ]
        for step in (1, 2, 4, 8):
            gear_hashes[step:] += gear_hashes[:-step] << step
        base_threshold = 2**GEAR_BITS / self.normal
        strict_cuts = (gear_hashes < round(base_threshold / 2)).tobytes()
        loose_cuts = (gear_hashes < round(base_threshold * 2)).tobytes()
        raw_bytes = data.tobytes()

        for start, end in pairwise(offsets.tolist()):
            chunks = []
            while start < end:
                normal_pos = start + self.normal - 1
                max_end = start + self.largest
                cut_point = (
                    strict_cuts.find(1, start + self.smallest - 1, normal_pos) + 1
                    or loose_cuts.find(1, normal_pos, max_end) + 1
                    or max_end
                )
                chunks.append(raw_bytes[start : min(cut_point, end)])
                start = cut_point
            yield chunks

    def chunk_sets(self, texts: pa.Array) -> list[set[int]]:
        hash_fn = xxhash.xxh3_64_intdigest
        return [
            {hash_fn(chunk) & ~LENGTH_MASK | len(chunk) for chunk in chunks}
            for chunks in self.split(texts)
        ]


def fingerprint_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id` and `fingerprint`, a string about one seventh the size of the text.

    Identical texts have identical fingerprints, and null or empty texts have an empty one. Document
    ids are passed through without validation.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [*map(_encode_fingerprint, chunking.chunk_sets(batch["text"]))],
        ]

    return map_batches(
        select_id_and_text(docs), fingerprint_batch, "doc_id long, fingerprint string"
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of `fingerprint`'s chunks, weighted by length, also found in `other`.

    An empty fingerprint scores 1 against another empty one and 0 otherwise. Null counts as empty.
    """

    @arrow_udf("double")
    def containment_udf(own: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(own.to_pylist(), others.to_pylist())
        return pa.array(
            [
                _compute_containment(_decode_fingerprint(a), _decode_fingerprint(b))
                for a, b in pairs
            ],
            pa.float64(),
        )

    return containment_udf(fingerprint, other)


def compare_texts(
    docs: DataFrame,
    other_cols: Sequence[str],
    keep_cols: Sequence[str] = (),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Fingerprint `text` and the text columns `other_cols`, such as its revisions, in one pass.

    Returns `doc_id`, `keep_cols`, `fingerprint`, and for each other column `<name>_fingerprint`
    and `near_<name>`, the `containment` of `text` in that column.
    """
    input_df = docs.select(
        doc_id(),
        *keep_cols,
        *(text_or_empty(c).alias(c) for c in ["text", *other_cols]),
    )
    passthrough_cols = ["doc_id", *keep_cols]

    def compare_batch(batch: pa.RecordBatch) -> list:
        text_chunks = chunking.chunk_sets(batch["text"])
        columns = [
            *batch.select(passthrough_cols).columns,
            [*map(_encode_fingerprint, text_chunks)],
        ]
        for name in other_cols:
            other_chunks = chunking.chunk_sets(batch[name])
            columns += [
                [*map(_encode_fingerprint, other_chunks)],
                [*map(_compute_containment, text_chunks, other_chunks)],
            ]
        return columns

    comparison_ddl = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in other_cols
    )
    schema = f"{input_df.select(passthrough_cols).schema.toNullable().toDDL()}, fingerprint string{comparison_ddl}"
    return map_batches(input_df, compare_batch, schema)


def _compute_containment(own: set[int], other: set[int]) -> float:
    if not own:
        return float(not other)
    shared_bytes = sum(chunk & LENGTH_MASK for chunk in own & other)
    return shared_bytes / sum(chunk & LENGTH_MASK for chunk in own)


def _encode_fingerprint(chunks: set[int]) -> str:
    return base64.b64encode(struct.pack(f">{len(chunks)}Q", *sorted(chunks))).decode()


def _decode_fingerprint(fingerprint: str | None) -> set[int]:
    return set(np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").tolist())
