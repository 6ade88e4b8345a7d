"""Substring deduplication: remove word sequences that already appear in an earlier document.

Most windows in a corpus are unique. A count-min sketch filters those out at four bytes per window.
Only the remaining windows are grouped, by a digest of their words, to find the first document that
contains each. The sketch never underestimates, so no duplicate is missed.

The digest has 96 bits within a bucket, and additional bits select the bucket. Bucket size does not
grow with the corpus, so the probability of any hash collision in 100 TB is below one in a billion.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, length, struct, when

from branchledger.functions.parsing import quoted
from branchledger.llm.arrays import (
    SPANS_TYPE,
    Spans,
    merge_windows,
    factorize,
    ranges,
    hash_to_range,
    split_words,
    window_hashes,
)
from branchledger.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from branchledger.llm.count_min import BYTES_PER_WORD, CountMinSketch
from branchledger.llm.lookups import MinIdBucket, Lookup

WINDOW_WORDS = 13

_DIGEST_DTYPE = np.dtype([("low", "u8"), ("high", "u4")])
_RESULT_SCHEMA = f"kept_text string, n_words long, n_removed long, spans {SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, not the deduplicated text. Returns `doc_id`, `kept_text` with its
    original formatting, `n_words`, `n_removed` and the removed `spans` as zero-based, end-exclusive
    word ranges.

    Null, empty and short texts have nothing removed. Rows with the same id are not deduplicated
    against each other, so repetition within a document is preserved. Null ids sort last.
    """
    return _remove_passages(docs, window, block_bytes, [])


def strip_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply `remove_repeated_passages` to `text`, preserving all rows and columns of `docs`.

    If present, `n_chars` is recomputed for rows that had words removed. A row is kept even if all
    its words are removed. Rows with nothing removed are unchanged, including nulls.
    """
    other_cols = [quoted(name) for name in docs.columns if name != "text"]
    passthrough_cols = [
        struct(*other_cols).alias("row"),
        isnull("text").alias("is_null"),
    ]
    new_length = when(col("n_removed") > 0, length("kept_text"))
    updated_cols = {
        "text": when(~col("is_null"), col("kept_text")),
        "n_chars": coalesce(new_length, col("row.n_chars")),
    }
    output_cols = [
        updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns
    ]
    return _remove_passages(docs, window, BLOCK_BYTES, passthrough_cols).select(
        *output_cols
    )


def _remove_passages(
    docs: DataFrame, window: int, block_bytes: int, passthrough_cols: Sequence[Column]
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = BlockedCorpus.of(docs, block_bytes, passthrough_cols)
    sketch = CountMinSketch(
        corpus.blocks, corpus.bytes_per_block // BYTES_PER_WORD, thresholds=(2,)
    )
    bucket_factories = [sketch.new_shard, partial(MinIdBucket, _DIGEST_DTYPE)]
    return corpus.run(
        partial(_deduplicate_block, window, sketch), bucket_factories, _RESULT_SCHEMA
    )


def _deduplicate_block(
    window: int, sketch: CountMinSketch, block: Block
) -> Generator[Lookup, np.ndarray, list]:
    words = split_words(block.data, block.offsets)
    n_words = np.diff(words.offsets)
    n_windows = np.maximum(n_words - window + 1, 0)
    starts = ranges(words.offsets[:-1], n_windows)
    doc_ids = np.repeat(block.ids, n_windows)
    high, low = (window_hashes(hashes, window) for hashes in words.hashes())

    candidates = np.flatnonzero((yield from sketch.levels(high[starts])))
    starts = starts[candidates]
    doc_ids = doc_ids[candidates]

    digests = np.empty(len(starts), _DIGEST_DTYPE)
    digests["low"], digests["high"] = low[starts], high[starts].astype(np.uint32)
    codes, first_indices = factorize(digests)
    local_min_ids = MinIdBucket.claims(
        digests.take(first_indices), doc_ids[first_indices]
    )
    has_smaller_id = yield Lookup(
        hash_to_range(high[starts[first_indices]], sketch.shards), local_min_ids
    )
    is_duplicate = has_smaller_id[codes] | (doc_ids > local_min_ids["id"][codes])

    spans = merge_windows(starts[is_duplicate], window, words.offsets)
    # Remove each passage along with its trailing whitespace.
    next_word_starts = np.append(words.starts, len(block.data))[spans.ends]
    byte_ends = np.minimum(next_word_starts, block.offsets[spans.rows + 1])
    kept_text = Spans(words.starts[spans.starts], byte_ends, spans.rows).cut_from(
        block.data, block.offsets
    )
    n_removed = spans.totals(len(n_words))
    return [
        kept_text.view(pa.string()),
        n_words,
        n_removed,
        spans.by_row(words.offsets),
    ]
