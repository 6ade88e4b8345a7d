"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import math
import os
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchledger.llm import lookups
from branchledger.llm.arrays import mix_hashes
from branchledger.llm.blocks import BLOCK_BYTES, BlockedCorpus
from branchledger.llm.count_min import CountMinSketch
from branchledger.llm.repeated_bytes import remove_repeated_bytes
from branchledger.llm.repeated_passages import (
    remove_repeated_passages,
    strip_repeated_passages,
)
from branchledger.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_overlapping_rows,
    generate_text,
    split_on_whitespace,
)
from tests.work import measure_workload


def remove_repeats_brute_force(rows, size):
    """Yield (doc_id, original length, retained items, removed spans) per (doc_id, items) row."""
    ranked = [(math.inf if doc_id is None else doc_id, items) for doc_id, items in rows]
    min_rank_by_ngram = {}
    for rank, items in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(items) - size + 1):
            min_rank_by_ngram.setdefault(items[start : start + size], rank)
    for (doc_id, items), (rank, _) in zip(rows, ranked):
        removed = [False] * len(items)
        for start in range(len(items) - size + 1):
            if min_rank_by_ngram[items[start : start + size]] < rank:
                removed[start : start + size] = [True] * size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
            if is_removed
        ]
        retained = [item for item, is_removed in zip(items, removed) if not is_removed]
        yield doc_id, len(items), retained, [(run[0], run[-1] + 1) for run in runs]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(bytes),
    st.integers(1, 130),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    sketch = CountMinSketch(shards=1, keys_per_shard=20_000, thresholds=(2,))
    blocks = [np.arange(10_000), np.append(np.arange(9_000, 19_000), 18_999)]
    jobs = [sketch.levels(mix_hashes(block.astype(np.uint64))) for block in blocks]
    shard = sketch.new_shard()
    requests = [next(job) for job in jobs]
    for request in requests:
        shard.add(request.records)

    def resolve_levels(job, request):
        with pytest.raises(StopIteration) as exc_info:
            job.send(shard.answer(request.records))
        return exc_info.value.value

    first_levels, second_levels = map(resolve_levels, jobs, requests)
    assert (
        first_levels[9_000:].all() and second_levels[:1_000].all() and second_levels[-1]
    )
    assert first_levels[:9_000].mean() < 0.03


@pytest.mark.parametrize(
    "size, hot_anchor_count", [(50, 2**15), (50, 8), (5, 64), (100, 8)]
)
def test_repeated_bytes_match_brute_force(spark, size, hot_anchor_count):
    rows = make_overlapping_rows() + make_edge_case_rows()
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), size, 30_000, hot_anchor_count
    )
    expected = remove_repeats_brute_force(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], size
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, bytes(retained), n_bytes, spans)
        for doc_id, n_bytes, retained, spans in expected
    )


def test_byte_matches_require_min_length_and_do_not_span_documents(spark):
    text = generate_text(1, 30)
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49]),
        (5, text[5:55] + "!"),
    ]
    result_df = remove_repeated_bytes(make_documents_df(spark, rows)).where(
        "size(spans) > 0"
    )
    assert to_multiset(result_df.collect()) == to_multiset([(5, b"!", 51, [(0, 50)])])


@pytest.mark.parametrize("size", [13, 1])
def test_repeated_passages_match_brute_force(spark, size):
    rows = make_overlapping_rows() + make_edge_case_rows()
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), size, block_bytes=30_000
    ).collect()
    expected = remove_repeats_brute_force(
        [(doc_id, tuple(split_on_whitespace(text))) for doc_id, text in rows], size
    )
    assert to_multiset(
        (r.doc_id, r.n_words, split_on_whitespace(r.kept_text), r.spans) for r in actual
    ) == to_multiset(expected)
    assert all(
        r.n_removed == r.n_words - len(split_on_whitespace(r.kept_text)) for r in actual
    )


def test_strip_passages_preserves_whitespace_and_other_columns(spark):
    passage = generate_text(1, 13)
    input_rows = [
        (1, f" {passage}\n"),
        (2, f"Top\n\n{passage} end\t"),
        (3, passage),
        (4, None),
    ]
    expected_rows = [input_rows[0], (2, "Top\n\nend\t"), (3, ""), (4, None)]
    stripped_df = strip_repeated_passages(make_documents_df(spark, input_rows))
    assert stripped_df.dtypes == make_documents_df(spark, expected_rows).dtypes
    assert to_multiset(stripped_df.collect()) == to_multiset(
        make_documents_df(spark, expected_rows).collect()
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_blank_text(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    blank_df = remove(make_documents_df(spark, [(1, None), (2, "")]))
    assert [row.spans for row in blank_df.collect()] == [[], []]


def test_heavily_duplicated_rows_do_not_skew_blocks(spark):
    rows = [(1, generate_text(1, 30))] + [
        (2, generate_text(1, 60)),
        (None, None),
    ] * 2000
    corpus = BlockedCorpus.of(make_documents_df(spark, rows), block_bytes=10_000)
    assert (
        max(block["count"] for block in corpus.rows.groupBy("block").count().collect())
        < 1000
    )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), block_bytes=10_000
    )
    assert to_multiset(
        result_df.select("doc_id", "n_removed").collect()
    ) == to_multiset([(1, 0)] + [(2, 30), (None, 0)] * 2000)


def test_text_shuffle_is_reused_across_passes(spark, sample_bank):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_bank}/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_relayed_shuffle_matches_direct_shuffle(spark, monkeypatch, remove):
    docs_df = make_documents_df(spark, make_overlapping_rows() + make_edge_case_rows())
    direct_rows = remove(docs_df, block_bytes=13_000).collect()
    monkeypatch.setattr(lookups, "MIN_PARCEL_TEXT_BYTES", math.inf)
    assert BlockedCorpus.of(docs_df, 13_000).route.group > 1
    assert to_multiset(remove(docs_df, block_bytes=13_000).collect()) == to_multiset(
        direct_rows
    )

    blank_df = make_documents_df(spark, [(doc_id, None) for doc_id in range(20)])
    assert [row.spans for row in remove(blank_df, block_bytes=100).collect()] == [
        []
    ] * 20


def test_relayed_shuffle_reduces_shuffled_rows_with_many_blocks(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(2000)]
    )

    def count_shuffled_rows():
        return measure_workload(
            spark, lambda: remove_repeated_passages(docs_df, 13, 4_000)
        ).rows_shuffled

    relayed_row_count = count_shuffled_rows()
    monkeypatch.setattr(lookups, "MIN_PARCEL_TEXT_BYTES", 0)
    assert relayed_row_count < count_shuffled_rows() / 3


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**11, 10**12, 10**14, 10**15])
def test_shuffle_batches_meet_min_size_at_any_corpus_size(corpus_bytes):
    num_blocks = math.ceil(corpus_bytes / BLOCK_BYTES)
    group_size = lookups.ShuffleRoute.between(num_blocks, BLOCK_BYTES, tasks=8).group
    assert (
        BLOCK_BYTES / math.ceil(num_blocks / group_size)
        >= lookups.MIN_PARCEL_TEXT_BYTES
    )
    assert group_size < 2**16
