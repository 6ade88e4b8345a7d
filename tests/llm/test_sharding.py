from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from branchledger.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_overlapping_rows,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 4), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_contiguous_hilbert_ranges(spark, fine_grained):
    docs_df = make_documents_df(
        spark,
        make_overlapping_rows()
        + make_edge_case_rows()
        + [(n, "copy") for n in range(100)],
    )
    sharded_rows = assign_shards(
        docs_df, ["lang", "source", "n_chars"], shards=7
    ).collect()
    assert to_multiset(row[:-3] for row in sharded_rows) == to_multiset(
        docs_df.collect()
    )

    sharded_rows.sort(key=lambda row: (row.shard, row.slot))
    sizes = Counter(row.shard for row in sharded_rows)
    assert (
        sorted(sizes) == list(range(7))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert [row.slot for row in sharded_rows] == [
        slot for n in range(7) for slot in range(sizes[n])
    ]
    sort_keys = [
        (row.curve_index, row.doc_id is None, row.doc_id or 0) for row in sharded_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, rng.expovariate(1) ** 4, f"https://example.org/{rng.random()}")
        for n in range(4000)
    ]
    df = spark.createDataFrame(rows, "doc_id long, count double, value string")
    write_shards(
        assign_shards(df, ["count", "value"], 16, bits=5), str(tmp_path / "shards")
    )
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["count", "value"]
    ).collect()
    assert [shard.n_rows for shard in bounds] == [250] * 16
    for index, name in ((1, "count"), (2, "value")):
        shards_scanned = [
            sum(s[f"min_{name}"] <= row[index] <= s[f"max_{name}"] for s in bounds)
            for row in rows
        ]
        assert np.mean(shards_scanned) < 6


def test_handles_fewer_rows_than_shards_and_overwrites_conflicting_columns(spark):
    assert assign_shards(make_documents_df(spark, []), ["n_chars"], 4).collect() == []
    docs_df = make_documents_df(spark, [(1, "a"), (2, "bb")]).withColumnRenamed(
        "score", "shard"
    )
    sharded_df = assign_shards(docs_df, ["n_chars"], 4).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(sharded_df.collect()) == [(1, 0, 0), (2, 2, 0)]
