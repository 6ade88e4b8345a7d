from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from branchledger.operators import joins
from branchledger.operators.components import connected_components
from branchledger.operators.dedup import first_per_key, last_per_key
from branchledger.operators.quantiles import exact_percentile, with_cumulative_counts
from tests.compare import assert_rows_equal, collect_rows


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = table(
        spark,
        key=["a", "a", None, None],
        at=[1, 2, None, 0],
        value=[None, "x", "y", "z"],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["at"]), [("a", 1, None), (None, None, "y")]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["at"]), [("a", 2, "x"), (None, 0, "z")]
    )


def test_null_keys_match_in_null_safe_join_but_not_in_lookup_join(spark):
    df = table(spark, key=["a", None, "b"])
    lookup_df = table(spark, key=["a", None], name=["A", "?"])
    assert_rows_equal(
        joins.null_safe_join(df, lookup_df, ["key"]), [("a", "A"), (None, "?")]
    )
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["key"]),
        [("a", "A"), (None, None), ("b", None)],
    )


@pytest.mark.parametrize("sieve_bits", [64, 2**28])
def test_split_by_keys_is_exact_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_BITS", sieve_bits)
    df = table(spark, key=[None, *range(300)])
    keys_df = table(spark, key=[None, 0, *range(-9, 50)])
    matched_df, unmatched_df = joins.split_by_keys(df, keys_df, ["key"])
    assert_rows_equal(matched_df, zip([None, *range(50)]))
    assert_rows_equal(unmatched_df, zip(range(50, 300)))


@pytest.mark.parametrize("most_broadcast", [2, 100])
def test_salted_join_salts_every_hot_key_and_emits_each_pair_once(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    left_keys = [None] * 40 + ["wide"] + ["warm"] * 11 + ["cold", "left only"]
    right_keys = [None] * 30 + ["wide"] * 500 + ["warm"] * 11 + ["cold"]
    left = table(spark, key=left_keys, left_id=range(len(left_keys)))
    right = table(spark, key=right_keys, right_id=range(len(right_keys)))

    salt_plan = joins.plan_salting(
        joins.count_rows_per_key(left, right, ["key"]), ["key"]
    )
    assert_rows_equal(salt_plan, [(None, 4, 3), ("wide", 1, 5), ("warm", 2, 2)])
    assert_rows_equal(
        joins.salted_join(left, right, ["key"], salt_plan, "left_id", "right_id"),
        collect_rows(joins.null_safe_join(left, right, ["key"])),
    )


def test_exact_percentiles_match_nearest_rank_reference(spark, fine_grained):
    rng = random.Random(0)
    groups = {
        None: [rng.randrange(300) for _ in range(1000)],
        "ten": list(range(10)),
        "one": [4],
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    names, values = zip(*pairs, ("unknown", None))
    histogram_df = (
        table(spark, name=names, value=values).groupBy("name", "value").count()
    )

    percentiles = (1, 50, 90, 100)
    cumulative_df = with_cumulative_counts(histogram_df, ["name"], "value")
    result = cumulative_df.groupBy("name").agg(
        *(exact_percentile("value", p) for p in percentiles)
    )
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows_equal(result, [*expected, ("unknown", None, None, None, None)])


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(3000), 3000)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(5000, leaf) for leaf in range(5001, 6000)]
    edges += [
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
        (7001, 7000),
        (8000, 8000),
        (9000, None),
    ]
    src, dst = zip(*edges)

    components_df = connected_components(table(spark, a=src, b=dst))
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_rows_equal(
        summary_df.drop("component"),
        [(0, 2999, 3000), (5000, 5999, 1000), (7000, 7002, 3)],
    )
