"""Sliced window operations must match native Spark windows regardless of slice boundaries."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from branchledger.functions.amounts import coalesce_zero
from branchledger.operators.slices import (
    SlicedTable,
    with_group_totals,
    with_row_number,
)
from tests.builders import from_arrow
from tests.compare import assert_rows_equal, collect_rows

SCHEMA = pa.schema(
    {
        "id": "int64",
        "owner": "string",
        "part": "int64",
        "at": "timestamp[us]",
        "value": "int64",
    }
)


def make_skewed_df(spark, size: int, hot_share: float, hot_owner: str | None = "m"):
    rng = random.Random(size)
    owners = [None, "", '"', "\\", "～", "😀", *(f"k{i}" for i in range(size // 4))]
    rows = [
        {
            "id": i,
            "owner": hot_owner if rng.random() < hot_share else rng.choice(owners),
            "part": rng.choice([None, 1, 2]),
            "at": rng.choice(
                [None, datetime(2024, 1, 1, microsecond=rng.randrange(50))]
            ),
            "value": rng.choice([None, rng.randrange(-9, 99)]),
        }
        for i in range(size)
    ]
    return from_arrow(spark, pa.Table.from_pylist(rows, SCHEMA))


@pytest.mark.parametrize(
    "size, hot_share, hot_owner",
    [
        (0, 0, "m"),
        (1, 0, "m"),
        (9, 0.5, "m"),
        (900, 0, "m"),
        (901, 0.4, "m"),
        (500, 1, None),
    ],
)
def test_results_match_native_windows(spark, fine_grained, size, hot_share, hot_owner):
    df = make_skewed_df(spark, size, hot_share, hot_owner)
    value = col("value")
    actual_df = (
        SlicedTable.cut(df, ["owner"], ["at", "id"], look_back=12)
        .with_totals({"whole": value})
        .with_totals({"of_part": value}, per=["part"])
        .with_running_totals({"so_far": col("of_part")})
        .with_lags({"last": ("value", 1), "long_ago": ("whole", 12)})
        .with_next({"following": value})
        .rows()
    )

    order = [asc_nulls_last(name) for name in ("owner", "at", "id")]
    owner_window = Window.partitionBy("owner")
    global_window = Window.orderBy(*order)
    expected_df = (
        df.withColumn("whole", coalesce_zero(F.sum(value).over(owner_window)))
        .withColumn(
            "of_part",
            coalesce_zero(F.sum(value).over(Window.partitionBy("owner", "part"))),
        )
        .withColumn("so_far", F.sum("of_part").over(owner_window.orderBy(*order)))
        .withColumns(
            {
                "last": lag(value).over(global_window),
                "long_ago": lag("whole", 12).over(global_window),
            }
        )
        .withColumn("following", lead(value).over(owner_window.orderBy(*order)))
    )
    assert actual_df.columns == expected_df.columns
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_subgroup_totals_across_slices_match_native_windows(spark, fine_grained):
    df = make_skewed_df(spark, 901, 0.7)
    value = col("value")
    sliced = (
        SlicedTable.cut(df, ["owner"], ["at", "id"], look_back=3)
        .with_part_totals({"of_part": value}, per=["at"])
        .with_running_totals({"so_far": value}, per=["at"])
    )
    window = Window.partitionBy("owner", "at")
    expected_df = df.select(
        "*",
        *(coalesce_zero(F.sum(value).over(w)) for w in (window, window.orderBy("id"))),
    )
    assert_rows_equal(sliced.rows(), collect_rows(expected_df))


def test_slices_are_balanced_when_file_size_overestimates_row_count(
    spark, tmp_path, fine_grained
):
    spark.range(400_000).selectExpr("id", "rand(1) AS x", "rand(2) AS y").write.parquet(
        f"{tmp_path}/t"
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/t").where("id % 2500 = 0")
    by_partition = with_row_number(filtered_df, ["x", "y", "id"], "n", 0).groupBy(
        spark_partition_id()
    )
    assert (
        collect_rows(by_partition.agg(F.count("n").alias("size")), "size")
        == [(20,)] * 8
    )


def test_group_total_is_zero_for_all_null_values_and_null_for_null_key(spark):
    df = spark.sql(
        "VALUES (1, 'a', 1), (2, 'a', 2), (3, 'b', NULL), (4, NULL, 4) t(id, key, n)"
    )
    totals_df = with_group_totals(df, ["key"], "id", {"total": col("n")})
    assert_rows_equal(
        totals_df.drop("id"),
        [("a", 1, 3), ("a", 2, 3), ("b", None, 0), (None, 4, None)],
    )


def test_handles_empty_slices_after_filter(spark, fine_grained):
    sliced = SlicedTable.cut(spark.range(800), [], ["id"]).where(
        col("id").isin(3, 5, 790)
    )
    result_df = (
        sliced.with_running_totals({"count": lit(1)})
        .with_next({"next": col("id")})
        .rows()
    )
    assert_rows_equal(result_df, [(3, 1, 5), (5, 2, 790), (790, 3, None)])


def test_downstream_filter_does_not_change_lag_values(spark, fine_grained):
    df = spark.range(90).selectExpr("id", "id DIV 2 AS pair")
    sliced = SlicedTable.cut(df, ["pair"], ["id"], look_back=1)
    lagged_df = sliced.with_lags({"previous": ("id", 1)}).rows()
    assert_rows_equal(lagged_df.where("pair = 7"), [(14, 7, 13), (15, 7, 14)])


def test_hot_key_is_distributed_across_all_partitions(spark):
    df = spark.range(80_000).selectExpr("id", "if(id < 76000, 0, id) AS owner")
    numbered = SlicedTable.cut(df, ["owner"], ["id"]).with_running_totals(
        {"line": lit(1)}
    )
    counts_df = (
        numbered.rows()
        .groupBy(spark_partition_id())
        .agg(F.count("line").alias("lines"))
    )
    partition_sizes = [count for count, in collect_rows(counts_df, "lines")]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 15_000


def test_row_numbers_have_no_gaps_across_many_slices(spark, fine_grained, configure):
    configure({"spark.sql.shuffle.partitions": 150})
    df = spark.range(5_000).selectExpr("(4999 - id) / 7 AS key")
    numbered_df = with_row_number(df, ["key"], "number", start=0)
    assert collect_rows(numbered_df) == [(i / 7, i) for i in range(5_000)]


def test_rejects_lag_offset_exceeding_look_back(spark):
    sliced = SlicedTable.cut(spark.range(10), [], ["id"], look_back=2)
    with pytest.raises(ValueError, match="look back 2"):
        sliced.with_lags({"earlier": ("id", 3)})
    with pytest.raises(ValueError, match="look back 0"):
        sliced.where(col("id") > 3).with_lags({"earlier": ("id", 1)})
