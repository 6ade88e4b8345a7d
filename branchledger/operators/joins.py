"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit

from branchledger.functions.parsing import quoted
from branchledger.parallel import get_shuffle_partitions
from branchledger.sources.workspace import materialize

# A key that produces more joined rows than this is salted into tiles (pairs of left and right salt
# buckets). More tiles replicate more rows, so even the most skewed key gets only about enough to
# balance the load across tasks.
PAIRS_PER_TILE = 100_000
TILES_PER_TASK = 4
# Narrow tables are broadcast up to this row count and shuffled above it. The results are the same.
MAX_BROADCAST_ROWS = 250_000
# Size of the bitmap used to prefilter on larger key sets: at most four million 64-bit words.
SIEVE_BITS = 2**28


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it supports pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns of `left`.

    Adaptive query execution (AQE) can only split a skewed key when both sides come directly from a
    shuffle. In a plain join against an aggregate on the same keys, the aggregated side does not.
    Null-safe keys are hashed differently, which forces that shuffle and lets AQE handle the skew.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per key. Null keys never match.

    There is no broadcast hint, because branches, customers and accounts all grow with the bank.
    Spark broadcasts the table if its measured size is small, and splits skewed keys otherwise.
    """
    return null_safe_join(rows, table.where(all_not_null(keys)), keys, how)


def is_broadcastable(rows: DataFrame) -> bool:
    """Count a narrow, materialized DataFrame and return whether it is small enough to broadcast."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if is_broadcastable(rows) else rows


def prefilter_by_key_bitmap(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match a key in `keys_df` and those that definitely do not.

    A bitmap of the key hashes is broadcast, so `rows` is not shuffled.
    """
    bit_index = f"pmod(xxhash64({', '.join(map(quoted, keys))}), {SIEVE_BITS})"
    by_word = keys_df.groupBy(expr(f"{bit_index} DIV 64 AS _word"))
    bitmap_df = by_word.agg(
        expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS _bits")
    )
    joined_df = rows.join(
        broadcast(bitmap_df), expr(f"_word = {bit_index} DIV 64"), "left"
    )
    may_match = expr(f"getbit(_bits, int({bit_index} % 64)) <=> 1")
    return joined_df.where(may_match).drop(*bitmap_df.columns), joined_df.where(
        ~may_match
    ).drop(*bitmap_df.columns)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows that match a key in the materialized `keys_df`, and the rest.

    A small key set is broadcast. Otherwise, only rows that pass `prefilter_by_key_bitmap` are
    shuffled. If the leading key is an integer, the matched result skips files outside its range.
    """
    keys_df = keys_df.select(*keys)
    leading_key = col(quoted(keys[0]))
    key_count, min_key, max_key = keys_df.agg(
        count("*"), F.min(leading_key), F.max(leading_key)
    ).first()
    in_range = (
        leading_key.between(min_key, max_key) if isinstance(min_key, int) else lit(True)
    )
    if key_count <= MAX_BROADCAST_ROWS:
        candidates_df = rows
        unmatched_dfs = []
        keys_df = broadcast(keys_df)
    else:
        candidates_df, *unmatched_dfs = prefilter_by_key_bitmap(rows, keys_df, keys)
        keys_df = keys_df.distinct()
    return (
        null_safe_join(
            candidates_df.where(in_range | leading_key.isNull()),
            keys_df,
            keys,
            "left_semi",
        ),
        union_by_name(
            [null_safe_join(candidates_df, keys_df, keys, "left_anti"), *unmatched_dfs]
        ),
    )


def build_period_filter(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a partition-pruning predicate for the periods present in `rows`.

    Collecting the periods to the driver is safe because their number is bounded by the calendar.
    """
    terms = [f"concat('{name} <=> ', nvl(string({name}), 'NULL'))" for name in columns]
    periods = rows.select(*columns).distinct().selectExpr(*terms).collect()
    return expr(" OR ".join(" AND ".join(period) for period in periods) or "false")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` for every key in either table, using one shuffle."""
    tagged_dfs = [
        left.select(*keys, lit(True).alias("_is_left")),
        right.select(*keys, lit(False).alias("_is_left")),
    ]
    count_exprs = [
        "count_if(_is_left) AS left_rows",
        "count_if(NOT _is_left) AS right_rows",
    ]
    return union_by_name(tagged_dfs).groupBy(*keys).agg(*map(expr, count_exprs))


def plan_salting(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the skewed keys of a many-to-many join and the number of salt buckets for each side.

    `key_counts` has the columns returned by `count_rows_per_key`. AQE detects skew from input size,
    so it misses keys that are small on both sides but produce many joined rows. Here skew is
    measured by a key's output size, or by its input size if it has no match on the other side.
    """
    max_tiles = TILES_PER_TASK * get_shuffle_partitions(key_counts.sparkSession)

    def build_bucket_count_sql(own: str, other: str) -> str:
        """Return the SQL for one side's salt bucket count.

        Equal bucket sizes minimize replication. If the other side is small, buckets are larger.
        """
        rows_per_bucket = f"greatest(sqrt(tile_pairs), tile_pairs / {other}_rows)"
        return f"int(ceil({own}_rows / {rows_per_bucket})) AS {own}_parts"

    clamped_counts = {
        name: greatest(name, lit(1.0)) for name in ("left_rows", "right_rows")
    }
    return materialize(
        key_counts.withColumns(clamped_counts)
        .withColumn("pairs", expr("left_rows * right_rows"))
        .where(f"pairs > {PAIRS_PER_TILE}")
        .withColumn(
            "tile_pairs", expr(f"greatest({PAIRS_PER_TILE}, pairs / {max_tiles})")
        )
        .selectExpr(
            *map(quoted, keys),
            build_bucket_count_sql("left", "right"),
            build_bucket_count_sql("right", "left"),
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_plan: DataFrame,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner join two tables, salting any number of skewed keys found by `plan_salting`.

    Each row is assigned to one salt bucket on its own side and replicated for every bucket on the
    other side, so each pair is joined exactly once. The salt is a hash of the row id, which keeps
    it deterministic across task retries.
    """
    if salt_plan.isEmpty():
        return null_safe_join(left, right, keys)
    salt_plan = broadcast_if_small(salt_plan)
    joined_df = null_safe_join(
        _add_salt(left, salt_plan, left_id, own="left", other="right"),
        _add_salt(right, salt_plan, right_id, own="right", other="left"),
        [*keys, "_left_part", "_right_part"],
    )
    return joined_df.drop("_left_part", "_right_part")


def _add_salt(
    rows: DataFrame, salt_plan: DataFrame, row_id: str, own: str, other: str
) -> DataFrame:
    join_keys = [
        name for name in salt_plan.columns if name not in ("left_parts", "right_parts")
    ]
    return null_safe_join(rows, salt_plan, join_keys, "left").selectExpr(
        *map(quoted, rows.columns),
        f"pmod(hash({quoted(row_id)}), coalesce({own}_parts, 1)) AS _{own}_part",
        f"explode(sequence(0, coalesce({other}_parts, 1) - 1)) AS _{other}_part",
    )
