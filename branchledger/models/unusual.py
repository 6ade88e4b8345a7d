"""Rank transactions by anomaly score relative to their account's baseline.

Each account has a baseline of amounts and channel usage per transaction type. Estimates from a
short history are unreliable, so they are shrunk towards the account's peer group: customers with
the same age level and income level. Baselines are leave-one-out, so an outlier cannot mask itself
by skewing the statistics that it is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, lit, log, log1p

from branchledger.functions.amounts import coalesce_zero, round_to_cents
from branchledger.functions.banking import normalize_label
from branchledger.operators.joins import broadcast_if_small, lookup_join, null_safe_join
from branchledger.operators.slices import SlicedTable, with_row_number
from branchledger.plans.entities import get_customer_details
from branchledger.sources.bank import read_all_typed
from branchledger.sources.layers import Location, open_target_layer
from branchledger.sources.workspace import materialize, staging
from branchledger.tables import ACCOUNTS, ROW_ID, TRANSACTIONS

SCORES_TABLE = "tb_unusual_transaction"
PEER_LEVELS = ("age_level", "income_level")
OUTPUT_COLUMNS = (
    ROW_ID,
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_date",
    "transaction_type",
    "channel",
    "amount",
)
# Weight of the peer-group prior, as an equivalent number of the account's own transactions.
PEER_WEIGHT = 5
# Variance floor for log amounts. It allows about 10% variation even if amounts are constant.
MIN_VARIANCE = 0.01

# Baselines are computed from sums. Each expression is one transaction's contribution to a sum.
_SUM_EXPRESSIONS = {
    "rows": "1",
    "sizes": "int(size IS NOT NULL)",
    "sum": "coalesce(size, 0)",
    "squares": "coalesce(size * size, 0)",
}


def with_baseline_stats(
    transactions_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Add leave-one-out account (`own_*`) and peer-group (`peer_*`) sums per transaction type."""
    features_df = transactions_df.select(
        *OUTPUT_COLUMNS,
        normalize_label("transaction_type").alias("kind"),
        normalize_label("channel").alias("route"),
        log1p(F.abs("amount")).alias("size"),
    )
    normalized_levels = {name: normalize_label(name) for name in PEER_LEVELS}
    customers_df = get_customer_details(accounts_df, *PEER_LEVELS).withColumns(
        normalized_levels
    )
    features_df = materialize(lookup_join(features_df, customers_df, ["customer_id"]))
    peer_sums_df = broadcast_if_small(materialize(_peer_sums(features_df)))
    joined_df = null_safe_join(
        _with_account_sums(features_df), peer_sums_df, [*PEER_LEVELS, "kind", "route"]
    )

    leave_one_out = {}
    for name, expr in (_SUM_EXPRESSIONS | {"route_rows": "1"}).items():
        leave_one_out[f"own_{name}"] = F.expr(
            f"if(account_id IS NULL, 0, own_{name} - {expr})"
        )
        leave_one_out[f"peer_{name}"] = F.expr(f"peer_{name} - {expr}")
    return joined_df.withColumns(leave_one_out)


def _with_account_sums(features_df: DataFrame) -> DataFrame:
    return (
        SlicedTable.cut(features_df, ["account_id", "kind"], ["route", ROW_ID])
        .with_totals(
            {f"own_{name}": F.expr(expr) for name, expr in _SUM_EXPRESSIONS.items()}
        )
        .with_part_totals({"own_route_rows": lit(1)}, per=["route"])
        .rows()
    )


def _peer_sums(features_df: DataFrame) -> DataFrame:
    """Return the `peer_*` sums, with one row per peer group, transaction type and channel."""
    group_keys = [*PEER_LEVELS, "kind"]
    sum_exprs = (
        F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRESSIONS.items()
    )
    by_channel_df = materialize(
        features_df.groupBy(*group_keys, "route").agg(*sum_exprs)
    )
    totals_df = by_channel_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(f"peer_{name}") for name in _SUM_EXPRESSIONS)
    )
    channel_counts_df = by_channel_df.selectExpr(
        *group_keys, "route", "rows AS peer_route_rows"
    )
    return null_safe_join(channel_counts_df, totals_df, group_keys)


def score_transactions(transactions_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Compute each transaction's anomaly `score` as a negative log-likelihood.

    Its two components are also returned: `size_deviation`, the z-score of the log amount relative
    to `usual_amount`, and `channel_share`, the account's smoothed usage rate for the channel.
    """

    def smoothed_mean(sum_expr: str, count_expr: str, prior: str) -> Column:
        return F.expr(
            f"({sum_expr} + {PEER_WEIGHT} * {prior}) / ({count_expr} + {PEER_WEIGHT})"
        )

    def sum_squared_deviations(prefix: str, mean: str) -> str:
        return f"{prefix}_squares - 2 * {mean} * {prefix}_sum + {prefix}_sizes * {mean} * {mean}"

    peer_share = "(peer_route_rows + 1) / (peer_rows + 1)"
    baseline_df = (
        with_baseline_stats(transactions_df, accounts_df)
        .withColumn(
            "peer_size", F.expr("coalesce(try_divide(peer_sum, peer_sizes), size)")
        )
        .withColumn(
            "peer_variance",
            smoothed_mean(
                sum_squared_deviations("peer", "peer_size"), "peer_sizes", prior="1"
            ),
        )
        .withColumn("usual_size", smoothed_mean("own_sum", "own_sizes", "peer_size"))
        .withColumn(
            "variance",
            smoothed_mean(
                sum_squared_deviations("own", "usual_size"),
                "own_sizes",
                "peer_variance",
            ),
        )
        .withColumn(
            "channel_share", smoothed_mean("own_route_rows", "own_rows", peer_share)
        )
    )
    z_score = F.expr(f"(size - usual_size) / sqrt(greatest(variance, {MIN_VARIANCE}))")
    return baseline_df.select(
        *OUTPUT_COLUMNS,
        round_to_cents(expm1("usual_size")).alias("usual_amount"),
        z_score.alias("size_deviation"),
        "channel_share",
        (F.pow(coalesce_zero(z_score), 2) / 2 - log("channel_share")).alias("score"),
    )


def rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Add `unusual_rank` to materialised scores, 1 for the highest, breaking ties by row id."""
    # Round so that floating-point summation error does not decide the order of equal scores.
    keyed_df = scored_df.withColumn("_descending", F.expr("-bigint(rint(score * 1e9))"))
    return with_row_number(keyed_df, ["_descending", ROW_ID], "unusual_rank", 1).drop(
        "_descending"
    )


def unusual_transaction_scores(
    spark: SparkSession, source: Location, gold: Location | None = None
) -> DataFrame:
    """Rebuild `tb_unusual_transaction` with every transaction's anomaly score and rank."""
    scored_df = score_transactions(
        *read_all_typed(spark, source, TRANSACTIONS, ACCOUNTS)
    )
    with staging(spark) as stage:
        return open_target_layer(spark, gold, "gold").store(
            SCORES_TABLE, rank_by_score(stage(scored_df))
        )
