"""Reports on transactions, the bank's largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    expr,
    lit,
    percentile_approx,
    unix_date,
)

from branchledger.functions.amounts import (
    alias_columns,
    coalesce_zero,
    round_to_cents,
    total,
)
from branchledger.functions.banking import cash_flow_aggregates
from branchledger.functions.periods import financial_period
from branchledger.operators.calendar import get_calendar_bounds, fill_missing_dates
from branchledger.operators.joins import all_not_null
from branchledger.operators.slices import SlicedTable
from branchledger.sources.bank import read_all_typed, read_typed
from branchledger.sources.layers import Location
from branchledger.tables import CALENDAR, ROW_ID, TRANSACTIONS

AGE_BAND_WIDTH = 10
INCOME_BAND_WIDTH = 25_000
# Relative standard error of distinct counts, and maximum relative rank error of quantiles.
DISTINCT_COUNT_ERROR = 0.02
QUANTILE_RANK_ERROR = 0.0005


def compute_segment_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate by transaction type, age band and income band, with subtotals over the bands.

    A null band marks a subtotal. Rows are pre-aggregated to one per customer and segment, so the
    grouping sets expand fewer rows.
    """
    aggregates = cash_flow_aggregates()
    customer_totals = transactions.groupBy(
        "transaction_type",
        expr(f"age - pmod(age, {AGE_BAND_WIDTH}) AS age_band"),
        expr(f"income - pmod(income, {INCOME_BAND_WIDTH}) AS income_band"),
        "customer_id",
    ).agg(*alias_columns(aggregates))
    levels = [["age_band", "income_band"], ["age_band"], ["income_band"], []]
    grouping_sets = [["transaction_type", *bands] for bands in levels]
    return customer_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("transaction_count").alias("transaction_count"),
        count_distinct("customer_id").alias("customer_count"),
        *(F.sum(name).alias(name) for name in ("money_in", "money_out", "charges")),
    )


def transaction_segment_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Return volumes, fees and customer counts by age band and income band, with subtotals."""
    return compute_segment_totals(read_typed(spark, source, TRANSACTIONS))


def compute_daily_trend(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate transactions per calendar day and channel, with a 7-day moving average count."""
    daily = transactions.groupBy("channel", col("transaction_date").alias("date")).agg(
        count("*").alias("transaction_count"),
        total(F.abs("amount")).alias("volume"),
        total("charges").alias("charges"),
    )
    daily = daily.join(calendar, "date", "left_semi")
    window_7d = (
        Window.partitionBy("channel").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    return (
        fill_missing_dates(daily, ["channel"], *get_calendar_bounds(calendar))
        .join(calendar, "date")
        .select(
            "date", "channel", "is_weekend", "transaction_count", "volume", "charges"
        )
        .withColumn("average_count_7d", F.sum("transaction_count").over(window_7d) / 7)
    )


def transaction_daily_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Return counts and volumes per channel for every calendar day, with a 7-day average."""
    return compute_daily_trend(*read_all_typed(spark, source, TRANSACTIONS, CALENDAR))


def build_statement_lines(transactions: DataFrame) -> DataFrame:
    """Number each account's dated transactions in order and compute their running total.

    An account too large for one task is split into slices, with totals carried across them.
    """
    lines = transactions.where("account_id IS NOT NULL").select(
        ROW_ID,
        "account_id",
        "transaction_date",
        (coalesce_zero("amount") - coalesce_zero("charges")).alias("net_amount"),
    )
    ledger = (
        SlicedTable.cut(
            lines, ["account_id"], ["transaction_date", ROW_ID], look_back=1
        )
        .with_running_totals({"line_no": lit(1), "running_total": col("net_amount")})
        .with_lags({"previous_date": ("transaction_date", 1)})
    )
    days_since_previous = expr(
        "if(line_no > 1, datediff(transaction_date, previous_date), NULL)"
    )
    # Null dates sort last within an account. Filtering them here avoids parsing dates twice.
    dated_lines = ledger.rows().where("transaction_date IS NOT NULL")
    return dated_lines.select(
        ROW_ID,
        "account_id",
        "transaction_date",
        "line_no",
        round_to_cents("net_amount").alias("net_amount"),
        round_to_cents("running_total").alias("running_total"),
        days_since_previous.alias("days_since_previous"),
    )


def account_running_total(spark: SparkSession, source: Location) -> DataFrame:
    """Return statement lines: each transaction with its account's running net total."""
    return build_statement_lines(read_typed(spark, source, TRANSACTIONS))


def estimate_active_customers(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct customers per channel, by month and by year.

    Yearly rows have a null `fin_month`. The estimate uses HyperLogLog++, which depends only on the
    set of customers, not on row order or duplicates.
    """
    group_cols = ["channel", "fin_year", "fin_month"]
    return (
        transactions.where(all_not_null(["customer_id", "transaction_date"]))
        .withColumns(financial_period("transaction_date"))
        .groupingSets([group_cols, group_cols[:-1]], *group_cols)
        .agg(
            count("*").alias("transaction_count"),
            approx_count_distinct("customer_id", DISTINCT_COUNT_ERROR).alias(
                "active_customers"
            ),
        )
    )


def approx_active_customers(spark: SparkSession, source: Location) -> DataFrame:
    """Return approximate distinct customer counts per channel, by month and by year."""
    return estimate_active_customers(read_typed(spark, source, TRANSACTIONS))


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute amount per branch, using mergeable sketches."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    abs_amount = F.abs("amount")
    quantiles = percentile_approx(
        abs_amount, list(probabilities.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    branch_stats = transactions.groupBy("branch_id").agg(
        count(abs_amount).alias("amount_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max(abs_amount).alias("max_amount"),
    )
    return branch_stats.where("amount_count > 0")


def approx_amount_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Return the approximate median, p90 and p99 transaction size for each branch."""
    return estimate_amount_quantiles(read_typed(spark, source, TRANSACTIONS))
