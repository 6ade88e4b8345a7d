"""Customer feedback and complaint reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    least,
    try_divide,
)

from branchledger.functions.amounts import alias_columns, total
from branchledger.functions.banking import (
    RATING_RANGE,
    SATISFIED_RANGE,
    has_valid_nps,
    net_promoter_score,
    nps_counts,
)
from branchledger.functions.periods import BRANCH_MONTH, month_number
from branchledger.operators.calendar import get_calendar_bounds, fill_missing_dates
from branchledger.operators.quantiles import exact_percentile, with_cumulative_counts
from branchledger.plans.branch_months import with_branch_month
from branchledger.plans.entities import with_branch_details
from branchledger.sources.bank import read_all_typed, read_typed
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize
from branchledger.tables import CALENDAR, COMPLAINTS, FEEDBACK, RATING_TOPICS, STAFF


def compute_monthly_nps(feedback: DataFrame, rolling_months: int = 3) -> DataFrame:
    """Compute NPS per branch and month, plus a rolling NPS over the window's pooled responses."""
    counts = nps_counts()
    responses = with_branch_month(feedback, "response_date").where(has_valid_nps())
    window = Window.partitionBy("branch_id").orderBy("month_number")
    window = window.rangeBetween(1 - rolling_months, Window.currentRow)
    scores = {
        "nps_score": net_promoter_score(**{name: col(name) for name in counts}),
        "rolling_score": net_promoter_score(
            **{name: F.sum(name).over(window) for name in counts}
        ),
    }
    monthly_counts = responses.groupBy(*BRANCH_MONTH).agg(*alias_columns(counts))
    numbered = monthly_counts.withColumn("month_number", month_number())
    return numbered.select(*monthly_counts.columns, *alias_columns(scores))


def nps_by_branch_month(spark: SparkSession, source: Location) -> DataFrame:
    """Return the net promoter score per branch and month, with a three-month rolling score."""
    return compute_monthly_nps(read_typed(spark, source, FEEDBACK))


def summarize_ratings(feedback: DataFrame) -> DataFrame:
    """Compute answer count, mean, satisfied share and bank-wide mean per branch and topic."""
    ratings = feedback.unpivot("branch_id", list(RATING_TOPICS), "topic", "rating")
    branch_stats = materialize(
        ratings.where(col("rating").between(*RATING_RANGE))
        .groupBy("branch_id", "topic")
        .agg(
            count("*").alias("answer_count"),
            F.sum("rating").alias("points"),
            count_if(col("rating").between(*SATISFIED_RANGE)).alias("satisfied"),
        )
    )
    # One row for each of the ten topics, so it is safe to broadcast.
    bank_means = branch_stats.groupBy("topic").agg(
        expr("sum(points) / sum(answer_count) AS bank_mean")
    )
    return branch_stats.join(broadcast(bank_means), "topic").selectExpr(
        "branch_id",
        "topic",
        "answer_count",
        "points / answer_count AS mean_rating",
        "satisfied / answer_count AS satisfied_share",
        "bank_mean",
    )


def feedback_rating_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each branch's ratings with the bank-wide mean for each feedback topic."""
    return summarize_ratings(read_typed(spark, source, FEEDBACK))


def summarize_resolution(complaints: DataFrame, staff: DataFrame) -> DataFrame:
    """Aggregate complaint counts and resolution times by region and category.

    Negative resolution times are treated as unknown.
    """
    group_cols = ["region", "category"]
    days = expr("if(resolution_time >= 0, resolution_time, NULL) AS days")
    by_branch = complaints.groupBy("branch_id", "category", days).count()
    by_region = with_branch_details(by_branch, staff, "region").groupBy(
        *group_cols, "days"
    )
    timed_count = total(expr("if(days IS NULL, 0, count)"))
    return (
        with_cumulative_counts(
            by_region.agg(F.sum("count").alias("count")), group_cols, "days"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("complaint_count"),
            timed_count.alias("timed_count"),
            try_divide(expr("sum(double(days) * count)"), timed_count).alias(
                "mean_days"
            ),
            exact_percentile("days", 50).alias("median_days"),
            exact_percentile("days", 90).alias("p90_days"),
        )
    )


def complaint_resolution_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Return complaint volumes and exact resolution-time percentiles by region and category."""
    return summarize_resolution(*read_all_typed(spark, source, COMPLAINTS, STAFF))


def compute_daily_backlog(complaints: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count opened, resolved and still-open complaints per calendar day and category.

    Each complaint becomes two events instead of one row per open day, and the backlog is their
    running balance. Events outside the calendar are clamped to the day before or after it, which
    bounds the window size by the calendar's length.
    """
    start_date, end_date = get_calendar_bounds(calendar)
    lower_bound = date_sub(start_date, 1)
    upper_bound = date_add(end_date, 1)
    days_open = least("resolution_time", datediff(upper_bound, "complaint_date")).cast(
        "int"
    )
    events = (
        complaints.where("complaint_date IS NOT NULL AND resolution_time >= 0")
        .select(
            "category",
            col("complaint_date").alias("opened"),
            date_add("complaint_date", days_open).alias("resolved"),
        )
        .unpivot("category", ["opened", "resolved"], "event", "day")
    )
    daily = events.groupBy(
        "category", least(greatest("day", lower_bound), upper_bound).alias("date")
    ).agg(
        expr("count_if(event = 'opened') AS opened"),
        expr("count_if(event = 'resolved') AS resolved"),
    )
    cumulative_window = Window.partitionBy("category").orderBy("date")
    return (
        fill_missing_dates(daily, ["category"], start_date, end_date)
        .withColumn(
            "still_open", F.sum(expr("opened - resolved")).over(cumulative_window)
        )
        .join(calendar, "date", "left_semi")
    )


def complaint_backlog_daily(spark: SparkSession, source: Location) -> DataFrame:
    """Return daily counts of opened, resolved and still-open complaints per category."""
    return compute_daily_backlog(*read_all_typed(spark, source, COMPLAINTS, CALENDAR))
