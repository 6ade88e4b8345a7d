"""Audits of published results: period metric drift, late-arriving data and inconsistent labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, expr, last_day, lit

from branchledger.functions.amounts import coalesce_zero
from branchledger.functions.banking import normalize_label
from branchledger.functions.periods import BRANCH_MONTH, BRANCH_YEAR, financial_period
from branchledger.operators.joins import lookup_join, union_by_name
from branchledger.plans.statements import DEPOSITS, Measure, with_period_metrics
from branchledger.reports.periods import compute_calendar_metrics
from branchledger.sources.bank import read_all_raw, read_all_typed, read_typed
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize
from branchledger.tables import (
    ACCOUNTS,
    COMPLAINTS,
    FACT_TABLES,
    INVESTMENTS,
    LOADED_AT,
    STAFF,
    STATEMENTS,
    TRANSACTIONS,
    TableSpec,
)

AMOUNT_TOLERANCE = 0.005
# The columns that reports group by.
LABEL_COLUMNS = {
    STAFF: ("region", "division"),
    ACCOUNTS: ("age_level", "occupation", "income_level", "account_type", "status"),
    INVESTMENTS: ("asset_class",),
    TRANSACTIONS: ("transaction_type", "channel"),
    COMPLAINTS: ("category",),
}


def compare_with_calendar(statements: DataFrame, measure: Measure) -> DataFrame:
    """Count statements per branch-year whose published metrics differ from calendar-based ones."""

    def count_mismatches(published_col: str, calendar_col: str) -> Column:
        difference = F.abs(coalesce_zero(published_col) - coalesce_zero(calendar_col))
        return count_if(difference >= AMOUNT_TOLERANCE).alias(f"{calendar_col}_off")

    calendar = compute_calendar_metrics(statements, [measure.column])
    joined = lookup_join(
        with_period_metrics(statements, [measure]), calendar, BRANCH_MONTH, "inner"
    )
    return joined.groupBy(*BRANCH_YEAR).agg(
        count("*").alias("statement_count"),
        count_mismatches(measure.current_year, "year_to_date"),
        count_mismatches(measure.pre_month, "previous_month"),
        count_mismatches(measure.pre_year, "previous_year"),
    )


def period_figure_drift(
    spark: SparkSession, source: Location, measure: Measure = DEPOSITS
) -> DataFrame:
    """Report, per branch-year, whether the mart's period metrics match calendar-based values."""
    return compare_with_calendar(read_typed(spark, source, STATEMENTS), measure)


def find_late_arrivals(
    tables: Mapping[TableSpec, DataFrame], grace_days: int
) -> DataFrame:
    """Count rows loaded more than `grace_days` after month end, per typed table and month."""
    arrivals = union_by_name(
        df.selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.dates[0]} AS date", LOADED_AT
        )
        for spec, df in tables.items()
    )
    days_after_month_end = datediff(LOADED_AT, last_day("date"))
    return (
        arrivals.where("date IS NOT NULL")
        .withColumns(financial_period("date"))
        .groupBy("table_name", "fin_year", "fin_month")
        .agg(
            count("*").alias("row_count"),
            count_if(days_after_month_end > grace_days).alias("late_rows"),
            F.max(LOADED_AT).alias("last_arrival"),
        )
    )


def late_arrival_audit(
    spark: SparkSession, source: Location, grace_days: int = 10
) -> DataFrame:
    """Report late-arriving rows and the latest load time per fact table and month."""
    tables = dict(zip(FACT_TABLES, read_all_typed(spark, source, *FACT_TABLES)))
    return find_late_arrivals(tables, grace_days)


def find_label_variants(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find labels that differ only in case or padding from the most common form, `usual_label`."""
    labels = union_by_name(
        tables[spec]
        .withColumn("table_name", lit(spec.name))
        .unpivot("table_name", list(columns), "column_name", "label")
        for spec, columns in LABEL_COLUMNS.items()
    )
    label_counts = labels.groupBy(*labels.columns).agg(count("*").alias("row_count"))
    variants = materialize(label_counts.withColumn("meaning", normalize_label("label")))
    keys = ["table_name", "column_name", "meaning"]
    most_common = expr("min_by(label, struct(-row_count, label)) AS usual_label")
    canonical = variants.groupBy(*keys).agg(most_common)
    return (
        lookup_join(variants, canonical, keys)
        .where("label <> usual_label")
        .drop("meaning")
    )


def label_variant_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Report inconsistent label spellings, each of which forms a separate group in reports."""
    return find_label_variants(read_all_raw(spark, source, *LABEL_COLUMNS))
