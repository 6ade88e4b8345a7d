"""Data quality audits for source data that a refresh would reject, drop or mask."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from branchledger.functions.amounts import total
from branchledger.functions.periods import BRANCH_MONTH, financial_period
from branchledger.operators.conform import get_column_parsers
from branchledger.operators.joins import count_rows_per_key, lookup_join, union_by_name
from branchledger.plans.accounts import count_by_branch, customer_homes
from branchledger.sources.bank import read_all_raw, read_all_typed, read_raw
from branchledger.sources.layers import Location
from branchledger.tables import (
    ACCOUNTS,
    COMPLAINTS,
    DELIVERY,
    FACT_TABLES,
    FEEDBACK,
    INVESTMENTS,
    LOADED_AT,
    ROW_ID,
    STAFF,
    STATEMENTS,
    TRANSACTIONS,
    TableSpec,
)

# The business key that is expected to be unique in each table.
BUSINESS_KEYS = {
    STAFF: "employee_id",
    ACCOUNTS: "account_id",
    INVESTMENTS: "investment_id",
    TRANSACTIONS: "transaction_id",
    FEEDBACK: "feedback_id",
    COMPLAINTS: "complaint_id",
}
# The keys of each parent table, and the foreign keys that reference them by the same column name.
REFERENCED_KEYS = {
    STAFF: ("branch_id", "employee_id"),
    ACCOUNTS: ("customer_id", "account_id"),
}
FOREIGN_KEYS = {
    ACCOUNTS: ("branch_id", "employee_id"),
    STATEMENTS: ("branch_id",),
    INVESTMENTS: ("branch_id",),
    TRANSACTIONS: ("branch_id", "customer_id", "account_id"),
    FEEDBACK: ("branch_id", "customer_id"),
    COMPLAINTS: ("branch_id", "customer_id"),
}
CUSTOMER_ATTRIBUTES = (
    "branch_id",
    "employee_id",
    "age_level",
    "occupation",
    "income_level",
)


def audit_types(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count missing and unparseable values per typed column of a raw table in a single scan."""
    parsers = get_column_parsers(raw, spec)
    flags = {
        f"{name}_missing": expr(parser.is_missing) for name, parser in parsers.items()
    }
    flags |= {
        f"{name}_bad": expr(parser.is_unreadable) for name, parser in parsers.items()
    }
    column_stats = [f"""struct(
            '{name}' AS column_name,
            '{parser.target_type}' AS target_type,
            count(*) AS row_count,
            count_if({name}_missing) AS missing_count,
            count_if({name}_bad) AS bad_count,
            min(if({name}_bad, {ROW_ID}, NULL)) AS first_bad_row_id,
            min_by(cast({name} AS string), if({name}_bad, {ROW_ID}, NULL)) AS first_bad_value
        )""" for name, parser in parsers.items()]
    summary = raw.withColumns(flags).selectExpr(
        f"array({', '.join(column_stats)}) AS lines"
    )
    return summary.select(lit(spec.name).alias("table_name"), inline("lines"))


def cast_audit(spark: SparkSession, bronze: Location) -> DataFrame:
    """Report values that would become null in a refresh or cause it to fail."""
    tables = read_all_raw(spark, bronze, ACCOUNTS, *FACT_TABLES, DELIVERY)
    return union_by_name(audit_types(raw, spec) for spec, raw in tables.items())


def find_orphans(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count rows with null or orphaned foreign keys per table and column."""

    def unpivot_keys(spec: TableSpec, columns: Sequence[str]) -> DataFrame:
        df = tables[spec].select(lit(spec.name).alias("table_name"), *columns)
        return df.unpivot("table_name", list(columns), "column_name", "id")

    parent_keys = union_by_name(
        unpivot_keys(*entry) for entry in REFERENCED_KEYS.items()
    )
    parent_keys = (
        parent_keys.select("column_name", "id")
        .distinct()
        .withColumn("is_defined", lit(True))
    )
    # Pre-aggregate to at most one row per table and key so that hot keys cannot skew the join.
    references = union_by_name(unpivot_keys(*entry) for entry in FOREIGN_KEYS.items())
    references = references.groupBy("table_name", "column_name", "id").count()
    # Placeholder rows ensure that the columns of an empty table still appear in the audit.
    fk_values = [
        f"('{spec.name}', '{name}')"
        for spec, names in FOREIGN_KEYS.items()
        for name in names
    ]
    placeholders = references.sparkSession.sql(
        f"VALUES {', '.join(fk_values)} AS t(table_name, column_name)"
    )
    is_orphan = "id IS NOT NULL AND is_defined IS NULL"
    return (
        union_by_name(
            [references.join(parent_keys, ["column_name", "id"], "left"), placeholders]
        )
        .groupBy("table_name", "column_name")
        .agg(
            total("count").alias("row_count"),
            total(expr("if(id IS NULL, count, 0)")).alias("null_rows"),
            total(expr(f"if({is_orphan}, count, 0)")).alias("orphan_rows"),
            count_if(expr(is_orphan)).alias("orphan_ids"),
        )
    )


def orphan_key_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Report references to unknown branches, employees, customers or accounts.

    No layer enforces referential integrity.
    """
    return find_orphans(read_all_raw(spark, source, STAFF, *FOREIGN_KEYS))


def find_duplicate_keys(rows: DataFrame, business_key: str) -> DataFrame:
    """Find keys with multiple rows. A `version_count` of 1 means the same row was reloaded."""
    data_columns = [name for name in rows.columns if name not in (ROW_ID, LOADED_AT)]
    versions = (
        rows.where(isnotnull(business_key))
        .groupBy(*data_columns)
        .agg(
            count("*").alias("_rows"),
            F.min(ROW_ID).alias("_min"),
            F.max(ROW_ID).alias("_max"),
        )
    )
    key_counts = versions.groupBy(col(business_key).alias("business_id")).agg(
        F.sum("_rows").alias("row_count"),
        count("*").alias("version_count"),
        F.min("_min").alias("first_row_id"),
        F.max("_max").alias("last_row_id"),
    )
    return key_counts.where("row_count > 1")


def duplicate_key_audit(spark: SparkSession, bronze: Location) -> DataFrame:
    """Report duplicate business keys, distinguishing exact reloads from conflicting rows."""
    tables = read_all_raw(spark, bronze, *BUSINESS_KEYS)
    return union_by_name(
        find_duplicate_keys(tables[spec], key).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec, key in BUSINESS_KEYS.items()
    )


def find_conflicts(
    accounts: DataFrame, attributes: Sequence[str] = CUSTOMER_ATTRIBUTES
) -> DataFrame:
    """Find conflicting attributes per customer, with the retained value and differing row count."""
    value_counts = (
        accounts.where("customer_id IS NOT NULL")
        .unpivot(["customer_id", ROW_ID], list(attributes), "attribute", "value")
        .groupBy("customer_id", "attribute", "value")
        .agg(count("*").alias("row_count"), F.min(ROW_ID).alias("first_row_id"))
    )
    conflicts = value_counts.groupBy("customer_id", "attribute").agg(
        min_by("value", "first_row_id").alias("kept_value"),
        count("*").alias("value_count"),
        (F.sum("row_count") - min_by("row_count", "first_row_id")).alias(
            "differing_rows"
        ),
    )
    return conflicts.where("value_count > 1")


def customer_conflicts(spark: SparkSession, source: Location) -> DataFrame:
    """Report conflicts that `tb_customer` masks by deduplicating to each customer's first row."""
    return find_conflicts(read_raw(spark, source, ACCOUNTS))


def reconcile_mart(
    statements: DataFrame, investments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each branch-month's mart row count or reason for exclusion. Null keys are kept."""
    monthly_counts = count_rows_per_key(
        statements.withColumns(financial_period("date")),
        investments.withColumns(financial_period("investment_date")),
        BRANCH_MONTH,
    ).toDF(*BRANCH_MONTH, "statement_count", "investment_count")
    outcome = (
        when(isnull("branch_id"), "no_branch")
        .when(expr("statement_count = 0"), "no_statement")
        .when(expr("investment_count = 0"), "no_investment")
        .when(isnull("total_accounts"), "no_accounts")
        .otherwise("kept")
    )
    return (
        lookup_join(
            monthly_counts, count_by_branch(customer_homes(accounts)), ["branch_id"]
        )
        .select(*monthly_counts.columns, outcome.alias("outcome"))
        .selectExpr(
            "*",
            "if(outcome = 'kept', statement_count * investment_count, 0) AS mart_rows",
        )
    )


def mart_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile source rows with the performance mart; `mart_rows` sums to its row count."""
    return reconcile_mart(
        *read_all_typed(spark, source, STATEMENTS, INVESTMENTS, ACCOUNTS)
    )
