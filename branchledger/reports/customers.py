"""Reports with one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by, min_by, struct

from branchledger.functions.amounts import total
from branchledger.functions.banking import has_valid_nps
from branchledger.operators.components import connected_components
from branchledger.operators.joins import all_not_null, lookup_join
from branchledger.sources.bank import read_all_typed, read_raw
from branchledger.sources.layers import Location
from branchledger.tables import ACCOUNTS, COMPLAINTS, FEEDBACK, ROW_ID, TRANSACTIONS


def summarize_customers(
    accounts: DataFrame,
    transactions: DataFrame,
    feedback: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """Summarize each account holder's activity.

    Each table is first aggregated to one row per customer. The joins reuse that partitioning, so
    they need no extra shuffle and are not affected by skew.
    """

    def group_by_customer(df: DataFrame) -> GroupedData:
        return df.where("customer_id IS NOT NULL").groupBy("customer_id")

    holders = group_by_customer(accounts).agg(
        min_by("branch_id", ROW_ID).alias("branch_id"),
        count_distinct("account_id").alias("account_count"),
    )
    transaction_stats = group_by_customer(transactions).agg(
        count("*").alias("transaction_count"),
        total("charges").alias("charges"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    complaint_counts = group_by_customer(complaints).agg(
        count("*").alias("complaint_count")
    )
    latest_nps = group_by_customer(feedback.where(has_valid_nps())).agg(
        max_by("nps", struct("response_date", ROW_ID)).alias("latest_nps")
    )
    return (
        holders.join(transaction_stats, "customer_id", "left")
        .join(complaint_counts, "customer_id", "left")
        .join(latest_nps, "customer_id", "left")
        .fillna(0, ["transaction_count", "charges", "complaint_count"])
    )


def customer_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Report each customer's accounts, transactions, complaints and latest NPS rating."""
    tables = read_all_typed(spark, source, ACCOUNTS, TRANSACTIONS, FEEDBACK, COMPLAINTS)
    return summarize_customers(*tables)


def find_households(accounts: DataFrame) -> DataFrame:
    """Return each customer's household id (its minimum customer id) and household size.

    Every holder of an account is linked to a single anchor holder, which gives the same connected
    components as linking all pairs. Only customers who share an account are added to the graph.
    """
    holders = accounts.where(all_not_null(["account_id", "customer_id"]))
    joint_accounts = (
        holders.groupBy("account_id")
        .agg(F.min("customer_id").alias("anchor"), F.max("customer_id").alias("other"))
        .where("anchor <> other")
    )
    edges = lookup_join(holders, joint_accounts, ["account_id"], "inner")
    components = connected_components(
        edges.selectExpr("customer_id AS a", "anchor AS b")
    )
    households = components.groupBy("component").agg(
        F.min("node").alias("household_id"), count("*").alias("household_size")
    )
    members = lookup_join(components, households, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    customers = (
        accounts.where("customer_id IS NOT NULL").select("customer_id").distinct()
    )
    return customers.join(members, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(household_id, customer_id) AS household_id",
        "coalesce(household_size, 1) AS household_size",
    )


def customer_households(spark: SparkSession, source: Location) -> DataFrame:
    """Group customers into households linked by shared accounts, directly or transitively."""
    return find_households(read_raw(spark, source, ACCOUNTS))
