"""Physical plan tests that catch scalability problems small datasets would otherwise hide."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from branchledger.operators import slices
from branchledger.operators.conform import conform
from branchledger.plans import accounts, entities, marts, risk, statements
from branchledger.reports import accounts as account_reports
from branchledger.reports import branches, customers, periods, service, transactions
from branchledger.tables import (
    ACCOUNTS,
    DEFAULT_RUN_TIME,
    INVESTMENTS,
    STAFF,
    STATEMENTS,
)
from branchledger.trace import assembly, figures
from tests.builders import make_raw_df, make_typed_df
from tests.work import measure_workload

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        assembly.paired_rows,
        assembly.compared_branches,
        marts.capital_adequacy_ratio,
        accounts.accounts_enriched,
        account_reports.employee_portfolio,
        transactions.account_running_total,
        transactions.transaction_daily_trend,
        service.complaint_backlog_daily,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, sample_bank, configure, fine_grained, query
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    plan = get_query_plan(query(spark, sample_bank))
    assert not re.findall("SinglePartition|Cartesian|NestedLoop|Python|InPandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        statements.statement_kpis,
        risk.risk_scored,
        transactions.account_running_total,
        figures.previous_rows,
        figures.previous_years,
        figures.filled_years,
    ],
)
def test_all_windows_share_one_scan_shuffle_and_sort(spark, larger_sample_bank, query):
    plan = get_query_plan(query(spark, larger_sample_bank))
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "query, shuffles", [(branches.branch_scorecard, 1), (customers.customer_summary, 5)]
)
def test_combining_four_tables_adds_no_shuffle(
    spark, sample_bank, configure, query, shuffles
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    assert get_query_plan(query(spark, sample_bank)).count("Exchange ") == shuffles


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_bank):
    plan = get_query_plan(periods.statement_gaps(spark, sample_bank))
    assert "ReadSchema: struct<branch_id:string,date:string>" in plan
    assert "PushedFilters: [IsNotNull(branch_id)" in plan


def test_branch_ranking_applies_window_group_limit_before_shuffle(spark, sample_bank):
    plan = get_query_plan(branches.best_branches_by_region(spark, sample_bank))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_entity_sort_spreads_hot_key_across_partitions(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    staff = conform(make_raw_df(spark, STAFF, "", *[()] * 800), STAFF, DEFAULT_RUN_TIME)
    partition_ids = entities.build_entity_table(entities.EMPLOYEE, staff).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(partition_ids.collect())) == 8


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id AS src_row_id",
        "if(id < 1000, string(id), 'C_1') AS customer_id",
        "string(id % 9) AS branch_id",
    )
    joined_df = accounts.with_home_branch(skewed_df, skewed_df)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_running_total_scans_input_only_for_sampling_offsets_and_sums(
    spark, larger_sample_bank
):
    row_count = spark.read.parquet(
        f"{larger_sample_bank}/tb_customer_transaction.parquet"
    ).count()
    metrics = measure_workload(
        spark, lambda: transactions.account_running_total(spark, larger_sample_bank)
    )
    assert (
        metrics.rows_read < 3.01 * row_count and metrics.rows_shuffled < 1.1 * row_count
    )


@pytest.mark.parametrize(
    "build, shuffles", [(marts.performance_mart, 1), (marts.numbered_performance, 2)]
)
def test_mart_limits_investment_shuffles_and_never_shuffles_join_output(
    spark, configure, build, shuffles
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    row_counts = {STATEMENTS: 10, INVESTMENTS: 30_000, ACCOUNTS: 1}
    tables = [
        make_typed_df(spark, spec, "", *[()] * count)
        for spec, count in row_counts.items()
    ]
    assert (
        measure_workload(spark, lambda: build(*tables)).rows_shuffled
        < (shuffles + 0.1) * 30_000
    )


def test_mart_numbering_materializes_months_once_without_range_partitioning_them(spark):
    tables = [make_typed_df(spark, spec, "", ()) for spec in marts.PERFORMANCE_INPUTS]
    with (
        patch.object(marts, "materialize", wraps=marts.materialize) as materialize_spy,
        patch.object(
            slices, "choose_cuts", wraps=slices.choose_cuts
        ) as choose_cuts_spy,
    ):
        marts.numbered_performance(*tables)
    # Range boundaries are computed once each for statements, investments and branches.
    assert (materialize_spy.call_count, choose_cuts_spy.call_count) == (1, 3)
