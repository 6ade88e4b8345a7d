"""Streaming jobs for branch statements and investments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, try_divide
from pyspark.sql.streaming import StreamingQuery

from branchledger.functions.periods import BRANCH_MONTH, YEAR_MONTH, financial_period
from branchledger.operators.conform import cast_columns
from branchledger.operators.joins import union_by_name
from branchledger.plans.marts import PAIR_ID_COLUMNS, join_by_branch_month
from branchledger.plans.risk import with_risk_class
from branchledger.reports.periods import aggregate_by_month
from branchledger.sources.layers import Location
from branchledger.sources.workspace import staging
from branchledger.streaming.backfill import run_with_backfill
from branchledger.streaming.home import StreamWorkspace, is_new_batch
from branchledger.tables import INVESTMENTS, ROW_ID, STATEMENTS

LOAN_TO_DEPOSIT_TABLE = "loan_to_deposit"
PAIRS_TABLE = "statement_risk_pairs"
ARRIVALS_TABLE = "statement_risk_arrivals"

_JOIN_SIDE_COLUMNS = (
    ("statement_row_id", "cash_balance"),
    ("investment_row_id", "investment_amount", "risk_classification"),
)


def start_loan_to_deposit(
    home: StreamWorkspace, statements: DataFrame
) -> list[StreamingQuery]:
    """Upsert total loans, total deposits and the loan-to-deposit ratio per branch-month."""
    monthly_df = aggregate_by_month(
        cast_columns(statements, STATEMENTS), ["loans", "deposits"]
    )
    ratios_df = monthly_df.withColumn(
        "loan_to_deposit_ratio", try_divide("loans", "deposits")
    )
    return [home.keep_current(LOAN_TO_DEPOSIT_TABLE, BRANCH_MONTH, ratios_df)]


def read_loan_to_deposit(home: StreamWorkspace) -> DataFrame:
    return home.keyed_table(LOAN_TO_DEPOSIT_TABLE, BRANCH_MONTH).read()


def stream_loan_to_deposit(
    spark: SparkSession, source: Location, home: StreamWorkspace | None = None
) -> DataFrame:
    """Stream the statements and return the monthly loan-to-deposit ratio per branch."""
    home = home or StreamWorkspace.new(spark)
    run_with_backfill(home, start_loan_to_deposit, source, STATEMENTS)
    return read_loan_to_deposit(home)


def start_pairing(
    home: StreamWorkspace, statements: DataFrame, investments: DataFrame
) -> list[StreamingQuery]:
    """Join statements to investments by branch-month, appending each pair once both rows arrive.

    A stream-stream join pins each key to one state partition. To handle skew, input rows are
    buffered in a table instead, and each batch is joined to them with its hot keys salted.
    """
    buffer_table = home.keyed_table(
        ARRIVALS_TABLE, [*BRANCH_MONTH, *PAIR_ID_COLUMNS], periods=YEAR_MONTH
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(home.spark) as stage:
            new_df = stage(batch_df)
            if is_new_batch(buffer_table, batch_id):
                if buffer_table.version():
                    buffered_df = stage(
                        buffer_table.read_matching(new_df, on=BRANCH_MONTH)
                    )
                    pairs_df = union_by_name(
                        [
                            _join_statements_to_investments(
                                new_df, union_by_name([new_df, buffered_df])
                            ),
                            _join_statements_to_investments(buffered_df, new_df),
                        ]
                    )
                else:
                    pairs_df = _join_statements_to_investments(new_df, new_df)
                home.layer.append_once(PAIRS_TABLE, f"batch={batch_id}", pairs_df)
                buffer_table.upsert(new_df, {"batch_id": batch_id})

    return [
        home.for_each_batch(
            PAIRS_TABLE, _union_input_streams(statements, investments), process_batch
        )
    ]


def _union_input_streams(
    raw_statements: DataFrame, raw_investments: DataFrame
) -> DataFrame:
    """Union statements and investments into one stream, filling missing columns with nulls."""
    statements = cast_columns(raw_statements, STATEMENTS).withColumns(
        financial_period("date")
    )
    investments = with_risk_class(cast_columns(raw_investments, INVESTMENTS))
    return union_by_name(
        df.withColumnRenamed(ROW_ID, columns[0]).select(*BRANCH_MONTH, *columns)
        for df, columns in zip((statements, investments), _JOIN_SIDE_COLUMNS)
    ).where("branch_id IS NOT NULL")


def _join_statements_to_investments(
    left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    join_inputs = [
        df.where(isnotnull(columns[0])).select(*BRANCH_MONTH, *columns)
        for df, columns in zip((left_df, right_df), _JOIN_SIDE_COLUMNS)
    ]
    output_columns = [
        *PAIR_ID_COLUMNS,
        *BRANCH_MONTH,
        *(name for columns in _JOIN_SIDE_COLUMNS for name in columns[1:]),
    ]
    return join_by_branch_month(*join_inputs).select(*output_columns)


def stream_statement_risk_pairs(
    spark: SparkSession, source: Location, home: StreamWorkspace | None = None
) -> DataFrame:
    """Stream statements and investments and return the joined pairs that the mart is built on."""
    home = home or StreamWorkspace.new(spark)
    run_with_backfill(home, start_pairing, source, STATEMENTS, INVESTMENTS)
    return home.layer.read(PAIRS_TABLE).drop("batch")
