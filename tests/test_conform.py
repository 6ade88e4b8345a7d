"""Tests for casting and validating raw values. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from branchledger.operators.conform import (
    MissingColumnsError,
    NumericValidationResult,
    validate_numbers,
    conform,
    conform_and_validate,
    has_invalid_number,
    cast_columns,
)
from branchledger.tables import (
    ACCOUNTS,
    CALENDAR,
    ROW_ID,
    AUDIT_TIMESTAMP,
    TRANSACTIONS,
    TableSpec,
)
from tests.builders import make_raw_df, make_typed_df
from tests.compare import assert_rows_equal, collect_rows

RUN_TIME = datetime(2024, 3, 10, 2, 30, 0, 7)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def read(spark, column: str, raw_values) -> list:
    df = make_typed_df(
        spark, TRANSACTIONS, column, *([raw_value] for raw_value in raw_values)
    )
    return [value for value, in collect_rows(df, column)]


def test_two_digit_years_pivot_at_69(spark, either_sql_mode):
    dates = {
        "15-03-95": date(1995, 3, 15),
        "01-01-68": date(2068, 1, 1),
        "01-01-69": date(1969, 1, 1),
        "1-2-24": date(2024, 2, 1),
        "29-02-00": date(2000, 2, 29),
    }
    assert read(spark, "transaction_date", dates) == list(dates.values())


def test_invalid_dates_parse_to_null(spark, either_sql_mode):
    invalid_dates = [
        "29-02-23",
        "0-1-23",
        "1-13-23",
        "01-02-2024",
        "2024-02-01",
        "1-2-3",
        "01/02/24",
    ]
    invalid_dates += [
        " 1-2-24",
        "1-2-24 ",
        "1-2-24\n",
        "1-2-24 1-2-24",
        "24",
        "n/a",
        "",
        None,
    ]
    assert read(spark, "transaction_date", invalid_dates) == [None] * len(invalid_dates)


def test_money_accepts_padding_signs_scientific_notation_nan_and_null(
    spark, either_sql_mode
):
    amounts = {" 12.5 ": 12.5, "+3": 3, "-.5": -0.5, "4.": 4, "125E-2": 1.25}
    amounts |= dict.fromkeys(["NaN", "nAn", " NaN ", None])
    assert read(spark, "amount", amounts) == list(amounts.values())


def test_integers_accept_padding_signs_and_64_bit_values(spark, either_sql_mode):
    integers = {" 7 ": 7, "+007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    assert read(spark, "age", integers) == list(integers.values())


@pytest.mark.parametrize(
    "column, texts",
    [
        (
            "amount",
            [
                "",
                " ",
                "1,200",
                "1.5d",
                "7f",
                "(35.00)",
                "0x1p3",
                "inf",
                ".",
                "1e",
                "\t1",
            ],
        ),
        ("age", [None, "", "3.7", "42.0", "1e3", "NaN", "7\n", "+", str(2**63)]),
    ],
)
def test_invalid_numbers_raise_on_cast(spark, either_sql_mode, column, texts):
    raw_df = make_raw_df(spark, TRANSACTIONS, column, *([text] for text in texts))
    assert raw_df.where(has_invalid_number(raw_df, TRANSACTIONS)).count() == len(texts)
    with pytest.raises(
        SparkRuntimeException, match=f"tb_customer_transaction.{column}"
    ):
        cast_columns(raw_df, TRANSACTIONS).collect()


def test_casts_non_string_columns(spark):
    spec = TableSpec("t", dates=("day",), money=("price", "rate"), integers=("units",))
    df = spark.createDataFrame(
        [
            (datetime(2023, 5, 6, 7), Decimal("1.25"), float("nan"), -3.7),
            (None, None, 2.0, 3.7),
        ],
        "DAY timestamp_ntz, price decimal(9, 2), rate double, units double",
    )
    expected = [(date(2023, 5, 6), 1.25, None, -3), (None, None, 2.0, 3)]
    assert collect_rows(cast_columns(df, spec)) == expected
    assert collect_rows(cast_columns(cast_columns(df, spec), spec)) == expected
    assert (
        validate_numbers(df, TableSpec("t", integers=("price", "rate"))).bad_rows == 2
    )


def test_validate_numbers_counts_invalid_rows_and_values(spark):
    raw_df = make_raw_df(
        spark,
        TRANSACTIONS,
        "src_row_id amount age transaction_date",
        (1, None, "1", "n/a"),
        (9, "x", None, "1-1-23"),
        (5, "1", "x", "1-1-23"),
    )
    validation = validate_numbers(raw_df, TRANSACTIONS)
    assert (validation.row_count, validation.bad_rows, validation.first_bad_row_id) == (
        3,
        2,
        5,
    )
    assert validation.bad_values == {"amount": 1, "age": 2}


@pytest.mark.parametrize("dropped", [[], [ROW_ID]])
@pytest.mark.parametrize("size", [0, 4])
@pytest.mark.parametrize("spec", [TRANSACTIONS, TableSpec("plain", stamped=False)])
def test_conform_and_validate_matches_conform(spark, tmp_path, spec, size, dropped):
    # The edge-case values are synthetic test data.
    rows = [
        (1, None, " 4 ", "n/a"),
        (None, "NaN", "+1", None),
        *[(2, "1e3", "7", "1-1-23")] * 2,
    ]
    columns = "src_row_id amount age transaction_date"
    make_raw_df(spark, TRANSACTIONS, columns, *rows[:size]).write.parquet(
        str(tmp_path / "bronze")
    )
    raw_df = spark.read.parquet(str(tmp_path / "bronze")).drop(*dropped)
    raw_df = raw_df.withColumnsRenamed({"amount": "Amount", "channel": "sales.channel"})
    conformed_df, validation = conform_and_validate(raw_df, spec, RUN_TIME)
    expected_df = conform(raw_df, spec, RUN_TIME)
    assert conformed_df.dtypes == expected_df.dtypes
    assert_rows_equal(conformed_df, expected_df.collect())
    assert validation == NumericValidationResult(spec.name, size)


def test_conform_and_validate_counts_all_invalid_numbers(spark):
    # The malformed values are synthetic test data.
    rows = [
        (1, None, "1"),
        (9, "1.5d", None),
        (5, "1", "x"),
        (5, "1", "x"),
        (None, "", "1"),
    ]
    raw_df = make_raw_df(spark, TRANSACTIONS, "src_row_id amount age", *rows)
    expected = NumericValidationResult(
        TRANSACTIONS.name, 5, 4, 5, {"amount": 2, "age": 3}
    )
    assert validate_numbers(raw_df, TRANSACTIONS) == expected
    assert conform_and_validate(raw_df, TRANSACTIONS, RUN_TIME)[1] == expected


@pytest.mark.parametrize(
    "column", ["balance", "account_end_date", "record_modifed_datetime"]
)
def test_raises_when_column_to_cast_or_drop_is_missing(spark, column):
    with pytest.raises(MissingColumnsError, match=column):
        conform(make_raw_df(spark, ACCOUNTS, "").drop(column), ACCOUNTS, RUN_TIME)


def test_unknown_columns_pass_through_in_original_order(spark):
    raw_df = make_raw_df(spark, ACCOUNTS, "").selectExpr("1 AS `new.column`", "*")
    retained_columns = [name for name in raw_df.columns if name not in ACCOUNTS.dropped]
    assert conform(raw_df, ACCOUNTS, RUN_TIME).columns == [
        *retained_columns,
        AUDIT_TIMESTAMP,
    ]


def test_audit_timestamp_ignores_time_zone_and_is_omitted_from_calendar(
    spark, configure
):
    # RUN_TIME does not exist in this time zone: it falls in the daylight saving time gap.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    conformed_df = conform(
        make_raw_df(spark, TRANSACTIONS, "", ()), TRANSACTIONS, RUN_TIME
    )
    assert collect_rows(conformed_df, AUDIT_TIMESTAMP) == [(RUN_TIME,)]
    assert (
        AUDIT_TIMESTAMP
        not in conform(make_raw_df(spark, CALENDAR, ""), CALENDAR, RUN_TIME).columns
    )
