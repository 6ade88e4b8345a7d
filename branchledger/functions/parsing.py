"""Parsers for raw date, money and integer columns.

Unparseable dates become null. Invalid numbers raise an error, because a default of zero or a
dropped amount would silently corrupt every total. Columns that are already typed, as in silver or
in a database, are converted by the same rules.

The expressions are SQL strings because wide tables need dozens of them, and parsing one string is
far cheaper than building a tree of Column calls. They are also kept short: the JVM does not
JIT-compile a stage's generated code once it grows too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import NumericType, StringType, StructField

# The source system's formats. Spark's casts are more permissive and accept values such as "1.5d".
DATE_PATTERN = r"(\d\d?)-(\d\d?)-(\d\d)"
MONEY_PATTERN = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
NAN_PATTERN = r" *(?i:nan) *"
INTEGER_PATTERN = r" *[+-]?\d++ *"
# Two-digit years at or above the pivot map to 19xx and the rest to 20xx, as in POSIX.
TWO_DIGIT_YEAR_PIVOT = "69"


def quoted(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ColumnParser:
    """SQL expressions that validate a raw column and cast it to `target_type`.

    `value` is the cast result for any input that is not rejected. The predicates are never null:
    `is_missing` is true if the source has no value, `is_unreadable` if the value cannot be parsed,
    and `is_rejected` if the value fails validation and must not be processed.
    """

    name: str
    target_type: str
    value: str
    is_missing: str
    is_unreadable: str
    is_rejected: str

    def strict(self, table: str) -> str:
        """Return a SQL cast that raises an error naming the table and column on rejected values."""
        message = text_literal(f"bad number in {table}.{self.name}")
        return f"if({self.is_rejected}, raise_error({message}), {self.value})"


def read_date(field: StructField) -> ColumnParser:
    """Build a parser for day-month-year dates such as 1-2-24 or 15-03-95."""
    raw_col = quoted(field.name)
    if isinstance(field.dataType, StringType):
        century = (
            f"if(substring({raw_col}, -2) >= '{TWO_DIGIT_YEAR_PIVOT}', '19', '20')"
        )
        # Malformed input matches the `.*` alternative and is reduced to hyphens, so it casts to null.
        reordered = (
            rf"regexp_replace({raw_col}, r'(?s)\A(?:{DATE_PATTERN}|.*)\z', '$3-$2-$1')"
        )
        value = f"try_cast(concat({century}, {reordered}) AS date)"
    else:
        value = f"cast({raw_col} AS date)"
    unreadable = f"({raw_col} IS NOT NULL AND {value} IS NULL)"
    return ColumnParser(
        field.name,
        "date",
        value,
        f"({raw_col} IS NULL)",
        unreadable,
        is_rejected="false",
    )


def read_money(field: StructField) -> ColumnParser:
    """Build a parser for monetary amounts. Both null and NaN are treated as missing."""
    raw_col = quoted(field.name)
    value = f"nanvl(try_cast({raw_col} AS double), NULL)"
    if isinstance(field.dataType, NumericType):
        missing = f"({value} IS NULL)"
        unreadable = "false"
    else:
        missing = f"({raw_col} IS NULL OR {_full_match_sql(raw_col, NAN_PATTERN)})"
        unreadable = f"({raw_col} IS NOT NULL AND NOT {_full_match_sql(raw_col, f'{MONEY_PATTERN}|{NAN_PATTERN}')})"
    return ColumnParser(
        field.name, "double", value, missing, unreadable, is_rejected=unreadable
    )


def read_integer(field: StructField) -> ColumnParser:
    """Build a parser for required 64-bit integers. Fractions in numeric columns are truncated."""
    raw_col = quoted(field.name)
    value = f"try_cast({raw_col} AS bigint)"
    rejected = f"({value} IS NULL)"
    if not isinstance(field.dataType, NumericType):
        rejected = f"({rejected} OR NOT {_full_match_sql(raw_col, INTEGER_PATTERN)})"
    unreadable = f"({raw_col} IS NOT NULL AND {rejected})"
    return ColumnParser(
        field.name, "bigint", value, f"({raw_col} IS NULL)", unreadable, rejected
    )


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"({expr} RLIKE r'\A(?:{pattern})\z')"
