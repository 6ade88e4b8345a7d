"""Parsing of roster files: CSV lists of new branches or their staff, identified by header.

A directory can contain both types, so files are read as text, which keeps large files splittable.
Each line is then parsed with the schema that matches its file's header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    from_csv,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    to_json,
    url_decode,
    when,
)

from branchledger.operators.joins import lookup_join, union_by_name
from branchledger.operators.slices import SlicedTable
from branchledger.parallel import get_shuffle_partitions
from branchledger.sources.workspace import materialize

BRANCH_HEADER = "Branch_ID,Branch_Name,City,Region,Division"
EMPLOYEE_HEADER = "Employee_ID,Branch_ID,Name"

_LINE_COLUMNS = ("file_name", "line_no", "text")
_LINE_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}
# An unclosed quote is zero or more complete fields, then a quoted field still open at end of line.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


@dataclass(frozen=True)
class Roster:
    """Parsed roster files. Every row includes its source `file_name` and `line_no`."""

    branches: DataFrame
    employees: DataFrame
    set_aside: DataFrame


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's files as `file_name`, `line_no` and `text`, without byte order marks."""
    # File names are URI-encoded. Escape "+" so that url_decode does not turn it into a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    # Lines are read in order within a file block, and blocks are ordered by their start offset.
    lines = spark.read.text(str(folder)).select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )
    by_file = SlicedTable.cut(materialize(lines), ["file_name"], ["block", "place"])
    return (
        by_file.with_running_totals({"line_no": lit(1)}).rows().select(*_LINE_COLUMNS)
    )


def unpack_lines(files: DataFrame, folder: str) -> DataFrame:
    """Write each row of `files` as a file in a new directory and read it back with `read_lines`.

    The original file names may not be valid in a path, so Spark generates the names and the
    original is stored on each file's first line.
    """
    spark = files.sparkSession
    content = regexp_replace("content", "^\ufeff", "")
    prefixed = files.select(concat_ws("\n", to_json(array("file_name")), content))
    repartitioned = prefixed.repartition(get_shuffle_partitions(spark))
    repartitioned.write.option("maxRecordsPerFile", 1).text(folder)

    lines = materialize(read_lines(spark, folder)).withColumnRenamed(
        "file_name", "stored_as"
    )
    original_name = from_json("text", "array<string>")[0].alias("file_name")
    name_lookup = lines.where("line_no = 1").select("stored_as", original_name)
    content_lines = lines.where("line_no > 1").withColumn("line_no", col("line_no") - 1)
    return lookup_join(content_lines, name_lookup, ["stored_as"]).select(*_LINE_COLUMNS)


def parse_roster(lines: DataFrame) -> Roster:
    """Parse lines into branches and employees, quarantining those that match neither schema."""
    first_non_empty_line = expr(
        "min_by(struct(line_no, text), struct(text = '', line_no)) AS header"
    )
    headers = lines.groupBy("file_name").agg(first_non_empty_line)
    lines = materialize(lookup_join(lines, headers, ["file_name"]))

    branches, malformed_branches = _parse_lines(lines, BRANCH_HEADER)
    employees, malformed_employees = _parse_lines(lines, EMPLOYEE_HEADER)
    unmatched_lines = lines.where(
        ~col("header.text").isin(BRANCH_HEADER, EMPLOYEE_HEADER)
    )
    unknown = unmatched_lines.select(
        *_LINE_COLUMNS, lit("unknown header").alias("reason")
    )
    return Roster(
        branches,
        employees,
        union_by_name([malformed_branches, malformed_employees, unknown]),
    )


def _parse_lines(lines: DataFrame, header: str) -> tuple[DataFrame, DataFrame]:
    """Parse the files with the given header and return (valid records, malformed lines)."""
    fields = header.lower().split(",")
    schema = ", ".join(f"{name} string" for name in (*fields, "malformed"))
    reject_reason = when(
        col("text").rlike(_UNCLOSED_QUOTE_PATTERN), "unclosed quote"
    ).when(isnotnull("parsed.malformed"), f"expected {len(fields)} fields")
    records = (
        lines.where(col("header.text") == header)
        .where("line_no > header.line_no AND text <> ''")
        .withColumn("parsed", from_csv("text", schema, _LINE_CSV_OPTIONS))
        .withColumn("reason", reject_reason)
    )
    valid_records = records.where("reason IS NULL").selectExpr(
        "file_name",
        "line_no",
        *(f"nullif(parsed.{name}, '') AS {name}" for name in fields),
    )
    return valid_records, records.where("reason IS NOT NULL").select(
        *_LINE_COLUMNS, "reason"
    )
