"""Load roster files into the schema of the denormalized employee and branch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchledger.operators.dedup import first_per_key
from branchledger.operators.joins import lookup_join
from branchledger.sources.bank import read_raw
from branchledger.sources.layers import Layer, Location, open_target_layer
from branchledger.sources.roster import Roster, parse_roster, unpack_lines
from branchledger.sources.workspace import new_scratch_path
from branchledger.tables import ROSTER_FILES

ROSTER_TABLE = "roster"
REJECTED_TABLE = "roster_set_aside"


def join_employees_to_branches(roster: Roster) -> DataFrame:
    """Join each employee to the first record of its branch, by file name and line number."""
    branches_df = first_per_key(
        roster.branches, ["branch_id"], ["file_name", "line_no"]
    )
    branch_details_df = branches_df.drop("file_name", "line_no")
    return lookup_join(
        roster.employees.drop("line_no"), branch_details_df, ["branch_id"]
    )


def load_roster(lines_df: DataFrame, target: Layer) -> DataFrame:
    """Overwrite the roster and rejected-records tables, and return the roster table."""
    roster = parse_roster(lines_df)
    target.replace_all(
        {
            ROSTER_TABLE: join_employees_to_branches(roster),
            REJECTED_TABLE: roster.set_aside,
        }
    )
    return target.read(ROSTER_TABLE)


def load_packed_roster(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Unpack and load the files staged in the `roster_files` table."""
    lines_df = unpack_lines(
        read_raw(spark, source, ROSTER_FILES), new_scratch_path(spark, "roster-files")
    )
    return load_roster(lines_df, open_target_layer(spark, target, "roster"))
