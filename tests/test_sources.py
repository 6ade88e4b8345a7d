from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest
from branchledger.jobs.roster import REJECTED_TABLE, load_roster
from branchledger.sources import workspace
from branchledger.sources.csv_folder import CsvLayer
from branchledger.sources.journal import Journal
from branchledger.sources.layers import ParquetLayer
from branchledger.sources.roster import parse_roster, read_lines, unpack_lines
from branchledger.tables import ROSTER_FILES
from tests.awkward import ROSTER_FILE_CONTENTS
from tests.builders import from_arrow, make_raw_df
from tests.compare import assert_rows_equal
from tests.work import measure_workload


@pytest.mark.parametrize("count", [0, 5000])
def test_single_line_csv_export_is_read_in_multiple_partitions(
    spark, tmp_path, configure, count
):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    df = (
        spark.range(0, 5000, numPartitions=1)
        .selectExpr("string(id) AS text")
        .limit(count)
    )
    stored_df = CsvLayer(spark, str(tmp_path)).store("things", df)
    assert_rows_equal(stored_df, df.collect())
    assert stored_df.rdd.getNumPartitions() > 1 or not count


def test_csv_export_is_read_in_one_pass(spark, tmp_path):
    csv_layer = CsvLayer(spark, str(tmp_path))
    csv_layer.replace("things", spark.range(1000))
    assert measure_workload(spark, lambda: csv_layer.read("things")).rows_read == 1000


def test_multiline_csv_export_is_read_in_multiple_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "id", r"concat('a\n', id) AS text"
    )
    stored_df = CsvLayer(spark, str(tmp_path)).store("things", df)
    assert_rows_equal(stored_df, df.collect())
    assert stored_df.rdd.getNumPartitions() > 1


def test_csv_export_respects_max_records_per_file(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": 10})
    CsvLayer(spark, str(tmp_path)).replace(
        "things", spark.range(0, 30, numPartitions=1)
    )
    assert len(list((tmp_path / "things").glob("*.csv"))) == 3


def test_csv_export_preserves_nulls_duplicates_and_special_characters(spark, tmp_path):
    # These edge-case strings are synthetic test data.
    texts = [
        None,
        "",
        " ",
        '"',
        '",',
        "\r",
        "a\r",
        "\0a",
        "\ufeffa",
        "\u2028",
        "#",
        "\\",
    ]
    rows = [(number, text) for number in (None, 1, 1) for text in texts]
    df = from_arrow(spark, pa.table(list(zip(*rows)), ["number", "text"]))
    stored_df = CsvLayer(spark, str(tmp_path)).store("things", df)
    assert_rows_equal(stored_df, [(number, text or None) for number, text in rows])


def test_load_roster_reads_directory_and_stores_rejected_lines(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for name, content in ROSTER_FILE_CONTENTS.items():
        (tmp_path / "files" / name).write_bytes(content.encode())
    target = ParquetLayer(spark, str(tmp_path / "tables"))

    roster_df = load_roster(read_lines(spark, tmp_path / "files"), target)
    assert_rows_equal(
        roster_df.select("employee_id", "branch_id", "name", "branch_name", "city"),
        [
            *[("E_1", "B_1", "Lee, Jr.", 'Tower, "East"', "Ørn")] * 2,
            ("E_2", None, None, None, None),
            ("E_3", "b_1", "back\\slash", None, None),
            ("#4", "B_3", " x ", None, "  padded "),
            (None, None, None, None, None),
            ("E_7", "B_2", "ends in \\", None, None),
        ],
    )
    assert_rows_equal(
        target.read(REJECTED_TABLE),
        [
            ("b10.csv", 2, "B_1,too,few", "expected 5 fields"),
            ("b10.csv", 7, "B_2,one,too,many,fields,", "expected 5 fields"),
            ("e 1+%.csv", 8, "E_5,B_2", "expected 3 fields"),
            ("e 1+%.csv", 9, "E_6,B_2,a,b", "expected 3 fields"),
            ("headless.csv", 1, "E_9,B_1,Nobody", "unknown header"),
        ],
    )


@pytest.mark.parametrize(
    "names",
    [
        [],
        ["", "../up.csv", "_hidden", "007", "Ørn=*.csv", "a\nb", "शाखा_कर्मचारी" * 30],
    ],
)
def test_unpack_lines_preserves_arbitrary_file_names(spark, tmp_path, names):
    files_df = make_raw_df(
        spark, ROSTER_FILES, "file_name content", *((name, "line") for name in names)
    )
    lines_df = unpack_lines(files_df, str(tmp_path / "files"))
    assert_rows_equal(lines_df, [(name, 1, "line") for name in names])
    assert not any(path.is_dir() for path in (tmp_path / "files").iterdir())


def test_parse_roster_rejects_lines_with_unclosed_quotes(spark, tmp_path):
    lines = [
        "Employee_ID,Branch_ID,Name",
        'E_1,B_1,"A',
        'B"',
        'E_2,"B,2","C ""D""',
        'E_3,B_1,5" tall',
    ]
    (tmp_path / "staff.csv").write_text("\n".join(lines))
    roster = parse_roster(read_lines(spark, tmp_path))
    assert_rows_equal(roster.employees.select("name"), [['5" tall']])
    assert_rows_equal(
        roster.set_aside.select("line_no", "reason"),
        [(2, "unclosed quote"), (3, "expected 3 fields"), (4, "unclosed quote")],
    )


def test_read_lines_preserves_line_order_across_file_splits(
    spark, tmp_path, configure, fine_grained
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    lines = [f"B_1,{'x' * (i % 50)},{i},R,D" for i in range(500)]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))
    assert_rows_equal(
        read_lines(spark, tmp_path).select("line_no", "text"), enumerate(lines, start=1)
    )


def test_journal_tracks_latest_entry_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, tmp_path / "journal")
    for entry_number in range(1, 11):
        assert journal.last_number() == entry_number - 1
        journal.write(entry_number, {"text": f"é{entry_number}"})
    with pytest.raises(FileExistsError):
        journal.write(10, {})
    assert journal.read(10) == {"text": "é10"}


def test_scratch_path_uses_checkpoint_dir_and_staging_cleans_up_own_files(
    spark, tmp_path, monkeypatch
):
    assert workspace.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "of another job").mkdir()
    with workspace.staging(spark) as stage:
        assert stage(spark.range(5)).count() == 5
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]
