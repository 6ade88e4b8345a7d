"""End-to-end tests for each CLI command. The texts, toxic words and web page are synthetic."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from branchledger.llm.cli import main
from branchledger.llm.warc import read_archives
from branchledger.llm.warc_records import format_record, parse_record
from tests.llm.texts import to_multiset, make_documents_df, generate_text

ITEM = generate_text(901, 30)
PASSAGE = generate_text(902, 6)
CLEAN_DOCS = [(n, generate_text(n, 40)) for n in range(30)] + [
    (30, f"Under the MIT License. {PASSAGE}")
]
TOXIC_DOCS = [(n, f"{generate_text(n, 40)} grra grrb") for n in range(100, 108)]
OTHER_DOCS = [(200, CLEAN_DOCS[1][1]), (201, f"Hello {PASSAGE}"), (202, ITEM)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("commands")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    make_documents_df(spark, CLEAN_DOCS + TOXIC_DOCS + OTHER_DOCS).write.parquet(
        f"{folder}/docs"
    )
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(f"{folder}/labels")
    spark.createDataFrame([(1, ITEM)], ["item_id", "text"]).write.parquet(
        f"{folder}/items"
    )
    return folder


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a CLI command and returns its new output directory."""

    def run(command, *options, source=folder / "docs"):
        output_dir = str(folder / uuid4().hex)
        main([command, str(source), output_dir, *map(str, options)], spark)
        return output_dir

    return run


def test_cleaning_commands_can_be_chained(spark, folder, run):
    output_dir = run("drop-toxic", "--labels", folder / "labels")
    output_dir = run("drop-copies", "--min-percent", 90, source=output_dir)
    output_dir = run("cut-passages", "--window", 6, source=output_dir)
    output_dir = run(
        "decontaminate", "--benchmark", folder / "items", source=output_dir
    )
    expected_df = make_documents_df(spark, [*CLEAN_DOCS, (201, "Hello ")])
    assert to_multiset(spark.read.parquet(output_dir).collect()) == to_multiset(
        expected_df.collect()
    )


def test_reports_include_every_document(spark, folder, run):
    def get_matching_ids(condition, *args):
        report_df = spark.read.parquet(run(*args))
        assert report_df.count() == len(CLEAN_DOCS + TOXIC_DOCS + OTHER_DOCS)
        return sorted(row.doc_id for row in report_df.where(condition).collect())

    labels_arg = f"--labels={folder}/labels"
    benchmark_arg = f"--benchmark={folder}/items"
    assert get_matching_ids("score >= 0.5", "drop-toxic", labels_arg, "--report") == [
        *range(100, 108)
    ]
    assert get_matching_ids(
        "contaminated", "decontaminate", benchmark_arg, "--report"
    ) == [202]
    assert get_matching_ids("n_removed > 0", "cut-passages", "--report") == [200]
    assert get_matching_ids("size(spans) > 0", "cut-bytes", "--min-bytes", 20) == [
        200,
        201,
    ]
    assert get_matching_ids(
        "array_contains(matches.label, 'mit')", "scan-licenses"
    ) == [30]
    assert get_matching_ids("fingerprint = ''", "fingerprint") == []


def test_encode_decode_round_trip(spark, run):
    decoded_df = spark.read.parquet(run("decode", source=run("encode")))
    assert decoded_df.where("doc_id = 201").first().decoded.startswith("hello")


def test_shards_have_equal_row_counts(spark, run):
    sharded_df = spark.read.parquet(
        run("shard", "--count", 3, "--by", "lang", "n_chars")
    )
    assert sorted(sharded_df.groupBy("shard").count().collect()) == [
        (0, 14),
        (1, 14),
        (2, 14),
    ]


def test_derive_converts_warc_to_wet(spark, run, tmp_path):
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:example:1>"}
    (tmp_path / "one.warc").write_bytes(
        format_record(headers, b"HTTP/1.1 200 OK\r\n\r\n<p>Hi</p>")
    )
    [wet_row] = read_archives(
        spark, f"{run('derive', source=tmp_path)}/kind=wet"
    ).collect()
    assert parse_record(bytes(wet_row.record)).body == b"Hi"


def test_existing_output_is_not_overwritten(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["fingerprint", f"{folder}/docs", f"{folder}/items"], spark)
    assert spark.read.parquet(f"{folder}/items").collect() == [(1, ITEM)]
