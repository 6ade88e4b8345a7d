"""End-to-end pipeline tests on a corpus with known bad documents. All text is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from branchledger.llm.bpe import WordBpe
from tests.llm.texts import to_multiset, make_documents_df, generate_text

ITEM = generate_text(901, 30)
PASSAGE = generate_text(902, 60)
CLEAN_ROWS = [(n, generate_text(n, 80)) for n in range(60)]
CLEAN_ROWS += [
    (60, PASSAGE),
    (61, None),
    (62, ""),
    (None, generate_text(63, 80)),
    (64, generate_text(64, 30_000)),
]
TOXIC_ROWS = [(n, f"{generate_text(n, 80)} grra grrb grrc") for n in range(100, 115)]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (200, CLEAN_ROWS[1][1].upper()),
    (201, f"{CLEAN_ROWS[2][1]} and more"),
]
OVERLAPPING_ROWS = [
    (300, f"{generate_text(300, 100)}\n{PASSAGE}"),
    (301, f"{generate_text(301, 100)} {ITEM}"),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[:12]
    ]
    tables = {
        "documents": make_documents_df(
            spark, CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + OVERLAPPING_ROWS
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_removes_bad_content_and_preserves_clean_documents(spark, source):
    ids, texts = zip(*CLEAN_ROWS, (300, generate_text(300, 100)))
    expected = zip(ids, WordBpe.load().encode(pa.array(texts)).to_pylist())
    result_df = corpus_pipeline.run(spark, source).select("doc_id", "token_ids")
    assert to_multiset(result_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, source, name, stage):
    docs_df = make_documents_df(spark, [])
    result_df = stage(spark, docs_df, source)
    assert result_df.collect() == []
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
