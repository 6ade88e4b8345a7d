"""Tests for the queries on the sample tables, checked against reference SQL where possible."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from branchledger.llm import queries
from branchledger.sql_checks import get_check_sql
from tests.compare import assert_matches_sql
from tests.llm.texts import tokenize_normalized


def read_texts_by_id(spark, data_dir):
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_word_removals,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, larger_sample_bank, query):
    result_df = query(spark, larger_sample_bank)
    assert_matches_sql(result_df, get_check_sql(query.__name__), larger_sample_bank)


def test_license_findings_count_base_phrases_at_any_position(spark, larger_sample_bank):
    phrase_labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    texts = read_texts_by_id(spark, larger_sample_bank)
    seen_labels = set()
    for row in queries.license_findings(spark, larger_sample_bank).collect():
        words = tokenize_normalized(texts.pop(row.doc_id))
        spans = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (3, 4)
            for pos in range(len(words) - n + 1)
        )
        matches = {
            pos: phrase_labels[span] for pos, span in spans if span in phrase_labels
        }
        first_and_last_pos = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *first_and_last_pos,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert bool(row.labels) == (row.score > 0)
        seen_labels.update(row.labels.split(","))
    assert not texts and {"mit", "gpl-3"} <= seen_labels


def test_documents_are_balanced_across_sixteen_shards(spark, sample_bank):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_texts_by_id(spark, sample_bank).items()
    }
    rows = queries.document_shards(spark, sample_bank).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_toxicity_model_is_accurate_without_held_out_label_leakage(
    spark, larger_sample_bank, tmp_path
):
    labels_df = spark.read.parquet(f"{larger_sample_bank}/labels.parquet")
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    rows = sorted(queries.toxicity_scores(spark, larger_sample_bank).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in held_out
    ) > 0.95 * len(held_out)

    flipped_labels = true_labels | {
        row.doc_id: 1 - true_labels[row.doc_id] for row in held_out
    }
    spark.createDataFrame(
        flipped_labels.items(), "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_bank}/documents.parquet"
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == rows
