"""Tests for toxicity scoring and filtering. The toxic words are synthetic placeholders."""

from __future__ import annotations

import random

import numpy as np
import pytest

from branchledger.llm.block_max import BlockMaxIndex, SparseVector
from branchledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

TOXIC_WORDS = [f"Grr{letter}" for letter in "abcdefghijkl"]


def generate_labeled_text(doc_id):
    """Generate toxic text for every seventh ID. A few long clean texts contain one toxic word."""
    rng = random.Random(doc_id)
    length = rng.choice([40, 150, 600])
    num_toxic_words = (
        2 + length // 50 if doc_id % 7 == 0 else int(length == 600 and doc_id % 10 == 1)
    )
    return ", ".join(
        [generate_text(doc_id, length), *rng.choices(TOXIC_WORDS, k=num_toxic_words)]
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [*((n, generate_labeled_text(n)) for n in range(700)), *make_edge_case_rows()],
    )
    label_rows = [(n, int(n % 7 == 0)) for n in range(700)] + [
        (None, 1),
        (9000, None),
        (7, 0),
        (-99, 1),
    ]
    return fit_toxicity(docs_df, labels(spark, label_rows), max_examples=600)


@pytest.mark.parametrize("count", [1, 6, 2000])
def test_block_max_nearest_neighbours_match_brute_force(count):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (1100, 40)) * (
        rng.random((1100, 40)) < np.geomspace(0.9, 0.001, 40)
    )
    vectors = [
        SparseVector(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense
    ]
    index = BlockMaxIndex(vectors[:1000], 40)
    for row, query in zip(dense[1000:], vectors[1000:]):
        dot_products = dense[:1000] @ row
        expected = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:count]
            if dot_products[i]
        ]
        neighbours, scores = index.nearest(query, count)
        assert (neighbours.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_classifies_held_out_texts_with_calibrated_scores_and_evidence(spark, model):
    assert model.label_counts.sum() == 600
    scored_df = score_toxicity(
        make_documents_df(
            spark, [(n, generate_labeled_text(n)) for n in range(700, 1400)]
        ),
        model,
    )
    rows = scored_df.collect()
    assert np.mean([(row.score >= 0.5) == (row.doc_id % 7 == 0) for row in rows]) > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(1 / 7, abs=0.02)
    for row in rows:
        similarities = [neighbour.similarity for neighbour in row.evidence]
        assert (
            similarities == sorted(similarities, reverse=True)
            and 0 < similarities[0] <= 1
        )
        assert row.score < 0.5 or any(
            neighbour.doc_id % 7 == 0 for neighbour in row.evidence
        )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    clean_df = drop_toxic(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (None, generate_labeled_text(707)),
                (9200, generate_labeled_text(714)),
            ],
        ),
        model,
    )
    assert to_multiset(clean_df.collect()) == to_multiset(
        make_documents_df(spark, make_edge_case_rows()).collect()
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic example"]
)
def test_drops_no_rows_without_toxic_training_examples(spark, marks):
    docs_df = make_documents_df(
        spark, [(n, generate_labeled_text(n)) for n in range(8)]
    )
    assert drop_toxic(docs_df, fit_toxicity(docs_df, labels(spark, marks))).count() == 8
