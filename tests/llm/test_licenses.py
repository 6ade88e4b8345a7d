from __future__ import annotations

import random

import pytest

from branchledger.llm.license_templates import TEMPLATES, Template
from branchledger.llm.licenses import scan_licenses
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    tokenize_normalized,
)


def brute_force_license_matches(text):
    """Yield (start, template index) for each position where all of a template's keywords match."""
    words = tokenize_normalized(text)
    for template_idx, template in enumerate(TEMPLATES):
        keywords = [
            (offset, word)
            for offset, (word, is_key) in enumerate(template.words())
            if is_key
        ]
        starts = [
            pos - keywords[0][0]
            for pos, word in enumerate(words)
            if word == keywords[0][1]
        ]
        for start in starts:
            if all(
                words[start + offset : start + offset + 1] == [word]
                for offset, word in keywords
            ):
                yield start, template_idx


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(3)

    # Build a synthetic license notice with words randomly uppercased, dropped or replaced.
    def make_noisy_notice(template):
        words = [word for word, _ in template.words()]
        return " ".join(
            rng.choices([word, word.upper(), "", "x"], [20, 5, 1, 1])[0]
            for word in words
        )

    rows = [
        (n, ".\n".join(map(make_noisy_notice, rng.choices(TEMPLATES, k=4))))
        for n in range(150)
    ]
    rows += [
        (200, "cc by nc " * 3000),
        (201, "GNU General Public License version 3"),
        *make_edge_case_rows(),
    ]
    results = scan_licenses(make_documents_df(spark, rows), min_score=0).collect()
    actual = [
        (r.doc_id, r.n_words, [(m.start, m.template) for m in r.matches])
        for r in results
    ]
    assert to_multiset(actual) == to_multiset(
        (
            doc_id,
            len(tokenize_normalized(text)),
            sorted(brute_force_license_matches(text)),
        )
        for doc_id, text in rows
    )


def test_key_phrases_are_required_and_other_mismatches_lower_score(spark):
    template = Template(
        "pond", "shared [under the pond terms] by its many kind authors"
    )
    rows = [
        (1, "Shared under the Pond terms, by its many kind authors."),
        (2, "Given under the Pond terms by its many kind authors"),
        (3, "Shared under the lake terms by its many kind authors"),
        (4, "under the pond terms"),
        (5, "Shared under the big pond terms by its many kind authors"),
    ]
    results = scan_licenses(make_documents_df(spark, rows), [template]).collect()
    scores = {row.doc_id: match.score for row in results for match in row.matches}
    assert scores.keys() == {1, 2} and 0.5 < scores[2] < scores[1] == 1


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_documents_df(spark, []), [Template("none", "nothing is mandatory")]
        )


def test_plan_tokenizes_once_without_shuffle_or_python_udfs(spark, sample_bank):
    result_df = scan_licenses(spark.read.parquet(f"{sample_bank}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
