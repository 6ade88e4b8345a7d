from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from branchledger.llm import near_duplicates
from branchledger.llm.arrays import mix_hashes, lengths_to_offsets
from branchledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from branchledger.llm.set_sketch import JointEstimate, sketch_sets
from branchledger.llm.shingles import confirm_pairs
from branchledger.operators import joins
from tests.llm.texts import (
    ascii_lower,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    ngrams,
)


def compute_sketches(*sets):
    elements = np.concatenate([np.array(values, np.uint64) for values in sets])
    return sketch_sets(mix_hashes(elements), lengths_to_offsets([*map(len, sets)]))


def brute_force_near_duplicates(rows):
    doc_words = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(ngrams(words, min(5, len(words)))) if words else set()
        for words in doc_words
    ]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == doc_group and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def replace_random_words(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_union_sketch_is_elementwise_max_of_sketches():
    left, right, union, empty = compute_sketches(
        range(3), range(2, 900), range(900), []
    )
    assert (np.maximum(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "shared, own_a, own_b", [(3, 0, 1), (60, 10, 10), (300, 30, 70), (30, 35, 35)]
)
def test_joint_estimate_is_accurate_and_keeps_pairs_at_threshold(shared, own_a, own_b):
    starts = range(0, 500_000, 1000)
    jaccard = shared / (shared + own_a + own_b)
    a = compute_sketches(*(range(start, start + own_a + shared) for start in starts))
    b = compute_sketches(
        *(range(start + own_a, start + own_a + shared + own_b) for start in starts)
    )
    estimate = JointEstimate(
        a, b, np.full(500, shared + own_a), np.full(500, shared + own_b)
    )
    assert estimate.similarity.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimate.similarity.std() < 0.05
    assert (estimate.may_reach(0.75) == (jaccard >= 0.75)).all()


@pytest.mark.parametrize("as_if_large", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 4)
        monkeypatch.setattr(near_duplicates, "TILE_SIDE", 5)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    original = generate_text(11, 150)
    passage = generate_text(12, 60)
    long_text = generate_text(13, 600).split()
    texts = [replace_random_words(original, seed, seed % 7) for seed in range(70)]
    texts += [f"{passage} {generate_text(1000 + n, 6 + n % 25)}" for n in range(60)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 480, 12)]
    texts += [
        "a b c d e f g",
        "A b  c d e f g H",
        "b c d e f g h i j",
        "One",
        "Ä b",
        "ä b",
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == to_multiset(brute_force_near_duplicates(rows))


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []

    def confirm_pairs_spy(pairs_df, similarity):
        pair_counts.append(pairs_df.count())
        return confirm_pairs(pairs_df, similarity)

    monkeypatch.setattr(near_duplicates, "confirm_pairs", confirm_pairs_spy)
    rows = [
        (n, replace_random_words(generate_text(11, 200), n, 1)) for n in range(1500)
    ]
    rows += [
        (2000 + n, f"{generate_text(12, 60)} {generate_text(1000 + n, 25)}")
        for n in range(1500)
    ]
    near_misses = (generate_text(11, 200).split() for _ in range(100))
    for n, words in enumerate(near_misses):
        words[5 + n % 20 : 195 : 25] = [f"miss{n}"] * len(words[5 + n % 20 : 195 : 25])
        rows += [(4000 + n, " ".join(words)), (5000 + n, " ".join(words).upper())]
    assert (
        find_near_duplicates(make_documents_df(spark, rows)).where("kept").count()
        == 1601
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in (11, 12, 13))
    expected_rows = [
        (1, first),
        (3, second),
        (None, third),
        (5, None),
        (5, None),
        (6, ""),
        (3, "short"),
    ]
    duplicate_rows = [
        (2, replace_random_words(first, 0, 1)),
        (None, first),
        (3, second),
        (None, third),
        (7, "SHORT"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, expected_rows + duplicate_rows)
    )
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        make_documents_df(spark, expected_rows).collect()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
