from __future__ import annotations

import random

from branchledger.llm import decontamination
from branchledger.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    measure_contamination,
)
from branchledger.operators import joins
from tests.llm.texts import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    tokenize_normalized,
    generate_text,
    ngrams,
)
from tests.work import measure_workload


def benchmark(spark, items):
    return (
        make_documents_df(spark, items)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def brute_force_decontaminate(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := tokenize_normalized(text):
            for ngram in ngrams(words, min(13, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize_normalized(text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(matched_positions), sorted_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def generate_contaminated_rows(items):
    rng = random.Random(1)
    for doc_id in range(200):
        words = (rng.choice(items)[1] or "").split()
        excerpt = (
            words if doc_id % 2 else words[rng.randrange(8) :][: rng.randrange(10, 20)]
        )
        padding = [
            generate_text(100 + doc_id, rng.choice([0, 3, 300])),
            generate_text(500 + doc_id, doc_id % 4),
        ]
        yield doc_id, f" {rng.choice([' ', ', ', '--']).join(excerpt).upper()} ".join(
            padding
        )


def test_finds_all_shared_ngrams_for_any_item_length(spark):
    items = [
        (length, generate_text(length, length)) for length in [*range(16), 40, 100]
    ]
    items += [
        (50, "a " * 30),
        (51, generate_text(1, 50, vocabulary=2)),
        (52, None),
        (None, generate_text(77, 20)),
    ]
    items += [
        (53, generate_text(40, 40)),
        (53, generate_text(40, 40)),
        (54, "äöü İstanbul"),
        (55, "ß 漢字"),
    ]
    rows = [
        *generate_contaminated_rows(items),
        (300, generate_text(2, 5000, vocabulary=2)),
        *make_edge_case_rows(),
    ]
    result_df = measure_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_decontaminate(rows, items)
    )


def test_matches_brute_force_when_benchmark_is_too_large_to_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(5)]
    rows = list(generate_contaminated_rows(items))
    result_df = measure_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_decontaminate(rows, items)
    )
    assert "BroadcastHashJoin [fingerprint" not in str(
        result_df._jdf.queryExecution().executedPlan()
    )

    clean_df = make_documents_df(spark, [(1, generate_text(77, 50_000))])
    assert (
        measure_workload(
            spark, lambda: find_overlaps(clean_df, benchmark(spark, items))
        ).rows_shuffled
        < 200
    )


def test_contamination_threshold_is_five_percent(spark):
    item = generate_text(1, 13)
    clean_rows = [
        (2, f"{item} {generate_text(2, 248)}"),
        (3, None),
        (3, None),
        (1, "same id, other text"),
    ]
    docs_df = make_documents_df(
        spark, [(1, f"{item} {generate_text(2, 247)}"), (None, item), *clean_rows]
    )
    result_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert to_multiset(result_df.collect()) == to_multiset(
        make_documents_df(spark, clean_rows).collect()
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        measure_contamination(
            make_documents_df(spark, []), benchmark(spark, rows)
        ).collect()
        == []
    )
    result_df = measure_contamination(
        make_documents_df(spark, rows), benchmark(spark, [])
    )
    assert to_multiset(result_df.collect()) == to_multiset([(1, 20, 0, [], False)])


def test_plan_tokenizes_once_without_shuffle_or_python_udfs(spark, sample_bank):
    input_dfs = [
        spark.read.parquet(f"{sample_bank}/{t}.parquet")
        for t in ("documents", "benchmark")
    ]
    plan = find_overlaps(*input_dfs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange hash", "Python", "Arrow"))


def test_items_sharing_an_instruction_are_all_reported_without_join_fanout(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    instructions = [generate_text(-7, 20), generate_text(-8, 20)]
    items = [
        (item_id, f"{instructions[item_id % 2]} {generate_text(item_id, 15)}")
        for item_id in range(200)
    ]
    rows = [
        (doc_id, f"{generate_text(900 + doc_id, 9)} {instructions[0]}")
        for doc_id in range(50)
    ]
    rows += [
        (50, " ".join(instructions)),
        (51, items[3][1]),
        (52, generate_text(4, 15)),
    ]
    result_df = measure_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_decontaminate(rows, items)
    )

    def count_matches(benchmark_items):
        tokenized_items = decontamination._tokenize_items(
            benchmark(spark, benchmark_items), 13
        )
        docs_df = make_documents_df(spark, [(1, instructions[0])])
        return decontamination._match_fingerprints(docs_df, tokenized_items, 13).count()

    assert count_matches(items) == count_matches(items[:1]) > 0
