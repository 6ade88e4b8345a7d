"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items keep, of every few consecutive k-grams, the one with the smallest
hash. Two texts that share a window of words make the same choice inside it, so a join of these
fingerprints meets every shared window. Each hit is extended to the windows around it, and a window
counts if the benchmark has one with the same SHA-256 digest. Only built-in functions are used.

Thousands of items may share a phrase, such as an instruction. Documents therefore meet only the
benchmark's distinct fingerprints and windows, and items are named last.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_xor,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from branchledger.llm.corpus import doc_id, text_key, text_or_empty, exclude_documents
from branchledger.llm.expressions import count_plain_words, let, tokenize_plain_words
from branchledger.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    null_safe_join,
    prefilter_by_key_bitmap,
    union_by_name,
)
from branchledger.sources.workspace import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_ROW_KEY = ["doc_id", "text_key"]
_POSITION_MASK = 2**31 - 1


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The places where `window` consecutive words of an item of `benchmark(item_id, text)` stand.

    An item with fewer words must stand whole, and one without words stands nowhere. Returns
    `doc_id`, `text_key`, `n_words`, `item_id`, `start` and `end`, in words from 0 and without the
    end. There is a row for each window and each item that has it, and a row may repeat.

    No text is shuffled if the benchmark's fingerprints are counted to be few. Otherwise a bitmap
    of them sifts the documents' fingerprints, and those that pass are shuffled with their context.
    """
    items = _tokenize_items(benchmark, window)
    found = _find_occurrences(docs, items, _build_item_windows(items), window)
    return found.select(*_ROW_KEY, "n_words", "item_id", "start", "end")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """How much of each document is benchmark text, as `find_overlaps` sees it.

    Returns `doc_id`, `n_words`, `n_hit` (words in any overlap), the distinct `item_ids` as sorted
    strings, and `contaminated`: whether some words, and at least the given share, are hit.

    Null and empty texts have no words and are clean, as is everything if the benchmark is empty.
    Null and repeated document ids need no special care. An item with a null id hits words, but is
    not listed.
    """
    items = _tokenize_items(benchmark, window)
    windows = materialize(_build_item_windows(items).distinct())
    circles = _hash_item_sets(windows)
    hits = _aggregate_hits_by_document(
        _find_occurrences(docs, items, circles, window),
        sort_array(collect_set("circle")).alias("circles"),
    )
    members = (
        null_safe_join(windows, circles, ["digest"])
        .select("circle", "item_id")
        .distinct()
    )
    hits = _with_item_ids(materialize(hits.drop("n_words")), members)

    counted = docs.select(
        doc_id(), text_key(), count_plain_words(text_or_empty()).alias("n_words")
    )
    return (
        null_safe_join(counted, hits, _ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn("contaminated", _is_contaminated(min_hit_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """The rows of `docs` that `measure_contamination` finds clean."""
    items = _tokenize_items(benchmark, window)
    digests = _build_item_windows(items).select("digest").distinct()
    hits = _aggregate_hits_by_document(_find_occurrences(docs, items, digests, window))
    return exclude_documents(docs, hits.where(_is_contaminated(min_hit_percent)))


def _is_contaminated(min_hit_percent: float) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * col("n_words"))


def _tokenize_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item's `words`, and how many consecutive ones are `needed` for a match."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    return benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        tokenize_plain_words(text_or_empty()).alias("words"),
    ).withColumn("needed", least(F.size("words"), lit(window)))


def _build_item_windows(items: DataFrame) -> DataFrame:
    """`item_id` and `digest` of every window of every item."""
    starts = explode(expr("sequence(1, size(words) - needed + 1)"))
    placed = items.where("needed > 0").withColumn("start", starts)
    return placed.select(
        "item_id", _hash_words(F.slice("words", col("start"), col("needed")))
    )


def _hash_words(words: Column) -> Column:
    return unhex(sha2(array_join(words, " "), 256)).alias("digest")


def _find_occurrences(
    docs: DataFrame, items: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """The `start` and `end` of each of the items' `windows(digest, ...)` in each document."""
    starts = explode(expr("sequence(greatest(position + gram - needed, 0), position)"))
    extended = (
        _match_fingerprints(docs, items, window)
        .withColumn("start", starts)
        .withColumn("words", expr("slice(context, start - context_start + 1, needed)"))
        .withColumn("end", col("start") + F.size("words"))
        .select(*_ROW_KEY, "n_words", "start", "end", _hash_words(col("words")))
    )
    return null_safe_join(
        extended, broadcast_if_small(materialize(windows)), ["digest"]
    )


def _match_fingerprints(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The documents' fingerprints that some item has too, once for each length `needed` there."""
    lengths = [
        row.needed for row in items.select("needed").distinct().collect() if row.needed
    ]
    schemes = _group_lengths_by_scheme(lengths or [window], window)

    def tested(scheme: _WinnowingScheme) -> DataFrame:
        served = items.where(col("needed").isin(schemes[scheme]))
        chosen = _explode_fingerprints(served, [scheme], window)
        return chosen.select("fingerprint", "needed", lit(scheme.gram).alias("gram"))

    tests = materialize(union_by_name(map(tested, schemes)).distinct())
    texts = docs.select(
        doc_id(), text_key(), tokenize_plain_words(text_or_empty()).alias("words")
    )
    texts = texts.withColumn("n_words", F.size("words").cast("long"))
    training = _explode_fingerprints(texts, list(schemes), window)
    if is_broadcastable(tests):
        return training.join(broadcast(tests), "fingerprint")
    suspects, _ = prefilter_by_key_bitmap(training, tests, ["fingerprint"])
    return suspects.join(tests, "fingerprint")


def _aggregate_hits_by_document(occurrences: DataFrame, *others: Column) -> DataFrame:
    """`n_hit` and other aggregates. A group is one document, so its length bounds it."""
    return (
        occurrences.withColumn("word", explode(expr("sequence(start, end - 1)")))
        .groupBy(*_ROW_KEY, "n_words")
        .agg(F.size(collect_set("word")).cast("long").alias("n_hit"), *others)
    )


def _hash_item_sets(windows: DataFrame) -> DataFrame:
    """Each window's `circle`: 128 bits that stand for the set of the items which have it."""
    halves = [
        bit_xor(xxhash64(lit(half), "item_id")).alias(half) for half in ("high", "low")
    ]
    return windows.groupBy("digest").agg(struct(*halves).alias("circle"))


def _with_item_ids(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Replace `circles` by their `members`, listed once for all documents with the same circles."""
    wanted = hits.select("circles").distinct()
    wanted = wanted.select(_item_sets_key(), explode("circles").alias("circle"))
    lists = (
        null_safe_join(wanted, members, ["circle"])
        .groupBy("list_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    keyed = hits.select(*_ROW_KEY, "n_hit", _item_sets_key())
    return null_safe_join(keyed, lists, ["list_key"]).drop("list_key")


def _item_sets_key() -> Column:
    return unhex(sha2(to_json("circles"), 256)).alias("list_key")


class _WinnowingScheme(NamedTuple):
    """Keeping one of every `among` grams of `gram` words finds all spans of gram + among - 1."""

    gram: int
    among: int


def _group_lengths_by_scheme(
    lengths: list[int], window: int
) -> dict[_WinnowingScheme, list[int]]:
    """The match lengths that each scheme serves. Short items share a few, by powers of two."""
    schemes: dict[_WinnowingScheme, list[int]] = {}
    for length in sorted(lengths):
        span = window if length == window else 1 << length.bit_length() - 1
        gram = min(span, span // 2 + 2)
        schemes.setdefault(_WinnowingScheme(gram, span - gram + 1), []).append(length)
    return schemes


def _explode_fingerprints(
    texts: DataFrame, schemes: list[_WinnowingScheme], window: int
) -> DataFrame:
    """Replace `words` by a row for each fingerprint, with the `context` that its windows span."""
    hashes = transform("words", lambda word: xxhash64(word))
    chosen = let(
        hashes, lambda words: concat(*(_winnow(words, scheme) for scheme in schemes))
    )
    reach = window - min(scheme.gram for scheme in schemes)
    context = f"slice(words, context_start + 1, position - context_start + {window})"
    # An inner generator would add a filter on its array, which computes all fingerprints twice.
    return (
        texts.withColumn("chosen", chosen)
        .select(*texts.columns, inline_outer("chosen"))
        .withColumn("context_start", expr(f"greatest(position - {reach}, 0)"))
        .withColumn("context", expr(context))
        .drop("words")
    )


def _winnow(word_hashes: Column, scheme: _WinnowingScheme) -> Column:
    """The `position` and `fingerprint` of the chosen grams. Of equal hashes the first wins."""

    def choose(grams: Column) -> Column:
        ranked = transform(
            grams, lambda gram, at: gram.bitwiseAND(~_POSITION_MASK) + at
        )
        lowest = array_distinct(
            let(ranked, lambda keys: _reduce_sliding_windows(keys, scheme.among, least))
        )
        positions = transform(
            lowest, lambda key: key.bitwiseAND(_POSITION_MASK).cast("int")
        )
        return transform(
            positions,
            lambda at: struct(at.alias("position"), grams[at].alias("fingerprint")),
        )

    return let(_reduce_sliding_windows(word_hashes, scheme.gram, xxhash64), choose)


def _reduce_sliding_windows(values: Column, size: int, reduce) -> Column:
    """Reduce every `size` consecutive values to one."""
    if size == 1:
        return values
    firsts = F.slice(values, 1, greatest(F.size(values) - (size - 1), lit(0)))
    return transform(
        firsts,
        lambda first, at: reduce(
            first, *(values[at + step] for step in range(1, size))
        ),
    )
