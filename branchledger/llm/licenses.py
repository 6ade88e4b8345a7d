"""License scanning with a positional inverted index of rare words.

Each template is indexed by its key words with the highest inverse document frequency (IDF) in the
corpus, along with their offsets in the template. Each occurrence of an indexed word in a document
votes for the implied start position of the template. Only positions that get a vote from all of a
template's indexed words are scored. Key words are required for a match, so the index introduces no
false negatives.

The scan is a single expression of built-in functions. Only the template word counts are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    flatten,
    floor,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from branchledger.llm.corpus import doc_id, compute_idf, text_or_empty
from branchledger.llm.expressions import nested_literal, let, tokenize_plain_words
from branchledger.llm.license_templates import TEMPLATES, Template

INDEXED_WORDS = 3
MIN_SCORE = 0.5

_WORDS_TYPE = "array<struct<word:string,is_key:boolean,idf:double>>"
_TEMPLATES_TYPE = f"array<struct<label:string,words:{_WORDS_TYPE}>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find all license template matches in each document, ignoring ASCII case and punctuation.

    Returns `doc_id`, `n_words` and `matches`, ordered by position. Each match has the `template`
    index, its `label`, the zero-based `start` word offset, and a `score`: the IDF-weighted fraction
    of template words found at their expected positions. All key phrases must match exactly.

    Null and empty texts have no words and no matches. Ids are passed through unchanged.
    """
    if not templates or not all(
        any(is_key for _, is_key in t.words()) for t in templates
    ):
        raise ValueError("give at least one template, and a key phrase in each")
    tokenized = docs.select(
        doc_id(), tokenize_plain_words(text_or_empty()).alias("words")
    )
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    idf = compute_idf(tokenized, col("words"), vocabulary)

    def find_matches(words: Column) -> Column:
        scored = transform(
            _find_candidates(words, templates, idf),
            lambda vote: _score_candidate(words, vote, templates, idf),
        )
        return F.filter(scored, lambda match: match["score"] >= min_score)

    matches = let(col("words"), find_matches).alias("matches")
    return tokenized.select(
        "doc_id", size("words").cast("long").alias("n_words"), matches
    )


def _find_candidates(
    words: Column, templates: Sequence[Template], idf: dict[str, float]
) -> Column:
    """Return the candidates that get a vote from all of their template's indexed words.

    Each vote is encoded as one integer: start * len(templates) + template index.
    """
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        keys = [
            (word, offset)
            for offset, (word, is_key) in enumerate(template.words())
            if is_key
        ]
        keys.sort(key=lambda key: -idf[key[0]])
        for word, offset in islice(cycle(keys), INDEXED_WORDS):
            postings[word].append(template_index - offset * len(templates))
    index = nested_literal(postings, "map<string,array<long>>")

    def cast_votes(word: Column, pos: Column) -> Column:
        votes = transform(
            index[word], lambda posting: posting + pos.cast("long") * len(templates)
        )
        return when(word.isin(*postings), votes)

    def filter_unanimous(votes: Column) -> Column:
        return F.filter(
            votes, lambda vote, i: vote == get(votes, i + (INDEXED_WORDS - 1))
        )

    return let(
        sort_array(flatten(array_compact(transform(words, cast_votes)))),
        filter_unanimous,
    )


def _score_candidate(
    words: Column, vote: Column, templates: Sequence[Template], idf: dict[str, float]
) -> Column:
    """Decode a vote into a scored match struct, or null if any key phrase does not match."""
    template_records = [
        {
            "label": template.label,
            "words": [
                {"word": w, "is_key": key, "idf": idf[w]} for w, key in template.words()
            ],
        }
        for template in templates
    ]
    template_index = pmod(vote, lit(len(templates))).cast("int")
    start = floor(vote / len(templates))
    template = nested_literal(template_records, _TEMPLATES_TYPE)[template_index]

    def matches_at(expected: Column, offset: Column) -> Column:
        return get(words, (start + offset).cast("int")).eqNullSafe(expected["word"])

    def sum_idf(template_words: Column) -> Column:
        return aggregate(template_words, lit(0.0), lambda acc, word: acc + word["idf"])

    missing_keys = F.filter(
        template["words"], lambda w, i: w["is_key"] & ~matches_at(w, i)
    )
    score = sum_idf(F.filter(template["words"], matches_at)) / sum_idf(
        template["words"]
    )
    match = struct(
        template_index.alias("template"),
        template["label"].alias("label"),
        start.alias("start"),
        score.alias("score"),
    )
    return when(size(missing_keys) == 0, match)
