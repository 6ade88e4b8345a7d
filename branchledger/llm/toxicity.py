"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Only a few percent of a text's words make it toxic, so neighbours over the full vocabulary would
match on topic rather than tone. The vocabulary is therefore limited to words associated with the
toxic label, plus one out-of-vocabulary (OOV) term for all other words. The OOV term makes the
cosine sensitive to the density of toxic terms, so a single occurrence does not flag a long text.

Votes are weighted by inverse distance and calibrated into probabilities by a logistic regression
fitted on leave-one-out votes. `max_examples` and `max_terms` bound the size of the model, which is
shipped to every task so that the corpus is scored without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from branchledger.llm.block_max import BlockMaxIndex, SparseVector
from branchledger.llm.corpus import (
    as_arrow_schema,
    doc_id,
    compute_idf,
    limit_arrow_batches,
    text_key,
    text_or_empty,
)
from branchledger.llm.expressions import let
from branchledger.operators.joins import broadcast_if_small
from branchledger.sources.workspace import staging

MAX_EXAMPLES = 40_000
MAX_TERMS = 5_000
NUM_NEIGHBOURS = 5
# To be selected, a term must multiply the prior odds of toxicity by at least this factor.
MIN_ODDS_RATIO = 8
# Added to every cosine distance so that an exact match does not dominate the vote.
DISTANCE_FLOOR = 0.05

_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id:long,similarity:double,toxic:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model. Examples with equal vectors share one entry with their min id and label counts."""

    terms: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    ids: list[int | None]
    label_counts: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(
        self, query: SparseVector, held_out: tuple[int, int] | None = None
    ) -> tuple[float, list]:
        """Return the weighted toxic vote and each neighbour's id, similarity and toxic fraction.

        `held_out` is the entry and label of an example to exclude from the vote.
        """
        evidence = []
        weights = []
        remaining = self.neighbours
        for entry, similarity in zip(*self.index.nearest(query, self.neighbours + 1)):
            n_clean, n_toxic = (
                self.label_counts[entry, label] - ((entry, label) == held_out)
                for label in (0, 1)
            )
            if n_votes := min(remaining, n_clean + n_toxic):
                evidence.append(
                    (
                        self.ids[entry],
                        min(similarity, 1.0),
                        n_toxic / (n_clean + n_toxic),
                    )
                )
                weights.append(n_votes / (1 - similarity + DISTANCE_FLOOR))
                remaining -= n_votes
        toxic_fractions = [fraction for _, _, fraction in evidence]
        return (
            float(np.dot(toxic_fractions, weights) / sum(weights)) if weights else 0.0
        ), evidence

    def rate(self, matched_terms: Sequence[str], n_words: int) -> tuple[float, list]:
        vote, evidence = self.vote(
            _build_tfidf_vector(self.terms, self.idf, matched_terms, n_words)
        )
        return float(_sigmoid(self.slope * vote + self.intercept)), evidence


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels(doc_id, toxic)`.

    At most `max_examples` are sampled, by id hash. Document frequencies are computed over all of
    `docs`. Null ids and labels are ignored, texts are deduplicated, and conflicting labels resolve
    to toxic.
    """
    with staging(docs.sparkSession) as stage:
        doc_labels = labels.where(col("toxic").cast("int").isin(0, 1)).groupBy(doc_id())
        doc_labels = doc_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
        keyed_df = docs.select(doc_id(), text_key(), "text")
        labels_by_text = (
            keyed_df.select("doc_id", "text_key")
            .join(doc_labels, "doc_id")
            .groupBy("text_key")
        )
        sample_df = labels_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
        sample_df = stage(
            sample_df.orderBy(xxhash64("doc_id"), "text_key").limit(max_examples)
        )
        examples = keyed_df.join(broadcast_if_small(sample_df), ["doc_id", "text_key"])
        examples = stage(examples.dropDuplicates(["text_key"]))

        is_stable = _select_terms(examples, max_terms)
        terms = {word: term_id for term_id, word in enumerate(sorted(is_stable))}
        features_df = examples.select(
            "doc_id", "toxic", _extract_features(terms).alias("features")
        )
        training_table = (
            features_df.select("doc_id", "toxic", "features.*")
            .toArrow()
            .sort_by("doc_id")
        )
    # The last term is the OOV term. It occurs in every document, so it gets the minimum IDF.
    idf = np.array([*compute_idf(docs, _tokenize(), terms).values(), 1.0])
    return _build_model(training_table, terms, idf, is_stable, neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the neighbours as `evidence`, nearest first.

    The score depends only on the text. Null and empty texts score the same as any text with no
    vocabulary terms. A model trained without toxic examples scores everything below 0.5.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.select(doc_id(), _score_column(model).alias("rating")).select(
        "doc_id", "rating.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below the threshold."""
    limit_arrow_batches(docs.sparkSession)
    return docs.where(_score_column(model)["score"] < threshold)


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _extract_features(terms: dict[str, int]) -> Column:
    """Build a struct of `found` (every occurrence of a vocabulary term) and `n_words`."""

    def build_features(words: Column) -> Column:
        matched_terms = F.filter(
            words, lambda word: word.isin(*terms) if terms else lit(False)
        )
        return struct(matched_terms.alias("found"), size(words).alias("n_words"))

    return let(_tokenize(), build_features)


def _score_column(model: ToxicityModel) -> Column:
    score_type = pa.struct(as_arrow_schema(_SCORE_SCHEMA))

    @arrow_udf(_SCORE_SCHEMA)
    def score_batch(features: pa.Array) -> pa.Array:
        default_score = model.rate([], 0)
        rows = zip(*(field.to_pylist() for field in features.flatten()))
        return pa.array(
            [
                model.rate(matched_terms, n) if matched_terms else default_score
                for matched_terms, n in rows
            ],
            score_type,
        )

    return score_batch(_extract_features(model.terms))


def _select_terms(examples: DataFrame, max_terms: int) -> dict[str, bool]:
    """Select words associated with toxicity, flagging those that pass with one fewer toxic example.

    Significance is measured by the G statistic. More examples mean more words that could pass by
    chance, so the threshold grows with the logarithm of the example count.
    """
    prior, n_examples = examples.agg(avg("toxic"), F.count("*")).first()
    if prior in (None, 0, 1):
        return {}
    threshold = 2 * math.log(n_examples)

    def g_statistic(n_toxic: Column, n_clean: Column) -> Column:
        def g_component(observed: Column, class_prior: float) -> Column:
            ratio = try_divide(observed, (n_toxic + n_clean) * class_prior)
            return when(observed > 0, 2 * observed * log(ratio)).otherwise(0.0)

        meets_odds_ratio = n_toxic * (1 - prior) >= MIN_ODDS_RATIO * prior * n_clean
        return when(
            meets_odds_ratio,
            g_component(n_toxic, prior) + g_component(n_clean, 1 - prior),
        ).otherwise(0.0)

    toxic, clean = col("toxic"), col("clean")
    return dict(
        examples.select("toxic", explode(array_distinct(_tokenize())).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), count_if(toxic == 0).alias("clean"))
        .where(g_statistic(toxic, clean) >= threshold)
        .orderBy(g_statistic(toxic, clean).desc(), "word")
        .limit(max_terms)
        .select("word", g_statistic(toxic - 1, clean) >= threshold)
        .collect()
    )


def _build_tfidf_vector(
    terms: dict[str, int], idf: np.ndarray, matched_terms: Sequence[str], n_words: int
) -> SparseVector:
    counts = Counter(map(terms.get, matched_terms))
    counts[len(terms)] = max(n_words - len(matched_terms), 1)
    term_ids, frequencies = np.array(sorted(counts.items())).T
    weights = (1 + np.log(frequencies)) * idf[term_ids]
    return SparseVector(term_ids, weights / np.linalg.norm(weights))


def _build_model(
    examples: pa.Table,
    terms: dict[str, int],
    idf: np.ndarray,
    is_stable: dict[str, bool],
    neighbours: int,
) -> ToxicityModel:
    rows = list(zip(*examples.to_pydict().values())) or [(None, 0, [], 0)]
    rows_by_vector = defaultdict(list)
    for row in rows:
        vector = _build_tfidf_vector(terms, idf, *row[2:])
        rows_by_vector[tuple(vector.terms), tuple(vector.weights)].append(row)
    # Sorting groups vectors with the same terms into blocks, which tightens the block-max bounds.
    keys = sorted(rows_by_vector)
    labels = [[label for _, label, _, _ in rows_by_vector[key]] for key in keys]
    model = ToxicityModel(
        terms=terms,
        idf=idf,
        index=BlockMaxIndex(
            [SparseVector(*map(np.array, key)) for key in keys], len(idf)
        ),
        ids=[rows_by_vector[key][0][0] for key in keys],
        label_counts=np.array(
            [(entry_labels.count(0), entry_labels.count(1)) for entry_labels in labels]
        ),
        neighbours=neighbours,
    )

    # To avoid label leakage, a held-out example also drops terms selected only because of it.
    fold_counts = Counter()
    for entry, key in enumerate(keys):
        for _, label, matched_terms, n_words in rows_by_vector[key]:
            fold_terms = tuple(
                word for word in matched_terms if is_stable[word] or not label
            )
            fold_counts[entry, label, fold_terms, n_words if fold_terms else 0] += 1
    votes = [
        model.vote(_build_tfidf_vector(terms, idf, *fold[2:]), fold[:2])[0]
        for fold in fold_counts
    ]
    outcomes = np.array(
        [(label, count) for (_, label, _, _), count in fold_counts.items()]
    )
    slope, intercept = _fit_logistic(np.array(votes), *outcomes.T)
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with a non-negative slope, kept finite by label smoothing and a small L2 penalty."""
    n_toxic = counts[labels == 1].sum()
    n_clean = counts[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones_like(votes)])
    penalty = np.diag([0.01, 0.0])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        gradient = (
            inputs.T @ (counts * (probabilities - targets)) + penalty @ coefficients
        )
        hessian = (
            inputs.T * (counts * probabilities * (1 - probabilities)) @ inputs + penalty
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    if coefficients[0] > 0:
        return float(coefficients[0]), float(coefficients[1])
    mean = np.average(targets, weights=counts)
    return 0.0, math.log(mean / (1 - mean))


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
