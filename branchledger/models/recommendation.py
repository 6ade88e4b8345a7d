"""Estimate the effect of each feedback rating on a customer's recommendation score (NPS)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least

from branchledger.functions.banking import RATING_RANGE, has_valid_nps
from branchledger.sources.bank import read_typed
from branchledger.sources.layers import Location
from branchledger.tables import FEEDBACK, RATING_TOPICS

_RESULT_SCHEMA = (
    "term string, coefficient double, response_count bigint, r_squared double"
)


def fit_rating_effects(feedback_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of `nps` on the ten ratings, using only complete responses.

    A single aggregation yields the normal equations as exact integers. Taking the minimum-norm
    solution also handles constant or collinear ratings.
    """
    complete_df = feedback_df.where(
        has_valid_nps()
        & (least(*RATING_TOPICS) >= RATING_RANGE[0])
        & (greatest(*RATING_TOPICS) <= RATING_RANGE[1])
    )
    gram_matrix = _sum_of_products_matrix(complete_df, ["1", *RATING_TOPICS, "nps"])
    count = gram_matrix[0, 0]
    sums = gram_matrix[0, 1:]
    if count == 0:
        return feedback_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    covariance = (
        (count * gram_matrix[1:, 1:] - np.outer(sums, sums)) / count**2
    ).astype(float)
    means = (sums / count).astype(float)
    nps_covariance = covariance[:-1, -1]
    nps_variance = covariance[-1, -1]
    coefficients = np.linalg.lstsq(covariance[:-1, :-1], nps_covariance, rcond=1e-12)[0]
    intercept = means[-1] - coefficients @ means[:-1]
    r_squared = (
        float(coefficients @ nps_covariance / nps_variance) if nps_variance else None
    )
    terms = ["intercept", *RATING_TOPICS]
    result = {
        "term": terms,
        "coefficient": [intercept, *coefficients],
        "response_count": [count] * len(terms),
        "r_squared": [r_squared] * len(terms),
    }
    return feedback_df.sparkSession.createDataFrame(pa.table(result), _RESULT_SCHEMA)


def _sum_of_products_matrix(rows: DataFrame, terms: list[str]) -> np.ndarray:
    """Return the Gram matrix, sum(a * b) for each pair of terms, as arbitrary-precision ints."""
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [
        f"coalesce(sum({terms[i]} * {terms[j]}), 0)" for i, j in zip(*upper_indices)
    ]
    matrix = np.zeros((len(terms), len(terms)), dtype=object)
    matrix[upper_indices] = matrix.T[upper_indices] = list(
        rows.selectExpr(*sum_exprs).first()
    )
    return matrix


def rating_effects(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the change in recommendation score per one-point increase in each rating."""
    return fit_rating_effects(read_typed(spark, source, FEEDBACK))
