"""K-means customer segmentation on age and income, an alternative to the fixed levels."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

from branchledger.models.features import log_income
from branchledger.plans.entities import get_customer_details
from branchledger.sources.bank import read_typed
from branchledger.sources.journal import Journal
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize, new_scratch_path
from branchledger.tables import ACCOUNTS

NUM_SEGMENTS = 5


@dataclass(frozen=True)
class SegmentModel:
    """Standardisation parameters for age and log income, and the centroids in that scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the standardised feature columns. Zero-variance features are set to 0."""
        return [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                _feature_columns(), self.means, self.deviations
            )
        ]

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid. Requires `age` and `income`."""
        points_df = customers_df.withColumn("point", array(*self.point()))
        return self.with_nearest_centre(points_df).drop("point", "distance")

    def with_nearest_centre(self, points_df: DataFrame) -> DataFrame:
        """Add each `point`'s nearest `segment` and its squared `distance` to that centroid."""
        distance_exprs = [
            " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centroid)
            )
            for centroid in self.centres
        ]
        distances_df = points_df.withColumn(
            "_distances", expr(f"array({', '.join(distance_exprs)})")
        )
        nearest_columns = {
            "distance": array_min("_distances"),
            "segment": expr(
                "int(array_position(_distances, array_min(_distances)) - 1)"
            ),
        }
        return distances_df.withColumns(nearest_columns).drop("_distances")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the latest version in `folder`, keeping earlier versions."""
        journal = Journal(spark, folder)
        journal.write(journal.last_number() + 1, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentModel:
        journal = Journal(spark, folder)
        return cls(**journal.read(journal.last_number()))


def _feature_columns() -> list[Column]:
    return [col("age").cast("double"), log_income()]


def fit_segments(
    customers_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> SegmentModel:
    """Fit k-means segments, numbered in ascending order of centroid age.

    Customers with the same age and income are aggregated into one weighted point, which gives the
    same result with far fewer rows per iteration.
    """
    counts_df = materialize(customers_df.groupBy("age", "income").count())
    model = _fit_scaling(customers_df)
    points_df = counts_df.select(array(*model.point()).alias("point"), "count")
    if not any(model.deviations):
        return model
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=1e-3, seed=0)
    kmeans_model = kmeans.fit(
        points_df.withColumn("features", array_to_vector("point"))
    )
    model = replace(
        model,
        centres=sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters()),
    )
    return _reassign_empty_clusters(model, points_df, num_segments)


def _fit_scaling(customers_df: DataFrame) -> SegmentModel:
    """Fit the standardisation parameters and return a model with one centroid at the mean."""
    feature_stats = customers_df.agg(
        *(
            struct(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in _feature_columns()
        )
    ).first()
    means, stddevs = (
        [value or 0.0 for value in values] for values in zip(*feature_stats)
    )
    return SegmentModel(means, stddevs, [[0.0] * len(means)])


def _reassign_empty_clusters(
    model: SegmentModel, points_df: DataFrame, num_segments: int
) -> SegmentModel:
    """Reseed empty clusters with the points farthest from their centroids.

    K-means can leave clusters empty when there are few distinct points.
    """
    while True:
        farthest_per_segment = (
            model.with_nearest_centre(points_df)
            .groupBy("segment")
            .agg(F.max(struct("distance", "point")).alias("member"))
            .collect()
        )
        farthest = max(row.member for row in farthest_per_segment)
        if len(farthest_per_segment) == num_segments or farthest.distance < 1e-18:
            return model
        used_centroids = [model.centres[row.segment] for row in farthest_per_segment]
        model = replace(model, centres=sorted([*used_centroids, farthest.point]))


def customer_segments(
    spark: SparkSession, source: Location, folder: str | None = None
) -> DataFrame:
    """Fit five segments, save the model to `folder`, and return each customer's segment."""
    accounts_df = read_typed(spark, source, ACCOUNTS).where("customer_id IS NOT NULL")
    customers_df = materialize(get_customer_details(accounts_df, "age", "income"))
    model = fit_segments(customers_df)
    model.save(spark, folder or new_scratch_path(spark, "segment-model"))
    return model.assign(customers_df)
