"""Logistic regression model that predicts account closure, for customer retention."""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from branchledger.functions.banking import has_status, normalize_label
from branchledger.models.features import log_income
from branchledger.operators.joins import union_by_name
from branchledger.parallel import run_concurrently
from branchledger.plans.entities import get_current_accounts
from branchledger.sources.bank import read_typed
from branchledger.sources.files import SharedPath
from branchledger.sources.layers import Location
from branchledger.sources.workspace import materialize, new_scratch_path
from branchledger.tables import ACCOUNTS, ROW_ID

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("age", "income", "occupation", "account_type")
HOLDOUT_MODULUS = 5
METRICS_FILE = "quality.json"
# Additive smoothing: one typical account per class, with weight 0.5, keeps the fit well defined
# when the training set is empty or contains only one class.
_PRIOR_ROWS_SQL = "SELECT 40L AS age, 40000L AS income, 0.5D AS count, explode(array(0D, 1D)) AS label"


def label_accounts(accounts_df: DataFrame) -> DataFrame:
    """Return the features, `is_closed` label and `held_out` flag of accounts with a status."""
    return (
        get_current_accounts(accounts_df, *FEATURE_COLUMNS, "status")
        .where("status IS NOT NULL")
        .select(
            "account_id",
            *FEATURE_COLUMNS,
            has_status("Closed").alias("is_closed"),
            (col(ROW_ID) % HOLDOUT_MODULUS == 0).alias("held_out"),
        )
    )


def _with_features(accounts_df: DataFrame) -> DataFrame:
    """Add the `features` vector. Hashing needs no vocabulary and handles unseen categories."""
    features = {
        "_age": expr("double(age)"),
        "_log_age": expr("ln(greatest(age, 1))"),
        "_log_income": log_income(),
        "_occupation": normalize_label("occupation"),
        "_account_type": normalize_label("account_type"),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=4096
    )
    return hasher.transform(accounts_df.withColumns(features)).drop(*features)


def fit_closure_model(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit `is_closed` on `FEATURE_COLUMNS`, aggregating identical examples into weighted rows."""
    weighted_df = training_df.groupBy(
        *FEATURE_COLUMNS, col("is_closed").cast("double").alias("label")
    ).count()
    prior_df = training_df.sparkSession.sql(_PRIOR_ROWS_SQL)
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=50, tol=1e-5
    )
    return regression.fit(_with_features(union_by_name([weighted_df, prior_df])))


def score_accounts(model: LogisticRegressionModel, accounts_df: DataFrame) -> DataFrame:
    """Add `closure_score`, the predicted probability of closure. Requires `FEATURE_COLUMNS`."""
    score = vector_to_array("probability")[1].alias("closure_score")
    return model.transform(_with_features(accounts_df)).select(
        *accounts_df.columns, score
    )


def evaluate_predictions(scored_df: DataFrame) -> dict[str, float | None]:
    """Evaluate scores against `is_closed`. ROC AUC is None unless both classes are present."""
    predictions_df = scored_df.selectExpr("closure_score", "double(is_closed) AS label")
    metrics = predictions_df.agg(
        count("*").alias("accounts"),
        avg("label").alias("closed_share"),
        avg("closure_score").alias("mean_score"),
    ).first()
    auc = None
    if metrics.closed_share not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol="closure_score").evaluate(
            predictions_df
        )
    return metrics.asDict() | {"area_under_roc": auc}


def load_closure_model(folder: str) -> LogisticRegressionModel:
    """Load a model saved by `account_closure_model`, for use with `score_accounts`."""
    return LogisticRegressionModel.load(f"{folder}/model")


def account_closure_model(
    spark: SparkSession, bronze: Location, folder: str | None = None
) -> DataFrame:
    """Train on 80% of the labelled accounts and score all of them.

    The model and its metrics on the 20% holdout set are saved to `folder`, which must be new.
    """
    output_dir = SharedPath(
        spark, str(folder or new_scratch_path(spark, "closure-model"))
    )
    accounts_df = materialize(label_accounts(read_typed(spark, bronze, ACCOUNTS)))
    model = fit_closure_model(accounts_df.where("NOT held_out"))
    scored_df = score_accounts(model, accounts_df)
    metrics, _ = run_concurrently(
        spark,
        lambda: evaluate_predictions(scored_df.where("held_out")),
        lambda: model.save(str(output_dir / "model")),
    )
    output_dir.create_file(METRICS_FILE, json.dumps(metrics))
    log.info(
        "closure model stored in %s; on held-out accounts: %s", output_dir, metrics
    )
    return scored_df.drop(*FEATURE_COLUMNS)
