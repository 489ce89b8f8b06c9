"""Fraud models. Each is saved as a Spark ML ``PipelineModel`` that takes raw payments, so it includes its own feature
preprocessing and supports both batch and streaming scoring.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    forall,
    isnotnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import DoubleType

from quayside.functions.numbers import is_finite
from quayside.functions.times import time_literal
from quayside.operators.copies import deduplicate_by_key
from quayside.operators.quartiles import QUARTILES, binned_quartiles
from quayside.operators.ranking import flag_top_fraction
from quayside.session import materialize, materialize_with_metrics
from quayside.sources.files import require_input

logger = logging.getLogger(__name__)

SIGNALS = 6

# Intercept and feature weights of the production checkout model.
CHECKOUT_INTERCEPT = -3.0
CHECKOUT_WEIGHTS = (1.0, -0.75, 0.5, 0.25, 0.5, -0.25)

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_QUARTILE_RANGE = 1.349
_INPUT_BIN_WIDTH = 0.01


def build_logistic_model(intercept: float, weights: Sequence[float]) -> PipelineModel:
    """Build a logistic model from fixed coefficients. Scores are null unless there is one finite feature per weight."""
    terms = [
        f"{_double_literal_sql(weight)} * double(get(features, {index}))"
        for index, weight in enumerate(weights)
    ]
    margin = _finite_or_null_sql(" + ".join([_double_literal_sql(intercept), *terms]))
    statement = f"""
        SELECT * EXCEPT (margin), 1 / (1 + exp(-margin)) AS probability, margin > 0 AS prediction
        FROM (SELECT *, CASE WHEN size(features) = {len(weights)} THEN {margin} END AS margin FROM __THIS__)
    """
    return PipelineModel([SQLTransformer(statement=statement)])


def save_checkout_model(spark: SparkSession, model_path: str) -> None:
    """Save the checkout fraud model to a new path for scoring jobs to load."""
    build_logistic_model(CHECKOUT_INTERCEPT, CHECKOUT_WEIGHTS).write().session(
        spark
    ).save(model_path)


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load a saved model."""
    require_input(spark, model_path, "Model")
    return PipelineModel.read().session(spark).load(model_path)


def score(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Score payments with any classifier, adding the fraud ``probability`` and the boolean ``prediction``."""
    scored = model.transform(payments)
    probability = col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    return scored.select(
        *payments.columns,
        probability.alias("probability"),
        col("prediction").cast("boolean"),
    )


def score_in_python(
    payments: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
) -> DataFrame:
    """Like `score`, but for a non-Spark model. Payments without a full set of finite features get a null score.

    ``make_predict_fn`` runs once per Python worker and returns a function that maps a feature matrix to probabilities.
    """
    predict_udf = predict_batch_udf(
        make_predict_fn,
        return_type=DoubleType(),
        batch_size=10_000,
        input_tensor_shapes=[[SIGNALS]],
    )
    has_valid_features = (size("features") == SIGNALS) & forall("features", is_finite)
    # Spark evaluates a Python UDF on every row, even inside a conditional expression.
    features = when(has_valid_features, col("features")).otherwise(
        array_repeat(lit(0.0).cast("float"), SIGNALS)
    )
    scored = payments.withColumn(
        "probability", when(has_valid_features, predict_udf(features))
    )
    return scored.withColumn("prediction", col("probability") > 0.5)


def train_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``is_fraud`` on the checkout features, the amount and the channel.

    Missing or malformed features are imputed with 0, so every payment gets a probability. Unless the training data
    contains both classes, the result is a constant model that predicts the observed fraud rate.
    """
    feature_exprs = {
        name: f"coalesce({_dampen_outliers_sql(expr)}, 0)"
        for name, expr in _numeric_inputs().items()
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        FeatureHasher(inputCols=["channel"], outputCol="channels", numFeatures=64),
        VectorAssembler(inputCols=[*feature_exprs, "channels"], outputCol="inputs"),
    ]
    preprocessed = PipelineModel(feature_stages).transform(labelled)
    training_data, metrics = materialize_with_metrics(
        preprocessed.select("inputs", col("is_fraud").cast("double").alias("label")),
        share=avg("label"),
    )
    fraud_rate = metrics["share"] or 0.0
    if fraud_rate in (0.0, 1.0):
        constant_sql = f"SELECT *, {_double_literal_sql(fraud_rate)} AS probability, {fraud_rate == 1.0} AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    regression = LogisticRegression(
        featuresCol="inputs", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return PipelineModel([*feature_stages, regression.fit(training_data)])


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` on the labelled payments, or None unless both classes are present."""
    labelled = scored.filter(isnotnull("is_fraud")).withColumn(
        "label", col("is_fraud").cast("double")
    )
    (has_both_classes,) = labelled.agg(F.min("label") < F.max("label")).first()
    return (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if has_both_classes
        else None
    )


def train_and_score(
    payments: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the labelled payments before ``cutoff``, save the model, and score all later payments with it."""
    inputs = payments.select("tx_id", "ts", "amount", "channel", "features", "is_fraud")
    is_before_cutoff = col("ts") < time_literal(cutoff)
    train_classifier(
        deduplicate_by_key(
            inputs.filter(is_before_cutoff & isnotnull("is_fraud")), "tx_id"
        )
    ).save(model_path)

    holdout = score(
        inputs.filter(~is_before_cutoff), load_model(payments.sparkSession, model_path)
    )
    scored = materialize(
        deduplicate_by_key(holdout.select("tx_id", "is_fraud", "probability"), "tx_id")
    )
    logger.info(
        "Area under the ROC curve on held-out payments: %s", area_under_roc(scored)
    )
    return scored


def fit_outlier_model(payments: DataFrame) -> PipelineModel:
    """Fit an unsupervised outlier model from the median and interquartile range (IQR) of each feature.

    The model's ``outlier_score`` is the Euclidean norm of the features' robust z-scores. These use the median and IQR
    so that the outliers themselves do not distort the scaling. A missing feature contributes 0.
    """
    feature_exprs = _numeric_inputs()
    features = deduplicate_by_key(
        payments.selectExpr(
            "tx_id", *[f"{expr} AS {name}" for name, expr in feature_exprs.items()]
        ),
        "tx_id",
    )
    feature_values = features.unpivot(
        "tx_id", list(feature_exprs), "input", "value"
    ).filter(isnotnull("value"))
    bins = binned_quartiles(feature_values, ["input"], "value", _INPUT_BIN_WIDTH)
    squared_terms = ["0D"]
    for name, q1, median, q3 in sorted(
        bins.select("input", *QUARTILES).distinct().collect()
    ):
        scale = (q3 - q1) / _NORMAL_QUARTILE_RANGE or 1.0
        squared_terms.append(
            f"coalesce(pow(({feature_exprs[name]} - {_double_literal_sql(median)}) / {_double_literal_sql(scale)}, 2), 0)"
        )
    statement = (
        f"SELECT *, sqrt({' + '.join(squared_terms)}) AS outlier_score FROM __THIS__"
    )
    return PipelineModel([SQLTransformer(statement=statement)])


def flag_outliers(
    payments: DataFrame, model_path: str, fraction: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Fit and save the outlier model, score every payment, and mark the top-scoring ``fraction`` as ``flagged``."""
    model = fit_outlier_model(payments)
    model.save(model_path)
    scored = deduplicate_by_key(
        model.transform(payments).select("tx_id", "outlier_score", "is_fraud"), "tx_id"
    )
    flagged = flag_top_fraction(scored, "outlier_score", "tx_id", fraction, "flagged")
    return flagged.select("tx_id", "outlier_score", "flagged", "is_fraud")


def _numeric_inputs() -> dict[str, str]:
    """Return a SQL expression per numeric feature of the trained models. Missing or invalid values become null."""
    signal_exprs = {
        f"signal_{index}": _finite_or_null_sql(f"double(get(features, {index}))")
        for index in range(SIGNALS)
    }
    return {**signal_exprs, "log_amount": "log1p(abs(double(amount)))"}


def _dampen_outliers_sql(expr: str) -> str:
    """Apply an asinh transform, which barely changes small values but keeps extreme ones from dominating the fit."""
    # Spark's asinh loses all precision for large negative values.
    return f"signum({expr}) * asinh(abs({expr}))"


def _finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def _double_literal_sql(number: float) -> str:
    return f"double('{float(number)!r}')"
