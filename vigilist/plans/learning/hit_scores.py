"""Predict the probability that a new hit is a false positive, using a model trained on labelled hits."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from vigilist.functions.dates import timestamp_ntz_literal
from vigilist.operators.joins import union_all
from vigilist.plans.learning.hit_context import FACETS, with_context
from vigilist.plans.screening.links import is_false_hit, is_true_hit
from vigilist.sources.scratch import pin

_FEATURES = (*FACETS, "name_key")
_HASHED_FEATURES = 2**16

# L2 penalty weight, measured in hits: a name or rule needs a few labelled hits before it affects a score.
_REGULARIZATION_STRENGTH = 4.0


def fit_false_hit_model(hit_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled hits in the output of ``with_context``.

    Identical hits are aggregated into one weighted example. One featureless example per class is added,
    so a model that predicts 0.5 can be fitted even when no hits are labelled yet.
    """
    labelled = hit_features.filter(is_true_hit() | is_false_hit())
    observed = labelled.groupBy(
        *_FEATURES, is_false_hit().cast("double").alias("label")
    ).count()
    prior = labelled.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    training_data = pin(union_all([observed, prior]))
    classifier = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH
        / training_data.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, classifier]).fit(training_data)


def score(hit_features: DataFrame, model_dir: str) -> DataFrame:
    """Load the saved model and predict each hit's ``false_probability``."""
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias(
        "false_probability"
    )
    predictions = PipelineModel.load(model_dir).transform(hit_features)
    return predictions.select(
        "txn_ref", "origin_id", "rule_id", "detected_name", "screened_at", probability
    )


def false_hit_scores(
    messages: DataFrame, hits: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on hits before the cutoff, save the model to a new directory, and score hits from the cutoff onwards."""
    hit_features = pin(with_context(hits.filter(isnotnull("screened_at")), messages))
    is_before_cutoff = col("screened_at") < timestamp_ntz_literal(cutoff)
    fit_false_hit_model(hit_features.filter(is_before_cutoff)).save(model_dir)
    return score(hit_features.filter(~is_before_cutoff), model_dir)
