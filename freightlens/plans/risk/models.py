"""Logistic and gradient-boosted risk models, fitted as pipelines that map raw feature columns to a probability."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from freightlens.operators.boosting import fit_in_blocks
from freightlens.plans.risk.encoding import FeatureEncoding, adding
from freightlens.plans.risk.features import LABEL, SEED, compute_class_weight
from freightlens.plans.risk.metrics import is_flagged
from freightlens.session import checkpoint_to_shared_dir, get_shared_dir
from freightlens.sources.files import HadoopDirectory

_LOG = logging.getLogger(__name__)

# Below this many rows per task, scheduling overhead outweighs the gain from parallelism.
_ROWS_PER_TASK = 30_000


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline and its training parameters."""

    pipeline: PipelineModel
    parameters: dict


type Learner = Callable[[DataFrame, FeatureEncoding], FittedModel]


def fit_logistic(
    train: DataFrame,
    encoding: FeatureEncoding,
    c: float = 1.0,
    max_iterations: int = 1000,
    tolerance: float = 1e-4,
) -> FittedModel:
    """Fit an L2-regularised logistic regression with balanced class weights.

    Minimises ``c`` times the weighted log loss plus half the sum of squared coefficients. Spark averages the
    loss over the weights instead of summing it, so ``regParam`` is scaled to compensate.
    """
    parameters = {
        "model": "logistic",
        "c": c,
        "class_weight": "balanced",
        "max_iterations": max_iterations,
        "tolerance": tolerance,
    }
    if not all(encoding.class_sizes.values()):
        return _build_constant_model(encoding, parameters)
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / (c * encoding.rows),
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
    )
    preprocessor = encoding.for_linear_model()
    training_data = _materialise_training_data(train, preprocessor, encoding.rows)
    model = estimator.fit(
        training_data.withColumn("weight", compute_class_weight(encoding.class_sizes))
    )
    pipeline = PipelineModel(
        [*preprocessor.stages, _strip_training_summary(model, train.sparkSession)]
    )
    return FittedModel(
        pipeline, parameters | {"iterations": model.summary.totalIterations}
    )


def fit_boosted(
    train: DataFrame,
    encoding: FeatureEncoding,
    trees: int = 200,
    learning_rate: float = 0.08,
    max_depth: int = 6,
    leaf_rows: int = 250,
) -> FittedModel:
    """Fit gradient-boosted trees without class weights or early stopping.

    Spark does not regularise leaf values, so each leaf requires at least ``leaf_rows`` rows to limit overfitting.
    """
    parameters = {
        "model": "boosted",
        "trees": trees,
        "learning_rate": learning_rate,
        "max_depth": max_depth,
        "leaf_rows": leaf_rows,
    }
    if not all(encoding.class_sizes.values()):
        return _build_constant_model(encoding, parameters)
    estimator = GBTClassifier(
        labelCol=LABEL,
        maxIter=trees,
        stepSize=learning_rate,
        maxDepth=max_depth,
        minInstancesPerNode=leaf_rows,
        seed=SEED,
    )
    preprocessor = encoding.for_trees()
    model = fit_in_blocks(
        estimator, _materialise_training_data(train, preprocessor, encoding.rows)
    )
    return FittedModel(PipelineModel([*preprocessor.stages, model]), parameters)


def with_risk(pipeline: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of needing correction, and ``flagged``. This needs no shuffle."""
    scored = pipeline.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("risk")
    )
    return scored.withColumn("flagged", is_flagged())


def _materialise_training_data(
    train: DataFrame, preprocessor: PipelineModel, row_count: int
) -> DataFrame:
    """Checkpoint the labels and feature vectors for iterative training.

    Truncating the lineage keeps the preprocessing plan out of the tasks, which halves the time per pass, and
    a lost executor's partitions are simply re-read. Input with few partitions is first repartitioned to use idle cores.
    """
    num_partitions = min(
        train.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_TASK),
    )
    if train.rdd.getNumPartitions() < num_partitions:
        train = train.repartition(num_partitions, "record_id").sortWithinPartitions(
            "record_id"
        )
    return checkpoint_to_shared_dir(
        preprocessor.transform(train).select(LABEL, "features")
    )


def _build_constant_model(encoding: FeatureEncoding, parameters: dict) -> FittedModel:
    """Build a fallback model that always predicts the only class present in the training data."""
    _LOG.warning(
        "The training rows do not hold both outcomes, so every booking gets the same risk."
    )
    risk = int(encoding.class_sizes[1] > 0)
    stages = [
        adding([f"{1 - risk}D AS chance_right", f"{risk}D AS chance_wrong"]),
        VectorAssembler(
            inputCols=["chance_right", "chance_wrong"], outputCol="probability"
        ),
    ]
    return FittedModel(PipelineModel(stages), parameters | {"constant_risk": risk})


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, whose session reference can break task serialisation."""
    with HadoopDirectory(spark, get_shared_dir(spark)).temporary() as temp_dir:
        model.save(f"{temp_dir}/model")
        return LogisticRegressionModel.load(f"{temp_dir}/model")
