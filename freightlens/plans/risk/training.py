"""Training a risk model, evaluating it on held-out bookings, and registering it."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from freightlens.plans.layers.clean import read_clean
from freightlens.plans.risk.encoding import FeatureEncoding
from freightlens.plans.risk.features import LABEL, TrainTestSplit, risk_features
from freightlens.plans.risk.metrics import (
    build_classification_report,
    compute_confusion_matrix,
    compute_ranking_metrics,
)
from freightlens.plans.risk.models import (
    FittedModel,
    Learner,
    fit_boosted,
    fit_logistic,
    with_risk,
)
from freightlens.schemas import RISK_FEATURES
from freightlens.session import (
    run_concurrently,
    checkpoint_to_shared_dir,
    create_literal_df,
)
from freightlens.sources.files import HadoopDirectory
from freightlens.sources.models import ModelRegistry
from freightlens.sources.warehouse import Warehouse

MODEL_NAME = "risk_model"
CHAMPION_ALIAS = "champion"

_CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
_REPORT_SCHEMA = {
    "model": "string",
    "labelled_rows": "bigint",
    "positive_rate": "double",
    "test_rows": "bigint",
    "roc_auc": "double",
    "average_precision": "double",
    **dict.fromkeys(_CONFUSION_COLUMNS, "bigint"),
}


@dataclass(frozen=True)
class Evaluation:
    """A fitted model's metrics and classification report on the test set."""

    figures: dict
    classes: list[Row]

    @classmethod
    def of(cls, model: FittedModel, split: TrainTestSplit) -> Self:
        predictions = checkpoint_to_shared_dir(
            with_risk(model.pipeline, split.test).select("risk", LABEL)
        )
        confusion = compute_confusion_matrix(predictions, [])
        summaries = [
            compute_ranking_metrics(predictions, []),
            confusion,
            build_classification_report(confusion, []),
        ]
        (ranking_metrics,), (confusion_counts,), report_rows = run_concurrently(
            predictions.sparkSession, lambda df: df.collect(), summaries
        )
        metrics = {
            "model": model.parameters["model"],
            "labelled_rows": split.labelled_rows,
            "train_rows": split.labelled_rows - confusion_counts.predictions,
            "test_rows": confusion_counts.predictions,
            "positive_rate": split.positive_rate,
            "roc_auc": ranking_metrics.roc_auc,
            "average_precision": ranking_metrics.average_precision,
        }
        return cls(
            metrics
            | {column: confusion_counts[column] for column in _CONFUSION_COLUMNS},
            report_rows,
        )

    def as_text(self) -> str:
        tn, fp, fn, tp = (self.figures[column] for column in _CONFUSION_COLUMNS)
        tables = [
            [
                (name.replace("_", " "), value)
                for name, value in self.figures.items()
                if name not in _CONFUSION_COLUMNS
            ],
            [("class", "precision", "recall", "f1", "support"), *self.classes],
            [
                ("", "not flagged", "flagged"),
                ("right first time", tn, fp),
                ("needed correction", fn, tp),
            ],
        ]
        return "\n".join("".join(map(_format_report_line, table)) for table in tables)


def _format_report_line(cells: tuple) -> str:
    label, *values = cells
    formatted = (
        (
            "-"
            if value is None
            else f"{value:.4f}" if isinstance(value, float) else str(value)
        )
        for value in values
    )
    return f"{label:<18}{''.join(text.rjust(14) for text in formatted)}\n"


def split_history(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Return the deterministic train/test split of the labelled booking history that all jobs share."""
    return TrainTestSplit.of(risk_features(read_clean(spark, data_dir)))


def train_and_register(
    split: TrainTestSplit, learner: Learner, registry: ModelRegistry
) -> PipelineModel:
    """Fit the encoding and model on the training set, evaluate on the test set, and register a new version."""
    model = learner(split.train, FeatureEncoding.fit(split.train))
    evaluation = Evaluation.of(model, split)
    metadata = {
        "input_schema": RISK_FEATURES,
        "parameters": model.parameters,
        "metrics": evaluation.figures,
    }
    registry.register(model.pipeline, metadata, evaluation.as_text())
    return model.pipeline


def train_champion(split: TrainTestSplit, registry: ModelRegistry) -> PipelineModel:
    """Train and register a new logistic model, then promote it to champion for scoring."""
    pipeline = train_and_register(split, fit_logistic, registry)
    registry.point(CHAMPION_ALIAS, registry.latest())
    return pipeline


def load_champion(data_dir: str, warehouse: Warehouse) -> PipelineModel:
    """Load the champion model, first training one on the booking history if none is registered."""
    registry = ModelRegistry(warehouse, MODEL_NAME)
    if registry.resolve(CHAMPION_ALIAS) is None:
        train_champion(split_history(warehouse.spark, data_dir), registry)
    return registry.load(registry.resolve(CHAMPION_ALIAS))


def _score_history(pipeline: PipelineModel, split: TrainTestSplit) -> DataFrame:
    return with_risk(pipeline, split.rows).select(
        "record_id", LABEL, "split", "risk", "flagged"
    )


def run_train_risk_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and register the balanced logistic model as champion, and score the labelled bookings."""
    split = split_history(spark, data_dir)
    return _score_history(
        train_champion(split, ModelRegistry(Warehouse(spark, output_dir), MODEL_NAME)),
        split,
    )


def run_train_risk_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and register the boosted-tree model as a challenger, and score the labelled bookings."""
    split = split_history(spark, data_dir)
    registry = ModelRegistry(Warehouse(spark, output_dir), MODEL_NAME)
    return _score_history(train_and_register(split, fit_boosted, registry), split)


def run_risk_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the logistic and boosted models on the same test set, and publish a text report."""
    split = split_history(spark, data_dir)
    encoding = FeatureEncoding.fit(split.train)
    # Fit sequentially: training data stays cached on the executors that ran its first tasks. Concurrent fits would
    # skew the cached partitions onto whichever executors were free, making them a bottleneck for every later pass.
    models = [learner(split.train, encoding) for learner in (fit_logistic, fit_boosted)]
    evaluations = run_concurrently(
        spark, lambda model: Evaluation.of(model, split), models
    )
    report_text = "\n\n".join(evaluation.as_text() for evaluation in evaluations)
    export = Warehouse(spark, output_dir).export("risk_model_report")
    export.publish(
        lambda export_dir: HadoopDirectory(spark, export_dir).add_text(
            "report.txt", report_text
        )
    )
    rows = [
        [evaluation.figures[column] for column in _REPORT_SCHEMA]
        for evaluation in evaluations
    ]
    return create_literal_df(spark, rows, _REPORT_SCHEMA)
