"""Feature encoding for the risk models: categorical vocabularies and numeric scaling statistics."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.risk.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    explode_requests,
    risk_features,
    with_defaults,
)
from freightlens.session import run_concurrently, checkpoint_to_shared_dir, stage
from freightlens.sources.inputs import read_input

# Estimated model memory per term, covering its objects and the optimiser state for its coefficient.
_BYTES_PER_TERM = 512

STANDARDISED_COLUMNS = tuple(f"z_{name}" for name in NUMERIC_FEATURES)

# Saved pipelines store their column logic as SQL. These expressions must match the format of ``Term.name``.
_TERM_NAME_EXPRESSIONS = {
    feature: f"coalesce(concat('{feature}=', {feature}), '{feature}')"
    for feature in CATEGORICAL_FEATURES
}


class Term(NamedTuple):
    """A distinct value of a categorical feature, with its row count and positive label count."""

    feature: str
    category: str | None
    rows: int
    positives: int

    @property
    def name(self) -> str:
        """``feature=value``, or just the feature name for null so that it cannot collide with a real value."""
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )


class ScalerStats(NamedTuple):
    """Mean and population standard deviation of a numeric feature. Constant features use a deviation of 1."""

    mean: float
    deviation: float


def fit_scales(features: DataFrame) -> dict[str, ScalerStats]:
    """Compute the scaling statistics of all numeric features in a single pass."""
    stats = summarise(
        features,
        [],
        **{
            name: _build_scaler_stats(F.col(name).cast("double"))
            for name in NUMERIC_FEATURES
        },
    ).first()
    return {name: ScalerStats(*stats[name]) for name in NUMERIC_FEATURES}


def build_standardiser(scaler_stats: Mapping[str, ScalerStats]) -> SQLTransformer:
    """Build a pipeline stage that adds a z-score column ``z_<feature>`` for each numeric feature."""
    return adding(
        f"({name} - {stats.mean!r}D) / {stats.deviation!r}D AS z_{name}"
        for name, stats in scaler_stats.items()
    )


def build_vocabulary(features: DataFrame) -> DataFrame:
    """Return one row per term in the labelled data, with its row count and positive label count."""
    unpivoted = features.unpivot(
        [LABEL], list(CATEGORICAL_FEATURES), "feature", "category"
    )
    return summarise(
        unpivoted, ["feature", "category"], rows=F.count("*"), positives=F.sum(LABEL)
    )


def encode_requests(records: DataFrame, history: DataFrame) -> DataFrame:
    """Add the standardised numeric features and ``active_terms``, the record's terms that occur in ``history``.

    The vocabulary is joined rather than collected, so it can be any size. Spark broadcasts it only if it is small.
    """
    vocabulary = stage(
        build_vocabulary(history).withColumn(
            "name", F.concat_ws("=", "feature", "category")
        )
    )
    encoded = build_standardiser(fit_scales(history)).transform(records)
    for feature in CATEGORICAL_FEATURES:
        term_lookup = (
            vocabulary.filter(F.col("feature") == feature)
            .select("category", "name")
            .toDF(feature, f"{feature}_term")
        )
        encoded = encoded.join(term_lookup, feature, "left")
    active_terms = F.array_compact(
        F.array(*(f"{feature}_term" for feature in CATEGORICAL_FEATURES))
    )
    return encoded.select(
        *records.columns, active_terms.alias("active_terms"), *STANDARDISED_COLUMNS
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted vocabulary and scaling statistics, used to build each model's preprocessing pipeline."""

    terms: list[Term]
    scales: dict[str, ScalerStats]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the vocabulary and scaling statistics concurrently, with one pass over the labelled data each."""
        return cls(
            *run_concurrently(
                features.sparkSession,
                lambda fit_fn: fit_fn(features),
                [_fit_vocabulary, fit_scales],
            )
        )

    def terms_of(self, feature: str) -> list[Term]:
        return [term for term in self.terms if term.feature == feature]

    @property
    def rows(self) -> int:
        return sum(term.rows for term in self.terms_of(CATEGORICAL_FEATURES[0]))

    @property
    def class_sizes(self) -> dict[int, int]:
        positives = sum(
            term.positives for term in self.terms_of(CATEGORICAL_FEATURES[0])
        )
        return {0: self.rows - positives, 1: positives}

    def for_linear_model(self) -> PipelineModel:
        """Build a pipeline that assembles ``features`` from one-hot encoded terms, then standardised numerics."""
        term_names = [term.name for term in self.terms]
        return PipelineModel(
            [
                adding(
                    [f"array({', '.join(_TERM_NAME_EXPRESSIONS.values())}) AS terms"]
                ),
                CountVectorizerModel.from_vocabulary(
                    term_names, inputCol="terms", outputCol="indicators"
                ),
                build_standardiser(self.scales),
                VectorAssembler(
                    inputCols=["indicators", *STANDARDISED_COLUMNS],
                    outputCol="features",
                ),
            ]
        )

    def for_trees(self, prior_weight: int = 200) -> PipelineModel:
        """Build a pipeline that assembles ``features`` from target-encoded categories, then unscaled numerics.

        Encoding each category as its correction rate lets a single split separate high-risk from low-risk
        codes, and a tree searches eleven columns instead of hundreds of indicators. Rates are smoothed with
        a pseudo-count of ``prior_weight``, so rare codes stay near the global rate and unseen codes equal it.
        """
        global_rate = self.class_sizes[1] / self.rows

        def compute_smoothed_rate(term: Term) -> float:
            return (term.positives + prior_weight * global_rate) / (
                term.rows + prior_weight
            )

        def build_rate_lookup(feature: str) -> str:
            rates_sql = f"from_json('{[compute_smoothed_rate(term) for term in self.terms_of(feature)]}', 'array<double>')"
            return f"coalesce(get({rates_sql}, int({feature}_index)), {global_rate!r}D)"

        indexer = StringIndexerModel.from_arrays_of_labels(
            [
                [term.name for term in self.terms_of(feature)]
                for feature in CATEGORICAL_FEATURES
            ],
            inputCols=[f"{feature}_term" for feature in CATEGORICAL_FEATURES],
            outputCols=[f"{feature}_index" for feature in CATEGORICAL_FEATURES],
            handleInvalid="keep",
        )
        return PipelineModel(
            [
                adding(
                    f"{expression} AS {feature}_term"
                    for feature, expression in _TERM_NAME_EXPRESSIONS.items()
                ),
                indexer,
                adding(
                    f"{build_rate_lookup(feature)} AS {feature}_rate"
                    for feature in CATEGORICAL_FEATURES
                ),
                VectorAssembler(
                    inputCols=[
                        *(f"{name}_rate" for name in CATEGORICAL_FEATURES),
                        *NUMERIC_FEATURES,
                    ],
                    outputCol="features",
                ),
            ]
        )


def adding(expressions: Iterable[str]) -> SQLTransformer:
    """Build a pipeline stage that adds a column for each SQL expression."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def model_memory(spark: SparkSession) -> int:
    """Return the model memory budget in bytes: a quarter of the driver's maximum JVM heap."""
    return spark._jvm.Runtime.getRuntime().maxMemory() // 4


def _fit_vocabulary(features: DataFrame) -> list[Term]:
    vocabulary = checkpoint_to_shared_dir(build_vocabulary(features))
    (required_bytes,) = vocabulary.agg(
        F.zeroifnull(F.sum(_BYTES_PER_TERM + 4 * F.zeroifnull(F.length("category"))))
    ).first()
    if required_bytes > model_memory(features.sparkSession):
        raise ValueError(
            f"A model of these category values takes {required_bytes:,} bytes; raise spark.driver.memory."
        )
    return sorted(
        (Term(*row) for row in vocabulary.collect()), key=lambda term: term.name
    )


def _build_scaler_stats(number: Column) -> Column:
    # Floating-point error would give a constant feature a tiny standard deviation, making the z-score unstable.
    has_variance = F.min(number) < F.max(number)
    mean = F.when(has_variance, F.avg(number)).otherwise(F.zeroifnull(F.min(number)))
    return F.struct(mean, F.when(has_variance, F.stddev_pop(number)).otherwise(1.0))


def run_encode_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode what-if bookings using the vocabulary and scaling statistics of the booking history."""
    records = with_defaults(
        explode_requests(read_input(spark, data_dir, "score_requests"))
    )
    encoded = encode_requests(records, risk_features(read_clean(spark, data_dir)))
    return encoded.select(
        "request_id", "record_no", "active_terms", *STANDARDISED_COLUMNS
    )
