"""Explainability for the logistic risk model: coefficients and permutation feature importance."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import alias_columns
from freightlens.functions.random import draw
from freightlens.operators.ranking import get_top_n, with_row_numbers
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.risk.encoding import FeatureEncoding
from freightlens.plans.risk.features import LABEL, NUMERIC_FEATURES, SEED, risk_features
from freightlens.plans.risk.metrics import compute_ranking_metrics
from freightlens.plans.risk.models import fit_logistic, with_risk
from freightlens.plans.risk.training import split_history
from freightlens.schemas import RISK_FEATURES
from freightlens.session import checkpoint_to_shared_dir, create_literal_df

_BASELINE_VARIANT = "none"

# Coefficients of rare terms converge much more slowly than rankings, so they need a tighter tolerance.
_COEFFICIENT_TOLERANCE = 1e-6


def coefficients(features: DataFrame) -> DataFrame:
    """Fit on all input rows and return each term's coefficient. Numeric coefficients are per standard deviation.

    Coefficients are null unless both classes are present, since there is no optimum otherwise.
    """
    encoding = FeatureEncoding.fit(features)
    terms = [(term.feature, term.category, term.rows) for term in encoding.terms]
    terms += [(name, None, encoding.rows) for name in (*NUMERIC_FEATURES, "intercept")]
    values = [None] * len(terms)
    if all(encoding.class_sizes.values()):
        model = fit_logistic(
            features, encoding, tolerance=_COEFFICIENT_TOLERANCE
        ).pipeline.stages[-1]
        values = [*model.coefficients.toArray().tolist(), model.intercept]
    return create_literal_df(
        features.sparkSession,
        [(*term, value) for term, value in zip(terms, values, strict=True)],
        {
            "feature": "string",
            "category": "string",
            "term_rows": "bigint",
            "coefficient": "double",
        },
    ).withColumn("odds_ratio", F.exp("coefficient"))


def compute_permutation_importance(
    pipeline: PipelineModel, test: DataFrame
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature's values are permuted across the test set."""
    variant_metrics = checkpoint_to_shared_dir(
        compute_ranking_metrics(
            with_risk(pipeline, build_permuted_variants(test)), ["feature"]
        )
    )
    is_baseline = F.col("feature") == _BASELINE_VARIANT
    auc_drops = (
        variant_metrics.filter(~is_baseline)
        .withColumn(
            "baseline_auc",
            variant_metrics.filter(is_baseline).select("roc_auc").scalar(),
        )
        .selectExpr("feature", "baseline_auc", "baseline_auc - roc_auc AS auc_drop")
    )
    return get_top_n(auc_drops, len(RISK_FEATURES), [F.desc("auc_drop"), "feature"])


def build_permuted_variants(test: DataFrame) -> DataFrame:
    """Return a baseline copy of the test set, plus one copy per ``feature`` with that feature permuted.

    Rows are numbered in two independent pseudo-random orders and self-joined on row number to pair each with
    a donor row. This gives a true permutation of the whole dataset without collecting it.
    """

    def assign_random_row_numbers(struct_name: str, seed: int) -> DataFrame:
        rows = test.select(
            F.struct("*").alias(struct_name),
            draw("record_id", seed=seed).alias("draw"),
            "record_id",
        )
        return with_row_numbers(rows, ["draw", "record_id"], kind="bigint").select(
            struct_name, "place"
        )

    feature_columns = {
        name: F.when(F.col("feature") == name, F.col(f"donor.{name}")).otherwise(
            F.col(f"own.{name}")
        )
        for name in RISK_FEATURES
    }
    return (
        assign_random_row_numbers("own", SEED + 1)
        .join(assign_random_row_numbers("donor", SEED + 2), "place")
        .withColumn("feature", F.explode(F.lit([_BASELINE_VARIANT, *RISK_FEATURES])))
        .select("feature", f"own.{LABEL}", *alias_columns(feature_columns))
    )


def run_risk_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic model on all labelled bookings and return each term's coefficient."""
    return coefficients(risk_features(read_clean(spark, data_dir)))


def run_risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logistic model's features by permutation importance."""
    split = split_history(spark, data_dir)
    return compute_permutation_importance(
        fit_logistic(split.train, FeatureEncoding.fit(split.train)).pipeline, split.test
    )
