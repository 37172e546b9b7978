"""Measure feature drift between scoring requests and the model's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.aggregate import union_by_name, summarise
from freightlens.operators.ranking import running_totals
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.risk.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    explode_requests,
    risk_features,
)
from freightlens.schemas import RISK_FEATURES
from freightlens.session import create_literal_df
from freightlens.sources.inputs import read_input


def compute_feature_drift(history_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute an exact distribution distance between 0 and 1 for each feature, ignoring nulls.

    Categorical features use total variation distance and numeric features use Kolmogorov-Smirnov distance.
    Both are derived from one table of value counts, which avoids sorting the raw rows of either input.
    """
    combined_df = union_by_name(
        history_df.withColumn("in_history", F.lit(True)),
        requests_df.withColumn("in_history", F.lit(False)),
    )
    counts_df = union_by_name(
        _count_feature_values(combined_df, CATEGORICAL_FEATURES, "category"),
        _count_feature_values(combined_df, NUMERIC_FEATURES, "number"),
    )
    drift_stats_df = summarise(
        running_totals(
            counts_df, ["feature"], ["category", "number"], ["seen", "asked"]
        ),
        ["feature"],
        seen=F.sum("seen"),
        asked=F.sum("asked"),
        total_variation=F.sum(_abs_share_difference("seen", "asked")) / 2,
        kolmogorov_smirnov=F.max(_abs_share_difference("seen_so_far", "asked_so_far")),
        unseen=F.sum(F.when(F.col("seen") == 0, F.col("asked"))),
    )
    features_df = create_literal_df(
        history_df.sparkSession,
        [(name,) for name in RISK_FEATURES],
        {"feature": "string"},
    )
    is_categorical = F.col("feature").isin(*CATEGORICAL_FEATURES)
    # Clamp to 1, since floating-point error can push the sum slightly above it.
    total_variation = F.when(F.col("total_variation") > 1, 1.0).otherwise(
        F.col("total_variation")
    )
    return features_df.join(drift_stats_df, "feature", "left").select(
        "feature",
        F.zeroifnull("seen").alias("history_values"),
        F.zeroifnull("asked").alias("request_values"),
        F.when(is_categorical, total_variation)
        .otherwise(F.col("kolmogorov_smirnov"))
        .alias("distance"),
        F.when(is_categorical, F.zeroifnull("unseen")).alias("unseen_values"),
    )


def _count_feature_values(
    combined_df: DataFrame, features: Sequence[str], value_column: str
) -> DataFrame:
    unpivoted_df = combined_df.unpivot(
        ["in_history"], list(features), "feature", value_column
    ).dropna(subset=[value_column])
    return summarise(
        unpivoted_df,
        ["feature", value_column],
        seen=F.count_if("in_history"),
        asked=F.count_if(~F.col("in_history")),
    )


def _abs_share_difference(history_column: str, request_column: str) -> Column:
    return F.abs(
        F.try_divide(history_column, "seen_in_all")
        - F.try_divide(request_column, "asked_in_all")
    )


def run_request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between scoring requests and the booking history."""
    requests_df = explode_requests(read_input(spark, data_dir, "score_requests"))
    return compute_feature_drift(
        risk_features(read_clean(spark, data_dir)), requests_df
    )
