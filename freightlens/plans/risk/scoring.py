"""Scoring real and what-if bookings with the champion model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.layers.clean import read_clean
from freightlens.plans.risk.features import (
    build_feature_columns,
    explode_requests,
    with_defaults,
)
from freightlens.plans.risk.models import with_risk
from freightlens.plans.risk.training import load_champion
from freightlens.schemas import RISK_FEATURES
from freightlens.session import create_literal_df
from freightlens.sources.inputs import read_input
from freightlens.sources.warehouse import Warehouse


def score_bookings(
    pipeline: PipelineModel, bookings: DataFrame, key: str = "record_id"
) -> DataFrame:
    """Score a batch or streaming DataFrame of clean bookings without reading any outcome columns."""
    features = bookings.select(key, "booking_id", *build_feature_columns())
    return with_risk(pipeline, features).select(
        key, "booking_id", "channel", "risk", "flagged"
    )


def score_requests(pipeline: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score each what-if booking in the requests, returning its risk and the feature values used."""
    return with_risk(pipeline, with_defaults(explode_requests(requests)))


def what_if(
    spark: SparkSession, pipeline: PipelineModel, **fields: str | float
) -> DataFrame:
    """Score a single hypothetical booking, using defaults for omitted fields."""
    if unknown_fields := sorted(set(fields) - set(RISK_FEATURES)):
        raise ValueError(
            f"Not a feature of the risk model: {', '.join(unknown_fields)}."
        )
    converters = {"string": str, "double": float, "int": int}
    row = [
        converters[dtype](fields[name]) if name in fields else None
        for name, dtype in RISK_FEATURES.items()
    ]
    return with_risk(
        pipeline, with_defaults(create_literal_df(spark, [row], RISK_FEATURES))
    )


def run_score_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the champion model's score for every booking to a table, flagging high-risk bookings for a pre-check."""
    warehouse = Warehouse(spark, output_dir)
    scores = score_bookings(
        load_champion(data_dir, warehouse), read_clean(spark, data_dir)
    )
    return warehouse.table("ml", "booking_scores").replace(scores).read()


def run_score_what_if_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the what-if requests with the champion model, filling omitted fields with their defaults."""
    champion = load_champion(data_dir, Warehouse(spark, output_dir))
    return score_requests(champion, read_input(spark, data_dir, "score_requests"))
