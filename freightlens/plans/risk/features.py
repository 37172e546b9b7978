"""Risk model features, limited to the fields available when a booking is submitted."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.keyed import deduplicate_by_key
from freightlens.operators.sampling import StratifiedHoldout
from freightlens.plans.layers.clean import read_clean
from freightlens.schemas import RISK_FEATURES

CATEGORICAL_FEATURES = tuple(
    name for name, dtype in RISK_FEATURES.items() if dtype == "string"
)
NUMERIC_FEATURES = tuple(
    name for name in RISK_FEATURES if name not in CATEGORICAL_FEATURES
)
LABEL = "needs_correction"

TEST_FRACTION = 0.25
SEED = 42

# Default values for fields omitted from a what-if request.
REQUEST_DEFAULTS = {
    "mode": "AIR",
    "channel": "FAX_OCR",
    "customer_type": "HEALTHCARE",
    "origin_hub": "FRA",
    "destination_hub": "JFK",
    "service_code": "EXP-12",
    "lead_time_days": 1.0,
    "weight_kg": 12.0,
    "volume_m3": 0.08,
    "capacity_utilization": 0.5,
    "is_international": 1,
}


def build_feature_columns() -> list[Column]:
    """Build the feature columns for clean bookings. Numeric nulls become 0; categorical nulls are their own category."""
    numeric_columns = [
        F.zeroifnull(F.col(name).cast(RISK_FEATURES[name])).alias(name)
        for name in NUMERIC_FEATURES
    ]
    return [*map(F.col, CATEGORICAL_FEATURES), *numeric_columns]


def risk_features(bookings: DataFrame) -> DataFrame:
    """Return the features and label of every clean record with a known outcome."""
    label = (~F.col("first_time_right")).cast("int").alias(LABEL)
    return bookings.filter("first_time_right IS NOT NULL").select(
        "record_id", *build_feature_columns(), label
    )


def explode_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate retried requests and explode them to one row per what-if booking, numbered within its request."""
    return (
        deduplicate_by_key(requests, ["request_id"], ["requested_at"])
        .select("request_id", F.posexplode("records").alias("position", "record"))
        .select("request_id", (F.col("position") + 1).alias("record_no"), "record.*")
    )


def with_defaults(records: DataFrame) -> DataFrame:
    """Fill the omitted fields of what-if bookings with their defaults."""
    return records.fillna(REQUEST_DEFAULTS)


def compute_class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return balanced class weights: both classes have the same total weight, and the mean row weight is 1."""
    class_size = F.when(F.col(LABEL) == 1, float(class_sizes.get(1, 0))).otherwise(
        float(class_sizes.get(0, 0))
    )
    return F.try_divide(F.lit(sum(class_sizes.values()) / 2), class_size)


@dataclass(frozen=True)
class TrainTestSplit:
    """Labelled rows assigned to 'train' or 'test', with the class counts of each set."""

    rows: DataFrame
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]

    @classmethod
    def of(
        cls, features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
    ) -> Self:
        """Create a deterministic stratified split that holds out exactly ``test_fraction`` of each class."""
        holdout = StratifiedHoldout.fit(
            features, LABEL, "record_id", test_fraction, seed
        )
        return cls(
            features.withColumn(
                "split", F.when(holdout.is_held_out, "test").otherwise("train")
            ),
            {
                label: stratum.rows - stratum.held_out
                for label, stratum in holdout.strata.items()
            },
            {label: stratum.held_out for label, stratum in holdout.strata.items()},
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def labelled_rows(self) -> int:
        return sum(self.train_sizes.values()) + sum(self.test_sizes.values())

    @property
    def positive_rate(self) -> float | None:
        positives = self.train_sizes.get(1, 0) + self.test_sizes.get(1, 0)
        return positives / self.labelled_rows if self.labelled_rows else None


def run_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk model's feature table with its needs-correction label."""
    return risk_features(read_clean(spark, data_dir))


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled bookings 75/25, stratified by class, and add balanced class weights to the training rows."""
    split = TrainTestSplit.of(risk_features(read_clean(spark, data_dir)))
    weight = F.when(F.col("split") == "train", compute_class_weight(split.train_sizes))
    return split.rows.select("record_id", LABEL, "split", weight.alias("class_weight"))
