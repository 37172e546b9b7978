"""A local text classifier trained on the language model's stored replies.

Uses multinomial naive Bayes on hashed tokens. Training takes one pass over the distinct texts, and
the model size is independent of the number of texts.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.random import uniform
from freightlens.operators.aggregate import summarise
from freightlens.plans.defects.categories import (
    FALLBACK_CATEGORY,
    has_known_category,
    with_standard_remediation,
)
from freightlens.plans.defects.classify import Classifier
from freightlens.plans.defects.replies import read_flat_replies
from freightlens.session import checkpoint_to_shared_dir
from freightlens.sources.models import ModelRegistry
from freightlens.sources.warehouse import Warehouse

MODEL_NAME = "defect_classifier"

_TEST_FRACTION = 0.25
_SPLIT_SEED = 42
_NUM_HASH_FEATURES = 2**15


def build_labelled_texts(flat_replies: DataFrame) -> DataFrame:
    """Label each text with its most frequent model category and assign it to the train or test split.

    The split depends only on the text, so assignments stay stable as more replies arrive.
    """
    valid_replies = flat_replies.filter(has_known_category())
    return summarise(
        summarise(
            valid_replies,
            ["defect_reason", "defect_category"],
            calls=F.count_distinct("reply_id"),
        ),
        ["defect_reason"],
        label=F.min_by("defect_category", F.struct(-F.col("calls"), "defect_category")),
        split=F.when(
            uniform("defect_reason", seed=_SPLIT_SEED) < _TEST_FRACTION, "test"
        ).otherwise("train"),
    )


def fit_text_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline on ``defect_reason`` and ``label`` that outputs ``predicted_category``."""
    if train_df.isEmpty():
        fallback_sql = (
            f"SELECT *, '{FALLBACK_CATEGORY}' AS predicted_category FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    label_indexer = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        # Tokens start with a letter but may contain digits, as happens in OCR text.
        RegexTokenizer(
            inputCol="defect_reason",
            outputCol="words",
            pattern=r"\p{L}[\p{L}\p{N}]*",
            gaps=False,
        ),
        # Binary term frequencies stop repeated words in a long pasted thread from dominating the features.
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="label_index", smoothing=0.05),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def load_text_classifier(warehouse: Warehouse) -> Classifier:
    """Load the latest registered model as a classifier for new texts."""
    registry = ModelRegistry(warehouse, MODEL_NAME)
    if (version := registry.latest()) is None:
        raise FileNotFoundError(
            f"No defect classifier has been learned in {warehouse.root}."
        )
    model = registry.load(version)

    def classify(texts: DataFrame) -> DataFrame:
        category = F.col("predicted_category").alias("defect_category")
        return with_standard_remediation(
            model.transform(texts).select(*texts.columns, category)
        )

    return classify


def run_learn_defect_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the stored replies, register it, and return its prediction for every labelled text."""
    texts = checkpoint_to_shared_dir(
        build_labelled_texts(read_flat_replies(spark, data_dir))
    )
    model = fit_text_classifier(
        texts.filter("split = 'train'").select("defect_reason", "label")
    )
    registry = ModelRegistry(Warehouse(spark, output_dir), MODEL_NAME)
    registry.register(model, {"input_schema": {"defect_reason": "string"}})
    return model.transform(texts).select(*texts.columns, "predicted_category")
