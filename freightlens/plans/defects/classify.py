"""Defect reason classification, by keyword or with a classifier that is billed per text."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.bookings import has_defect_text
from freightlens.operators.aggregate import summarise
from freightlens.operators.keyed import deduplicate_by_key
from freightlens.operators.sampling import sample_fixed_size
from freightlens.plans.defects.categories import (
    has_known_category,
    keyword_classifier,
    prompt,
)
from freightlens.plans.defects.replies import read_flat_replies
from freightlens.plans.layers.clean import read_clean
from freightlens.session import checkpoint_to_shared_dir, stage
from freightlens.sources.tables import Table
from freightlens.sources.warehouse import Warehouse

# Takes rows with a ``defect_reason`` and returns each with a ``defect_category`` and a ``remediation``.
type Classifier = Callable[[DataFrame], DataFrame]

SAMPLE_SIZE = 500
# With 64 concurrent calls at one second per call, a batch takes under three minutes.
TEXTS_PER_BATCH = 10_000

CLASSIFICATION_TABLE = "defect_classification"
_SAMPLE_SEED = 7
_DEFECT_FIELDS = ("record_id", "booking_id", "channel", "mode", "lane", "defect_reason")
_CLASSIFICATION_COLUMNS = ("defect_category", "remediation")


def filter_defective_bookings(bookings: DataFrame) -> DataFrame:
    """Return the records that have a defect reason. Records ingested from landed files have no ``record_id``."""
    return bookings.filter(has_defect_text()).select(
        *(name for name in _DEFECT_FIELDS if name in bookings.columns)
    )


def sample_defects(defects: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return a simple random sample that is reproducible across runs."""
    return sample_fixed_size(defects, "record_id", size, _SAMPLE_SEED)


def publish_classification(
    classified: DataFrame, warehouse: Warehouse, name: str = CLASSIFICATION_TABLE
) -> DataFrame:
    """Replace the classification table and its flattened view, and return the flattened rows."""
    passthrough_cols = classified.drop(*_CLASSIFICATION_COLUMNS).columns
    table = warehouse.table("gold", name)
    table.replace(
        classified.select(
            *passthrough_cols,
            F.struct(*_CLASSIFICATION_COLUMNS).alias("classification"),
        )
    )
    comment = "Each defect reason with its category and a remediation."
    flat_cols = [*passthrough_cols, "classification.*"]
    warehouse.expose("gold", f"{name}_flat", table.folder(), comment, flat_cols)
    return table.read().select(*flat_cols)


def read_classification(warehouse: Warehouse) -> DataFrame | None:
    """Read and flatten the latest published classification, or return ``None`` if there is none."""
    table = warehouse.table("gold", CLASSIFICATION_TABLE)
    return (
        table.read().select("*", "classification.*").drop("classification")
        if table.exists()
        else None
    )


def classify_in_batches(
    texts: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    output_table: Table,
    batch_size: int = TEXTS_PER_BATCH,
) -> None:
    """Run ``classify`` on about ``batch_size`` texts at a time and append the results to ``output_table``.

    Each batch is committed before the next one starts, so an interruption loses at most the batch in flight.
    """
    texts = checkpoint_to_shared_dir(texts)
    num_batches = math.ceil(texts.count() / batch_size)
    if num_batches <= 1:
        output_table.append(classify(texts))
        return
    staged = stage(
        texts.withColumn(
            "instalment", F.pmod(F.xxhash64("defect_reason"), num_batches)
        ),
        "instalment",
    )
    for batch_id in range(num_batches):
        output_table.append(
            classify(staged.filter(F.col("instalment") == batch_id).drop("instalment"))
        )


def join_classifications(defects: DataFrame, classifications: DataFrame) -> DataFrame:
    """Left-join each defect to the single classification of its text.

    A boilerplate reason can appear on a large share of all bookings, which skews the join key. Adaptive query
    execution splits such a key only if neither side of the join directly follows an aggregation, so the
    classifications are staged first. Staging also gives Spark their actual size for deciding whether to broadcast.
    """
    result_cols = [
        column for column in classifications.columns if column != "defect_reason"
    ]
    return defects.join(stage(classifications), "defect_reason", "left").select(
        *defects.columns, *result_cols
    )


def classify_with_cache(
    defects: DataFrame,
    flat_replies: DataFrame,
    classifier: Classifier,
    cache_table: Table,
    instalment_size: int = TEXTS_PER_BATCH,
) -> DataFrame:
    """Classify defects using the latest valid reply for their text, falling back to ``classifier``.

    Each remaining text is sent to the classifier once. Results are stored in ``cache_table``, so later runs
    classify only texts that are new or have no valid cached category.
    """

    def classify(texts: DataFrame) -> DataFrame:
        return classifier(texts).select(
            "defect_reason",
            *_CLASSIFICATION_COLUMNS,
            F.lit("classifier").alias("answered_by"),
        )

    newest_first = [F.desc("replied_at"), F.desc("reply_id")]
    latest_valid = deduplicate_by_key(
        flat_replies.filter(has_known_category()), ["defect_reason"], newest_first
    )
    replies = checkpoint_to_shared_dir(
        latest_valid.select(
            "defect_reason",
            *_CLASSIFICATION_COLUMNS,
            F.lit("reply").alias("answered_by"),
        )
    )

    unclassified = (
        defects.select("defect_reason")
        .distinct()
        .join(replies, "defect_reason", "left_anti")
    )
    if cache_table.exists():
        unclassified = unclassified.join(
            cache_table.read().filter(has_known_category()),
            "defect_reason",
            "left_anti",
        )
    classify_in_batches(unclassified, classify, cache_table, instalment_size)
    cached = deduplicate_by_key(
        cache_table.read(),
        ["defect_reason"],
        [has_known_category().desc_nulls_last(), *_CLASSIFICATION_COLUMNS],
    )
    return join_classifications(
        defects, replies.unionByName(cached.join(replies, "defect_reason", "left_anti"))
    )


def defect_text_backlog(defects: DataFrame, flat_replies: DataFrame) -> DataFrame:
    """Return the distinct texts without a valid reply, with their booking count, failed reply count and prompt."""
    texts = summarise(defects, ["defect_reason"], bookings=F.count("*"))
    attempts = summarise(
        flat_replies,
        ["defect_reason"],
        calls=F.count_distinct("reply_id"),
        answered=F.bool_or(has_known_category()),
    )
    return (
        texts.join(attempts, "defect_reason", "left")
        .filter("answered IS NOT TRUE")
        .select(
            "defect_reason",
            "bookings",
            F.zeroifnull("calls").alias("failed_replies"),
            prompt().alias("prompt"),
        )
    )


def run_classify_defects_by_keyword(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every defect reason into one of eight categories with a remediation, without a model."""
    classified = keyword_classifier(
        filter_defective_bookings(read_clean(spark, data_dir))
    )
    return publish_classification(classified, Warehouse(spark, output_dir))


def run_classify_defects_cached(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: Classifier = keyword_classifier,
) -> DataFrame:
    """Classify all defect reasons, reusing stored replies so that no text is paid for twice."""
    warehouse = Warehouse(spark, output_dir)
    classified = classify_with_cache(
        filter_defective_bookings(read_clean(spark, data_dir)),
        read_flat_replies(spark, data_dir),
        classifier,
        warehouse.table("ml", "classifier_answers"),
    )
    published = publish_classification(classified, warehouse)
    return published.select("record_id", "booking_id", "defect_category", "answered_by")


def run_sample_defect_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, representative sample of 500 defective bookings."""
    return sample_defects(filter_defective_bookings(read_clean(spark, data_dir)))


def run_defect_text_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the defect texts that still lack a valid model reply, each with the prompt to send."""
    return defect_text_backlog(
        filter_defective_bookings(read_clean(spark, data_dir)),
        read_flat_replies(spark, data_dir),
    )
