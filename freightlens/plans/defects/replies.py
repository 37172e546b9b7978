"""Parse stored language model replies and build reports from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import evaluate_once, first_matching_label
from freightlens.functions.json_objects import parse_object
from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import with_row_numbers
from freightlens.plans.layers.clean import get_latest_records, read_clean
from freightlens.session import checkpoint_to_shared_dir
from freightlens.sources.inputs import read_input

FLAT_REPLIES_VIEW = "defect_replies_flat"

# Maps each category to the booking flag that implies it. The first flag that is set takes precedence.
_CATEGORY_FLAGS = {
    "CUSTOMS": "missing_customs_doc",
    "ADDRESS": "missing_address",
    "WEIGHT_DIMS": "wrong_weight",
    "SERVICE_CODE": "missing_service_code",
}

_REPLY_SCHEMA = "category string, remediation string"


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Add ``defect_category`` and ``remediation``, parsed from the JSON in ``classification``.

    Models return the fields at the top level or nested under ``result``; nested values take precedence.
    Values are not normalised, and a reply that is not a single complete JSON object yields nulls.
    """
    # Parse ``result`` as a string first, since it may be any JSON type.
    top_level = parse_object(
        F.col("classification"), f"struct<{_REPLY_SCHEMA}, result string>"
    )
    nested = F.from_json("classification", f"result struct<{_REPLY_SCHEMA}>")["result"]
    return (
        replies.withColumn("_bare", evaluate_once(top_level))
        .withColumn("_wrapped", F.when(F.col("_bare.result").startswith("{"), nested))
        .select(
            *replies.columns,
            F.coalesce("_wrapped.category", "_bare.category").alias("defect_category"),
            F.coalesce("_wrapped.remediation", "_bare.remediation").alias(
                "remediation"
            ),
        )
    )


def read_flat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged replies with their parsed category and remediation."""
    return flatten_replies(read_input(spark, data_dir, "defect_replies"))


def count_defects_by_category(classified: DataFrame) -> DataFrame:
    """Count defects per category."""
    return summarise(classified, ["defect_category"], n=F.count("*"))


def count_defects_by_channel(classified: DataFrame) -> DataFrame:
    """Count defects per category and booking channel."""
    return summarise(classified, ["defect_category", "channel"], n=F.count("*"))


def get_top_remediations(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's defect count, most frequent remediation and distinct remediation count."""
    remediation_count = F.when(
        F.col("remediation").isNotNull(), F.col("defects")
    ).otherwise(0)
    return summarise(
        summarise(classified, [*keys, "remediation"], defects=F.count("*")),
        keys,
        defect_count=F.sum("defects"),
        top_remediation=F.min_by(
            "remediation", F.struct(-remediation_count, "remediation")
        ),
        top_remediation_count=F.max(remediation_count),
        distinct_remediations=F.count("remediation"),
    )


def top_defect_remediations(classified: DataFrame) -> DataFrame:
    """Rank the categories by defect count, each with its most frequent remediation."""
    categories = get_top_remediations(
        classified.filter("defect_category IS NOT NULL"), ["defect_category"]
    )
    category_col, count_col, *remediation_cols = categories.columns
    return with_row_numbers(categories, [F.desc(count_col), category_col]).select(
        category_col, count_col, "place", *remediation_cols
    )


def compute_reply_flag_agreement(
    flat_replies: DataFrame, clean: DataFrame
) -> DataFrame:
    """Cross-tabulate replies by model category and the category implied by the flags on the booking's latest record."""
    distinct_replies = flat_replies.select(
        "reply_id", "booking_id", "defect_category"
    ).distinct()
    # Pre-aggregate so that bookings with many replies do not skew the join.
    reply_counts = summarise(
        distinct_replies, ["booking_id", "defect_category"], replies=F.count("*")
    )
    flag_category = first_matching_label(
        {category: F.col(flag) for category, flag in _CATEGORY_FLAGS.items()}, "NO_FLAG"
    )
    booking_categories = get_latest_records(clean).select(
        "booking_id", flag_category.alias("flag_category")
    )
    joined = reply_counts.join(booking_categories, "booking_id", "left").fillna(
        "NO_BOOKING", ["flag_category"]
    )
    crosstab = checkpoint_to_shared_dir(
        summarise(
            joined, ["flag_category", "defect_category"], replies=F.sum("replies")
        )
    )
    # Safe to broadcast: there are at most six flag categories.
    totals = F.broadcast(summarise(crosstab, ["flag_category"], total=F.sum("replies")))
    return crosstab.join(totals, "flag_category").selectExpr(
        *crosstab.columns, "replies / total AS share"
    )


def run_flatten_defect_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the stored replies as a temp view with category and remediation columns."""
    flat_replies = read_flat_replies(spark, data_dir).drop(
        "classification", "replied_at"
    )
    flat_replies.createOrReplaceTempView(FLAT_REPLIES_VIEW)
    return flat_replies


def run_defect_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model-classified defects per category, most frequent first."""
    return count_defects_by_category(read_flat_replies(spark, data_dir)).orderBy(
        F.desc("n"), "defect_category"
    )


def run_defects_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model-classified defects per category and booking channel."""
    return count_defects_by_channel(read_flat_replies(spark, data_dir))


def run_top_defect_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the defect categories, each with its most frequent remediation."""
    return top_defect_remediations(read_flat_replies(spark, data_dir))


def run_reply_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the model's categories against the bookings' completeness flags."""
    return compute_reply_flag_agreement(
        read_flat_replies(spark, data_dir), read_clean(spark, data_dir)
    )
