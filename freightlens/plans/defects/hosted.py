"""Classify defect reasons with a hosted language model.

The model is configured by ``spark.freightlens.model.url`` and ``spark.freightlens.model.name``.
Without them the job runs in dry-run mode: no data leaves the cluster, the keyword classifier generates
the replies, ``answered_by`` marks every row as a dry run, and the result is written to a separate table.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.keyed import deduplicate_by_key
from freightlens.plans.defects.categories import (
    has_known_category,
    keyword_classifier,
    prompt,
)
from freightlens.plans.defects.classify import (
    CLASSIFICATION_TABLE,
    classify_in_batches,
    filter_defective_bookings,
    publish_classification,
    sample_defects,
    join_classifications,
)
from freightlens.plans.defects.model_client import ChatEndpoint, query_model
from freightlens.plans.defects.replies import flatten_replies
from freightlens.plans.layers.clean import read_clean
from freightlens.sources.tables import Table
from freightlens.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class HostedModel:
    """A named completion function (prompt to reply) and its concurrency limits."""

    name: str
    complete: Callable[[str], str]
    tasks: int = 8
    calls_per_task: int = 8

    def replies(self, texts: DataFrame) -> DataFrame:
        """Return each text with the model's raw reply in ``classification``."""
        prompts = texts.select("defect_reason", prompt().alias("prompt"))
        return query_model(prompts, self.complete, self.tasks, self.calls_per_task)

    def classify(self, texts: DataFrame) -> DataFrame:
        """Query the model and parse its replies. Can be passed as the classifier to ``classify_with_cache``."""
        return flatten_replies(self.replies(texts))


class DryRunModel:
    """A stub model that formats the keyword classifier's output as JSON replies."""

    name = "dry-run"

    def replies(self, texts: DataFrame) -> DataFrame:
        reply = F.to_json(
            F.struct(F.col("defect_category").alias("category"), "remediation")
        )
        return keyword_classifier(texts).select(
            "defect_reason", reply.alias("classification")
        )


def get_configured_model(spark: SparkSession) -> HostedModel | DryRunModel:
    """Return the model from the session config, or a dry-run model if no URL is set."""
    url = spark.conf.get("spark.freightlens.model.url", None)
    if url is None:
        _LOG.warning(
            "spark.freightlens.model.url is not set, so defects are classified by keyword as a dry run."
        )
        return DryRunModel()
    name = spark.conf.get("spark.freightlens.model.name")
    num_tasks = int(
        spark.conf.get("spark.freightlens.model.tasks", str(HostedModel.tasks))
    )
    return HostedModel(name, ChatEndpoint(url, name), num_tasks)


def classify_with_model(
    defects: DataFrame, model: HostedModel | DryRunModel, reply_log: Table
) -> DataFrame:
    """Add a category and remediation to each defect, querying the model once per distinct text.

    Raw replies are cached in ``reply_log``. A text with an invalid reply stays in the result with any
    fields that could be parsed, and is retried on the next run. Texts with a valid reply are never resent.
    """

    def read_cached_replies() -> DataFrame:
        return flatten_replies(
            reply_log.read().filter(F.col("answered_by") == model.name)
        )

    def fetch_replies(texts: DataFrame) -> DataFrame:
        return model.replies(texts).withColumns(
            {"answered_by": F.lit(model.name), "replied_at": F.current_timestamp()}
        )

    texts = defects.select("defect_reason").distinct()
    if reply_log.exists():
        texts = texts.join(
            read_cached_replies().filter(has_known_category()),
            "defect_reason",
            "left_anti",
        )
    classify_in_batches(texts, fetch_replies, reply_log)
    latest = deduplicate_by_key(
        read_cached_replies(), ["defect_reason"], [F.desc("replied_at")]
    )
    return join_classifications(
        defects,
        latest.select("defect_reason", "answered_by", "defect_category", "remediation"),
    )


def run_classify_defects_hosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: HostedModel | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Send the defect reasons to a hosted language model and publish its categories and remediations."""
    warehouse = Warehouse(spark, output_dir)
    defects = filter_defective_bookings(read_clean(spark, data_dir))
    if sample_size is not None:
        defects = sample_defects(defects, sample_size)
    model = model or get_configured_model(spark)
    classified = classify_with_model(
        defects, model, warehouse.table("ml", "model_replies")
    )
    table_name = (
        f"{CLASSIFICATION_TABLE}_dry_run"
        if isinstance(model, DryRunModel)
        else CLASSIFICATION_TABLE
    )
    return publish_classification(classified, warehouse, table_name)
