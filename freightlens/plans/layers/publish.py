"""End-to-end pipeline from the landing directory to all published outputs. Each step reads the persisted layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.aggregate import unpivot_columns, union_by_name, summarise
from freightlens.operators.ranking import running_totals, with_row_numbers
from freightlens.plans.defects.categories import keyword_classifier
from freightlens.plans.defects.classify import (
    filter_defective_bookings,
    publish_classification,
)
from freightlens.plans.defects.replies import count_defects_by_category
from freightlens.plans.layers.clean import CLEAN_TABLE
from freightlens.plans.layers.marts import MARTS, refresh_marts
from freightlens.plans.layers.refresh import refresh_all_layers
from freightlens.plans.reporting.dashboards import (
    publish_quality_dashboard,
    publish_volume_dashboard,
)
from freightlens.plans.reporting.headlines import KPI_SUMMARY, VOLUME_SUMMARY
from freightlens.plans.risk.features import TrainTestSplit, risk_features
from freightlens.plans.risk.training import CHAMPION_ALIAS, MODEL_NAME, train_champion
from freightlens.plans.serving.bookings import insert_recent_bookings, open_store
from freightlens.plans.serving.kpis import open_snapshot, refresh_snapshot
from freightlens.plans.serving.readback import publish_readback, build_readback_report
from freightlens.schemas import BOOKING_FIELDS
from freightlens.session import run_concurrently, create_literal_df, stage
from freightlens.sources.inputs import read_input
from freightlens.sources.landing import write_landing_files
from freightlens.sources.models import ModelRegistry
from freightlens.sources.warehouse import Warehouse


def publish_landed_bookings(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Ingest new files, then update serving tables, defect categories, dashboards and the champion model.

    Returns a report built from the written outputs and also publishes it as text. It contains the serving
    read-back sections, the ``dashboard`` summaries, ``defects`` per category and the ``model`` input row count.
    Missing serving tables are initialised empty. Safe to rerun after a failure.
    """
    refresh_all_layers(spark, landing_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    silver = warehouse.table("silver", CLEAN_TABLE).read()
    serving_report_df, *other_report_dfs = run_concurrently(
        spark,
        lambda task: task(silver, warehouse),
        [_refresh_serving_tables, _refresh_reporting, _retrain_champion],
    )
    return publish_readback(
        union_by_name(
            serving_report_df,
            with_row_numbers(
                union_by_name(*other_report_dfs), ["metric"], groups=["section"]
            ),
        ),
        warehouse,
    )


def _refresh_serving_tables(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    store = open_store(None, warehouse)
    snapshot = open_snapshot(None, warehouse)
    refresh_snapshot(silver, snapshot)
    insert_recent_bookings(silver, store)
    return build_readback_report(store.read(), snapshot.read())


def _refresh_reporting(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    classified_df = publish_classification(
        keyword_classifier(filter_defective_bookings(silver)), warehouse
    )
    marts = {mart.name: mart.table(warehouse).read() for mart in MARTS}
    marts |= refresh_marts(silver, warehouse, [KPI_SUMMARY, VOLUME_SUMMARY])
    quality_df = publish_quality_dashboard(marts, classified_df, warehouse).filter(
        "dataset = 'summary'"
    )
    volume_df = publish_volume_dashboard(marts, warehouse).filter("dataset = 'summary'")
    metrics_df = union_by_name(
        quality_df,
        unpivot_columns(
            volume_df, [], list(VOLUME_SUMMARY.measures), "measure", "value"
        ),
    )
    return union_by_name(
        metrics_df.selectExpr("'dashboard' AS section", "measure AS metric", "value"),
        count_defects_by_category(classified_df).selectExpr(
            "'defects' AS section", "defect_category AS metric", "n"
        ),
    )


def _retrain_champion(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    # Landed records have no id. A content hash keeps a resend in the same train/test split as its original.
    keyed_df = silver.withColumn(
        "record_id",
        F.xxhash64(*(name for name in BOOKING_FIELDS if name != "defect_reason")),
    )
    registry = ModelRegistry(warehouse, MODEL_NAME)
    train_champion(TrainTestSplit.of(risk_features(keyed_df)), registry)
    metrics = registry.notes(registry.resolve(CHAMPION_ALIAS))["metrics"]
    row_count = (
        metrics["train_rows"] + metrics["test_rows"]
        if metrics["positive_rate"] not in (None, 0, 1)
        else None
    )
    return create_literal_df(
        warehouse.spark, [("model", row_count)], {"section": "string", "n": "bigint"}
    )


def _filter_earlier_files(lines_df: DataFrame) -> DataFrame:
    """Return the lines from the first half of the files by landing time, rounding the file count up."""
    files_df = summarise(
        lines_df, ["file_name"], landed_at=F.min("landed_at"), files=F.lit(1)
    )
    numbered_df = running_totals(files_df, [], ["landed_at", "file_name"], ["files"])
    earlier_files_df = numbered_df.filter(
        "2 * files_so_far <= files_in_all + 1"
    ).select("file_name")
    return lines_df.join(stage(earlier_files_df), "file_name", "left_semi")


def run_publish_landed_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the earlier half of the pending files, then the rest, and return both read-back reports."""
    warehouse = Warehouse(spark, output_dir)
    lines_df = read_input(spark, data_dir, "landing_lines")
    landing_dir = warehouse.path("bronze", "landing")
    first_report_table = warehouse.table("serving", "first_publication")
    open_store(data_dir, warehouse)
    open_snapshot(data_dir, warehouse)

    def publish_batch(run_no: int, batch_df: DataFrame) -> DataFrame:
        write_landing_files(batch_df, landing_dir)
        return publish_landed_bookings(spark, landing_dir, warehouse.root).select(
            F.lit(run_no).alias("run_no"), "*"
        )

    # Persist the first run's report, since that run cannot be reproduced once later files have landed.
    if not first_report_table.exists():
        first_report_table.replace(publish_batch(1, _filter_earlier_files(lines_df)))
    return union_by_name(first_report_table.read(), publish_batch(2, lines_df))
