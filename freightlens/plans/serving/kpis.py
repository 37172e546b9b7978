"""Snapshot table of the headline KPIs shown by the application, keyed by metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import first_matching_label
from freightlens.operators.keyed import upsert
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.reporting.headlines import HEADLINE_KPIS, build_kpi_snapshot
from freightlens.sources.inputs import read_input_or_empty
from freightlens.sources.tables import Table
from freightlens.sources.warehouse import Warehouse


def open_snapshot(data_dir: str | None, warehouse: Warehouse) -> Table:
    """Return the snapshot table. On first use, seed it from ``kpi_store``, or create it empty without ``data_dir``."""
    seed_df = read_input_or_empty(warehouse.spark, data_dir, "kpi_store").selectExpr(
        "*", "true AS seeded"
    )
    return warehouse.table("serving", "kpi_store").create_if_absent(seed_df)


def refresh_snapshot(clean: DataFrame, snapshot: Table) -> None:
    """Upsert the current headline KPIs with this run's timestamp, leaving other metrics unchanged."""
    updates = build_kpi_snapshot(clean).withColumns(
        {"updated_at": F.current_timestamp(), "seeded": F.lit(False)}
    )
    snapshot.replace(upsert(snapshot.read(), updates, ["metric"], preserve=["seeded"]))


def run_upsert_kpi_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the five headline KPIs and upsert them into the snapshot table."""
    snapshot = open_snapshot(data_dir, Warehouse(spark, output_dir))
    refresh_snapshot(read_clean(spark, data_dir), snapshot)
    action = first_matching_label(
        {"kept": ~F.col("metric").isin(*HEADLINE_KPIS), "updated": F.col("seeded")},
        otherwise="inserted",
    )
    return snapshot.read().select(
        "metric", "value", "updated_at", action.alias("action")
    )
