"""Score bookings from the landing stream and queue high-risk ones for manual review."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.layers.clean import conform_bookings
from freightlens.plans.risk.scoring import score_bookings
from freightlens.plans.risk.training import load_champion
from freightlens.sources.inputs import stream_input
from freightlens.sources.landing import parse_bookings
from freightlens.sources.tables import JobStep, Table
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.runner import write_stream_to_table


def score_and_route(
    lines_df: DataFrame, model: PipelineModel, warehouse: Warehouse
) -> DataFrame:
    """Append scores to the scores table and flagged bookings to the pre-check queue, then return all scores."""
    queue_table = warehouse.table("ml", "precheck_queue")

    def apply_batch(batch: DataFrame, scores_table: Table, step: JobStep) -> None:
        scores_table.append(batch, step)
        # Populate the queue from the stored scores to avoid scoring twice and to keep both tables
        # consistent even if the champion model changes before an interrupted batch is replayed.
        queue_table.append(scores_table.read_last_write().filter("flagged"), step)

    scored_df = score_bookings(
        model, conform_bookings(parse_bookings(lines_df)), key="line_id"
    )
    return write_stream_to_table(
        scored_df, warehouse, "ml", "landed_scores", apply_batch
    )


def run_stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming bookings with the champion model and queue high-risk ones for a pre-check."""
    warehouse = Warehouse(spark, output_dir)
    lines_df = stream_input(spark, data_dir, "landing_lines", files_per_batch)
    return score_and_route(lines_df, load_champion(data_dir, warehouse), warehouse)
