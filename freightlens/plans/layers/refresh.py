"""End-to-end layer refresh: landing files to bronze, bronze to silver, silver to the six marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.aggregate import union_by_name, summarise
from freightlens.plans.layers.clean import CLEAN_TABLE, rebuild_silver
from freightlens.plans.layers.marts import refresh_marts
from freightlens.sources.landing import prepare_landing_dir
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.ingest import BRONZE_COMMENT, BRONZE_TABLE, ingest_landing


def refresh_all_layers(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Refresh every layer from a landing directory, and return row and booking counts per table.

    Bronze ingests only new files. Silver and the marts are fully rebuilt, so late-arriving files
    are reflected in every mart. Each table is published atomically, so a failed run is safe to retry.
    """
    warehouse = Warehouse(spark, output_dir)
    bronze = ingest_landing(landing_dir, warehouse)
    silver = rebuild_silver(bronze, warehouse).read()
    marts = refresh_marts(silver, warehouse)

    # The view infers its schema from the data files, and bronze has none until data has been ingested.
    if not bronze.isEmpty():
        warehouse.expose(
            "bronze",
            BRONZE_TABLE,
            warehouse.path("bronze", BRONZE_TABLE),
            BRONZE_COMMENT,
        )
    warehouse.expose_table("silver", CLEAN_TABLE)
    for name in marts:
        warehouse.expose_table("gold", name)

    return union_by_name(
        _size(bronze, "bronze", BRONZE_TABLE, F.count("booking_id")),
        _size(silver, "silver", CLEAN_TABLE, F.count("booking_id")),
        *(
            _size(df, "gold", name, F.zeroifnull(F.sum("bookings")))
            for name, df in marts.items()
        ),
    )


def _size(
    df: DataFrame, layer: str, table_name: str, booking_count: Column
) -> DataFrame:
    """Return a table's row count and booking count. Booking counts must reconcile across all layers."""
    return summarise(
        df,
        [],
        table_name=F.lit(table_name),
        layer=F.lit(layer),
        row_count=F.count("*"),
        bookings=booking_count,
    )


def run_refresh_all_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the landing directory, refresh bronze, silver and the six marts, and report their row counts."""
    warehouse = Warehouse(spark, output_dir)
    return refresh_all_layers(
        spark, prepare_landing_dir(data_dir, warehouse), warehouse.root
    )
