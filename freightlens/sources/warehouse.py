"""Warehouse storage layout: one directory per layer and one subdirectory per table."""

import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from freightlens.session import new_scratch_dir
from freightlens.sources.files import HadoopDirectory
from freightlens.sources.tables import Table, VersionedDirectory

LAYERS = {
    "bronze": "Bookings exactly as they landed.",
    "silver": "Typed bookings that passed the quality rules.",
    "gold": "Volume and quality marts, dashboards and classified defects.",
    "serving": "Keyed tables for the operational application.",
    "ml": "Scores, queues and classifier answers.",
}

_EXPORTS_DIR = "exports"

# Spark replaces a view by dropping and recreating it, which fails if two threads do so concurrently.
_CATALOG_LOCK = threading.Lock()


class Warehouse:
    """Access to all job outputs under a single root directory.

    Jobs with the same root share tables, models and stream checkpoints, and resume where they stopped.
    If no root is given, a new scratch directory in the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_dir(spark, "warehouse")
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))

    def export(self, name: str) -> VersionedDirectory:
        """Return the versioned directory for an export to users or external systems (JSON, CSV or text reports)."""
        return VersionedDirectory(self.spark, self.path(_EXPORTS_DIR, name))

    def stream_checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)

    def superseded(self) -> list[str]:
        """Return the table and export directories replaced by later versions, for a retention job to expire."""
        layers = [
            HadoopDirectory(self.spark, f"{self.root}/{layer}")
            for layer in (*LAYERS, _EXPORTS_DIR)
        ]
        outputs = [
            VersionedDirectory(self.spark, f"{layer.path}/{name}")
            for layer in layers
            for name in layer.names()
        ]
        return [path for output in outputs for path in output.superseded()]

    def expose(
        self,
        layer: str,
        name: str,
        path: str,
        comment: str,
        columns: Sequence[str] = ("*",),
    ) -> str:
        """Create or replace the catalog view ``<layer>.<name>`` over a Parquet directory and return the view name.

        The layer's database is created if it does not exist.
        """
        database_args = {"comment": LAYERS[layer], "location": f"{self.root}/{layer}"}
        query = f"SELECT {', '.join(columns)} FROM parquet.`{path.replace('`', '``')}`"
        with _CATALOG_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT :comment LOCATION :location",
                database_args,
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.{name} COMMENT :comment AS {query}",
                {"comment": comment},
            )
        return f"{layer}.{name}"

    def expose_table(self, layer: str, name: str) -> str:
        """Register the current version of a full-refresh table as a catalog view with the same name."""
        table = self.table(layer, name)
        return self.expose(
            layer, name, table.folder(), table.current().notes.get("comment", "")
        )
