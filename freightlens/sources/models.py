"""Model registry for fitted Spark ML pipelines, with numbered versions, metadata and mutable aliases."""

from pyspark.ml import PipelineModel

from freightlens.sources.files import HadoopDirectory
from freightlens.sources.tables import VersionedDirectory
from freightlens.sources.warehouse import Warehouse

_REPORT_FILE = "report.txt"


class ModelRegistry:
    """Versioned storage for one model. Versions are immutable and become visible only once fully saved."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self._versions = VersionedDirectory(
            warehouse.spark, warehouse.path("models", name)
        )

    def register(self, model: PipelineModel, metadata: dict, report: str = "") -> int:
        """Save a model as the next version and return the version number."""

        def save_artifacts(version_dir: str) -> dict:
            model.save(f"{version_dir}/model")
            if report:
                HadoopDirectory(self.spark, version_dir).add_text(_REPORT_FILE, report)
            return metadata

        return self._versions.publish(save_artifacts).number

    def latest(self) -> int | None:
        return self._versions.current().number or None

    def load(self, version: int) -> PipelineModel:
        return PipelineModel.load(f"{self._versions.folder(version)}/model")

    def notes(self, version: int) -> dict:
        return self._versions.version(version).notes

    def report(self, version: int) -> str:
        return HadoopDirectory(self.spark, self._versions.folder(version)).read_text(
            _REPORT_FILE
        )

    def point(self, alias: str, version: int) -> None:
        """Assign an alias to a version, for promotion or rollback."""
        if not 1 <= version <= (self.latest() or 0):
            raise ValueError(f"There is no version {version} in {self._versions.path}.")
        self._alias(alias).publish(lambda _: {"version": version})

    def resolve(self, alias: str) -> int | None:
        """Return the version an alias points to, or None if the alias is not set."""
        return self._alias(alias).current().notes.get("version")

    def _alias(self, alias: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self._versions.path}/aliases/{alias}")
