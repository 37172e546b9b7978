"""Versioned outputs with atomic commits and snapshot isolation for readers.

Overwriting a Parquet directory in place corrupts the table if the job fails midway, and cannot be done
while reading it. Instead, each write goes to a new directory and is committed by a numbered JSON manifest
listing the directories that make up the output. Nothing is deleted: ``superseded`` lists what a retention
job may expire. Each output supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightlens.sources.files import HadoopDirectory


@dataclass(frozen=True)
class Version:
    """A committed snapshot. ``positions`` maps each writing job to its last committed batch or load number."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class JobStep:
    """A job's numbered unit of work, such as a micro-batch. Numbers increase monotonically."""

    job: str
    number: int


class VersionedDirectory:
    """A directory of files in any format, committed as numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = HadoopDirectory(spark, f"{path}/_versions")

    def exists(self) -> bool:
        return self._log.has("1.json")

    def version(self, number: int) -> Version:
        return (
            Version(**json.loads(self._log.read_text(f"{number}.json")))
            if number
            else Version()
        )

    def current(self) -> Version:
        """Return the latest version, using exponential search to avoid listing a long commit log."""
        number, stride = 0, 1
        while stride:
            if self._log.has(f"{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self.version(number)

    def locations(self, version: Version) -> list[str]:
        return [f"{self.path}/{folder}" for folder in version.folders]

    def folder(self, number: int | None = None) -> str:
        """Return the directory written by the given version, defaulting to the current one."""
        return self.locations(self._published(number))[-1]

    def includes(self, step: JobStep) -> bool:
        """Return whether this step or a later step of the same job has been committed."""
        last_committed = self.current().positions.get(step.job)
        return last_committed is not None and step.number <= last_committed

    def publish(
        self,
        write_fn: Callable[[str], dict | None],
        keep_earlier: bool = False,
        step: JobStep | None = None,
    ) -> Version:
        """Write a new directory with ``write_fn`` and commit it, storing the returned metadata in ``notes``.

        A ``step`` that is already committed is skipped, which makes replays after a restart idempotent.
        """
        previous = self.current()
        if step and self.includes(step):
            return previous
        folder = f"v{previous.number + 1}-{uuid.uuid4().hex[:8]}"
        notes = write_fn(f"{self.path}/{folder}") or {}
        version = Version(
            number=previous.number + 1,
            folders=[*previous.folders, folder] if keep_earlier else [folder],
            positions=previous.positions | ({step.job: step.number} if step else {}),
            notes=notes,
        )
        self._log.add_text(f"{version.number}.json", json.dumps(asdict(version)))
        return version

    def superseded(self) -> list[str]:
        """Return the directories referenced only by earlier versions."""
        current = self.current()
        previous_paths = {
            path
            for number in range(1, current.number)
            for path in self.locations(self.version(number))
        }
        return sorted(previous_paths - set(self.locations(current)))

    def _published(self, number: int | None = None) -> Version:
        version = self.version(number) if number else self.current()
        if not version.number:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return version


class Table(VersionedDirectory):
    """A versioned Parquet table. A DataFrame is pinned to the version that was current when it was read."""

    def read(self) -> DataFrame:
        return self._read(self._published(), slice(None))

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest version."""
        return self._read(self._published(), slice(-1, None))

    def replace(
        self,
        df: DataFrame,
        step: JobStep | None = None,
        notes: Callable[[], dict] = dict,
    ) -> Self:
        """Overwrite the table with ``df``. ``notes`` is called after the write to supply version metadata."""
        self.publish(lambda path: _write_parquet(df, path) | notes(), step=step)
        return self

    def append(self, df: DataFrame, step: JobStep | None = None) -> Self:
        """Append rows without rewriting existing data."""
        self.publish(
            lambda path: _write_parquet(df, path), keep_earlier=True, step=step
        )
        return self

    def create_if_absent(self, df: DataFrame) -> Self:
        return self if self.exists() else self.replace(df)

    def compact(self) -> Self:
        """Compact many small appends into evenly sized files."""
        notes = self.current().notes
        return self.replace(self.read().hint("rebalance"), notes=lambda: notes)

    def _read(self, version: Version, folder_slice: slice) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        return self.spark.read.schema(schema).parquet(
            *self.locations(version)[folder_slice]
        )


def _write_parquet(df: DataFrame, path: str) -> dict:
    df.write.parquet(path)
    return {"schema": df.schema.jsonValue()}
